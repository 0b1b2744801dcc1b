"""Tests for the standard reports, using small tables with hand-computed expected results."""

import pytest

from studylake.analytics import reports
from tests.builders import collect_rows, make_study_id, make_warehouse_tables


def make_study_rows(column, values, **common_fields):
    return [
        {"nct_id": make_study_id(n), column: value, **common_fields}
        for n, value in enumerate(values)
    ]


def test_null_status_is_grouped_separately_from_literal_unknown(spark):
    studies = make_study_rows("enrollment", [-2, -3]) + [{"overall_status": "UNKNOWN"}]
    assert collect_rows(
        reports.build_enrollment_report(make_warehouse_tables(spark, studies=studies))
    ) == [
        ("UNKNOWN", 2, -5, -3, -2),
        ("UNKNOWN", 1, None, None, None),
    ]


def test_percentages_round_half_up(spark):
    studies = make_study_rows(
        "phase", ["PHASE1"] + [None] * 15, study_type="OBSERVATIONAL"
    )
    report_df = reports.build_type_phase_report(
        make_warehouse_tables(spark, studies=studies)
    )
    assert collect_rows(report_df, "phase", "pct") == [
        ("UNKNOWN", 93.8),
        ("PHASE1", 6.3),
    ]


def test_mean_rounds_half_away_from_zero_and_median_rounds_half_even(spark):
    durations = {
        "A": [2, 3],
        "B": [3, 4, None],
        "C": [1, 1, 1, 5, 900],
        "D": [None],
        "E": [-2, -3],
    }
    studies = [
        {"phase": p, "duration_days": d} for p, days in durations.items() for d in days
    ]
    report_df = reports.build_timeline_report(
        make_warehouse_tables(spark, studies=studies)
    )
    assert collect_rows(
        report_df, "phase", "with_known_duration", "avg_days", "median_days"
    ) == [
        ("C", 5, 182, 1),
        ("B", 2, 4, 4),
        ("A", 2, 3, 2),
        ("E", 2, -3, -2),
        ("D", 0, None, None),
    ]


def test_completion_rate_requires_five_distinct_studies(spark):
    statuses = ["COMPLETED", "COMPLETED", "WITHDRAWN", "RECRUITING", None]
    type_study_pairs = [("DRUG", n) for n in (0, 0, 1, 2, 3, 4)] + [
        ("DEVICE", n) for n in (0, 0, 1, 2, 3, 99)
    ]
    tables = make_warehouse_tables(
        spark,
        studies=make_study_rows("overall_status", statuses),
        interventions=[
            {"nct_id": make_study_id(n), "intervention_type": type_name}
            for type_name, n in type_study_pairs
        ],
    )
    assert collect_rows(reports.build_completion_report(tables)) == [
        ("DRUG", 5, 2, 1, 40.0)
    ]


def test_geography_report_counts_duplicate_sites_and_breaks_ties_by_name(spark):
    tables = make_warehouse_tables(
        spark,
        countries=[(1, "Utopia"), (2, "Arcadia"), (3, "Élysée")],
        study_locations=[
            {"nct_id": "a", "country_id": c} for c in (1, 1, 2, 3, None, 99)
        ],
    )
    assert collect_rows(reports.build_geography_report(tables, top=2)) == [
        ("Arcadia", 1, 1, 1.0),
        ("Utopia", 1, 2, 2.0),
    ]


def test_condition_percentage_is_null_without_studies(spark):
    tables = make_warehouse_tables(
        spark, studies=[], conditions=[(1, "Flu")], study_conditions=[("a", 1)]
    )
    assert collect_rows(reports.conditions(tables)) == [("Flu", 1, None)]


def test_empty_warehouse_returns_empty_reports(lake):
    assert collect_rows(reports.summarize_reports(lake.report())) == [
        (name, number, 0, None, None)
        for number, name in enumerate(reports.REPORTS, start=1)
    ]


def test_unknown_report_name_raises_error_listing_valid_names(lake):
    assert list(lake.report("timeline")) == ["timeline"]
    with pytest.raises(ValueError, match="type_phase, conditions, completion"):
        lake.report("budget")
