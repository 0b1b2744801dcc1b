"""Boundary-case tests for the jobs, using small synthetic inputs and hand-computed results."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import unix_seconds

from tests.builders import (
    BASE_TIMESTAMP,
    make_flat_record,
    make_nested_record,
    collect_sorted_rows,
    make_staging_rows,
    make_study_id,
    write_tables,
)
from tests.comparison import find_job

A, B, C, D, E = map(make_study_id, range(1, 6))
JAN_1 = date(2025, 1, 1)
JAN_31 = date(2025, 1, 31)
FEB_1 = date(2025, 2, 1)
MAR_1, APR_1 = date(2025, 3, 1), date(2025, 4, 1)
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def answer(spark, tmp_path):
    """Run a job on only the given rows and return its sorted output, optionally selecting columns."""

    def run_job(job, *columns, **tables):
        return collect_sorted_rows(
            find_job(job)(spark, write_tables(tmp_path, **tables)), *columns
        )

    return run_job


def study(nct_id, **values):
    timestamps = {"first_loaded_at": BASE_TIMESTAMP, "last_updated_at": BASE_TIMESTAMP}
    return {"nct_id": nct_id, "brief_title": "Sleep and Memory", **timestamps, **values}


def make_study_with_dates(nct_id, start, end, **values):
    return study(nct_id, start_date=start, completion_date=end, **values)


def make_run_ledger_row(run_id, status="success", loaded=None, **values):
    defaults = {
        "source_name": "csv:a",
        "source_type": "csv",
        "started_at": BASE_TIMESTAMP,
    }
    return {
        "run_id": run_id,
        "status": status,
        "records_loaded": loaded,
        **defaults,
        **values,
    }


def make_location_rows(*locations):
    return [
        (n, nct_id, None, None, None, country_id)
        for n, (nct_id, country_id) in enumerate(locations)
    ]


def make_timestamped_staging_rows(*timestamped_payloads):
    indexed_payloads = enumerate(timestamped_payloads, start=1)
    return [
        make_staging_rows(payload, first_id=n, ingested_at=ts)[0]
        for n, (ts, payload) in indexed_payloads
    ]


def test_equal_values_and_nulls_do_not_violate_cross_field_rules(answer):
    def make_eligibility(min_age, max_age):
        return None, Decimal(min_age), Decimal(max_age), None

    studies = [
        study(
            A,
            completion_date=FEB_1,
            primary_completion_date=FEB_1,
            eligibility=make_eligibility(18, 18),
        ),
        study(B, overall_status="COMPLETED", primary_completion_date=FEB_1),
        study(
            C,
            overall_status="TERMINATED",
            why_stopped="\xa0",
            eligibility=make_eligibility("18.01", "18"),
        ),
        make_study_with_dates(
            D, None, JAN_31, overall_status="terminated", primary_completion_date=FEB_1
        ),
    ]
    assert answer("cross_field_rules", studies=studies) == [
        (B, "completed_without_date"),
        (C, "min_age_above_max"),
        (C, "terminated_without_reason"),
        (D, "primary_after_completion"),
    ]


def test_outliers_must_exceed_iqr_fence_in_groups_of_at_least_five(answer):
    enrollments_by_phase = {
        None: [1, 2, 3, 4, 25],
        "NA": [1, 2, 3, 4, 24],
        "PHASE1": [0, 2, 2, 2, 900],
    }
    enrollments = [
        (phase, size) for phase, sizes in enrollments_by_phase.items() for size in sizes
    ]
    studies = [
        study(make_study_id(n), phase=p, enrollment=size)
        for n, (p, size) in enumerate(enrollments)
    ]
    assert answer("enrollment_outliers", studies=studies) == [(D, None, None, 25, 2, 4)]


def test_study_is_stale_after_730_utc_days(answer):
    cutoff = datetime(2025, 3, 1, tzinfo=UTC) - timedelta(days=730)
    stale_fields = {
        "overall_status": "NOT_YET_RECRUITING",
        "last_updated_at": cutoff - ONE_MICROSECOND,
    }
    studies = [
        study(A),
        study(B, overall_status="RECRUITING", last_updated_at=cutoff),
        study(C, completion_date=MAR_1, **stale_fields),
        study(D, completion_date=FEB_1, **stale_fields),
    ]
    columns = "nct_id", "days_stale", "past_completion"
    actual = answer("stale_recruiting_studies", *columns, studies=studies)
    assert actual == [(C, 731, False), (D, 731, True)]


def test_duplicates_match_on_min_lead_sponsor_id_and_allow_null_dates(answer):
    studies = [
        study(A),
        study(B, brief_title=" SLEEP \t and memory"),
        study(C),
        study(D),
    ]
    studies.append(study(E, start_date=JAN_1))
    lead_sponsors = [(nct_id, 5, "LEAD") for nct_id in (A, B, C, E)]
    study_sponsors = [
        *lead_sponsors,
        (B, 6, "LEAD"),
        (C, 4, "LEAD"),
        (D, 5, "COLLABORATOR"),
    ]
    actual = answer(
        "duplicate_registrations", studies=studies, study_sponsors=study_sponsors
    )
    assert actual == [(A, A, 2), (B, A, 2)]


def test_rejected_record_is_matched_by_title_only_when_title_is_unique(answer):
    rejected = (
        make_flat_record(A, ""),
        make_flat_record(D, ""),
        make_flat_record("bad", "only  ONE"),
        make_flat_record("bad"),
    )
    records = make_staging_rows(
        *rejected, make_flat_record(B), make_flat_record(C, "Only one")
    )
    assert answer(
        "review_rejected_records", raw_studies=records, studies=[study(A)]
    ) == [
        (1, 1, A, "known_study"),
        (2, 1, D, "missing_study"),
        (3, 1, C, "identified_by_title"),
        (4, 1, None, "unidentified"),
    ]


def test_throughput_requires_positive_duration(answer):
    records = make_staging_rows(
        make_flat_record(start_date="2020", sex="?"),
        make_flat_record(),
        make_flat_record("bad"),
    )
    records += make_staging_rows({}, first_id=4, run_id=2) + make_staging_rows(
        make_flat_record(), first_id=5, run_id=3
    )
    completed_at = BASE_TIMESTAMP + timedelta(seconds=1.5)
    runs = [
        make_run_ledger_row(1, completed_at=completed_at),
        make_run_ledger_row(2, completed_at=BASE_TIMESTAMP),
    ]
    assert answer("run_quality_stats", raw_studies=records, ingestion_runs=runs) == [
        (1, "success", 2, 1, 1, 3, 1.5, 2.0),
        (2, "success", 0, 0, 1, 1, 0.0, None),
        (3, None, 1, 1, 0, 0, None, None),
    ]


def test_no_alert_at_exactly_half_volume_or_one_day_runtime(answer):
    volumes = [9000, *[100] * 10, 50, 47, None, 0]
    runs = [make_run_ledger_row(n, loaded=volume) for n, volume in enumerate(volumes)]
    yesterday = BASE_TIMESTAMP - timedelta(days=1)
    runs.append(make_run_ledger_row(22, "failed", source_name="b"))
    runs.append(make_run_ledger_row(20, "running", started_at=yesterday))
    runs.append(
        make_run_ledger_row(21, "running", started_at=yesterday - ONE_MICROSECOND)
    )
    actual = answer(
        "run_alerts", "run_id", "alert", "usual_volume", ingestion_runs=runs
    )
    assert actual[9:] == [
        (10, "low_volume", 990.0),
        (12, "low_volume", 95.0),
        (14, "empty", 89.7),
        (21, "stuck", None),
        (22, "failed", None),
    ]


def test_reconciliation_reports_each_finding_type(answer):
    run_states = [
        ("failed", 0),
        ("running", None),
        *(("success", n) for n in (None, 1, 1, 2, 0)),
    ]
    runs = [
        make_run_ledger_row(n, *state) for n, state in enumerate(run_states, start=1)
    ]
    records = [make_staging_rows({}, first_id=n, run_id=n)[0] for n in (0, 1, 4, 6)]
    actual = answer(
        "reconcile_runs", "run_id", "finding", raw_studies=records, ingestion_runs=runs
    )
    assert [finding for _, finding in actual] == [
        *("no_ledger_row", "unfinished_with_rows", "ok", "count_unknown"),
        *("ok", "not_in_staging", "count_differs", "ok"),
    ]


def test_duplicate_json_key_counts_once_using_last_value(answer):
    duplicate_key_payloads = '{"a":1,"a":null}', '{"a":null,"a":""}'
    records = make_staging_rows(
        *duplicate_key_payloads, '{"protocolSection":{"m":{}}}', "[1]", '{"a":1}x'
    )
    actual = answer(
        "payload_key_drift", "key_path", "records", "filled", raw_studies=records
    )
    assert actual == [
        ("a", 2, 1),
        ("protocolSection", 1, 1),
        ("protocolSection.m", 1, 1),
    ]


def test_latest_record_is_outdated_only_if_another_version_has_later_posted_date(
    answer,
):
    posted_dates = [
        (A, "2025-02"),
        (A, "2025-01-31"),
        (B, "2025-02"),
        (B, "2025-02-01"),
    ]
    posted_dates += [(C, "2025"), (C, "?")]
    records = make_staging_rows(
        *(
            make_flat_record(nct_id, last_update_posted=posted)
            for nct_id, posted in posted_dates
        ),
        make_flat_record(A, "")
    )
    columns = "id", "versions", "posted_date", "is_outdated"
    actual = answer("study_lineage", *columns, raw_studies=records)
    assert actual == [(2, 2, JAN_31, True), (4, 2, FEB_1, False), (6, 2, None, False)]


def test_status_history_orders_late_records_and_starts_new_period_when_status_recurs(
    answer,
):
    def make_status_event(epoch_seconds, status):
        return datetime.fromtimestamp(epoch_seconds, UTC), make_flat_record(
            status=status
        )

    ordered_events = (
        make_status_event(10, None),
        make_status_event(10, None),
        make_status_event(30, None),
        make_status_event(30, "Completed"),
    )
    records = make_timestamped_staging_rows(
        *ordered_events, make_status_event(20, "Paused")
    )
    validity_columns = (unix_seconds(column) for column in ("valid_from", "valid_to"))
    columns = "period_no", "overall_status", *validity_columns, "records"
    assert answer("study_status_history", *columns, raw_studies=records) == [
        (1, None, 10, 20, 2),
        (2, "PAUSED", 20, 30, 1),
        (3, None, 30, 30, 1),
        (4, "COMPLETED", 30, None, 1),
    ]


def test_status_is_forward_filled_to_month_of_last_record_even_if_rejected(answer):
    february_start = datetime(2025, 2, 1, tzinfo=UTC)
    records = make_timestamped_staging_rows(
        (february_start, make_flat_record()),
        (february_start - ONE_MICROSECOND, make_flat_record(status="Recruiting")),
        (BASE_TIMESTAMP, {}),
    )
    actual = answer("status_at_month_end", raw_studies=records)
    assert actual == [(JAN_1, "RECRUITING", 1), (FEB_1, None, 1), (MAR_1, None, 1)]


def test_source_conflicts_compare_only_latest_cleaned_values_per_layout(answer):
    nested_record = make_nested_record(
        design={"enrollmentInfo": {"count": 10}, "phases": ["PHASE1"]}
    )
    flat_record = make_flat_record(
        enrollment="1e3", phase="Phase 1", status="Recruiting"
    )
    records = make_staging_rows(
        make_flat_record(phase="Phase 2"),
        nested_record,
        flat_record,
        make_flat_record(title="", phase="Phase 3"),
    )
    actual = answer("source_conflicts", raw_studies=records)
    assert actual == [(A, "enrollment", "10", "1000", 2, 3)]


def test_change_feed_includes_changes_to_and_from_null(answer):
    studies = [study(A, enrollment=5), study(B, has_results=False)]
    records = make_staging_rows(
        make_flat_record(A, start_date="2025"), make_flat_record(B), make_flat_record(C)
    )
    assert answer("load_change_feed", raw_studies=records, studies=studies) == [
        (A, "enrollment", "5", None, 1),
        (A, "has_results", None, "false", 1),
        (A, "start_date", None, "2025-01-01", 1),
    ]


def test_documents_deduplicate_matched_names_but_count_all_sites(answer):
    actual = answer(
        "export_study_documents",
        studies=[study(A), study(B)],
        conditions=[(1, "Éczema"), (2, "Gout")],
        study_conditions=[(A, 1), (A, 2), (A, 3)],
        sponsors=[(1, "Owl Lab", None)],
        study_sponsors=[(A, 1, "LEAD"), (A, 2, "COLLABORATOR")],
        interventions=[(n, A, None, "Tea", None) for n in range(2)],
        countries=[(1, "Utopia")],
        study_locations=make_location_rows((A, 1), (A, 1), (A, None), (A, 2)),
    )
    aggregates = [row[3:] for row in actual]
    assert aggregates == [
        (["Gout", "Éczema"], ["Owl Lab"], [], ["Tea"], ["Utopia"], 4),
        (*[[]] * 5, 0),
    ]


def test_single_study_condition_is_excluded_from_pairs_but_its_study_counts_in_total(
    answer,
):
    conditions = [(1, "Gout"), (2, "Flu"), (3, "Cough"), (4, "Rare")]
    study_conditions = [
        (A, 1),
        (A, 2),
        (B, 1),
        (B, 2),
        (B, 3),
        (C, 3),
        (C, 9),
        (D, 4),
        (E, 9),
    ]
    actual = answer(
        "condition_pairs", conditions=conditions, study_conditions=study_conditions
    )
    assert actual == [("Flu", "Gout", 2, 2 * 4 / (2 * 2))]


def test_top_ten_conditions_break_ties_by_name(answer):
    actual = answer(
        "top_conditions_by_country",
        countries=[(1, "Utopia")],
        conditions=list(enumerate("KJIHGFEDCBA")),
        study_conditions=[*((A, n) for n in range(11)), (B, 0), (D, 1)],
        study_locations=make_location_rows(
            (A, 1), (A, 1), (B, 1), (C, 1), (D, 2), (E, 1)
        ),
    )
    tied_rows = [
        ("Utopia", rank, name, 1, 0.25)
        for rank, name in enumerate("ABCDEFGHI", start=2)
    ]
    assert actual == [("Utopia", 1, "K", 2, 0.5), *tied_rows]


def test_study_is_active_in_its_start_and_completion_months(answer):
    studies = [
        make_study_with_dates(A, JAN_31, FEB_1, enrollment=7),
        make_study_with_dates(B, APR_1, APR_1),
    ]
    studies.append(make_study_with_dates(C, APR_1, JAN_1))
    assert [row[1:] for row in answer("active_studies_by_month", studies=studies)] == [
        (JAN_1, 1, 0, 1, 7),
        (FEB_1, 0, 1, 1, 7),
        (MAR_1, 0, 0, 0, 0),
        (APR_1, 1, 1, 1, 0),
    ]


def test_studies_overlapping_by_one_day_count_as_competing(answer):
    periods = {
        A: (JAN_1, JAN_31),
        B: (JAN_31, FEB_1),
        C: (FEB_1, MAR_1),
        D: (JAN_1, MAR_1),
    }
    actual = answer(
        "competing_studies",
        studies=[
            make_study_with_dates(nct_id, *period) for nct_id, period in periods.items()
        ],
        study_conditions=[(nct_id, 7) for nct_id in periods],
        study_locations=make_location_rows(
            (A, 1), (A, 1), (B, 1), (C, 1), (D, 2), (D, None)
        ),
    )
    assert actual == [(A, 7, 1, 1), (B, 7, 1, 2), (C, 7, 1, 1), (D, 7, 2, 0)]


def test_age_limits_are_inclusive_and_not_rounded(answer):
    studies = [
        study(A, eligibility=("MALE", Decimal("17.01"), Decimal("19"), True)),
        study(
            B,
            eligibility=(None, None, Decimal("0.99"), None),
            overall_status="RECRUITING",
        ),
        study(C, eligibility=("ALL", Decimal("50"), Decimal("40"), True)),
        study(D),
    ]
    actual = answer("eligibility_age_coverage", studies=studies)
    assert len(actual) == 202 and [row for row in actual if any(row[2:])] == [
        (0, "FEMALE", 1, 1, 0),
        (0, "MALE", 1, 1, 0),
        (18, "MALE", 1, 0, 1),
        (19, "MALE", 1, 0, 1),
    ]


def test_study_censored_on_event_day_is_still_at_risk(answer):
    completed = {"overall_status": "COMPLETED"}
    studies = [
        make_study_with_dates(A, JAN_1, JAN_31, **completed),
        make_study_with_dates(B, JAN_1, JAN_31),
    ]
    studies.append(make_study_with_dates(C, JAN_1, APR_1))
    studies += [
        make_study_with_dates(D, JAN_1, APR_1, **completed),
        make_study_with_dates(E, JAN_1, None, **completed),
    ]
    assert answer("time_to_completion", studies=studies) == [
        (None, 30, 4, 1, pytest.approx(0.75)),
        (None, 90, 1, 1, 0.0),
    ]


def test_tied_sponsors_share_rank_within_class(answer):
    studies_by_lead = {1: (A, B), 2: (A, B), 3: (B, E), 4: (B,)}
    assert answer(
        "sponsor_portfolio",
        studies=[
            study(A, overall_status="COMPLETED", enrollment=10, has_results=True),
            study(B, overall_status="SUSPENDED"),
        ],
        sponsors=[(n, "Lab", "FED" if n == 4 else None) for n in range(1, 6)],
        study_sponsors=[
            *(
                (nct_id, n, "LEAD")
                for n in studies_by_lead
                for nct_id in studies_by_lead[n]
            ),
            (A, 5, "COLLABORATOR"),
        ],
        study_locations=make_location_rows((A, 1), (A, 1), (A, 2), (B, None)),
    ) == [
        (1, "Lab", None, 2, 1, 1, 1, 10, 2, 1),
        (2, "Lab", None, 2, 1, 1, 1, 10, 2, 1),
        (3, "Lab", None, 1, 0, 1, 0, None, 0, 3),
        (4, "Lab", "FED", 1, 0, 1, 0, None, 0, 1),
    ]


def test_facility_exactly_at_frequency_threshold_is_included(answer):
    facility_names = [
        " Ward",
        "WARD",
        "ward",
        "ward\t",
        None,
        " ",
        *map(str, range(1996)),
    ]
    locations = [
        (n, A, name, None, None, None) for n, name in enumerate(facility_names)
    ]
    assert answer("frequent_facilities", study_locations=locations) == [
        ("ward", 4, 2000)
    ]


def test_adverse_event_comparator_includes_studies_without_interventions(answer):
    def make_record_with_events(nct_id, intervention_names, **counts_by_term):
        events = [
            {"term": term, "stats": [{"numAffected": affected, "numAtRisk": at_risk}]}
            for term, (affected, at_risk) in counts_by_term.items()
        ]
        record = make_nested_record(
            nct_id,
            armsInterventions={
                "interventions": [{"name": n} for n in intervention_names]
            },
        )
        return record | {
            "resultsSection": {"adverseEventsModule": {"otherEvents": events}}
        }

    records = make_staging_rows(
        make_record_with_events(
            A, ["Tea", "Tea"], Rash=(4, 10), Itch=(3, 2), Ache=(1, 2)
        ),
        make_record_with_events(B, ["Tea"], Rash=(6, 10), Itch=(1, 0)),
        make_record_with_events(C, [], Rash=(1, 8), Ache=(0, 5)),
    )
    assert answer("adverse_event_rates", raw_studies=records) == [
        ("Tea", "Ache", False, 1, 1, 2, 0.5, 0.0, None),
        ("Tea", "Itch", False, 1, 3, 2, 1.5, None, None),
        ("Tea", "Rash", False, 2, 10, 20, 0.5, 0.125, 4.0),
    ]


def test_sponsor_networks_name_clusters_and_influence_scores(answer):
    tables = {
        "sponsors": [
            (1, "The Owl-Lab", None),
            (2, "owl labs", None),
            (3, "Lark", None),
        ],
        "study_sponsors": [
            (A, 2, "LEAD"),
            (A, 3, "COLLABORATOR"),
            (A, 9, "COLLABORATOR"),
        ],
    }
    assert answer("sponsor_networks", **tables) == [
        (1, 1, 1, 0),
        (2, 2, 2, 1),
        (3, 2, 2, 1),
    ]
    clusters = answer("sponsor_name_clusters", **tables)
    assert clusters == [(1, 1, 2, "owl labs"), (2, 1, 2, "owl labs"), (3, 3, 1, "Lark")]
    # The lead sponsor gets the base score plus its collaborator's score damped by 0.85.
    scores = [score for _, score in answer("sponsor_influence", **tables)]
    assert scores == pytest.approx([1 / 3.85, 1.85 / 3.85, 1 / 3.85])


def test_approx_duration_quantiles_are_within_tolerance(answer):
    studies = [
        make_study_with_dates(make_study_id(n + 1), JAN_1, JAN_1 + timedelta(n))
        for n in (-1, *range(1, 101))
    ]
    ((*group, p10, p50, p90, p99),) = answer(
        "approx_duration_quantiles", studies=studies
    )
    assert group == [None, None, 100]
    assert [p10, p50, p90, p99] == pytest.approx([10, 50, 90, 99], abs=2)


def test_studies_with_same_title_terms_share_a_topic(answer):
    titles = ["Insomnia and Melatonin", "Insulin for Diabetes"] * 3
    studies = [
        study(make_study_id(n), brief_title=title) for n, title in enumerate(titles)
    ]
    actual = answer(
        "cluster_study_topics", "nct_id", "topic_size", "topic_terms", studies=studies
    )
    expected = [(3, ["insomnia", "melatonin"]), (3, ["diabetes", "insulin"])] * 3
    assert [row[1:] for row in actual] == expected


@pytest.mark.parametrize(
    ("job", "source"),
    [
        ("map_conditions_to_vocabulary", "raw_studies"),
        ("map_partner_conditions", "partner_studies"),
    ],
)
def test_conditions_are_mapped_using_vocabulary_synonyms(answer, job, source):
    terms = [
        (7, "Myocardial infarction", [None, "", " heart  attack"]),
        (8, "Gout", None),
    ]
    source_tables = {
        source: make_staging_rows(make_flat_record(conditions="Heart attack|gout|Flu"))
    }
    assert answer(
        job, "name", "term_id", "match_type", vocabulary=terms, **source_tables
    ) == [
        ("Flu", None, "unmatched"),
        ("Gout", 8, "exact"),
        ("Heart Attack", 7, "synonym"),
    ]
