"""Tests for loading and reloading the warehouse. All test data is synthetic."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, unix_seconds

from studylake.jobs.load import LoadStats, load_records
from studylake.jobs.validate import validate
from studylake.quality.audits import count_constraint_violations, count_key_violations
from studylake.storage.warehouse import CHILD_TABLES, NAME_TABLES, Warehouse
from tests.builders import (
    OTHER_STUDY_ID,
    STUDY_ID,
    make_file_rows,
    make_flat_record,
    make_nested_record,
    collect_rows,
    collect_sorted_rows,
    make_staging_df,
    make_study_id,
    make_exchange_df,
    make_warehouse_tables,
)

MONDAY, TUESDAY = (datetime(2026, 3, day, tzinfo=UTC) for day in (2, 3))


def make_full_record(nct_id=STUDY_ID, name_prefix="Owl"):
    sponsor = {"name": f"{name_prefix} Lab", "class": "OTHER"}
    return make_nested_record(
        nct_id,
        status={"overallStatus": "RECRUITING", "startDateStruct": {"date": "2024"}},
        conditions={"conditions": [f"{name_prefix} flu"]},
        sponsorCollaborators={
            "leadSponsor": sponsor,
            "collaborators": [sponsor, sponsor],
        },
        armsInterventions={"interventions": [{"name": "Tea"}, {"name": "Tea"}]},
        contactsLocations={
            "locations": [{"country": f"{name_prefix}land"}, {"facility": "Ward 3"}]
        },
        outcomes={"primaryOutcomes": [{"measure": "Recall"}]},
        eligibility={"sex": "ALL"},
    )


def count_child_rows(warehouse):
    return [warehouse.read(name).count() for name in CHILD_TABLES]


def test_reloading_same_records_adds_rows_only_to_issue_log(spark, lake):
    staged_df = make_staging_df(spark, make_full_record(), make_flat_record("bad"))
    warehouse = lake.warehouse
    assert load_records(staged_df, warehouse, job_time=MONDAY) == LoadStats(1, 1, 2)
    first_snapshot = warehouse.snapshot()
    load_records(staged_df, warehouse, job_time=TUESDAY)

    assert count_child_rows(warehouse) == [1, 2, 2, 2, 1, 1]
    for name in NAME_TABLES:
        assert collect_rows(warehouse.read(name)) == collect_rows(first_snapshot[name])
    timestamp_cols = (
        unix_seconds(column) for column in ("first_loaded_at", "last_updated_at")
    )
    assert collect_rows(warehouse.read("studies"), *timestamp_cols) == [
        (MONDAY.timestamp(), TUESDAY.timestamp())
    ]
    assert (
        len(
            set(
                collect_rows(
                    warehouse.read("data_quality_issues"), "load_no", "issue_no"
                )
            )
        )
        == 4
    )


def test_sparse_reload_clears_values_and_child_rows(spark, lake):
    load_records(
        make_staging_df(
            spark, make_full_record(), make_full_record(OTHER_STUDY_ID, "Lark")
        ),
        lake.warehouse,
    )
    load_records(
        make_staging_df(
            spark, make_flat_record(), make_flat_record(OTHER_STUDY_ID, title=" ")
        ),
        lake.warehouse,
    )

    studies_df = lake.warehouse.read("studies")
    assert collect_sorted_rows(
        studies_df, "nct_id", "overall_status", "load_action"
    ) == [
        (STUDY_ID, None, "updated"),
        (OTHER_STUDY_ID, "RECRUITING", "kept"),
    ]
    for name in CHILD_TABLES:
        assert set(collect_rows(lake.warehouse.read(name), "nct_id")) == {
            (OTHER_STUDY_ID,)
        }
    assert collect_sorted_rows(lake.warehouse.read("conditions"), "name") == [
        ("Lark Flu",),
        ("Owl Flu",),
    ]


def test_superseded_records_add_dimension_rows_but_no_bridge_rows(spark, lake):
    rejected_record = make_flat_record("bad", conditions="unseen")
    staged_df = make_staging_df(
        spark,
        make_flat_record(conditions="old"),
        make_flat_record(conditions="new"),
        rejected_record,
    )
    load_records(staged_df, lake.warehouse, ["study_conditions"])
    conditions_df = lake.warehouse.read("conditions")
    assert collect_sorted_rows(conditions_df, "name") == [("New",), ("Old",)]
    joined_df = lake.warehouse.read("study_conditions").join(
        conditions_df, "condition_id"
    )
    assert collect_rows(joined_df, "name") == [("New",)]


def test_null_sponsor_class_is_filled_only_from_first_occurrence_in_load(spark, lake):
    def load_classes(*classes):
        modules = (
            {"leadSponsor": {"name": "Owl Lab", "class": agency_class}}
            for agency_class in classes
        )
        staged_df = make_staging_df(
            spark,
            *(make_nested_record(sponsorCollaborators=module) for module in modules),
        )
        load_records(staged_df, lake.warehouse, ["sponsors"])
        return collect_rows(lake.warehouse.read("sponsors"), "agency_class")

    assert load_classes(None, "FED") == [(None,)]
    assert load_classes("NETWORK", "FED") == [("NETWORK",)]
    assert load_classes("FED") == [("NETWORK",)]


def test_name_variants_are_deduplicated_keeping_first_occurrence(spark, lake):
    first_sponsors = {
        "leadSponsor": {"class": "NIH"},
        "collaborators": [{"name": "Lab ", "class": "fed"}],
    }
    staged_df = make_staging_df(
        spark,
        make_nested_record(
            sponsorCollaborators=first_sponsors,
            conditions={"conditions": [" FLU", " ", None]},
        ),
        make_nested_record(
            sponsorCollaborators={"leadSponsor": {"name": "Lab", "class": "AMBIG"}}
        ),
        make_flat_record(
            conditions="flu| |Flu",
            sponsors=" |Lab",
            locations="Ward|A, B, peru |C,|D,PERU",
        ),
    )
    load_records(staged_df, lake.warehouse, NAME_TABLES)
    assert collect_rows(lake.warehouse.read("sponsors"), "name", "agency_class") == [
        ("Lab", "FED")
    ]
    assert collect_rows(lake.warehouse.read("conditions"), "name") == [("Flu",)]
    assert collect_rows(lake.warehouse.read("countries"), "name") == [("Peru",)]


def test_new_surrogate_key_does_not_collide_with_orphaned_foreign_keys(spark, tmp_path):
    orphaned_rows = [(OTHER_STUDY_ID, condition_id) for condition_id in range(2, 50)]
    existing_tables = make_warehouse_tables(
        spark, conditions=[(1, "Flu")], study_conditions=orphaned_rows
    )
    warehouse = Warehouse(spark, str(tmp_path), existing_tables)
    load_records(
        make_staging_df(spark, make_flat_record(conditions="Gout")),
        warehouse,
        ["study_conditions"],
    )
    bridge_df = warehouse.read("study_conditions")
    assert collect_rows(
        bridge_df.join(warehouse.read("conditions"), "condition_id"), "nct_id"
    ) == [(STUDY_ID,)]
    assert bridge_df.count() == len(orphaned_rows) + 1


def test_cancelled_load_leaves_warehouse_unchanged(spark, lake):
    def cancel_after_studies(table_name):
        if table_name == "studies":
            raise InterruptedError

    load_records(make_staging_df(spark, make_full_record()), lake.warehouse)
    with pytest.raises(InterruptedError):
        load_records(
            make_staging_df(spark, make_flat_record(sex="?")),
            lake.warehouse,
            on_written=cancel_after_studies,
        )
    assert collect_rows(lake.warehouse.read("studies"), "overall_status") == [
        ("RECRUITING",)
    ]
    assert count_child_rows(lake.warehouse) == [1, 2, 2, 2, 1, 1]
    assert lake.warehouse.read("data_quality_issues").count() == 1


@pytest.mark.usefixtures("as_if_large")
def test_skewed_multi_partition_load_passes_key_and_constraint_audits(spark, lake):
    payloads = [
        make_full_record(make_study_id(n if n % 3 else 0), f"Name{n}")
        for n in range(300)
    ]
    load_records(make_staging_df(spark, *payloads), lake.warehouse)
    tables = lake.warehouse.snapshot()
    assert collect_rows(
        tables["studies"].filter(col("nct_id") == make_study_id(0)), "staged_id"
    ) == [(298,)]
    assert [tables[name].count() for name in ("studies", *NAME_TABLES)] == [
        201,
        300,
        300,
        300,
    ]
    assert count_key_violations(tables).filter("violations > 0").isEmpty()
    assert count_constraint_violations(tables).filter("violations > 0").isEmpty()


def test_processing_single_run_updates_rejected_count_in_run_log(spark, lake):
    contents = (
        f"nct_id,title\n{nct_id},Sleep\nbad,Sleep"
        for nct_id in (STUDY_ID, OTHER_STUDY_ID)
    )
    lake.ingest_files(
        make_exchange_df(spark, "landing_files", make_file_rows("csv", *contents))
    )
    runs_before = collect_sorted_rows(
        lake.staging.runs().drop("records_rejected", "revision")
    )

    assert lake.process(run_id=2) == LoadStats(loaded=1, rejected=1, issues=1)
    assert collect_rows(lake.warehouse.read("studies"), "nct_id") == [(OTHER_STUDY_ID,)]
    assert collect_rows(lake.warehouse.read("data_quality_issues"), "run_id") == [(2,)]
    assert collect_rows(
        lake.warehouse.read("rejected_records"), "issue_type", "payload"
    ) == [("invalid_nct_id", '{"nct_id":"bad","title":"Sleep"}')]
    assert collect_sorted_rows(lake.staging.runs(), "run_id", "records_rejected") == [
        (1, 0),
        (2, 1),
    ]
    assert (
        collect_sorted_rows(lake.staging.runs().drop("records_rejected", "revision"))
        == runs_before
    )


def test_adverse_events_are_aggregated_and_replaced_on_reload(spark, lake):
    invalid_counts = [{"numAffected": value} for value in ("4", -1, 2.5, True, None)]
    events = [
        {
            "term": "Rash",
            "organSystem": " ",
            "stats": [{"numAffected": 2, "numAtRisk": 9}, None],
        },
        {
            "term": " Rash",
            "organSystem": "Skin",
            "stats": [{"numAffected": 1}, *invalid_counts],
        },
        {"term": "Rash", "organSystem": "Other"},
        {"term": ""},
    ]
    module = {
        "seriousEvents": events,
        "otherEvents": [{"term": "Rash", "stats": invalid_counts}],
    }
    record = make_nested_record() | {"resultsSection": {"adverseEventsModule": module}}
    load_records(make_staging_df(spark, record), lake.warehouse, ["adverse_events"])
    assert collect_sorted_rows(
        lake.warehouse.read("adverse_events").drop("adverse_event_id")
    ) == [
        (STUDY_ID, "Rash", False, None, None, None),
        (STUDY_ID, "Rash", True, "Skin", 3, 9),
    ]
    load_records(
        make_staging_df(spark, make_flat_record()), lake.warehouse, ["adverse_events"]
    )
    assert lake.warehouse.read("adverse_events").isEmpty()


def test_validation_lists_most_frequent_issues_first(spark):
    staged_df = make_staging_df(
        spark,
        make_flat_record(start_date="2020", enrollment="x"),
        make_flat_record(start_date="2021"),
    )
    assert collect_rows(validate(staged_df)) == [
        ("records", "valid", 2),
        ("records", "rejected", 0),
        ("issues", "start_date: partial_date", 2),
        ("issues", "enrollment: invalid_enrollment", 1),
    ]


def test_unknown_table_raises_value_error(spark, lake):
    with pytest.raises(ValueError, match="unknown tables"):
        load_records(make_staging_df(spark), lake.warehouse, ["study"])


def test_loads_payload_with_duplicate_json_key_and_bracketed_title(spark, lake):
    payload = (
        '{"x": {"a": 1, "a": 2}, '
        + json.dumps(make_flat_record(official_title="[18F] scan"))[1:]
    )
    load_records(make_staging_df(spark, payload), lake.warehouse, ["studies"])
    studies_df = lake.warehouse.read("studies")
    assert collect_rows(studies_df, "nct_id", "official_title") == [
        (STUDY_ID, "[18F] scan")
    ]
