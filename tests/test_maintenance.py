"""Tests for incremental loads, compaction, pruning, repair and log audits. All test data is synthetic."""

import json
import logging

import pytest

from studylake.jobs import maintain
from studylake.jobs.load import load_records
from studylake.quality.audits import count_log_and_detail_violations
from studylake.storage.staging import Staging
from studylake.storage.store import Commit
from studylake.storage.warehouse import BUSINESS_TABLES, Warehouse
from tests.builders import (
    BASE_TIMESTAMP,
    OTHER_STUDY_ID,
    STUDY_ID,
    make_flat_record,
    collect_sorted_rows,
    make_staging_df,
    make_study_id,
    make_exchange_df,
    make_warehouse_tables,
)
from tests.test_load import make_full_record

SNAPSHOT_TABLES = (*BUSINESS_TABLES, "data_quality_issues")


def collect_visible_rows(warehouse):
    return {name: collect_sorted_rows(warehouse.read(name)) for name in SNAPSHOT_TABLES}


def get_rows_on_disk(warehouse):
    return {name: warehouse.rows_on_disk(name) for name in SNAPSHOT_TABLES}


def test_incremental_load_writes_only_rows_for_changed_study(spark, lake, caplog):
    load_records(
        make_staging_df(
            spark, *(make_full_record(make_study_id(n)) for n in range(50))
        ),
        lake.warehouse,
    )
    counts_before = get_rows_on_disk(lake.warehouse)
    with caplog.at_level(logging.INFO, "studylake"):
        update_df = make_staging_df(
            spark, make_flat_record(conditions="Owl flu|Gout", sponsors="Owl Lab")
        )
        load_records(update_df, lake.warehouse)

    rows_added = {
        name: n - counts_before[name]
        for name, n in get_rows_on_disk(lake.warehouse).items() - counts_before.items()
    }
    assert rows_added == {
        "studies": 1,
        "conditions": 1,
        "study_conditions": 2,
        "study_sponsors": 1,
    }
    assert lake.warehouse.read("interventions").count() == 2 * 49
    assert "load 2: 1 accepted, 0 rejected, 0 issues" in caplog.messages
    assert "load 2: wrote 2 rows to study_conditions" in caplog.messages


def test_compaction_reclaims_storage_without_changing_visible_rows(
    spark, lake, monkeypatch
):
    def raise_interrupted(commit, name, rows):
        raise InterruptedError

    warehouse = lake.warehouse
    load_records(
        make_staging_df(
            spark,
            make_full_record(),
            make_flat_record(OTHER_STUDY_ID, sponsors="Lark Lab"),
        ),
        warehouse,
    )
    load_records(
        make_staging_df(
            spark, make_flat_record(), make_full_record(make_study_id(3), "Lark")
        ),
        warehouse,
    )
    rows_before = collect_visible_rows(warehouse)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Commit, "replace", raise_interrupted)
        lake.compact()
    assert warehouse.version() == 2

    for _ in range(2):
        lake.compact()
    assert warehouse.version() == 3 and collect_visible_rows(warehouse) == rows_before
    assert get_rows_on_disk(warehouse) == {
        name: len(rows) for name, rows in rows_before.items()
    }
    load_records(
        make_staging_df(spark, make_flat_record(make_study_id(3))),
        warehouse,
        ["interventions"],
    )
    assert (
        warehouse.read("interventions").isEmpty()
        and not warehouse.read("outcomes").isEmpty()
    )


def test_compaction_does_not_delete_folders_written_by_other_jobs(spark, lake):
    load_records(
        make_staging_df(spark, make_flat_record()), lake.warehouse, ["studies"]
    )
    maintain.compact_warehouse(Warehouse(spark, lake.warehouse.root))
    assert lake.warehouse.read("studies", version=1).count() == 1
    superseded_paths = [
        folder.split("/warehouse/")[1] for folder in lake.warehouse.superseded_folders()
    ]
    assert superseded_paths == ["0000000001/studies.added", "0000000001/replaced_keys"]


def test_warehouse_initialized_from_snapshot_retains_studies_after_next_load(
    spark, lake, tmp_path
):
    for _ in range(2):
        load_records(
            make_staging_df(spark, make_flat_record()), lake.warehouse, ["studies"]
        )
    seeded = Warehouse(spark, str(tmp_path / "seeded"), lake.warehouse.snapshot())
    copied = Warehouse(spark, str(tmp_path / "copied"))
    copied.create(lake.warehouse.snapshot())
    for warehouse in (seeded, copied):
        load_records(
            make_staging_df(spark, make_flat_record(OTHER_STUDY_ID)),
            warehouse,
            ["studies"],
        )
        assert collect_sorted_rows(warehouse.read("studies"), "nct_id") == [
            (STUDY_ID,),
            (OTHER_STUDY_ID,),
        ]


def test_pruning_deduplicates_current_issues_and_archives_the_rest(
    spark, lake, tmp_path
):
    untitled_record = make_flat_record(title="")
    staged_df = make_staging_df(
        spark,
        make_flat_record(sex="?"),
        untitled_record,
        make_flat_record(sex="!"),
        untitled_record,
        make_flat_record("bad"),
    )
    for _ in range(2):
        load_records(staged_df, lake.warehouse, ["data_quality_issues"])
    issues_before = collect_sorted_rows(lake.warehouse.read("data_quality_issues"))
    for _ in range(2):
        staging = Staging(spark, str(tmp_path / "seeded"), {"raw_studies": staged_df})
        maintain.prune_issue_log(staging, lake.warehouse)
        issues_df, archived_df = map(
            lake.warehouse.read, ("data_quality_issues", "archived_issues")
        )
        assert collect_sorted_rows(issues_df, "staged_id", "load_no") == [
            (3, 1),
            (4, 1),
            (5, 1),
        ]
        assert collect_sorted_rows(issues_df.union(archived_df)) == issues_before


def test_repair_removes_invalid_rows_and_records_first_matching_reason(spark, tmp_path):
    required_fields = {
        "brief_title": "T",
        "first_loaded_at": BASE_TIMESTAMP,
        "last_updated_at": BASE_TIMESTAMP,
    }
    missing_study_id = make_study_id(3)
    source_tables = make_warehouse_tables(
        spark,
        studies=[
            {"nct_id": STUDY_ID, **required_fields},
            {"nct_id": OTHER_STUDY_ID, "enrollment": -1, **required_fields},
        ],
        sponsors=[(1, "Owl Lab", None)],
        study_sponsors=[
            (STUDY_ID, 1, "LEAD"),
            *(
                (nct_id, 9, "LEAD")
                for nct_id in (STUDY_ID, OTHER_STUDY_ID, missing_study_id)
            ),
        ]
        + [(missing_study_id, 9, "FUNDER")] * 2,
        eligibility=[{"nct_id": STUDY_ID, "sex": "?"}],
    )
    first_target, second_target = (
        Warehouse(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    maintain.repair_warehouse(source_tables, first_target)
    removed_rows = collect_sorted_rows(first_target.read("removed_rows"))
    assert [row[:3] for row in removed_rows] == [
        ("eligibility", STUDY_ID, "bad_value"),
        ("studies", OTHER_STUDY_ID, "bad_value"),
        ("study_sponsors", STUDY_ID, "missing_name"),
        ("study_sponsors", OTHER_STUDY_ID, "study_removed"),
        *[("study_sponsors", missing_study_id, "bad_value")] * 2,
        ("study_sponsors", missing_study_id, "missing_study"),
    ]
    assert json.loads(removed_rows[2][3]) == {
        "nct_id": STUDY_ID,
        "sponsor_id": 9,
        "role": "LEAD",
    }

    maintain.repair_warehouse(first_target.snapshot(), second_target)
    assert collect_sorted_rows(second_target.read("removed_rows")) == removed_rows
    assert collect_sorted_rows(second_target.read("study_sponsors")) == [
        (STUDY_ID, 1, "LEAD")
    ]
    with pytest.raises(ValueError, match="already in use"):
        maintain.repair_warehouse(source_tables, first_target)


def test_each_log_and_detail_audit_rule_detects_its_violation(spark):
    issue = {"staged_id": 1, "field_name": "sex", "issue_type": "unknown_value"}
    event = {"nct_id": STUDY_ID, "event_term": "Rash", "is_serious": True}
    tables = make_warehouse_tables(
        spark,
        studies=[{"nct_id": STUDY_ID}] * 2,
        data_quality_issues=[
            issue,
            {**issue, "action": "set_null", "staged_run_id": 9},
        ],
        adverse_events=[
            {**event, "subjects_affected": -1, "subjects_at_risk": 0},
            {**event, "subjects_affected": 0, "subjects_at_risk": -1},
            {**event, "nct_id": OTHER_STUDY_ID},
            {**event, "nct_id": None},
        ],
        outcomes=[
            {"outcome_id": 1, "nct_id": nct_id} for nct_id in (STUDY_ID, OTHER_STUDY_ID)
        ],
        eligibility=[
            {"nct_id": nct_id}
            for nct_id in (STUDY_ID, STUDY_ID, STUDY_ID, OTHER_STUDY_ID)
        ],
    )
    runs = [{"run_id": 1, "source_type": "CSV"}, {"run_id": 1, "status": "done"}]
    audit_results = collect_sorted_rows(
        count_log_and_detail_violations(
            tables, make_exchange_df(spark, "ingestion_runs", runs)
        )
    )
    assert [violations for *_, violations in audit_results] == [1] * 15
