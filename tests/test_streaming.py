"""Tests for streaming jobs across stops, restarts and replayed batches. All records are synthetic."""

from datetime import date, timedelta

import pytest

from studylake.jobs.load import process
from studylake.sources.tables import read_table
from studylake.storage.warehouse import Warehouse
from studylake.streaming import live_reports, loading
from studylake.streaming.runner import Schedule, read_parquet_stream
from tests.builders import (
    BASE_TIMESTAMP,
    OTHER_STUDY_ID,
    STUDY_ID,
    make_file_rows,
    make_flat_record,
    make_nested_record,
    make_api_page,
    collect_rows,
    collect_sorted_rows,
    make_staging_rows,
    make_exchange_df,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that runs a streaming job once per input batch.

    Deleting the commit marker after each run simulates a crash just before the checkpoint commit.
    """
    input_dir = str(tmp_path / "inbox")
    checkpoint_dir = tmp_path / "checkpoint"

    def run_batches(job, target, table_name, *batches):
        for batch_id, rows in enumerate(batches):
            make_exchange_df(spark, table_name, rows).coalesce(1).write.mode(
                "append"
            ).parquet(input_dir)
            stream_df = read_parquet_stream(spark, input_dir, table_name)
            job(stream_df, target, Schedule(str(checkpoint_dir))).awaitTermination()
            for marker in (str(batch_id), f".{batch_id}.crc"):
                (checkpoint_dir / "commits" / marker).unlink()

    return run_batches


@pytest.fixture
def reports(spark, tmp_path):
    return live_reports.LiveReports(spark, str(tmp_path / "reports"))


def test_each_file_is_staged_exactly_once(feed, lake):
    first_batch = make_file_rows(
        "json_api",
        make_api_page(make_nested_record(), make_nested_record()),
        "<html>",
        first_id=5,
        delivery_id=1,
    )
    second_batch = make_file_rows("csv", "a\n1", "a\n1", 'a\n"')
    feed(
        loading.stage_arriving_files,
        lake.staging,
        "landing_files",
        first_batch,
        second_batch,
    )

    assert collect_sorted_rows(lake.staging.records(), "id", "file_id") == [
        (1, 5),
        (2, 5),
        (3, 1),
        (4, 2),
    ]
    assert collect_sorted_rows(lake.staging.read("quarantined_files"), "file_id") == [
        (3,),
        (6,),
    ]
    assert lake.staging.runs().count() == 5


def test_late_record_does_not_overwrite_newer_record(feed, lake):
    newer_batch = make_staging_rows(
        make_flat_record(title="New", conditions="Gout"),
        make_flat_record("bad"),
        first_id=10,
    )
    late_batch = make_staging_rows(
        make_flat_record(title="Old", conditions="Flu|Cough"),
        make_flat_record(OTHER_STUDY_ID, "Other"),
    )
    feed(
        loading.load_arriving_records,
        lake.warehouse,
        "raw_studies",
        newer_batch,
        late_batch * 2,
    )

    tables = lake.warehouse.snapshot()
    assert collect_sorted_rows(tables["studies"], "staged_id", "brief_title") == [
        (2, "Other"),
        (10, "New"),
    ]
    assert collect_rows(tables["study_conditions"], "nct_id") == [(STUDY_ID,)]
    assert collect_rows(tables["rejected_records"], "id") == [(11,)]


def test_two_streams_can_write_to_same_store(spark, reports, tmp_path):
    for index, nct_id in enumerate((STUDY_ID, OTHER_STUDY_ID)):
        input_dir, checkpoint_dir = (
            str(tmp_path / f"{name}-{index}") for name in ("inbox", "checkpoint")
        )
        make_exchange_df(
            spark, "raw_studies", make_staging_rows(make_flat_record(nct_id))
        ).write.parquet(input_dir)
        stream_df = read_parquet_stream(spark, input_dir, "raw_studies")
        live_reports.track_enrollment(
            stream_df, reports, Schedule(checkpoint_dir)
        ).awaitTermination()
    assert collect_rows(reports.read("enrollment"), "trials") == [(2,)]


def test_late_rows_are_counted_by_ingestion_date(feed, reports):
    first_batch = make_staging_rows(make_flat_record(), make_flat_record("bad"))
    late_rows = make_staging_rows(
        make_flat_record(title=""),
        source="manual",
        ingested_at=BASE_TIMESTAMP - timedelta(days=365),
    )
    feed(
        live_reports.track_daily_quality,
        reports,
        "raw_studies",
        first_batch,
        late_rows + first_batch,
    )
    assert collect_rows(reports.read("daily_quality", version=1), "records") == [(2,)]
    assert collect_sorted_rows(reports.read("daily_quality")) == [
        (date(2024, 3, 1), "manual", 1, 0, 1, 1.0),
        (date(2025, 3, 1), "api", 4, 2, 0, 0.5),
    ]


def test_redeliveries_are_deduplicated_across_restarts(spark, feed, tmp_path):
    first_batch = make_staging_rows("{}", "{}", '"é"')
    second_batch = make_staging_rows("{}", "{ }") + make_staging_rows(
        "{}", source="sql"
    )
    output_dir = str(tmp_path / "passed")
    feed(
        loading.drop_redeliveries, output_dir, "raw_studies", first_batch, second_batch
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_dir), "source", "payload", "payload_bytes"
    ) == [
        ("api:test", '"é"', 4),
        ("api:test", "{ }", 3),
        ("api:test", "{}", 2),
        ("sql", "{}", 2),
    ]


def test_live_report_excludes_superseded_versions(feed, reports):
    other_record = make_flat_record(OTHER_STUDY_ID, status="Recruiting", enrollment="5")
    first_batch = make_staging_rows(
        make_flat_record(status="Recruiting", enrollment="900"),
        other_record,
        first_id=10,
    )
    second_batch = make_staging_rows(
        make_flat_record(), first_id=20
    ) + make_staging_rows(make_flat_record(OTHER_STUDY_ID, status="Withdrawn"))
    feed(
        live_reports.track_enrollment, reports, "raw_studies", first_batch, second_batch
    )
    assert collect_rows(reports.read("enrollment", version=1)) == [
        ("RECRUITING", 2, 905, 900)
    ]
    assert collect_sorted_rows(reports.read("enrollment")) == [
        (None, 1, None, None),
        ("RECRUITING", 1, 5, 5),
    ]


def test_staging_can_be_read_as_stream(spark, lake, reports, tmp_path):
    for nct_id in (STUDY_ID, OTHER_STUDY_ID):
        lake.ingest_rows(spark.createDataFrame([make_flat_record(nct_id)]))
        schedule = Schedule(str(tmp_path / "checkpoint"))
        query = live_reports.track_enrollment(
            lake.staging.record_stream(), reports, schedule
        )
        query.awaitTermination()
    assert collect_rows(reports.read("enrollment"), "trials") == [(2,)]


def test_streaming_load_matches_batch_load(spark, lake, data_dir, tmp_path):
    folder = str(data_dir / "sf0.001")
    schedule = Schedule(str(tmp_path / "checkpoint"), interval="1 second")
    query = loading.load_arriving_records(
        lake.staging.record_stream(), lake.warehouse, schedule
    )
    try:
        lake.ingest_files(read_table(spark, folder, "landing_files"))
        query.processAllAvailable()
        lake.ingest_rows(read_table(spark, folder, "external_trials"))
        query.processAllAvailable()
    finally:
        query.stop()
    batch_warehouse = Warehouse(spark, str(tmp_path / "at-once"))
    process(lake.staging, batch_warehouse)

    def summarize(warehouse):
        row_counts = {name: df.count() for name, df in warehouse.snapshot().items()}
        # Each load records its own keys, so this is the only table that depends on the number of loads.
        del row_counts["replaced_keys"]
        return row_counts, collect_sorted_rows(
            warehouse.read("studies"), "nct_id", "staged_id", "brief_title"
        )

    assert summarize(lake.warehouse) == summarize(batch_warehouse)
