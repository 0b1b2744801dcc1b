"""Tests for ingestion into staging and the ingestion run log. All test data is synthetic."""

import gzip
import json
import uuid
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from studylake.jobs.compact import compact
from studylake.jobs.ingest import IngestError, RecordFilter, ingest_files
from studylake.sources import deliveries
from studylake.sources.csv_exports import NOT_UTF8, TOO_MANY_CELLS, UNCLOSED_QUOTE
from studylake.sources.database import ParallelRead
from studylake.storage.staging import Staging
from tests.builders import (
    make_file_rows,
    make_nested_record,
    make_api_page,
    collect_rows,
    collect_sorted_rows,
    make_staging_df,
    make_study_id,
    make_exchange_df,
)


def write_files(folder, **contents):
    folder.mkdir()
    for name, content in contents.items():
        (folder / name).write_text(content)
    return str(folder)


def collect_in_arrival_order(staging, *columns):
    return collect_rows(staging.records().orderBy("id"), *columns)


def test_each_csv_file_in_folder_creates_a_run(lake, tmp_path):
    contents = {"b": "NCT Number\n x2 \nx3", "a": "nct id\nx1", "c": "a\n1,2", "d": ""}
    folder = write_files(tmp_path / "new exports", _SUCCESS="", **contents)
    result = lake.ingest_csv(folder)

    assert collect_in_arrival_order(lake.staging, "run_id", "nct_id") == [
        (1, "x1"),
        (2, "x2"),
        (2, "x3"),
    ]
    runs_df = lake.staging.runs()
    assert collect_sorted_rows(
        runs_df, "run_id", "source_name", "status", "records_loaded"
    ) == [
        (1, f"csv:file:{folder}/a", "success", 1),
        (2, f"csv:file:{folder}/b", "success", 2),
        (3, f"csv:file:{folder}/c", "failed", 0),
        (4, f"csv:file:{folder}/d", "failed", 0),
    ]
    assert all(run.error_message for run in result.failures().collect())
    assert collect_sorted_rows(lake.staging.read("quarantined_parts"), "text") == [
        ("",),
        ("a\n1,2",),
    ]
    initial_runs_df = lake.staging.read("ingestion_runs", version=1)
    assert set(collect_rows(initial_runs_df, "status", "completed_at")) == {
        ("running", None)
    }


def test_handles_gzip_glob_characters_and_invalid_encoding(lake, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "a [1] {x}*.csv").write_text("nct_id\né1", encoding="utf-8")
    (folder / "b [2].csv.gz").write_bytes(gzip.compress("nct_id\né2".encode()))
    (folder / "c.csv").write_text("nct_id\né3", encoding="latin-1")
    result = lake.ingest_csv(str(folder))
    assert collect_in_arrival_order(lake.staging, "nct_id") == [("é1",), ("é2",)]
    assert collect_rows(result.failures(), "error_message") == [
        (f"file:{folder}/c.csv: {NOT_UTF8}",)
    ]


def test_missing_file_records_failed_run(lake, tmp_path):
    with pytest.raises(IngestError, match="no file found"):
        lake.ingest_csv(str(tmp_path / "absent.csv"))
    (run,) = lake.staging.runs().collect()
    assert (run.status, run.records_loaded) == ("failed", 0)
    assert "absent.csv" in run.error_message


def test_large_csv_file_is_staged_in_order_as_one_run(lake, tmp_path, monkeypatch):
    monkeypatch.setattr(deliveries, "WHOLE_FILE_BYTES", 1000)
    content = "nct_id,title\n" + "".join(f'{n},"two\nlines"\n' for n in range(9000))
    lake.ingest_csv(
        write_files(tmp_path / "exports", large=content, small="nct_id\nlast")
    )

    expected = [(1, n + 1, str(n)) for n in range(9000)] + [(2, 1, "last")]
    assert (
        collect_in_arrival_order(lake.staging, "run_id", "record_no", "nct_id")
        == expected
    )
    file_log_df = lake.staging.read("ingested_files")
    assert collect_sorted_rows(file_log_df, "file_id", "records") == [(1, 9000), (2, 1)]


@pytest.mark.parametrize(
    ("ending", "flaw"), [("1,2,3\n", TOO_MANY_CELLS), ('1,"\n', UNCLOSED_QUOTE)]
)
def test_file_handling_is_independent_of_size_extension_and_depth(
    lake, tmp_path, monkeypatch, ending, flaw
):
    content = "nct_id,title\n" + "".join(f"{n},Sleep\n" for n in range(9000)) + ending
    monkeypatch.setattr(deliveries, "WHOLE_FILE_BYTES", len(content))
    folder = write_files(tmp_path / "exports", a_small=content, b_large="\n" + content)
    (tmp_path / "exports" / "c.csv.gz").write_bytes(gzip.compress(content.encode()))
    write_files(tmp_path / "exports" / "year=2026", sound="nct_id\ndeep")
    lake.ingest_csv(folder)

    file_statuses = collect_sorted_rows(
        lake.staging.read("ingested_files"), "file_id", "status"
    )
    assert file_statuses == [
        (1, "quarantined"),
        (2, "quarantined"),
        (3, "quarantined"),
        (4, "staged"),
    ]
    assert (
        collect_rows(lake.staging.read("quarantined_files"), "error_message")
        == [(flaw,)] * 3
    )
    parts = collect_sorted_rows(
        lake.staging.read("quarantined_parts"), "file_id", "part_no", "text"
    )
    reassembled = [
        "".join(text for file_id, _, text in parts if file_id == n) for n in (1, 2, 3)
    ]
    assert reassembled == [content, "\n" + content, content] and len(parts) > 3
    assert collect_in_arrival_order(lake.staging, "nct_id") == [("deep",)]


@pytest.mark.usefixtures("as_if_large")
def test_large_file_is_split_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(deliveries, "WHOLE_FILE_BYTES", 1000)
    lines = (f"{uuid.uuid4()}\n" for _ in range(300_000))
    folder = write_files(tmp_path / "exports", large="".join(lines))
    parts_df = deliveries.read_files(
        deliveries.list_files(spark, folder, "csv"), folder, "csv"
    )
    assert len(set(collect_rows(parts_df.select(spark_partition_id())))) >= 3


def test_malformed_page_fails_entire_api_pull(spark, lake):
    files = [
        *make_file_rows(
            "json_api",
            make_api_page(make_nested_record()),
            '{"studies": [',
            delivery_id=1,
        ),
        *make_file_rows(
            "json_api", make_api_page(make_nested_record()), first_id=3, delivery_id=2
        ),
        *make_file_rows("pdf", "ignored", first_id=4),
    ]
    lake.ingest_files(make_exchange_df(spark, "landing_files", files))
    assert collect_in_arrival_order(lake.staging, "file_id") == [(3,)]
    assert collect_sorted_rows(
        lake.staging.read("ingested_files"), "file_id", "status", "records"
    ) == [
        (1, "skipped", 0),
        (2, "quarantined", 0),
        (3, "staged", 1),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_record_numbering_and_limit_apply_across_partitions(spark, lake):
    def make_study(number):
        condition = "Hay FEVER" if number % 3 else "Cough"
        return make_nested_record(
            make_study_id(number), conditions={"conditions": [None, condition]}
        )

    pages = [
        make_api_page(*map(make_study, range(start, start + 4)))
        for start in range(0, 400, 4)
    ]
    files = make_file_rows("json_api", *pages[:90], first_id=50, delivery_id=1)
    files += make_file_rows("json_api", *pages[90:], first_id=1, delivery_id=2)
    record_filter = RecordFilter(condition="Fever", max_records=250)
    result = ingest_files(
        lake.staging,
        make_exchange_df(spark, "landing_files", files[::-1]),
        record_filter,
    )

    expected = [(make_study_id(n), n % 360 + 1) for n in range(400) if n % 3][:250]
    assert collect_in_arrival_order(lake.staging, "nct_id", "record_no") == expected
    assert collect_sorted_rows(result.runs, "run_id", "records_loaded") == [
        (1, 240),
        (2, 10),
    ]


def test_only_successful_pull_advances_incremental_watermark(lake, tmp_path):
    def make_updated_study(nct_id, last_update_date):
        return make_nested_record(
            nct_id, status={"lastUpdatePostDateStruct": {"date": last_update_date}}
        )

    page = make_api_page(
        make_updated_study("old", "2001-02"),
        make_updated_study("new", "2999"),
        make_updated_study("unknown", "soon"),
    )
    pull_dir = write_files(tmp_path / "pull", page_1=page)
    lake.ingest_api(write_files(tmp_path / "broken", page_1="<html>"), incremental=True)
    assert lake.staging.last_api_pull_date() is None

    assert lake.ingest_api(pull_dir, incremental=True).records.count() == 3
    second_result = lake.ingest_api(pull_dir, incremental=True)
    assert collect_sorted_rows(second_result.records, "id", "nct_id") == [
        (4, "new"),
        (5, "unknown"),
    ]
    assert (
        lake.staging.records(run_id=3).inputFiles()
        == second_result.records.inputFiles()
    )


def test_limited_or_filtered_pulls_do_not_advance_incremental_watermark(lake, tmp_path):
    old_status = {"lastUpdatePostDateStruct": {"date": "2001"}}
    studies = [
        make_nested_record(make_study_id(n), status=old_status) for n in range(1500)
    ]
    pages = {
        f"page_{n:04d}": make_api_page(*studies[n : n + 100])
        for n in range(0, 1500, 100)
    }
    pull_dir = write_files(tmp_path / "pull", **pages)
    assert lake.search_api(pull_dir).records.count() == 1000
    assert lake.search_api(pull_dir, "gout", max_records=None).records.isEmpty()
    assert lake.ingest_api(pull_dir, incremental=True).records.count() == 1500
    assert lake.ingest_api(pull_dir).records.count() == 1500


@pytest.mark.parametrize("parallel", [None, ParallelRead('"n"', connections=3)])
def test_database_rows_are_staged_as_json_in_order(spark, lake, parallel):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    seen_at = datetime(2026, 1, 31, 8, 5, tzinfo=UTC)
    rows = [
        (n, " nct1", "N/A", date(2026, 1, 31), Decimal("12.50"), seen_at, None)
        for n in range(9)
    ]
    schema = "n long, nct_id string, note string, day date, cost decimal(6,2), seen timestamp, x int"
    spark.createDataFrame(rows, schema).coalesce(1).write.jdbc(url, "trials")

    result = lake.ingest_sql(url, "SELECT * FROM trials", parallel)
    common_fields = {
        "nct_id": " nct1",
        "note": "N/A",
        "day": "2026-01-31",
        "cost": "12.50",
        "seen": str(seen_at),
    }
    payloads = [
        json.loads(text)
        for (text,) in collect_in_arrival_order(lake.staging, "payload")
    ]
    assert payloads == [{"n": n, **common_fields, "x": None} for n in range(9)]
    (run,) = result.runs.collect()
    assert (run.source_type, run.status, run.records_loaded) == ("sql", "success", 9)


def create_shard(spark, numbers):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    spark.createDataFrame([(n,) for n in numbers], "n long").coalesce(1).write.jdbc(
        url, "trials"
    )
    return url


@pytest.mark.parametrize("parallel", [None, ParallelRead('"n"', connections=2)])
def test_database_shards_are_staged_in_order_as_one_run(spark, lake, parallel):
    urls = [create_shard(spark, numbers) for numbers in ([7, 8, 9], [], [1, 1, 7])]
    result = lake.ingest_sql(urls, "SELECT * FROM trials", parallel)
    payloads = [
        json.loads(text)
        for (text,) in collect_in_arrival_order(lake.staging, "payload")
    ]
    assert payloads == [{"n": n} for n in (7, 8, 9, 1, 1, 7)]
    assert collect_rows(result.runs, "status", "records_loaded") == [("success", 6)]


def test_missing_shard_fails_entire_run(spark, lake):
    with pytest.raises(IngestError):
        lake.ingest_sql(
            [create_shard(spark, [1]), "jdbc:derby:memory:none"], "SELECT * FROM trials"
        )
    assert lake.staging.records().isEmpty()
    assert collect_rows(lake.staging.runs(), "status") == [("failed",)]


@pytest.mark.parametrize("url", [None, "", [], ["jdbc:derby:memory:none", ""]])
def test_every_shard_requires_url(lake, url):
    with pytest.raises(ValueError, match="connection URL and a query"):
        lake.ingest_sql(url, "SELECT * FROM trials")


def test_source_failure_during_read_stages_no_records(spark, lake):
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('connection lost')) AS n"
    )
    with pytest.raises(IngestError, match="connection lost"):
        lake.ingest_rows(failing_df)
    assert lake.staging.records().isEmpty()
    assert collect_rows(lake.staging.runs(), "status") == [("failed",)]


def test_database_source_requires_url_and_query(lake):
    with pytest.raises(ValueError, match="connection URL and a query"):
        lake.ingest_sql("jdbc:derby:memory:none", "")


def test_new_ids_continue_from_existing_staged_records(spark, tmp_path):
    existing_df = make_staging_df(spark, {}, first_id=70, run_id=9)
    staging = Staging(spark, str(tmp_path), {"raw_studies": existing_df})
    ingest_files(
        staging, make_exchange_df(spark, "landing_files", make_file_rows("csv", "a\n1"))
    )
    assert collect_in_arrival_order(staging, "id", "run_id") == [(70, 9), (71, 10)]


def test_compaction_keeps_latest_duplicate_and_preserves_run_log(spark, lake, tmp_path):
    files_df = make_exchange_df(
        spark, "landing_files", make_file_rows("csv", "nct_id\na\nb\na", "nct_id\nA")
    )
    lake.ingest_files(files_df)
    compacted = Staging(spark, str(tmp_path / "compacted"))
    compact(lake.staging, compacted)
    compacted.note_rejected(1, 3)

    assert collect_in_arrival_order(compacted, "id", "nct_id") == [
        (2, "b"),
        (3, "a"),
        (4, "A"),
    ]
    assert collect_sorted_rows(compacted.runs(), "run_id", "records_rejected") == [
        (1, 3),
        (2, 0),
    ]
    assert collect_rows(compacted.records(run_id=2), "id") == [(4,)]
    assert compacted.last_ids() == (2, 4)
    with pytest.raises(ValueError, match="already in use"):
        compact(lake.staging, compacted)
