"""Ingest raw records into staging unchanged, recording every attempt in the run ledger.

A run is one CSV file, one API pull or one database query. It is recorded as ``running`` before its
source is read. Its records and final status are then published in a single commit, so each run is
atomic. Runs are batched, so the number of Spark jobs does not grow with the number of runs.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
)

from studylake.concurrency import run_concurrently
from studylake.operators.keys import generate_ids_after, join_aggregate
from studylake.operators.ordering import RunningTotal, with_preceding_totals
from studylake.operators.payloads import with_lookup_id
from studylake.sources import api_pages, csv_exports, deliveries
from studylake.sources.database import ParallelRead, read_query, serialize_rows
from studylake.storage.scratch import materialize, temporary_folder
from studylake.storage.staging import Staging, record_runs
from studylake.storage.store import Commit

API_SOURCE = "api:registry.example"
SQL_SOURCE = "sql:external"
DEFAULT_MAX_RECORDS = 1000

_RUN_KEY_COLUMNS = ["source_type", "run_key"]
_PART_KEY_COLUMNS = ["file_id", "part_no"]

_log = logging.getLogger(__name__)


class IngestError(RuntimeError):
    """Raised when a source cannot be read. Its runs are marked as failed in the ledger."""


@dataclass(frozen=True)
class IngestResult:
    """The finished runs and staged records produced by one ingestion."""

    runs: DataFrame
    records: DataFrame

    def failures(self) -> DataFrame:
        """Return the runs that staged no records because one of their files is malformed."""
        return self.runs.filter(col("status") == "failed")


@dataclass(frozen=True)
class RecordFilter:
    """Criteria for selecting the registry records to stage. The default selects all records.

    Attributes:
        condition: Keep only studies with a condition containing this text (case-insensitive).
        updated_since: Skip versions known to have been posted before this date.
        max_records: Keep only the first N records that pass the other filters.
    """

    condition: str | None = None
    updated_since: date | None = None
    max_records: int | None = None

    @property
    def is_limited(self) -> bool:
        """Whether the filter may exclude records that no earlier pull has staged."""
        return self.condition is not None or self.max_records is not None

    def admits(self, payload: Column) -> Column:
        """Return whether a record passes the condition and date filters."""
        predicate = lit(True)
        if self.condition is not None:
            predicate &= isnotnull(
                api_pages.matching_condition(payload, self.condition)
            )
        if self.updated_since is not None:
            since = lit(self.updated_since)
            predicate &= coalesce(api_pages.posted_date(payload), since) >= since
        return predicate


def ingest_csv(staging: Staging, path: str) -> IngestResult:
    """Stage a CSV file, or all files under a directory recursively, with one run per file."""
    return _ingest_path(staging, path, "csv", f"csv:{path}", RecordFilter())


def ingest_api(
    staging: Staging,
    path: str,
    incremental: bool = False,
    source_name: str = API_SOURCE,
) -> IngestResult:
    """Stage one API pull, reading its page files recursively from ``path`` in name order.

    An ``incremental`` pull skips records posted before the last complete pull started.
    """
    since = staging.last_api_pull_date() if incremental else None
    return _ingest_path(
        staging, path, "json_api", source_name, RecordFilter(updated_since=since)
    )


def search_api(
    staging: Staging,
    path: str,
    condition: str | None = None,
    max_records: int | None = DEFAULT_MAX_RECORDS,
    source_name: str = API_SOURCE,
) -> IngestResult:
    """Stage the first ``max_records`` studies in an API pull that match ``condition``.

    The run is marked as limited, so a later incremental pull does not skip the excluded records.
    """
    record_filter = RecordFilter(condition=condition, max_records=max_records)
    return _ingest_path(staging, path, "json_api", source_name, record_filter)


def ingest_sql(
    staging: Staging,
    url: str | Sequence[str],
    query: str,
    parallel: ParallelRead | None = None,
    options: Mapping[str, str] | None = None,
) -> IngestResult:
    """Stage the results of a query against the database at a JDBC ``url``.

    Rows are staged in query order, or in partition column order for a parallel read. Multiple URLs
    are treated as shards of one database: the query runs on each, and the results are staged as a
    single run in shard order.
    """
    urls = [url] if isinstance(url, str) else url
    if not urls or not all(urls) or not query:
        raise ValueError("a database source needs both a connection URL and a query")
    with _track_runs(
        staging, _plan_single_run(staging, SQL_SOURCE, "sql")
    ) as active_runs:
        read_shard = partial(
            read_query, staging.spark, query=query, parallel=parallel, options=options
        )
        shard_dfs = run_concurrently(
            staging.spark, [partial(read_shard, shard_url) for shard_url in urls]
        )
        df = reduce(DataFrame.unionByName, shard_dfs)
        sorted_df = (
            df if parallel is None else df.sortWithinPartitions(parallel.column_name)
        )
        return _stage_rows(staging, active_runs, sorted_df)


def ingest_rows(
    staging: Staging,
    df: DataFrame,
    order_by: Sequence[str] = (),
    source_name: str = SQL_SOURCE,
) -> IngestResult:
    """Stage the rows of any DataFrame as a single run, ordered by ``order_by``."""
    with _track_runs(
        staging, _plan_single_run(staging, source_name, "sql")
    ) as active_runs:
        return _stage_rows(
            staging, active_runs, df.orderBy(*order_by) if order_by else df
        )


def ingest_files(
    staging: Staging,
    files: DataFrame,
    record_filter: RecordFilter = RecordFilter(),
    *,
    pages_stand_alone: bool = False,
    tag: str | None = None,
) -> IngestResult:
    """Stage a DataFrame of delivered files: CSV files first, then API pulls, each ordered by id.

    A malformed file is quarantined and fails its own run without affecting other runs.

    Args:
        files: Rows of ``file_id``, ``delivery_id``, ``file_path``, ``source_type`` and ``body``.
            Source types other than ``csv`` and ``json_api`` are ignored.
        pages_stand_alone: Create one run per API page instead of one per delivery.
        tag: Commit tag used to detect replays.
    """
    group_by_delivery = (col("source_type") == "json_api") & lit(not pages_stand_alone)
    files = files.filter(col("source_type").isin("csv", "json_api")).withColumn(
        "run_key", when(group_by_delivery, col("delivery_id")).otherwise(col("file_id"))
    )
    with _track_runs(
        staging, _plan_file_runs(files, API_SOURCE, record_filter)
    ) as active_runs:
        parts = files.withColumns({"part_no": lit(0), "text": col("body")})
        return _stage_files(staging, active_runs, parts, API_SOURCE, record_filter, tag)


@dataclass(frozen=True)
class _ActiveRuns:
    """Runs marked as running in the ledger, and the last record id assigned before they started."""

    runs: DataFrame
    last_record_id: int


@contextmanager
def _track_runs(staging: Staging, planned_runs: DataFrame) -> Iterator[_ActiveRuns]:
    """Record the planned runs as running, and mark them as failed on any error."""
    last_run_id, last_record_id = staging.last_ids()
    initial_columns = {
        "run_id": col("runs_before") + (last_run_id + 1),
        "started_at": _now(),
        "status": lit("running"),
        "last_record_id": lit(last_record_id),
        **dict.fromkeys(
            ("records_extracted", "records_loaded", "records_rejected"), lit(0)
        ),
    }
    with staging.commit() as start_commit:
        record_runs(start_commit, planned_runs.withColumns(initial_columns))
    runs = start_commit.read("ingestion_runs")
    _log.info("ingest: reading the sources of the runs from %d on", last_run_id + 1)
    try:
        yield _ActiveRuns(runs, last_record_id)
    except Exception as error:
        message = str(error) or type(error).__name__
        with staging.commit() as failure_commit:
            record_runs(failure_commit, _mark_runs_finished(runs, lit(0), lit(message)))
        raise IngestError(message) from error


def _mark_runs_finished(
    runs: DataFrame, record_count: Column, error: Column
) -> DataFrame:
    return runs.withColumns(
        {
            "completed_at": _now(),
            "status": when(isnull(error), "success").otherwise("failed"),
            "records_extracted": record_count,
            "records_loaded": record_count,
            "error_message": error,
        }
    )


def _plan_single_run(staging: Staging, source_name: str, source_type: str) -> DataFrame:
    run_df = staging.spark.range(1, numPartitions=1).toDF("runs_before")
    return run_df.withColumns(
        {"source_name": lit(source_name), "source_type": lit(source_type)}
    )


def _plan_file_runs(
    files: DataFrame, api_source: str, record_filter: RecordFilter
) -> DataFrame:
    runs = files.groupBy(*_RUN_KEY_COLUMNS).agg(
        F.min(_source_name(api_source)).alias("source_name"),
        F.min("file_id").alias("first_file_id"),
        lit(record_filter.is_limited).alias("is_limited"),
    )
    return with_preceding_totals(
        runs, _RUN_KEY_COLUMNS, runs_before=RunningTotal(lit(1))
    )


def _source_name(api_source: str) -> Column:
    csv_source = when(col("source_type") == "csv", concat(lit("csv:"), "file_path"))
    return csv_source.otherwise(api_source)


def _ingest_path(
    staging: Staging,
    path: str,
    source_type: str,
    source_name: str,
    record_filter: RecordFilter,
) -> IngestResult:
    try:
        listing = deliveries.list_files(staging.spark, path, source_type)
    except FileNotFoundError:
        with _track_runs(staging, _plan_single_run(staging, source_name, source_type)):
            raise
    listing = listing.withColumn("run_key", col("delivery_id"))
    with _track_runs(
        staging, _plan_file_runs(listing, source_name, record_filter)
    ) as active_runs:
        parts = deliveries.read_files(listing, path, source_type)
        return _stage_files(staging, active_runs, parts, source_name, record_filter)


def _stage_rows(
    staging: Staging, active_runs: _ActiveRuns, df: DataFrame
) -> IngestResult:
    run = active_runs.runs.first()
    records = serialize_rows(df).withColumns(
        {
            "id": generate_ids_after(lit(active_runs.last_record_id).cast("bigint")),
            "run_id": lit(run.run_id),
            "source": lit(run.source_name),
            "ingested_at": _now(),
        }
    )
    with staging.commit() as commit:
        commit.write("raw_studies", with_lookup_id(records))
        record_count, max_id = (
            commit.read("raw_studies").agg(count("*"), F.max("id")).first()
        )
        runs = active_runs.runs.withColumn(
            "last_record_id", lit(max_id or active_runs.last_record_id)
        )
        _record_results(commit, _mark_runs_finished(runs, lit(record_count), lit(None)))
    return _read_ingest_result(commit)


def _stage_files(
    staging: Staging,
    active_runs: _ActiveRuns,
    parts: DataFrame,
    api_source: str,
    record_filter: RecordFilter,
    tag: str | None = None,
) -> IngestResult:
    """Stage files, parsing each part once and computing cross-part totals from per-part stats."""
    with temporary_folder(staging.spark) as temp_dir, staging.commit(tag) as commit:
        parsed = materialize(_parse_file_parts(parts, record_filter), temp_dir)
        part_stats = materialize(
            _compute_part_stats(parsed, active_runs, record_filter.max_records),
            temp_dir,
        )
        file_log = _build_file_log(part_stats)
        malformed_files = materialize(
            file_log.filter(isnotnull("error_message")), temp_dir
        )
        # Reread the source files only if a malformed file's full text has to be quarantined.
        raw_parts = parts.limit(0) if malformed_files.isEmpty() else parts
        outputs = {
            "raw_studies": _assign_record_ids(parsed, part_stats, api_source),
            "ingested_files": file_log,
            "quarantined_files": malformed_files,
            "quarantined_parts": raw_parts.join(
                malformed_files.select("file_id", "run_id"), "file_id"
            ),
        }
        write_tasks = [
            partial(commit.write, table, df) for table, df in outputs.items()
        ]
        write_tasks.append(
            partial(
                _record_results, commit, _finalize_runs(active_runs.runs, part_stats)
            )
        )
        run_concurrently(staging.spark, write_tasks)
    return _read_ingest_result(commit)


def _parse_file_parts(parts: DataFrame, record_filter: RecordFilter) -> DataFrame:
    """Return each file part with its ``selected`` records or its ``error_message``."""
    is_csv = col("source_type") == "csv"
    parsed = csv_exports.with_payloads(parts.filter(is_csv)).unionByName(
        api_pages.with_payloads(parts.filter(col("source_type") == "json_api"))
    )
    indexed_records = transform(
        "payloads",
        lambda text, index: struct(index.alias("index"), text.alias("payload")),
    )
    selected = F.filter(
        indexed_records, lambda record: record_filter.admits(record["payload"])
    )
    return parsed.select(
        *_PART_KEY_COLUMNS,
        "delivery_id",
        "file_path",
        *_RUN_KEY_COLUMNS,
        "error_message",
        array_size("payloads").alias("n_found"),
        selected.alias("selected"),
    ).withColumn("n_selected", array_size("selected"))


def _compute_part_stats(
    parsed: DataFrame, active_runs: _ActiveRuns, max_records: int | None
) -> DataFrame:
    """Compute each part's run, number of ``records`` to stage, and id and record number offsets."""
    file_error = concat_ws(": ", "file_path", "error_message")
    run_errors = (
        parsed.filter(isnotnull("error_message"))
        .groupBy(*_RUN_KEY_COLUMNS)
        .agg(
            min_by(file_error, struct("file_id", _csv_error_rank())).alias("run_error")
        )
    )
    runs = active_runs.runs.select(*_RUN_KEY_COLUMNS, "run_id", "source_name").join(
        run_errors, _RUN_KEY_COLUMNS, "left"
    )
    parts = join_aggregate(parsed.drop("selected"), runs, _RUN_KEY_COLUMNS)
    record_count = when(isnull("run_error"), col("n_selected")).otherwise(0)
    parts_with_offsets = with_preceding_totals(
        parts,
        ["run_id", *_PART_KEY_COLUMNS],
        found_before=RunningTotal(col("n_found"), per=("run_id",)),
        wanted_before=RunningTotal(record_count),
    )
    if max_records is not None:
        record_count = least(
            record_count, greatest(max_records - col("wanted_before"), lit(0))
        )
    return parts_with_offsets.withColumns(
        {
            "records": record_count,
            "id_before": col("wanted_before") + active_runs.last_record_id,
        }
    )


def _build_file_log(part_stats: DataFrame) -> DataFrame:
    """Aggregate part statistics into one row per file."""
    files = part_stats.groupBy(
        "file_id", "run_id", "file_path", "source_type", "run_error"
    ).agg(
        F.sum("records").alias("records"),
        min_by("error_message", _csv_error_rank()).alias("error_message"),
    )
    status = when(isnotnull("error_message"), "quarantined")
    status = status.when(isnotnull("run_error"), "skipped")
    return files.withColumn("status", status.otherwise("staged"))


def _csv_error_rank() -> Column:
    return array_position(lit(list(csv_exports.CSV_ERRORS)), col("error_message"))


def _assign_record_ids(
    parsed: DataFrame, part_stats: DataFrame, api_source: str
) -> DataFrame:
    # Select only numeric columns so the offsets stay small enough to broadcast with many files.
    offsets = part_stats.select(
        *_PART_KEY_COLUMNS, "run_id", "records", "id_before", "found_before"
    )
    parts = parsed.join(offsets.filter("records > 0"), _PART_KEY_COLUMNS)
    records_to_stage = F.slice("selected", 1, col("records").cast("int"))
    records = parts.select(
        "*", posexplode(records_to_stage).alias("offset", "record")
    ).select(
        (col("id_before") + col("offset") + 1).alias("id"),
        "run_id",
        _source_name(api_source).alias("source"),
        "record.payload",
        _now().alias("ingested_at"),
        "delivery_id",
        "file_id",
        (col("found_before") + col("record.index") + 1).alias("record_no"),
    )
    return with_lookup_id(records)


def _finalize_runs(runs: DataFrame, part_stats: DataFrame) -> DataFrame:
    run_stats = part_stats.groupBy("run_id").agg(
        F.sum("records").alias("records"),
        F.max("run_error").alias("run_error"),
        F.max(col("id_before") + col("records")).alias("last_record_id"),
    )
    runs_with_stats = runs.drop("last_record_id").join(run_stats, "run_id")
    return _mark_runs_finished(runs_with_stats, col("records"), col("run_error"))


def _record_results(commit: Commit, runs: DataFrame) -> None:
    record_runs(commit, runs.withColumn("staged_in", lit(commit.version)))


def _read_ingest_result(commit: Commit) -> IngestResult:
    runs = commit.read("ingestion_runs")
    if _log.isEnabledFor(logging.INFO):
        failed_count = count_if(col("status") == "failed")
        counts = runs.agg(
            zeroifnull(F.sum("records_loaded")), count("*"), failed_count
        ).first()
        _log.info("ingest: staged %d records in %d runs, of which %d failed", *counts)
    return IngestResult(runs, commit.read("raw_studies"))


def _now() -> Column:
    return lit(datetime.now(UTC))
