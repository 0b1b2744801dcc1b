"""Run pipeline stages as commands, e.g. from a scheduler. The exit code is 1 if a stage fails."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from studylake.analytics.reports import DEFAULT_TOP_N, REPORTS
from studylake.jobs.ingest import DEFAULT_MAX_RECORDS, IngestResult
from studylake.lake import StudyLake
from studylake.session import build_session
from studylake.sources.database import ParallelRead
from studylake.sources.tables import FolderTables

_log = logging.getLogger("studylake")
_MAX_PRINTED_RUNS = 1000


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.WARNING if options.quiet else logging.INFO)
    lake = StudyLake.open(build_session(), options.staging, options.warehouse)
    try:
        return options.run(lake, options) or 0
    except (OSError, RuntimeError, ValueError, PySparkException) as error:
        _log.error("%s failed: %s", options.command, error)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="studylake", description=__doc__)
    parser.add_argument("--staging", required=True, help="folder of the staging area")
    parser.add_argument("--warehouse", required=True, help="folder of the warehouse")
    parser.add_argument("--quiet", action="store_true", help="do not log progress")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    init = add_command("init", _init)
    init.add_argument(
        "--from-tables", help="start from a folder of <table>.parquet files"
    )

    add_command("ingest-csv", _ingest_csv).add_argument(
        "path", help="a CSV file or a folder of them"
    )

    api = add_command("ingest-api", _ingest_api)
    search = add_command("search-api", _search_api)
    for api_parser in (api, search):
        api_parser.add_argument(
            "folder", help="page files whose names sort in page order"
        )
    api.add_argument(
        "--incremental", action="store_true", help="skip what earlier pulls covered"
    )
    search.add_argument(
        "--condition", help="keep studies with a condition that contains this text"
    )
    search.add_argument(
        "--max-records", type=int, default=DEFAULT_MAX_RECORDS, help="0 keeps all"
    )

    sql = add_command("ingest-sql", _ingest_sql)
    sql.add_argument("url", help="JDBC URL")
    sql.add_argument("query")
    sql.add_argument(
        "--split-by", help="numeric or time column by which to read in parallel"
    )
    sql.add_argument("--connections", type=int, default=8)

    for name, handler in (("validate", _validate), ("process", _process)):
        add_command(name, handler).add_argument(
            "--run-id", type=int, help="limit it to one run"
        )

    report = add_command("report", _report)
    report.add_argument("--name", choices=list(REPORTS))
    report.add_argument(
        "--top", type=int, default=DEFAULT_TOP_N, help="length of the ranked lists"
    )

    for name, handler in (
        ("audit", _audit),
        ("compact", _compact),
        ("prune-issues", _prune_issues),
    ):
        add_command(name, handler)
    add_command("repair", _repair).add_argument(
        "target", help="new folder for the sound warehouse"
    )
    return parser


def _init(lake: StudyLake, options: argparse.Namespace) -> None:
    """Create any missing tables."""
    folder = options.from_tables
    lake.create(
        FolderTables.all_present(lake.warehouse.spark, folder) if folder else None
    )


def _ingest_csv(lake: StudyLake, options: argparse.Namespace) -> int:
    """Stage CSV exports."""
    return _show_runs(lake.ingest_csv(options.path))


def _ingest_api(lake: StudyLake, options: argparse.Namespace) -> int:
    """Stage the stored pages of one API pull."""
    return _show_runs(lake.ingest_api(options.folder, options.incremental))


def _search_api(lake: StudyLake, options: argparse.Namespace) -> int:
    """Stage the first N studies of an API pull that match a medical condition."""
    limit = options.max_records or None
    return _show_runs(lake.search_api(options.folder, options.condition, limit))


def _ingest_sql(lake: StudyLake, options: argparse.Namespace) -> int:
    """Stage the result of a database query."""
    parallel_read = (
        ParallelRead(options.split_by, options.connections)
        if options.split_by
        else None
    )
    return _show_runs(lake.ingest_sql(options.url, options.query, parallel_read))


def _validate(lake: StudyLake, options: argparse.Namespace) -> None:
    """Show what a load would accept, reject and log, without writing."""
    _show_all_rows(lake.validate(options.run_id))


def _process(lake: StudyLake, options: argparse.Namespace) -> None:
    """Clean staged records and merge them into the warehouse."""
    stats = lake.process(options.run_id)
    print(
        f"{stats.loaded} loaded, {stats.rejected} rejected, {stats.issues} issues logged"
    )


def _report(lake: StudyLake, options: argparse.Namespace) -> None:
    """Print one report or all six."""
    for name, report_df in lake.report(options.name, options.top).items():
        print(REPORTS[name].title)
        _show_all_rows(report_df)


def _audit(lake: StudyLake, options: argparse.Namespace) -> None:
    """Count violations of each integrity rule in the warehouse and the run ledger."""
    for findings_df in lake.audit().values():
        _show_all_rows(findings_df)


def _compact(lake: StudyLake, options: argparse.Namespace) -> None:
    """Compact the warehouse's incremental writes and print the folders that can be deleted."""
    lake.compact()
    for folder in lake.warehouse.superseded_folders():
        print(folder)


def _prune_issues(lake: StudyLake, options: argparse.Namespace) -> None:
    """Archive duplicate and superseded entries of the issue log."""
    lake.prune_issues()


def _repair(lake: StudyLake, options: argparse.Namespace) -> None:
    """Copy the warehouse without rows that violate integrity rules, and count the removed rows."""
    removed_df = lake.repair(options.target).warehouse.read("removed_rows")
    _show_all_rows(
        removed_df.groupBy("table_name", "reason")
        .count()
        .orderBy("table_name", "reason")
    )


def _show_all_rows(df: DataFrame) -> None:
    arrow_table = df.toArrow()
    df.sparkSession.createDataFrame(arrow_table).show(
        arrow_table.num_rows, truncate=False
    )


def _show_runs(result: IngestResult) -> int:
    """Print the runs, failures first, and return the exit code.

    Output is capped at ``_MAX_PRINTED_RUNS`` rows; the run ledger has the full list.
    """
    columns = ("run_id", "source_name", "status", "records_loaded", "error_message")
    result.runs.select(*columns).orderBy("status", "run_id").show(
        _MAX_PRINTED_RUNS, truncate=False
    )
    return 0 if result.failures().isEmpty() else 1
