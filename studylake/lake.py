"""Entry point for all pipeline stages: ingest, validate, process, report and maintenance."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from studylake.analytics.reports import DEFAULT_TOP_N, run_reports
from studylake.concurrency import repartition_small_scan
from studylake.jobs import ingest, load, maintain
from studylake.jobs.validate import validate
from studylake.quality import audits
from studylake.sources.database import ParallelRead
from studylake.storage.staging import Staging
from studylake.storage.store import Tables
from studylake.storage.warehouse import Warehouse


class StudyLake:
    """Facade over a staging area, a warehouse and the pipeline stages between them.

    Stages raise on failure. A malformed file fails only its own run, which is then listed by
    :meth:`~studylake.jobs.ingest.IngestResult.failures`.
    """

    def __init__(self, staging: Staging, warehouse: Warehouse):
        self.staging = staging
        self.warehouse = warehouse

    @classmethod
    def open(
        cls, spark: SparkSession, staging_path: str, warehouse_path: str
    ) -> "StudyLake":
        """Open the lake at the given paths, which need not exist yet."""
        return cls(Staging(spark, staging_path), Warehouse(spark, warehouse_path))

    def create(self, initial_data: Tables | None = None) -> None:
        """Create missing tables, empty or from ``initial_data``; existing tables are unchanged."""
        self.staging.create(initial_data)
        self.warehouse.create(initial_data)

    def ingest_csv(self, path: str) -> ingest.IngestResult:
        """Stage a CSV file, or all files under a folder recursively."""
        return ingest.ingest_csv(self.staging, path)

    def ingest_api(self, folder: str, incremental: bool = False) -> ingest.IngestResult:
        """Stage all studies in a folder of API pages, or only those earlier pulls did not cover."""
        return ingest.ingest_api(self.staging, folder, incremental)

    def search_api(
        self,
        folder: str,
        condition: str | None = None,
        max_records: int | None = ingest.DEFAULT_MAX_RECORDS,
    ) -> ingest.IngestResult:
        """Stage the first ``max_records`` studies matching a condition from a folder of API pages."""
        return ingest.search_api(self.staging, folder, condition, max_records)

    def ingest_sql(
        self,
        url: str | Sequence[str],
        query: str,
        parallel: ParallelRead | None = None,
        options: Mapping[str, str] | None = None,
    ) -> ingest.IngestResult:
        """Stage the results of a query on an external database, or on each of its shards."""
        return ingest.ingest_sql(self.staging, url, query, parallel, options)

    def ingest_files(self, files_df: DataFrame) -> ingest.IngestResult:
        """Stage a DataFrame of delivered CSV files and API pages."""
        return ingest.ingest_files(self.staging, files_df)

    def ingest_rows(
        self, df: DataFrame, order_by: Sequence[str] = ()
    ) -> ingest.IngestResult:
        """Stage rows that were already fetched from a database."""
        return ingest.ingest_rows(self.staging, df, order_by)

    def validate(self, run_id: int | None = None) -> DataFrame:
        """Count what a load of one run, or of all staged records, would accept, reject and log."""
        return validate(repartition_small_scan(self.staging.records(run_id), "id"))

    def process(self, run_id: int | None = None) -> load.LoadStats:
        """Clean one run, or all staged records, and merge the result into the warehouse."""
        return load.process(self.staging, self.warehouse, run_id)

    def report(
        self, name: str | None = None, top_n: int = DEFAULT_TOP_N
    ) -> dict[str, DataFrame]:
        """Run the named report, or all six, against a consistent snapshot of the warehouse."""
        return run_reports(self.warehouse.snapshot(), name, top_n)

    def audit(self) -> dict[str, DataFrame]:
        """Count value, key and referential integrity violations without modifying any data."""
        tables = self.warehouse.snapshot()
        return {
            "values": audits.count_constraint_violations(tables),
            "keys": audits.count_key_violations(tables),
            "logs and details": audits.count_log_and_detail_violations(
                tables, self.staging.runs()
            ),
        }

    def compact(self) -> None:
        """Compact the increments written by loads into full tables."""
        maintain.compact_warehouse(self.warehouse)

    def prune_issues(self) -> None:
        """Archive duplicate issue log entries and those for superseded records."""
        maintain.prune_issue_log(self.staging, self.warehouse)

    def repair(self, target_path: str) -> "StudyLake":
        """Return a lake backed by a new warehouse that contains only the valid rows."""
        repaired = Warehouse(self.warehouse.spark, target_path)
        maintain.repair_warehouse(self.warehouse.snapshot(), repaired)
        return StudyLake(self.staging, repaired)
