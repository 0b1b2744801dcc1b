"""Jobs that read the files in ``landing_files`` and ingest them into a new staging area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from studylake.jobs.ingest import RecordFilter, ingest_files
from studylake.operators.payloads import with_top_level_values
from studylake.sources import api_pages, csv_exports
from studylake.sources.tables import read_landing_files, read_table
from studylake.storage.scratch import create_scratch_folder
from studylake.storage.staging import Staging


def scan_csv_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Read every cell of the valid CSV files as a string, with missing-value tokens as nulls."""
    return csv_exports.read_cells(read_landing_files(spark, folder, "csv"))


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each CSV header with its normalized name and whether a later column shadows it."""
    return csv_exports.read_headers(read_landing_files(spark, folder, "csv"))


def ingest_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the CSV files; return each record with its counts of keys and populated values."""
    staged = ingest_files(
        _create_staging(spark), read_landing_files(spark, folder, "csv")
    ).records
    return with_top_level_values(staged).selectExpr(
        "file_id", "int(record_no)", "source", "nct_id", "n_keys", "n_filled", "payload"
    )


def ingest_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stage every study from the valid API pulls, unchanged and in page order."""
    staged = ingest_files(
        _create_staging(spark), read_landing_files(spark, folder, "json_api")
    ).records
    return staged.selectExpr(
        "delivery_id", "int(record_no)", "file_id", "source", "nct_id", "payload"
    )


def ingest_api_by_condition(
    spark: SparkSession, folder: str, condition: str = "fever", max_records: int = 500
) -> DataFrame:
    """Stage the first studies matching ``condition``; return each with its matched condition."""
    record_filter = RecordFilter(condition=condition, max_records=max_records)
    pages = read_landing_files(spark, folder, "json_api")
    return ingest_files(_create_staging(spark), pages, record_filter).records.select(
        "delivery_id",
        col("record_no").cast("int"),
        "nct_id",
        api_pages.matching_condition(col("payload"), condition).alias(
            "matched_condition"
        ),
    )


def ingest_updated_since(spark: SparkSession, folder: str) -> DataFrame:
    """Stage only records posted since the last successful API run in ``ingestion_runs``."""
    seed = {"ingestion_runs": read_table(spark, folder, "ingestion_runs")}
    staging = Staging(spark, create_scratch_folder(spark), seed)
    record_filter = RecordFilter(updated_since=staging.last_api_pull_date())
    return ingest_files(
        staging, read_landing_files(spark, folder, "json_api"), record_filter
    ).records.select(
        "delivery_id",
        col("record_no").cast("int"),
        "nct_id",
        api_pages.posted_date(col("payload")).alias("posted_date"),
        lit(record_filter.updated_since).cast("date").alias("since_date"),
    )


def ingest_run_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all files; return the run ledger, with one row per CSV file and API pull."""
    staging = _create_staging(spark)
    ingest_files(staging, read_landing_files(spark, folder))
    return staging.runs().selectExpr(
        "first_file_id",
        "run_id",
        "source_name",
        "source_type",
        "status",
        "int(records_extracted)",
        "int(records_loaded)",
        "int(records_rejected)",
        "error_message",
    )


def _create_staging(spark: SparkSession) -> Staging:
    return Staging(spark, create_scratch_folder(spark))
