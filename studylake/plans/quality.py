"""Jobs that audit the folder's warehouse and monitor its staging table and run ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from studylake.concurrency import repartition_small_scan
from studylake.jobs import maintain
from studylake.jobs.compact import compact
from studylake.jobs.load import load_records
from studylake.quality import (
    audits,
    duplicates,
    monitoring,
    plausibility,
    rejections,
    vocabulary,
)
from studylake.sources.tables import FolderTables, read_staged, read_table
from studylake.storage.scratch import create_scratch_folder
from studylake.storage.staging import Staging
from studylake.storage.warehouse import Warehouse


def audit_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count the violations of each warehouse check constraint."""
    return audits.count_constraint_violations(FolderTables(spark, folder))


def audit_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate keys, duplicate names and orphaned foreign keys per table."""
    return audits.count_key_violations(FolderTables(spark, folder))


def audit_logs_and_details(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations in the ledger, outcomes, eligibility, staged issues and adverse events."""
    warehouse = Warehouse(
        spark, create_scratch_folder(spark), FolderTables(spark, folder)
    )
    load_records(
        read_staged(spark, folder), warehouse, ["data_quality_issues", "adverse_events"]
    )
    runs = read_table(spark, folder, "ingestion_runs")
    return audits.count_log_and_detail_violations(warehouse.snapshot(), runs)


def cross_field_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Find studies with inconsistent fields or missing values that their status requires."""
    studies = read_table(spark, folder, "studies")
    return plausibility.find_contradictions(studies.select("*", "eligibility.*"))


def enrollment_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find enrollment counts far above those of comparable studies, which are likely typos."""
    return plausibility.enrollment_outliers(read_table(spark, folder, "studies"))


def stale_recruiting_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Find studies marked as recruiting that have not been updated for two years."""
    return plausibility.find_stale_recruiting_studies(
        read_table(spark, folder, "studies")
    )


def duplicate_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Find studies registered under multiple IDs with the same title, lead sponsor and dates."""
    return duplicates.duplicate_registrations(FolderTables(spark, folder))


def similar_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of studies with near-duplicate titles, based on word overlap."""
    return duplicates.find_similar_title_pairs(read_table(spark, folder, "studies"))


def similar_title_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group studies with near-duplicate titles, returning one row per study."""
    return duplicates.similar_title_groups(read_table(spark, folder, "studies"))


def match_unknown_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged country names not in ``countries``, with the closest match for misspellings."""
    countries = read_table(spark, folder, "countries")
    return vocabulary.find_unknown_countries(read_staged(spark, folder), countries)


def map_conditions_to_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Map staged condition names to standard vocabulary terms."""
    terms = read_table(spark, folder, "vocabulary")
    return vocabulary.match_condition_terms(read_staged(spark, folder), terms)


def map_partner_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Map the partner registry's free-text conditions to standard vocabulary terms."""
    records = repartition_small_scan(read_table(spark, folder, "partner_studies"), "id")
    return vocabulary.match_condition_terms(
        records, read_table(spark, folder, "vocabulary")
    )


def review_rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Match each rejected record to its most likely study, flagging studies that are missing."""
    return rejections.review(
        read_staged(spark, folder), read_table(spark, folder, "studies")
    )


def run_quality_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accepted, rejected and issue counts, duration and throughput per staged run."""
    runs = read_table(spark, folder, "ingestion_runs")
    return monitoring.compute_run_stats(read_staged(spark, folder), runs)


def run_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect runs that failed, are stuck, loaded no records or loaded far fewer than usual."""
    return monitoring.run_alerts(read_table(spark, folder, "ingestion_runs"))


def reconcile_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the run ledger's record counts with the staging table."""
    runs = read_table(spark, folder, "ingestion_runs")
    return monitoring.reconcile_runs(runs, read_table(spark, folder, "raw_studies"))


def payload_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile schema drift: the payload keys that each source sends and their fill rates."""
    return monitoring.profile_schema_drift(read_staged(spark, folder))


def compact_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate payloads into a new staging table; return each row's first ID and copy count."""
    seed = {"raw_studies": read_table(spark, folder, "raw_studies")}
    compacted = Staging(spark, create_scratch_folder(spark))
    compact(Staging(spark, create_scratch_folder(spark), seed), compacted)
    return compacted.records().select("id", "run_id", "first_id", "copies")


def repair_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Write a warehouse copy without constraint violations; return removed row counts by reason."""
    repaired = Warehouse(spark, create_scratch_folder(spark))
    maintain.repair_warehouse(FolderTables(spark, folder), repaired)
    removed = repaired.read("removed_rows").groupBy("table_name", "nct_id", "reason")
    return removed.agg(count("*").alias("removed"))
