"""Jobs that load ``raw_studies`` into a copy of the folder's warehouse, in full or per table."""

from contextlib import suppress
from dataclasses import asdict
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from studylake.jobs.load import load_records
from studylake.jobs.validate import validate
from studylake.lake import StudyLake
from studylake.operators.keys import max_value_subquery
from studylake.sources.tables import (
    FolderTables,
    read_landing_files,
    read_staged,
    read_table,
)
from studylake.storage.scratch import create_scratch_folder
from studylake.storage.staging import Staging
from studylake.storage.store import Tables
from studylake.storage.warehouse import (
    BUSINESS_TABLES,
    CHILD_TABLES,
    NAME_TABLES,
    Warehouse,
)

# Use fixed timestamps instead of the current time to keep job output deterministic.
DEFAULT_JOB_TIME = datetime(2026, 3, 1, tzinfo=UTC)
DEFAULT_INCREMENT_START = datetime(2025, 1, 1, tzinfo=UTC)

_CHILD_COUNT_TABLES = {
    "n_conditions": "study_conditions",
    "n_sponsors": "study_sponsors",
    "n_sites": "study_locations",
    "n_interventions": "interventions",
}


def validate_staged(
    spark: SparkSession, folder: str, run_id: int | None = None
) -> DataFrame:
    """Count valid and rejected records, and issues by field and type, without writing anything."""
    staged = read_staged(spark, folder)
    return validate(
        staged if run_id is None else staged.filter(col("run_id") == run_id)
    )


def process_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Load all staged records; return the load statistics and each table's final row count."""
    lake = _create_lake(spark, folder, BUSINESS_TABLES)
    stats = asdict(lake.process())
    stats_df = spark.range(1, numPartitions=1).withColumns(
        {k: lit(n) for k, n in stats.items()}
    )
    tables = lake.warehouse.snapshot()
    row_counts = (
        tables[table].agg(lit(table), F.count("*")) for table in BUSINESS_TABLES
    )
    return reduce(
        DataFrame.union, row_counts, stats_df.unpivot([], list(stats), "item", "n")
    )


def process_one_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load only the run with the most records; return its statistics and updated ledger count."""
    run_counts = read_table(spark, folder, "raw_studies").groupBy("run_id").count()
    run_id = run_counts.agg(max_by("run_id", struct("count", "run_id"))).first()[0]
    lake = _create_lake(spark, folder, BUSINESS_TABLES, with_ledger=True)
    stats = asdict(lake.process(run_id))
    ledger_entry = lake.staging.runs().filter(col("run_id") == run_id)
    summary = lake.warehouse.read("studies").agg(
        lit(run_id).cast("bigint").alias("run_id"),
        *(lit(count).cast("bigint").alias(name) for name, count in stats.items()),
        count_if(col("load_action") == "inserted").alias("studies_inserted"),
        count_if(col("load_action") == "updated").alias("studies_updated"),
    )
    ledger_rejected = ledger_entry.select("records_rejected").scalar()
    return summary.filter(isnotnull("run_id")).withColumn(
        "ledger_rejected", ledger_rejected
    )


def process_resume_after_stop(
    spark: SparkSession,
    folder: str,
    increment_start: datetime = DEFAULT_INCREMENT_START,
) -> DataFrame:
    """Simulate failure recovery: load two increments, interrupt the second and retry it.

    Returns each study with the increment that last loaded it (0 for none) and its child row counts.
    """

    def interrupt_load(table: str) -> None:
        raise InterruptedError(f"cancelled after writing {table}")

    warehouse = _create_warehouse(spark, folder, *BUSINESS_TABLES)
    staged = read_staged(spark, folder)
    is_second_increment = col("ingested_at") >= lit(increment_start)
    load_records(staged.filter(~is_second_increment), warehouse)
    with suppress(InterruptedError):
        load_records(
            staged.filter(is_second_increment), warehouse, on_written=interrupt_load
        )
    load_records(staged.filter(is_second_increment), warehouse)

    is_unchanged = col("load_action") == "kept"
    last_increment = when(isnull("staged_id"), 0).when(is_unchanged, 1).otherwise(2)
    return _with_row_counts(warehouse.snapshot(), _CHILD_COUNT_TABLES).select(
        "nct_id",
        last_increment.alias("last_call"),
        "overall_status",
        "enrollment",
        *_CHILD_COUNT_TABLES,
    )


def rebuild_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load staging into an empty warehouse twice; return each study with its row counts.

    The load is idempotent except for the append-only issue log.
    """
    lake = _create_lake(spark, folder, stored_tables=())
    for _ in range(2):
        lake.warehouse.create()
        lake.process()
    count_tables = {**_CHILD_COUNT_TABLES, "n_outcomes": "outcomes"}
    extra_count_tables = {
        "n_eligibility": "eligibility",
        "n_logged_issues": "data_quality_issues",
    }
    return _with_row_counts(
        lake.warehouse.snapshot(), count_tables | extra_count_tables
    ).selectExpr(
        "nct_id",
        "brief_title",
        *count_tables,
        "n_eligibility > 0 AS has_eligibility",
        "n_logged_issues",
    )


def sources_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run end to end: ingest files and database rows, load them and build the completion report."""
    lake = StudyLake.open(
        spark, create_scratch_folder(spark), create_scratch_folder(spark)
    )
    lake.ingest_files(read_landing_files(spark, folder))
    sort_columns = ("record_id", "overall_status", "interventions")
    lake.ingest_rows(read_table(spark, folder, "external_trials"), sort_columns)
    lake.process()
    return lake.report("completion")["completion"]


def reject_unusable(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine records without a valid ID or a title; return each with its rejection reason."""
    rejected = _load_tables(spark, folder, "rejected_records")["rejected_records"]
    return rejected.select(
        "id", "run_id", "nct_id", "field_name", "issue_type", "raw_value"
    )


def quality_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Append every data quality issue to a new issue log, and return the log."""
    return _load_tables(spark, folder, "data_quality_issues")[
        "data_quality_issues"
    ].selectExpr(
        "staged_id AS id",
        "field_name",
        "issue_type",
        "staged_run_id AS run_id",
        "nct_id",
        "raw_value",
        "action",
    )


def upsert_studies(
    spark: SparkSession, folder: str, job_time: datetime = DEFAULT_JOB_TIME
) -> DataFrame:
    """Upsert each study's latest accepted record into ``studies``, and return that table."""
    warehouse = _create_warehouse(spark, folder, "studies")
    load_records(read_staged(spark, folder), warehouse, ["studies"], job_time=job_time)
    return warehouse.read("studies").drop("staged_id", "source")


def merge_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new condition names; return the table with pre-existing IDs marked."""
    return _merge_name_table(spark, folder, "conditions", "condition_id")


def merge_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new country names; return the table with pre-existing IDs marked."""
    return _merge_name_table(spark, folder, "countries", "country_id")


def merge_sponsors(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new sponsors and backfill agency classes; return the table with pre-existing IDs."""
    return _merge_name_table(spark, folder, "sponsors", "sponsor_id", "agency_class")


def link_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the study-condition bridge table; return its rows with condition names."""
    tables = _load_tables(spark, folder, "conditions", "study_conditions")
    links = tables["study_conditions"].join(tables["conditions"], "condition_id")
    return links.select("nct_id", "name").distinct()


def link_sponsors(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the study-sponsor bridge table; return its rows with sponsor names and roles."""
    tables = _load_tables(spark, folder, "sponsors", "study_sponsors")
    links = tables["study_sponsors"].join(tables["sponsors"], "sponsor_id")
    return links.select("nct_id", "name", "role").distinct()


def link_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the study sites; return them with country names and the IDs of retained rows."""
    tables = _load_tables(spark, folder, "countries", "study_locations")
    existing = read_table(spark, folder, "study_locations")
    sites = _with_existing_id(tables["study_locations"], existing, "location_id")
    return sites.join(tables["countries"], "country_id", "left").selectExpr(
        "nct_id", "facility", "city", "state", "name AS country", "kept_id"
    )


def replace_children(spark: SparkSession, folder: str) -> DataFrame:
    """Replace all child rows of reloaded studies; return the resulting interventions."""
    tables = _load_tables(spark, folder, *NAME_TABLES, *CHILD_TABLES)
    existing = read_table(spark, folder, "interventions")
    return _with_existing_id(tables["interventions"], existing, "intervention_id").drop(
        "intervention_id"
    )


def load_adverse_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``adverse_events`` from the results section of each study's latest accepted record."""
    return _load_tables(spark, folder, "adverse_events")["adverse_events"].drop(
        "adverse_event_id"
    )


def _create_warehouse(
    spark: SparkSession, folder: str, *stored_tables: str
) -> Warehouse:
    seed = FolderTables(spark, folder, stored_tables)
    return Warehouse(spark, create_scratch_folder(spark), seed)


def _create_lake(
    spark: SparkSession,
    folder: str,
    stored_tables: tuple[str, ...],
    with_ledger: bool = False,
) -> StudyLake:
    seed = {"raw_studies": read_table(spark, folder, "raw_studies")}
    if with_ledger:
        seed["ingestion_runs"] = read_table(spark, folder, "ingestion_runs")
    staging = Staging(spark, create_scratch_folder(spark), seed)
    return StudyLake(staging, _create_warehouse(spark, folder, *stored_tables))


def _load_tables(spark: SparkSession, folder: str, *tables: str) -> Tables:
    warehouse = _create_warehouse(
        spark, folder, *(name for name in tables if name in BUSINESS_TABLES)
    )
    load_records(read_staged(spark, folder), warehouse, tables)
    return warehouse.snapshot()


def _merge_name_table(
    spark: SparkSession, folder: str, table: str, key: str, *attributes: str
) -> DataFrame:
    loaded = _load_tables(spark, folder, table)[table]
    merged = _with_existing_id(loaded, read_table(spark, folder, table), key)
    return merged.select(
        "name", key, "kept_id", *attributes, isnull("kept_id").alias("is_new")
    )


def _with_existing_id(loaded: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Add ``kept_id`` for pre-existing rows. New IDs are always higher, so no join is needed."""
    return loaded.withColumn(
        "kept_id", when(col(key) <= max_value_subquery(existing, key), col(key))
    )


def _with_row_counts(tables: Tables, count_tables: dict[str, str]) -> DataFrame:
    """Return the studies with a per-study row count column for each table in ``count_tables``."""
    tagged_dfs = (
        tables[name].select("nct_id", lit(name).alias("table"))
        for name in count_tables.values()
    )
    count_exprs = (
        count_if(col("table") == table).alias(name)
        for name, table in count_tables.items()
    )
    study_counts = (
        reduce(DataFrame.union, tagged_dfs).groupBy("nct_id").agg(*count_exprs)
    )
    return (
        tables["studies"]
        .join(study_counts, "nct_id", "left")
        .fillna(0, list(count_tables))
    )
