"""Analytics jobs over the folder's staged history and warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from studylake.analytics import estimates, history, landscape, safety, sponsors
from studylake.jobs.export import export_documents
from studylake.jobs.load import load_records
from studylake.sources.tables import FolderTables, read_staged, read_table
from studylake.storage.scratch import create_scratch_folder
from studylake.storage.warehouse import Warehouse


def study_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each study to its staged record, run and source, flagging stale selected records."""
    return history.build_lineage(read_staged(spark, folder))


def study_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each study's status history with validity periods."""
    return history.build_status_history(read_staged(spark, folder))


def status_at_month_end(spark: SparkSession, folder: str) -> DataFrame:
    """Count studies per status as of the end of each month."""
    return history.count_statuses_by_month(read_staged(spark, folder))


def source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find conflicting values between nested records and flat exports of the same study."""
    return history.source_conflicts(read_staged(spark, folder))


def load_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the old and new values of the study fields that a load would change."""
    return history.find_pending_changes(
        read_staged(spark, folder), read_table(spark, folder, "studies")
    )


def export_study_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write one JSON document per study, for search and dashboards, and return them."""
    output_path = f"{create_scratch_folder(spark)}/documents"
    return export_documents(FolderTables(spark, folder), output_path)


def condition_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of conditions that co-occur in studies, with their lift."""
    return landscape.condition_pairs(FolderTables(spark, folder))


def top_conditions_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most studied conditions in each country."""
    return landscape.top_conditions_by_country(FolderTables(spark, folder))


def active_studies_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count starting, ending and active studies per month and phase."""
    return landscape.monthly_activity(read_table(spark, folder, "studies"))


def competing_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Count the other studies recruiting the same patients in the same country and period."""
    return landscape.competition(FolderTables(spark, folder))


def eligibility_age_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize study eligibility by participant age and sex."""
    studies = read_table(spark, folder, "studies").filter("eligibility IS NOT NULL")
    return landscape.age_coverage(studies.select("overall_status", "eligibility.*"))


def time_to_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Kaplan-Meier curves of time to study completion, per phase."""
    return landscape.completion_curves(read_table(spark, folder, "studies"))


def sponsor_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each lead sponsor's studies, final statuses, enrollment and coverage."""
    return sponsors.summarize_portfolios(FolderTables(spark, folder))


def sponsor_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Group sponsors into connected components, linked by shared studies."""
    return sponsors.find_partner_networks(FolderTables(spark, folder))


def sponsor_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Score sponsors by PageRank over the graph of collaborators and lead sponsors."""
    return sponsors.compute_pagerank(FolderTables(spark, folder))


def sponsor_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster sponsor names that are spelling variants of the same organization."""
    return sponsors.cluster_sponsor_names(FolderTables(spark, folder))


def approx_distinct_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and cumulative distinct study counts per source type."""
    return estimates.estimate_distinct_studies_by_month(
        read_table(spark, folder, "raw_studies")
    )


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of study duration per type and phase."""
    return estimates.estimate_duration_quantiles(FolderTables(spark, folder)["studies"])


def frequent_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Find facility names that account for at least 0.2% of all sites."""
    return estimates.frequent_facilities(read_table(spark, folder, "study_locations"))


def adverse_event_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rate of each staged adverse event per intervention and in other studies."""
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    load_records(
        read_staged(spark, folder), warehouse, ["interventions", "adverse_events"]
    )
    return safety.adverse_event_rates(warehouse.snapshot())
