"""Jobs that build the standard reports from the folder's warehouse."""

from pyspark.sql import DataFrame, SparkSession

from studylake.analytics import reports
from studylake.sources.tables import FolderTables


def report_type_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Count studies per type and phase, with each group's share of all studies."""
    return reports.build_type_phase_report(FolderTables(spark, folder))


def report_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most studied conditions, with their share of all studies."""
    return reports.conditions(FolderTables(spark, folder))


def report_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute study completion rates per intervention type."""
    return reports.build_completion_report(FolderTables(spark, folder))


def report_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten countries by study count, with their site counts."""
    return reports.build_geography_report(FolderTables(spark, folder))


def report_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and exact median duration and the start date range per phase."""
    return reports.build_timeline_report(FolderTables(spark, folder))


def report_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize enrollment per study status."""
    return reports.build_enrollment_report(FolderTables(spark, folder))


def report_all(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """Run all six reports and return one summary row for each."""
    return reports.summarize_reports(
        reports.run_reports(FolderTables(spark, folder), top=top)
    )
