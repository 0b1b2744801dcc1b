"""Jobs that preview the effect of each cleaning rule on ``external_trials``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from studylake.operators import cleaning
from studylake.sources.tables import read_table


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Trim whitespace from titles and convert blank titles to null."""
    title_columns = ("brief_title", "official_title")
    return cleaning.trim_text(
        _read_trials(spark, folder, *title_columns), *title_columns
    )


def clean_study_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw and normalized study IDs, flagging missing and malformed ones."""
    ids = _read_trials(spark, folder, "nct_id").selectExpr(
        "record_id", "nct_id AS raw_id", "nct_id"
    )
    return _rename_issue_column(cleaning.normalize_study_ids(ids, "nct_id"), "nct_id")


def clean_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the three study dates, flagging imputed and unparseable values."""
    date_columns = ("start_date", "primary_completion_date", "completion_date")
    return cleaning.parse_dates(
        _read_trials(spark, folder, *date_columns), *date_columns
    ).selectExpr(
        "record_id",
        "start_date",
        "start_date_issue AS start_issue",
        "primary_completion_date",
        "primary_completion_date_issue AS primary_issue",
        "completion_date",
        "completion_date_issue AS completion_issue",
    )


def clean_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """Parse enrollment counts as non-negative integers, flagging invalid values."""
    enrollments = cleaning.parse_enrollments(
        _read_trials(spark, folder, "enrollment"), "enrollment"
    )
    return _rename_issue_column(enrollments, "enrollment")


def clean_phases(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize phase spellings and combinations to canonical labels."""
    return cleaning.normalize_phases(_read_trials(spark, folder, "phase"), "phase")


def clean_enums(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize study type and status to canonical enum values."""
    enum_columns = ("study_type", "overall_status")
    return cleaning.normalize_enums(
        _read_trials(spark, folder, *enum_columns), *enum_columns
    )


def clean_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Convert minimum ages to years, flagging unparseable values."""
    ages = cleaning.parse_ages(
        _read_trials(spark, folder, "minimum_age"), "minimum_age"
    )
    return _rename_issue_column(ages, "minimum_age").withColumnRenamed(
        "minimum_age", "age_years"
    )


def clean_sex_and_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the eligible sex to a code and parse ``healthy_volunteers`` as a boolean."""
    normalized = cleaning.normalize_sexes(
        _read_trials(spark, folder, "sex", "healthy_volunteers"), "sex"
    )
    parsed = cleaning.parse_flags(normalized, "healthy_volunteers")
    return parsed.select("record_id", "sex", "sex_issue", "healthy_volunteers")


def title_case_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each condition spelling with its frequency and canonical name."""
    return cleaning.map_canonical_names(
        _read_trials(spark, folder, "conditions"), "conditions"
    )


def split_packed_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the four delimited list columns into ordered items."""
    list_columns = ("conditions", "interventions", "locations", "sponsors")
    return cleaning.explode_delimited_columns(
        _read_trials(spark, folder, *list_columns), "record_id", *list_columns
    )


def extract_age_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the minimum and maximum age from the free-text ``age`` column."""
    ages = cleaning.parse_age_range(_read_trials(spark, folder, "age"), "age")
    return _rename_issue_column(ages, "age").drop("age")


def enforce_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return dates and duration, nulling and flagging completion dates before the start date."""
    date_columns = ("start_date", "completion_date")
    parsed = cleaning.parse_dates(
        _read_trials(spark, folder, *date_columns), *date_columns
    )
    return cleaning.validate_date_order(parsed).select(
        "record_id",
        *date_columns,
        "duration_days",
        col("date_order_issue").alias("issue_type"),
        col("dropped_completion").cast("string").alias("raw_value"),
    )


def _read_trials(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "external_trials").select("record_id", *columns)


def _rename_issue_column(df: DataFrame, column: str) -> DataFrame:
    return df.withColumnRenamed(f"{column}_issue", "issue_type")
