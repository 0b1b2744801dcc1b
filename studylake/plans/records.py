"""Jobs that expose each step of transforming ``raw_studies`` payloads into cleaned studies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, isnotnull

from studylake.operators.conform import (
    LIST_COLUMNS,
    get_accepted_records,
    conform,
    unnest,
)
from studylake.operators.payloads import (
    TEXT_FIELDS,
    layout,
    raw,
    with_lookup_id,
    with_raw_fields,
)
from studylake.schemas import STUDY_FIELDS
from studylake.sources.tables import read_staged


def extract_study_id(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the lookup ID from each payload and flag mismatches with the stored ID."""
    staged = read_staged(spark, folder).withColumnRenamed("nct_id", "stored_id")
    return with_lookup_id(staged).selectExpr(
        "id", "nct_id", "stored_id", "nct_id IS DISTINCT FROM stored_id AS differs"
    )


def detect_format(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each record as nested (``api``) or flat (``csv``) based only on its payload."""
    return with_raw_fields(read_staged(spark, folder), []).select(
        "id", layout().alias("layout")
    )


def resolve_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the sixteen raw study fields from each flat record, resolving column aliases."""
    fields = [
        name
        for name, field in TEXT_FIELDS.items()
        if field.keys and name != "posted_date"
    ]
    flat_records = with_raw_fields(read_staged(spark, folder), fields).filter(
        ~col("is_nested")
    )
    return flat_records.select("id", *(raw(field).alias(field) for field in fields))


def conform_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accepted nested records as cleaned, typed study rows."""
    return _read_clean_studies(spark, folder, "api")


def conform_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accepted flat records as cleaned, typed study rows."""
    return _read_clean_studies(spark, folder, "csv")


def transform_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Conform every staged record; return its array sizes, eligibility flag and issue count."""
    return conform(read_staged(spark, folder)).select(
        "id",
        "layout",
        "rejected",
        "nct_id",
        *(array_size(name).alias(f"n_{name}") for name in LIST_COLUMNS),
        isnotnull("eligibility").alias("has_eligibility"),
        array_size("issues").alias("n_issues"),
    )


def unnest_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each accepted record's conditions, case-normalized and deduplicated."""
    return _read_list_entries(spark, folder, "conditions")


def unnest_sponsors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each accepted record's lead sponsor and collaborators."""
    return _read_list_entries(spark, folder, "sponsors")


def unnest_interventions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each accepted record's interventions with type, name and description."""
    return _read_list_entries(spark, folder, "interventions")


def unnest_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each accepted record's sites with facility, city, state and country."""
    return _read_list_entries(spark, folder, "locations")


def unnest_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each accepted record's primary, secondary and other outcome measures."""
    return _read_list_entries(spark, folder, "outcomes")


def unnest_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eligibility criteria of each accepted record that has any."""
    records = get_accepted_records(read_staged(spark, folder), ["eligibility"])
    return records.filter(isnotnull("eligibility")).select(
        "id", "nct_id", "eligibility.*"
    )


def _read_clean_studies(
    spark: SparkSession, folder: str, layout_name: str
) -> DataFrame:
    records = get_accepted_records(read_staged(spark, folder), list(STUDY_FIELDS))
    return records.filter(col("layout") == layout_name).select(
        "id", "nct_id", *STUDY_FIELDS
    )


def _read_list_entries(spark: SparkSession, folder: str, list_column: str) -> DataFrame:
    return unnest(
        get_accepted_records(read_staged(spark, folder), [list_column]),
        list_column,
        "id",
    )
