"""Pure functions that build each warehouse table's inserts and upserts from stored and incoming rows.

Dimension names come from all accepted records, while studies and their child rows come only from
the latest record for each study (``latest_df``). Loads are idempotent with respect to business data.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    transform,
    try_sum,
    when,
)

from studylake.functions.codes import clean_enum
from studylake.functions.dates import duration_days
from studylake.functions.text import clean_text, has_text
from studylake.operators.conform import unnest
from studylake.operators.keys import (
    max_value_subquery,
    generate_ids_after,
    with_join_hint,
    join_aggregate,
)


def build_study_upserts(
    stored_df: DataFrame, latest_df: DataFrame, job_time: datetime
) -> DataFrame:
    """Build one upsert row per study. Incoming values overwrite stored ones, even when null.

    ``stored_df`` contains only the studies in ``latest_df``. ``load_action`` records whether the
    study was ``inserted`` or ``updated``.
    """
    first_loaded_df = stored_df.select("nct_id", "first_loaded_at")
    now = lit(job_time)
    return latest_df.join(
        with_join_hint(first_loaded_df, latest_df.count()), "nct_id", "left"
    ).withColumns(
        {
            "staged_id": col("id"),
            "duration_days": duration_days(),
            "first_loaded_at": coalesce("first_loaded_at", now),
            "last_updated_at": now,
            "load_action": when(isnull("first_loaded_at"), "inserted").otherwise(
                "updated"
            ),
        }
    )


def filter_newer_than_stored(latest_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Keep records for new studies and records staged after the stored study's source record.

    ``stored_df`` contains only the studies in ``latest_df``.
    """
    loaded_df = stored_df.select(col("nct_id").alias("stored_nct_id"), "staged_id")
    is_outdated = (col("nct_id") == col("stored_nct_id")) & (
        col("id") <= col("staged_id")
    )
    return latest_df.join(
        with_join_hint(loaded_df, latest_df.count()), is_outdated, "left_anti"
    )


def extract_distinct_names(accepted_df: DataFrame, list_name: str) -> DataFrame:
    """Return the distinct ``name`` values in the records' conditions or countries."""
    return unnest(accepted_df, list_name).select("name").distinct()


def extract_distinct_sponsors(accepted_df: DataFrame, list_name: str) -> DataFrame:
    """Deduplicate sponsors by ``name``, taking ``first_class`` from the first occurrence."""
    name = col("name")
    occurrence = struct("id", "ordinal", "agency_class")
    occurrences_df = unnest(accepted_df, list_name, "id").filter(has_text(name))
    raw_names_df = occurrences_df.groupBy("name").agg(F.min(occurrence).alias("first"))
    first_class = clean_enum(F.min("first")["agency_class"]).alias("first_class")
    return raw_names_df.groupBy(clean_text(name).alias("name")).agg(first_class)


def find_new_conditions(
    stored_df: DataFrame, incoming_df: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the condition names that are not stored yet, with new IDs."""
    return _find_new_names(stored_df, incoming_df, "condition_id", links)


def find_new_countries(
    stored_df: DataFrame, incoming_df: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return the country names that are not stored yet, with new IDs."""
    return _find_new_names(stored_df, incoming_df, "country_id", sites)


def build_sponsor_upserts(
    stored_df: DataFrame, incoming_df: DataFrame, links: DataFrame
) -> DataFrame:
    """Build upserts that add new sponsors and backfill null agency classes.

    An existing class is never overwritten, and only a name's first occurrence in the load is used.
    """
    new_id = generate_ids_after(_max_used_id("sponsor_id", stored_df, links))
    changed_df = incoming_df.join(
        _filter_by_names(stored_df, incoming_df), "name", "left"
    ).filter("sponsor_id IS NULL OR agency_class IS NULL AND first_class IS NOT NULL")
    return changed_df.withColumns(
        {
            "sponsor_id": coalesce("sponsor_id", new_id),
            "agency_class": col("first_class"),
        }
    )


def build_condition_links(latest_df: DataFrame, conditions: DataFrame) -> DataFrame:
    """Build the bridge rows that link ``nct_id`` to ``condition_id``."""
    return _with_name_id(unnest(latest_df, "conditions"), conditions, "condition_id")


def build_sponsor_links(latest_df: DataFrame, sponsors: DataFrame) -> DataFrame:
    """Build each study's distinct ``sponsor_id`` and ``role`` pairs. A sponsor can have both roles."""
    sponsor_roles = transform(
        "sponsors", lambda sponsor: sponsor.dropFields("agency_class")
    )
    study_sponsors_df = unnest(
        latest_df.withColumn("sponsors", array_distinct(sponsor_roles)), "sponsors"
    )
    return _with_name_id(study_sponsors_df, sponsors, "sponsor_id")


def build_site_rows(latest_df: DataFrame, countries: DataFrame) -> DataFrame:
    """Build site rows with ``country_id``, which is null for a site without a country."""
    sites_df = unnest(latest_df, "locations").withColumnRenamed("country", "name")
    return _with_name_id(sites_df, countries, "country_id", "left")


def build_intervention_rows(latest_df: DataFrame) -> DataFrame:
    """Build one row per intervention, keeping duplicates."""
    return unnest(latest_df, "interventions")


def build_outcome_rows(latest_df: DataFrame) -> DataFrame:
    """Build one row per outcome measure, keeping duplicates."""
    return unnest(latest_df, "outcomes")


def build_eligibility_rows(latest_df: DataFrame) -> DataFrame:
    """Build one row per study that has eligibility criteria."""
    return latest_df.filter(isnotnull("eligibility")).select("nct_id", "eligibility.*")


def build_adverse_event_rows(latest_df: DataFrame) -> DataFrame:
    """Build one row per study, adverse event and seriousness, summing counts across all arms."""
    arms_df = unnest(latest_df, "adverse_events").select("*", inline_outer("arms"))
    organ_system_ordinal = when(isnotnull("organ_system"), col("ordinal"))
    return arms_df.groupBy("nct_id", "event_term", "is_serious").agg(
        min_by("organ_system", organ_system_ordinal).alias("organ_system"),
        try_sum("affected").alias("subjects_affected"),
        try_sum("at_risk").alias("subjects_at_risk"),
    )


def with_surrogate_keys(
    new_df: DataFrame, stored_df: DataFrame, key_col: str
) -> DataFrame:
    """Assign new child rows ``key_col`` values above the stored maximum."""
    return new_df.withColumn(
        key_col, generate_ids_after(max_value_subquery(stored_df, key_col))
    )


def _find_new_names(
    stored_df: DataFrame, names_df: DataFrame, key_col: str, child_df: DataFrame
) -> DataFrame:
    new_names_df = names_df.join(
        _filter_by_names(stored_df, names_df), "name", "left_anti"
    )
    return new_names_df.withColumn(
        key_col, generate_ids_after(_max_used_id(key_col, stored_df, child_df))
    )


def _filter_by_names(stored_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Filter by semi-join, which can broadcast a small load. An outer join would shuffle the table."""
    name_count = names_df.count()
    return with_join_hint(
        stored_df.join(with_join_hint(names_df, name_count), "name", "left_semi"),
        name_count,
    )


def _max_used_id(key_col: str, dimension_df: DataFrame, child_df: DataFrame) -> Column:
    """Return the highest ID in use, including orphaned child rows so a new name cannot inherit them."""
    return max_value_subquery(
        dimension_df.select(key_col).union(child_df.select(key_col)), key_col
    )


def _with_name_id(
    df: DataFrame, dimension_df: DataFrame, key_col: str, how: str = "inner"
) -> DataFrame:
    id_lookup_df = dimension_df.groupBy("name").agg(F.min(key_col).alias(key_col))
    return join_aggregate(
        df, with_join_hint(id_lookup_df, dimension_df.count()), "name", how
    )
