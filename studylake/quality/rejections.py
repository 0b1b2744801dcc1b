"""Triage rejected records to find those that indicate a missing study."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from studylake.functions.text import normalize_case_and_whitespace
from studylake.operators.conform import conform
from studylake.operators.keys import join_aggregate
from studylake.storage.scratch import materialize


def review(staged: DataFrame, studies: DataFrame) -> DataFrame:
    """Match each rejected record to its likely study and classify it with a ``finding``.

    A study is known if it is stored or has an accepted record. A record without a title is marked
    ``known_study`` or ``missing_study``. A record without a valid ID is ``identified_by_title`` if
    exactly one known study has had its title, ignoring case and whitespace, else ``unidentified``.
    """
    title = normalize_case_and_whitespace(col("brief_title")).alias("title")
    records = materialize(
        conform(staged, []).select("id", "run_id", "rejected", "nct_id", title)
    )
    accepted = records.filter("NOT rejected").select("nct_id", "title")
    known_studies = accepted.union(studies.select("nct_id", title))
    id_lookup = known_studies.groupBy("nct_id").agg(lit(True).alias("is_known"))
    unambiguous_id = when(F.min("nct_id") == F.max("nct_id"), F.min("nct_id"))
    title_lookup = known_studies.groupBy("title").agg(
        unambiguous_id.alias("titled_study")
    )

    rejected = records.filter("rejected")
    matched = join_aggregate(
        join_aggregate(rejected, id_lookup, "nct_id", "left"),
        title_lookup,
        "title",
        "left",
    )
    finding = (
        when(col("is_known"), "known_study")
        .when(isnotnull("nct_id"), "missing_study")
        .when(isnotnull("titled_study"), "identified_by_title")
        .otherwise("unidentified")
    )
    resolved_id = coalesce("nct_id", "titled_study").alias("nct_id")
    return matched.select("id", "run_id", resolved_id, finding.alias("finding"))
