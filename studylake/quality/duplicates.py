"""Detect studies that were probably registered more than once under different IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    greatest,
    least,
    sort_array,
    split,
    struct,
)

from studylake.functions.text import normalize_case_and_whitespace, words
from studylake.operators.components import connected_components
from studylake.operators.keys import join_aggregate
from studylake.operators.pairs import tiled_join
from studylake.operators.similarity import find_similar_sets
from studylake.storage.scratch import checkpoint
from studylake.storage.store import Tables

DEFAULT_SIMILARITY_THRESHOLD = 0.85


def duplicate_registrations(tables: Tables) -> DataFrame:
    """Return studies with the same title, lead sponsor and dates, with each group's ``master_id``."""
    lead_sponsors = tables["study_sponsors"].filter(col("role") == "LEAD")
    lead_per_study = lead_sponsors.groupBy("nct_id").agg(
        F.min("sponsor_id").alias("lead")
    )
    title = normalize_case_and_whitespace(col("brief_title")).alias("title")
    match_key = struct("lead", "start_date", "completion_date", title).alias("identity")
    studies = (
        tables["studies"].join(lead_per_study, "nct_id").select("nct_id", match_key)
    )
    groups = studies.groupBy("identity").agg(
        F.min("nct_id").alias("master_id"), count("*").alias("group_size")
    )
    return join_aggregate(studies, groups.filter("group_size > 1"), "identity").drop(
        "identity"
    )


def find_similar_title_pairs(
    studies: DataFrame, threshold: float = DEFAULT_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return every pair of studies whose titles share at least ``threshold`` of their words.

    Identical word sets are deduplicated before the similarity search, but the result still has a
    row per pair of studies. Prefer :func:`similar_title_groups` if a title may be very common.
    """
    members, word_sets = _build_title_word_sets(studies)
    self_matches = word_sets.filter("copies > 1").selectExpr("set_id", "set_id", "1.0D")
    matches = find_similar_sets(word_sets, threshold).union(self_matches)
    for side in ("a", "b"):
        copy_counts = word_sets.selectExpr(
            f"set_id AS set_{side}", f"copies AS copies_{side}"
        )
        matches = matches.join(copy_counts, f"set_{side}")
    join_key = struct("set_a", "set_b")
    max_copies = greatest("copies_a", "copies_b")
    matches = checkpoint(matches.withColumns({"match": join_key, "size": max_copies}))
    left = matches.join(members.toDF("one", "set_a"), "set_a")
    right = matches.join(members.toDF("other", "set_b"), "set_b").select(
        "match", "size", "other"
    )
    return (
        tiled_join(left, right, "match", "one", "other")
        .filter("match.set_a != match.set_b OR one < other")
        .select(
            least("one", "other").alias("nct_id_a"),
            greatest("one", "other").alias("nct_id_b"),
            "similarity",
        )
    )


def similar_title_groups(
    studies: DataFrame, threshold: float = DEFAULT_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Group studies into connected components by title similarity, each with a ``master_id``.

    Returns one row per grouped study, so the cost stays linear however often a title is repeated.
    """
    members, word_sets = _build_title_word_sets(studies)
    edges = find_similar_sets(word_sets, threshold).select("set_a", "set_b")
    components = connected_components(members.toDF("nct_id", "node"), edges)
    groups = components.groupBy("component").agg(
        F.min("nct_id").alias("master_id"), count("*").alias("group_size")
    )
    return join_aggregate(
        components, groups.filter("group_size > 1"), "component"
    ).drop("component", "node")


def _build_title_word_sets(studies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each study's ``set_id``, and the distinct word sets with their ``copies`` count."""
    word_set = sort_array(array_distinct(words(col("brief_title"))))
    normalized_titles = checkpoint(
        studies.select("nct_id", array_join(word_set, " ").alias("text"))
    )
    distinct_titles = checkpoint(
        normalized_titles.groupBy("text")
        .agg(F.min("nct_id").alias("set_id"), count("*").alias("copies"))
        .filter("text != ''")
    )
    members = normalized_titles.join(distinct_titles, "text").select("nct_id", "set_id")
    return members, distinct_titles.select(
        "set_id", "copies", split("text", " ").alias("words")
    )
