"""Sponsor analytics: portfolios, collaboration networks and entity resolution of sponsor names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    lower,
    min_by,
    regexp_replace,
    struct,
    xxhash64,
    zeroifnull,
)

from studylake.concurrency import run_concurrently
from studylake.functions.codes import is_completed, is_stopped_early
from studylake.functions.text import strip_non_alphanumeric, trim
from studylake.operators.components import connected_components
from studylake.operators.keys import join_aggregate
from studylake.operators.ordering import running_sum
from studylake.operators.page_rank import page_rank
from studylake.operators.pairs import count_secondary_cooccurrences, with_primary_groups
from studylake.operators.similarity import build_one_edit_edges
from studylake.storage.scratch import checkpoint
from studylake.storage.store import Tables


def summarize_portfolios(tables: Tables) -> DataFrame:
    """Return each lead sponsor's study totals, country count and rank within its agency class."""
    leads_df = tables["study_sponsors"].filter(col("role") == "LEAD").distinct()
    lead_studies_df = leads_df.join(tables["studies"], "nct_id")
    totals_df = lead_studies_df.groupBy("sponsor_id").agg(
        count("*").alias("studies"),
        count_if(is_completed()).alias("completed"),
        count_if(is_stopped_early()).alias("stopped_early"),
        count_if("has_results").alias("with_results"),
        F.sum("enrollment").alias("total_participants"),
    )
    study_countries_df = (
        tables["study_locations"].select("nct_id", "country_id").dropna().distinct()
    )
    n_countries = count_distinct("country_id").alias("n_countries")
    country_counts_df = (
        lead_studies_df.join(study_countries_df, "nct_id")
        .groupBy("sponsor_id")
        .agg(n_countries)
    )

    # Rank from a histogram of study counts to avoid sorting a whole agency class in one task.
    # Wrapping the class in a struct makes the join key null-safe.
    profiles_df = tables["sponsors"].join(totals_df, "sponsor_id")
    profiles_df = profiles_df.withColumn("peers", struct("agency_class"))
    n_ranked_higher = running_sum("count", ["peers"], desc("studies")) - col("count")
    ranks_df = (
        profiles_df.groupBy("peers", "studies")
        .count()
        .withColumn("class_rank", n_ranked_higher + 1)
    )
    ranked_df = join_aggregate(
        profiles_df.join(country_counts_df, "sponsor_id", "left"),
        ranks_df,
        ["peers", "studies"],
    )
    return ranked_df.select(
        "sponsor_id",
        "name",
        "agency_class",
        *totals_df.columns[1:],
        zeroifnull("n_countries").alias("n_countries"),
        col("class_rank").cast("int"),
    )


def find_partner_networks(tables: Tables) -> DataFrame:
    """Return each sponsor's collaboration network (connected component) and direct partner count."""
    nodes_df = tables["sponsors"].select(col("sponsor_id").alias("node"))
    study_sponsors_df = _get_sponsor_roles(tables).select("nct_id", "sponsor_id")

    def find_components() -> DataFrame:
        # Link each sponsor to the study's lowest sponsor ID to avoid generating all pairs.
        min_sponsors_df = study_sponsors_df.groupBy("nct_id").agg(
            F.min("sponsor_id").alias("first")
        )
        edges_df = join_aggregate(study_sponsors_df, min_sponsors_df, "nct_id").select(
            "sponsor_id", "first"
        )
        return checkpoint(connected_components(nodes_df, edges_df))

    components_df, partner_counts_df = run_concurrently(
        nodes_df.sparkSession,
        [
            find_components,
            lambda: checkpoint(_count_direct_partners(study_sponsors_df)),
        ],
    )
    networks_df = components_df.groupBy("component").agg(
        F.min("node").alias("network_id"), count("*").alias("network_size")
    )
    return join_aggregate(
        components_df.join(partner_counts_df, "node", "left"), networks_df, "component"
    ).select(
        col("node").alias("sponsor_id"),
        "network_id",
        "network_size",
        zeroifnull("partners").alias("partners"),
    )


def compute_pagerank(tables: Tables, iterations: int = 20) -> DataFrame:
    """Compute each sponsor's PageRank ``score``, with edges from collaborators to study leads."""
    memberships_df = _get_sponsor_roles(tables).selectExpr(
        "nct_id AS group",
        "sponsor_id AS node",
        "collaborates AS votes",
        "leads AS stands",
    )
    nodes_df = tables["sponsors"].select(col("sponsor_id").alias("node"))
    return page_rank(nodes_df, memberships_df, iterations).withColumnRenamed(
        "node", "sponsor_id"
    )


def cluster_sponsor_names(tables: Tables) -> DataFrame:
    """Cluster name variants of the same organization and pick each cluster's most used name.

    Names match if their edit distance is at most 1, ignoring case, punctuation, whitespace and a
    leading "The". Clusters are the connected components of these matches.
    """
    normalized_name = strip_non_alphanumeric(
        regexp_replace(lower(trim(col("name"))), "^the ", "")
    )
    sponsors_df = tables["sponsors"].select(
        "sponsor_id", "name", normalized_name.alias("text")
    )
    names_df = (
        sponsors_df.filter("text != ''")
        .groupBy("text")
        .agg(F.min("sponsor_id").alias("id"))
    )
    names_df = checkpoint(names_df)
    usage_counts_df = tables["study_sponsors"].groupBy("sponsor_id").count()
    # Each side of these joins has about one row per sponsor, so none is worth broadcasting.
    nodes_df = (
        sponsors_df.join(names_df.hint("merge"), "text", "left")
        .join(usage_counts_df.hint("merge"), "sponsor_id", "left")
        .select(
            "sponsor_id", "name", "count", coalesce("id", "sponsor_id").alias("node")
        )
    )
    components_df = checkpoint(
        connected_components(nodes_df, build_one_edit_edges(names_df))
    )
    clusters_df = components_df.groupBy("component").agg(
        F.min("sponsor_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        min_by("name", struct(-zeroifnull("count"), "sponsor_id")).alias(
            "preferred_name"
        ),
    )
    return join_aggregate(components_df, clusters_df.hint("merge"), "component").select(
        "sponsor_id", "cluster_id", "cluster_size", "preferred_name"
    )


def _get_sponsor_roles(tables: Tables) -> DataFrame:
    """Return one row per study and existing sponsor, with ``leads`` and ``collaborates`` flags."""
    by_study_sponsor = tables["study_sponsors"].groupBy("nct_id", "sponsor_id")
    roles_df = by_study_sponsor.agg(
        bool_or(col("role") == "LEAD").alias("leads"),
        bool_or(col("role") == "COLLABORATOR").alias("collaborates"),
    )
    # Grouping after this join would reuse its partitioning, so a skewed key could not be split.
    return roles_df.join(tables["sponsors"], "sponsor_id", "left_semi")


def _count_direct_partners(study_sponsors_df: DataFrame) -> DataFrame:
    """Count each sponsor's co-sponsors in its largest study, plus those found only in its others.

    Sponsors with identical sets of multi-sponsor studies have the same partner count, so it is
    computed for one representative per equivalence class. Each class is identified by a 128-bit
    fingerprint of its study IDs.
    """
    team_sizes_df = (
        study_sponsors_df.groupBy("nct_id")
        .agg(count("*").alias("team_size"))
        .filter("team_size > 1")
    )
    cosponsored_df = checkpoint(
        join_aggregate(study_sponsors_df, team_sizes_df, "nct_id")
    )
    hashes = (bit_xor(xxhash64(lit(seed), "nct_id")) for seed in range(2))
    fingerprints_df = checkpoint(
        cosponsored_df.groupBy("sponsor_id").agg(array(*hashes).alias("class"))
    )
    classes_df = fingerprints_df.groupBy("class").agg(
        F.min("sponsor_id").alias("sponsor_id"), count("*").alias("weight")
    )
    representatives_df = cosponsored_df.join(classes_df, "sponsor_id", "left_semi")
    memberships_df = with_primary_groups(representatives_df, "nct_id", "sponsor_id")

    primary_studies_df = memberships_df.filter("group = home").withColumnRenamed(
        "group", "nct_id"
    )
    primary_counts_df = join_aggregate(
        primary_studies_df, team_sizes_df, "nct_id"
    ).selectExpr("member", "team_size - 1 AS partners")
    secondary_df = count_secondary_cooccurrences(memberships_df).filter(
        "NOT also_at_home"
    )
    secondary_df = secondary_df.join(
        classes_df, col("other") == col("sponsor_id")
    ).select("member", "weight")
    per_class = primary_counts_df.union(secondary_df).groupBy(
        col("member").alias("sponsor_id")
    )
    per_class = per_class.agg(F.sum("partners").alias("partners")).join(
        classes_df, "sponsor_id"
    )
    counts_df = fingerprints_df.join(per_class.select("class", "partners"), "class")
    return counts_df.select(col("sponsor_id").alias("node"), "partners")
