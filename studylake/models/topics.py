"""Discover research topics by clustering study text."""

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    bit_count,
    bit_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from studylake.functions.text import words
from studylake.models.features import hash_bucket, with_features
from studylake.storage.scratch import checkpoint
from studylake.storage.store import Tables

# Function words, plus words that are common in study titles regardless of topic.
_STOP_WORDS = (
    "after among and before between care course dose during early effect effects efficacy finding "
    "for from long participants patients prevent randomized safety study term the treated "
    "treatment trial untreated usual versus with without"
).split()
_ITERATIONS = 12
_SEED = 1


def study_topics(tables: Tables, topics: int = 16, terms: int = 8) -> DataFrame:
    """Return each study's ``topic_id``, with its ``topic_size`` and top ``topic_terms``.

    Studies are clustered by k-means with cosine distance on TF-IDF vectors of their titles,
    conditions and interventions. A study with no terms left after filtering has a null topic.
    """
    study_terms = checkpoint(_extract_terms(tables))
    assignments = checkpoint(_assign_topics(study_terms, topics))
    summaries = _summarize_topics(
        study_terms.join(assignments, "nct_id"), assignments, terms
    )
    # Safe to broadcast: at most ``topics`` rows with at most ``terms`` words each.
    with_topics = assignments.join(broadcast(summaries), "topic_id")
    return tables["studies"].select("nct_id").join(with_topics, "nct_id", "left")


def _extract_terms(tables: Tables) -> DataFrame:
    """Return each study's terms, with ``fields`` counting which of the three fields contain each."""
    conditions = tables["study_conditions"].join(tables["conditions"], "condition_id")
    text_dfs = (
        tables["studies"].selectExpr("nct_id", "1 AS field", "brief_title AS text"),
        conditions.selectExpr("nct_id", "2", "name"),
        tables["interventions"].selectExpr("nct_id", "4", "name"),
    )
    term = col("term")
    return (
        reduce(DataFrame.union, text_dfs)
        .select("nct_id", "field", explode(words(col("text"))).alias("term"))
        .filter(term.rlike(r"\p{L}{3}") & ~term.isin(_STOP_WORDS))
        .groupBy("nct_id", "term")
        .agg(bit_count(bit_or("field")).alias("fields"))
        .join(tables["studies"], "nct_id", "left_semi")
    )


def _assign_topics(study_terms: DataFrame, topics: int) -> DataFrame:
    weighted_tokens = collect_set(array_repeat(hash_bucket("term"), col("fields")))
    bags_of_words = study_terms.groupBy("nct_id").agg(
        flatten(weighted_tokens).alias("bag")
    )
    term_frequencies = checkpoint(with_features(bags_of_words, col("bag")))
    fingerprint = xxhash64(sort_array(array_distinct("bag")))
    has_distinct_term_sets = term_frequencies.agg(
        F.min(fingerprint) < F.max(fingerprint)
    ).first()[0]
    if not has_distinct_term_sets:
        return term_frequencies.select("nct_id", lit(0).alias("topic_id"))

    # A term in every study has an IDF of 0. Add 1 to avoid zero vectors, which break cosine distance.
    idf_weights = Vectors.dense(
        IDF(inputCol="features").fit(term_frequencies).idf.toArray() + 1
    )
    idf_scaler = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="features", outputCol="weights"
    )
    vectors = idf_scaler.transform(term_frequencies)
    k_means = KMeans(
        featuresCol="weights",
        predictionCol="topic_id",
        k=topics,
        distanceMeasure="cosine",
        maxIter=_ITERATIONS,
        seed=_SEED,
    )
    return k_means.fit(vectors).transform(vectors).select("nct_id", "topic_id")


def _summarize_topics(
    study_terms: DataFrame, assignments: DataFrame, terms: int
) -> DataFrame:
    """Return each topic's size and top terms, favouring those frequent in it and rare elsewhere."""
    topic_term_counts = study_terms.groupBy("topic_id", "term").agg(
        count("*").alias("here")
    )
    term_totals = topic_term_counts.groupBy("term").agg(F.sum("here").alias("anywhere"))
    relevance = col("here") / col("anywhere") * col("here")
    rank_window = Window.partitionBy("topic_id").orderBy(relevance.desc(), "term")
    ranked_terms = sort_array(collect_list(struct("place", "term")))["term"]
    top_terms = (
        topic_term_counts.join(term_totals, "term")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= terms)
        .groupBy("topic_id")
        .agg(ranked_terms.alias("topic_terms"))
    )
    topic_sizes = assignments.groupBy("topic_id").agg(count("*").alias("topic_size"))
    return topic_sizes.join(top_terms, "topic_id")
