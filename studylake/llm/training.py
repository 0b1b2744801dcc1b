"""Select labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64


def is_held_out() -> Column:
    """Flag a deterministic third of IDs as the holdout set. Null IDs are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``, dropping nulls and IDs with conflicting labels."""
    valid_df = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_df = valid_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    label_ranges = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    return label_ranges.filter("label = top").drop("top")


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, rows_per_label: int
) -> DataFrame:
    """Sample the full ``text`` of up to ``rows_per_label`` documents per class.

    ``labels`` is the output of :func:`get_consistent_labels`. The IDs with the lowest hash (returned
    as ``draw``) are selected, so the sample does not depend on partitioning. If an ID has multiple
    texts, the lexicographically smallest is used.
    """
    matched_labels = labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    hashed_labels = matched_labels.withColumn(
        "draw", xxhash64(col("doc_id").cast("long"))
    )
    negatives, positives = (
        hashed_labels.filter(col("label") == label)
        .orderBy("draw")
        .limit(rows_per_label)
        for label in (0, 1)
    )
    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    sample = texts.join(broadcast(negatives.union(positives)), "doc_id")
    return sample.groupBy("draw", "label").agg(F.min("text").alias("text"))
