"""Dry-run a load to report what it would accept, reject and log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    transform,
    when,
)

from studylake.operators.conform import conform


def validate(staged_df: DataFrame) -> DataFrame:
    """Count valid records, rejected records and issues by type, without writing anything.

    The two ``records`` rows come first, then the ``issues`` rows, most frequent first.
    """
    status = when(col("rejected"), "rejected").otherwise("valid")
    issue_labels = transform(
        "issues",
        lambda issue: concat_ws(": ", issue["field_name"], issue["issue_type"]),
    )
    labels_df = conform(staged_df, ["issues"]).select(
        explode(array_prepend(issue_labels, status)).alias("label"), lit(1).alias("n")
    )
    statuses = ("valid", "rejected")
    zero_counts_df = staged_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(statuses))), lit(0)
    )
    section = when(col("label").isin(*statuses), "records").otherwise("issues")
    return (
        labels_df.union(zero_counts_df)
        .groupBy("label")
        .agg(F.sum("n").alias("n"))
        .select(section.alias("section"), "label", "n")
        .orderBy(desc("section"), desc("n"), "label")
    )
