"""Skew-tolerant helpers for deduplication, joins and surrogate key generation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
)

# Maximum number of keys or names to broadcast, which amounts to a few megabytes.
MAX_BROADCAST_KEYS = 2**15


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key.

    Uses an aggregate instead of a window so each task reduces a hot key to one row before the shuffle.
    """
    values = struct(*(name for name in df.columns if name not in key_cols))
    latest_df = df.groupBy(*key_cols).agg(max_by(values, order_by).alias("latest"))
    return latest_df.select(*key_cols, "latest.*")


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to an aggregate that was grouped by the join key.

    AQE only splits a skewed join key if both sides come directly from a shuffle and no downstream
    operator relies on the output partitioning. Wrapping the keys in a no-op expression before and
    after the join hides the partitioning from the planner. Spark then shuffles the aggregate, or
    broadcasts it if it is small, and skewed keys are split even under the default settings.
    """
    wrapped_keys = {
        key: greatest(key, key) for key in ([on] if isinstance(on, str) else on)
    }
    return df.join(aggregate_df.withColumns(wrapped_keys), on, how).withColumns(
        wrapped_keys
    )


def with_join_hint(keys_df: DataFrame, max_row_count: int) -> DataFrame:
    """Hint a broadcast join for a small number of narrow rows, and a sort-merge join otherwise.

    Without a hint, Spark estimates from file size and can mistake a million keys for a small
    table. Never hints a broadcast if the session has disabled automatic broadcast joins.
    """
    broadcast_disabled = keys_df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return keys_df.hint(
        "merge"
        if broadcast_disabled or max_row_count > MAX_BROADCAST_KEYS
        else "broadcast"
    )


def max_value_subquery(df: DataFrame, column: str) -> Column:
    """Return the maximum of a column as a scalar subquery, defaulting to 0."""
    return coalesce(df.agg(F.max(column)).scalar(), lit(0))


def generate_ids_after(last_id: Column) -> Column:
    """Generate unique, monotonically increasing IDs above ``last_id`` without a shuffle.

    IDs have gaps between partitions. Use this in the stage that writes the rows, so that a
    retried task replaces all the IDs it assigned.
    """
    return last_id + 1 + monotonically_increasing_id()
