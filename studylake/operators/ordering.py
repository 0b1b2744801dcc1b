"""Order-dependent calculations over groups of any size.

A plain window processes each group in a single task. Here, rows are range-partitioned evenly
regardless of group size. Windows run within each partition, and only one offset per partition
is carried across partition boundaries.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, when, zeroifnull

from studylake.storage.scratch import checkpoint

RANGE_PARTITION_COLUMN = "slice_no"
PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def with_range_partitions(df: DataFrame, *order: str) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID as ``RANGE_PARTITION_COLUMN``.

    Range boundaries come from sampling, so the result is checkpointed to keep them stable.
    """
    return checkpoint(
        df.repartitionByRange(*order).withColumn(
            RANGE_PARTITION_COLUMN, spark_partition_id()
        )
    )


class RunningTotal(NamedTuple):
    """A running sum of ``amount`` that resets for each group of the ``per`` columns."""

    amount: Column
    per: tuple[str, ...] = ()


def with_preceding_totals(
    df: DataFrame, order: Sequence[str], **totals: RunningTotal
) -> DataFrame:
    """Add each named running total over the preceding rows. The first row of a group gets 0.

    The ``order`` columns must form a unique, non-null key that starts with each total's ``per`` columns.
    """
    partitioned_df = with_range_partitions(df, *order)
    has_multiple_partitions = bool(
        partitioned_df.agg(F.max(RANGE_PARTITION_COLUMN)).first()[0]
    )
    result_df = (
        partitioned_df.repartition(RANGE_PARTITION_COLUMN)
        if has_multiple_partitions
        else partitioned_df.coalesce(1)
    )
    for name, total in totals.items():
        partition_cols = [*total.per, RANGE_PARTITION_COLUMN]
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order)
            .rowsBetween(*PRECEDING_ROWS)
        )
        result_df = result_df.withColumn(
            name, zeroifnull(F.sum(total.amount).over(window))
        )
        if has_multiple_partitions:
            result_df = result_df.join(
                broadcast(_compute_partition_offsets(partitioned_df, total)),
                partition_cols,
                "left",
            )
            result_df = result_df.withColumn(
                name, col(name) + zeroifnull("carried")
            ).drop("carried")
    return result_df.select(*df.columns, *totals)


def _compute_partition_offsets(
    partitioned_df: DataFrame, total: RunningTotal
) -> DataFrame:
    """Compute each group's total over the preceding range partitions.

    Only a partition's first group can start in an earlier one, so there is at most one row per partition.
    """
    window = (
        Window.partitionBy(*total.per)
        .orderBy(RANGE_PARTITION_COLUMN)
        .rowsBetween(*PRECEDING_ROWS)
    )
    subtotals_df = partitioned_df.groupBy(*total.per, RANGE_PARTITION_COLUMN).agg(
        F.sum(total.amount).alias("carried")
    )
    return subtotals_df.withColumn("carried", F.sum("carried").over(window)).dropna()


def running_sum(
    amount: Column | str, group_cols: Sequence[str], order: Column | str
) -> Column:
    """Return a cumulative sum over a plain window, for rows already aggregated to a bounded size."""
    frame = (Window.unboundedPreceding, Window.currentRow)
    return F.sum(amount).over(
        Window.partitionBy(*group_cols).orderBy(order).rowsBetween(*frame)
    )


def with_cumulative_counts(
    histogram_df: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the cumulative count ``last_position`` and the group ``size``, for use with :func:`value_at`."""
    return histogram_df.withColumns(
        {
            "last_position": running_sum(count_col, group_cols, value_col),
            "size": F.sum(count_col).over(Window.partitionBy(*group_cols)),
        }
    )


def value_at(value_col: str, position: Column) -> Column:
    """Return an aggregate for the exact value at a 1-based position in the group's ascending order."""
    return F.min(when(col("last_position") >= position, col(value_col)))
