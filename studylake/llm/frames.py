"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
    zeroifnull,
)

from studylake.operators.components import connected_components
from studylake.operators.keys import join_aggregate
from studylake.operators.ordering import RunningTotal, with_preceding_totals
from studylake.storage.scratch import materialize

# Broadcast threshold: about 16 MB for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 2**18


def document_key() -> Column:
    """Return a document key that handles null or duplicate ids and sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("no_id"),
        zeroifnull(col("doc_id").cast("long")).alias("id"),
        xxhash64("text").alias("text_hash"),
    )


def pack_row(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so they cannot collide with temporary columns."""
    aliased_columns = (column.alias(name) for name, column in temp_columns.items())
    return df.select(struct("*").alias("row"), *aliased_columns)


def unpack_row(df: DataFrame, result_columns: Mapping[str, Column]) -> DataFrame:
    """Undo :func:`pack_row`, adding the result columns or overwriting those with the same names."""
    row = col("row")
    for name, column in result_columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a hint for joining a narrow, materialized DataFrame to a much wider or larger one.

    It is broadcast if it has few rows. Otherwise a shuffle hash join avoids sorting either side.
    """
    return df.hint("broadcast" if df.count() <= MAX_BROADCAST_ROWS else "shuffle_hash")


def with_ranks(df: DataFrame, group_col: str, order_col: str) -> DataFrame:
    """Add ``rank``, a zero-based row number within each group that scales to any group size.

    Neither column may contain nulls. Rows that tie on ``order_col`` get consecutive ranks. Only the
    key columns are sorted; the others are materialized and joined back.
    """
    indexed_df = materialize(df.withColumn("row_no", monotonically_increasing_id()))
    sort_keys = [group_col, order_col, "row_no"]
    ranks_df = with_preceding_totals(
        indexed_df.select(sort_keys), sort_keys, rank=RunningTotal(lit(1), (group_col,))
    )
    return indexed_df.join(
        ranks_df.select("row_no", "rank").hint("shuffle_hash"), "row_no"
    )


def with_component_minimum(
    nodes: DataFrame, edges: DataFrame, column: str
) -> DataFrame:
    """Add ``minimum``, the smallest value of ``column`` in each node's connected component."""
    components_df = connected_components(nodes, edges)
    minima_df = components_df.groupBy("component").agg(F.min(column).alias("minimum"))
    return join_aggregate(components_df, minima_df, "component").drop("component")
