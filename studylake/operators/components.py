"""Connected components by randomized contraction, implemented with joins and aggregations.

Each iteration merges every node into the node with the lowest hash within two hops, then drops the
resulting self-loops. A hub's neighbourhood contracts in one iteration, and even a long chain shrinks
by a constant fraction per iteration (based on Boegeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from studylake.operators.keys import join_aggregate
from studylake.storage.scratch import checkpoint


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` ID to ``nodes``. Two nodes share an ID if and only if they are connected.

    ``nodes`` must have a ``node`` column. ``edges`` is undirected and has two columns of node IDs.
    """
    edges = _distinct_edges(edges)
    merges: list[DataFrame] = []
    while not edges.isEmpty():
        targets = checkpoint(_find_merge_targets(edges, salt=len(merges)))
        merges.append(targets)
        relabelled = edges.join(targets.toDF("a", "new_a"), "a").join(
            targets.toDF("b", "new_b"), "b"
        )
        edges = _distinct_edges(relabelled.select("new_a", "new_b"))

    # Later iterations are smaller, so resolving the merges in reverse minimizes the data joined.
    labels = [nodes.withColumn("component", col("node")), *merges]
    resolved = labels.pop()
    while labels:
        resolved = _propagate_labels(labels.pop(), resolved)
    return resolved


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = least(*edges.columns).alias("a"), greatest(*edges.columns).alias("b")
    return checkpoint(edges.select(*endpoints).filter("a != b").distinct())


def _find_merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    def min_by_hash(node_col: str) -> Column:
        return min_by(node_col, xxhash64(node_col, lit(salt))).alias("component")

    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    neighbourhoods = directed_edges.select(
        "neighbour", explode(array("node", "neighbour")).alias("near")
    )
    one_hop_min = neighbourhoods.groupBy("neighbour").agg(min_by_hash("near"))
    return (
        join_aggregate(directed_edges, one_hop_min, "neighbour")
        .groupBy("node")
        .agg(min_by_hash("component"))
    )


def _propagate_labels(labels: DataFrame, later_merges: DataFrame) -> DataFrame:
    joined = labels.join(
        later_merges.toDF("component", "merged_into"), "component", "left"
    )
    resolved_component = coalesce("merged_into", "component")
    return joined.withColumn("component", resolved_component).select(*labels.columns)
