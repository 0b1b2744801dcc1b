"""Prefilter candidate pairs using a few bytes per hash table, before shuffling the full vectors.

Nodes that share an LSH bucket and nearly all their sign bits are candidate pairs, and a connected
component of such pairs is a *neighbourhood*. Links can only cross neighbourhoods through an
oversized bucket. An isolated node therefore needs no exact verification, and a neighbourhood that
fits in one block is verified only once, regardless of the number of hash tables.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)

from studylake.llm.frames import with_join_hint
from studylake.operators.components import connected_components
from studylake.operators.keys import join_aggregate

# Approximate number of bucket entries a task screens per batch.
ENTRIES_PER_BATCH = 2**15


def find_candidate_links(
    signatures: DataFrame,
    oversized_buckets: DataFrame,
    n_entries: int,
    max_hamming_distance: int,
) -> DataFrame:
    """Return a spanning forest of candidate pairs for each bucket not in ``oversized_buckets``.

    ``signatures`` has columns ``node``, ``buckets`` and ``signs``, with ``n_entries`` bucket
    entries in total.
    """
    entries = signatures.select("node", "signs", explode("buckets").alias("bucket"))
    return (
        entries.join(with_join_hint(oversized_buckets), "bucket", "left_anti")
        .withColumn("pack", pmod("bucket", lit(n_entries // ENTRIES_PER_BATCH + 1)))
        .groupBy("pack")
        .applyInArrow(
            lambda batch: _screen_candidate_pairs(batch, max_hamming_distance),
            "node long, root long",
        )
    )


def find_buckets_to_verify(
    signatures: DataFrame,
    links: DataFrame,
    oversized_members: DataFrame,
    block_rows: int,
) -> DataFrame:
    """Return the ``buckets`` to verify for each ``node`` in ``links`` or ``oversized_members``.

    Both of these inputs should be materialized. A neighbourhood of at most ``block_rows`` nodes,
    none of them in an oversized bucket, collapses into a single bucket. All other nodes keep their
    bucket from every hash table.
    """
    linked_nodes = links.select(
        explode(array("node", "root")).alias("node"), lit(False)
    )
    candidates = linked_nodes.union(oversized_members.select("node", lit(True))).toDF(
        "node", "in_crowd"
    )
    candidates = candidates.groupBy("node").agg(bool_or("in_crowd").alias("in_crowd"))
    components = connected_components(candidates, links)
    is_small = (count("*") <= block_rows) & ~bool_or("in_crowd")
    component_flags = components.groupBy("component").agg(is_small.alias("is_small"))
    component_bucket = when(col("is_small"), array(xxhash64("component")))
    components = join_aggregate(components, component_flags, "component").join(
        signatures, "node"
    )
    return components.select(
        "node", coalesce(component_bucket, "buckets").alias("buckets")
    )


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union ``roots`` along edges ``src``-``dst``; return each node's smallest connected node."""
    while (roots[src] != roots[dst]).any():
        roots = roots.copy()
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _screen_candidate_pairs(batch: pa.Table, max_hamming_distance: int) -> pa.Table:
    """Screen same-bucket pairs by Hamming distance, vectorized over buckets for each row offset."""
    batch = batch.sort_by([("bucket", "ascending"), ("node", "ascending")])
    buckets = batch["bucket"].to_numpy()
    nodes = batch["node"].to_numpy()
    signs = np.frombuffer(b"".join(batch["signs"].to_pylist()), np.uint64)
    sign_words = signs.reshape(len(nodes), -1).T.copy()
    roots = left = np.arange(len(nodes))
    n_following = buckets.searchsorted(buckets, "right") - left - 1
    for offset in range(1, n_following.max() + 1):
        left = left[n_following[left] >= offset]
        right = left + offset
        distances = np.sum(
            [np.bitwise_count(word[left] ^ word[right]) for word in sign_words], axis=0
        )
        is_close = distances <= max_hamming_distance
        roots = union_components(roots, left[is_close], right[is_close])
    is_non_root = nodes != nodes[roots]
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]})
