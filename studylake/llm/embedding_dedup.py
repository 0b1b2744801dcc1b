"""Find near-duplicate embeddings using p-stable LSH and exact cosine similarity.

:mod:`~studylake.llm.stable_hashes` assigns each vector to one bucket per hash table, and
:mod:`~studylake.llm.neighbourhoods` selects the buckets where it needs exact verification. Tasks
verify each bucket with one matrix product and return link counts and spanning edges, never all pairs.

Vectors within half the threshold angle of a centroid are all linked to each other. Such *cliques*
are searched for in hot (oversized) buckets. A clique's link counts follow from its size, so its
members are compared only with non-members, and a large cluster of near-duplicates takes linear
rather than quadratic time.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    explode_outer,
    first,
    forall,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from studylake.llm.frames import (
    with_join_hint,
    pack_row,
    unpack_row,
    with_component_minimum,
)
from studylake.llm.neighbourhoods import (
    find_buckets_to_verify,
    union_components,
    find_candidate_links,
)
from studylake.llm.stable_hashes import PStableLSH, l2_normalize
from studylake.llm.tasks import with_computed_columns
from studylake.operators.keys import latest_per_key, join_aggregate
from studylake.storage.scratch import checkpoint, materialize, temporary_folder

# Subtracted from a clique's radius (radians) so rounding never links a pair below the threshold.
_ANGLE_MARGIN = 1e-6
_LINK_RESULT_SCHEMA = "node long, root long, links long"


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    max_miss: float = 1e-3,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows with ``vec_id`` and ``embedding``.

    ``n_links`` counts the other rows with a similarity of at least ``min_cosine``, computed in
    double precision. Each connected component is identified by its smallest id, and rows with that
    id are kept; null ids sort last. A vector that is null, empty or zero, or that contains a null
    or non-finite value, has no links. Vectors of different dimensions are never linked. Duplicate
    rows are linked to each other.

    Identical vectors are deduplicated before comparison. A bucket with more than ``block_rows``
    distinct vectors is split into blocks, and each pair of blocks is a separate task, unless both
    belong to the bucket's largest clique.
    """
    if not (0 < min_cosine < 1 and 0 < max_miss < 1):
        raise ValueError("the cosine and the chance of a miss must lie between 0 and 1")
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    hash_parts = (
        xxhash64(lit(part), "embedding").alias(part) for part in ("high", "low")
    )
    packed_df = pack_row(embeddings, fingerprint=when(is_valid, struct(*hash_parts)))
    distinct_df = (
        packed_df.filter(isnotnull("fingerprint"))
        .groupBy("fingerprint")
        .agg(
            first("row.embedding").alias("vector"),
            count("*").alias("copies"),
            F.min("row.vec_id").alias("first_id"),
        )
    )
    with temporary_folder(embeddings.sparkSession) as folder:
        nodes = materialize(
            distinct_df.withColumn("node", monotonically_increasing_id()), folder
        )
        n_nodes = nodes.count()
        lsh = PStableLSH(n_nodes, min_cosine, max_miss, seed)
        candidates, hot_entries = _find_candidates_and_hot_buckets(
            nodes, n_nodes, lsh, block_rows, folder
        )
        cliques = _find_cliques(hot_entries, nodes, min_cosine, folder)
        splits = materialize(
            _plan_hot_bucket_splits(hot_entries, cliques, block_rows), folder
        )
        (n_entries,) = candidates.agg(zeroifnull(F.sum(size("buckets")))).first()
        n_batches = n_entries // (4 * block_rows) + 1
        candidate_vectors = candidates.join(nodes, "node").join(
            with_join_hint(cliques.drop("links")), "node", "left"
        )
        verified_links = (
            _tiled(candidate_vectors, splits, n_batches)
            .groupBy("pack", "low", "high")
            .applyInArrow(lambda batch: _check(batch, min_cosine), _LINK_RESULT_SCHEMA)
        )
        edges = materialize(verified_links, folder).union(cliques)
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        components = with_component_minimum(
            nodes.drop("vector"), edges.drop("links"), "first_id"
        )
        components = materialize(components.join(link_counts, "node", "left"))

    component_id = coalesce("minimum", "row.vec_id").cast("long")
    return unpack_row(
        packed_df.join(components, "fingerprint", "left"),
        {
            "n_links": zeroifnull(col("copies") - 1) + zeroifnull("links"),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col("row.vec_id")),
        },
    )


def _find_candidates_and_hot_buckets(
    nodes: DataFrame, n_nodes: int, lsh: PStableLSH, block_rows: int, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return candidate nodes and hot bucket entries, derived from hashes and without vectors.

    The first DataFrame has each ``node`` that may have a link, with the ``buckets`` to verify it
    in. The second has each ``node`` of each ``bucket`` whose ``size`` exceeds ``block_rows``.
    """
    schema = "buckets array<long>, signs binary"
    hashed = with_computed_columns(nodes, "vector", schema, lsh.buckets_and_signs)
    hashed = materialize(hashed.select("node", "buckets", "signs"), folder)
    entries = hashed.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("size"))
    hot_buckets = materialize(bucket_sizes.filter(col("size") > block_rows), folder)
    hot_entries = materialize(
        entries.join(with_join_hint(hot_buckets), "bucket"), folder
    )
    links = find_candidate_links(
        hashed, hot_buckets, n_nodes * lsh.tables, lsh.max_flips
    )
    candidates = find_buckets_to_verify(
        hashed, materialize(links, folder), hot_entries, block_rows
    )
    return materialize(candidates, folder), hot_entries


def _find_cliques(
    hot_entries: DataFrame, nodes: DataFrame, min_cosine: float, folder: str
) -> DataFrame:
    """Return each member ``node``, its ``clique`` (smallest node id) and its ``links`` within it.

    A clique's centroid is the mean of the vectors assigned to one leader. A poor centroid makes
    the clique smaller but does not affect correctness.
    """
    if hot_entries.isEmpty():
        return hot_entries.selectExpr("node", "node AS clique", "0L AS links").limit(0)
    assignments = materialize(
        _assign_leaders(hot_entries, nodes, min_cosine, folder), folder
    )
    centroids = (
        assignments.select("leader", posexplode("unit").alias("axis", "value"))
        .groupBy("leader", "axis")
        .agg(avg("value").alias("value"))
        .groupBy("leader")
        .agg(sort_array(collect_list(struct("axis", "value")))["value"].alias("centre"))
        .withColumn("length", sqrt(_dot_product("centre", "centre")))
    )
    radius = max(math.acos(min_cosine) / 2 - _ANGLE_MARGIN, 0.0)
    is_within_radius = _dot_product("unit", "centre") > math.cos(radius) * col("length")
    members = join_aggregate(assignments, centroids, "leader").filter(is_within_radius)
    members = checkpoint(members.select("node", "leader", "copies"))
    clique_sizes = members.groupBy("leader").agg(
        F.min("node").alias("clique"), F.sum("copies").alias("total")
    )
    link_count = (col("total") - col("copies")).alias("links")
    return materialize(
        join_aggregate(members, clique_sizes, "leader").select(
            "node", "clique", link_count
        ),
        folder,
    )


def _assign_leaders(
    hot_entries: DataFrame, nodes: DataFrame, min_cosine: float, folder: str
) -> DataFrame:
    """Return nodes with their ``unit`` vector and a ``leader`` that they are linked to.

    Each hot bucket's leader is its node with the highest hash. A node is assigned the linked leader
    with the highest hash among its buckets, so near-duplicates get the same leader even when
    another cluster shares some of their buckets.
    """
    hot_nodes = nodes.join(hot_entries, "node", "left_semi")
    unit_vectors = with_computed_columns(
        hot_nodes,
        "vector",
        "unit array<double>",
        lambda vector: (l2_normalize(np.array(vector)),),
    )
    unit_vectors = materialize(unit_vectors.select("node", "copies", "unit"), folder)
    leaders = hot_entries.groupBy("bucket").agg(
        max_by("node", xxhash64("node")).alias("leader")
    )
    pairs = (
        join_aggregate(hot_entries, leaders, "bucket")
        .select("node", "leader")
        .distinct()
    )
    leader_vectors = unit_vectors.selectExpr("node AS leader", "unit AS leader_unit")
    pairs = join_aggregate(
        pairs.join(unit_vectors, "node"),
        leader_vectors.join(leaders, "leader", "semi"),
        "leader",
    )
    linked_pairs = pairs.filter(_dot_product("unit", "leader_unit") >= min_cosine).drop(
        "leader_unit"
    )
    return latest_per_key(linked_pairs, ["node"], xxhash64("leader"))


def _dot_product(left_col: str, right_col: str) -> Column:
    products = zip_with(left_col, right_col, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _plan_hot_bucket_splits(
    hot_entries: DataFrame, cliques: DataFrame, block_rows: int
) -> DataFrame:
    """Return each hot bucket's ``main_clique`` and the number of blocks inside and outside it."""
    clique_counts = (
        hot_entries.join(cliques, "node", "left")
        .groupBy("bucket", "size", "clique")
        .count()
    )
    largest_clique = F.max(when(isnotnull("clique"), struct("count", "clique"))).alias(
        "main"
    )
    clique_size = zeroifnull("main.count")
    return (
        clique_counts.groupBy("bucket", "size")
        .agg(largest_clique)
        .select(
            "bucket",
            col("main.clique").alias("main_clique"),
            ceil(clique_size / block_rows).alias("n_inside"),
            ceil((col("size") - clique_size) / block_rows).alias("n_outside"),
        )
    )


def _tiled(
    candidate_vectors: DataFrame, splits: DataFrame, n_batches: int
) -> DataFrame:
    """Hash small buckets into batches, and replicate each block of a hot bucket to its block pairs.

    Blocks outside a bucket's main clique are numbered first. Blocks inside it are paired only with
    those outside.
    """
    entries = candidate_vectors.select(
        "*", posexplode("buckets").alias("table_no", "bucket")
    )
    n_inside = col("n_inside")
    n_outside = col("n_outside")
    node_hash = xxhash64("node")
    in_main_clique = col("clique") == col("main_clique")
    block = when(in_main_clique, n_outside + pmod(node_hash, n_inside)).otherwise(
        pmod(node_hash, n_outside)
    )
    n_block_pairs = when(in_main_clique, n_outside).otherwise(n_outside + n_inside)
    batch_id = when(isnull(n_outside), pmod("bucket", lit(n_batches))).otherwise(
        col("bucket")
    )
    return (
        entries.join(with_join_hint(splits), "bucket", "left")
        .filter(~n_outside.eqNullSafe(0))
        .withColumn("block", block)
        .withColumn("partner", explode_outer(sequence(lit(0), n_block_pairs - 1)))
        .select(
            batch_id.alias("pack"),
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
            zeroifnull(col("block") - col("partner")).alias("side"),
            F.slice("buckets", 1, col("table_no")).alias("earlier_buckets"),
            coalesce("clique", "node").alias("clique"),
            *("bucket", "node", "copies", "vector"),
        )
    )


def _check(batch: pa.Table, min_cosine: float) -> pa.Table:
    """Verify a batch's buckets and return each linked node's local root and count of new links."""
    batch = batch.sort_by("bucket").combine_chunks().to_batches()[0]
    buckets = batch["bucket"].to_numpy()
    boundaries = [0, *(np.flatnonzero(buckets[1:] != buckets[:-1]) + 1), len(buckets)]
    results = [np.empty((3, 0), np.int64)]
    for start, end in pairwise(boundaries):
        if end - start > 1:
            results.append(
                _verify_bucket_links(batch.slice(start, end - start), min_cosine)
            )
    return pa.table(dict(zip(("node", "root", "links"), np.hstack(results))))


def _verify_bucket_links(bucket: pa.RecordBatch, min_cosine: float) -> np.ndarray:
    nodes, copies, sides = (
        bucket[name].to_numpy() for name in ("node", "copies", "side")
    )
    vectors, earlier_buckets = (
        bucket[name].flatten().to_numpy().reshape(len(nodes), -1)
        for name in ("vector", "earlier_buckets")
    )
    vectors = l2_normalize(vectors.astype(np.float64))
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    is_linked = vectors[left] @ vectors[right].T >= min_cosine
    src, dst = np.nonzero(is_linked if sides.any() else np.triu(is_linked, 1))
    src, dst = left[src], right[dst]
    # Count each pair once: in its clique, or else in the first hash table where it collides.
    for group_ids in (
        (bucket["clique"].to_numpy(), *earlier_buckets.T) if src.size else ()
    ):
        is_new = group_ids[src] != group_ids[dst]
        src, dst = src[is_new], dst[is_new]
    link_counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    roots = union_components(np.arange(len(nodes)), src, dst)
    result = np.stack([nodes, nodes[roots], link_counts.astype(np.int64)])
    return result[:, link_counts > 0]
