"""Group near-duplicate documents into connected components by shingle-set Jaccard similarity.

1. Documents with identical shingle sets collapse into one *node*, which gets a SetSketch.
2. Nodes that match on a full LSH band of registers share a *bucket*; only these are candidates.
3. Each candidate is assigned a *leader*, the best-connected node in any of its buckets. Nodes with
   the same leader form a *block*, so a duplicate cluster is compared once instead of once per band.
4. A group too large for one block is first compared with its leader only, and then split.
5. Two blocks form a *tile* if they share a bucket in which they are not yet known to be connected.
   Each task estimates a tile's pairwise similarities from the sketches, verifies plausible pairs
   on the full sets, and returns only the links that merge components.

Candidate pairs are never shuffled, and a task gets at most two blocks regardless of bucket skew.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from studylake.llm.frames import (
    with_join_hint,
    document_key,
    pack_row,
    with_component_minimum,
)
from studylake.llm.set_sketch import SetSketch, estimate_similarity
from studylake.llm.tasks import with_computed_columns
from studylake.llm.words import hash_shingles
from studylake.operators.keys import latest_per_key, join_aggregate
from studylake.storage.scratch import checkpoint, materialize, temporary_folder

# Fixed per-node cost, in shingles, added when sizing blocks. Limits the number of nodes per block.
_NODE_OVERHEAD = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH search parameters for near-duplicate detection.

    ``max_miss`` is the false-negative rate of the banding or the sketch estimate for a pair exactly
    at the threshold; the rate drops sharply above it. ``block_shingles`` only controls task size.
    """

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = 5
    band_registers: int = 5
    max_miss: float = 1e-5
    block_shingles: int = 2**20

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands that satisfies ``max_miss``."""
        band_miss_rate = 1 - float(self.threshold) ** self.band_registers
        return math.ceil(math.log(self.max_miss, max(band_miss_rate, self.max_miss)))

    def is_reached(self, overlap, size, other_size):
        """Check if Jaccard similarity meets the threshold. Accepts scalars, arrays or columns."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return denominator * overlap >= numerator * (size + other_size - overlap)


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the group, and that document is kept. If several texts
    share that id, only one is kept; a group with only null ids has a null ``component_id``. Texts
    that are null or have no words match nothing, and texts shorter than a shingle only match
    exact duplicates.
    """
    return _compute_dedup_decisions(documents, config).drop("key")


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicate_groups` group, even if rows repeat."""
    key_counts = (
        _compute_dedup_decisions(documents, config).groupBy("key", "kept").count()
    )
    affected_keys = materialize(key_counts.filter("NOT kept OR count > 1"))
    rows = pack_row(documents, key=document_key())
    deduped = rows.join(with_join_hint(affected_keys), "key", "left_anti")
    if not (duplicate_keys := affected_keys.filter("kept")).isEmpty():
        duplicate_rows = rows.join(with_join_hint(duplicate_keys), "key", "left_semi")
        representatives = latest_per_key(
            duplicate_rows, ["key"], col("row").cast("string")
        )
        deduped = deduped.unionByName(representatives)
    return deduped.select("row.*")


def _compute_dedup_decisions(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    texts = documents.select(document_key().alias("key"), "doc_id", "text")
    with temporary_folder(documents.sparkSession) as temp_dir:
        rows = _compute_sketches(texts, config, keep_sets=False)
        rows = materialize(
            rows.withColumn("node", monotonically_increasing_id()), temp_dir
        )
        representative = F.min(struct("key", "node", "registers")).alias("first")
        nodes = rows.filter("n_shingles > 0").groupBy("fingerprint").agg(representative)
        nodes = materialize(nodes.select("fingerprint", "first.*"), temp_dir)

        bucket_members = checkpoint(_find_shared_buckets(nodes, config))
        candidates = checkpoint(
            _assign_leaders(bucket_members).join(nodes.select("node", "key"), "node")
        )
        shingle_sets = _compute_sketches(
            texts.join(with_join_hint(candidates), "key"), config, keep_sets=True
        )
        shingle_sets = materialize(shingle_sets.dropDuplicates(["node"]), temp_dir)
        node_blocks = checkpoint(_assign_blocks(shingle_sets, config))
        tiles = (
            _assign_tiles(bucket_members, node_blocks)
            .join(node_blocks, "node")
            .join(shingle_sets, "node")
        )
        links = (
            tiles.select(
                "low", "high", "block", "node", "label", "registers", "shingles"
            )
            .groupBy("low", "high")
            .applyInArrow(
                lambda tile: _find_tile_links(tile, config), "node long, label long"
            )
            .union(node_blocks.select("node", "label"))
        )

        components = with_component_minimum(nodes.drop("registers"), links, "key")
        rows = rows.join(
            components.select("fingerprint", "minimum"), "fingerprint", "left"
        )
        min_key = coalesce("minimum", "key")
        component_id = when(~min_key["no_id"], min_key["id"]).alias("component_id")
        is_kept = (min_key == col("key")).alias("kept")
        return materialize(
            rows.select("key", "doc_id", "n_shingles", component_id, is_kept)
        )


def _compute_sketches(
    texts: DataFrame, config: SimilarityConfig, keep_sets: bool
) -> DataFrame:
    """Replace ``text`` with its sketch and either its shingle set or the set's ``fingerprint``."""
    sketch = SetSketch(config.bands * config.band_registers)

    def sketch_text(text: str | None) -> tuple:
        shingles = hash_shingles(text, config.shingle_words)
        set_or_fingerprint = (
            shingles if keep_sets else xxh3_128_digest(shingles.tobytes())
        )
        return len(shingles), sketch.registers(shingles).tobytes(), set_or_fingerprint

    set_field = "shingles array<long>" if keep_sets else "fingerprint binary"
    schema = f"n_shingles long, registers binary, {set_field}"
    return with_computed_columns(texts, "text", schema, sketch_text).drop("text")


def _find_shared_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``node``, ``bucket`` and bucket ``size`` for LSH buckets with more than one node."""
    band_bytes = 2 * config.band_registers
    band_hashes = (
        xxhash64(lit(band), substring("registers", band * band_bytes + 1, band_bytes))
        for band in range(config.bands)
    )
    entries = nodes.select("node", explode(array(*band_hashes)).alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("size"))
    return join_aggregate(
        entries, bucket_sizes.filter("size > 1").hint("shuffle_hash"), "bucket"
    )


def _assign_leaders(bucket_members: DataFrame) -> DataFrame:
    connectivity = bucket_members.groupBy("node").agg(F.sum("size").alias("reach"))
    best_node = F.max(struct("reach", "node")).alias("best")
    bucket_leaders = (
        bucket_members.join(connectivity, "node").groupBy("bucket").agg(best_node)
    )
    leader_candidates = join_aggregate(bucket_members, bucket_leaders, "bucket")
    return leader_candidates.groupBy("node").agg(F.max("best")["node"].alias("leader"))


def _assign_blocks(shingle_sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each node a ``block`` and a ``label`` (its leader if a verified match, else itself)."""
    n_splits = ceil(F.sum(col("n_shingles") + _NODE_OVERHEAD) / config.block_shingles)
    oversized_groups = (
        shingle_sets.groupBy("leader").agg(n_splits.alias("parts")).filter("parts > 1")
    )
    leader_sets = shingle_sets.selectExpr(
        "node AS leader", "shingles AS leader_shingles"
    )
    rows = join_aggregate(
        shingle_sets, oversized_groups.join(leader_sets, "leader"), "leader", "left"
    )
    overlap = array_size(array_intersect("shingles", "leader_shingles")).cast("long")
    matches_leader = config.is_reached(
        overlap, col("n_shingles"), array_size("leader_shingles")
    )
    return rows.withColumn("linked", matches_leader).select(
        "node",
        when(col("linked"), col("leader")).otherwise(col("node")).alias("label"),
        xxhash64("leader", "linked", pmod(xxhash64("node"), "parts")).alias("block"),
    )


def _assign_tiles(bucket_members: DataFrame, node_blocks: DataFrame) -> DataFrame:
    """Assign each ``node`` to the tiles that need it, keyed by their ``low`` and ``high`` block.

    A cell is the set of nodes sharing a bucket and a block. Cells whose nodes all have the bucket's
    main label are not compared with each other, so an oversized group that already matched its
    leader adds no further comparisons.
    """
    common_label = when(F.min("label") == F.max("label"), F.min("label")).alias("label")
    cells = bucket_members.join(node_blocks, "node").groupBy("bucket", "block")
    cells = checkpoint(cells.agg(collect_list("node").alias("nodes"), common_label))
    largest_cell_label = F.max(struct(F.size("nodes"), "label"))["label"].alias(
        "main_label"
    )
    main_labels = (
        cells.filter(isnotnull("label")).groupBy("bucket").agg(largest_cell_label)
    )
    other_cells = cells.toDF("bucket", "other_block", "other_nodes", "other_label")
    cell_pairs = (
        join_aggregate(cells, main_labels, "bucket", "left")
        .filter(_labels_may_differ("label", "main_label"))
        .join(other_cells, "bucket")
        .filter(_labels_may_differ("label", "other_label"))
    )
    tile_key = least("block", "other_block"), greatest("block", "other_block")
    tile_nodes = array_distinct(
        flatten(collect_set(array_union("nodes", "other_nodes")))
    )
    tiles = cell_pairs.groupBy(tile_key[0].alias("low"), tile_key[1].alias("high")).agg(
        tile_nodes.alias("nodes")
    )
    return tiles.select("low", "high", explode("nodes").alias("node"))


def _labels_may_differ(label_col: str, other_label_col: str) -> Column:
    return coalesce(col(label_col) != col(other_label_col), lit(True))


def _find_tile_links(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the matching pairs within one block or between two blocks."""
    tile = tile.sort_by("block")
    blocks, nodes, labels = (
        tile[name].to_numpy().copy() for name in ("block", "node", "label")
    )
    registers = np.frombuffer(b"".join(tile["registers"].to_pylist()), np.uint16)
    registers = registers.reshape(len(nodes), -1)
    bands = registers.view(f"V{2 * config.band_registers}")
    shingle_sets = [shingles.values.to_numpy() for shingles in tile["shingles"]]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    first_block_size = np.count_nonzero(blocks == blocks[0])
    threshold = float(config.threshold)

    links = []
    for i in range(first_block_size):
        candidates = np.arange(
            i + 1 if first_block_size == len(nodes) else first_block_size, len(nodes)
        )
        max_overlap = np.minimum(sizes[i], sizes[candidates])
        candidates = candidates[
            config.is_reached(max_overlap, sizes[i], sizes[candidates])
        ]
        candidates = candidates[labels[candidates] != labels[i]]
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        if not candidates.size:
            continue
        estimates, log_ratios = estimate_similarity(
            registers[i], sizes[i], registers[candidates], sizes[candidates], threshold
        )
        descending_order = np.argsort(-estimates)
        is_plausible = log_ratios[descending_order] <= -math.log(config.max_miss)
        for j in candidates[descending_order][is_plausible]:
            if labels[j] == labels[i]:
                continue
            overlap = len(
                np.intersect1d(shingle_sets[i], shingle_sets[j], assume_unique=True)
            )
            if config.is_reached(overlap, sizes[i], sizes[j]):
                labels[labels == labels[j]] = labels[i]
                links.append((nodes[i], nodes[j]))
    endpoints = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"node": endpoints[:, 0], "label": endpoints[:, 1]})
