"""Tests for shard assignment by weighted rendezvous hashing."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from studylake.llm.sharding import (
    assign_shards,
    find_reassigned_rows,
    shard_for_key,
    write_shards,
)
from tests.builders import collect_rows, collect_sorted_rows

WEIGHTS = [1, 2, 0, 5]


@pytest.fixture
def sharded(spark):
    return (
        spark.range(40_000)
        .toDF("doc_id")
        .withColumn("shard", shard_for_key("doc_id", WEIGHTS))
    )


def test_shard_sizes_are_proportional_to_weights(sharded):
    shard_sizes = dict(collect_rows(sharded.groupBy("shard").count()))
    assert shard_sizes == pytest.approx({0: 5000, 1: 10_000, 3: 25_000}, rel=0.04)


@pytest.mark.parametrize(
    ("weights", "side", "shard", "share"),
    [([1, 2, 0, 5, 2], "new_shard", 4, 0.2), ([1, 0, 0, 5], "shard", 1, 0.25)],
)
def test_resharding_only_moves_rows_to_added_or_from_removed_shard(
    sharded, weights, side, shard, share
):
    reassigned_counts = Counter(
        collect_rows(find_reassigned_rows(sharded, weights), side)
    )
    assert reassigned_counts == pytest.approx({(shard,): 40_000 * share}, rel=0.04)


def test_int_and_bigint_keys_map_to_same_shard(sharded):
    assert find_reassigned_rows(
        sharded.withColumn("doc_id", expr("int(doc_id)")), WEIGHTS
    ).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_slots_are_contiguous_with_skewed_and_null_keys(spark, tmp_path):
    skewed_df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS doc_id"
    )
    write_shards(
        assign_shards(skewed_df, WEIGHTS), str(tmp_path / "shards"), rows_per_file=100
    )
    slots_by_shard = defaultdict(list)
    shards_by_doc_id = defaultdict(set)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    for shard, slot, doc_id in collect_sorted_rows(
        written_df, "shard", "slot", "doc_id"
    ):
        slots_by_shard[shard].append(slot)
        shards_by_doc_id[doc_id].add(shard)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert sum(map(len, slots_by_shard.values())) == 900 and {
        *map(len, shards_by_doc_id.values())
    } == {1}
    assert len(written_df.inputFiles()) >= 9


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")], [float("inf")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key("doc_id", weights)
