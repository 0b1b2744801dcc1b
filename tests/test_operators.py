"""Tests comparing the distributed operators with brute-force results on skewed random input."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, spark_partition_id

from studylake.operators import keys, pairs
from studylake.operators.components import connected_components
from studylake.operators.ordering import (
    RANGE_PARTITION_COLUMN,
    RunningTotal,
    with_range_partitions,
    with_preceding_totals,
)
from studylake.operators.similarity import find_similar_sets, join_by_edit_distance
from tests import brute_force
from tests.builders import collect_rows, collect_sorted_rows


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaaabcd"), n, rng.choice([None, -3, 0, 7])) for n in range(500)
    ]
    df = spark.createDataFrame(rows, "team string, place int, points int")
    totals = {
        "in_team": RunningTotal(col("points"), per=("team",)),
        "overall": RunningTotal(col("points")),
    }

    expected, team_totals = [], Counter()
    for team, place, points in sorted(rows):
        expected.append((team, place, points, team_totals[team], team_totals.total()))
        team_totals[team] += points or 0
    assert (
        collect_sorted_rows(with_preceding_totals(df, ["team", "place"], **totals))
        == expected
    )
    partition_sizes_df = (
        with_range_partitions(df, "team", "place")
        .groupBy(RANGE_PARTITION_COLUMN)
        .count()
    )
    assert max(size for _, size in collect_rows(partition_sizes_df)) < len(rows) / 5


@pytest.mark.parametrize("then_grouped", [False, True])
def test_join_aggregate_allows_aqe_skew_join(spark, configure, then_grouped):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(20_000, numPartitions=8).selectExpr(
        "id", "greatest(id, 19000) AS key"
    )
    joined_df = keys.join_aggregate(skewed_df, skewed_df.groupBy("key").count(), "key")
    if then_grouped:
        joined_df = joined_df.groupBy("key").agg(F.max("id"), F.max("count"))
    assert len(joined_df.collect()) == (1000 if then_grouped else 20_000)
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.usefixtures("as_if_large")
def test_tiled_join_distributes_hot_key_and_returns_all_matches(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_ROWS", 8)
    rows = [("hot", 100, n) for n in range(100)] + [("cold", 1, 0)]
    left_df, right_df = (
        spark.createDataFrame(rows, ["key", "size", side]) for side in "ab"
    )
    joined_rows = collect_rows(
        pairs.tiled_join(left_df, right_df, "key", "a", "b"), "*", spark_partition_id()
    )

    expected = [
        ("cold", 0, 0),
        *(("hot", *pair) for pair in product(range(100), repeat=2)),
    ]
    assert sorted(row[:3] for row in joined_rows) == expected
    assert max(Counter(row[3] for row in joined_rows).values()) < len(joined_rows) / 4


def test_connected_components_handles_chain_star_and_sparse_graphs(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(-(10**15), 10**15), 900)
    edges = [*pairwise(nodes[:400]), *((nodes[400], leaf) for leaf in nodes[400:700])]
    edges += [tuple(rng.sample(nodes[700:], 2)) for _ in range(70)] * 2
    components_df = connected_components(
        spark.createDataFrame([(node,) for node in nodes], "node long"),
        spark.createDataFrame(edges, "a long, b long"),
    )
    actual = collect_rows(components_df.groupBy("component").agg(collect_list("node")))
    expected = set(brute_force.components(nodes, edges).values())
    assert sorted(sorted(members) for _, members in actual) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize(("max_edits", "tile_rows"), [(1, 512), (2, 512), (2, 4)])
def test_edit_distance_join_matches_brute_force(
    spark, monkeypatch, max_edits, tile_rows
):
    monkeypatch.setattr(pairs, "TILE_ROWS", tile_rows)
    rng = random.Random(max_edits)
    texts = {"".join(rng.choices("aé診𝔘", k=rng.randrange(8))) for _ in range(250)}
    df = spark.createDataFrame(
        [(text, text) for text in texts], "query string, entry string"
    )
    distances = (
        (*pair, brute_force.edit_distance(*pair)) for pair in product(texts, repeat=2)
    )
    expected = sorted(row for row in distances if row[2] <= max_edits)
    assert collect_sorted_rows(join_by_edit_distance(df, df, max_edits)) == expected


@pytest.mark.parametrize("threshold", [0.5, 0.85])
def test_find_similar_sets_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(150)]
    sets = []
    for size in [*range(1, 24), *range(36, 52)]:
        base_words = rng.sample(vocabulary, size)
        for _ in range(6):
            sampled_words = rng.sample(base_words, size - rng.randint(0, size // 5))
            sets.append(
                frozenset(sampled_words + rng.sample(vocabulary, rng.randrange(3)))
            )
    df = spark.createDataFrame(list(enumerate(map(list, sets))), ["set_id", "words"])
    expected = [
        (a, b, len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if Fraction(len(set_a & set_b), len(set_a | set_b)) >= Fraction(str(threshold))
    ]
    assert collect_sorted_rows(find_similar_sets(df, threshold)) == expected
