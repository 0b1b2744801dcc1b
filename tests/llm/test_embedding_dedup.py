"""Tests for near-duplicate detection on embeddings."""

import math

import numpy as np
import pyarrow as pa
import pytest

from studylake.llm import embedding_dedup
from studylake.llm.embedding_dedup import find_near_duplicate_vectors
from studylake.llm.stable_hashes import PStableLSH
from tests.builders import collect_sorted_rows
from tests.llm.corpora import collect_ordered_by_id
from tests.llm.plain import brute_force_embedding_dedup

RESULT_COLUMNS = ("n_links", "component_id", "kept")


def make_embeddings_df(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
    )
    return spark.createDataFrame(table)


def make_vector_with_similarity(rng, vector, cosine):
    unit = vector / np.linalg.norm(vector)
    noise = rng.normal(size=len(vector))
    orthogonal = noise - noise @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.fixture
def shipped(monkeypatch):
    """Record the number of vectors that each search shuffles for exact comparison."""
    counts = []
    original_tiled = embedding_dedup._tiled

    def counting_tiled(*args):
        tiles_df = original_tiled(*args)
        counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(embedding_dedup, "_tiled", counting_tiled)
    return counts


@pytest.mark.parametrize("n_vectors", [1000, 10**9])
def test_sign_filter_keeps_threshold_pairs_and_rejects_dissimilar_pairs(n_vectors):
    rng = np.random.default_rng(4)
    lsh = PStableLSH(n_vectors, 0.95, 1e-3, seed=0)

    def hamming_distance(vector, cosine):
        pair = vector, make_vector_with_similarity(rng, vector, cosine)
        a, b = (int.from_bytes(lsh.buckets_and_signs(v)[1]) for v in pair)
        return (a ^ b).bit_count()

    vectors = rng.normal(size=(1000, 64))
    assert max(hamming_distance(vector, 0.95) for vector in vectors) <= lsh.max_flips
    assert min(hamming_distance(vector, 0.2) for vector in vectors) > lsh.max_flips


@pytest.mark.parametrize("n_vectors", [1000, 10**9])
def test_lsh_has_high_recall_and_few_false_collisions_at_any_scale(n_vectors):
    rng = np.random.default_rng(1)
    lsh = PStableLSH(n_vectors, 0.95, 1e-3, seed=0)

    def get_bucket_collisions(cosine):
        pairs = (
            (v, make_vector_with_similarity(rng, v, cosine))
            for v in rng.normal(size=(1000, 64))
        )
        return np.array([lsh.buckets(a) == lsh.buckets(b) for a, b in pairs])

    assert get_bucket_collisions(0.95).any(axis=1).mean() > 0.99
    assert get_bucket_collisions(0.0).mean() * n_vectors < 256


@pytest.mark.usefixtures("as_if_large")
def test_hot_cluster_split_into_blocks_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    random_vectors = list(rng.normal(size=(300, 24)))
    chain = [random_vectors[1]]
    for _ in range(30):
        chain.append(
            5
            * make_vector_with_similarity(
                rng, chain[-1], rng.choice([0.951, 0.951, 0.949])
            )
        )
    cluster = [
        make_vector_with_similarity(rng, random_vectors[0], rng.uniform(0.96, 1))
        for _ in range(150)
    ]
    vectors = rng.permutation(random_vectors + chain + cluster + cluster[:5] * 10)
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, list(vectors)), max_miss=1e-7, block_rows=40
    )
    assert collect_ordered_by_id(
        result_df, *RESULT_COLUMNS, key="vec_id"
    ) == brute_force_embedding_dedup(vectors)


def test_dense_clusters_are_counted_without_pairwise_comparison(spark, shipped):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(2, 24))
    cluster_vectors = [
        make_vector_with_similarity(rng, centroid, 0.995)
        for centroid in centroids
        for _ in range(400)
    ]
    borderline_vectors = [
        make_vector_with_similarity(rng, centroids[0], cosine)
        for cosine in (0.94, 0.955, 0.96)
    ]
    vectors = rng.permutation(
        cluster_vectors + borderline_vectors + cluster_vectors[:3] * 5
    )
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, list(vectors)), max_miss=1e-7, block_rows=10
    )
    assert collect_ordered_by_id(
        result_df, *RESULT_COLUMNS, key="vec_id"
    ) == brute_force_embedding_dedup(vectors)
    n_tables = PStableLSH(len(vectors), 0.95, 1e-7, seed=0).tables
    assert shipped[0] < 2 * n_tables * len(vectors)


def test_singletons_are_not_shuffled_and_small_groups_are_shuffled_once(spark, shipped):
    rng = np.random.default_rng(5)
    originals = list(rng.normal(size=(1000, 64)))
    variants = [
        make_vector_with_similarity(rng, v, cosine)
        for v in originals[:30]
        for cosine in (0.949, 0.951, 0.99)
    ]
    vectors = rng.permutation(originals + variants)
    result_df = find_near_duplicate_vectors(make_embeddings_df(spark, list(vectors)))
    assert collect_ordered_by_id(
        result_df, *RESULT_COLUMNS, key="vec_id"
    ) == brute_force_embedding_dedup(vectors)
    assert 120 <= shipped[0] < 140


def test_handles_invalid_vectors_null_or_duplicate_ids_and_column_name_collisions(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_vectors = [
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0],
        [1.0, 1.0],
        [1.0, 1.0, 0.0],
    ]
    embeddings_df = make_embeddings_df(
        spark, invalid_vectors + valid_vectors, [*range(12), None, 20, 21, 21, 22]
    )
    result_df = find_near_duplicate_vectors(
        embeddings_df.selectExpr("*", "'x' AS kept", "'y' AS node", "'z' AS row")
    )
    assert collect_sorted_rows(result_df, "vec_id", *RESULT_COLUMNS) == [
        (None, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *[(20, 3, 20, True), (21, 3, 20, False), (21, 3, 20, False), (22, 0, 22, True)],
    ]
    assert set(collect_sorted_rows(result_df, "node", "row")) == {("y", "z")}


def test_empty_input_returns_empty_result(spark):
    assert (
        find_near_duplicate_vectors(make_embeddings_df(spark, []))
        .select(*RESULT_COLUMNS)
        .isEmpty()
    )
