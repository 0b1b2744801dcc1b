"""Tests for SetSketch and the near-duplicate detection built on it."""

import random

import numpy as np
import pytest

from studylake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from studylake.llm.set_sketch import SetSketch, estimate_similarity, merge_sketches
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    collect_ordered_by_id,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.llm.plain import brute_force_text_dedup


def random_hashes(rng, count):
    return rng.integers(-(2**63), 2**63, count)


def test_merged_sketches_equal_sketch_of_union():
    hashes = random_hashes(np.random.default_rng(1), 3000)
    sketch = SetSketch(64)
    partial_sketches = sketch.registers(hashes[:2000]), sketch.registers(hashes[1000:])
    assert (merge_sketches(*partial_sketches) == sketch.registers(hashes)).all()
    assert (
        merge_sketches(partial_sketches[0], sketch.registers(hashes[:0]))
        == partial_sketches[0]
    ).all()


@pytest.mark.parametrize(
    ("own", "shared", "other"), [(10, 60, 10), (0, 3, 1), (100, 900, 200)]
)
def test_threshold_pairs_share_bands_and_have_unbiased_estimates(own, shared, other):
    rng = np.random.default_rng(shared)
    config = SimilarityConfig()
    sketch = SetSketch(config.bands * config.band_registers)
    band_match_rates, estimates = [], []
    for _ in range(500):
        hashes = random_hashes(rng, own + shared + other)
        a = sketch.registers(hashes[: own + shared])
        b = sketch.registers(hashes[own:])
        band_match_rates.append((a == b).reshape(config.bands, -1).all(axis=1).mean())
        other_sizes = np.array([shared + other])
        estimates.append(
            estimate_similarity(a, own + shared, b[None], other_sizes, 0.75)
        )
    assert min(band_match_rates) > 0 and np.mean(band_match_rates) == pytest.approx(
        0.75**5, abs=0.015
    )
    assert np.mean([estimate.similarity for estimate in estimates]) == pytest.approx(
        0.75, abs=0.02
    )
    assert max(estimate.log_ratio_against for estimate in estimates) < 9


def test_likelihood_ratio_rejects_dissimilar_pair():
    hashes = random_hashes(np.random.default_rng(2), 400)
    sketch = SetSketch(215)
    a = sketch.registers(hashes[:300])
    b = sketch.registers(hashes[100:])
    estimate = estimate_similarity(a, 300, b[None], np.array([300]), 0.75)
    assert (
        estimate.similarity == pytest.approx(0.5, abs=0.1)
        and estimate.log_ratio_against > 12
    )


def test_handles_threshold_boundary_short_texts_and_ascii_case_folding(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words), " ".join(words[:79]), " ".join(words[26:])]
    texts += ["Ab É", "aB\t\x0bÉ ", "ab é", "ab\xa0É", "", " ", None]
    assert collect_ordered_by_id(
        find_near_duplicate_groups(make_documents_df(spark, texts)),
        "n_shingles",
        "component_id",
    ) == [
        *[(100, 0), (75, 0), (74, 2)],
        *[(1, 3), (1, 3), (1, 5), (1, 6), (0, 7), (0, 8), (0, 9)],
    ]


@pytest.mark.usefixtures("as_if_large")
def test_clusters_and_chains_spanning_blocks_match_brute_force(spark):
    rng = random.Random(3)
    base_text = generate_text(rng, 120)
    chain = [generate_text(rng, 100)]
    shared_prefix = generate_text(rng, 60)
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        apply_random_edits(rng, base_text, rng.randrange(7)) for _ in range(200)
    ] + chain
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randrange(40))}" for _ in range(80)
    ]
    texts += [generate_text(rng, 30) for _ in range(80)]
    rng.shuffle(texts)
    result_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), SimilarityConfig(block_shingles=30_000)
    )
    assert collect_ordered_by_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force_text_dedup(texts)


def test_keeps_exactly_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [(None, "a"), (6, "a"), *[(5, "A"), (None, "b")] * 2, (6, "c"), (7, None)]
    deduplicated_rows = collect_sorted_rows(
        drop_near_duplicates(make_documents_df(spark, rows)), "doc_id", "text"
    )
    assert deduplicated_rows == [(None, "b"), (5, "A"), (6, "c"), (7, None)]
