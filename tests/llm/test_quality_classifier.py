"""Tests for the convolutional quality classifier, using synthetic low-quality text."""

import random

import numpy as np
import pytest

from studylake.llm.quality_classifier import (
    QualityNetwork,
    TrainingConfig,
    fit_quality_network,
    score_quality,
)
from studylake.llm.training import get_consistent_labels, sample_labelled_documents
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    collect_ordered_by_id,
    make_documents_df,
    labels,
    generate_text,
)


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    weights = QualityNetwork.untrained(rng).weights
    return QualityNetwork(
        {name: w + rng.normal(0, 0.2, w.shape) for name, w in weights.items()}
    )


def generate_low_quality_text(rng):
    corrupt_word = rng.choice(
        [lambda word: f"{word.upper()}!!", "{}###".format, ("{0} " * 12).format]
    )
    return " ".join(map(corrupt_word, generate_text(rng, 30).split()))


def test_chunked_scoring_matches_single_pass(network):
    rng = random.Random(2)
    text = (
        generate_text(rng, 500) + generate_low_quality_text(rng) + "é" * 99
    ).encode()
    scores = [
        network.probability(text, chunk_windows) for chunk_windows in (1, 7, 10**6)
    ]
    assert scores == pytest.approx([scores[-1]] * 3, rel=1e-5)


def test_gradients_match_finite_differences(network):
    text = (generate_text(random.Random(3), 40) + " ha" * 30).encode()
    rng = np.random.default_rng(3)
    gradients = {
        name: np.zeros_like(values) for name, values in network.weights.items()
    }
    network.add_gradients(text, 1, gradients)
    for name, values in network.weights.items():
        step = rng.normal(0, 1e-4, values.shape)
        perturbed_networks = (
            QualityNetwork(network.weights | {name: values + s}) for s in (step, -step)
        )
        loss_plus, loss_minus = (
            -np.log(perturbed.probability(text)) for perturbed in perturbed_networks
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * step).sum(), rel=0.02, abs=1e-6
        )


def test_detects_unseen_low_quality_text_even_at_end_of_long_document(spark):
    rng = random.Random(4)
    label_values = [int(n % 4 > 0) for n in range(400)]
    texts = [
        (
            generate_text(rng, rng.randint(5, 300))
            if is_good
            else generate_low_quality_text(rng)
        )
        for is_good in label_values
    ]
    docs_df = make_documents_df(spark, texts)
    labels_df = labels(spark, "quality", label_values[:250])
    model = fit_quality_network(docs_df, labels_df, TrainingConfig(steps=120))
    long_text = generate_text(rng, 30_000)
    held_out_df = make_documents_df(
        spark,
        [*texts[250:], long_text, f"{long_text} {generate_low_quality_text(rng)}"],
    )
    scores = collect_ordered_by_id(score_quality(held_out_df, model), "score")
    assert [int(score >= 0.5) for score in scores] == [*label_values[250:], 1, 0]


def test_single_class_training_data_yields_neutral_scores(spark):
    model = fit_quality_network(
        make_documents_df(spark, ["a", "b"]), labels(spark, "quality", [1, None])
    )
    assert model.probability(b"a") == model.probability(b"") == 0.5


def test_sample_is_capped_per_label_and_excludes_conflicting_labels(spark):
    labels_df = labels(spark, "quality", [0, 0, *[1] * 50]).union(
        labels(spark, "quality", [1, 0])
    )
    docs_df = make_documents_df(spark, [*enumerate("x" * 52), (1, None)])
    sample_df = sample_labelled_documents(
        docs_df, get_consistent_labels(labels_df, "quality"), 3
    )
    assert collect_sorted_rows(sample_df, "label", "text") == [(0, ""), *[(1, "x")] * 3]
