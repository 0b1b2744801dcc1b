"""A small byte-level convolutional network that classifies text as high or low quality.

The first layer convolves three bytes at a time and is average-pooled into cells of 16 bytes. The
second layer convolves four adjacent cells, followed by global max pooling and a logistic output
unit. Each byte has two inputs: its value and a repeat flag (``echo`` in the weights), which marks
whether the last four bytes also occurred shortly before. Filters on byte values alone could not
detect the repetition of an arbitrary word.

Documents are processed in chunks that overlap by the receptive field, so memory is bounded and the
score matches that of a single pass over the whole text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from studylake.llm.tasks import with_computed_columns
from studylake.llm.training import get_consistent_labels, sample_labelled_documents
from studylake.llm.words import encode_utf8

NUM_FILTERS = 16
BYTE_KERNEL_SIZE = 3
CELL_BYTES = 16
CELL_KERNEL_SIZE = 4
REPEAT_NGRAM_BYTES = 4
REPEAT_LOOKBACK_BYTES = 32
CHUNK_WINDOWS = 256

# Pad both ends of a text with a byte that never occurs in UTF-8.
_PADDING = 0xFF
_CONTEXT_BYTES = REPEAT_LOOKBACK_BYTES + REPEAT_NGRAM_BYTES - 1
_WINDOW_BYTES = CELL_KERNEL_SIZE * CELL_BYTES + BYTE_KERNEL_SIZE - 1


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The sample is capped per label by row count and by size in bytes."""

    rows_per_label: int = 2000
    bytes_per_label: int = 16 * 2**20
    steps: int = 300
    batch_size: int = 24
    learning_rate: float = 0.02
    weight_decay: float = 0.05
    seed: int = 0


class QualityNetwork:
    """Network weights with the forward and backward pass for a single document."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights
        # A convolution over one-hot inputs is an embedding lookup: one row per byte value,
        # first without and then with the repeat flag.
        embeddings = weights["bytes"] + weights["byte_bias"] / BYTE_KERNEL_SIZE
        self._lookup = np.concatenate(
            [embeddings, embeddings + weights["echo"][:, None]], axis=1
        )

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "QualityNetwork":
        """Initialize random filters and a zero output layer, so every text scores 0.5."""
        init_specs = {
            "bytes": (0.05, (BYTE_KERNEL_SIZE, 256, NUM_FILTERS)),
            "echo": (0.3, (BYTE_KERNEL_SIZE, NUM_FILTERS)),
            "byte_bias": (0.0, (NUM_FILTERS,)),
            "cells": (0.15, (CELL_KERNEL_SIZE * NUM_FILTERS, NUM_FILTERS)),
            "cell_bias": (0.0, (NUM_FILTERS,)),
            "output": (0.0, (NUM_FILTERS,)),
            "output_bias": (0.0, (1,)),
        }
        return cls(
            {
                name: rng.normal(0.0, std, shape).astype(np.float32)
                for name, (std, shape) in init_specs.items()
            }
        )

    def probability(self, text: bytes, chunk_windows: int = CHUNK_WINDOWS) -> float:
        """Return the predicted probability that the text is high quality."""
        return self._output(self._strongest(text, chunk_windows)[0])

    def add_gradients(
        self, text: bytes, label: int, gradients: dict[str, np.ndarray]
    ) -> None:
        """Accumulate the log loss gradient, which flows only through each filter's argmax window."""
        maxima, windows = self._strongest(text, CHUNK_WINDOWS)
        error = self._output(maxima) - label
        gradients["output"] += error * np.maximum(maxima, 0)
        gradients["output_bias"] += error

        grad_maxima = error * self.weights["output"] * (maxima > 0)
        activations = self._byte_responses(windows)
        cells = activations.reshape(
            NUM_FILTERS, CELL_KERNEL_SIZE, CELL_BYTES, NUM_FILTERS
        ).mean(axis=2)
        gradients["cells"] += cells.reshape(NUM_FILTERS, -1).T * grad_maxima
        gradients["cell_bias"] += grad_maxima

        grad_cells = (self.weights["cells"] * grad_maxima).T.reshape(cells.shape)
        grad_activations = np.repeat(grad_cells / CELL_BYTES, CELL_BYTES, axis=1) * (
            activations > 0
        )
        grad_activations = grad_activations.reshape(-1, NUM_FILTERS)
        gradients["byte_bias"] += grad_activations.sum(axis=0)
        for offset in range(BYTE_KERNEL_SIZE):
            repeat_flags, values = np.divmod(
                windows[:, offset:][:, : activations.shape[1]].ravel(), 256
            )
            gradients["echo"][offset] += grad_activations[repeat_flags > 0].sum(axis=0)
            flat_indices = (
                values[:, None] * NUM_FILTERS + np.arange(NUM_FILTERS)
            ).ravel()
            grad_bytes = np.bincount(
                flat_indices, grad_activations.ravel(), 256 * NUM_FILTERS
            )
            gradients["bytes"][offset] += grad_bytes.reshape(256, NUM_FILTERS)

    def _strongest(
        self, text: bytes, chunk_windows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each second-layer filter's maximum activation and the input window producing it."""
        n_cells = max(-(-len(text) // CELL_BYTES), CELL_KERNEL_SIZE)
        padding = bytes([_PADDING])
        left_padding = padding * (_CONTEXT_BYTES + BYTE_KERNEL_SIZE - 1)
        padded = left_padding + text.ljust(n_cells * CELL_BYTES, padding)
        chunk_bytes = (
            len(left_padding) + (chunk_windows + CELL_KERNEL_SIZE - 1) * CELL_BYTES
        )
        pool_weights = np.full(CELL_BYTES, 1 / CELL_BYTES, np.float32)

        maxima = np.full(NUM_FILTERS, -np.inf, np.float32)
        windows = np.zeros((NUM_FILTERS, _WINDOW_BYTES), np.intp)
        for first_cell in range(0, n_cells - CELL_KERNEL_SIZE + 1, chunk_windows):
            start = first_cell * CELL_BYTES
            inputs = _encode_chunk(padded[start : start + chunk_bytes])
            cells = pool_weights @ self._byte_responses(inputs).reshape(
                -1, CELL_BYTES, NUM_FILTERS
            )
            n_windows = len(cells) - CELL_KERNEL_SIZE + 1
            cell_windows = as_strided(
                cells, (n_windows, CELL_KERNEL_SIZE * NUM_FILTERS), cells.strides
            )
            activations = (
                cell_windows.copy() @ self.weights["cells"] + self.weights["cell_bias"]
            )
            argmax = activations.argmax(axis=0)
            chunk_maxima = activations[argmax, np.arange(NUM_FILTERS)]
            improved = chunk_maxima > maxima
            maxima[improved] = chunk_maxima[improved]
            windows[improved] = inputs[
                argmax[improved, None] * CELL_BYTES + np.arange(_WINDOW_BYTES)
            ]
        return maxima, windows

    def _byte_responses(self, inputs: np.ndarray) -> np.ndarray:
        n_positions = inputs.shape[-1] - BYTE_KERNEL_SIZE + 1
        sums = self._lookup[0].take(inputs[..., :n_positions], axis=0)
        for offset in range(1, BYTE_KERNEL_SIZE):
            sums += self._lookup[offset].take(
                inputs[..., offset : offset + n_positions], axis=0
            )
        return np.maximum(sums, 0, out=sums)

    def _output(self, maxima: np.ndarray) -> float:
        log_odds = (
            np.maximum(maxima, 0) @ self.weights["output"]
            + self.weights["output_bias"][0]
        )
        return float(1 + np.tanh(float(log_odds) / 2)) / 2


def score_quality(documents_df: DataFrame, network: QualityNetwork) -> DataFrame:
    """Add a quality ``score`` from 0 to 1. Null and empty texts are both scored as pure padding."""
    return with_computed_columns(
        documents_df,
        "text",
        "score double",
        lambda text: (network.probability(encode_utf8(text)),),
    )


def fit_quality_network(
    documents_df: DataFrame,
    labels_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
) -> QualityNetwork:
    """Train on the documents whose ``quality`` in ``labels_df`` is 1 (good) or 0 (bad).

    Both classes are weighted equally. If either has no examples, every text scores 0.5.
    """
    sample_df = sample_labelled_documents(
        documents_df, get_consistent_labels(labels_df, "quality"), config.rows_per_label
    )
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("label").orderBy("draw")
    )
    capped_df = (
        sample_df.filter(octet_length("text") <= config.bytes_per_label)
        .withColumn("bytes_so_far", cumulative_bytes)
        .filter(col("bytes_so_far") <= config.bytes_per_label)
    )
    texts_by_label: tuple[list[bytes], list[bytes]] = ([], [])
    for _, label, text in sorted(capped_df.select("draw", "label", "text").collect()):
        texts_by_label[label].append(encode_utf8(text))
    return _train_with_adamw(texts_by_label, config)


def _train_with_adamw(
    texts_by_label: Sequence[list[bytes]], config: TrainingConfig
) -> QualityNetwork:
    """Train on class-balanced batches with AdamW and linear learning rate decay to zero."""
    rng = np.random.default_rng(config.seed)
    network = QualityNetwork.untrained(rng)
    weights = network.weights
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, config.steps + 1) if all(texts_by_label) else ():
        gradients = {name: np.zeros_like(values) for name, values in weights.items()}
        for label, texts in enumerate(texts_by_label):
            for index in rng.integers(len(texts), size=config.batch_size // 2):
                network.add_gradients(texts[index], label, gradients)
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        for name, gradient in gradients.items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            # Scale per layer: per-weight scaling would let rare bytes overfit individual documents.
            second_moments[name] += 0.01 * (np.mean(gradient**2) - second_moments[name])
            scale = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
            update = first_moments[name] / (1 - 0.9**step) / scale
            weights[name] -= learning_rate * (
                update + config.weight_decay * weights[name]
            )
        network = QualityNetwork(weights)
    return network


def _encode_chunk(chunk: bytes) -> np.ndarray:
    """Encode each byte after the leading context as its value, plus 256 if it ends a repeated n-gram."""
    values = np.frombuffer(chunk, np.uint8)[_CONTEXT_BYTES:]
    ngrams = np.ndarray(
        len(chunk) - REPEAT_NGRAM_BYTES + 1, f"u{REPEAT_NGRAM_BYTES}", chunk, strides=1
    ).copy()
    previous_ngrams = as_strided(
        ngrams, (REPEAT_LOOKBACK_BYTES, len(values)), ngrams.strides * 2
    )
    repeat_flags = (previous_ngrams == ngrams[REPEAT_LOOKBACK_BYTES:]).any(axis=0) & (
        values != _PADDING
    )
    return values + 256 * repeat_flags.astype(np.intp)
