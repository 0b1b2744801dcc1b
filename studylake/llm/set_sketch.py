"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", VLDB 2021).

Each set element is hashed to one exponentially distributed value per register. A register stores
the minimum, quantized to a power of the base. The fraction of equal registers approximates the
Jaccard similarity of two sets, and the direction of the differences indicates which set has more
elements that the other lacks.
"""

from typing import NamedTuple

import numpy as np

# Parameters from the paper for 16-bit registers.
BASE = 1.001
RATE = 20.0

_CHUNK_ELEMENTS = 512
_SIMILARITY_GRID = np.linspace(0.0, 1.0, 41)


class JointEstimate(NamedTuple):
    """Estimated similarity and log-likelihood ratio against a threshold, for each pair of sets."""

    similarity: np.ndarray
    log_ratio_against: np.ndarray


class SetSketch:
    """Builds sketches that can be merged and compared with each other."""

    def __init__(self, n_registers: int, seed: int = 0):
        multipliers = np.random.default_rng(seed).integers(
            2**32, size=n_registers, dtype=np.uint32
        )
        self._multipliers = multipliers | 1

    def registers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the sketch of a set of 64-bit hashes, or all zeros for an empty set."""
        if not hashes.size:
            return np.zeros(len(self._multipliers), np.uint16)
        elements = (hashes >> 32).astype(np.uint32) | 1
        minima = np.full(len(self._multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(elements), _CHUNK_ELEMENTS):
            register_hashes = (
                elements[start : start + _CHUNK_ELEMENTS, None] * self._multipliers
            )
            np.minimum(minima, register_hashes.min(axis=0), out=minima)
        exponential = -np.log1p(minima / -(2.0**32)) / RATE
        return np.maximum(1 - np.log(exponential) / np.log(BASE), 0).astype(np.uint16)


def merge_sketches(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(first, second)


def estimate_similarity(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
    threshold: float,
) -> JointEstimate:
    """Estimate one set's Jaccard similarity to several others by maximum-likelihood grid search.

    The counts of higher, lower and equal registers follow a multinomial distribution determined by
    the similarity and the two known sizes. The log ratio is 0 if the estimate meets the threshold.
    """
    n_higher = (registers > other_registers).sum(axis=1, keepdims=True)
    n_lower = (registers < other_registers).sum(axis=1, keepdims=True)
    size_ratio = (size / (size + other_sizes))[:, None]
    max_similarity = np.minimum(
        size_ratio / (1 - size_ratio), (1 - size_ratio) / size_ratio
    )
    candidates = np.hstack(
        [_SIMILARITY_GRID * max_similarity, np.minimum(threshold, max_similarity)]
    )

    def compute_prob_higher(ratio: np.ndarray) -> np.ndarray:
        return -np.log1p(
            -(ratio - (1 - ratio) * candidates) * (BASE - 1) / BASE
        ) / np.log(BASE)

    p_higher = compute_prob_higher(size_ratio)
    p_lower = compute_prob_higher(1 - size_ratio)
    outcomes = (
        (n_higher, p_higher),
        (n_lower, p_lower),
        (len(registers) - n_higher - n_lower, 1 - p_higher - p_lower),
    )
    log_likelihood = sum(
        count * np.log(np.maximum(prob, 1e-12)) for count, prob in outcomes
    )
    similarity = candidates[np.arange(len(candidates)), log_likelihood.argmax(axis=1)]
    log_ratio = log_likelihood.max(axis=1) - log_likelihood[:, -1]
    return JointEstimate(similarity, np.where(similarity >= threshold, 0.0, log_ratio))
