"""Euclidean p-stable LSH for unit vectors (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, high cosine similarity implies a small Euclidean distance. Each hash table
quantizes several Gaussian projections into intervals, and vectors that fall into the same
intervals share a bucket. Within a bucket, each vector is represented by the *sign bits* of
additional projections: each bit differs between two vectors with probability angle / pi, so a few
bytes are enough to filter out most false candidates.
"""

import math
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# Interval width, as a multiple of the maximum distance at which two vectors still match.
QUANTIZATION_WIDTH = 5.0
# Projections are added until a bucket holds about this many unrelated vectors.
BUCKET_ROWS = 128
MIN_PROJECTIONS = 4
MAX_PROJECTIONS = 24
# Fraction of the false negative budget allocated to the sign-bit filter rather than bucketing.
SIGN_MISS_SHARE = 0.05

_WORD_BITS = 64


class _RandomProjections(NamedTuple):
    """Random hash parameters for vectors of a given dimension."""

    directions: np.ndarray
    offsets: np.ndarray
    multipliers: np.ndarray
    salts: np.ndarray
    sign_directions: np.ndarray


class PStableLSH:
    """An LSH family sized for ``n_vectors``, with false negative rate ``max_miss`` at ``min_cosine``.

    A pair is missed if it shares no bucket or differs in more than ``max_flips`` sign bits.
    """

    def __init__(self, n_vectors: int, min_cosine: float, max_miss: float, seed: int):
        n_vectors = max(n_vectors, 1)
        radius = math.sqrt(2 - 2 * min_cosine)
        self.width = QUANTIZATION_WIDTH * radius
        unrelated_collision_prob = collision_probability(math.sqrt(2), self.width)
        target_projections = math.ceil(
            math.log(BUCKET_ROWS / n_vectors, unrelated_collision_prob)
        )
        self.projections = min(
            max(target_projections, MIN_PROJECTIONS), MAX_PROJECTIONS
        )
        recall_per_table = collision_probability(radius, self.width) ** self.projections
        self.tables = math.ceil(
            math.log((1 - SIGN_MISS_SHARE) * max_miss, 1 - recall_per_table)
        )
        # Larger datasets need more sign bits because the nearest unrelated vectors are closer.
        self.n_signs = _WORD_BITS * max(math.ceil(math.log(n_vectors, 256)), 2)
        flip_prob = math.acos(min_cosine) / math.pi
        self.max_flips = _binomial_upper_quantile(
            self.n_signs, flip_prob, SIGN_MISS_SHARE * max_miss
        )
        self._seed = seed
        self._by_dimension: dict[int, _RandomProjections] = {}

    def buckets(self, vector: list[float]) -> np.ndarray:
        """Return the vector's bucket in each table. Buckets are distinct across tables and dimensions."""
        return self.buckets_and_signs(vector)[0]

    def buckets_and_signs(self, vector: list[float]) -> tuple[np.ndarray, bytes]:
        """Return the vector's :meth:`buckets` and its sign bits packed into whole 64-bit words."""
        params = self._draws(len(vector))
        unit_vector = l2_normalize(np.array(vector))
        intervals = np.floor(params.directions @ unit_vector + params.offsets).astype(
            np.int64
        )
        buckets = (intervals * params.multipliers).sum(axis=1) + params.salts
        return buckets, np.packbits(params.sign_directions @ unit_vector > 0).tobytes()

    def _draws(self, dimension: int) -> _RandomProjections:
        if dimension not in self._by_dimension:
            rng = np.random.default_rng([self._seed, dimension])
            shape = self.tables, self.projections
            self._by_dimension[dimension] = _RandomProjections(
                rng.normal(size=(*shape, dimension)) / self.width,
                rng.uniform(size=shape),
                rng.integers(2**63, size=shape),
                rng.integers(2**63, size=self.tables),
                rng.normal(size=(self.n_signs, dimension)),
            )
        return self._by_dimension[dimension]


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that one projection maps points ``distance`` apart to the same interval."""
    ratio = width / distance
    boundary_term = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - boundary_term


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale to unit length, dividing by the largest magnitude first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _binomial_upper_quantile(trials: int, probability: float, alpha: float) -> int:
    """Return the smallest success count that is exceeded with probability at most ``alpha``."""
    counts = range(trials, -1, -1)
    pmf = (
        math.comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
        for k in counts
    )
    return next(k for k, tail_prob in zip(counts, accumulate(pmf)) if tail_prob > alpha)
