"""Word tokenization and n-gram (shingle) hashing."""

import numpy as np
from xxhash import xxh3_64_intdigest

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def encode_utf8(text: str | None) -> bytes:
    """Encode text as UTF-8, so ``split`` and ``lower`` only affect ASCII whitespace and letters."""
    return (text or "").encode()


def hash_word_ngrams(words: list[bytes], ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each word n-gram in order, or an empty array if too few words."""
    num_ngrams = max(len(words) - ngram_size + 1, 0)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(ngram_size):
        hashes ^= hashes >> np.uint64(29)
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + num_ngrams]
    return hashes


def hash_shingles(text: str | None, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of the text's shingles, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    words = encode_utf8(text).lower().split()
    if not words:
        return np.empty(0, np.int64)
    hashes = np.sort(
        hash_word_ngrams(words, min(shingle_size, len(words))).view(np.int64)
    )
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]
