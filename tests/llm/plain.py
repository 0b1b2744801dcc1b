"""Brute-force reference implementations of the operators. Row ids are assumed to count from 0."""

import re
from collections import Counter
from itertools import combinations

import numpy as np

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def label_connected_components(n_nodes, edges):
    component_ids = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        if low != high:
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return component_ids


def brute_force_text_dedup(texts):
    """Return ``(n_shingles, component_id, kept)`` for each text."""

    def get_shingles(text):
        words = re.findall(
            WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}

    def meets_jaccard_threshold(a, b):
        n_shared = len(a & b)
        return n_shared and 100 * n_shared >= 75 * (len(a) + len(b) - n_shared)

    shingle_sets = [*map(get_shingles, texts)]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    ]
    component_ids = label_connected_components(len(shingle_sets), edges)
    return [
        (len(shingle_sets[i]), component_id, component_id == i)
        for i, component_id in enumerate(component_ids)
    ]


def brute_force_embedding_dedup(vectors):
    """Return ``(n_links, component_id, kept)`` for each vector."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = label_connected_components(
        len(unit_vectors), np.argwhere(adjacency).tolist()
    )
    return [
        (adjacency[i].sum(), component_id, component_id == i)
        for i, component_id in enumerate(component_ids)
    ]


def pattern_spans(text):
    """Return ``(kind, start, end)`` for each secret matched by the regex rules."""
    keywords = "password|passwd|secret|token|api_?key"
    rules = {
        "assign": (
            rf"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_quality_counts(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
