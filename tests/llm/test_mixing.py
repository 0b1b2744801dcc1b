"""Tests for source mixing with Pfair (proportionate-fair) scheduling."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from studylake.llm.mixing import (
    MAX_PERIOD,
    mix_sources,
    build_pfair_schedule,
    compute_temperature_shares,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpora import make_documents_df

MIXTURE_WEIGHTS = {"hot": 2, "small": 3, None: 2, "absent": 9, "unwanted": 0}


def max_share_deviation(sequence, shares):
    counts = Counter()
    total = sum(shares.values())
    max_lag = 0
    for length, source in enumerate(sequence, start=1):
        counts[source] += 1
        lags = (
            abs(counts[name] - Fraction(shares[name] * length, total))
            for name in shares
        )
        max_lag = max(max_lag, *lags)
    return max_lag


@pytest.fixture
def corpus(spark):
    sources = ["hot"] * 101 + ["small"] * 7 + [None] * 20 + ["unwanted", "unknown"]
    return make_documents_df(
        spark, [(doc_id, None, None, source) for doc_id, source in enumerate(sources)]
    )


@given(st.lists(st.integers(1, 30), min_size=1, max_size=8))
def test_share_deviation_stays_below_one_block(shares):
    schedule = sorted(
        (slot, source)
        for source, slots in enumerate(build_pfair_schedule(shares))
        for slot in slots
    )
    assert [slot for slot, _ in schedule] == list(range(len(schedule)))
    assert (
        max_share_deviation(
            [source for _, source in schedule] * 2, dict(enumerate(shares))
        )
        < 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_default_length_is_shortest_that_covers_every_document(corpus):
    mixed_df = mix_sources(corpus, MIXTURE_WEIGHTS, block_rows=3)
    rows = collect_sorted_rows(
        mixed_df, "position", "block", "source", "epoch", "doc_id"
    )
    assert [row[:2] for row in rows] == [(i, i // 3) for i in range(len(rows))]
    assert len({row[1:3] for row in rows}) == len(rows[::3])
    assert (
        max_share_deviation(
            [row[2] for row in rows[::3]], {"hot": 2, "small": 3, None: 2}
        )
        < 1
    )
    assert sorted(row[4] for row in rows if row[3] == 0) == list(range(128))
    assert rows[-1][2:4] == ("hot", 0)
    small_source_rows = [row[3:] for row in rows if row[2] == "small"]
    assert small_source_rows == [
        (i // 7, small_source_rows[i % 7][1]) for i in range(len(small_source_rows))
    ]


def test_explicit_length_is_respected_regardless_of_partitioning(corpus):
    rows = collect_sorted_rows(
        mix_sources(corpus, MIXTURE_WEIGHTS, length=70), "position", "source", "doc_id"
    )
    assert Counter(row[1] for row in rows) == {"hot": 20, "small": 30, None: 20}
    shorter_df = mix_sources(corpus.repartition(5), MIXTURE_WEIGHTS, length=33)
    assert collect_sorted_rows(shorter_df, "position", "source", "doc_id") == rows[:33]


def test_temperature_sampling_upweights_small_sources_and_drops_none():
    assert compute_temperature_shares({"a": 900, "b": 100}) == {"a": 750, "b": 250}
    assert compute_temperature_shares({"a": 10**9, None: 1}) == {"a": 1000, None: 1}


@pytest.mark.parametrize(
    "shares", [{"hot": -1}, {"hot": 0.5}, {"hot": MAX_PERIOD, "small": 1}]
)
def test_rejects_invalid_shares(corpus, shares):
    with pytest.raises(ValueError, match="shares must be"):
        mix_sources(corpus, shares)
