"""Tests for the quality rules and their calibration."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from studylake.llm import quality_rules as rules
from tests.builders import collect_rows
from tests.llm.corpora import (
    collect_ordered_by_id,
    make_documents_df,
    labels,
    generate_text,
)
from tests.llm.plain import compute_quality_counts


def make_quality_counts_df(spark, strata, symbol_counts):
    """Build text counts for 10,000-word documents that differ only in symbol count."""
    counts = dict.fromkeys(rules.TextCounts._fields, [0] * len(strata))
    counts |= {"n_words": [10_000] * len(strata), "n_symbols": symbol_counts}
    return spark.createDataFrame(
        pa.table({"doc_id": range(len(strata)), "lang": strata, **counts})
    )


@given(
    st.lists(
        st.sampled_from(
            ["a ", "a ", "a b ", "\n", "\r", "\x0c", "\xa0", "😀", "<#", "A"]
        )
    )
)
def test_counts_match_reference_implementation(fragments):
    text = "".join(fragments * 2)
    assert rules.count_text(text)[:5] == compute_quality_counts(text)


@pytest.mark.parametrize(("successes", "trials"), [(0, 59), (3, 200), (30, 1000)])
def test_binomial_tail_is_exact(successes, trials):
    terms = (
        math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k)
        for k in range(successes + 1)
    )
    assert rules.binomial_tail(successes, trials, 0.05) == pytest.approx(
        sum(terms), rel=1e-9
    )


def test_false_rejection_bound_holds_in_all_strata_when_classes_overlap(spark):
    rng = np.random.default_rng(1)
    docs_per_stratum = 1200
    n_strata = 40
    label_values = [0, 1] * (docs_per_stratum * n_strata // 2)
    good_counts = rng.integers(2000, size=len(label_values))
    bad_counts = rng.integers(1500, 2400, size=len(label_values))
    symbol_counts = np.where(label_values, good_counts, bad_counts)
    counts_df = make_quality_counts_df(
        spark,
        [str(n // docs_per_stratum) for n in range(len(label_values))],
        symbol_counts,
    )
    labels_df = labels(spark, "quality", label_values)
    cutoffs_df = rules.calibrate_cutoffs(counts_df, labels_df, max_false_rejection=0.2)
    # Symbol counts of good documents are uniformly distributed up to twice the nominal limit.
    false_rejection_rates = [
        1 - factor / 2 for (factor,) in collect_rows(cutoffs_df, "factor")
    ]
    assert (
        len(false_rejection_rates) == n_strata
        and 0.05 < np.mean(false_rejection_rates) <= max(false_rejection_rates) <= 0.2
    )


def test_each_stratum_needs_enough_samples_for_corrected_significance_level(spark):
    # With two strata the corrected significance level is 0.025; 0.95 ** n drops below it at n = 72.
    strata = [None] * 73 + ["few"] * 72 + ["unlabelled"]
    symbol_counts = [0] * 72 + [5000] + [0] * 71 + [5000, 5000]
    counts_df = make_quality_counts_df(spark, strata, symbol_counts)
    labels_df = labels(spark, "quality", [int(not n) for n in symbol_counts[:-1]])
    cutoffs_df = rules.calibrate_cutoffs(counts_df, labels_df)
    result_df = rules.apply_cutoffs(counts_df, cutoffs_df)
    rejected = collect_rows(result_df.filter("NOT kept"), "doc_id", "failed_rules")
    assert rejected == [(72, ["symbols_per_word"])]


def test_base_check_boundary_values(spark):
    def make_text(n_distinct, n_repeated=0):
        return " ".join([*map(str, range(n_distinct)), *map(str, range(n_repeated))])

    texts = [
        None,
        make_text(9),
        make_text(10),
        make_text(45, 5),
        make_text(44, 5),
        generate_text(random.Random(2), 50),
    ]
    counts_df = rules.with_text_counts(make_documents_df(spark, texts))
    empty_cutoffs_df = rules.calibrate_cutoffs(counts_df, labels(spark, "quality", []))
    result_df = rules.apply_cutoffs(counts_df, empty_cutoffs_df)
    expected_failures = [True, True, False, False, True, False]
    assert collect_ordered_by_id(result_df, "base_failed", "kept") == [
        (failed, not failed) for failed in expected_failures
    ]
