"""Heuristic quality rules with cutoffs calibrated to bound the false rejection rate.

Each rule has a predefined nominal limit. All limits are scaled by a single factor, chosen from a
grid ordered from loose to strict. Within each stratum, the factors are tested in that order on
labelled documents: a factor is *certified* if an exact binomial test shows that it rejects less
than the allowed fraction of good documents, and testing stops at the first failure. Fixed-sequence
testing needs no multiple-testing correction; a Bonferroni correction is applied across strata.
Every certified factor satisfies the bound, so the one with the fewest errors is selected
(Angelopoulos et al., "Learn then Test", 2021).
"""

from collections.abc import Mapping
from math import exp, lgamma, log, log1p
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    greatest,
    lit,
    size,
    try_divide,
    when,
    zeroifnull,
)

from studylake.llm.frames import with_join_hint, pack_row, unpack_row
from studylake.llm.tasks import with_computed_columns
from studylake.llm.training import get_consistent_labels
from studylake.llm.words import encode_utf8, hash_word_ngrams
from studylake.operators.keys import join_aggregate
from studylake.storage.scratch import materialize

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
REPEAT_WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Candidate scale factors for the nominal limits: from 8 down to 1/4, in eight steps per halving.
CUTOFF_FACTORS = tuple(2 ** (3 - step / 8) for step in range(41))


class TextCounts(NamedTuple):
    """Text statistics used by the rules. Words split on ASCII whitespace, lines on line feeds."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_capitals: int


class Rule(NamedTuple):
    """An upper limit on the ratio of two :class:`TextCounts` fields."""

    numerator: str
    denominator: str
    nominal_limit: float


RULES = {
    "symbols_per_word": Rule("n_symbols", "n_words", 0.1),
    "duplicate_line_share": Rule("n_dup_lines", "n_lines", 0.3),
    "repeated_word_share": Rule("n_repeat_words", "n_words", 0.15),
    "capital_share": Rule("n_capitals", "word_chars", 0.25),
    "mean_word_length": Rule("word_chars", "n_words", 10.0),
}


def with_text_counts(documents_df: DataFrame) -> DataFrame:
    """Add :class:`TextCounts` columns computed over the full text; all are 0 if it is null or empty."""
    schema_ddl = ", ".join(f"{name} long" for name in TextCounts._fields)
    return with_computed_columns(documents_df, "text", schema_ddl, count_text)


def count_text(text: str | None) -> TextCounts:
    """Compute text statistics, ignoring blank lines. Repeats include an n-gram's first occurrence."""
    raw = encode_utf8(text)
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n_whitespace = len(raw) - sum(map(len, words))
    return TextCounts(
        n_words=len(words),
        word_chars=len(text or "") - n_whitespace,
        n_symbols=len(raw) - len(raw.translate(None, SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_window_words(words),
        n_lines=len(lines),
        n_capitals=len(raw) - len(raw.translate(None, CAPITALS)),
    )


def calibrate_cutoffs(
    counts_df: DataFrame,
    labels_df: DataFrame,
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Mapping[str, Rule] = RULES,
) -> DataFrame:
    """Return one row per labelled ``stratum`` with its cutoff ``factor`` and calibration counts.

    With the given confidence, jointly across all strata, the calibrated rules reject at most
    ``max_false_rejection`` of the good documents that pass the base check. All documents with a
    ``quality`` in ``labels_df`` are used; they must not have been used to tune the nominal limits.
    The factor is null if there are too few good examples to certify one. Null is its own stratum.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError(
            "the rejection rate and the confidence must lie between 0 and 1"
        )
    n_cutoffs_passed = size(
        F.filter(lit(list(CUTOFF_FACTORS)), lambda factor: _severity(rules) <= factor)
    )
    binned_df = counts_df.where(~_fails_base_check()).select(
        "doc_id",
        col(stratum_col).cast("string").alias("stratum"),
        n_cutoffs_passed.alias("rung"),
    )
    labelled_df = join_aggregate(
        binned_df, get_consistent_labels(labels_df, "quality"), "doc_id"
    )
    histogram_df = materialize(labelled_df.groupBy("stratum", "label", "rung").count())
    alpha = (1 - confidence) / max(histogram_df.select("stratum").distinct().count(), 1)

    def calibrate_stratum(bins: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((2, len(CUTOFF_FACTORS) + 1), np.int64)
        counts[bins["label"], bins["rung"]] = bins["count"]
        bad, good = counts.cumsum(axis=1)
        index = _select_certified_cutoff(bad, good, max_false_rejection, alpha)
        result = (
            (None, 0, 0)
            if index is None
            else (CUTOFF_FACTORS[index], good[index], bad[index])
        )
        return pd.DataFrame([(bins["stratum"].iloc[0], good[-1], bad[-1], *result)])

    schema = (
        "stratum string, n_good long, n_bad long, "
        "factor double, good_rejected long, bad_rejected long"
    )
    return materialize(
        histogram_df.groupBy("stratum").applyInPandas(calibrate_stratum, schema)
    )


def apply_cutoffs(
    counts_df: DataFrame,
    cutoffs_df: DataFrame,
    stratum_col: str = "lang",
    rules: Mapping[str, Rule] = RULES,
) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` and ``kept`` (true if the base check and all rules pass).

    The base check is not calibrated: it rejects texts that are very short (including null and
    empty) or highly repetitive. A ratio equal to its cutoff passes. In a stratum without a factor
    the rules reject nothing, since the false rejection rate could not be bounded.
    """
    packed_df = pack_row(
        counts_df,
        own_stratum=col(stratum_col).cast("string"),
        base_failed=_fails_base_check(),
    )
    factors_df = with_join_hint(cutoffs_df.select("stratum", "factor"))
    packed_df = packed_df.join(
        factors_df, col("own_stratum").eqNullSafe(col("stratum")), "left"
    )
    violations = (
        when(_ratio_to_limit(rule, "row.") > col("factor"), lit(name))
        for name, rule in rules.items()
    )
    failed_rules = array_compact(array(*violations))
    passes_checks = ~col("base_failed") & (size(failed_rules) == 0)
    output_columns = {
        "base_failed": col("base_failed"),
        "kept": passes_checks,
        "failed_rules": failed_rules,
    }
    return unpack_row(packed_df, output_columns)


def binomial_tail(successes: int, trials: int, probability: float) -> float:
    """Return the exact binomial CDF at ``successes``, or 1 if that is at or above the mean.

    Terms are summed in descending order until they no longer change the total.
    """
    if successes >= trials * probability:
        return 1.0
    log_coefficient = (
        lgamma(trials + 1) - lgamma(successes + 1) - lgamma(trials - successes + 1)
    )
    term = exp(
        log_coefficient
        + successes * log(probability)
        + (trials - successes) * log1p(-probability)
    )
    total = 0.0
    while total + term > total:
        total += term
        term *= successes * (1 - probability) / ((trials - successes + 1) * probability)
        successes -= 1
    return total


def _select_certified_cutoff(
    bad: np.ndarray, good: np.ndarray, max_rate: float, alpha: float
) -> int | None:
    """Pick the best certified cutoff index. Both arrays hold rejections per cutoff, then the total."""
    n_certified = 0
    while (
        n_certified < len(CUTOFF_FACTORS)
        and binomial_tail(good[n_certified], good[-1], max_rate) <= alpha
    ):
        n_certified += 1
    if not n_certified:
        return None
    errors = (good - bad)[:n_certified]
    best_indices = np.flatnonzero(errors == errors.min())
    # Break ties with the middle cutoff, which leaves the widest margin on both sides.
    return int(best_indices[len(best_indices) // 2])


def _fails_base_check() -> Column:
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | is_repetitive


def _ratio_to_limit(rule: Rule, prefix: str = "") -> Column:
    ratio = try_divide(prefix + rule.numerator, prefix + rule.denominator)
    return zeroifnull(ratio) / rule.nominal_limit


def _severity(rules: Mapping[str, Rule]) -> Column:
    """Return the smallest factor at which a document passes all rules."""
    return greatest(lit(0.0), *map(_ratio_to_limit, rules.values()))


def _count_repeated_window_words(words: list[bytes]) -> int:
    hashes = hash_word_ngrams(words, REPEAT_WINDOW_WORDS)
    sorted_hashes = np.sort(hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not duplicates.size:
        return 0
    starts = np.flatnonzero(
        duplicates.take(duplicates.searchsorted(hashes), mode="clip") == hashes
    )
    return (
        int(np.minimum(np.diff(starts), REPEAT_WINDOW_WORDS).sum())
        + REPEAT_WINDOW_WORDS
    )
