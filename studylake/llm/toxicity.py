"""Score texts for toxicity based on the clauses matched by :mod:`~studylake.llm.abuse_grammar`.

Labelled documents extend the grammar's lexicon, in any language, and calibrate the mapping from a
text's maximum passage weight to a probability. Scoring by passage means that surrounding clean text
does not dilute a toxic passage, and isolated matches that are far apart do not accumulate.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate
from operator import mul

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    concat,
    count,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from studylake.functions.arrays import bind_once
from studylake.llm.abuse_grammar import AbuseGrammar, ClauseMatch
from studylake.llm.tasks import with_computed_columns
from studylake.llm.training import get_consistent_labels, sample_labelled_documents
from studylake.storage.scratch import materialize, temporary_folder

PASSAGE_CHARS = 2000
# Intercept, passage weight and text length coefficients. A short text of weight 2 scores 0.93.
DEFAULT_COEFFICIENTS = (-4.5, 6.5, -0.5)

STEM_LENGTHS = range(4, 9)
MAX_CANDIDATES = 1000
# Minimum ratio of a term's frequency in toxic text to its frequency in clean text.
MIN_LIFT = 10
# Minimum log-likelihood gain for a term: about log(20,000), to correct for multiple comparisons.
MIN_GAIN = 10.0
# Sample weight of a toxic document that is already covered by a selected term.
EXPLAINED_WEIGHT = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """An abuse grammar and a logistic regression model over its matches."""

    grammar: AbuseGrammar
    coefficients: tuple[float, ...] = DEFAULT_COEFFICIENTS

    def assess(self, text: str | None) -> tuple[float, int, float]:
        """Return the toxicity score, matched clause count and maximum passage weight."""
        matches = self.grammar.matches(text)
        weight = _max_passage_weight(matches)
        log_odds = sum(
            map(mul, _build_features(weight, len(text or "")), self.coefficients)
        )
        return (1 + math.tanh(log_odds / 2)) / 2, len(matches), weight


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, along with ``n_clauses`` and ``passage_weight``.

    Texts are not truncated. A null or empty text scores the same as a short text with no matches.
    """
    output_schema = "score double, n_clauses long, passage_weight double"
    return with_computed_columns(documents, "text", output_schema, model.assess)


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, rows_per_label: int = 4000
) -> ToxicityModel:
    """Fit a model on up to ``rows_per_label`` documents per ``toxic`` value (0 or 1) in ``labels``.

    Falls back to the untrained English grammar if either class has no examples.
    """
    with temporary_folder(documents.sparkSession) as temp_dir:
        sample = sample_labelled_documents(
            documents, get_consistent_labels(labels, "toxic"), rows_per_label
        )
        sample = materialize(sample, temp_dir)
        if sample.select("label").distinct().count() < 2:
            return ToxicityModel(AbuseGrammar({}))
        grammar = AbuseGrammar(
            _learn_toxic_lexicon(materialize(_count_word_contexts(sample), temp_dir))
        )
        scored = score_toxicity(sample, ToxicityModel(grammar))
        # Exclude toxic texts with no matches: they reflect lexicon gaps and would skew calibration.
        calibration_df = scored.filter("label = 0 OR n_clauses > 0")
        examples = sorted(
            calibration_df.select("label", "passage_weight", F.length("text")).collect()
        )
    features = np.array(
        [_build_features(weight, length) for _, weight, length in examples]
    )
    return ToxicityModel(
        grammar,
        _fit_logistic_regression(features, np.array([row.label for row in examples])),
    )


def _max_passage_weight(matches: list[ClauseMatch]) -> float:
    """Return the maximum total weight of clauses starting within a ``PASSAGE_CHARS`` window."""
    starts = [match.start for match in matches]
    prefix_sums = [0.0, *accumulate(match.weight for match in matches)]
    window_ends = (bisect_left(starts, start + PASSAGE_CHARS) for start in starts)
    return max(
        (prefix_sums[end] - prefix_sums[i] for i, end in enumerate(window_ends)),
        default=0.0,
    )


def _build_features(passage_weight: float, text_length: int) -> tuple[float, ...]:
    return 1.0, math.log1p(passage_weight), min(text_length / PASSAGE_CHARS, 1.0)


def _count_word_contexts(sample: DataFrame) -> DataFrame:
    """Count each word's ``uses`` per toxic document, pooling clean documents under a null ``draw``.

    Occurrences are deduplicated by context (the previous and next word), so copied text counts once.
    """

    def with_contexts(words: Column) -> Column:
        def to_word_context(word: Column, index: Column) -> Column:
            context = F.hash(get(words, index - 1), get(words, index + 1))
            return struct(word.alias("word"), context.alias("context"))

        return transform(words, to_word_context)

    words = regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0)
    return (
        sample.select("label", "draw", inline(bind_once(words, with_contexts)))
        .groupBy("label", "word", "context")
        .agg(F.min(when(col("label") == 1, col("draw"))).alias("draw"))
        .groupBy("word", "draw")
        .agg(count("*").alias("uses"))
    )


def _learn_toxic_lexicon(word_counts: DataFrame) -> dict[str, float]:
    """Greedily select toxic words and stems by log-likelihood gain and return their weights."""
    is_toxic = isnotnull("draw")
    class_totals = [
        zeroifnull(F.sum(when(condition, col("uses")))).alias(name)
        for name, condition in (("toxic", is_toxic), ("clean", ~is_toxic))
    ]
    total_toxic, total_clean = word_counts.agg(*class_totals).first()
    stems = (
        when(F.length("word") >= length, concat(substring("word", 1, length), lit("*")))
        for length in STEM_LENGTHS
    )
    entries = word_counts.withColumn(
        "entry", explode(array_compact(array("word", *stems)))
    )
    candidates = (
        entries.groupBy("entry")
        .agg(*class_totals, (F.min("draw") < F.max("draw")).alias("in_several"))
        .filter("in_several")
        .filter(
            col("toxic") * total_clean >= MIN_LIFT * (col("clean") + 0.5) * total_toxic
        )
        .orderBy(desc("toxic"), "entry")
        .take(MAX_CANDIDATES)
    )
    if not candidates:
        return {}
    # Sort whole words first, then longer stems, so that ties go to the most specific entry.
    candidates.sort(key=lambda row: (row.entry.endswith("*"), -len(row.entry)))
    terms = [row.entry for row in candidates]
    toxic_counts = (
        entries.filter(is_toxic & col("entry").isin(terms))
        .groupBy(
            (array_position(lit(terms), col("entry")) - 1).alias("entry_no"), "draw"
        )
        .agg(F.sum("uses"))
        .toArrow()
    )
    term_indices, doc_hashes, counts = (
        column.to_numpy() for column in toxic_counts.columns
    )
    clean_counts = np.array([row.clean for row in candidates])
    is_eligible = np.ones(len(terms), bool)
    is_covered = np.zeros(len(doc_hashes), bool)

    lexicon = {}
    while True:
        weighted_counts = counts * np.where(is_covered, EXPLAINED_WEIGHT, 1.0)
        gains = (
            _log_likelihood_ratios(
                np.bincount(term_indices, weighted_counts),
                clean_counts,
                total_toxic,
                total_clean,
            )
            * is_eligible
        )
        best_index = gains.argmax()
        if gains[best_index] < MIN_GAIN:
            return lexicon
        selected = candidates[best_index]
        lexicon[selected.entry] = 1 - (selected.clean / total_clean) / (
            selected.toxic / total_toxic
        )
        is_covered |= np.isin(doc_hashes, doc_hashes[term_indices == best_index])
        is_eligible &= [
            not (
                _matches_entry(term, selected.entry)
                or _matches_entry(selected.entry, term)
            )
            for term in terms
        ]


def _matches_entry(entry: str, term: str) -> bool:
    return entry == term or entry.endswith("*") and term.startswith(entry[:-1])


def _log_likelihood_ratios(
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    total_toxic: int,
    total_clean: int,
) -> np.ndarray:
    """Return one-sided log-likelihood ratios of higher frequency in toxic text vs. equal frequency."""
    pooled_rate = (toxic_counts + clean_counts) / (total_toxic + total_clean)
    gains = toxic_counts * np.log(toxic_counts / (pooled_rate * total_toxic))
    gains += clean_counts * np.log(
        np.maximum(clean_counts, 1) / (pooled_rate * total_clean)
    )
    return np.where(toxic_counts > pooled_rate * total_toxic, gains, 0.0)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit by damped Newton steps, with a unit normal prior centred on ``DEFAULT_COEFFICIENTS``."""
    coefficients = np.array(DEFAULT_COEFFICIENTS)
    for _ in range(100):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = (
            features.T @ (probabilities - labels) + coefficients - DEFAULT_COEFFICIENTS
        )
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(DEFAULT_COEFFICIENTS))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, 2 * np.abs(step).max())
    return tuple(coefficients.tolist())
