"""Detect credentials in text using only built-in Spark functions.

Regular expressions match well-known formats. Any other long token is scored with two
character-level Markov chains, one trained on random strings and one on ordinary identifiers, and
is flagged as a secret if it is much more likely under the first.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    broadcast,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    exists,
    explode,
    from_json,
    get,
    greatest,
    initcap,
    inline,
    instr,
    isnotnull,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha1,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from studylake.functions.arrays import bind_once

# Span kinds, in tie-break order for spans with the same start offset.
PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "random")

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 8
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
HEX_STRING_PATTERN = "[0-9a-f]{32,}"

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/",
    "_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_TOKEN_CHAR_PATTERN = "[a-zA-Z0-9+/_-]"


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for each character transition."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Sum the log ratios over all bigrams of a token made of letters, digits and ``+/_-``."""
        lookup = from_json(lit(str(list(self.log_ratios))), "array<double>")
        return aggregate(
            _bigram_indices(token),
            lit(0.0),
            lambda acc, bigram: acc + get(lookup, bigram),
        )


def find_secrets(
    documents_df: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_log_ratio: float = 10.0,
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) spans sorted by start and kind.

    Offsets are zero-based code point positions, and the end is exclusive. Spans of the same kind
    never overlap; spans of different kinds may. A token with at least ``min_length`` characters
    and a log-likelihood ratio of at least ``min_log_ratio`` has kind ``random``. Null or empty
    text yields no spans.
    """
    text = coalesce("text", lit(""))

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= MIN_ASSIGNED_LENGTH
        )

    def looks_random(token: Column) -> Column:
        return model.log_likelihood_ratio(token) >= min_log_ratio

    spans = concat(
        _find_spans(text, "assign", ASSIGNMENT_PATTERN, has_long_value),
        _find_spans(text, "access", ACCESS_KEY_PATTERN, isnotnull),
        _find_spans(text, "hex", HEX_STRING_PATTERN, isnotnull),
        _find_spans(
            text, "random", f"{_TOKEN_CHAR_PATTERN}{{{min_length},}}", looks_random
        ),
    )

    def select_output_fields(span: Column) -> Column:
        return struct(*(span[field].alias(field) for field in ("kind", "start", "end")))

    return documents_df.withColumn(
        "secrets", transform(sort_array(spans), select_output_fields)
    )


def fit_randomness_model(
    samples_df: DataFrame, prior_weight: float = 20.0
) -> RandomnessModel:
    """Fit both Markov chains on all of ``samples_df``, which has ``token`` and ``is_random`` columns.

    Rare characters are smoothed towards their character class, whose transitions count as
    ``prior_weight`` observations. Samples with a null or with characters outside the alphabet are
    ignored. With no samples, no token is classified as random.
    """
    valid_df = samples_df.filter(col("token").rlike(rf"\A{_TOKEN_CHAR_PATTERN}+\z"))
    bigrams_df = valid_df.select(
        "is_random", explode(_bigram_indices(col("token"))).alias("step")
    )
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for is_random, bigram, count in (
        bigrams_df.dropna().groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][divmod(bigram, len(_ALPHABET))] = count
    random_log_probs, ordinary_log_probs = (
        _transition_log_probs(counts[label], prior_weight) for label in (True, False)
    )
    return RandomnessModel(
        tuple(a - b for a, b in zip(random_log_probs, ordinary_log_probs))
    )


def build_labelled_tokens(
    documents_df: DataFrame, max_documents: int = 2000, max_words: int = 20_000
) -> DataFrame:
    """Generate synthetic training samples from a corpus that has no labelled secrets.

    Negative samples are up to ``max_words`` distinct words and numbers from up to ``max_documents``
    document ids, both sampled by hash, plus variants formatted as identifiers or with serial
    numbers. Positive (random) samples are their digests in common key encodings.
    """
    sample_key = xxhash64("doc_id").alias("draw")
    sampled_keys_df = broadcast(
        documents_df.select(sample_key).orderBy("draw").limit(max_documents)
    )
    texts_df = documents_df.select(sample_key, "text").join(
        sampled_keys_df, "draw", "left_semi"
    )
    word_pattern = (
        r"(?<![a-zA-Z0-9])(?:[a-zA-Z][a-z]{2,23}+|[0-9]{1,24}+)(?![a-zA-Z0-9])"
    )
    matches = array_distinct(regexp_extract_all("text", lit(word_pattern), 0))
    words_df = texts_df.select(explode(matches).alias("word")).distinct()
    words_df = words_df.orderBy(xxhash64("word"), "word").limit(max_words)

    lower, title = F.lower("word"), initcap("word")
    identifiers = (
        concat(lower, title),
        concat(title, length("word").cast("string"), title),
        concat_ws("_", lower, crc32("word")),
        *(concat_ws(separator, lower, lower) for separator in "_-/"),
        upper(concat_ws("_", lower, lower)),
    )
    digest = sha1("word")
    base64 = btrim(F.base64(unhex(digest)), lit("="))
    alphanumeric = translate(base64, "+/", "")
    encodings = (
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        F.lower(alphanumeric),
        upper(alphanumeric),
    )

    def build_sample(is_random: bool, *choices: Column) -> Column:
        token = get(array(*choices), pmod(F.hash("word"), lit(len(choices))))
        return struct(token.alias("token"), lit(is_random).alias("is_random"))

    samples = (
        build_sample(False, col("word")),
        build_sample(False, *identifiers),
        build_sample(True, *encodings),
    )
    return words_df.select(inline(array(*samples)))


def _bigram_indices(token: Column) -> Column:
    """Return the token's character bigrams as indices into the flattened transition matrix."""

    def encode_bigrams(codes: Column) -> Column:
        next_codes = F.slice(codes, 2, size(codes))
        return transform(
            next_codes, lambda code, i: get(codes, i) * len(_ALPHABET) + code
        )

    return bind_once(
        transform(split(token, ""), lambda c: instr(lit(_ALPHABET), c) - 1),
        encode_bigrams,
    )


def _transition_log_probs(counts: Counter, prior_weight: float) -> list[float]:
    """Return the smoothed log P(second | first) for every bigram, in row-major order."""
    char_classes = [members for members in _CHARACTER_CLASSES for _ in members]
    char_totals = Counter()
    class_totals = Counter()
    class_transitions = Counter()
    for (first, second), count in counts.items():
        char_totals[first] += count
        class_totals[char_classes[first]] += count
        class_transitions[char_classes[first], char_classes[second]] += count

    def estimate_probability(first: int, second: int) -> float:
        source = char_classes[first]
        target = char_classes[second]
        class_prob = (class_transitions[source, target] + 1) / len(target)
        class_prob /= class_totals[source] + len(_CHARACTER_CLASSES)
        char_prob = counts[first, second] + prior_weight * class_prob
        char_prob /= char_totals[first] + prior_weight
        # Give the class-level estimate half the weight so foreign words are not scored as random.
        return (char_prob + class_prob) / 2

    codes = range(len(_ALPHABET))
    return [
        math.log(estimate_probability(first, second))
        for first in codes
        for second in codes
    ]


def _find_spans(
    text: Column, kind: str, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return spans for leftmost matches that pass ``predicate``. Most texts have none to locate."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_sums(zip_with(gaps, matches, lambda a, b: length(a) + length(b)))
        return array_compact(zip_with(matches, ends, build_span))

    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - length(match),
            "rank": lit(SECRET_KINDS.index(kind)),
            "end": end,
            "kind": lit(kind),
        }
        return when(
            predicate(match), struct(*(v.alias(name) for name, v in fields.items()))
        )

    def locate_if_any_match(matches: Column) -> Column:
        return when(exists(matches, predicate), locate_matches(matches)).otherwise(
            array()
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), locate_if_any_match)


def _prefix_sums(numbers: Column, block_size: int = 256) -> Column:
    """Return inclusive prefix sums, computed in blocks to keep long arrays cheap."""

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0), lambda acc, x: acc + x)

    def append_block_sums(acc: Column, block: Column) -> Column:
        offset = coalesce(try_element_at(acc, lit(-1)), lit(0))
        block_sums = transform(
            block, lambda _, i: offset + sum_array(F.slice(block, 1, i + 1))
        )
        return concat(acc, block_sums)

    def accumulate_blocks(values: Column) -> Column:
        starts = sequence(lit(1), greatest(size(values), lit(1)), lit(block_size))
        blocks = transform(starts, lambda start: F.slice(values, start, block_size))
        return aggregate(blocks, array().cast("array<int>"), append_block_sums)

    return bind_once(numbers, accumulate_blocks)
