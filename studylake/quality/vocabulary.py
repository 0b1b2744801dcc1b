"""Validate incoming names against reference lists and suggest the closest match for unknown ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    array_remove,
    col,
    count,
    explode,
    get,
    isnull,
    left,
    length,
    lit,
    lower,
    overlay,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from studylake.functions.arrays import non_null_elements
from studylake.functions.text import normalize_case_and_whitespace, words
from studylake.operators.conform import get_accepted_records, unnest
from studylake.operators.keys import join_aggregate
from studylake.operators.similarity import (
    ONE_EDIT_KEY_COLUMNS,
    with_one_edit_keys,
    join_by_edit_distance,
)
from studylake.storage.scratch import checkpoint

# Words ignored in condition names; "s" is left over from tokenizing a possessive.
_STOP_WORDS = ("and", "in", "of", "s", "the")
# Shorter names produce too many false positives in typo and abbreviation matching.
_MIN_TYPO_LENGTH = 8
_ABBREVIATION_LENGTH_RANGE = (3, 8)
# Generating all transpositions is quadratic in text length, and longer text is unlikely to be a name.
_MAX_TRANSPOSITION_LENGTH = 1000
# Minimum ratio of term mentions to name mentions for the name to count as a typo of the term.
_TYPO_FREQUENCY_RATIO = 3
_MATCH_TYPES = ("exact", "synonym", "same_words", "abbreviation", "extra_word", "typo")


def find_unknown_countries(
    staged: DataFrame, countries: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return staged country names not in ``countries``, with the closest match within ``max_edits``."""
    locations = unnest(get_accepted_records(staged, ["locations"]), "locations")
    mention_counts = (
        locations.filter("country != ''")
        .groupBy("country")
        .agg(count("*").alias("mentions"))
    )
    unknown = mention_counts.join(countries, col("country") == col("name"), "left_anti")
    unknown = checkpoint(unknown.withColumn("query", lower("country")))
    known = countries.select("name", lower("name").alias("entry"))
    nearest = (
        join_by_edit_distance(unknown, known, max_edits)
        .join(known, "entry")
        .groupBy("query")
        .agg(F.min(struct("distance", "name")).alias("nearest"))
    )
    return unknown.join(nearest, "query", "left").select(
        "country",
        "mentions",
        col("nearest.name").alias("suggestion"),
        "nearest.distance",
    )


def match_condition_terms(staged: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Map each staged condition ``name`` to a vocabulary term.

    ``vocabulary`` has ``term_id``, ``term`` and a list of ``synonyms``. ``match_type`` is the first
    rule that matches: a case-insensitive ``exact`` or ``synonym`` match, the ``same_words`` in any
    order, an ``abbreviation``, one ``extra_word``, or a single ``typo``. The name is ``ambiguous``
    if that rule matches several terms, and ``unmatched`` if no rule matches; in both cases the
    term is null.

    Distinct conditions can differ by one letter, so a name only counts as a typo if the term is
    mentioned several times as often. Otherwise it is a ``possible_typo`` with a ``suggestion``.
    """
    mentions = unnest(get_accepted_records(staged, ["conditions"]), "conditions")
    names = mentions.groupBy("name").agg(count("*").alias("mentions"))
    names = checkpoint(names.withColumn("words", _sorted_words("name")))
    spellings = posexplode(
        array_prepend(non_null_elements(col("synonyms")), col("term"))
    )
    synonyms = vocabulary.select("term_id", "term", spellings.alias("place", "synonym"))
    synonyms = synonyms.withColumn("words", _sorted_words("synonym"))

    key_matches = _join_on_match_keys(
        _name_keys(names), _synonym_keys(synonyms), ["key"]
    )
    long_names = names.filter(length("words") >= _MIN_TYPO_LENGTH)
    typo_matches = _join_on_match_keys(
        _typo_keys(long_names), _typo_keys(synonyms), [*ONE_EDIT_KEY_COLUMNS, "markers"]
    )
    by_match_type = key_matches.union(typo_matches).groupBy("name", "way")
    term_bounds = F.min("first_term").alias("first_term"), F.max("last_term_id").alias(
        "last_term_id"
    )
    best_match = F.min(struct("way", "first_term", "last_term_id")).alias("match")
    matches = names.join(
        by_match_type.agg(*term_bounds).groupBy("name").agg(best_match), "name", "left"
    )

    is_unambiguous = col("match.first_term.term_id") == col("match.last_term_id")
    match_type = (
        when(isnull("match"), "unmatched")
        .when(is_unambiguous, get(lit(list(_MATCH_TYPES)), col("match.way")))
        .otherwise("ambiguous")
    )
    resolved = matches.withColumn(
        "chosen", when(is_unambiguous, col("match.first_term"))
    )
    return _demote_uncertain_typos(
        checkpoint(
            resolved.select(
                "name", "mentions", "chosen.*", match_type.alias("match_type")
            )
        )
    )


def _demote_uncertain_typos(matches: DataFrame) -> DataFrame:
    """Demote typo matches to suggestions unless the term is much more frequent than the name."""
    is_typo = col("match_type") == "typo"
    term_counts = (
        matches.filter(~is_typo)
        .groupBy("term_id")
        .agg(F.sum("mentions").alias("term_mentions"))
    )
    is_uncertain = is_typo & (
        zeroifnull("term_mentions") < _TYPO_FREQUENCY_RATIO * col("mentions")
    )
    return join_aggregate(matches, term_counts, "term_id", "left").select(
        "name",
        "mentions",
        *(
            when(~is_uncertain, col(column)).alias(column)
            for column in ("term_id", "term")
        ),
        when(is_uncertain, "possible_typo")
        .otherwise(col("match_type"))
        .alias("match_type"),
        when(is_uncertain, col("term")).alias("suggestion"),
    )


def _name_keys(names: DataFrame) -> DataFrame:
    normalized = normalize_case_and_whitespace(col("name"))
    tokens = split("words", " ")
    # Never drop numbers or short words: "type 2" and "non" change the meaning.
    droppable = F.filter(
        tokens, lambda word: word.rlike(r"^\D{4,}$") & (size(tokens) > 2)
    )
    shortened = transform(
        droppable, lambda word: array_join(array_remove(tokens, word), " ")
    )
    return _explode_match_keys(
        names,
        exact=array(normalized),
        synonym=array(normalized),
        same_words=array("words"),
        abbreviation=array(_abbreviation_key(words(col("name")))),
        extra_word=shortened,
        typo=_adjacent_transpositions(col("words")),
    )


def _synonym_keys(synonyms: DataFrame) -> DataFrame:
    normalized = normalize_case_and_whitespace(col("synonym"))
    initials = transform(_remove_stop_words("synonym"), lambda word: left(word, lit(1)))
    return _explode_match_keys(
        synonyms,
        exact=array(when(col("place") == 0, normalized)),
        synonym=array(normalized),
        same_words=array("words"),
        abbreviation=array(
            _abbreviation_key(initials), _abbreviation_key(words(col("synonym")))
        ),
        extra_word=array("words"),
        typo=array("words"),
    )


def _explode_match_keys(df: DataFrame, **keys_by_match_type: Column) -> DataFrame:
    """Explode to one row per equi-join ``key``, with ``way`` as its index in ``_MATCH_TYPES``."""
    indexed_keys = posexplode(
        array(*(keys_by_match_type[match_type] for match_type in _MATCH_TYPES))
    )
    exploded = df.select("*", indexed_keys.alias("way", "keys")).withColumn(
        "key", explode("keys")
    )
    return exploded.filter("key != ''")


def _abbreviation_key(tokens: Column) -> Column:
    joined = array_join(tokens, "")
    return when(length(joined).between(*_ABBREVIATION_LENGTH_RANGE), joined)


def _typo_keys(df: DataFrame) -> DataFrame:
    """Add join keys that match a single-character deletion, insertion or substitution."""
    key_columns = {
        "markers": _exact_match_tokens(col("words")),
        "way": lit(_MATCH_TYPES.index("typo")),
    }
    return with_one_edit_keys(df.withColumns(key_columns), "words")


def _adjacent_transpositions(text: Column) -> Column:
    is_length_in_range = length(text).between(
        _MIN_TYPO_LENGTH, _MAX_TRANSPOSITION_LENGTH
    )
    positions = when(is_length_in_range, sequence(lit(1), length(text) - 1))
    variants = transform(
        positions, lambda pos: overlay(text, reverse(substring(text, pos, 2)), pos)
    )
    return F.filter(
        variants,
        lambda variant: _exact_match_tokens(variant) == _exact_match_tokens(text),
    )


def _exact_match_tokens(text: Column) -> Column:
    """Extract numbers and short words, which must match exactly (type 1 vs 2, stage IV vs VI)."""
    return regexp_extract_all(text, lit(r"\d+|(?<!\S)\S{1,3}(?!\S)"), 0)


def _join_on_match_keys(
    names: DataFrame, synonyms: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join names to matching terms, keeping each key's min and max term to detect ambiguity."""
    terms = synonyms.groupBy("way", *join_keys).agg(
        F.min(struct("term_id", "term")).alias("first_term"),
        F.max("term_id").alias("last_term_id"),
    )
    return join_aggregate(names, terms, ["way", *join_keys]).select(
        "name", "way", "first_term", "last_term_id"
    )


def _remove_stop_words(column: str) -> Column:
    return F.filter(words(col(column)), lambda word: ~word.isin(*_STOP_WORDS))


def _sorted_words(column: str) -> Column:
    return array_join(sort_array(_remove_stop_words(column)), " ")
