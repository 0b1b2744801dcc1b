"""Trimming, case normalization and splitting of free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    get,
    initcap,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    transform,
)

# Unicode whitespace plus the separators U+001C to U+001F. Spark's trim only removes U+0020.
_WHITESPACE_RANGES = (
    (0x0009, 0x000D),
    (0x001C, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITESPACE_CHARS = "".join(
    chr(code_point)
    for low, high in _WHITESPACE_RANGES
    for code_point in range(low, high + 1)
)
# The same characters as a regex character class, without and with the enclosing brackets.
WHITESPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"
WHITESPACE_PATTERN = f"[{WHITESPACE_CLASS}]"

_CASED_LETTER_CLASS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_ALPHANUMERIC_CLASS = r"\p{L}\p{Nd}"


def trim(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE_CHARS))


def empty_to_null(text: Column) -> Column:
    """Convert an empty string to null. Unlike ``nullif``, this evaluates the input only once."""
    return get(array_remove(array(text), ""), 0)


def clean_text(text: Column) -> Column:
    """Trim the text and return null if the result is empty."""
    return empty_to_null(
        regexp_extract(
            text, f"(?s)[^{WHITESPACE_CLASS}](?:.*[^{WHITESPACE_CLASS}])?", 0
        )
    )


def has_text(text: Column) -> Column:
    """Return whether the value contains a non-whitespace character; never null."""
    return coalesce(regexp_like(text, lit(f"[^{WHITESPACE_CLASS}]")), lit(False))


def extract_full_match(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it fully matches ``pattern``, otherwise null."""
    return empty_to_null(
        regexp_extract(
            text, rf"^{WHITESPACE_PATTERN}*+({pattern}){WHITESPACE_PATTERN}*+\z", 1
        )
    )


def title_case(text: Column) -> Column:
    """Capitalize each sequence of cased letters, so names differing only in case compare equal.

    Any other character is a word boundary: ``SARS-CoV-2`` becomes ``Sars-Cov-2`` and ``h1n1``
    becomes ``H1N1``. Plain ``initcap`` only treats spaces as word boundaries.
    """
    tokens = regexp_extract_all(
        text, lit(f"[{_CASED_LETTER_CLASS}]++|[^{_CASED_LETTER_CLASS}]++"), 0
    )
    return array_join(transform(tokens, initcap), "")


def split_pipe_delimited(cell: Column) -> Column:
    """Split on ``|`` into trimmed, non-empty items, in order; null yields an empty array."""
    item_pattern = f"[^|{WHITESPACE_CLASS}](?:[^|]*[^|{WHITESPACE_CLASS}])?"
    return regexp_extract_all(coalesce(cell, lit("")), lit(item_pattern), 0)


def split_comma_delimited(text: Column) -> Column:
    """Split on commas into trimmed items, keeping empty ones."""
    item_pattern = f"{WHITESPACE_PATTERN}*+((?:[^,]*[^,{WHITESPACE_CLASS}])?){WHITESPACE_PATTERN}*+,"
    return regexp_extract_all(concat(text, lit(",")), lit(item_pattern), 1)


def normalize_case_and_whitespace(text: Column) -> Column:
    """Trim, lowercase and collapse consecutive whitespace into a single space."""
    return regexp_replace(lower(trim(text)), f"{WHITESPACE_PATTERN}+", " ")


def words(text: Column) -> Column:
    """Split the text into lowercase alphanumeric tokens, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(f"[{_ALPHANUMERIC_CLASS}]++"), 0)


def strip_non_alphanumeric(text: Column) -> Column:
    """Remove all characters except letters and decimal digits."""
    return regexp_replace(text, f"[^{_ALPHANUMERIC_CLASS}]++", "")
