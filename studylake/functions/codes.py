"""Normalize study IDs and coded values to a canonical form across sources."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    btrim,
    col,
    create_map,
    isnull,
    lit,
    regexp_replace,
    sort_array,
    split,
    substring_index,
    transform,
    translate,
    try_element_at,
    upper,
    when,
)

from studylake.functions.text import (
    WHITESPACE_CLASS,
    clean_text,
    has_text,
    trim,
    extract_full_match,
)

STUDY_ID_PATTERN = "NCT[0-9]{8}"

# The registry's controlled vocabularies.
ENROLLMENT_TYPES = ("ACTUAL", "ESTIMATED")
SEXES = ("ALL", "MALE", "FEMALE")
SPONSOR_ROLES = ("LEAD", "COLLABORATOR")
OUTCOME_TYPES = ("PRIMARY", "SECONDARY", "OTHER")
STOPPED_EARLY_STATUSES = ("TERMINATED", "WITHDRAWN", "SUSPENDED")

# Upper-cased variants found in source data.
_SEX_ALIASES = {
    "ALL": "ALL",
    "MALE": "MALE",
    "M": "MALE",
    "FEMALE": "FEMALE",
    "F": "FEMALE",
}
_TRUE_VALUES = ("TRUE", "YES", "T", "Y", "1", "ACCEPTS HEALTHY VOLUNTEERS")
_FALSE_VALUES = ("FALSE", "NO", "F", "N", "0")
_NO_PHASE_VALUES = ("", "N/A", "NA", "NOTAPPLICABLE", "NONE")


def clean_study_id(text: Column) -> Column:
    """Return the trimmed, upper-cased ID, or null unless it is ``NCT`` plus eight digits."""
    return upper(extract_full_match(text, f"(?i:{STUDY_ID_PATTERN})"))


def clean_enum(text: Column) -> Column:
    """Upper snake case, so ``Active, not recruiting`` gives ``ACTIVE_NOT_RECRUITING``."""
    snake_cased = regexp_replace(upper(text), f"[{WHITESPACE_CLASS},/-]+", "_")
    return when(has_text(text), btrim(snake_cased, lit("_")))


def clean_enrollment_type(text: Column) -> Column:
    """Normalize to ``ACTUAL`` or ``ESTIMATED``, returning null for any other value."""
    cleaned = clean_enum(text)
    return when(cleaned.isin(*ENROLLMENT_TYPES), cleaned)


def split_phases(text: Column) -> Column:
    """Split a ``|``-delimited phase string into an array, returning null if it is blank."""
    return split(clean_text(text), r"\|")


def clean_phases(tokens: Column) -> Column:
    """One label such as ``PHASE1/PHASE2`` for a list of phases; null for an empty list.

    ``NA`` is the label of a list that names no actual phase.
    """
    normalized = transform(
        tokens, lambda token: translate(upper(trim(token)), " _", "")
    )
    phases = F.filter(
        array_distinct(normalized), lambda token: ~token.isin(*_NO_PHASE_VALUES)
    )
    canonical = transform(
        phases,
        lambda token: when(token == "EARLYPHASE1", "EARLY_PHASE1").otherwise(token),
    )
    label = regexp_replace(array_join(sort_array(canonical), "/"), r"^\z", "NA")
    return when(array_size(tokens) > 0, label)


def clean_sex(text: Column) -> Column:
    """Normalize to ``ALL``, ``MALE`` or ``FEMALE``, returning null for unrecognized values."""
    alias_map = create_map(
        *(lit(item) for entry in _SEX_ALIASES.items() for item in entry)
    )
    return try_element_at(alias_map, upper(trim(text)))


def unknown_value_issue(text: Column, cleaned: Column) -> Column:
    """Return the ``unknown_value`` issue code if a non-blank value is not in the vocabulary."""
    return when(isnull(cleaned) & has_text(text), "unknown_value")


def parse_flag(text: Column) -> Column:
    """Parse a yes/no string as a boolean, returning null for unrecognized values."""
    normalized = upper(trim(text))
    return when(normalized.isin(*_TRUE_VALUES), True).when(
        normalized.isin(*_FALSE_VALUES), False
    )


def is_completed() -> Column:
    """Return whether a study's ``overall_status`` is ``COMPLETED``."""
    return col("overall_status") == "COMPLETED"


def is_stopped_early() -> Column:
    """Return whether a study's ``overall_status`` is terminated, withdrawn or suspended."""
    return col("overall_status").isin(*STOPPED_EARLY_STATUSES)


def source_kind() -> Column:
    """Return the prefix of a staged record's ``source`` before the first colon, such as ``csv``."""
    return substring_index("source", ":", 1)
