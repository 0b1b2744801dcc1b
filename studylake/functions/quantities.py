"""Enrollment and age parsing, and ratios with exact rounding."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    create_map,
    format_number,
    get,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    try_element_at,
    when,
)

from studylake.functions.text import (
    WHITESPACE_PATTERN,
    empty_to_null,
    has_text,
    extract_full_match,
)

# Divisors for converting each age unit to years.
UNITS_PER_YEAR = {
    "year": 1,
    "month": 12,
    "week": 52,
    "day": 365,
    "hour": 8760,
    "minute": 525600,
}

_DIGITS_PATTERN = r"\d++(?:_\d++)*+"
_DECIMAL_PATTERN = rf"[+-]?(?:{_DIGITS_PATTERN}(?:\.(?:{_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})(?:[eE][+-]?{_DIGITS_PATTERN})?"
_AGE_PATTERN = rf"(?i)^{WHITESPACE_PATTERN}*+(\d++(?:\.\d++)?){WHITESPACE_PATTERN}*+({'|'.join(UNITS_PER_YEAR)})"
_NO_AGE_LIMIT_PATTERN = (
    rf"(?i)^{WHITESPACE_PATTERN}*+(?:N/A|NA|NONE)?{WHITESPACE_PATTERN}*+\z"
)
_AGE_MENTION_PATTERN = rf"(?i)(?<!\d)\d++{WHITESPACE_PATTERN}*+(?:year|month|week|day)"
_AGE_TYPE = "decimal(5,2)"


def parse_enrollment(text: Column) -> Column:
    """Parse a number and truncate toward zero; null unless the result is a non-negative int32."""
    number = replace(extract_full_match(text, _DECIMAL_PATTERN), lit("_")).cast(
        "double"
    )
    return when(number > -1, number.try_cast("int"))


def enrollment_issue(text: Column, parsed: Column) -> Column:
    """``invalid_enrollment`` if there was a value but no count came of it."""
    return when(isnull(parsed) & has_text(text), "invalid_enrollment")


def parse_age_years(text: Column) -> Column:
    """Convert an age such as ``18 Months`` to years (two decimals); null if invalid or >= 1000."""
    amount = empty_to_null(regexp_extract(text, _AGE_PATTERN, 1)).cast("double")
    units_per_year = create_map(
        *(lit(item) for entry in UNITS_PER_YEAR.items() for item in entry)
    )
    years = amount / try_element_at(
        units_per_year, lower(regexp_extract(text, _AGE_PATTERN, 2))
    )
    # format_number rounds the double's exact binary value; round and bround use its decimal string.
    return format_number(years, 2).try_cast(_AGE_TYPE)


def age_issue(text: Column, parsed: Column) -> Column:
    """Return ``invalid_age`` if parsing failed, unless the text indicates there is no age limit."""
    return when(isnull(parsed) & ~text.rlike(_NO_AGE_LIMIT_PATTERN), "invalid_age")


def extract_age_mentions(text: Column) -> tuple[Column, Column]:
    """Extract the first two ages from free text such as ``6 Months to 17 Years (Child)``.

    Extraction is positional, so ``up to 17 Years`` yields a first age and no second one.
    """
    mentions = regexp_extract_all(text, lit(_AGE_MENTION_PATTERN), 0)
    return get(mentions, 0), get(mentions, 1)


def age_range_issue(text: Column, min_age: Column, max_age: Column) -> Column:
    """Return ``invalid_age`` if either age from :func:`extract_age_mentions` failed to parse."""
    min_age_text, max_age_text = extract_age_mentions(text)
    return coalesce(age_issue(min_age_text, min_age), age_issue(max_age_text, max_age))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers and round half away from zero, using exact integer arithmetic.

    Returns null unless the denominator is positive.
    """
    adjusted_numerator = 2 * numerator + when(numerator < 0, -denominator).otherwise(
        denominator
    )
    return when(
        denominator > 0, call_function("div", adjusted_numerator, 2 * denominator)
    )


def rounded_ratio_one_decimal(numerator: Column, denominator: Column) -> Column:
    """Like :func:`rounded_ratio`, but round to one decimal place."""
    return rounded_ratio(10 * numerator, denominator) / 10


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded exactly to one decimal place."""
    return rounded_ratio_one_decimal(100 * part, total)
