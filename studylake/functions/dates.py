"""Registry date parsing and UTC calendar helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_size,
    coalesce,
    concat,
    date_from_unix_date,
    datediff,
    element_at,
    find_in_set,
    floor,
    get,
    isnull,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    rpad,
    sequence,
    timestamp_add,
    transform,
    trunc,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from studylake.functions.arrays import bind_once
from studylake.functions.text import WHITESPACE_PATTERN, has_text, extract_full_match

_MONTHS = (
    "january february march april may june july august september october november december"
).split()
_YEAR_PATTERN = r"(?!0000)\d{4}"
# Matches 2021-07-09, 2021-07 and 2021.
_NUMERIC_DATE_PATTERN = rf"{_YEAR_PATTERN}(?:-\d\d?){{0,2}}"
# Matches July 9, 2021 and July 2021.
_MONTH_NAME_DATE_PATTERN = (
    rf"[A-Za-z]++{WHITESPACE_PATTERN}++(?:\d\d?,{WHITESPACE_PATTERN}++)?{_YEAR_PATTERN}"
)
# A valid date includes a day if it contains a second hyphen or a comma.
_HAS_DAY_PATTERN = r"-\d++-|,"

_SECONDS_PER_DAY = 86_400
_MICROS_PER_SECOND = 1_000_000


def parse_date(text: Column) -> Column:
    """Parse an ISO or English date with day, month or year precision; return null if invalid.

    A missing month or day defaults to 1.
    """
    date_parts = regexp_extract_all(
        extract_full_match(text, _MONTH_NAME_DATE_PATTERN), lit(r"\w++"), 0
    )
    numeric_date = coalesce(
        extract_full_match(text, _NUMERIC_DATE_PATTERN),
        bind_once(date_parts, _to_numeric_date),
    )
    return numeric_date.try_cast("date")


def _to_numeric_date(parts: Column) -> Column:
    """Format a month name, optional day and year as ``2021-7-9``. Unknown months map to 0."""
    month = find_in_set(lower(get(parts, 0)), lit(",".join(_MONTHS))).cast("string")
    day = when(array_size(parts) == 3, get(parts, 1)).otherwise("1")
    return concat(element_at(parts, -1), lit("-"), month, lit("-"), day)


def date_issue(text: Column, parsed: Column) -> Column:
    """Return ``invalid_date`` for unparseable text, or ``partial_date`` if the day is missing."""
    return when(isnull(parsed), when(has_text(text), "invalid_date")).when(
        ~text.rlike(_HAS_DAY_PATTERN), "partial_date"
    )


def clean_completion_date(start_date: Column, completion_date: Column) -> Column:
    """Return the completion date, or null if it precedes the start date, which is more reliable."""
    return when(completion_date < start_date, None).otherwise(completion_date)


def date_order_issue(start_date: Column, completion_date: Column) -> Column:
    """Return ``completion_before_start`` when :func:`clean_completion_date` nulls the date."""
    return when(completion_date < start_date, "completion_before_start")


def duration_days() -> Column:
    """Return the days from ``start_date`` to ``completion_date``, or null if either is missing."""
    return datediff("completion_date", "start_date")


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return trunc(utc_date(timestamp), "month")


def month_sequence(start: Column, end: Column) -> Column:
    """Return the first day of each month from ``start`` to ``end``, inclusive.

    Both bounds must be the first day of a month.
    """
    n_months = (year(end) - year(start)) * 12 + F.month(end) - F.month(start)
    return transform(
        sequence(lit(0), n_months), lambda offset: add_months(start, offset)
    )


def format_timestamp_ntz(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``2026-01-31 08:05:00``, with microseconds if nonzero."""
    text = timestamp.cast("string")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def format_timestamp_utc(timestamp: Column) -> Column:
    """Format a timestamp as ``2026-01-31 08:05:00+00:00``, with microseconds if nonzero."""
    micros_of_day = pmod(
        unix_micros(timestamp), lit(_SECONDS_PER_DAY * _MICROS_PER_SECOND)
    )
    midnight = utc_date(timestamp).cast("timestamp_ntz")
    return concat(
        format_timestamp_ntz(timestamp_add("MICROSECOND", micros_of_day, midnight)),
        lit("+00:00"),
    )
