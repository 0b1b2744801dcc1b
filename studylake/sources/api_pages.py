"""Parse stored registry API pages, which are JSON objects with a ``studies`` array."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    forall,
    from_json,
    get,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    to_json,
    transform,
    when,
    zip_with,
)

from studylake.functions.arrays import bind_once
from studylake.functions.dates import parse_date
from studylake.functions.json_values import (
    STRING_TAIL_PATTERN,
    STRICT_JSON_OPTIONS,
    variant_to_array,
    variant_to_string,
    is_single_json_object,
)
from studylake.operators.payloads import NESTED_FIELDS, TEXT_FIELDS, json_at


def with_payloads(pages: DataFrame) -> DataFrame:
    """Add ``payloads`` (each page's studies as JSON text) and ``error_message`` (set if malformed)."""
    return pages.select("*", _error_message()).select("*", _payloads())


def matching_condition(payload: Column, term: str) -> Column:
    """Return the study's first condition containing ``term`` (case-insensitive), or null."""
    condition_variants = variant_to_array(
        json_at(payload, NESTED_FIELDS["condition_list"].path)
    )
    conditions = transform(condition_variants, variant_to_string)
    search_term = lower(lit(term))
    return get(F.filter(conditions, lambda name: lower(name).contains(search_term)), 0)


def posted_date(payload: Column) -> Column:
    """Return the date this version of the study was posted, or null if missing or unparseable."""
    return bind_once(
        variant_to_string(json_at(payload, TEXT_FIELDS["posted_date"].path)), parse_date
    )


@cache
def _error_message() -> Column:
    message = when(
        ~is_single_json_object(col("body")), "the page is not one complete JSON object"
    )
    return message.alias("error_message")


@cache
def _payloads() -> Column:
    """Extract each element of ``studies`` as JSON text.

    ``from_json`` strips the quotes from string elements. A second parse, with a marker letter
    prefixed to every string, identifies the elements that need to be quoted again.
    """
    raw_elements = from_json("body", "studies array<string>", STRICT_JSON_OPTIONS)[
        "studies"
    ]
    marked_body = regexp_replace("body", f'"({STRING_TAIL_PATTERN})', '"s$1')
    marked_elements = from_json(
        marked_body, "sstudies array<string>", STRICT_JSON_OPTIONS
    )["sstudies"]

    def restore_quotes(element: Column, marked_element: Column) -> Column:
        quoted = regexp_extract(to_json(array(element)), '(?s)".*"', 0)
        return when(marked_element.startswith("s"), quoted).otherwise(
            coalesce(element, lit("null"))
        )

    def to_json_elements(elements: Column) -> Column:
        all_look_like_objects = forall(
            elements, lambda element: element.startswith("{")
        )
        may_have_object_like_string = col("body").contains('"{') | col("body").contains(
            r'"\u007'
        )
        requoted = zip_with(elements, marked_elements, restore_quotes)
        return when(
            all_look_like_objects & ~may_have_object_like_string, elements
        ).otherwise(requoted)

    studies = when(isnull("error_message"), bind_once(raw_elements, to_json_elements))
    return coalesce(studies, array()).alias("payloads")
