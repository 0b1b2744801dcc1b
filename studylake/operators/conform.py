"""Conform staged payloads, flat or nested, to a single schema of cleaned, typed study records.

Conforming is a one-to-one projection with no shuffle. Callers specify the columns they need, and
only the JSON fields required for those columns are parsed.
"""

from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from studylake.functions import codes
from studylake.functions.dates import clean_completion_date, parse_date
from studylake.functions.json_values import variant_to_array, variant_to_string, is_true
from studylake.functions.quantities import (
    extract_age_mentions,
    parse_age_years,
    parse_enrollment,
)
from studylake.functions.text import clean_text
from studylake.operators import issues, lists
from studylake.operators.keys import latest_per_key
from studylake.operators.payloads import layout, raw, with_raw_fields
from studylake.schemas import ELIGIBILITY_FIELDS, STUDY_FIELDS

LIST_COLUMNS = ("conditions", "sponsors", "interventions", "locations", "outcomes")
FULL_RECORD_COLUMNS = (*STUDY_FIELDS, *LIST_COLUMNS, "eligibility", "issues")


class _ValueSpec(NamedTuple):
    """The raw fields that a cleaned value depends on, and the builder for its expression."""

    fields: tuple[str, ...]
    build: Callable[[], Column]


def _single_field_spec(field: str, clean: Callable[[Column], Column]) -> _ValueSpec:
    return _ValueSpec((field,), lambda: clean(raw(field)))


def _phase() -> Column:
    """Parse the phase, which is text in flat records and either an array or text in nested ones."""
    phase_array = transform(variant_to_array(raw("phase_value")), variant_to_string)
    phase_text = coalesce(raw("phase"), variant_to_string(raw("phase_value")))
    return codes.clean_phases(coalesce(phase_array, codes.split_phases(phase_text)))


def _age_limit_spec(field: str, mention_index: int) -> _ValueSpec:
    return _ValueSpec(
        (field, "age"),
        lambda: parse_age_years(
            coalesce(raw(field), extract_age_mentions(raw("age"))[mention_index])
        ),
    )


def _has_eligibility() -> Column:
    has_flat_eligibility = isnotnull(coalesce(raw("sex"), raw("age")))
    return has_flat_eligibility | (size(raw("eligibility_module")) > 0)


_VALUE_SPECS = {
    "nct_id": _single_field_spec("nct_id", codes.clean_study_id),
    "brief_title": _single_field_spec("brief_title", clean_text),
    "official_title": _single_field_spec("official_title", clean_text),
    "study_type": _single_field_spec("study_type", codes.clean_enum),
    "overall_status": _single_field_spec("overall_status", codes.clean_enum),
    "phase": _ValueSpec(("phase", "phase_value"), _phase),
    "enrollment": _single_field_spec("enrollment", parse_enrollment),
    "enrollment_type": _single_field_spec(
        "enrollment_type", codes.clean_enrollment_type
    ),
    "start_date": _single_field_spec("start_date", parse_date),
    "primary_completion_date": _single_field_spec(
        "primary_completion_date", parse_date
    ),
    "completion_date": _single_field_spec("completion_date", parse_date),
    "posted_date": _single_field_spec("posted_date", parse_date),
    "why_stopped": _single_field_spec("why_stopped", clean_text),
    "has_results": _single_field_spec("has_results", is_true),
    "sex": _single_field_spec("sex", codes.clean_sex),
    "min_age_years": _age_limit_spec("minimum_age", 0),
    "max_age_years": _age_limit_spec("maximum_age", 1),
    "healthy_volunteers": _single_field_spec("healthy_volunteers", codes.parse_flag),
    "has_eligibility": _ValueSpec(
        ("eligibility_module", "sex", "age"), _has_eligibility
    ),
    "conditions": _ValueSpec(("conditions", "condition_list"), lists.conditions),
    "sponsors": _ValueSpec(
        ("sponsors", "lead_sponsor", "collaborators"), lists.parse_sponsors
    ),
    "interventions": _ValueSpec(
        ("interventions", "intervention_list"), lists.parse_interventions
    ),
    "locations": _ValueSpec(("locations", "location_list"), lists.locations),
    "countries": _ValueSpec(("locations", "location_list"), lists.countries),
    "outcomes": _ValueSpec(
        ("primary_outcomes", "secondary_outcomes", "other_outcomes"),
        lists.parse_outcomes,
    ),
    "adverse_events": _ValueSpec(
        ("serious_events", "other_events"), lists.adverse_events
    ),
    "sponsor_spellings": _ValueSpec(
        ("sponsors", "lead_sponsor", "collaborators"), lists.extract_raw_sponsors
    ),
}

# The values that each derived column depends on. Other columns map to the value of the same name.
_COLUMN_DEPENDENCIES = {
    "completion_date": ("start_date", "completion_date"),
    "eligibility": ("has_eligibility", *ELIGIBILITY_FIELDS),
    "issues": issues.VALIDATED_FIELDS,
    "rejection": (),
    "rejected_payload": (),
}


def conform(
    staged: DataFrame, columns: Sequence[str] = FULL_RECORD_COLUMNS
) -> DataFrame:
    """Clean staged records, keeping and flagging the rejected ones.

    The result has the staged columns except ``payload``, followed by ``layout``, ``rejected``, the
    cleaned ``nct_id`` and ``brief_title``, and ``columns``. These may be any of
    ``FULL_RECORD_COLUMNS``, ``posted_date``, ``countries``, ``adverse_events``, ``rejection`` and
    ``rejected_payload``. A record missing a valid ID or a title is rejected, and gets empty lists
    and null eligibility. ``sponsor_spellings`` returns the raw sponsors of any record, so that
    callers can clean each distinct name only once.
    """
    columns = list(dict.fromkeys(["nct_id", "brief_title", *columns]))
    value_names = dict.fromkeys(
        name
        for column in columns
        for name in _COLUMN_DEPENDENCIES.get(column, (column,))
    )
    raw_fields = [field for name in value_names for field in _VALUE_SPECS[name].fields]
    lineage_cols = [
        name for name in staged.columns if name not in ("nct_id", "payload")
    ]
    return (
        with_raw_fields(staged.drop("nct_id"), raw_fields)
        .select("*", *map(_build_value_column, value_names))
        .withColumn("rejected", isnull("nct_id") | isnull("brief_title"))
        .select(
            *lineage_cols, layout().alias("layout"), "rejected", *map(_output, columns)
        )
    )


def get_accepted_records(
    staged: DataFrame, columns: Sequence[str] = FULL_RECORD_COLUMNS
) -> DataFrame:
    """Return the records accepted by :func:`conform`, including duplicates and older versions."""
    return conform(staged, columns).filter(~col("rejected")).drop("rejected")


def get_latest_records(accepted: DataFrame) -> DataFrame:
    """Return the latest accepted record per study by arrival order, superseding all earlier ones."""
    return latest_per_key(accepted, ["nct_id"], "id")


def unnest(records: DataFrame, array_col: str, *keep_cols: str) -> DataFrame:
    """Explode an array into rows of ``keep_cols``, 1-based ``ordinal``, ``nct_id`` and its fields.

    String elements are returned in a ``name`` column.
    """
    # A non-outer explode would make Spark evaluate the array again to filter out empty arrays.
    exploded = records.select(
        *keep_cols, "nct_id", posexplode_outer(array_col).alias("index", "entry")
    )
    is_string = dict(exploded.dtypes)["entry"] == "string"
    return exploded.filter(isnotnull("index")).select(
        *keep_cols,
        (col("index") + 1).alias("ordinal"),
        "nct_id",
        col("entry").alias("name") if is_string else "entry.*",
    )


@cache
def _build_value_column(name: str) -> Column:
    return _VALUE_SPECS[name].build().alias(name)


@cache
def _output(name: str) -> Column:
    rejected, value = col("rejected"), col(name)
    if name == "completion_date":
        value = clean_completion_date(col("start_date"), value)
    elif name == "eligibility":
        value = when(~rejected & col("has_eligibility"), struct(*ELIGIBILITY_FIELDS))
    elif name == "issues":
        value = issues.record_issues()
    elif name == "rejection":
        value = issues.rejection_reason()
    elif name == "rejected_payload":
        value = when(rejected, col("payload"))
    elif name in (*LIST_COLUMNS, "countries", "adverse_events"):
        value = when(rejected, array()).otherwise(value)
    return value.alias(name)
