"""Extract raw fields from staged payloads in the nested registry layout or the flat export layout.

Each payload is parsed once, with an explicit schema pruned to the requested fields. Scalars are
read as strings, so an invalid value reaches the issue log without affecting other fields.
"""

from collections.abc import Iterable
from functools import cache, reduce
from operator import getitem
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    coalesce,
    col,
    from_json,
    get,
    inline,
    isnotnull,
    json_object_keys,
    map_values,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from studylake.functions import json_values
from studylake.functions.arrays import bind_once, non_null_elements
from studylake.functions.json_values import STRICT_JSON_OPTIONS, get_nested_field
from studylake.functions.text import empty_to_null, trim

_NESTED_MARKER = "protocolSection"
_IDENTIFICATION_PATH = "protocolSection.identificationModule"
_STATUS_PATH = "protocolSection.statusModule"
_DESIGN_PATH = "protocolSection.designModule"
_SPONSORS_PATH = "protocolSection.sponsorCollaboratorsModule"
_OUTCOMES_PATH = "protocolSection.outcomesModule"
_ELIGIBILITY_PATH = "protocolSection.eligibilityModule"
_ADVERSE_EVENTS_PATH = "resultsSection.adverseEventsModule"


class TextField(NamedTuple):
    """Source mapping for a string field: its nested path and its flat keys in order of precedence."""

    path: str | None
    keys: tuple[str, ...] = ()


# The registry's JSON paths, and the column names that different exports use for the same field.
TEXT_FIELDS = {
    "nct_id": TextField(
        f"{_IDENTIFICATION_PATH}.nctId", ("nct_number", "nct_id", "nctid")
    ),
    "brief_title": TextField(
        f"{_IDENTIFICATION_PATH}.briefTitle", ("title", "brief_title", "study_title")
    ),
    "official_title": TextField(
        f"{_IDENTIFICATION_PATH}.officialTitle", ("official_title",)
    ),
    "study_type": TextField(f"{_DESIGN_PATH}.studyType", ("study_type",)),
    "overall_status": TextField(
        f"{_STATUS_PATH}.overallStatus", ("status", "overall_status", "recruitment")
    ),
    "phase": TextField(None, ("phases", "phase")),
    "enrollment": TextField(f"{_DESIGN_PATH}.enrollmentInfo.count", ("enrollment",)),
    "enrollment_type": TextField(f"{_DESIGN_PATH}.enrollmentInfo.type"),
    "start_date": TextField(f"{_STATUS_PATH}.startDateStruct.date", ("start_date",)),
    "primary_completion_date": TextField(
        f"{_STATUS_PATH}.primaryCompletionDateStruct.date", ("primary_completion_date",)
    ),
    "completion_date": TextField(
        f"{_STATUS_PATH}.completionDateStruct.date", ("completion_date",)
    ),
    "posted_date": TextField(
        f"{_STATUS_PATH}.lastUpdatePostDateStruct.date", ("last_update_posted",)
    ),
    "why_stopped": TextField(f"{_STATUS_PATH}.whyStopped"),
    "conditions": TextField(None, ("conditions", "condition")),
    "interventions": TextField(None, ("interventions", "intervention")),
    "locations": TextField(None, ("locations", "location")),
    "sponsors": TextField(
        None, ("sponsor_collaborators", "sponsor/collaborators", "sponsors")
    ),
    "sex": TextField(f"{_ELIGIBILITY_PATH}.sex", ("gender", "sex")),
    "age": TextField(None, ("age",)),
    "minimum_age": TextField(f"{_ELIGIBILITY_PATH}.minimumAge"),
    "maximum_age": TextField(f"{_ELIGIBILITY_PATH}.maximumAge"),
    "healthy_volunteers": TextField(f"{_ELIGIBILITY_PATH}.healthyVolunteers"),
}


class NestedField(NamedTuple):
    """Source mapping for a value extracted whole from nested records: its path and data type."""

    path: str
    kind: DataType


_TEXT, _ANY = StringType(), VariantType()


def _struct_type(*string_fields: str, **typed_fields: DataType) -> StructType:
    field_types = {**dict.fromkeys(string_fields, _TEXT), **typed_fields}
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def _struct_array_type(*string_fields: str, **typed_fields: DataType) -> ArrayType:
    return ArrayType(_struct_type(*string_fields, **typed_fields))


_OUTCOME_LIST_TYPE = _struct_array_type("measure", "timeFrame")
_EVENT_LIST_TYPE = _struct_array_type(
    "term", "organSystem", stats=_struct_array_type(numAffected=_ANY, numAtRisk=_ANY)
)

NESTED_FIELDS = {
    "has_results": NestedField("hasResults", _ANY),
    "phase_value": NestedField(f"{_DESIGN_PATH}.phases", _ANY),
    "condition_list": NestedField(
        "protocolSection.conditionsModule.conditions", ArrayType(_TEXT)
    ),
    "lead_sponsor": NestedField(
        f"{_SPONSORS_PATH}.leadSponsor", _struct_type("name", "class")
    ),
    "collaborators": NestedField(
        f"{_SPONSORS_PATH}.collaborators", _struct_array_type("name", "class")
    ),
    "intervention_list": NestedField(
        "protocolSection.armsInterventionsModule.interventions",
        _struct_array_type("type", "name", "description"),
    ),
    "location_list": NestedField(
        "protocolSection.contactsLocationsModule.locations",
        _struct_array_type("facility", "city", "state", "country"),
    ),
    "primary_outcomes": NestedField(
        f"{_OUTCOMES_PATH}.primaryOutcomes", _OUTCOME_LIST_TYPE
    ),
    "secondary_outcomes": NestedField(
        f"{_OUTCOMES_PATH}.secondaryOutcomes", _OUTCOME_LIST_TYPE
    ),
    "other_outcomes": NestedField(
        f"{_OUTCOMES_PATH}.otherOutcomes", _OUTCOME_LIST_TYPE
    ),
    # Parsed as a map because any key, even an unused one, marks the module as present.
    "eligibility_module": NestedField(_ELIGIBILITY_PATH, MapType(_TEXT, _TEXT)),
    "serious_events": NestedField(
        f"{_ADVERSE_EVENTS_PATH}.seriousEvents", _EVENT_LIST_TYPE
    ),
    "other_events": NestedField(
        f"{_ADVERSE_EVENTS_PATH}.otherEvents", _EVENT_LIST_TYPE
    ),
}

# Source paths for the study ID lookup column, in order of precedence.
_LOOKUP_ID_PATHS = ("nct_id", "nct_number", "nctid", f"{_IDENTIFICATION_PATH}.nctId")


def with_raw_fields(staged_df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Add ``is_nested`` and the uncleaned values of the ID and each field, accessed via :func:`raw`.

    Null elements are removed from nested arrays, and missing arrays become empty.
    """
    fields = tuple(dict.fromkeys(("nct_id", *fields)))
    fast_parse, needs_reparse, document = _build_parse_columns(fields)
    return (
        staged_df.select("*", fast_parse)
        .withColumn("parsed", get("reading.values", 0))
        .withColumn("is_doubtful", needs_reparse)
        .select(*staged_df.columns, document)
        .select(*staged_df.columns, "is_nested", *_raw_values(fields))
    )


@cache
def raw(field: str) -> Column:
    """Return the raw column that :func:`with_raw_fields` adds for a field."""
    return col(f"raw_{field}")


def layout() -> Column:
    """Return ``api`` for nested records and ``csv`` for flat ones. Requires :func:`with_raw_fields`."""
    return when(col("is_nested"), "api").otherwise("csv")


def json_at(payload: Column, path: str) -> Column:
    """Extract the value at a dotted path in a payload as a variant."""
    document = from_json(payload, _build_schema({path: _ANY}), STRICT_JSON_OPTIONS)
    return reduce(getitem, path.split("."), document)


def with_lookup_id(df: DataFrame) -> DataFrame:
    """Add ``nct_id``, the study ID stored alongside each ``payload`` for lookups.

    The ID is only trimmed; validation happens during the load.
    """
    parsed_df = df.withColumn(
        "document", from_json("payload", _lookup_schema(), STRICT_JSON_OPTIONS)
    )
    return parsed_df.select(*df.columns, _lookup_id())


def with_top_level_values(staged_df: DataFrame) -> DataFrame:
    """Add each payload's top-level fields as the string map ``values``, plus ``n_keys`` and ``n_filled``."""
    parsed_df = staged_df.withColumn(
        "values", from_json("payload", "map<string,string>", STRICT_JSON_OPTIONS)
    )
    non_null_values = array_compact(map_values("values"))
    return parsed_df.withColumns(
        {"n_keys": size("values"), "n_filled": array_size(non_null_values)}
    )


def _lookup_schema() -> StructType:
    return _build_schema(dict.fromkeys(_LOOKUP_ID_PATHS, _ANY))


@cache
def _lookup_id() -> Column:
    id_variants = (
        get_nested_field("document", _lookup_schema(), path)
        for path in _LOOKUP_ID_PATHS
    )
    id_strings = map(json_values.variant_to_string, id_variants)
    return trim(coalesce(*map(empty_to_null, id_strings))).alias("nct_id")


@cache
def _build_parse_columns(fields: tuple[str, ...]) -> tuple[Column, Column, Column]:
    """Build the fast parse (``reading``), the reparse flag and the ``document``/``is_nested`` generator."""
    path_types = _collect_path_types(fields)
    payload = col("payload")
    schema = _build_schema(path_types)
    typed_columns = [
        (get_nested_field("parsed", schema, path), data_type)
        for path, data_type in path_types.items()
    ]
    # The lambda keeps this wide check out of whole-stage codegen, where the method could be too large to compile.
    is_clean = bind_once(col("reading"), json_values.is_clean_parse)
    needs_reparse = ~is_clean | json_values.has_ambiguous_text(typed_columns)
    exact_parse = json_values.parse_json_exact(payload, schema)
    document = when(col("is_doubtful"), exact_parse).otherwise(col("parsed"))
    # The generator stops predicate pushdown from duplicating the parse in each filter.
    document_with_layout = inline(transform(array(document), _with_layout))
    return (
        json_values.parse_json_fast(payload, schema).alias("reading"),
        needs_reparse,
        document_with_layout,
    )


def _with_layout(document: Column) -> Column:
    """Pair the document with its ``is_nested`` flag.

    A null section parses like a missing one, so the JSON keys are also checked when the payload
    may contain the marker, either literally or Unicode-escaped.
    """
    payload = col("payload")
    may_have_key = payload.contains(_NESTED_MARKER) | payload.contains(r"\u00")
    has_key = may_have_key & array_contains(json_object_keys(payload), _NESTED_MARKER)
    is_nested = isnotnull(document[_NESTED_MARKER]) | isnotnull(document) & has_key
    return struct(
        document.alias("document"), is_nested.eqNullSafe(True).alias("is_nested")
    )


@cache
def _raw_values(fields: tuple[str, ...]) -> list[Column]:
    schema = _build_schema(_collect_path_types(fields))
    return [_raw_value(field, schema) for field in fields]


def _raw_value(field: str, schema: StructType) -> Column:
    def get_if_nested(path: str | None) -> Column:
        return when(
            col("is_nested"),
            get_nested_field("document", schema, path) if path else None,
        )

    if field in NESTED_FIELDS:
        path, data_type = NESTED_FIELDS[field]
        value = (
            non_null_elements(get_if_nested(path))
            if isinstance(data_type, ArrayType)
            else get_if_nested(path)
        )
    else:
        path, keys = TEXT_FIELDS[field]
        flat_values = [get_nested_field("document", schema, key) for key in keys]
        value = get_if_nested(path).otherwise(
            coalesce(*flat_values) if flat_values else None
        )
    return value.alias(f"raw_{field}")


def _collect_path_types(fields: tuple[str, ...]) -> dict[str, DataType]:
    return {
        path: data_type
        for field in fields
        for path, data_type in _get_path_types(field).items()
    }


def _get_path_types(field: str) -> dict[str, DataType]:
    """Map each dotted path that a field reads to its data type."""
    if field in NESTED_FIELDS:
        return dict([NESTED_FIELDS[field]])
    path, keys = TEXT_FIELDS[field]
    return dict.fromkeys([path, *keys] if path else keys, _TEXT)


def _build_schema(path_types: dict[str, DataType]) -> StructType:
    """Build a nested schema from dotted paths. A typed parent path overrides its child paths."""
    subpaths_by_key: dict[str, dict[str, DataType]] = {}
    for path, data_type in path_types.items():
        key, _, subpath = path.partition(".")
        subpaths_by_key.setdefault(key, {})[subpath] = data_type
    field_types = {
        key: subpaths[""] if "" in subpaths else _build_schema(subpaths)
        for key, subpaths in subpaths_by_key.items()
    }
    return _struct_type(**field_types)
