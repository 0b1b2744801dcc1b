"""Schema-based JSON parsing that treats values of the wrong type as null.

``from_json`` alone is not enough: it ignores text after the first value, nulls a whole array if one
element has the wrong type, returns raw JSON for an array or object in a string field, and reformats
decimals. Documents are therefore parsed with a fast parser first, and the few that may be affected
are reparsed with an exact one. Both parsers keep the last value of a duplicate key.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    schema_of_variant,
    struct,
    to_json,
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

from studylake.functions.arrays import bind_once

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_OPENING_QUOTE_PATTERN = r'(?<!\\)"'
# Optional spaces followed by "[" or "{", each either literal or Unicode-escaped.
_LEADING_BRACKET_PATTERN = r"(?: |\\u0{2}20)*+(?:[\[{]|\\u0{2}[57][bB])"
_BRACKETED_VALUE_PATTERN = rf"{_OPENING_QUOTE_PATTERN}[\[{{]{STRING_TAIL_PATTERN}(?!:)"
# Lossy numbers do not round-trip through the parser: decimals, exponents and negative zero.
_NEXT_LOSSY_NUMBER_PATTERN = (
    rf'\G((?:[^"\d-]++|"{STRING_TAIL_PATTERN}|(?!-0)-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"
)
# Only actual JSON strings can contain NUL. Using four lets the regex search skip ahead faster.
_SEPARATOR = "\0" * 4
# A possible array, object or lossy number (rendered with a decimal point, as 0 or as "Infinity").
_AMBIGUOUS_TEXT_PATTERN = (
    _SEPARATOR + r'(?:[\[{]|0\x00|(?=[\x01-9])[^\x00]*?(?:\.|Infinity"\x00))'
)


def parse_json_fast(text: Column, schema: StructType) -> Column:
    """Parse JSON into a struct of ``values``, a ``complete`` flag and a corrupt record field.

    On a parse error, ``misread`` holds the wrapped input. Spark stops after the first JSON value,
    so the text is wrapped in an outer object to detect trailing content.
    """
    wrapped = concat(lit('{"values":['), text, lit('],"complete":true}'))
    wrapper_schema = (
        StructType().add("values", ArrayType(schema)).add("complete", "boolean")
    )
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misread"}
    return from_json(wrapped, wrapper_schema.add("misread", "string"), options)


def is_clean_parse(reading: Column) -> Column:
    """Return whether :func:`parse_json_fast` found exactly one object and no errors; never null."""
    is_single_object = (array_size(reading["values"]) == 1) & isnotnull(
        get(reading["values"], 0)
    )
    return (
        is_single_object & reading["complete"] & isnull(reading["misread"])
    ).eqNullSafe(True)


def is_single_json_object(text: Column) -> Column:
    """Return whether the text is exactly one valid JSON object."""
    return bind_once(
        parse_json_fast(text, StructType().add("any", "string")), is_clean_parse
    )


def get_nested_field(column_name: str, data_type: DataType, path: str) -> Column:
    """Return the value at a dotted path. Parsed maps retain duplicate keys, so the last is used."""
    *parents, key = path.split(".")
    for parent in parents:
        column_name = f"{column_name}.`{parent}`"
        data_type = data_type[parent].dataType
    if not isinstance(data_type, MapType):
        return col(f"{column_name}.`{key}`")
    position_from_end = array_position(reverse(map_keys(column_name)), key).cast("int")
    return get(reverse(map_values(column_name)), position_from_end - 1)


def has_ambiguous_text(typed_columns: Iterable[tuple[Column, DataType]]) -> Column:
    """Return whether any parsed string may have been an array, an object or a lossy number.

    Takes ``(column, type)`` pairs of variants, strings, structs, or arrays of strings or structs.
    """
    strings, variants = [], []
    for value, data_type in typed_columns:
        element_type = (
            data_type.elementType if isinstance(data_type, ArrayType) else data_type
        )
        if isinstance(element_type, StringType):
            strings.append(value)
        elif isinstance(element_type, StructType):
            strings += [
                value[f.name]
                for f in element_type
                if isinstance(f.dataType, StringType)
            ]
        elif isinstance(element_type, VariantType):
            variants.append(value.cast("string"))

    has_ambiguous_string = concat_ws(_SEPARATOR, lit(""), *strings, lit("")).rlike(
        _AMBIGUOUS_TEXT_PATTERN
    )
    has_numeric_variant = concat_ws(",", *variants).rlike(r"(?:^|[\[,])-?\d")
    return has_ambiguous_string | has_numeric_variant


def parse_json_exact(text: Column, schema: StructType) -> Column:
    """Parse the values that match the schema; return null unless the text is a single JSON object.

    Lossy numbers are quoted, and array elements are parsed individually. Strings that start with a
    bracket are temporarily prefixed with a space to distinguish them from arrays and objects.
    """
    quoted = regexp_replace(text, _NEXT_LOSSY_NUMBER_PATTERN, '$1"$2"')
    escaped = regexp_replace(
        quoted, f"{_OPENING_QUOTE_PATTERN}(?={_LEADING_BRACKET_PATTERN})", '" '
    )
    conformed = to_json(_parse_by_element(escaped, schema))
    scalars_only = regexp_replace(conformed, _BRACKETED_VALUE_PATTERN, "null")
    unescaped = regexp_replace(
        scalars_only, f"{_OPENING_QUOTE_PATTERN} (?={_LEADING_BRACKET_PATTERN})", '"'
    )
    return when(is_single_json_object(text), from_json(unescaped, schema))


def variant_to_array(value: Column) -> Column:
    """Cast a variant to an array of variants; return null if it is not a JSON array."""
    return value.try_cast("array<variant>")


def variant_to_string(value: Column) -> Column:
    """Cast a string, number or boolean variant to a string; return null for other types."""
    is_scalar = isnull(variant_to_array(value)) & isnull(
        value.try_cast("map<string,variant>")
    )
    return when(is_scalar, value.cast("string"))


def variant_to_count(value: Column) -> Column:
    """Cast a non-negative integer variant to bigint; all else, even a numeric string, is null."""
    number = when(schema_of_variant(value) == "BIGINT", value.cast("bigint"))
    return when(number >= 0, number)


def is_true(value: Column) -> Column:
    """Return whether a variant is the JSON value ``true``; never null."""
    is_boolean_true = value.try_cast("boolean") & (
        schema_of_variant(value) == "BOOLEAN"
    )
    return coalesce(is_boolean_true, lit(False))


def _parse_by_element(text: Column, schema: StructType) -> Column:
    """Parse arrays of objects as arrays of strings, then parse each element separately."""
    relaxed_schema = _with_string_elements(schema)
    parsed = from_json(text, relaxed_schema)
    return (
        parsed
        if relaxed_schema == schema
        else bind_once(parsed, lambda value: _parse_nested_elements(value, schema))
    )


def _parse_nested_elements(parsed: Column, data_type: DataType) -> Column:
    def parse_element(text: Column) -> Column:
        return when(
            text.startswith("{"), _parse_by_element(text, data_type.elementType)
        )

    if _with_string_elements(data_type) == data_type:
        return parsed
    if isinstance(data_type, ArrayType):
        return transform(parsed, parse_element)
    fields = (
        _parse_nested_elements(parsed[field.name], field.dataType).alias(field.name)
        for field in data_type
    )
    return when(isnotnull(parsed), struct(*fields))


def _with_string_elements(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _with_string_elements(f.dataType)) for f in data_type]
        )
    return ArrayType(StringType()) if isinstance(data_type, ArrayType) else data_type
