"""Parse CSV exports stored as text, using each file's own header and reading all cells as strings.

Spark's CSV reader applies one header to all files and cannot flag a file as malformed, but
deliveries mix header styles and must be accepted or rejected per file. Records and cells are
therefore parsed with regexes inside the JVM, with the files distributed across the cluster.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    array_position,
    array_size,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    get,
    inline,
    is_valid_utf8,
    isnull,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    printf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    translate,
    try_element_at,
    when,
)

from studylake.functions.arrays import bind_once
from studylake.functions.text import has_text, trim

# Whole-cell values treated as null: the empty string and pandas' default NA tokens.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

NOT_UTF8 = "the file is not UTF-8 text"
NO_HEADER = "the file has no header row"
UNCLOSED_QUOTE = "the file ends inside a quoted cell"
TOO_MANY_CELLS = "a record has more cells than the header"
# In order of precedence: a file with several errors reports only the first.
CSV_ERRORS = (NOT_UTF8, NO_HEADER, UNCLOSED_QUOTE, TOO_MANY_CELLS)

_UNNAMED_COLUMN_FORMAT = "Unnamed: %d"

# A quote only opens at the start of a cell. Possessive quantifiers keep matching linear.
_QUOTED_TEXT_PATTERN = r'(?:[^"]+|"")*+'
_UNQUOTED_TEXT_PATTERN = r"(?:[^,\r\n]+|\r(?!\n))*+"
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")){_UNQUOTED_TEXT_PATTERN}'
RECORD_PATTERN = rf"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\r?\n"
QUOTED_RECORD_TAIL_PATTERN = (
    rf'{_QUOTED_TEXT_PATTERN}"{_UNQUOTED_TEXT_PATTERN}(?:,{_CELL_PATTERN})*+\r?\n'
)
BOM_PATTERN = r"^\x{FEFF}"


def normalize_header(header: Column) -> Column:
    """Normalize a header to the flat layout's snake_case, e.g. `` NCT Id`` to ``nct_id``."""
    return translate(lower(trim(header)), " -", "__")


def split_cells(record: Column) -> Column:
    """Split a record into unquoted cells. The record must include its line terminator."""
    return transform(
        regexp_extract_all(record, lit(rf"({_CELL_PATTERN})(?:,|\r?\n)"), 1), _unquote
    )


def column_names(header: Column) -> Column:
    """Return the normalized column name for each header cell.

    Empty cells are labelled ``Unnamed: N`` by index. Labels are processed left to right, empty
    cells last, and each exact duplicate gets the first unused suffix of ``.1``, ``.2``, ...
    """
    labels = transform(
        header,
        lambda cell, i: when(cell != "", cell).otherwise(
            printf(lit(_UNNAMED_COLUMN_FORMAT), i)
        ),
    )
    sort_keys = transform(header, lambda cell, i: struct(cell == "", i.alias("at")))

    def rename_if_duplicate(acc: Column, index: Column) -> Column:
        current, seen = acc["current"], acc["earlier"]
        label = current[index]
        suffixes = sequence(lit(1), array_size(current))
        unused_labels = array_except(
            transform(suffixes, lambda n: concat_ws(".", label, n)), current
        )
        before = F.slice(current, 1, index)
        after = F.slice(current, index + 2, array_size(current))
        renamed = concat(before, F.slice(unused_labels, 1, 1), after)
        return struct(
            when(array_contains(seen, label), renamed)
            .otherwise(current)
            .alias("current"),
            array_append(seen, label).alias("earlier"),
        )

    def make_unique(raw_labels: Column) -> Column:
        acc_type = "struct<current:array<string>,earlier:array<string>>"
        initial = struct(raw_labels, array()).cast(acc_type)
        unique_labels = aggregate(
            sort_array(sort_keys)["at"], initial, rename_if_duplicate
        )["current"]
        return when(array_distinct(raw_labels) == raw_labels, raw_labels).otherwise(
            unique_labels
        )

    return transform(bind_once(labels, make_unique), normalize_header)


def column_index_map(header: Column) -> Column:
    """Map each column name to its cell index, keeping the last occurrence of a duplicate name."""
    return bind_once(reverse(column_names(header)), _last_indexes)


def cells_to_map(cells: Column, column_indexes: Column) -> Column:
    """Convert a record to a map from column name to string, with null for missing values."""

    def get_cell_value(_: Column, index: Column) -> Column:
        cell = get(cells, index)
        return when(~cell.isin(*MISSING_VALUE_TOKENS), cell)

    return transform_values(column_indexes, get_cell_value)


def read_headers(files_df: DataFrame) -> DataFrame:
    """Return one row per header cell of each file, with its normalized name and a ``kept`` flag."""
    header = get(_split_records(), 0)
    headers_df = files_df.select(
        "file_id", explode(array(header)).alias("header")
    ).where(_is_complete(col("header")))
    cells_df = headers_df.select("file_id", split_cells(col("header")).alias("cells"))
    name_exprs = {
        "names": column_names(col("cells")),
        "columns": column_index_map(col("cells")),
    }
    named_cells_df = (
        cells_df.withColumns(name_exprs)
        .select(
            "file_id", *name_exprs, posexplode("cells").alias("index", "raw_header")
        )
        .withColumn("column_name", get("names", "index"))
    )
    return named_cells_df.select(
        "file_id",
        (col("index") + 1).alias("column_no"),
        "raw_header",
        "column_name",
        (element_at("columns", col("column_name")) == col("index")).alias("kept"),
    )


def read_cells(files_df: DataFrame) -> DataFrame:
    """Return one row per record and retained column, skipping malformed files."""
    valid_df = _parse_files(files_df.select("file_id", "body")).where(
        isnull(_error_message())
    )
    records_df = valid_df.select(
        "file_id", "columns", posexplode(_data_rows()).alias("index", "cells")
    )
    return records_df.select(
        "file_id",
        (col("index") + 1).alias("record_no"),
        explode(cells_to_map(col("cells"), col("columns"))).alias(
            "column_name", "cell"
        ),
    )


def with_payloads(files_df: DataFrame) -> DataFrame:
    """Add ``payloads`` (each file's records as JSON) and ``error_message`` (set if malformed)."""
    validated_df = _parse_files(files_df).withColumn("error_message", _error_message())
    return validated_df.select(*files_df.columns, "error_message", _payloads())


def _parse_files(files_df: DataFrame) -> DataFrame:
    """Add ``rows`` (the cells of the header and of each record), ``is_closed`` and ``columns``."""
    records_df = files_df.withColumn("records", _split_records())
    # The generator stops later filters from being pushed down and re-evaluating the regexes.
    return records_df.select(*files_df.columns, _parse_rows()).select(
        "*", _header_columns()
    )


@cache
def _split_records() -> Column:
    """Split ``body`` into non-blank records. A record with an unclosed quote runs to the end."""
    body = concat(regexp_replace("body", BOM_PATTERN, ""), lit("\n"))
    return F.filter(
        regexp_extract_all(body, lit(f"{RECORD_PATTERN}|(?s:.+)"), 0), has_text
    )


@cache
def _parse_rows() -> Column:
    is_closed = _is_complete(try_element_at("records", lit(-1))).alias("is_closed")
    return inline(
        array(struct(transform("records", split_cells).alias("rows"), is_closed))
    )


@cache
def _header_columns() -> Column:
    return column_index_map(get("rows", 0)).alias("columns")


@cache
def _error_message() -> Column:
    max_cell_count = array_max(transform("rows", array_size))
    return (
        when(~is_valid_utf8("body"), NOT_UTF8)
        .when(array_size("rows") == 0, NO_HEADER)
        .when(~col("is_closed"), UNCLOSED_QUOTE)
        .when(max_cell_count > array_size(get("rows", 0)), TOO_MANY_CELLS)
    )


@cache
def _payloads() -> Column:
    json_records = transform(
        _data_rows(), lambda cells: to_json(cells_to_map(cells, col("columns")))
    )
    return (
        when(isnull("error_message"), json_records).otherwise(array()).alias("payloads")
    )


def _data_rows() -> Column:
    return F.slice("rows", 2, array_size("rows"))


def _is_complete(record: Column) -> Column:
    return record.rlike(rf"^{RECORD_PATTERN}\z")


def _unquote(cell: Column) -> Column:
    quoted, trailing = (
        regexp_extract(cell, rf'(?s)^"({_QUOTED_TEXT_PATTERN})"(.*)', n) for n in (1, 2)
    )
    unquoted = concat(replace(quoted, lit('""'), lit('"')), trailing)
    return when(cell.startswith('"'), unquoted).otherwise(cell)


def _last_indexes(reversed_names: Column) -> Column:
    names = reverse(array_distinct(reversed_names))
    size = array_size(reversed_names)
    indexes = transform(
        names, lambda name: size - array_position(reversed_names, name).cast("int")
    )
    return map_from_arrays(names, indexes)
