"""Apply the cleaning rules to columns of any table, for profiling a source before ingestion.

Each job replaces the given columns with their cleaned values. Jobs that validate values also add
``<column>_issue``, which holds the issue code or null.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, isnull, posexplode, when

from studylake.functions import codes, dates, quantities, text


def trim_text(table: DataFrame, *columns: str) -> DataFrame:
    """Trim free text and convert blank values to null."""
    return _clean_columns(table, columns, text.clean_text)


def normalize_study_ids(table: DataFrame, *columns: str) -> DataFrame:
    """Normalize study IDs, flagging invalid and missing ones."""

    def validate(_: Column, cleaned: Column) -> Column:
        return when(isnull(cleaned), "invalid_nct_id")

    return _clean_and_validate_columns(table, columns, codes.clean_study_id, validate)


def parse_dates(table: DataFrame, *columns: str) -> DataFrame:
    """Parse dates in mixed formats, flagging partial and unparseable ones."""
    return _clean_and_validate_columns(
        table, columns, dates.parse_date, dates.date_issue
    )


def parse_enrollments(table: DataFrame, *columns: str) -> DataFrame:
    """Parse enrollment counts, flagging negative and non-numeric values."""
    return _clean_and_validate_columns(
        table, columns, quantities.parse_enrollment, quantities.enrollment_issue
    )


def normalize_phases(table: DataFrame, *columns: str) -> DataFrame:
    """Map each combination of study phases to a canonical label."""
    return _clean_columns(
        table, columns, lambda phase: codes.clean_phases(codes.split_phases(phase))
    )


def normalize_enums(table: DataFrame, *columns: str) -> DataFrame:
    """Normalize enum values, such as statuses, to their canonical form."""
    return _clean_columns(table, columns, codes.clean_enum)


def parse_ages(table: DataFrame, *columns: str) -> DataFrame:
    """Convert ages with units to years, flagging unparseable ones."""
    return _clean_and_validate_columns(
        table, columns, quantities.parse_age_years, quantities.age_issue
    )


def normalize_sexes(table: DataFrame, *columns: str) -> DataFrame:
    """Map the eligible sex to its standard code, flagging unrecognized values."""
    return _clean_and_validate_columns(
        table, columns, codes.clean_sex, codes.unknown_value_issue
    )


def parse_flags(table: DataFrame, *columns: str) -> DataFrame:
    """Parse yes/no values as booleans."""
    return _clean_columns(table, columns, codes.parse_flag)


def parse_age_range(table: DataFrame, column: str) -> DataFrame:
    """Add ``min_age_years`` and ``max_age_years``, extracted from a free-text column."""
    raw_min_age, raw_max_age = quantities.extract_age_mentions(col(column))
    parsed_df = table.withColumns(
        {
            "min_age_years": quantities.parse_age_years(raw_min_age),
            "max_age_years": quantities.parse_age_years(raw_max_age),
        }
    )
    issue = quantities.age_range_issue(
        col(column), parsed_df.min_age_years, parsed_df.max_age_years
    )
    return parsed_df.withColumn(f"{column}_issue", issue)


def validate_date_order(table: DataFrame) -> DataFrame:
    """Set the parsed ``completion_date`` to null where it precedes ``start_date``.

    Adds ``date_order_issue``, ``dropped_completion`` (the discarded date) and ``duration_days``,
    which is computed from the cleaned dates.
    """
    start = col("start_date")
    completion = col("completion_date")
    return table.withColumns(
        {
            "date_order_issue": dates.date_order_issue(start, completion),
            "dropped_completion": when(completion < start, completion),
            "completion_date": dates.clean_completion_date(start, completion),
        }
    ).withColumn("duration_days", dates.duration_days())


def explode_delimited_columns(
    table: DataFrame, key_col: str, *columns: str
) -> DataFrame:
    """Explode pipe-delimited columns into rows of ``key_col``, ``field_name``, ``ordinal``, ``item``."""
    unpivoted = table.unpivot(key_col, list(columns), "field_name", "cell")
    items = posexplode(text.split_pipe_delimited(col("cell"))).alias("ordinal", "item")
    return unpivoted.select(key_col, "field_name", items).withColumn(
        "ordinal", col("ordinal") + 1
    )


def map_canonical_names(table: DataFrame, column: str) -> DataFrame:
    """Map each distinct raw name in a pipe-delimited column to its canonical ``name``."""
    items = table.select(
        explode(text.split_pipe_delimited(col(column))).alias("raw_name")
    )
    name_counts = items.groupBy("raw_name").agg(count("*").alias("mentions"))
    return name_counts.select(
        "raw_name", text.title_case(col("raw_name")).alias("name"), "mentions"
    )


def _clean_columns(
    table: DataFrame, columns: tuple[str, ...], clean: Callable[[Column], Column]
) -> DataFrame:
    return table.withColumns({name: clean(col(name)) for name in columns})


def _clean_and_validate_columns(
    table: DataFrame,
    columns: tuple[str, ...],
    clean: Callable[[Column], Column],
    validate: Callable[[Column, Column], Column],
) -> DataFrame:
    raw_cols = {name: f"_original_{name}" for name in columns}
    with_raw = table.withColumns(
        {raw_col: col(name) for name, raw_col in raw_cols.items()}
    )
    issues = {
        f"{name}_issue": validate(col(raw_col), col(name))
        for name, raw_col in raw_cols.items()
    }
    return (
        _clean_columns(with_raw, columns, clean)
        .withColumns(issues)
        .drop(*raw_cols.values())
    )
