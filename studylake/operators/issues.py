"""Data quality issues for each record: the issue type, the raw value and the action taken."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from studylake.functions.codes import unknown_value_issue
from studylake.functions.dates import date_issue, date_order_issue
from studylake.functions.quantities import age_issue, age_range_issue, enrollment_issue
from studylake.operators.payloads import raw

_DATE_FIELDS = ("start_date", "primary_completion_date", "completion_date")

# Cleaned columns that :func:`record_issues` validates against their raw fields.
VALIDATED_FIELDS = (
    "enrollment",
    "enrollment_type",
    *_DATE_FIELDS,
    "sex",
    "min_age_years",
    "max_age_years",
)


def rejection_reason() -> Column:
    """Return the rejection reason, or null. An invalid ID takes precedence over a blank title."""
    raw_id = coalesce(raw("nct_id"), lit("None"))
    invalid_id = _issue_struct(
        "nct_id", lit("invalid_nct_id"), raw_id, lit("rejected_record")
    )
    missing_title = _issue_struct(
        "brief_title", lit("missing_value"), lit(None), lit("rejected_record")
    )
    return when(isnull("nct_id"), invalid_id).when(isnull("brief_title"), missing_title)


def record_issues() -> Column:
    """Return an array of a record's issues. Rejected records report only their rejection reason."""
    start_date = col("start_date")
    completion_date = col("completion_date")
    min_age = col("min_age_years")
    max_age = col("max_age_years")
    field_issues = concat(
        _set_null_issues(
            "enrollment", enrollment_issue(raw("enrollment"), col("enrollment"))
        ),
        *map(_date_issues, _DATE_FIELDS),
        _set_null_issues(
            "completion_date",
            date_order_issue(start_date, completion_date),
            completion_date,
        ),
        *(
            _set_null_issues(field, unknown_value_issue(raw(field), col(field)))
            for field in ("enrollment_type", "sex")
        ),
        _set_null_issues(
            "min_age_years", age_issue(raw("minimum_age"), min_age), raw("minimum_age")
        ),
        _set_null_issues(
            "max_age_years", age_issue(raw("maximum_age"), max_age), raw("maximum_age")
        ),
        _set_null_issues("age", age_range_issue(raw("age"), min_age, max_age)),
    )
    return when(col("rejected"), array(rejection_reason())).otherwise(field_issues)


def explode_issues(conformed_df: DataFrame) -> DataFrame:
    """Explode conformed records into one row per issue, referencing the source staged record."""
    return conformed_df.select(
        col("id").alias("staged_id"),
        col("run_id").alias("staged_run_id"),
        "nct_id",
        inline_outer("issues"),
    ).filter(isnotnull("issue_type"))


def _date_issues(field: str) -> Column:
    action = when(isnull(field), "set_null").otherwise("approximated_to_period_start")
    return _optional_issue(
        field, date_issue(raw(field), col(field)), raw(field), action
    )


def _set_null_issues(
    field: str, issue_type: Column, raw_value: Column | None = None
) -> Column:
    reported_value = raw(field) if raw_value is None else raw_value
    return _optional_issue(field, issue_type, reported_value, lit("set_null"))


def _optional_issue(
    field: str, issue_type: Column, raw_value: Column, action: Column
) -> Column:
    """Return an array of zero or one issues. An array filter would run the checks without codegen."""
    issue_array = array(_issue_struct(field, issue_type, raw_value, action))
    return when(isnotnull(issue_type), issue_array).otherwise(array())


def _issue_struct(
    field: str, issue_type: Column, raw_value: Column, action: Column
) -> Column:
    return struct(
        lit(field).alias("field_name"),
        issue_type.alias("issue_type"),
        raw_value.cast("string").alias("raw_value"),
        action.alias("action"),
    )
