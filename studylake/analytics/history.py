"""Lineage, status history and change detection over the staged versions of each study.

A study can be ingested many times, which skews its key. No window therefore spans all records of
a study: they are either pre-aggregated or split into range partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from studylake.functions.dates import month_sequence, utc_month
from studylake.operators.conform import get_accepted_records, get_latest_records
from studylake.operators.ordering import (
    PRECEDING_ROWS,
    RANGE_PARTITION_COLUMN,
    with_range_partitions,
    running_sum,
)
from studylake.storage.scratch import materialize

CONFLICT_FIELDS = (
    "study_type",
    "overall_status",
    "phase",
    "enrollment",
    "start_date",
    "completion_date",
)
CHANGE_FIELDS = ("brief_title", *CONFLICT_FIELDS, "why_stopped", "has_results")


def build_lineage(staging_df: DataFrame) -> DataFrame:
    """Return each study's last accepted record with its run and source.

    ``is_outdated`` is true if another staged version has a later ``posted_date``.
    """
    record = struct("id", "run_id", "source", "posted_date")
    per_source_df = (
        get_accepted_records(staging_df, ["posted_date"])
        .groupBy("nct_id", "source")
        .agg(
            F.max(record).alias("winner"),
            count("*").alias("versions"),
            F.max("posted_date").alias("newest_posted_date"),
        )
    )
    per_study_df = per_source_df.groupBy("nct_id").agg(
        F.max("winner").alias("winner"),
        F.sum("versions").alias("versions"),
        count("*").alias("n_sources"),
        F.max("newest_posted_date").alias("newest_posted_date"),
    )
    is_outdated = col("winner.posted_date") < col("newest_posted_date")
    return per_study_df.select(
        "nct_id",
        "winner.id",
        "winner.run_id",
        "winner.source",
        "versions",
        "n_sources",
        "winner.posted_date",
        "newest_posted_date",
        coalesce(is_outdated, lit(False)).alias("is_outdated"),
    )


def build_status_history(staging_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per study and period of unchanged status.

    Status changes are detected within each range partition. One summary row per study and
    partition then determines whether a period continues across a partition boundary.
    """
    versions_df = get_accepted_records(staging_df, ["overall_status"]).select(
        "nct_id", "ingested_at", "id", "overall_status"
    )
    starts_df = _find_period_starts(
        with_range_partitions(materialize(versions_df), "nct_id", "ingested_at", "id")
    )
    position = col("records_before") + col("position")
    next_position = coalesce(
        col("records_before") + col("next_here.position"),
        "next_later.position",
        "end_position",
    )
    return (
        starts_df.join(
            _compute_slice_boundaries(starts_df), ["nct_id", RANGE_PARTITION_COLUMN]
        )
        .filter(col("start_no") > col("carried_on"))
        .select(
            "nct_id",
            expr("int(periods_before + start_no - carried_on)").alias("period_no"),
            "overall_status",
            col("ingested_at").alias("valid_from"),
            coalesce("next_here.ingested_at", "next_later.ingested_at").alias(
                "valid_to"
            ),
            (next_position - position).alias("records"),
        )
    )


def _find_period_starts(partitioned_df: DataFrame) -> DataFrame:
    """Return each study's first record in every range partition, plus its status changes."""
    partition_window = Window.partitionBy("nct_id", RANGE_PARTITION_COLUMN)
    ordered_window = partition_window.orderBy("ingested_at", "id")
    is_repeat = col("overall_status").eqNullSafe(
        lag("overall_status").over(ordered_window)
    )
    numbered_df = partitioned_df.withColumns(
        {
            "position": row_number().over(ordered_window),
            "is_repeat": is_repeat,
            "slice_records": count("*").over(partition_window),
        }
    )
    return numbered_df.filter("position = 1 OR NOT is_repeat").withColumns(
        {
            "start_no": row_number().over(ordered_window),
            "next_here": lead(struct("position", "ingested_at")).over(ordered_window),
        }
    )


def _compute_slice_boundaries(starts_df: DataFrame) -> DataFrame:
    """Compute record and period offsets and the next period start per study and range partition.

    ``carried_on`` is 1 if the partition's first records continue the previous partition's period.
    """
    period_start = struct("position", "ingested_at")
    partitions_df = starts_df.groupBy("nct_id", RANGE_PARTITION_COLUMN).agg(
        F.max("slice_records").alias("n_records"),
        count("*").alias("n_starts"),
        min_by(struct("overall_status"), "start_no").alias("first_status"),
        max_by(struct("overall_status"), "start_no").alias("last_status"),
        F.min(period_start).alias("first_start"),
        F.min(when(col("start_no") > 1, period_start)).alias("second_start"),
    )
    ordered_window = Window.partitionBy("nct_id").orderBy(RANGE_PARTITION_COLUMN)
    preceding_window = ordered_window.rowsBetween(*PRECEDING_ROWS)
    following_window = (
        Window.partitionBy("nct_id")
        .orderBy(desc(RANGE_PARTITION_COLUMN))
        .rowsBetween(*PRECEDING_ROWS)
    )
    is_continuation = col("first_status").eqNullSafe(
        lag("last_status").over(ordered_window)
    )
    offsets_df = partitions_df.withColumns(
        {
            "carried_on": is_continuation.cast("int"),
            "records_before": zeroifnull(F.sum("n_records").over(preceding_window)),
        }
    )
    local_start = when(col("carried_on") == 1, col("second_start")).otherwise(
        col("first_start")
    )
    global_start = local_start.withField(
        "position", local_start["position"] + col("records_before")
    )
    new_period_count = col("n_starts") - col("carried_on")
    return offsets_df.select(
        "nct_id",
        RANGE_PARTITION_COLUMN,
        "carried_on",
        "records_before",
        zeroifnull(F.sum(new_period_count).over(preceding_window)).alias(
            "periods_before"
        ),
        F.min(global_start).over(following_window).alias("next_later"),
        (F.sum("n_records").over(Window.partitionBy("nct_id")) + 1).alias(
            "end_position"
        ),
    )


def count_statuses_by_month(staging_df: DataFrame) -> DataFrame:
    """Count studies by their last known status as of the end of each month.

    To avoid exploding each study into one row per month, every status interval emits +1 when it
    starts and -1 when it ends. The counts are a running sum of these deltas.
    """
    intervals_df = (
        get_accepted_records(staging_df, ["overall_status"])
        .groupBy("nct_id", utc_month("ingested_at").alias("begins"))
        .agg(
            max_by("overall_status", struct("ingested_at", "id")).alias(
                "overall_status"
            )
        )
        .withColumn(
            "ends", lead("begins").over(Window.partitionBy("nct_id").orderBy("begins"))
        )
    )
    deltas_df = (
        intervals_df.selectExpr(
            "overall_status", "stack(2, begins, 1, ends, -1) AS (month, change)"
        )
        .filter(isnotnull("month"))
        .groupBy("overall_status", "month")
        .agg(F.sum("change").alias("change"))
    )
    next_change_month = lead("month").over(
        Window.partitionBy("overall_status").orderBy("month")
    )
    running_counts_df = deltas_df.withColumns(
        {
            "studies": running_sum("change", ["overall_status"], "month"),
            "holds_through": add_months(next_change_month, -1),
        }
    )
    last_month = staging_df.agg(utc_month(F.max("ingested_at"))).scalar()
    month_ranges_df = running_counts_df.filter("studies > 0").withColumn(
        "holds_through", coalesce("holds_through", last_month)
    )
    months = explode(month_sequence(col("month"), col("holds_through")))
    return month_ranges_df.select(
        months.alias("month_start"), "overall_status", "studies"
    )


def source_conflicts(staging_df: DataFrame) -> DataFrame:
    """Return fields that differ between a study's latest nested (API) and flat (CSV) records."""

    def latest_record(layout: str) -> Column:
        ordering_key = when(col("layout") == layout, col("id"))
        return max_by(struct("id", *CONFLICT_FIELDS), ordering_key)

    latest_df = (
        get_accepted_records(staging_df, CONFLICT_FIELDS)
        .groupBy("nct_id")
        .agg(latest_record("api").alias("nested"), latest_record("csv").alias("flat"))
    )
    return (
        _unpivot_field_pairs(latest_df, "nested", "flat", CONFLICT_FIELDS)
        .filter(col("nested_value") != col("flat_value"))
        .select(
            "nct_id",
            "field_name",
            "nested_value",
            "flat_value",
            col("nested.id").alias("nested_id"),
            col("flat.id").alias("flat_id"),
        )
    )


def find_pending_changes(staging_df: DataFrame, studies_df: DataFrame) -> DataFrame:
    """Return fields that loading ``staging_df`` would update, with old and new values as strings."""
    incoming_df = get_accepted_records(staging_df, CHANGE_FIELDS).select(
        "nct_id", "id", struct(*CHANGE_FIELDS).alias("new")
    )
    existing_df = studies_df.select("nct_id", struct(*CHANGE_FIELDS).alias("old"))
    return (
        _unpivot_field_pairs(
            get_latest_records(incoming_df).join(existing_df, "nct_id"),
            "old",
            "new",
            CHANGE_FIELDS,
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select("nct_id", "field_name", "old_value", "new_value", "id")
    )


def _unpivot_field_pairs(
    df: DataFrame, left: str, right: str, fields: Sequence[str]
) -> DataFrame:
    """Unpivot two structs into one row per field, with ``<left>_value`` and ``<right>_value``."""
    stack_args = ", ".join(
        f"'{name}', string({left}.{name}), string({right}.{name})" for name in fields
    )
    return df.selectExpr(
        "*",
        f"stack({len(fields)}, {stack_args}) AS (field_name, {left}_value, {right}_value)",
    )
