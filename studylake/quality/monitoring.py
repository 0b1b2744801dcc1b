"""Ingestion monitoring: run statistics, alerts, reconciliation and schema drift."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    from_json,
    get,
    inline_outer,
    isnotnull,
    isnull,
    least,
    lit,
    map_entries,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from studylake.functions.codes import source_kind
from studylake.functions.arrays import bind_once
from studylake.functions.dates import utc_date
from studylake.functions.json_values import STRICT_JSON_OPTIONS, is_single_json_object
from studylake.operators.conform import conform
from studylake.operators.keys import join_aggregate
from studylake.operators.ordering import RunningTotal, with_preceding_totals

_MICROS_PER_SECOND = 1_000_000


def compute_run_stats(staged: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute accepted, rejected and issue counts, duration and throughput per staged run."""
    counts = (
        conform(staged, ["issues"])
        .groupBy("run_id")
        .agg(
            count_if(~col("rejected")).alias("loaded"),
            count_distinct(when(~col("rejected"), col("nct_id"))).alias("studies"),
            count_if("rejected").alias("rejected"),
            F.sum(array_size("issues")).alias("issues"),
        )
    )
    seconds = (
        unix_micros("completed_at") - unix_micros("started_at")
    ) / _MICROS_PER_SECOND
    throughput = when(seconds > 0, (col("loaded") + col("rejected")) / seconds)
    return counts.join(runs, "run_id", "left").select(
        "run_id",
        "status",
        *counts.columns[1:],
        seconds.alias("duration_seconds"),
        throughput.alias("records_per_second"),
    )


def daily_quality(staged: DataFrame) -> DataFrame:
    """Compute volume and reject rate per day and source kind. ``staged`` may be a stream."""
    has_invalid_id = isnull("nct_id")
    daily_counts = (
        conform(staged, [])
        .groupBy(
            utc_date("ingested_at").alias("ingest_day"),
            source_kind().alias("source_kind"),
        )
        .agg(
            count("*").alias("records"),
            count_if(has_invalid_id).alias("bad_id"),
            count_if(col("rejected") & ~has_invalid_id).alias("no_title"),
        )
    )
    return daily_counts.withColumn(
        "reject_rate", (col("bad_id") + col("no_title")) / col("records")
    )


def run_alerts(
    runs: DataFrame,
    lookback_runs: int = 10,
    stuck_after: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return the runs with a ``failed``, ``stuck``, ``empty`` or ``low_volume`` alert.

    Volume is low if it is under half of ``usual_volume``, the mean of the source's previous
    ``lookback_runs`` successful runs. Run age is relative to the latest start time in the ledger.
    """
    latest_start = runs.agg(unix_micros(F.max("started_at"))).scalar()
    is_overdue = latest_start - unix_micros("started_at") > stuck_after // timedelta(
        microseconds=1
    )
    status = col("status")
    loaded = col("records_loaded")
    alert = (
        when(status == "failed", "failed")
        .when((status == "running") & is_overdue, "stuck")
        .when((status == "success") & (loaded == 0), "empty")
        .when((status == "success") & (loaded < col("usual_volume") / 2), "low_volume")
    )
    return (
        _with_baseline_volume(runs, lookback_runs)
        .select("run_id", "source_name", alert.alias("alert"), "usual_volume")
        .filter(isnotnull("alert"))
    )


def _with_baseline_volume(runs: DataFrame, lookback_runs: int) -> DataFrame:
    """Add a moving average as the difference of two running totals, as runs are skewed by source."""
    volume = when(col("status") == "success", col("records_loaded"))
    order_by = ["source_name", "started_at", "run_id"]
    totals = with_preceding_totals(
        runs.select(*order_by, "status", "records_loaded"),
        order_by,
        runs_before=RunningTotal(
            isnotnull(volume).cast("bigint"), per=("source_name",)
        ),
        volume_before=RunningTotal(volume, per=("source_name",)),
    )
    # A counted run becomes the start of the window exactly ``lookback_runs`` counted runs later.
    window_starts = totals.filter(isnotnull(volume)).select(
        "source_name",
        (col("runs_before") + lookback_runs).alias("runs_before"),
        col("volume_before").alias("expired"),
    )
    recent_volume = col("volume_before") - zeroifnull("expired")
    return join_aggregate(
        totals, window_starts, ["source_name", "runs_before"], "left"
    ).withColumn(
        "usual_volume",
        try_divide(recent_volume, least("runs_before", lit(lookback_runs))),
    )


def reconcile_runs(runs: DataFrame, staged: DataFrame) -> DataFrame:
    """Reconcile the run ledger with staging to find missing, partial and unrecorded runs."""
    counts = staged.groupBy("run_id").agg(count("*").alias("staged"))
    joined = runs.join(counts, "run_id", "full").fillna({"staged": 0})
    actual_count = col("staged")
    expected_count = col("records_loaded")
    is_unfinished = col("status") != "success"
    finding = (
        when(isnull("status"), "no_ledger_row")
        .when(is_unfinished & (actual_count > 0), "unfinished_with_rows")
        .when(is_unfinished | (expected_count == actual_count), "ok")
        .when(isnull(expected_count), "count_unknown")
        .when(actual_count == 0, "not_in_staging")
        .otherwise("count_differs")
    )
    return joined.select(
        "run_id", "status", "records_loaded", "staged", finding.alias("finding")
    )


def profile_schema_drift(staged: DataFrame) -> DataFrame:
    """Profile each source's top-level keys and modules: non-null counts and first and last seen.

    A source has few distinct payload shapes, so payloads are grouped by shape before the keys are
    exploded. A duplicate key within a payload counts once, with its last value.
    """

    def describe_keys(json_map: Column, prefix: str) -> Column:
        def describe_entry(entry: Column) -> Column:
            path = concat(lit(prefix), entry["key"])
            return struct(
                path.alias("key_path"), isnotnull(entry["value"]).alias("is_filled")
            )

        return coalesce(transform(map_entries(json_map), describe_entry), array())

    top_level = from_json("payload", "map<string,string>", STRICT_JSON_OPTIONS)
    section = from_json(
        "payload", "protocolSection map<string,string>", STRICT_JSON_OPTIONS
    )
    shape = concat(
        describe_keys(top_level, ""),
        describe_keys(section.protocolSection, "protocolSection."),
    )
    valid_records = staged.filter(is_single_json_object(col("payload")))
    shapes = valid_records.groupBy("source", shape.alias("shape")).agg(
        count("*").alias("records"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    )

    def keep_last_per_key(sorted_keys: Column) -> Column:
        def is_last(key: Column, index: Column) -> Column:
            return ~get(sorted_keys, index + 1)["key_path"].eqNullSafe(key["key_path"])

        return F.filter(sorted_keys, is_last)

    def with_position(key: Column, index: Column) -> Column:
        path, is_filled = (key[name].alias(name) for name in ("key_path", "is_filled"))
        return struct(path, index.alias("place"), is_filled)

    keys = bind_once(sort_array(transform("shape", with_position)), keep_last_per_key)
    return (
        shapes.select("*", inline_outer(keys))
        .filter(isnotnull("key_path"))
        .groupBy("source", "key_path")
        .agg(
            F.sum("records").alias("records"),
            F.sum(col("records") * col("is_filled").cast("int")).alias("filled"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
