"""Summary statistics that use mergeable sketches and partial aggregation to minimize shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    isnotnull,
    lower,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    upper,
)

from studylake.functions.codes import source_kind
from studylake.functions.dates import utc_month
from studylake.functions.text import clean_text

# 2**14 hashes per sketch: exact up to that many studies, with a standard error of 0.8% beyond.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_studies_by_month(staging_df: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct study counts for each source kind.

    A theta sketch retains the smallest hashes, so estimates depend only on the set of studies,
    not on duplicates or row order. Payloads are not read.
    """
    study_id = upper(clean_text(col("nct_id")))
    monthly_df = staging_df.groupBy(
        source_kind().alias("source_kind"),
        utc_month("ingested_at").alias("month_start"),
    ).agg(
        count("*").alias("records"),
        theta_sketch_agg(study_id, _SKETCH_BITS).alias("sketch"),
    )
    cumulative_window = Window.partitionBy("source_kind").orderBy("month_start")
    cumulative_sketch = theta_union_agg("sketch", _SKETCH_BITS).over(cumulative_window)
    return monthly_df.select(
        "source_kind",
        "month_start",
        "records",
        theta_sketch_estimate("sketch").alias("approx_studies"),
        theta_sketch_estimate(cumulative_sketch).alias("approx_studies_so_far"),
    )


def estimate_duration_quantiles(studies_df: DataFrame) -> DataFrame:
    """Estimate quantiles of non-null, non-negative durations by study type and phase."""
    quantiles = percentile_approx(
        "duration_days", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles_df = (
        studies_df.filter("duration_days >= 0")
        .groupBy("study_type", "phase")
        .agg(count("*").alias("n"), quantiles.alias("quantiles"))
    )
    quantile_cols = (
        get("quantiles", index).alias(name) for index, name in enumerate(_QUANTILES)
    )
    return quantiles_df.select("study_type", "phase", "n", *quantile_cols)


def frequent_facilities(sites_df: DataFrame, one_in: int = 500) -> DataFrame:
    """Return case-insensitive facility names used by at least ``1 / one_in`` of named sites.

    Partial aggregation reduces a frequent name to one row per task, so exact counts are cheap.
    """
    counts_df = (
        sites_df.groupBy(lower(clean_text(col("facility"))).alias("facility"))
        .agg(count("*").alias("approx_sites"))
        .filter(isnotnull("facility"))
    )
    return counts_df.withColumn(
        "total_sites", counts_df.agg(F.sum("approx_sites")).scalar()
    ).filter(col("approx_sites") * one_in >= col("total_sites"))
