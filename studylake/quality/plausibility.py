"""Plausibility checks for stored studies that pass field-level validation but are likely wrong."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from studylake.functions.codes import is_completed
from studylake.functions.dates import utc_date
from studylake.functions.text import has_text
from studylake.operators.keys import join_aggregate
from studylake.operators.ordering import value_at, with_cumulative_counts


def find_contradictions(studies: DataFrame) -> DataFrame:
    """Return one row per study and violated cross-field rule.

    ``studies`` must include the eligibility columns, null for studies with no eligibility row.
    """
    is_terminated = col("overall_status") == "TERMINATED"
    rules = {
        "completed_without_date": is_completed() & isnull("completion_date"),
        "terminated_without_reason": is_terminated & ~has_text(col("why_stopped")),
        "primary_after_completion": col("primary_completion_date")
        > col("completion_date"),
        "min_age_above_max": col("min_age_years") > col("max_age_years"),
    }
    violations = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return studies.select("nct_id", explode(violations).alias("rule_name")).dropna()


def enrollment_outliers(
    studies: DataFrame, iqr_multiplier: int = 10, min_peers: int = 5
) -> DataFrame:
    """Return studies whose enrollment exceeds Q3 + ``iqr_multiplier`` * IQR of their peer group.

    Peers have the same type and phase, and a positive enrollment. The quartiles ``q1`` and ``q3``
    are exact and computed from a histogram, which avoids sorting every row of a large group.
    """
    with_peer_key = studies.filter("enrollment > 0").withColumn(
        "peers", struct("study_type", "phase")
    )
    histogram = with_peer_key.groupBy("peers", "enrollment").count()
    quartiles = (
        with_cumulative_counts(histogram, ["peers"], "enrollment", "count")
        .filter(col("size") >= min_peers)
        .groupBy("peers")
        .agg(
            value_at("enrollment", col("size") / 4).alias("q1"),
            value_at("enrollment", 3 * col("size") / 4).alias("q3"),
        )
    )
    upper_fence = col("q3") + iqr_multiplier * (col("q3") - col("q1")).cast("bigint")
    return (
        join_aggregate(with_peer_key, quartiles, "peers")
        .filter(col("enrollment") > upper_fence)
        .select("nct_id", "study_type", "phase", "enrollment", "q1", "q3")
    )


def find_stale_recruiting_studies(studies: DataFrame, max_days: int = 730) -> DataFrame:
    """Return recruiting or not-yet-recruiting studies with no update for over ``max_days``.

    Age is relative to the warehouse's latest update, so the result does not depend on the clock.
    """
    as_of_date = studies.agg(utc_date(F.max("last_updated_at"))).scalar()
    recruiting = studies.filter(
        col("overall_status").isin("RECRUITING", "NOT_YET_RECRUITING")
    )
    is_past_completion = coalesce(col("completion_date") < col("today"), lit(False))
    return (
        recruiting.withColumn("today", as_of_date)
        .select(
            "nct_id",
            "overall_status",
            datediff("today", utc_date("last_updated_at")).alias("days_stale"),
            is_past_completion.alias("past_completion"),
        )
        .filter(col("days_stale") > max_days)
    )
