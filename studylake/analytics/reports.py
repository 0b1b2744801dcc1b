"""The six standard reports. Each takes the warehouse tables and returns a sorted DataFrame.

Ratios are rounded in integer arithmetic, so they never depend on floating point or partitioning.
Null keys are labelled ``UNKNOWN`` after grouping, so they are not merged with literal ``UNKNOWN``.
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    lit,
    rint,
)

from studylake.functions.codes import is_completed, is_stopped_early
from studylake.functions.quantities import (
    percentage,
    rounded_ratio_one_decimal,
    rounded_ratio,
)
from studylake.operators.ordering import value_at, with_cumulative_counts
from studylake.storage.store import Tables

DEFAULT_TOP_N = 10
# Minimum sample size for a completion rate to be meaningful enough to report.
MIN_STUDIES_FOR_RATE = 5


def build_type_phase_report(tables: Tables) -> DataFrame:
    """Count studies by type and phase, with each group's percentage of all studies."""
    counts_df = (
        tables["studies"].groupBy("study_type", "phase").agg(count("*").alias("trials"))
    )
    pct = percentage(col("trials"), _study_count(tables)).alias("pct")
    return counts_df.select(
        _fill_unknown("study_type"), _fill_unknown("phase"), "trials", pct
    ).orderBy(desc("trials"), "study_type", "phase")


def conditions(tables: Tables, top: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the most studied conditions, with their percentage of all studies."""
    counts_df = tables["study_conditions"].groupBy("condition_id").count()
    return (
        counts_df.join(tables["conditions"], "condition_id")
        .groupBy(col("name").alias("condition"))
        .agg(F.sum("count").alias("studies"))
        .orderBy(desc("studies"), "condition")
        .limit(top)
        .withColumn("pct_of_studies", percentage(col("studies"), _study_count(tables)))
    )


def build_completion_report(tables: Tables) -> DataFrame:
    """Count the studies that completed or stopped early for each intervention type."""
    interventions_df = (
        tables["interventions"].select("nct_id", "intervention_type").distinct()
    )
    counts_df = (
        interventions_df.join(tables["studies"], "nct_id")
        .groupBy("intervention_type")
        .agg(
            count("*").alias("studies"),
            count_if(is_completed()).alias("completed"),
            count_if(is_stopped_early()).alias("stopped_early"),
        )
    )
    rate = percentage(col("completed"), col("studies")).alias("completion_rate_pct")
    return (
        counts_df.filter(col("studies") >= MIN_STUDIES_FOR_RATE)
        .select(
            _fill_unknown("intervention_type"),
            "studies",
            "completed",
            "stopped_early",
            rate,
        )
        .orderBy(desc("completion_rate_pct"), "intervention_type")
    )


def build_geography_report(tables: Tables, top: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the countries with the most studies, with their site counts."""
    sites_df = tables["study_locations"].join(tables["countries"], "country_id")
    return (
        sites_df.groupBy(col("name").alias("country"))
        .agg(count_distinct("nct_id").alias("studies"), count("*").alias("sites"))
        .orderBy(desc("studies"), "country")
        .limit(top)
        .withColumn(
            "sites_per_study", rounded_ratio_one_decimal(col("sites"), col("studies"))
        )
    )


def build_timeline_report(tables: Tables) -> DataFrame:
    """Summarize durations and start dates by phase, using a histogram for the exact median."""
    histogram_df = (
        tables["studies"]
        .groupBy("phase", "duration_days")
        .agg(
            count("*").alias("trials"),
            count("duration_days").alias("known"),
            F.min("start_date").alias("earliest_start"),
            F.max("start_date").alias("latest_start"),
        )
    )
    midpoint = col("size") / 2
    middle_sum = value_at("duration_days", midpoint) + value_at(
        "duration_days", floor(midpoint) + 1
    )
    total_days = F.sum(col("duration_days") * col("known"))
    return (
        with_cumulative_counts(histogram_df, ["phase"], "duration_days", "known")
        .groupBy("phase")
        .agg(
            F.sum("trials").alias("trials"),
            F.sum("known").alias("with_known_duration"),
            rounded_ratio(total_days, F.sum("known")).alias("avg_days"),
            rint(middle_sum / 2).cast("bigint").alias("median_days"),
            F.min("earliest_start").alias("earliest_start"),
            F.max("latest_start").alias("latest_start"),
        )
        .withColumn("phase", _fill_unknown("phase"))
        .orderBy(desc("trials"), "phase")
    )


def build_enrollment_report(tables: Tables) -> DataFrame:
    """Summarize enrollment by study status."""
    return (
        tables["studies"]
        .groupBy(col("overall_status").alias("status"))
        .agg(
            count("*").alias("trials"),
            F.sum("enrollment").alias("total_participants"),
            rounded_ratio(F.sum("enrollment"), count("enrollment")).alias(
                "avg_per_trial"
            ),
            F.max("enrollment").alias("largest_trial"),
        )
        .withColumn("status", _fill_unknown("status"))
        .orderBy(desc("trials"), "status")
    )


class Report(NamedTuple):
    """A report's title, its builder function, and whether the builder accepts a ``top`` limit."""

    title: str
    build: Callable[..., DataFrame]
    has_limit: bool = False


REPORTS = {
    "type_phase": Report("Studies per type and phase", build_type_phase_report),
    "conditions": Report("Most studied conditions", conditions, has_limit=True),
    "completion": Report(
        "How studies ended, per intervention type", build_completion_report
    ),
    "geography": Report(
        "Countries with the most studies", build_geography_report, has_limit=True
    ),
    "timeline": Report("Durations and start dates per phase", build_timeline_report),
    "enrollment": Report("Participants per status", build_enrollment_report),
}


def run_reports(
    tables: Tables, name: str | None = None, top: int = DEFAULT_TOP_N
) -> dict[str, DataFrame]:
    """Build the named report, or all six by default, as sorted DataFrames keyed by name."""
    if name is not None and name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; choose from {', '.join(REPORTS)}")
    return {
        key: report.build(tables, top) if report.has_limit else report.build(tables)
        for key, report in REPORTS.items()
        if name in (None, key)
    }


def summarize_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Return one row per report with its row count and the sum and maximum of its study counts."""

    def summarize(name: str, report_df: DataFrame) -> DataFrame:
        count_col = "trials" if "trials" in report_df.columns else "studies"
        return report_df.agg(
            lit(name).alias("report"),
            lit(list(REPORTS).index(name) + 1).alias("report_no"),
            count("*").alias("n_rows"),
            F.sum(count_col).alias("total"),
            F.max(count_col).alias("largest"),
        )

    return reduce(
        DataFrame.union, (summarize(name, df) for name, df in reports.items())
    )


def _fill_unknown(column: str) -> Column:
    return coalesce(column, lit("UNKNOWN")).alias(column)


def _study_count(tables: Tables) -> Column:
    return tables["studies"].agg(count("*")).scalar()
