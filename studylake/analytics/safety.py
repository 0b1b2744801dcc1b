"""Adverse event rates by intervention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from studylake.operators.keys import join_aggregate
from studylake.storage.store import Tables

_EVENT_KEY_COLUMNS = ["event_term", "is_serious"]


def adverse_event_rates(tables: Tables) -> DataFrame:
    """Compare each event's ``rate`` per intervention with all other studies that report it.

    Study arms are not distinguished: a study's full counts are attributed once to each of its
    interventions. Counts for the other studies are derived by subtracting from the event totals,
    which avoids a self-join.
    """
    events_df = tables["adverse_events"].dropna(subset="subjects_affected")
    events_df = events_df.filter("subjects_at_risk > 0")
    interventions_df = (
        tables["interventions"]
        .select("nct_id", col("name").alias("intervention"))
        .distinct()
    )
    affected = F.sum("subjects_affected")
    at_risk = F.sum("subjects_at_risk")
    per_intervention_df = (
        join_aggregate(events_df, interventions_df, "nct_id")
        .groupBy("intervention", *_EVENT_KEY_COLUMNS)
        .agg(
            count("*").alias("studies"),
            affected.alias("affected"),
            at_risk.alias("at_risk"),
        )
    )
    total_aggs = affected.alias("all_affected"), at_risk.alias("all_at_risk")
    totals_df = events_df.groupBy(_EVENT_KEY_COLUMNS).agg(*total_aggs)
    rate = col("affected") / col("at_risk")
    other_rate = expr("try_divide(all_affected - affected, all_at_risk - at_risk)")
    return join_aggregate(per_intervention_df, totals_df, _EVENT_KEY_COLUMNS).select(
        *per_intervention_df.columns,
        rate.alias("rate"),
        other_rate.alias("other_rate"),
        try_divide(rate, other_rate).alias("rate_ratio"),
    )
