"""Tests that approximate aggregations stay within their error bounds."""

import random
from bisect import bisect_left, bisect_right

import pytest

from studylake.analytics import estimates
from tests.builders import collect_rows, collect_sorted_rows, make_warehouse_tables


def make_monthly_deliveries(spark, num_copies):
    """Build three months of 100,000 studies each, with 50% overlap between consecutive months."""
    return spark.range(300_000 * num_copies, numPartitions=3 + num_copies).selectExpr(
        "'api:a:b' AS source",
        "timestamp_seconds(id DIV 100000 % 3 * 31 * 86400) AS ingested_at",
        "concat(if(id < 300000, 'NCT', ' nct'), id % 100000 + id DIV 100000 % 3 * 50000) AS nct_id",
    )


def test_approx_distinct_studies_are_within_tolerance_and_ignore_duplicates(spark):
    def collect_estimates(num_copies):
        monthly_df = estimates.estimate_distinct_studies_by_month(
            make_monthly_deliveries(spark, num_copies)
        )
        return collect_rows(
            monthly_df.orderBy("month_start"), "approx_studies", "approx_studies_so_far"
        )

    baseline = collect_estimates(1)
    assert baseline == [
        pytest.approx((100_000, n), rel=0.05) for n in (100_000, 150_000, 200_000)
    ]
    assert collect_estimates(2) == baseline


def test_month_with_only_blank_ids_has_zero_studies(spark):
    blank_id_df = spark.sql(
        "SELECT 'sql' source, timestamp_seconds(0) ingested_at, ' ' nct_id"
    )
    monthly_df = estimates.estimate_distinct_studies_by_month(blank_id_df)
    assert collect_rows(monthly_df.drop("month_start")) == [("sql", 1, 0, 0)]


def test_quantile_rank_error_is_within_one_percent(spark):
    rng = random.Random(6)
    durations = {
        None: [int(rng.lognormvariate(6, 1)) for _ in range(30_000)],
        "PHASE1": [5],
    }
    studies = [
        {"phase": p, "duration_days": d} for p, days in durations.items() for d in days
    ]
    studies += [{"phase": "PHASE2", "duration_days": days} for days in (None, -1)]
    quantiles_df = estimates.estimate_duration_quantiles(
        make_warehouse_tables(spark, studies=studies)["studies"]
    )

    assert collect_sorted_rows(quantiles_df, "phase", "n") == [
        (None, 30_000),
        ("PHASE1", 1),
    ]
    for _, phase, n, *values in collect_rows(quantiles_df):
        sorted_durations = sorted(durations[phase])
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), values, strict=True):
            ranks = range(
                bisect_left(sorted_durations, value) + 1,
                bisect_right(sorted_durations, value) + 1,
            )
            assert min(abs(rank - probability * n) for rank in ranks) <= 0.01 * n + 1
