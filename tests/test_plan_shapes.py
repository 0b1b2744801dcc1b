"""Tests for query plan properties that matter at scale but do not affect results on small data."""

import re

import pytest

from studylake.jobs.load import get_latest_accepted_records
from studylake.operators.conform import get_accepted_records, conform, unnest
from studylake.sources.tables import read_table
from studylake.storage.staging import Staging
from tests.comparison import find_job


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.debug.maxToStringFields": "1000"})

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_cleaning_uses_single_scan_without_shuffle_or_python_udfs(
    spark, folder, plan_of
):
    plan = plan_of(get_accepted_records(read_table(spark, folder, "raw_studies")))
    assert plan.count("ReadSchema") == 1
    assert not re.search("Exchange|Python", plan)


def test_filters_do_not_reparse_json_and_unused_modules_are_pruned(
    spark, folder, plan_of
):
    records_df = get_accepted_records(
        read_table(spark, folder, "raw_studies"), ["sponsors"]
    )
    plan = plan_of(
        unnest(records_df.filter("layout = 'api' AND nct_id > 'NCT1'"), "sponsors")
    )
    # One for the fast-path parse, and one for the JSON validity check that guards the fallback parse.
    assert plan.count("columnNameOfCorruptRecord") == 2
    assert "outcomesModule" not in plan


def test_per_record_checks_avoid_interpreted_higher_order_functions(
    spark, folder, plan_of
):
    plan = plan_of(conform(read_table(spark, folder, "raw_studies"), ["issues"]))
    assert "exists(" not in plan and "filter(array(" not in plan


def test_layout_detection_is_evaluated_once(spark, folder, plan_of):
    assert plan_of(find_job("conform_flat")(spark, folder)).count("jsonObjectKeys") == 1


def test_key_audit_uses_one_scan_per_table_and_single_shuffle(spark, folder, plan_of):
    plan = plan_of(find_job("audit_keys")(spark, folder))
    assert (plan.count("ReadSchema"), plan.count("hashpartitioning")) == (8, 1)


@pytest.mark.usefixtures("as_if_large")
def test_latest_records_are_partially_aggregated_before_single_shuffle(
    spark, folder, plan_of
):
    plan = plan_of(
        get_latest_accepted_records(read_table(spark, folder, "raw_studies"))
    )
    assert plan.count("hashpartitioning") == 1 and "partial_max_by" in plan
    assert not re.search("Broadcast|Join ", plan)


def test_run_id_filter_is_pushed_down(spark, folder, tmp_path, plan_of):
    seed_tables = {"raw_studies": read_table(spark, folder, "raw_studies")}
    assert "EqualTo(run_id,7)" in plan_of(
        Staging(spark, str(tmp_path), seed_tables).records(7)
    )


@pytest.mark.parametrize("name", ["reconcile_runs", "approx_distinct_studies"])
def test_monitoring_jobs_prune_unused_payload_column(spark, folder, plan_of, name):
    assert "payload" not in plan_of(find_job(name)(spark, folder))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "audit_keys",
        "competing_studies",
        "eligibility_age_coverage",
        "enrollment_outliers",
        "load_change_feed",
        "match_unknown_countries",
        "report_all",
        "sponsor_portfolio",
        "stale_recruiting_studies",
        "status_at_month_end",
        "top_conditions_by_country",
    ],
)
def test_no_cross_join_and_no_forced_broadcast(spark, folder, plan_of, name):
    assert not re.search("Cartesian|Broadcast", plan_of(find_job(name)(spark, folder)))
