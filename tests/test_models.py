"""Tests for model quality on held-out data and for handling of insufficient training data."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from studylake.models import forecasts, intervention_types, topics
from studylake.plans import models
from studylake.sources.tables import FolderTables
from studylake.storage.warehouse import CHILD_TABLES, NAME_TABLES
from tests.builders import (
    collect_rows,
    collect_sorted_rows,
    make_study_id,
    make_warehouse_tables,
)


def make_studies_only_tables(spark, studies):
    return make_warehouse_tables(
        spark, studies=studies, **dict.fromkeys(NAME_TABLES + CHILD_TABLES, [])
    )


def test_early_stop_model_meets_auc_threshold(spark, data_dir):
    scored_df = models.predict_early_stop(spark, str(data_dir / "sf0.1"))
    test_rows = collect_sorted_rows(
        scored_df.filter("subset = 'test'"), "stop_risk", "label"
    )
    positive_ranks = [rank for rank, (_, label) in enumerate(test_rows) if label]
    num_positives = len(positive_ranks)
    num_negatives = len(test_rows) - len(positive_ranks)
    auc = (sum(positive_ranks) - num_positives * (num_positives - 1) / 2) / (
        num_positives * num_negatives
    )

    assert auc >= 0.66
    assert scored_df.schema["stop_risk"].metadata["test_score"] == pytest.approx(
        auc, abs=0.01
    )
    assert scored_df.filter(
        "stop_risk IS NULL OR stop_risk NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_duration_model_outperforms_median_baseline(spark, data_dir):
    scored_df = models.predict_duration(spark, str(data_dir / "sf0.1"))
    median = (
        scored_df.filter("subset = 'train'").agg(F.median("actual_days")).first()[0]
    )
    mae_exprs = (
        avg(F.abs(scored_df.actual_days - prediction))
        for prediction in (scored_df.predicted_days, median)
    )
    model_mae, baseline_mae = (
        scored_df.filter("subset = 'test'").agg(*mae_exprs).first()
    )

    assert model_mae <= 0.9 * baseline_mae
    assert scored_df.schema["predicted_days"].metadata["test_score"] == pytest.approx(
        model_mae
    )


def test_intervention_type_model_meets_accuracy_threshold(spark, data_dir):
    scored_df = models.infer_intervention_type(spark, str(data_dir / "sf0.1"))
    test_rows = collect_rows(
        scored_df.filter("subset = 'test'"), "intervention_type", "predicted_type"
    )
    assert sum(actual == predicted for actual, predicted in test_rows) >= 0.85 * len(
        test_rows
    )
    assert scored_df.filter("predicted_type IS NULL").isEmpty()


def test_stop_risk_has_no_leakage_from_post_cutoff_outcomes_or_enrollment(
    spark, data_dir
):
    tables = dict(FolderTables(spark, str(data_dir / "sf0.01")))
    is_before_cutoff = col("start_date") < lit(forecasts.DEFAULT_CUTOFF)
    modified_df = tables["studies"].withColumns(
        {
            "overall_status": when(is_before_cutoff, col("overall_status")).otherwise(
                "TERMINATED"
            ),
            "enrollment": lit(1),
        }
    )
    before, after = (
        dict(
            collect_rows(
                forecasts.predict_early_stop_risk(input_tables).rows,
                "nct_id",
                "stop_risk",
            )
        )
        for input_tables in (tables, tables | {"studies": modified_df})
    )
    assert after == pytest.approx(before)


@pytest.mark.parametrize(
    ("start", "risk", "days"), [(None, 0.5, 0), (date(2001, 1, 1), 0, 30)]
)
def test_forecasts_handle_zero_or_one_training_row(spark, start, risk, days):
    completed_study = {
        "overall_status": "COMPLETED",
        "start_date": start,
        "duration_days": 30,
    }
    tables = make_studies_only_tables(
        spark, [{"nct_id": "a", **completed_study}, {"nct_id": "b", "enrollment": -5}]
    )
    assert (
        collect_rows(forecasts.predict_early_stop_risk(tables).rows, "stop_risk")
        == [(risk,)] * 2
    )
    durations_df = forecasts.predict_study_duration(tables).rows
    assert collect_rows(durations_df, "predicted_days") == [pytest.approx((days,))] * 2


@pytest.mark.parametrize("known_type", [None, "DRUG"])
def test_intervention_type_model_handles_zero_or_one_class(spark, known_type):
    rows = [
        (1, make_study_id(2), known_type, "Tea", None),
        (2, make_study_id(3), None, "?", None),
    ]
    interventions_df = make_warehouse_tables(spark, interventions=rows)["interventions"]
    predictions = intervention_types.predict_intervention_types(interventions_df)
    assert collect_rows(predictions.rows, "predicted_type") == [(known_type,)] * 2
    assert predictions.test_score is None


def test_rare_types_are_excluded_from_training_but_still_scored(spark):
    rare_examples = [(f"ODD{n}", "Stent") for n in range(50)]
    examples = [("DRUG", "Tablet"), ("DEVICE", "Stent")] * 3 + rare_examples
    rows = [(n, make_study_id(2), *example, None) for n, example in enumerate(examples)]
    interventions_df = make_warehouse_tables(spark, interventions=rows)["interventions"]
    scored_df = intervention_types.predict_intervention_types(
        interventions_df, max_types=2
    ).rows
    assert (
        collect_sorted_rows(scored_df, "predicted_type")
        == [("DEVICE",)] * 53 + [("DRUG",)] * 3
    )


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(7)
    topic_terms = [
        ["insomnia", "melatonin", "sleep", "apnea"],
        ["glucose", "insulin", "diabetes", "pancreas"],
        ["knee", "cartilage", "arthritis", "joint"],
    ]
    titles = [
        f"Safety of {' '.join(rng.sample(topic_terms[n % 3], 3))} in Adults"
        for n in range(300)
    ]
    studies = [
        {"nct_id": make_study_id(n), "brief_title": t}
        for n, t in enumerate([*titles, "2 + 2"])
    ]
    result_df = topics.study_topics(
        make_studies_only_tables(spark, studies), topics=3, terms=4
    )

    *clustered_rows, row_without_tokens = collect_sorted_rows(result_df)
    assert row_without_tokens == (make_study_id(300), None, None, None)
    for index, (_, _, size, terms) in enumerate(clustered_rows):
        assert (size, set(terms)) == (100, set(topic_terms[index % 3]))


@pytest.mark.parametrize("titles", [[], ["Insomnia"], ["Insomnia"] * 3])
def test_topic_model_handles_too_few_distinct_studies(spark, titles):
    studies = [
        {"nct_id": make_study_id(n), "brief_title": title}
        for n, title in enumerate(titles)
    ]
    result_df = topics.study_topics(make_studies_only_tables(spark, studies))
    assert collect_rows(result_df, "topic_terms") == [(["insomnia"],)] * len(titles)
