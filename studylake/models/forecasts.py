"""Predict early stop risk and study duration with models trained on finished studies.

The train/test split is temporal, as in production: models train on studies that started before a
cutoff and are tested on later ones. To avoid target leakage, features exclude anything that is only
known after a study ends.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    when,
)

from studylake.functions.codes import is_completed, is_stopped_early
from studylake.models import features
from studylake.models.features import Predictions, feature_token
from studylake.storage.scratch import checkpoint
from studylake.storage.store import Tables

DEFAULT_CUTOFF = date(2018, 1, 1)

_ITERATIONS = 25
# L2 penalty in units of rows: a token seen this many times has its effect shrunk by about half.
_PRIOR_WEIGHT = 8
# The largest possible difference between two dates, in days.
_MAX_DURATION_DAYS = (date.max - date.min).days


def predict_early_stop_risk(
    tables: Tables, cutoff: date = DEFAULT_CUTOFF
) -> Predictions:
    """Predict each study's probability of stopping early using logistic regression.

    Enrollment is excluded because it leaks the label: stopped studies report their low final count.
    """
    label = when(is_stopped_early(), 1).when(is_completed(), 0)
    studies = features.with_study_features(
        tables["studies"].withColumn("label", label),
        [feature_token("type", "study_type"), feature_token("phase", "phase")],
        features.eligibility_tokens(tables),
        features.sponsor_tokens(tables),
        features.intervention_tokens(tables),
        features.site_tokens(tables),
    )
    examples = checkpoint(
        studies.select("nct_id", _assign_split("label", cutoff), "label", "features")
    )
    train_label = _value_in_split("train", "label")
    test_label = _value_in_split("test", "label")
    train_count, train_stop_rate, test_stop_rate = examples.agg(
        count(train_label), avg(train_label), avg(test_label)
    ).first()

    if _has_both_labels(train_stop_rate):
        model = LogisticRegression(
            maxIter=_ITERATIONS,
            regParam=_PRIOR_WEIGHT / train_count,
            standardization=False,
        ).fit(examples.filter("subset = 'train'"))
        risk = vector_to_array(col("probability"))[1]
        scored = model.transform(examples).withColumn("stop_risk", risk)
    else:
        scored = examples.withColumn(
            "stop_risk", lit(0.5 if train_stop_rate is None else train_stop_rate)
        )
    predictions = scored.select("nct_id", "subset", "label", "stop_risk")

    auc = None
    if _has_both_labels(test_stop_rate):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="stop_risk")
        auc = evaluator.evaluate(predictions.filter("subset = 'test'"))
    return Predictions(predictions, "area under the ROC curve", auc)


def predict_study_duration(
    tables: Tables, cutoff: date = DEFAULT_CUTOFF
) -> Predictions:
    """Predict each study's duration in days using ridge regression on log durations.

    On the log scale, effects are multiplicative and the prediction estimates the median, which is
    robust to a few very long studies.
    """
    actual_days = when(
        is_completed() & (col("duration_days") >= 0), col("duration_days")
    )
    enrollment_token = feature_token(
        "enrollment", features.log2_bucket(col("enrollment"))
    )
    studies = features.with_study_features(
        tables["studies"].withColumn("actual_days", actual_days),
        [
            feature_token("type", "study_type"),
            feature_token("phase", "phase"),
            enrollment_token,
        ],
        features.eligibility_tokens(tables),
        features.sponsor_tokens(tables),
        features.condition_tokens(tables),
        features.site_tokens(tables),
    )
    split = _assign_split("actual_days", cutoff)
    label = log1p("actual_days").alias("label")
    examples = checkpoint(
        studies.select("nct_id", split, "actual_days", label, "features")
    )
    train_df = examples.filter("subset = 'train'")
    train_count = train_df.count()

    if train_count:
        model = LinearRegression(
            maxIter=_ITERATIONS,
            regParam=_PRIOR_WEIGHT / train_count,
            standardization=False,
        ).fit(train_df)
        scored = model.transform(examples)
    else:
        scored = examples.withColumn("prediction", lit(0.0))
    predicted_days = least(
        greatest(expm1("prediction"), lit(0.0)), lit(_MAX_DURATION_DAYS)
    )
    predictions = scored.select(
        "nct_id", "subset", "actual_days", predicted_days.alias("predicted_days")
    )

    mae = avg(F.abs(col("predicted_days") - _value_in_split("test", "actual_days")))
    return Predictions(
        predictions, "mean absolute error in days", predictions.agg(mae).first()[0]
    )


def _assign_split(target_col: str, cutoff: date) -> Column:
    is_before_cutoff = col("start_date") < lit(cutoff)
    split = (
        when(isnull(target_col), "score")
        .when(is_before_cutoff, "train")
        .otherwise("test")
    )
    return split.alias("subset")


def _value_in_split(split: str, column: str) -> Column:
    return when(col("subset") == split, col(column))


def _has_both_labels(positive_rate: float | None) -> bool:
    return positive_rate is not None and 0 < positive_rate < 1
