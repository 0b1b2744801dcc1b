"""Jobs that train models on the folder's warehouse and score the full dataset.

Each model's test set score is logged and stored in the prediction column's metadata.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from studylake.concurrency import repartition_small_scan
from studylake.models import forecasts, intervention_types, topics
from studylake.models.features import Predictions
from studylake.sources.tables import FolderTables, read_table

_log = logging.getLogger(__name__)


def predict_early_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each study's risk of stopping early, training on studies that have ended."""
    return _with_metric_metadata(
        forecasts.predict_early_stop_risk(FolderTables(spark, folder)), "stop_risk"
    )


def predict_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each study's duration, training on completed studies."""
    return _with_metric_metadata(
        forecasts.predict_study_duration(FolderTables(spark, folder)), "predicted_days"
    )


def infer_intervention_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each intervention's type from its name and description, training on labeled rows."""
    interventions = repartition_small_scan(
        read_table(spark, folder, "interventions"), "intervention_id"
    )
    return _with_metric_metadata(
        intervention_types.predict_intervention_types(interventions), "predicted_type"
    )


def cluster_study_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each study to a topic cluster, with the cluster's size and top terms."""
    return topics.study_topics(FolderTables(spark, folder))


def _with_metric_metadata(predictions: Predictions, column: str) -> DataFrame:
    _log.info(
        "%s: %s on the test rows is %s",
        column,
        predictions.metric,
        predictions.test_score,
    )
    metadata = {"metric": predictions.metric, "test_score": predictions.test_score}
    return predictions.rows.withMetadata(column, metadata)
