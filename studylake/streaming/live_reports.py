"""Streaming reports that are refreshed after each micro-batch of staged records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from studylake.operators.conform import get_accepted_records, get_latest_records
from studylake.operators.merge import filter_newer_than_stored
from studylake.quality.monitoring import daily_quality
from studylake.storage.scratch import materialize, temporary_folder
from studylake.storage.store import TableStore
from studylake.streaming.runner import (
    Schedule,
    start_batch_commit_query,
    temporary_query_conf,
)

# Each state partition writes a checkpoint file per batch, and daily counts need only a few.
_DAILY_STATE_PARTITIONS = "4"
_HISTOGRAM_KEYS = ["overall_status", "enrollment"]


class LiveReports(TableStore):
    """Output store for a single streaming job. Readers always see the latest complete report."""

    schemas = {
        "daily_quality": {
            "ingest_day": "date",
            "source_kind": "string",
            "records": "bigint",
            "bad_id": "bigint",
            "no_title": "bigint",
            "reject_rate": "double",
        },
        "enrollment": {
            "overall_status": "string",
            "trials": "bigint",
            "total_participants": "bigint",
            "largest_trial": "int",
        },
        "enrollment_histogram": {
            "overall_status": "string",
            "enrollment": "int",
            "trials": "bigint",
        },
        "study_versions": {
            "nct_id": "string",
            "id": "bigint",
            "overall_status": "string",
            "enrollment": "int",
        },
    }
    log_tables = frozenset({"study_versions"})


def track_daily_quality(
    staged: DataFrame, reports: LiveReports, schedule: Schedule
) -> StreamingQuery:
    """Publish ``daily_quality``: record count and reject rate per day and source kind.

    State holds one row per day and source kind, so late records always count toward the right day.
    """

    def publish_batch(counts_df: DataFrame, _: int) -> None:
        with reports.commit() as commit:
            commit.write("daily_quality", counts_df)

    writer = daily_quality(staged).writeStream.outputMode("complete")
    with temporary_query_conf(
        reports.spark, "spark.sql.shuffle.partitions", _DAILY_STATE_PARTITIONS
    ):
        return schedule.start(writer.foreachBatch(publish_batch))


def track_enrollment(
    staged: DataFrame, reports: LiveReports, schedule: Schedule
) -> StreamingQuery:
    """Publish ``enrollment``: studies and participants per status, from each study's latest record.

    Each batch appends only changed studies. A max aggregate cannot be retracted, so the report is
    derived from an enrollment histogram, where a changed study moves from its old bin to a new one.
    """

    def publish_batch(batch_df: DataFrame, tag: str) -> None:
        with temporary_folder(reports.spark) as scratch_dir, reports.commit(
            tag
        ) as commit:
            incoming_df = materialize(
                get_latest_records(get_accepted_records(batch_df, _HISTOGRAM_KEYS)),
                scratch_dir,
            )
            existing_df = commit.before["study_versions"].join(
                incoming_df, "nct_id", "left_semi"
            )
            existing_df = materialize(get_latest_records(existing_df), scratch_dir)
            newer_df = filter_newer_than_stored(
                incoming_df, existing_df.withColumnRenamed("id", "staged_id")
            )
            commit.append("study_versions", newer_df)

            changed_df = commit.read("study_versions")
            counts_with_deltas_df = (
                commit.before["enrollment_histogram"]
                .union(changed_df.select(*_HISTOGRAM_KEYS, lit(1)))
                .union(
                    existing_df.join(changed_df, "nct_id", "left_semi").select(
                        *_HISTOGRAM_KEYS, lit(-1)
                    )
                )
            )
            histogram_df = counts_with_deltas_df.groupBy(_HISTOGRAM_KEYS).agg(
                F.sum("trials").alias("trials")
            )
            commit.write("enrollment_histogram", histogram_df.filter("trials > 0"))
            commit.write(
                "enrollment", _aggregate_by_status(commit.read("enrollment_histogram"))
            )

    return start_batch_commit_query(staged, reports, schedule, publish_batch)


def _aggregate_by_status(histogram_df: DataFrame) -> DataFrame:
    return histogram_df.groupBy("overall_status").agg(
        F.sum("trials").alias("trials"),
        F.sum(col("enrollment") * col("trials")).alias("total_participants"),
        F.max("enrollment").alias("largest_trial"),
    )
