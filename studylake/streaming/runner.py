"""Helpers for starting streaming queries and committing their micro-batches exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from studylake.schemas import EXCHANGE_TABLES, to_ddl
from studylake.storage.store import TableStore


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings for a streaming job.

    Attributes:
        checkpoint: Checkpoint directory on shared storage. Must be unique to this job.
        interval: Trigger interval, such as ``"5 minutes"``. If omitted, the job processes all
            available data and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start or resume a query on this schedule."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


@contextmanager
def temporary_query_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config. A query started in the ``with`` block keeps its own copy."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the given exchange table's schema."""
    reader = spark.readStream.schema(to_ddl(EXCHANGE_TABLES[table]))
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


def start_batch_commit_query(
    stream_df: DataFrame,
    store: TableStore,
    schedule: Schedule,
    process_batch: Callable[[DataFrame, str], object],
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and an idempotency tag.

    ``process_batch`` must commit to ``store`` under that tag. If a job stops between its commit and
    its checkpoint, Spark replays the last batch, which is skipped because its tag is already stored.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        tag = f"{query_id}-{batch_id}"
        if not store.has_commit(tag):
            process_batch(batch_df, tag)

    return schedule.start(stream_df.writeStream.foreachBatch(process_batch_once))
