"""Streaming versions of the ingest and load jobs, which run the batch logic on each micro-batch."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, sha2
from pyspark.sql.streaming import StreamingQuery

from studylake.jobs.ingest import ingest_files
from studylake.jobs.load import ALL_TABLES, load_records
from studylake.storage.staging import Staging
from studylake.storage.warehouse import Warehouse
from studylake.streaming.runner import (
    Schedule,
    start_batch_commit_query,
    temporary_query_conf,
)

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def stage_arriving_files(
    files_df: DataFrame, staging: Staging, schedule: Schedule
) -> StreamingQuery:
    """Stage CSV files and API pages as they arrive, and quarantine malformed ones.

    A stream cannot tell when a paginated API pull is complete, so each page is a separate run.
    """

    def stage_batch(batch_df: DataFrame, tag: str) -> None:
        ingest_files(staging, batch_df, pages_stand_alone=True, tag=tag)

    return start_batch_commit_query(files_df, staging, schedule, stage_batch)


def load_arriving_records(
    staged: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule,
    tables: Collection[str] = ALL_TABLES,
) -> StreamingQuery:
    """Incrementally upsert staged records into the warehouse without reprocessing staging.

    Batches may arrive out of order: a record never overwrites one with a higher id.
    """

    def load_batch(batch_df: DataFrame, tag: str) -> None:
        load_records(batch_df, warehouse, tables, only_newer=True, tag=tag)

    return start_batch_commit_query(staged, warehouse, schedule, load_batch)


def drop_redeliveries(
    staged: DataFrame, output: str, schedule: Schedule
) -> StreamingQuery:
    """Deduplicate payloads per source and append them to the Parquet table ``output``.

    Adds ``payload_hash`` (SHA-256) and ``payload_bytes``. State holds only the source and hash but
    never expires, so it is stored in RocksDB rather than on the heap.
    """
    hashed_df = staged.withColumns(
        {"payload_hash": sha2("payload", 256), "payload_bytes": octet_length("payload")}
    )
    deduplicated_df = hashed_df.dropDuplicates(["source", "payload_hash"])
    with temporary_query_conf(
        staged.sparkSession, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
    ):
        return schedule.start(
            deduplicated_df.writeStream.format("parquet").option("path", output)
        )
