"""Compaction of the staging table, which otherwise grows with every duplicate delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, max_by, struct, xxhash64

from studylake.storage.staging import Staging


def compact(staging: Staging, target: Staging) -> None:
    """Copy the run ledger, file logs and deduplicated payloads to a new staging area.

    The latest copy of each payload is kept, so the version selected for each study is unaffected.
    The source staging area is not modified.
    """
    if not target.is_new():
        raise ValueError(f"{target.root} is already in use")
    tables = dict(staging.snapshot())
    tables["raw_studies"] = _deduplicate_staged_records(tables["raw_studies"])
    tables["ingestion_runs"] = staging.runs().drop("revision", "staged_in")
    target.create(tables)


def _deduplicate_staged_records(staged: DataFrame) -> DataFrame:
    metadata = struct(*staged.drop("payload", "first_id", "copies").columns)
    # Payloads share long prefixes, so a leading hash key makes them much cheaper to sort.
    deduplicated = staged.groupBy(xxhash64("payload"), "payload").agg(
        max_by(metadata, "id").alias("kept"),
        F.min(coalesce("first_id", "id")).alias("first_id"),
        F.sum(coalesce("copies", lit(1))).alias("copies"),
    )
    # Sort by id so that later reads of a single run can skip most row groups.
    return deduplicated.select(
        "kept.*", "payload", "first_id", "copies"
    ).sortWithinPartitions("id")
