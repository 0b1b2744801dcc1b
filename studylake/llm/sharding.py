"""Weighted rendezvous hashing using only built-in Spark functions.

Each key is assigned to the shard with the highest score. A score depends only on the key and that
shard's index and weight, so adding, removing or reweighting a shard moves records only into or
out of that shard (Schindelhauer and Schomaker, "Weighted distributed hash tables").
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    floor,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from studylake.llm.frames import pack_row, unpack_row, with_ranks

_HASH_BITS = 52


def shard_for_key(key: Column | str, weights: Sequence[float]) -> Column:
    """Return the shard index for a key. Keys are distributed in proportion to ``weights``.

    A weight of 0 disables a shard without renumbering the others. Keys are hashed as strings, so
    integer width does not affect the result. Null is treated as a regular key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "shard weights must be finite and not negative, and one must be positive"
        )
    key_text = (col(key) if isinstance(key, str) else key).cast("string")

    def score_shard(weight: Column, shard: Column) -> Column:
        bits = shiftrightunsigned(xxhash64(key_text, shard), 64 - _HASH_BITS)
        uniform = (bits + 0.5) / 2.0**_HASH_BITS
        return struct((weight / -ln(uniform)).alias("bid"), shard.alias("shard"))

    return array_max(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous zero-based position within its shard.

    Rows in a shard are ordered by key hash, so two keys that still share a shard after resharding
    keep their relative order. Rows with equal keys, including nulls, get adjacent slots.
    """
    sort_key = xxhash64(col(key).cast("string"))
    ranked_df = with_ranks(
        pack_row(df, shard=shard_for_key(key, weights), order=sort_key),
        "shard",
        "order",
    )
    return unpack_row(ranked_df, {"shard": col("shard"), "slot": col("rank")})


def find_reassigned_rows(
    sharded_df: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Return the rows whose ``shard`` changes under the new weights, with their ``new_shard``."""
    return sharded_df.withColumn("new_shard", shard_for_key(key, weights)).filter(
        "new_shard != shard"
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet files partitioned by ``shard``, each sorted by ``slot``.

    Large shards are split across multiple tasks. Fails if the path already exists.
    """
    partitioned_df = sharded_df.repartition("shard", floor(col("slot") / rows_per_file))
    writer = partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    )
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path)
