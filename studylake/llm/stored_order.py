"""Recover the order in which a table's rows were written.

A sorted write produces files whose names follow the sort order. A scan, however, assigns files to
tasks by size, so reading the table and writing it again loses that order.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from studylake.llm.frames import with_join_hint, pack_row, unpack_row
from studylake.operators.ordering import RunningTotal, with_preceding_totals
from studylake.storage.scratch import materialize


def with_stored_position(df: DataFrame) -> DataFrame:
    """Add a contiguous zero-based ``position``, ordered by file path and row index within the file.

    ``df`` should be a direct read of a Parquet table; input that is not file-backed is first
    materialized in its current order. Only the per-file row counts are sorted. Positions are
    independent of input splits, which change when the cluster gains or loses executors.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        df = materialize(df)
        metadata = df.metadataColumn("_metadata")
    packed_df = pack_row(df, file=metadata["file_path"], row_no=metadata["row_index"])
    files_df = packed_df.groupBy("file").agg((F.max("row_no") + 1).alias("size"))
    files_df = with_preceding_totals(
        files_df, ["file"], before=RunningTotal(col("size"))
    )
    file_hash = xxhash64("file").alias("file_hash")
    offsets_df = materialize(files_df.select(file_hash, "before"))
    joined_df = packed_df.select("row", "row_no", file_hash).join(
        with_join_hint(offsets_df), "file_hash"
    )
    return unpack_row(joined_df, {"position": col("before") + col("row_no")})
