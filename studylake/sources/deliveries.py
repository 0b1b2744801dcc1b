"""List and read delivered files into the DataFrame format that ingestion expects."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from studylake.operators.ordering import RunningTotal, with_preceding_totals
from studylake.sources.large_csv import read_in_parts
from studylake.storage.filesystem import FileSystem, list_input_files, uri_to_path
from studylake.storage.scratch import materialize

# CSV files above this size are split into parts instead of being loaded as a single value.
WHOLE_FILE_BYTES = 16 * 1024 * 1024
_COMPRESSED_FILE_PATTERN = r"\.(gz|bz2)$"
_MAX_BROADCAST_FILES = 100_000


def list_files(spark: SparkSession, path: str, source_type: str) -> DataFrame:
    """Recursively list the non-hidden files at ``path``, one row each, numbered in path order.

    File contents are not read. All API pages belong to a single delivery.
    """
    exists = FileSystem(spark, path).exists(path)
    if (
        not exists
        or (uris_df := list_input_files(_scan(spark, path, "binaryFile"))).isEmpty()
    ):
        raise FileNotFoundError(f"no file found at {path}")
    paths_df = uris_df.select(uri_to_path(col("uri")).alias("file_path"))
    file_id = col("files_before") + 1
    listing_df = with_preceding_totals(
        paths_df, ["file_path"], files_before=RunningTotal(lit(1))
    ).select(
        file_id.alias("file_id"),
        (file_id if source_type == "csv" else lit(1).cast("bigint")).alias(
            "delivery_id"
        ),
        "file_path",
        lit(source_type).alias("source_type"),
    )
    return materialize(listing_df)


def read_files(listing_df: DataFrame, path: str, source_type: str) -> DataFrame:
    """Read the files listed by :func:`list_files`, adding ``part_no``, ``text`` and ``body``.

    Large or compressed CSV files are split into parts; any other file is a single part.
    Concatenating the parts' ``text`` reconstructs the file, and each ``body`` parses independently.
    """
    spark = listing_df.sparkSession
    should_split = _may_be_large() & lit(source_type == "csv")
    content = col("content").cast("string")
    parts_df = (
        _scan(spark, path, "binaryFile")
        .filter(~should_split)
        .select(
            uri_to_path(col("_metadata.file_path")).alias("file_path"),
            lit(0).alias("part_no"),
            content.alias("text"),
            content.alias("body"),
        )
    )
    lines_df = _scan(spark, path, "text").filter(should_split)
    if not lines_df.isEmpty():
        parts_df = parts_df.unionByName(read_in_parts(lines_df))
    can_broadcast = listing_df.count() <= _MAX_BROADCAST_FILES
    files_df = parts_df.join(
        broadcast(listing_df) if can_broadcast else listing_df, "file_path"
    )
    # Spark's readers skip empty files. Add them back, since they must still produce a failed run.
    empty_files_df = listing_df.join(
        parts_df.select("file_path").distinct(), "file_path", "left_anti"
    )
    empty_part_columns = {"part_no": lit(0), "text": lit(""), "body": lit("")}
    return files_df.unionByName(empty_files_df.withColumns(empty_part_columns))


def _may_be_large() -> Column:
    is_compressed = col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
    return (col("_metadata.file_size") > WHOLE_FILE_BYTES) | is_compressed


def _scan(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    reader = spark.read.options(recursiveFileLookup=True, lineSep="\n")
    # Escape glob metacharacters, because Spark treats every path as a glob pattern.
    return reader.format(file_format).load(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path))
