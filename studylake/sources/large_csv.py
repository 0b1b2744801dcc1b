"""Split large CSV files at record boundaries so that one file can be parsed in parallel.

Quoted cells may contain line breaks, so Spark's CSV reader assigns such a file to a single task.
This module instead reads the file in chunks of lines and computes each chunk's ending quote state
for both possible starting states: inside or outside a quoted cell. A prefix scan over those flags
resolves the actual states, and lines that complete an earlier chunk's record move to that chunk.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    inline,
    is_valid_utf8,
    lag,
    last,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullifzero,
    regexp_extract,
    row_number,
    sort_array,
    struct,
    substr,
    when,
    zeroifnull,
)

from studylake.functions.text import WHITESPACE_PATTERN
from studylake.operators.ordering import PRECEDING_ROWS
from studylake.sources.csv_exports import (
    BOM_PATTERN,
    RECORD_PATTERN,
    QUOTED_RECORD_TAIL_PATTERN,
)
from studylake.storage.filesystem import uri_to_path
from studylake.storage.scratch import materialize

LINES_PER_CHUNK = 4096


def read_in_parts(
    scan_df: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Split an LF-delimited text scan into parts that contain only complete records.

    Returns ``file_path``, ``part_no``, the part's ``text``, and ``body`` (the text with the header
    prepended). Concatenating ``text`` reconstructs the file, with a trailing LF and no BOM.
    A file with an unclosed quote is split regardless of record boundaries, because its last record
    could be as large as the file. Each of its bodies is a stub that triggers the same parse error.
    """
    chunks_df = materialize(
        _with_quote_end_states(_group_lines_into_chunks(scan_df, lines_per_chunk))
    )
    resolved_df = chunks_df.select("file_path", "place", "text").join(
        _resolve_quoting(chunks_df), ["file_path", "place"]
    )
    parts_df = _merge_chunks_into_parts(resolved_df.filter(~col("is_unclosed")))
    stub_body = when(is_valid_utf8("text"), '"').otherwise(col("text"))
    unclosed_df = resolved_df.filter("is_unclosed").select(
        "file_path", col("chunk_no").alias("part_no"), "text", stub_body.alias("body")
    )
    return _with_headers(materialize(parts_df)).unionByName(unclosed_df)


def _group_lines_into_chunks(scan_df: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Concatenate consecutive lines into ``text`` chunks, with ``place`` as the per-file sort key."""
    lines_df = scan_df.select(
        uri_to_path(col("_metadata.file_path")).alias("file_path"),
        col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("line_no"),
        concat("value", lit("\n")).alias("text"),
    )
    chunk_key = struct("offset", expr(f"line_no DIV {lines_per_chunk}").alias("step"))
    return lines_df.groupBy("file_path", chunk_key.alias("place")).agg(
        _concat_in_order("line_no").alias("text")
    )


def _with_quote_end_states(chunks_df: DataFrame) -> DataFrame:
    """Flag whether each chunk ends inside a quoted cell, for both possible starting states."""
    text = col("text")
    return chunks_df.withColumns(
        {
            "open_from_outside": ~text.rlike(rf"^(?:{RECORD_PATTERN})*+\z"),
            "open_from_inside": ~text.rlike(
                rf"^{QUOTED_RECORD_TAIL_PATTERN}(?:{RECORD_PATTERN})*+\z"
            ),
            "lead_length": length(
                regexp_extract(text, f"^{QUOTED_RECORD_TAIL_PATTERN}", 0)
            ),
        }
    )


def _resolve_quoting(chunks_df: DataFrame) -> DataFrame:
    """Determine how much of each chunk's text belongs to an earlier part, and to which one.

    A chunk toggles the quote state, preserves it, or resets it to a fixed value. The state after
    a chunk is therefore the last reset value, inverted once for each toggling chunk since then.
    """
    chunk_window = Window.partitionBy("file_path").orderBy("place")
    open_from_outside = col("open_from_outside")
    open_from_inside = col("open_from_inside")
    toggle_count = count_if(open_from_outside & ~open_from_inside).over(chunk_window)
    reset_offset = when(
        open_from_outside == open_from_inside,
        open_from_outside.cast("int") + col("flips"),
    )
    last_reset_offset = zeroifnull(
        last(reset_offset, ignorenulls=True).over(chunk_window)
    )
    starts_in_quote = lag("ends_open", default=False).over(chunk_window)
    file_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    starts_part = ~col("begins_open") | (col("lead_length") > 0)
    previous_part_no = F.max(when(starts_part, col("chunk_no")))
    return (
        chunks_df.drop("text")
        .withColumns(
            {"chunk_no": row_number().over(chunk_window) - 1, "flips": toggle_count}
        )
        .withColumn("ends_open", (last_reset_offset + col("flips")) % 2 == 1)
        .withColumn("begins_open", starts_in_quote)
        .select(
            "file_path",
            "place",
            "chunk_no",
            last("ends_open").over(file_window).alias("is_unclosed"),
            previous_part_no.over(chunk_window.rowsBetween(*PRECEDING_ROWS)).alias(
                "earlier_part"
            ),
            when(col("begins_open"), nullifzero("lead_length"))
            .otherwise(0)
            .alias("handed"),
        )
    )


def _merge_chunks_into_parts(resolved_df: DataFrame) -> DataFrame:
    """Move the first ``handed`` characters of each chunk (all if null) to the previous part."""
    carryover_length = coalesce("handed", length("text"))
    segments = array(
        struct(
            col("earlier_part").alias("part_no"),
            left("text", carryover_length).alias("text"),
        ),
        struct(
            col("chunk_no").alias("part_no"),
            substr("text", carryover_length + 1).alias("text"),
        ),
    )
    return (
        resolved_df.select("file_path", "chunk_no", inline(segments))
        .filter(col("text") != "")
        .groupBy("file_path", "part_no")
        .agg(_concat_in_order("chunk_no").alias("text"))
    )


def _with_headers(parts_df: DataFrame) -> DataFrame:
    """Add ``body``, prepending the file's header (first non-blank record) to parts that lack it."""
    blank_lines_pattern = rf"(?:[{WHITESPACE_PATTERN}&&[^\n]]*+\n)*+"
    first_record = regexp_extract(
        "text", f"{BOM_PATTERN}?+{blank_lines_pattern}({RECORD_PATTERN})", 1
    )
    headers_df = (
        parts_df.select("file_path", "part_no", first_record.alias("header"))
        .filter(col("header") != "")
        .groupBy("file_path")
        .agg(
            min_by("header", "part_no").alias("header"),
            F.min("part_no").alias("header_part"),
        )
    )
    prefix = when(col("part_no") != col("header_part"), col("header")).otherwise("")
    prefixes_df = (
        parts_df.drop("text")
        .join(headers_df, "file_path", "left")
        .select("file_path", "part_no", prefix.alias("prefix"))
    )
    # Include part_no in the join key: file_path alone would shuffle an entire file to one task.
    return parts_df.join(materialize(prefixes_df), ["file_path", "part_no"]).select(
        "file_path", "part_no", "text", concat("prefix", "text").alias("body")
    )


def _concat_in_order(order_by: str) -> Column:
    return array_join(sort_array(collect_list(struct(order_by, "text")))["text"], "")
