"""Remove duplicate multi-line passages from a corpus, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    inline,
    isnull,
    lit,
    octet_length,
    replace,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from studylake.functions.arrays import bind_once
from studylake.llm.frames import document_key, pack_row, unpack_row
from studylake.operators.keys import join_aggregate
from studylake.storage.scratch import materialize, temporary_folder


def remove_repeated_lines(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``n_lines`` and ``n_removed_lines``.

    Texts are compared using a sliding window of ``window_lines`` lines. The first occurrence of a
    window, ordered by ``doc_id`` and then position, is the original. Lines covered by any later
    occurrence are removed, including within the same document. Lines are split on line feeds and
    matched exactly using 128-bit hashes; whitespace-only windows are ignored.

    All input rows are returned. Texts shorter than one window are unchanged, null texts stay null
    with a line count of 0, and texts with all lines removed become empty. Rows with the same id
    and text count as one document and are not deduplicated against each other.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    with temporary_folder(documents.sparkSession) as temp_dir:
        windows = materialize(_build_line_windows(documents, window_lines), temp_dir)
        duplicate_lines = materialize(_find_duplicate_lines(windows, window_lines))

    rows = pack_row(documents, key=document_key()).join(
        duplicate_lines.hint("shuffle_hash"), "key", "left"
    )
    text = col("row.text")
    deduped_text = bind_once(
        split(text, "\n"), lambda lines: _drop_lines(lines, col("covered"))
    )
    n_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    return unpack_row(
        rows,
        {
            "text": when(isnull("covered"), text).otherwise(deduped_text),
            "n_lines": when(text != "", n_newlines + 1).otherwise(0),
            "n_removed_lines": zeroifnull(array_size("covered")),
        },
    )


def _build_line_windows(documents: DataFrame, window_size: int) -> DataFrame:
    def build_windows(lines: Column) -> Column:
        def hash_window(_: Column, start: Column) -> Column:
            window = [get(lines, start + offset) for offset in range(window_size)]
            has_text = array_contains(
                array(*(line.rlike(r"\S") for line in window)), True
            )
            hashes = (
                xxhash64(lit(half), *window).alias(half) for half in ("high", "low")
            )
            return when(has_text, struct(start.alias("start"), *hashes))

        start_lines = F.slice(
            lines, 1, greatest(array_size(lines) - window_size + 1, lit(0))
        )
        return array_compact(transform(start_lines, hash_window))

    keyed_texts = documents.select(document_key().alias("key"), "text")
    return keyed_texts.select(
        "key", inline(bind_once(split("text", "\n"), build_windows))
    )


def _find_duplicate_lines(windows: DataFrame, window_size: int) -> DataFrame:
    """Return, for each document, the indices of the lines covered by a duplicate window."""
    location = struct("key", "start")
    repeated_hashes = (
        windows.groupBy("high", "low")
        .agg(F.min(location).alias("first"), count("*").alias("times"))
        .filter("times > 1")
    )
    duplicates = join_aggregate(windows, repeated_hashes, ["high", "low"]).filter(
        location != col("first")
    )
    line_index = explode(sequence("start", col("start") + window_size - 1)).alias(
        "line"
    )
    return (
        duplicates.select("key", line_index)
        .groupBy("key")
        .agg(collect_set("line").alias("covered"))
    )


def _drop_lines(lines: Column, drop_indices: Column) -> Column:
    keep_indices = array_except(sequence(lit(0), array_size(lines) - 1), drop_indices)
    return array_join(transform(keep_indices, lambda index: get(lines, index)), "\n")
