"""Tests for deduplication of repeated three-line windows."""

import random

import pytest

from studylake.llm.line_dedup import remove_repeated_lines
from tests.builders import collect_sorted_rows
from tests.llm.corpora import collect_ordered_by_id, make_documents_df


def dedup_lines_sequentially(texts, width):
    seen = set()
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines) - width + 1):
            window = tuple(lines[start : start + width])
            if window in seen and "".join(window).strip():
                removed_indices.update(range(start, start + width))
            seen.add(window)
        yield "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        ), len(removed_indices)


def test_keeps_first_occurrence_and_merges_overlapping_duplicate_windows(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\nb\nc\nd\ny",
        "a\nb\nz\nc\nd",
        "b\nc\nd",
        "ab\n\nc",
        "a\nb",
    ]
    assert collect_ordered_by_id(
        remove_repeated_lines(make_documents_df(spark, texts)),
        "text",
        "n_removed_lines",
    ) == [
        ("a\nb\nc\nd", 0),
        ("x\ny", 4),
        ("a\nb\nz\nc\nd", 0),
        ("", 3),
        ("ab\n\nc", 0),
        ("a\nb", 0),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("width", [1, 3])
def test_matches_sequential_reference_on_skewed_data(spark, width):
    rng = random.Random(width)
    lines = ["", " ", "é", "a\r", "hot\nhot\nhot", *map(str, range(12))]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(600)]
    result_df = remove_repeated_lines(make_documents_df(spark, texts), width)
    assert collect_ordered_by_id(result_df, "text", "n_removed_lines") == list(
        dedup_lines_sequentially(texts, width)
    )


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    rows = [(None, "a\nb\nc"), (7, "a\nb\nc"), (7, "a\nb\nc"), (8, None), (9, "")]
    result_df = remove_repeated_lines(make_documents_df(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_lines") == [
        (None, "", 3),
        (7, "a\nb\nc", 3),
        (7, "a\nb\nc", 3),
        (8, None, 0),
        (9, "", 0),
    ]
