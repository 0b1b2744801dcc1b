"""Tests for the predefined corpus jobs, run against the sample tables."""

import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from studylake.llm import plans
from tests.builders import collect_rows
from tests.llm import plain
from tests.llm.corpora import collect_ordered_by_id
from tests.llm.test_line_dedup import dedup_lines_sequentially


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    table = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    assert table["doc_id"].to_pylist() == list(range(len(table)))
    return table["text"].to_pylist()


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def assert_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def collect_held_out_rows(spark, data_dir, job):
    large_sample_dir = str(data_dir / "sf0.1")
    rows = (
        job(spark, large_sample_dir)
        .join(plans.read_labels(spark, large_sample_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    return [row for row in rows if row.held_out]


def test_quality_scores(spark, data_dir):
    rows = collect_held_out_rows(spark, data_dir, plans.compute_quality_scores)
    confusion_matrix = Counter((row.quality, row.predicted) for row in rows)
    assert (
        confusion_matrix[0, 1] + confusion_matrix[1, 0] < 0.05 * confusion_matrix[0, 0]
    )


def test_toxicity_scores(spark, data_dir):
    rows = collect_held_out_rows(spark, data_dir, plans.compute_toxicity_scores)
    # Low-quality documents inherit the toxic label of their source text, even if no insult remains.
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.quality or not row.toxic
    )
    assert (
        confusion_matrix[0, 1] + confusion_matrix[1, 0] < 0.05 * confusion_matrix[1, 1]
    )


def test_deduplicated_lines(spark, folder, texts):
    result_df = plans.deduplicate_lines(spark, folder)
    assert collect_ordered_by_id(result_df, "text", "n_removed_lines") == list(
        dedup_lines_sequentially(texts, 3)
    )
    assert_no_python_udfs(result_df)


def test_near_duplicate_documents(spark, folder, texts):
    result_df = plans.find_near_duplicate_documents(spark, folder)
    assert collect_ordered_by_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == plain.brute_force_text_dedup(texts)


def test_shard_manifest(spark, folder, texts):
    result_df = plans.build_shard_manifest(spark, folder)
    rows = collect_ordered_by_id(
        result_df, "size", "text_crc32", "shard", "slot", "grown_shard"
    )
    encoded_texts = [text.encode() for text in texts]
    assert [row[:2] for row in rows] == [
        (len(raw) + 8, zlib.crc32(raw)) for raw in encoded_texts
    ]
    shard_sizes = Counter(row[2] for row in rows)
    assert sorted(row[2:4] for row in rows) == [
        (s, n) for s in range(24) for n in range(shard_sizes[s])
    ]
    assert {row[4] for row in rows if row[4] != row[2]} == {24}
    assert_no_python_udfs(result_df)


def test_secret_spans(spark, folder, texts):
    result_df = plans.find_secret_spans(spark, folder)
    rows = collect_ordered_by_id(
        result_df, "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    )
    for text, (*counts, base_digest, all_spans) in zip(texts, rows, strict=True):
        spans = plain.pattern_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [
            [s[0] for s in spans].count(kind) for kind in ("assign", "access", "hex")
        ]
        assert base_digest == sha256_hex(",".join(serialized_spans)) and {
            *serialized_spans
        } <= {*all_spans.split(",")}
        assert bool(all_spans) == bool(spans)
    assert_no_python_udfs(result_df)


def test_near_duplicate_embeddings(spark, folder):
    table = pq.read_table(f"{folder}/embeddings.parquet").sort_by("vec_id")
    expected = plain.brute_force_embedding_dedup(
        np.array(table["embedding"].to_pylist())
    )
    result_df = plans.find_near_duplicate_embeddings(spark, folder)
    assert (
        collect_ordered_by_id(
            result_df, "n_links", "component_id", "kept", key="vec_id"
        )
        == expected
    )


def test_mixing_schedule(spark, folder, texts):
    rows = collect_ordered_by_id(
        plans.build_mixing_schedule(spark, folder), "position", "doc_id", key="position"
    )
    assert [position for position, _ in rows] == list(range(len(rows)))
    assert {doc_id for _, doc_id in rows} == set(range(len(texts)))


def test_token_digests(spark, folder, texts):
    reference_tokenizer = SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{plans.TOKENIZER_FILE}"
    )
    result_df = plans.compute_token_digests(spark, folder)
    assert collect_ordered_by_id(
        result_df, "n_tokens", "ids_sha256", "decoded_sha256"
    ) == [
        (
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(reference_tokenizer.decode(ids)),
        )
        for ids in reference_tokenizer.encode(texts)
    ]


def test_quality_rule_results(spark, folder, texts):
    result_df = plans.evaluate_quality_rules(spark, folder)
    assert collect_ordered_by_id(result_df, *result_df.columns[1:6]) == [
        *map(plain.compute_quality_counts, texts)
    ]
    labelled_df = result_df.where("NOT base_failed").join(
        plans.read_labels(spark, folder), "doc_id"
    )
    confusion_matrix = Counter(collect_rows(labelled_df, "quality", "kept"))
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > 10
    )
