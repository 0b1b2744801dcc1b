"""End-to-end tests for the five-stage corpus pipeline."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from studylake.llm import mixing
from studylake.llm.plans import MIX_BLOCK_ROWS, read_documents, load_standard_codec
from studylake.storage.scratch import materialize
from tests.builders import collect_rows
from tests.llm.corpora import (
    collect_ordered_by_id,
    make_documents_df,
    apply_random_edits,
    labels,
    generate_text,
)
from tests.llm.test_odd_rows import make_edge_case_documents, make_edge_case_labels


def write_input_tables(folder, docs_df, labels_df):
    docs_df.write.parquet(str(folder / "documents.parquet"))
    labels_df.write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def run_pipeline_stages(spark, folder):
    docs_df = read_documents(spark, folder)
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder))
        yield docs_df


def test_each_stage_removes_its_injected_defects(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 90) for _ in range(100)]
    shared_passage = generate_text(rng, 45)
    unique_text = generate_text(rng, 90)
    single_line_text = clean_texts[1].replace("\n", " ")
    clean_texts[0] += "\n" + shared_passage
    duplicate_texts = [
        f"{shared_passage}\n{unique_text}",
        clean_texts[2],
        apply_random_edits(rng, single_line_text, 1),
    ]
    low_quality_texts = [
        generate_text(rng, 40).upper().replace(" ", "!! ") for _ in range(30)
    ]
    texts = clean_texts + duplicate_texts + low_quality_texts
    rows = [
        (n, text, "en", "small" if n < 10 else "large") for n, text in enumerate(texts)
    ]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    folder = write_input_tables(
        tmp_path, docs_df, labels(spark, "quality", [1] * 103 + [0] * 30)
    )

    filtered_df, line_deduped_df, deduped_df, mixed_df, tokens_df = run_pipeline_stages(
        spark, folder
    )
    assert sorted(collect_rows(filtered_df, "doc_id")) == [(n,) for n in range(103)]
    expected = {**dict(enumerate(clean_texts)), 100: unique_text}
    assert dict(collect_rows(line_deduped_df, "doc_id", "text")) == expected | {
        102: duplicate_texts[2]
    }
    assert dict(collect_rows(deduped_df, "doc_id", "text")) == expected
    assert (
        mixed_df.dtypes == docs_df.dtypes
        and mixed_df.filter("n_chars != length(text)").isEmpty()
    )
    source_counts = Counter(source for (source,) in collect_rows(mixed_df, "source"))
    assert source_counts.total() == 101 and source_counts["small"] == pytest.approx(
        25, abs=4
    )
    codec = load_standard_codec()
    decoded = [
        (doc_id, codec.decode(ids))
        for doc_id, ids in collect_rows(tokens_df, "doc_id", "ids")
    ]
    assert sorted(decoded) == sorted(collect_rows(mixed_df, "doc_id", "text"))


@pytest.mark.usefixtures("as_if_large")
def test_tokenization_preserves_mixing_order(spark):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, rng.randrange(200)), "en", rng.choice("aaabc"))
        for n in range(120)
    ]
    docs_df = make_documents_df(spark, rows)
    shares = mixing.compute_temperature_shares(mixing.count_rows_by_source(docs_df))
    schedule_df = mixing.mix_sources(docs_df, shares, len(rows), MIX_BLOCK_ROWS)
    mixed_df = materialize(corpus_pipeline.mix_to_target_weights(spark, docs_df, ""))
    tokens_df = corpus_pipeline.tokenize(spark, mixed_df, "")
    assert len(mixed_df.inputFiles()) > 1
    assert collect_ordered_by_id(
        tokens_df, "doc_id", key="position"
    ) == collect_ordered_by_id(schedule_df, "doc_id", key="position")


def test_stages_preserve_schema_for_edge_case_rows(spark, tmp_path):
    docs_df = make_edge_case_documents(spark)
    folder = write_input_tables(
        tmp_path, docs_df, make_edge_case_labels(spark).limit(0)
    )
    *stage_dfs, tokens_df = run_pipeline_stages(spark, folder)
    assert [df.dtypes for df in stage_dfs] == [docs_df.dtypes] * 4
    assert [df.count() for df in stage_dfs] == [10, 10, 7, 7]
    assert collect_rows(tokens_df, "round_trips") == [(True,)] * 7


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    folder = write_input_tables(
        tmp_path, make_documents_df(spark, []), labels(spark, "quality", [])
    )
    assert corpus_pipeline.run(spark, folder).select("doc_id", "ids").isEmpty()
