"""Edge cases for all text operators: nulls, duplicates, long text, name collisions, empty input."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from studylake.llm import mixing, quality_rules, secret_scan
from studylake.llm.line_dedup import remove_repeated_lines
from studylake.llm.near_duplicates import find_near_duplicate_groups
from studylake.llm.piece_codec import encode_and_decode
from studylake.llm.plans import load_standard_codec
from studylake.llm.quality_classifier import (
    TrainingConfig,
    fit_quality_network,
    score_quality,
)
from studylake.llm.sharding import assign_shards
from studylake.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import make_documents_df, labels, generate_text

EDGE_CASE_ROWS = [
    (0, None, None, None),
    (1, "", "en", "a"),
    (2, " \n\n\n\t", "en", None),
    (3, generate_text(random.Random(1), 150_000), "en", "a"),
    *[(4, "the same\nrow three\ntimes \x00 😀", None, "b")] * 3,
    (4, "the same id", "en", "b"),
    *[(None, "no id", "en", "a")] * 2,
]
# Column names that the operators use internally, plus one that requires quoting.
PASSTHROUGH_COLUMNS = (
    "row key node label rank order row_no computed count draw covered name a.b".split()
)
RESULT_COLUMNS = "score kept shard slot position n_lines n_words secrets ids".split()


def apply_quality_rules(docs_df, known):
    counts_df = quality_rules.with_text_counts(docs_df)
    return quality_rules.apply_cutoffs(
        counts_df, quality_rules.calibrate_cutoffs(counts_df, known)
    )


def scan_secrets(docs_df, _):
    model = secret_scan.fit_randomness_model(secret_scan.build_labelled_tokens(docs_df))
    return secret_scan.find_secrets(docs_df, model)


OPERATORS = {
    "toxicity": lambda docs_df, known: score_toxicity(
        docs_df, fit_toxicity_model(docs_df, known)
    ),
    "line_dedup": lambda docs_df, _: remove_repeated_lines(docs_df),
    "near_duplicates": lambda docs_df, _: find_near_duplicate_groups(docs_df),
    "sharding": lambda docs_df, _: assign_shards(docs_df, [1, 1]),
    "secret_scan": scan_secrets,
    "mixing": lambda docs_df, _: mixing.mix_sources(
        docs_df, mixing.count_rows_by_source(docs_df)
    ),
    "quality_classifier": lambda docs_df, known: score_quality(
        docs_df, fit_quality_network(docs_df, known, TrainingConfig(steps=2))
    ),
    "piece_codec": lambda docs_df, _: encode_and_decode(docs_df, load_standard_codec()),
    "quality_rules": apply_quality_rules,
}


def make_edge_case_documents(spark):
    extra_columns = {
        name: lit("mine") for name in (*PASSTHROUGH_COLUMNS, *RESULT_COLUMNS)
    }
    return make_documents_df(spark, EDGE_CASE_ROWS).withColumns(extra_columns)


def make_edge_case_labels(spark):
    return labels(spark, "quality", [0, None, 1, 1, 0]).withColumn(
        "toxic", col("quality")
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_preserves_passthrough_columns(spark, name):
    docs_df = make_edge_case_documents(spark)
    result_df = OPERATORS[name](docs_df, make_edge_case_labels(spark))
    columns = result_df.toArrow().to_pydict()
    assert len(columns) == len(result_df.columns)
    assert Counter(columns.pop("doc_id")) == Counter(row[0] for row in EDGE_CASE_ROWS)
    if name != "near_duplicates":
        assert {
            value for column in PASSTHROUGH_COLUMNS for value in columns[column]
        } == {"mine"}
    non_null_columns = columns.keys() - {"text", "lang", "source", "component_id"}
    assert not [column for column in non_null_columns if None in columns[column]]

    empty_result_df = OPERATORS[name](
        docs_df.limit(0), make_edge_case_labels(spark).limit(0)
    )
    assert empty_result_df.dtypes == result_df.dtypes and empty_result_df.isEmpty()
