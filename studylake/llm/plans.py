"""Ready-to-run corpus jobs over a folder with ``documents``, ``labels`` and ``embeddings`` tables.

Each job applies one operator to a full table with production parameters and returns results for
every row. One third of the ids is held out from classifier training for measuring accuracy.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from studylake.concurrency import repartition_small_scan
from studylake.llm import mixing, quality_rules, secret_scan, sharding
from studylake.llm.embedding_dedup import find_near_duplicate_vectors
from studylake.llm.line_dedup import remove_repeated_lines
from studylake.llm.near_duplicates import find_near_duplicate_groups
from studylake.llm.piece_codec import PieceCodec, encode_and_decode, load_codec
from studylake.llm.quality_classifier import fit_quality_network, score_quality
from studylake.llm.toxicity import fit_toxicity_model, score_toxicity
from studylake.llm.training import is_held_out
from studylake.storage.scratch import materialize

MIN_TOXIC_SCORE = 0.7
MIN_QUALITY_SCORE = 0.5
NUM_SHARDS = 24
# Size of a record in a shard, excluding its text.
RECORD_OVERHEAD_BYTES = 8
MIX_BLOCK_ROWS = 4
TOKENIZER_FILE = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table from ``folder``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full labels table from ``folder``."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the held-out split."""
    return read_labels(spark, folder).filter(~is_held_out())


def load_standard_codec(tokenizer_dir: str | None = None) -> PieceCodec:
    """Load the standard tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return load_codec(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def compute_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, abusive clause count and worst passage weight."""
    documents = _read_repartitioned_texts(spark, folder)
    model = fit_toxicity_model(documents, read_training_labels(spark, folder))
    scored = score_toxicity(documents, model)
    return scored.select(
        *_prediction_columns(MIN_TOXIC_SCORE), "n_clauses", "passage_weight"
    )


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with previously seen three-line passages removed."""
    return remove_repeated_lines(read_documents(spark, folder).select("doc_id", "text"))


def find_near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return find_near_duplicate_groups(_read_repartitioned_texts(spark, folder))


def build_shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, and its shard after adding one more.

    The ``law`` column is always ``key``, meaning the assignment depends only on the id and the
    shard count. Null text is treated as empty, so its checksum is 0.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = read_documents(spark, folder).select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(records, [1] * NUM_SHARDS)
    return sharded.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", [1] * (NUM_SHARDS + 1))
    )


def find_secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, plus pattern match counts and digest."""
    documents = read_documents(spark, folder)
    model = secret_scan.fit_randomness_model(
        secret_scan.build_labelled_tokens(documents)
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    pattern_kinds = secret_scan.PATTERN_KINDS
    return secret_scan.find_secrets(documents, model).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def find_near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group and whether the vector is kept."""
    groups = find_near_duplicate_vectors(
        spark.read.parquet(f"{folder}/embeddings.parquet")
    )
    return groups.select("vec_id", "n_links", "component_id", "kept")


def build_mixing_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Build a training order over all documents, weighting sources by the square root of size."""
    documents = read_documents(spark, folder).select("doc_id", "source")
    shares = mixing.compute_temperature_shares(mixing.count_rows_by_source(documents))
    return mixing.mix_sources(documents, shares, block_rows=MIX_BLOCK_ROWS)


def compute_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted probability of being high quality."""
    documents = _read_repartitioned_texts(spark, folder)
    network = fit_quality_network(documents, read_training_labels(spark, folder))
    return score_quality(documents, network).select(
        *_prediction_columns(MIN_QUALITY_SCORE)
    )


def compute_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return encode_and_decode(
        _read_repartitioned_texts(spark, folder), load_standard_codec()
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def evaluate_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text counts and filter result, with cutoffs calibrated by language."""
    documents = _read_repartitioned_texts(spark, folder, "lang")
    text_counts = materialize(quality_rules.with_text_counts(documents).drop("text"))
    cutoffs = quality_rules.calibrate_cutoffs(text_counts, read_labels(spark, folder))
    return quality_rules.apply_cutoffs(text_counts, cutoffs).drop(
        "lang", "n_lines", "n_capitals"
    )


def _read_repartitioned_texts(
    spark: SparkSession, folder: str, *extra_columns: str
) -> DataFrame:
    """Read ids and texts, repartitioning if the table has too few splits to use all cores."""
    return repartition_small_scan(
        read_documents(spark, folder).select("doc_id", "text", *extra_columns), "doc_id"
    )


def _prediction_columns(min_score: float) -> list[Column | str]:
    predicted = (col("score") >= min_score).cast("int").alias("predicted")
    return ["doc_id", is_held_out().alias("held_out"), "score", predicted]
