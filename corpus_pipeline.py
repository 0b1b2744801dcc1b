"""Five-stage pipeline that turns raw documents into token IDs for training.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. Null text is treated as an empty string,
and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from studylake.llm import mixing, plans
from studylake.llm.frames import pack_row, unpack_row
from studylake.llm.line_dedup import remove_repeated_lines
from studylake.llm.near_duplicates import drop_near_duplicates
from studylake.llm.piece_codec import encode_and_decode
from studylake.llm.quality_classifier import fit_quality_network, score_quality
from studylake.llm.stored_order import with_stored_position
from studylake.storage.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``.

    If the labels contain only one class, all documents are kept.
    """
    model = fit_quality_network(docs, plans.read_training_labels(spark, sf_dir))
    scored_df = score_quality(_select_inputs_with_row(docs, "text"), model)
    return scored_df.filter(col("score") >= plans.MIN_QUALITY_SCORE).select("row.*")


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate three-line passages and drop documents that become blank as a result.

    ``n_chars`` is recomputed for documents whose text changed.
    """
    deduped_df = remove_repeated_lines(_select_inputs_with_row(docs, "doc_id", "text"))
    is_changed = col("n_removed_lines") > 0
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_changed, length("text")).otherwise(
            col("row.n_chars")
        )
    return unpack_row(
        deduped_df.filter(~is_changed | col("text").rlike(r"\S")), updates
    )


def deduplicate_similar_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, choosing the smallest ID."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents in training order, weighting each source by the square root of its size.

    The total row count is preserved. Sources above their target share are downsampled, and
    sources below it are upsampled by repeating documents.
    """
    source_counts = mixing.count_rows_by_source(docs)
    mixed_df = mixing.mix_sources(
        _select_inputs_with_row(docs, "doc_id", "source"),
        mixing.compute_temperature_shares(source_counts),
        length=sum(source_counts.values()),
        block_rows=plans.MIX_BLOCK_ROWS,
    )
    return mixed_df.orderBy("position").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, token count, and whether decoding reproduces the text.

    ``position`` is the row's position in the mixing stage's output, i.e. the training order.
    """
    ordered_df = with_stored_position(docs.select("doc_id", "source", "text"))
    return encode_and_decode(ordered_df, plans.load_standard_codec()).select(
        "doc_id",
        "source",
        "position",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_passages),
    ("minhash_near_dedup", deduplicate_similar_documents),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = plans.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _select_inputs_with_row(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select the input columns plus a ``row`` struct holding all original columns.

    The struct prevents an operator's output from overwriting the original columns.
    """
    return pack_row(docs, **{name: col(name) for name in input_cols})
