"""Exact similarity joins, implemented as equi-joins on blocking keys that miss no matches."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    array_union,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from studylake.operators.keys import join_aggregate
from studylake.operators.pairs import tiled_join
from studylake.storage.scratch import checkpoint

ONE_EDIT_KEY_COLUMNS = ("key_low", "key_high")
# Sets in this size range use word triples as signatures. Smaller sets contain no triple and larger
# ones would generate too many, so both use single-word signatures.
_TRIPLE_SIGNATURE_SIZES = range(3, 41)


def with_one_edit_keys(df: DataFrame, text_column: str) -> DataFrame:
    """Explode each row into join keys that two texts share only if at most one edit apart.

    Each key represents the text with a wildcard substituted or inserted at one position. It is
    stored in ``ONE_EDIT_KEY_COLUMNS`` as two independent hashes, 128 bits for any text length.

    Spark estimates the exploded output to be no larger than ``df``, so a sort-merge join hint
    prevents it from being broadcast.
    """
    slots = df.withColumn("slot", explode(sequence(lit(0), 2 * length(text_column))))
    prefix = expr(f"left({text_column}, slot DIV 2)")
    suffix = expr(f"substr({text_column}, (slot + 3) DIV 2)")
    hashes = xxhash64(length(prefix), prefix, suffix), xxhash64(
        suffix, length(suffix), prefix
    )
    keyed = slots.withColumns(dict(zip(ONE_EDIT_KEY_COLUMNS, hashes, strict=True)))
    return keyed.drop("slot").hint("merge")


def build_one_edit_edges(texts: DataFrame) -> DataFrame:
    """Build ID edges whose connected components are the texts linked by chains of single edits.

    ``texts`` has ``id`` and distinct ``text``. All texts with the same key match each other, so
    each is linked only to the key's minimum ID and no pairwise comparison is needed.
    """
    keyed = with_one_edit_keys(texts, "text")
    shared_keys = (
        keyed.groupBy(*ONE_EDIT_KEY_COLUMNS)
        .agg(F.min("id").alias("anchor"), F.max("id").alias("last"))
        .filter("anchor < last")
    )
    return join_aggregate(keyed, shared_keys, list(ONE_EDIT_KEY_COLUMNS)).select(
        "id", "anchor"
    )


def join_by_edit_distance(
    queries: DataFrame, entries: DataFrame, max_edits: int
) -> DataFrame:
    """Return all ``query`` and ``entry`` pairs within ``max_edits``, with their ``distance``.

    Each entry is split into ``max_edits + 1`` segments, so at least one appears unchanged in a
    matching query at nearly the same offset (Li et al., "Pass-Join", VLDB 2011).
    """
    num_segments = max_edits + 1
    segment_no = explode(sequence(lit(0), lit(max_edits)))
    segment_start = expr(f"int(segment_no * entry_length DIV {num_segments})")
    segment_length = (
        expr(f"int((segment_no + 1) * entry_length DIV {num_segments})") - segment_start
    )
    indexed = (
        entries.select("entry", length("entry").alias("entry_length"))
        .withColumn("segment_no", segment_no)
        .withColumn("segment", substr("entry", segment_start + 1, segment_length))
    )
    query_length = length("query")
    candidate_lengths = sequence(
        greatest(query_length - max_edits, lit(0)), query_length + max_edits
    )
    # Prune shifts: at least one unchanged segment has no more edits than segments on each side.
    min_suffix_edits = F.abs(query_length - col("entry_length") - col("shift"))
    probes = (
        queries.select("query", explode(candidate_lengths).alias("entry_length"))
        .withColumn("segment_no", segment_no)
        .withColumn("shift", explode(sequence(-col("segment_no"), col("segment_no"))))
        .filter(
            (min_suffix_edits <= max_edits - col("segment_no"))
            & (segment_start + col("shift") >= 0)
        )
        .withColumn(
            "segment", substr("query", segment_start + col("shift") + 1, segment_length)
        )
    )
    join_key = xxhash64("entry_length", "segment_no", "segment").alias("key")
    probes, indexed = probes.select("query", join_key), indexed.select(
        "entry", join_key
    )
    # Tiling handles keys that are skewed on both sides; adaptive execution handles one-sided skew.
    key_counts = (
        probes.groupBy("key")
        .agg(count("*").alias("n_probes"))
        .join(indexed.groupBy("key").agg(count("*").alias("n_entries")), "key")
        .select("key", least("n_probes", "n_entries").alias("size"))
    )
    join_inputs = (join_aggregate(df, key_counts, "key") for df in (probes, indexed))
    candidates = tiled_join(*join_inputs, "key", "query", "entry")
    return (
        candidates.select(
            "query", "entry", levenshtein("query", "entry").alias("distance")
        )
        .filter(col("distance") <= max_edits)
        .distinct()
    )


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs ``set_a`` < ``set_b`` with Jaccard ``similarity`` of at least ``threshold``.

    ``sets`` has ``set_id`` and ``words``, a non-empty array without duplicates. Uses prefix
    filtering: with words sorted by ascending frequency, the first common words of two similar sets
    fall within a short prefix. Joining on word triples from that prefix yields few false-positive
    candidates (Wang, Li and Feng, "Can we beat the prefix filtering?", SIGMOD 2012).
    """
    min_similarity = Fraction(str(threshold))
    if not 0 < min_similarity <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    tokens = sets.select("set_id", explode("words").alias("word"))
    words_by_frequency = sort_array(collect_list(struct("count", "word")))["word"]
    tokens_with_counts = join_aggregate(tokens, tokens.groupBy("word").count(), "word")
    sorted_sets = checkpoint(
        tokens_with_counts.groupBy("set_id").agg(words_by_frequency.alias("words"))
    )

    keyed = sorted_sets.select(
        "set_id", explode(_signatures(min_similarity)).alias("signature")
    )
    signature_counts = (
        keyed.groupBy("signature").agg(count("*").alias("size")).filter("size > 1")
    )
    # Most signatures occur in only one set, so drop those before joining the word arrays back.
    keyed = join_aggregate(keyed, signature_counts, "signature").join(
        sorted_sets, "set_id"
    )
    left = keyed.withColumnsRenamed({"set_id": "set_a", "words": "words_a"})
    right = keyed.withColumnsRenamed({"set_id": "set_b", "words": "words_b"})
    intersection_size = array_size(array_intersect("words_a", "words_b")).cast("bigint")
    union_size = array_size("words_a") + array_size("words_b") - intersection_size
    return (
        tiled_join(left, right, "signature", "set_a", "set_b")
        .filter("set_a < set_b")
        .filter(
            intersection_size * min_similarity.denominator
            >= union_size * min_similarity.numerator
        )
        .select("set_a", "set_b", (intersection_size / union_size).alias("similarity"))
        .distinct()
    )


def _signatures(threshold: Fraction) -> Column:
    """Build a set's join keys. A pair matches on triples or single words, depending on overlap."""
    size = array_size("words")
    min_overlap = expr(
        f"int((size(words) * {threshold.numerator}L + {threshold.denominator - 1}) DIV {threshold.denominator})"
    )
    max_skips = size - min_overlap
    min_size = _TRIPLE_SIGNATURE_SIZES[0]
    max_size = _TRIPLE_SIGNATURE_SIZES[-1]

    def build_triples(*skips: Column) -> Column:
        if len(skips) == 3:
            triple = (
                get("words", skip + position) for position, skip in enumerate(skips)
            )
            return array(xxhash64(*triple))
        next_skips = sequence(skips[-1] if skips else lit(0), max_skips)
        return flatten(transform(next_skips, lambda skip: build_triples(*skips, skip)))

    singles = transform(F.slice("words", 1, max_skips + 1), lambda word: xxhash64(word))
    needs_triples = (size >= min_size) & (min_overlap <= max_size)
    needs_singles = (min_overlap < min_size) | (size > max_size)
    return array_union(
        when(needs_triples, build_triples()).otherwise(array()),
        when(needs_singles, singles).otherwise(array()),
    )
