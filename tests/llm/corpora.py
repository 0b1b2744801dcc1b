"""Builders for small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    [("doc_id", "int64"), ("text", "string"), ("lang", "string"), ("source", "string")]
)
SYLLABLES = "ba de fi go hu ka le mi nu pu ra se ti vo wu".split()


def generate_text(rng: random.Random, n_words: int, words_per_line: int = 15) -> str:
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    line_starts = range(0, n_words, words_per_line)
    return "\n".join(
        " ".join(words[start : start + words_per_line]) + "." for start in line_starts
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(SYLLABLES)
    return " ".join(words)


def make_documents_df(spark, rows):
    """Build a documents DataFrame from strings (given ids from 0) or ``(id, text, ...)`` tuples."""
    tuples = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in tuples]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).coalesce(2)


def labels(spark, column, values):
    """Build a labels DataFrame with sequential ``doc_id`` values starting at 0."""
    ids = pa.array(range(len(values)), pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, column: pa.array(values, pa.int32())})
    )


def collect_ordered_by_id(df, *columns, key="doc_id"):
    """Collect one column as values, or several as tuples, ordered by ``key`` with nulls last."""
    rows = sorted(
        df.select(key, *columns).collect(), key=lambda row: (row[0] is None, row[0])
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]
