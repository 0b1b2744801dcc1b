"""Tests for secret detection. All keys, tokens and passwords here are synthetic."""

import random
import string
import unittest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import __all__

from studylake.llm.secret_scan import (
    find_secrets,
    fit_randomness_model,
    build_labelled_tokens,
)
from tests.llm.corpora import collect_ordered_by_id, make_documents_df, generate_text
from tests.llm.plain import pattern_spans

ALPHABETS = (
    string.ascii_letters + string.digits + "+/",
    string.ascii_lowercase + string.digits,
)


def random_keys(rng, count):
    lengths = (rng.randint(24, 40) for _ in range(count))
    return ["".join(rng.choices(rng.choice(ALPHABETS), k=length)) for length in lengths]


def make_token_samples_df(spark, non_random_tokens, keys):
    is_random = pa.array(
        [False] * len(non_random_tokens) + [True] * len(keys), pa.bool_()
    )
    tokens = pa.array(non_random_tokens + keys, pa.string())
    return spark.createDataFrame(pa.table({"token": tokens, "is_random": is_random}))


def collect_secret_spans(spark, texts, model):
    spans_per_doc = collect_ordered_by_id(
        find_secrets(make_documents_df(spark, texts), model), "secrets"
    )
    return [[tuple(span) for span in spans] for spans in spans_per_doc]


def test_pattern_spans_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "passWD",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        ": ",
        " ",
        '"',
        "'",
        "😀",
        "\n",
    ]
    fragments += ["AKIA", "QWERTY123456", "0123456789abcdef", "x.y", "token=", "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    texts += [
        None,
        "token=token: abcdefghij",
        "token=1234567 secret=12345678",
        "a" * 31,
        "a" * 32,
    ]
    texts.append("😀 ".join(["0123456789abcdef" * 2] * 700))
    untrained_model = fit_randomness_model(make_token_samples_df(spark, [], []))
    assert collect_secret_spans(spark, texts, untrained_model) == [
        *map(pattern_spans, texts)
    ]


def test_trained_model_distinguishes_unseen_keys_from_identifiers(spark):
    rng = random.Random(2)
    names = sorted({*__all__, *dir(unittest.TestCase), *dir(DataFrame), *dir(pa.Table)})
    non_random_tokens = [*names[::2], None, "", "é"]
    model = fit_randomness_model(
        make_token_samples_df(spark, non_random_tokens, random_keys(rng, 500))
    )
    identifiers = [name for name in names[1::2] if len(name) >= 16]
    assert len(identifiers) > 50 and not any(
        collect_secret_spans(spark, identifiers, model)
    )
    assert (
        sum(map(bool, collect_secret_spans(spark, random_keys(rng, 200), model))) >= 196
    )


def test_model_trains_on_samples_derived_from_corpus(spark):
    rng = random.Random(3)
    docs_df = make_documents_df(spark, [generate_text(rng, 200) for _ in range(40)])
    model = fit_randomness_model(build_labelled_tokens(docs_df))
    text = "é badefigo_hukalemi_nupura kaleMinupuRasetivo 4111222233334444 xQ7rT2mZ9vLp4WcY8bNs3KdH"
    assert collect_secret_spans(spark, [text], model) == [
        [("random", len(text) - 24, len(text))]
    ]
    assert not any(
        collect_secret_spans(
            spark, [str(rng.randrange(10**19)) for _ in range(100)], model
        )
    )
