"""Tests for tokenizer encoding and decoding, using the SentencePiece library as the reference."""

import os
import pickle
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from studylake.llm import piece_codec
from studylake.llm.plans import TOKENIZER_FILE, load_standard_codec
from tests.llm.corpora import collect_ordered_by_id, make_documents_df


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def codec():
    return load_standard_codec()


@settings(deadline=None, max_examples=300)
@given(text=st.text() | st.text(" ▁\n\r\t.=aelnst0é😀"))
def test_encode_and_decode_match_sentencepiece(codec, library, text):
    ids = library.encode(text)
    assert codec.encode(text).tolist() == ids
    assert codec.decode(ids) == library.decode(ids)


def test_backtracking_handles_concatenated_pieces_and_long_runs(library, monkeypatch):
    monkeypatch.setattr(piece_codec, "_MAX_CACHED_WORDS", 64)
    monkeypatch.setattr(piece_codec, "_MAX_CACHED_PAIRS", 20_000)
    rng = random.Random(1)
    small_cache_codec = load_standard_codec()
    pieces = list(small_cache_codec.ids)
    texts = ["".join(rng.choices(pieces, k=4)) for _ in range(3000)]
    texts += [
        pattern * n + "x"
        for pattern in (" ", "=", "a", "ab", "-.")
        for n in (*range(70), 20_000)
    ]
    texts += ["<s></s><unk><0x41>", "".join(rng.choices("etaoinshr", k=50_000))]
    assert [
        small_cache_codec.encode(text).tolist() for text in texts
    ] == library.encode(texts)


def test_decoding_non_canonical_id_sequences_matches_sentencepiece(codec, library):
    rng = random.Random(2)
    id_pool = [
        0,
        1,
        2,
        *(3 + byte for byte in " é😀▁".encode()),
        *library.encode("  a the 1"),
    ]
    sequences = [rng.choices(id_pool, k=rng.randrange(8)) for _ in range(5000)]
    assert [codec.decode(ids) for ids in sequences] == [
        library.decode(ids) for ids in sequences
    ]
    with pytest.raises(ValueError, match="between 0 and 31999"):
        codec.decode([32_000])


def test_encodes_and_decodes_columns_in_separate_steps(spark, codec):
    encoded_df = piece_codec.encode_texts(
        make_documents_df(spark, [" a\n😀", "", None]), codec
    )
    assert collect_ordered_by_id(
        piece_codec.decode_ids(encoded_df, codec), "decoded"
    ) == [" a\n😀", "", ""]
    null_ids_df = spark.sql(
        "VALUES (1, NULL), (2, array(NULL, 264)) AS odd(doc_id, ids)"
    )
    assert collect_ordered_by_id(
        piece_codec.decode_ids(null_ids_df, codec), "decoded"
    ) == ["", "a"]


def test_caches_are_not_serialized_to_executors(codec):
    codec.encode("warm")
    assert len(pickle.dumps(codec)) == len(pickle.dumps(load_standard_codec()))


def test_rejects_non_bpe_model(model_file, tmp_path):
    model = ModelProto.FromString(model_file.read_bytes())
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="must be of type BPE$"):
        piece_codec.load_codec(str(tmp_path / "other.model"))
