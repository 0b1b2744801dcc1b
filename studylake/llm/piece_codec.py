"""Encode and decode with a SentencePiece BPE model, producing the same ids as the library.

BPE repeatedly merges the highest-scoring adjacent pair. The result is the unique segmentation in
which every adjacent pair of pieces is *compatible*: running BPE on their concatenation yields the
same two pieces. The encoder can therefore avoid replaying the merges. It greedily takes the longest
piece compatible with the previous one and backtracks when there is none. A bitfield records
dead-end positions, which keeps the running time linear.
"""

import math
import re
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from functools import cached_property
from itertools import pairwise
from operator import add
from typing import Any

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from studylake.llm.tasks import with_computed_columns

# The symbol SentencePiece uses to represent a space.
SPACE_SYMBOL = "▁"

# During decoding, bytes above 127 are represented by their ``surrogateescape`` code points.
_RAW_BYTE_PATTERN = "[\udc80-\udcff]"
_MAX_CACHED_WORDS = 2**19
_MAX_CACHED_PAIRS = 2**19
_MAX_CACHED_LENGTH = 48


@dataclass(frozen=True, eq=False)
class PieceCodec:
    """A BPE vocabulary with byte fallback. Lookup tables are built lazily in each process."""

    prefix: str
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: np.ndarray

    def __getstate__(self) -> dict[str, Any]:
        return {field.name: getattr(self, field.name) for field in fields(self)}

    def encode(self, text: str | None) -> np.ndarray:
        """Return the token ids of ``text`` without BOS or EOS; empty for null or empty text."""
        if not text:
            return np.empty(0, np.int32)
        normalized = self.prefix + text.replace(SPACE_SYMBOL, " ")
        # No piece spans words, so reuse the now-absent symbol to split before each run of spaces.
        delimited = normalized.replace(" ", SPACE_SYMBOL + " ").replace(
            " " + SPACE_SYMBOL, " "
        )
        encoded = map(self._encoder.words.__getitem__, delimited.split(SPACE_SYMBOL))
        return np.frombuffer(b"".join(encoded), np.int32)

    def decode(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        ids = np.asarray(ids, np.int64)
        if ids.size and not 0 <= ids.min() <= ids.max() < len(self.surfaces):
            raise ValueError(f"ids must lie between 0 and {len(self.surfaces) - 1}")
        surfaces = self.surfaces[ids].tolist()
        first_index = next(
            (i for i, surface in enumerate(surfaces) if surface != SPACE_SYMBOL), None
        )
        if (
            first_index is not None
            and self.ids.get(surfaces[first_index]) == ids[first_index]
        ):
            surfaces[first_index] = surfaces[first_index].removeprefix(self.prefix)
        text = "".join(surfaces)
        return (
            text
            if text.isascii()
            else re.sub(
                f"{_RAW_BYTE_PATTERN}+|{SPACE_SYMBOL}", _decode_escaped_bytes, text
            )
        )

    @cached_property
    def _encoder(self) -> "_Encoder":
        return _Encoder(self)


def load_codec(model_file: str) -> PieceCodec:
    """Load a local SentencePiece model file. Raises ``ValueError`` if the model is unsupported."""
    with open(model_file, "rb") as file:
        model = ModelProto.FromString(file.read())
    _validate_model(model)
    piece_types = ModelProto.SentencePiece
    ids = {}
    scores = {}
    byte_ids = [0] * 256
    surfaces = []
    for piece_id, entry in enumerate(model.pieces):
        surface = entry.piece.replace(SPACE_SYMBOL, " ")
        if entry.type == piece_types.NORMAL:
            ids[surface], scores[surface] = piece_id, entry.score
        elif entry.type == piece_types.BYTE:
            byte_value = int(entry.piece[1:-1], 16)
            byte_ids[byte_value] = piece_id
            surface = bytes([byte_value]).decode(errors="surrogateescape")
        elif entry.type == piece_types.UNKNOWN:
            surface = model.trainer_spec.unk_surface
        else:
            # Control tokens emit no text but separate adjacent bytes, so they need a placeholder.
            surface = SPACE_SYMBOL
        surfaces.append(surface)
    prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
    return PieceCodec(prefix, ids, scores, byte_ids, np.array(surfaces, object))


def encode_texts(documents: DataFrame, codec: PieceCodec) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``; empty for null or empty text."""
    return with_computed_columns(
        documents, "text", "ids array<int>", lambda text: (codec.encode(text),)
    )


def decode_ids(df: DataFrame, codec: PieceCodec) -> DataFrame:
    """Add ``decoded``, the text of ``ids``. Nulls are skipped; out-of-range ids raise an error."""

    def decode(ids: list[int | None] | None) -> tuple[str]:
        return (
            codec.decode([piece_id for piece_id in ids or () if piece_id is not None]),
        )

    return with_computed_columns(df, "ids", "decoded string", decode)


def encode_and_decode(documents: DataFrame, codec: PieceCodec) -> DataFrame:
    """Add ``ids`` and ``decoded`` in one pass, showing each text as a model would receive it."""

    def round_trip(text: str | None) -> tuple[np.ndarray, str]:
        ids = codec.encode(text)
        return ids, codec.decode(ids)

    return with_computed_columns(
        documents, "text", "ids array<int>, decoded string", round_trip
    )


class _Piece:
    """A piece with its longest proper prefix piece and a cache of successor compatibility."""

    __slots__ = ("text", "length", "code", "shorter", "followers")

    def __init__(self, text: str, piece_id: int, longest_prefix: "_Piece | None"):
        self.text = text
        self.length = len(text)
        self.shorter = longest_prefix
        self.code = struct.pack("i", piece_id)
        self.followers: dict[_Piece, bool] = {}


class _Encoder:
    """Encodes words as token ids packed into 32-bit integers, with a bounded cache."""

    def __init__(self, codec: PieceCodec):
        self.words = _WordCache(self._encode)
        self._scores = codec.scores
        self._byte_codes = [struct.pack("i", piece_id) for piece_id in codec.byte_ids]
        self._joinable = {
            bigram for text in codec.ids for bigram in map(add, text, text[1:])
        }
        self._start = _Piece("", 0, None)
        self._pieces: dict[str, _Piece] = {}
        self._automaton = ahocorasick.Automaton()
        for text in sorted(codec.ids):
            prefixes = (
                self._pieces.get(text[:length]) for length in reversed(range(len(text)))
            )
            self._pieces[text] = _Piece(
                text, codec.ids[text], next(filter(None, prefixes), None)
            )
        # The automaton tries branches in insertion order, so add frequent pieces first.
        for text in codec.ids:
            self._automaton.add_word(text, self._pieces[text])
        self._automaton.make_automaton()
        self._known_pairs = 0

    def _encode(self, word: str) -> bytes:
        """Encode a word, first splitting it at character bigrams that appear in no piece."""
        if self._joinable.issuperset(map(add, word, word[1:])):
            if word[:1] in self._pieces:
                return b"".join([piece.code for piece in self._backtrack(word)])
            return b"".join(
                [self._byte_codes[byte_value] for byte_value in word.encode()]
            )
        split_points = (
            i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self._joinable
        )
        return b"".join(
            [
                self.words[word[start:end]]
                for start, end in pairwise([0, *split_points, len(word)])
            ]
        )

    def _backtrack(self, text: str) -> list[_Piece]:
        text_length = len(text)
        longest_match: list[_Piece | None] = [None] * text_length
        for last_index, piece in self._automaton.iter(text):
            longest_match[last_index + 1 - piece.length] = piece
        dead_ends = bytearray(text_length // 8 + 1)
        stack = [self._start]
        position = 0
        piece = longest_match[0]
        while True:
            compatibility_cache = stack[-1].followers
            while piece is not None:
                end = position + piece.length
                if not dead_ends[end >> 3] >> (end & 7) & 1:
                    is_compatible = compatibility_cache.get(piece)
                    if (
                        is_compatible
                        or is_compatible is None
                        and self._check(stack[-1], piece)
                    ):
                        break
                piece = piece.shorter
            if piece is None:
                dead_ends[position >> 3] |= 1 << (position & 7)
                position -= stack[-1].length
                piece = stack.pop().shorter
            elif end == text_length:
                return [*stack[1:], piece]
            else:
                stack.append(piece)
                position, piece = end, longest_match[end]

    def _check(self, left: _Piece, right: _Piece) -> bool:
        """Check whether BPE on the concatenation yields these two pieces, and cache the result."""
        symbols = list(left.text + right.text)
        get_score = self._scores.get
        scores = [get_score(pair, -math.inf) for pair in map(add, symbols, symbols[1:])]
        while scores and (best_score := max(scores)) > -math.inf:
            i = scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del scores[i]
            if i > 0:
                scores[i - 1] = get_score(symbols[i - 1] + symbols[i], -math.inf)
            if i < len(scores):
                scores[i] = get_score(symbols[i] + symbols[i + 1], -math.inf)

        self._known_pairs += 1
        if self._known_pairs % _MAX_CACHED_PAIRS == 0:
            for piece in self._pieces.values():
                piece.followers.clear()
        left.followers[right] = symbols == (
            [left.text, right.text] if left.text else [right.text]
        )
        return left.followers[right]


class _WordCache(dict):
    """Caches word encodings on demand. Eviction is LIFO because frequent words appear early."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        encoded = self._encode(word)
        if len(self) >= _MAX_CACHED_WORDS:
            for _ in range(_MAX_CACHED_WORDS // 4):
                self.popitem()
        if len(word) <= _MAX_CACHED_LENGTH:
            self[word] = encoded
        return encoded


def _decode_escaped_bytes(match: re.Match) -> str:
    raw_bytes = match[0].removeprefix(SPACE_SYMBOL).encode(errors="surrogateescape")
    return re.sub(
        _RAW_BYTE_PATTERN,
        "\N{REPLACEMENT CHARACTER}",
        raw_bytes.decode(errors="surrogateescape"),
    )


def _validate_model(model: ModelProto) -> None:
    piece_types = ModelProto.SentencePiece
    normalizer = model.normalizer_spec
    pieces = {entry.piece for entry in model.pieces if entry.type == piece_types.NORMAL}
    requirements = {
        "be of type BPE": model.trainer_spec.model_type == TrainerSpec.BPE,
        "fall back to bytes": model.trainer_spec.byte_fallback,
        "leave characters as they are": not normalizer.precompiled_charsmap
        and not model.denormalizer_spec.precompiled_charsmap,
        "keep all spaces": normalizer.escape_whitespaces
        and not normalizer.remove_extra_whitespaces,
        "have no user-defined or unused pieces": all(
            entry.type not in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in model.pieces
        ),
        "have each character of a piece as a piece": pieces.issuperset("".join(pieces)),
        "have no piece that spans words": not any(
            re.search(f"[^{SPACE_SYMBOL}]{SPACE_SYMBOL}| ", piece) for piece in pieces
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError("the model must " + " and ".join(unmet))
