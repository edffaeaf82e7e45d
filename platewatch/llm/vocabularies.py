"""Merge rules and pre-tokenization for public BPE tokenizer formats.

File parsing and text normalisation are delegated to each format's own library. The operators apply the merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from platewatch.llm.chunks import cut, word_cuts
from platewatch.llm.ragged import RaggedArray

_SPACE_MARK = "▁"
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)
# Covers every kind of boundary that ``word_cuts`` splits on.
_SPLIT_PROBE_TEXT = "It's one, two.three;4 five:\nsix\nSeven  é?!\n\n (8) f(x)=a-b end "


class MergeRule(NamedTuple):
    """Merges adjacent tokens ``left`` and ``right`` into ``result``. Lower ranks apply first, with ties leftmost first."""

    left: int
    right: int
    rank: int
    result: int


def broadcast_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a tokenizer file so executors need no local copy. Its size depends only on the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class SentencePieceVocabulary:
    """A SentencePiece BPE model with byte fallback."""

    def __init__(self, content: bytes) -> None:
        model = self._model = SentencePieceProcessor(model_proto=content)
        self.size = model.get_piece_size()
        self._pieces = {
            model.id_to_piece(token_id).replace(_SPACE_MARK, " "): token_id
            for token_id in range(self.size)
            if not (
                model.is_control(token_id)
                or model.is_unknown(token_id)
                or model.is_byte(token_id)
            )
        }
        self._unknown = model.unk_id()
        self._token_of_point = np.full(0x110000, self._unknown, np.int32)
        # Whether two adjacent bytes can belong to the same token, indexed by the pair as a 16-bit integer.
        self._joinable = np.tile(np.arange(256) >> 6 == 0b10, 256)
        for piece, token_id in self._pieces.items():
            if len(piece) == 1:
                self._token_of_point[ord(piece)] = token_id
            for first_byte, second_byte in pairwise(piece.encode()):
                self._joinable[first_byte << 8 | second_byte] = True
        has_integer_scores = all(
            model.get_score(token_id).is_integer() for token_id in self._pieces.values()
        )
        if not (has_integer_scores and any(map(model.is_byte, range(self.size)))):
            raise ValueError("expected a BPE model with byte fallback")

    def cuts(self, text_bytes: np.ndarray) -> np.ndarray:
        """Return a chunk boundary mask for normalised text, splitting between characters never adjacent in a piece."""
        is_boundary = np.ones(len(text_bytes) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(
            text_bytes[:-1].astype(np.uint16) << 8 | text_bytes[1:]
        )
        return is_boundary

    def merges(self) -> Iterator[MergeRule]:
        """Yield a rule for each pair of pieces that concatenates to another piece, ranked by its score, highest first."""
        pieces = self._pieces
        scores = {
            token_id: self._model.get_score(token_id) for token_id in pieces.values()
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        for piece, token_id in pieces.items():
            for pos in range(1, len(piece)):
                if piece[:pos] in pieces and piece[pos:] in pieces:
                    yield MergeRule(
                        pieces[piece[:pos]],
                        pieces[piece[pos:]],
                        rank_by_score[scores[token_id]],
                        token_id,
                    )

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalisation to each full text, replacing its space marker with a plain space."""
        return pa.array(
            [
                self._model.normalize(text).replace(_SPACE_MARK, " ")
                for text in texts.to_pylist()
            ]
        )

    def symbols(self, chunks: list[str]) -> RaggedArray:
        """Return each chunk's token ids before merging. Out-of-vocabulary characters get one unknown token per byte."""
        code_points = RaggedArray.from_code_points(chunks)
        token_ids = self._token_of_point[code_points.values]
        repeats = 1 + (token_ids == self._unknown) * np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, code_points.values, side="right"
        )
        return RaggedArray.from_lengths(
            np.repeat(token_ids, repeats), code_points.sums(repeats)
        )


class ByteLevelVocabulary:
    """A byte-level BPE ``tokenizer.json`` with an optional end-of-word suffix."""

    def __init__(self, content: bytes) -> None:
        spec = json.loads(content)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
            or any(token["normalized"] and spec["normalizer"] for token in added_tokens)
        ):
            raise ValueError("expected a plain byte-level BPE tokenizer")
        self.tokens: dict[str, int] = model["vocab"]
        self.special: dict[str, int] = {
            token["content"]: token["id"] for token in added_tokens
        }
        self.size = max([*self.tokens.values(), *self.special.values()]) + 1
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.decoder: str | None = spec["decoder"] and spec["decoder"]["type"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = np.array(
            [[self.tokens[part] for part in (*pair, "".join(pair))] for pair in pairs],
            np.int32,
        )

        preprocessor = Tokenizer.from_str(
            json.dumps({**spec, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalize = (
            preprocessor.normalizer.normalize_str if spec["normalizer"] else str
        )
        self._pre_tokenize = preprocessor.pre_tokenizer.pre_tokenize_str
        sorted_special_tokens = sorted(self.special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, sorted_special_tokens)) or '(?!)'})"
        ).split
        probe_text = _SPLIT_PROBE_TEXT + " ".join(self.special)
        chunks = (
            cut(RaggedArray.from_strings(pa.array([probe_text])), word_cuts)
            .to_strings()
            .to_pylist()
        )
        if [word for chunk in chunks for word in self.pre_tokens(chunk)] != list(
            self.pre_tokens(probe_text)
        ):
            raise ValueError(
                "expected a tokenizer that splits at white space and before punctuation"
            )
        self.is_lossless = (
            not (spec["normalizer"] or self.word_end)
            and spec["pre_tokenizer"]["type"] == "ByteLevel"
        )

    def merges(self) -> Iterator[MergeRule]:
        return (
            MergeRule(left, right, rank, result)
            for rank, (left, right, result) in enumerate(self._merges.tolist())
        )

    def pre_tokens(self, chunk: str) -> Iterator[str | int]:
        """Pre-tokenize a chunk into byte-level words (one character per byte) and special token ids."""
        for part in self._around_special(chunk):
            if part in self.special:
                yield self.special[part]
            elif part:
                for word, _ in self._pre_tokenize(self._normalize(part)):
                    yield word

    def symbols(self, word: str) -> list[int]:
        """Return a word's token ids before merging."""
        return [
            *map(self.tokens.__getitem__, word[:-1]),
            self.tokens[word[-1] + self.word_end],
        ]
