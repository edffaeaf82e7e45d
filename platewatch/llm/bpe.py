"""BPE encoding and decoding. The encoder uses dynamic programming over prefixes.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*: encoding the pair's
text alone yields the same two tokens. Of all tokens that a prefix ends with, exactly one is therefore compatible with
the last token of the preceding text. An Aho-Corasick automaton finds the candidates, the compatible one is stored for
each prefix, and backtracking from the end of the word recovers the ids. This takes linear time and applies no merges.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from platewatch.llm.chunks import ChunkCache, word_cuts
from platewatch.llm.ragged import RaggedArray
from platewatch.llm.tasks import Columns, add_columns, quoted_col, sanitize_text
from platewatch.llm.vocabularies import ByteLevelVocabulary, broadcast_file

# An end-of-word byte is a distinct symbol, represented by adding this offset to the byte's usual code point.
_WORD_END_SHIFT = 0x1000
_PAIR_CACHE_SIZE = 2**18


class PrefixEncoder:
    """BPE encoder for a vocabulary in which each merged token comes from exactly one merge of earlier tokens."""

    def __init__(self, vocabulary: ByteLevelVocabulary) -> None:
        self._pre_tokens = vocabulary.pre_tokens
        self._shift = _WORD_END_SHIFT if vocabulary.word_end else 0
        self._rank_of_pair = {
            merge.left << 32 | merge.right: merge.rank for merge in vocabulary.merges()
        }
        self._rank, self._left, self._right = ([-1] * vocabulary.size for _ in range(3))
        self._compatible: dict[int, bool] = {}

        token_texts = {}
        for character in (text for text in vocabulary.tokens if len(text) == 1):
            token_texts[vocabulary.tokens[character]] = character
            token_texts[vocabulary.tokens[character + vocabulary.word_end]] = chr(
                ord(character) + self._shift
            )
        for left, right, rank, token in vocabulary.merges():
            # Skip unreachable tokens, whose parts are consumed by earlier merges.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right, rank)
            ):
                self._rank[token], self._left[token], self._right[token] = (
                    rank,
                    left,
                    right,
                )
                token_texts[token] = token_texts[left] + token_texts[right]

        self._length = [
            len(token_texts.get(token, "")) for token in range(vocabulary.size)
        ]
        self._suffixes = ahocorasick.Automaton()
        for token, token_text in token_texts.items():
            self._suffixes.add_word(token_text, token)
        self._suffixes.make_automaton()

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the boundary while the two tokens are built.

        Merges along the boundary are undone in reverse order. On equal ranks, the left merge was applied first.
        """
        while self._rank_of_pair.get(left << 32 | right, math.inf) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._right[left]
            elif self._rank[right] >= 0:
                rank_limit = self._rank[right] + 1
                right = self._left[right]
            else:
                return True
        return False

    def _encode_word(self, word: str) -> list[int]:
        token_lengths = self._length
        vocab_size = len(self._length)
        pair_cache = self._compatible
        if len(pair_cache) > _PAIR_CACHE_SIZE:
            pair_cache.clear()
        last_token: list = [None] * len(word)
        for end, token in self._suffixes.iter(
            word[:-1] + chr(ord(word[-1]) + self._shift)
        ):
            if last_token[end] is None:
                prev_end = end - token_lengths[token]
                if prev_end >= 0:
                    pair_key = last_token[prev_end] * vocab_size + token
                    if pair_key not in pair_cache:
                        pair_cache[pair_key] = self._stay_apart(
                            last_token[prev_end], token
                        )
                    if not pair_cache[pair_key]:
                        continue
                last_token[end] = token
        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(last_token[end])
            end -= token_lengths[last_token[end]]
        return ids[::-1]

    def _encode_chunk(self, chunk: str) -> list[int]:
        ids = []
        for word in self._pre_tokens(chunk):
            ids += [word] if isinstance(word, int) else self._encode_word(word)
        return ids

    def encode(self, chunks: list[str]) -> RaggedArray:
        return RaggedArray.from_lists([self._encode_chunk(chunk) for chunk in chunks])


def _build_char_to_byte_map() -> dict[int, int]:
    """Map the code points of a byte-level vocabulary back to bytes.

    Printable Latin-1 bytes represent themselves; the rest are assigned consecutive code points from U+0100.
    """
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    non_printable = sorted(set(range(0x100)) - set(printable))
    return {byte: byte for byte in printable} | dict(
        enumerate(non_printable, start=0x100)
    )


class Decoder:
    """Decodes token ids to text at the byte level, or as space-separated tokens if the tokenizer has no decoder."""

    def __init__(self, vocabulary: ByteLevelVocabulary) -> None:
        if vocabulary.decoder not in (None, "ByteLevel"):
            raise ValueError(f"cannot decode with a {vocabulary.decoder} decoder")
        self._by_bytes = vocabulary.decoder is not None
        char_to_byte = _build_char_to_byte_map()
        pieces = {
            token: (
                text.translate(char_to_byte).encode("latin-1")
                if self._by_bytes
                else text.encode()
            )
            for text, token in vocabulary.tokens.items()
        } | {token: text.encode() for text, token in vocabulary.special.items()}
        self._pieces = pa.array(
            [pieces.get(token) for token in range(vocabulary.size)], pa.binary()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.values
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._pieces))
        )
        pieces = pa.ListArray.from_arrays(
            ids.offsets, self._pieces.take(pc.if_else(in_vocab, flat_ids, None))
        )
        if not self._by_bytes:
            return pc.binary_join(pieces, b" ").view(pa.string())
        joined = pc.binary_join(pieces, b"").to_pylist()
        return pa.array(
            [
                None if data is None else data.decode(errors="replace")
                for data in joined
            ],
            pa.string(),
        )


@lru_cache(maxsize=1)
def _get_codec(tokenizer_json: bytes) -> tuple[ChunkCache, Decoder]:
    """Return the encoder and decoder, cached on each worker for reuse across tasks."""
    vocabulary = ByteLevelVocabulary(tokenizer_json)
    return ChunkCache(word_cuts, PrefixEncoder(vocabulary).encode), Decoder(vocabulary)


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Add ``token_ids``, encoding each full text as the ``tokenizers`` library does without adding special tokens.

    The tokenizer must be a byte-level BPE ``.json`` file. Null and empty texts produce no ids. No shuffle is required.
    """
    tokenizer = broadcast_file(docs.sparkSession, tokenizer_path)

    def create_batch_fn() -> Callable[[pa.Array], Columns]:
        encode_texts, _ = _get_codec(tokenizer.value)
        return lambda texts: [encode_texts(texts).to_lists()]

    return add_columns(
        docs, sanitize_text(text_col), create_batch_fn, "token_ids array<int>"
    )


def decode(
    docs: DataFrame, tokenizer_path: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the text of each token id array, including special tokens.

    A null array decodes to an empty string. An array containing a null or an out-of-vocabulary id decodes to null.
    """
    tokenizer = broadcast_file(docs.sparkSession, tokenizer_path)

    def create_batch_fn() -> Callable[[pa.Array], Columns]:
        _, decoder = _get_codec(tokenizer.value)
        # Concatenating copies a slice so that it no longer shares the parent batch's values buffer.
        return lambda id_lists: [decoder.decode(pa.concat_arrays([id_lists]))]

    return add_columns(docs, quoted_col(ids_col), create_batch_fn, "decoded string")


def round_trip(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text", packed: bool = False
) -> DataFrame:
    """Encode and decode in one pass. With ``packed``, the ids are stored as binary little-endian 32-bit integers."""
    tokenizer = broadcast_file(docs.sparkSession, tokenizer_path)

    def create_batch_fn() -> Callable[[pa.Array], Columns]:
        encode_texts, decoder = _get_codec(tokenizer.value)

        def encode_and_decode(texts: pa.Array) -> Columns:
            ids = encode_texts(texts)
            return ids.to_binary("<u4") if packed else ids.to_lists(), decoder.decode(
                ids.to_lists()
            )

        return encode_and_decode

    output_schema = f"token_ids {'binary' if packed else 'array<int>'}, decoded string"
    return add_columns(docs, sanitize_text(text_col), create_batch_fn, output_schema)
