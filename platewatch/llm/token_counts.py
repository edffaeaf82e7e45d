"""Token counting with vectorised BPE merges.

The distinct pre-tokens of a batch are stored in one ragged array. Each iteration merges the lowest-rank pair of every
pre-token at once. A pre-token is finished when it has no mergeable pairs, and its remaining symbols are its tokens.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from platewatch.llm.chunks import ChunkCache, word_cuts
from platewatch.llm.ragged import RaggedArray
from platewatch.llm.tasks import Columns, add_columns, sanitize_text
from platewatch.llm.vocabularies import (
    ByteLevelVocabulary,
    MergeRule,
    SentencePieceVocabulary,
    broadcast_file,
)

# Each iteration scans a whole sequence to apply one merge, so longer sequences use a heap instead.
MAX_SCAN_LENGTH = 1024

_NO_RANK = 2**30
_POSITION_MASK = 2**32 - 1


class MergeTable:
    """BPE merge rules with vectorised pair lookup. Rule index -1 marks a pair that cannot be merged."""

    def __init__(self, merges: Iterable[MergeRule], vocabulary_size: int) -> None:
        left, right, rank, self._result = (
            np.array(list(merges), np.int64).reshape(-1, 4).T
        )
        self._pairs = pd.Index(left << 32 | right)
        self._priority = np.append(rank, _NO_RANK) << 32
        self._fence = vocabulary_size

    def _rules(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << 32 | right)

    def _fenced(self, sequences: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols with an unmergeable sentinel after each sequence, and each adjacent pair's rule index."""
        symbols = np.insert(
            sequences.values.astype(np.int64), sequences.offsets[1:], self._fence
        )
        return symbols, self._rules(symbols, np.roll(symbols, -1))

    def survivors(self, sequences: RaggedArray) -> np.ndarray:
        """Return the number of tokens in each sequence after applying all merges."""
        counts = sequences.lengths
        long_rows = np.flatnonzero(counts > MAX_SCAN_LENGTH)
        rows = np.flatnonzero(counts <= MAX_SCAN_LENGTH)
        for row in long_rows:
            counts[row] -= self._merges_by_heap(sequences.take(np.array([row])))

        symbols, rules = self._fenced(sequences.take(rows))
        while len(rows):
            widths = counts[rows] + 1
            min_keys = np.minimum.reduceat(
                self._priority[rules] | np.arange(len(rules)),
                np.cumsum(widths) - widths,
            )
            can_merge = min_keys >> 32 != _NO_RANK
            positions = min_keys[can_merge] & _POSITION_MASK
            symbols[positions] = self._result[rules[positions]]
            rules[positions - 1] = self._rules(
                symbols[positions - 1], symbols[positions]
            )
            rules[positions] = self._rules(symbols[positions], symbols[positions + 2])

            keep_mask = np.repeat(can_merge, widths)
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            rules = rules[keep_mask]
            rows = rows[can_merge]
            counts[rows] -= 1
        return counts

    def _merges_by_heap(self, sequence: RaggedArray) -> int:
        """Count the merges in one long sequence in O(n log n), applying them in the same order as the scan."""
        symbols, rules = (array.tolist() for array in self._fenced(sequence))
        rule_by_pair = dict(
            zip(self._pairs.tolist(), range(len(self._pairs)), strict=True)
        )
        priorities = self._priority.tolist()
        merged_tokens = self._result.tolist()
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap = sorted(
            priorities[rule] | pos for pos, rule in enumerate(rules) if rule >= 0
        )
        n_merges = 0
        while heap:
            entry = heapq.heappop(heap)
            pos = entry & _POSITION_MASK
            if priorities[rules[pos]] | pos != entry:
                continue
            removed_pos = next_pos[pos]
            symbols[pos], rules[removed_pos] = merged_tokens[rules[pos]], -1
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            n_merges += 1
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                rules[left] = rule_by_pair.get(symbols[left] << 32 | symbols[right], -1)
                if rules[left] >= 0:
                    heapq.heappush(heap, priorities[rules[left]] | left)
        return n_merges


def _to_singleton_lists(counts: np.ndarray) -> RaggedArray:
    return RaggedArray(counts, np.arange(len(counts) + 1))


def _build_sentencepiece_counter(
    vocabulary: SentencePieceVocabulary,
) -> Callable[[pa.Array], RaggedArray]:
    """Build a token counter that treats each chunk of normalised text as one pre-token."""
    table = MergeTable(vocabulary.merges(), vocabulary.size)
    cache = ChunkCache(
        vocabulary.cuts,
        lambda chunks: _to_singleton_lists(table.survivors(vocabulary.symbols(chunks))),
    )
    return lambda texts: cache(vocabulary.normalize(texts))


def _build_byte_level_counter(
    vocabulary: ByteLevelVocabulary,
) -> Callable[[pa.Array], RaggedArray]:
    """Build a token counter that pre-tokenizes each chunk into words and special tokens."""
    table = MergeTable(vocabulary.merges(), vocabulary.size)

    def count_chunk_tokens(chunks: list[str]) -> RaggedArray:
        pre_tokens = [list(vocabulary.pre_tokens(chunk)) for chunk in chunks]
        words = [
            [word] if isinstance(word, int) else vocabulary.symbols(word)
            for row in pre_tokens
            for word in row
        ]
        counts = table.survivors(RaggedArray.from_lists(words))
        return _to_singleton_lists(
            RaggedArray.from_lengths(counts, [len(row) for row in pre_tokens]).sums(
                counts
            )
        )

    return ChunkCache(word_cuts, count_chunk_tokens)


@lru_cache(maxsize=1)
def _get_token_counter(content: bytes) -> Callable[[pa.Array], RaggedArray]:
    """Return a function that counts the tokens in each text's chunks. Cached per worker across tasks."""
    is_json = content.startswith(b"{")
    return (
        _build_byte_level_counter(ByteLevelVocabulary(content))
        if is_json
        else _build_sentencepiece_counter(SentencePieceVocabulary(content))
    )


def count_tokens(
    docs_df: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns for each full text, without a shuffle.

    The tokenizer must be a SentencePiece BPE ``.model`` or a byte-level BPE ``.json``. Counts match the tokenizer's own
    library, excluding BOS and EOS tokens. Null and empty texts count as 0, and duplicate rows are counted separately.
    """
    tokenizer_broadcast = broadcast_file(docs_df.sparkSession, tokenizer_path)

    def make_processor() -> Callable[[pa.Array], Columns]:
        counter = _get_token_counter(tokenizer_broadcast.value)

        def count_bytes_and_tokens(texts: pa.Array) -> Columns:
            chunk_token_counts = counter(texts)
            return pc.binary_length(texts), chunk_token_counts.sums(
                chunk_token_counts.values
            )

        return count_bytes_and_tokens

    return add_columns(
        docs_df,
        sanitize_text(text_col),
        make_processor,
        "n_bytes bigint, n_tokens bigint",
    )
