"""Split texts at guaranteed token boundaries so that a worker tokenises each distinct chunk only once."""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa

from platewatch.llm.ragged import RaggedArray

# The cache is cleared once its estimated memory usage exceeds this limit.
MEMO_BYTES = 96 * 2**20
_BYTES_PER_ENTRY = 120

# Returns a mask of the UTF-8 bytes before which a text can be split, with one extra entry for the end of the input.
type CutRule = Callable[[np.ndarray], np.ndarray]

_WHITE, _VISIBLE, _LETTER, _NEVER = range(4)


def _build_suffix_class_table() -> np.ndarray:
    """Build a lookup table from a character's last two bytes to a class that holds in every Unicode version."""
    char_classes = np.full((256, 256), _VISIBLE, np.uint8)
    char_classes[:, : ord(" ") + 1] = _WHITE
    char_classes[:, [byte for byte in range(128) if chr(byte).isalpha()]] = _LETTER
    for latin_letter in filter(str.isalpha, map(chr, range(0xC0, 0x180))):
        char_classes[tuple(latin_letter.encode())] = _LETTER
    for space in [
        *filter(str.isspace, map(chr, range(0x80, 0x3001))),
        "\N{MONGOLIAN VOWEL SEPARATOR}",
    ]:
        char_classes[tuple(space.encode()[-2:])] = _WHITE
    return char_classes


_ENDING = _build_suffix_class_table()
# For each byte, the minimum class of the preceding character required for a word boundary.
_CUTS_AFTER = np.full(256, _NEVER, np.uint8)
_CUTS_AFTER[list(b" \n")] = _VISIBLE
_CUTS_AFTER[list(b'.,;:!?()"#$%&*+=-')] = _LETTER
# Leading bytes of characters that are guaranteed not to be whitespace.
_OPENS_WORD = np.array(
    [chr(byte).isalpha() if byte < 0x80 else 0xC3 <= byte < 0xE0 for byte in range(256)]
)


def word_cuts(data: np.ndarray) -> np.ndarray:
    """Mark split points for byte-level tokenizers: before whitespace, before punctuation and after a single newline."""
    positions = np.flatnonzero(_CUTS_AFTER.take(data[1:]) != _NEVER) + 1
    positions = positions[
        _ENDING[data[positions - 2], data[positions - 1]]
        >= _CUTS_AFTER[data[positions]]
    ]
    line_starts = (
        positions[(data[positions] == ord("\n")) & (positions + 1 < len(data))] + 1
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = is_boundary[
        line_starts[_OPENS_WORD[data[line_starts]]]
    ] = True
    return is_boundary


def cut(texts: RaggedArray, rule: CutRule) -> RaggedArray:
    """Split texts into one row per chunk, reusing the underlying byte buffer."""
    is_boundary = rule(texts.values)
    is_boundary[texts.offsets] = True
    return RaggedArray(texts.values, np.flatnonzero(is_boundary))


class ChunkCache:
    """Splits texts into chunks, maps each chunk to a row of integers with ``compute``, and caches the results."""

    def __init__(
        self, rule: CutRule, compute: Callable[[list[str]], RaggedArray]
    ) -> None:
        self._rule = rule
        self._compute = compute
        self._forget()

    def _forget(self) -> None:
        self._row_of_chunk: dict[str, int] = {}
        self._answers = RaggedArray.from_lists([])
        self._size = 0

    def _rows(self, distinct_chunks: pa.Array) -> np.ndarray:
        chunks = distinct_chunks.to_numpy(zero_copy_only=False)
        rows = np.fromiter(
            map(self._row_of_chunk.get, chunks, repeat(-1)), np.int64, len(chunks)
        )
        if len(miss_indices := np.flatnonzero(rows < 0)):
            uncached_chunks = chunks[miss_indices].tolist()
            results = self._compute(uncached_chunks)
            rows[miss_indices] = len(self._answers) + np.arange(len(miss_indices))
            self._answers = self._answers.followed_by(results)
            self._row_of_chunk.update(
                zip(uncached_chunks, rows[miss_indices].tolist(), strict=True)
            )
            self._size += (
                sum(map(len, uncached_chunks))
                + results.values.nbytes
                + _BYTES_PER_ENTRY * len(miss_indices)
            )
        return rows

    def __call__(self, texts: pa.Array) -> RaggedArray:
        """Return the concatenated chunk results for each text."""
        if self._size > MEMO_BYTES:
            self._forget()
        text_bytes = RaggedArray.from_strings(texts)
        chunks = cut(text_bytes, self._rule)
        encoded = chunks.to_strings().dictionary_encode()
        rows = self._rows(encoded.dictionary)
        results = self._answers.take(rows).take(encoded.indices.to_numpy())
        return RaggedArray(
            results.values,
            results.offsets[np.searchsorted(chunks.offsets, text_bytes.offsets)],
        )
