"""Variable-length rows stored as a flat array of values with row offsets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets start at 0 and end at ``len(values)``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def from_lists(cls, rows: Sequence[Sequence[int]]) -> RaggedArray:
        """Build a ragged array of 32-bit integers from nested sequences."""
        return cls.from_lengths(
            np.fromiter(chain.from_iterable(rows), np.int32), [len(row) for row in rows]
        )

    @classmethod
    def from_strings(cls, strings: pa.Array) -> RaggedArray:
        """Return a zero-copy view of the UTF-8 bytes of ``strings``, which must not contain nulls."""
        strings = strings.cast(pa.large_string())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def from_code_points(cls, texts: Sequence[str]) -> RaggedArray:
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        return cls.from_lengths(code_points, [len(text) for text in texts])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at ``indices``, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        positions = np.repeat(starts - offsets[:-1], lengths)
        positions += np.arange(len(positions))
        return RaggedArray(self.values[positions], offsets)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sum of ``weights``, which has one entry per value."""
        return np.diff(
            np.concatenate(([0], np.cumsum(weights, dtype=np.int64)))[self.offsets]
        )

    def followed_by(self, other: RaggedArray) -> RaggedArray:
        offsets = np.concatenate((self.offsets, other.offsets[1:] + len(self.values)))
        return RaggedArray(np.concatenate((self.values, other.values)), offsets)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self, dtype: str = "u1") -> pa.Array:
        """Serialize each row as the raw bytes of a ``dtype`` array."""
        values = np.ascontiguousarray(self.values, dtype)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_strings(self) -> pa.Array:
        """Convert rows of UTF-8 bytes to an Arrow string array."""
        return self.to_binary().view(pa.string())
