"""Elias-Fano encoding of a non-decreasing sequence of integers.

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each. The low bits of every value are stored verbatim.
The high part of value ``i`` sets bit ``high + i`` of a bit vector and is recovered by finding the ``i``-th set bit
(*select*).
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

# Sampling interval for set bit positions. A select scans from the nearest preceding sample.
SAMPLE_STEP = 256

# The header holds the value count and low bit width. Samples, low bits and the bit vector follow, all little-endian.
_HEADER = struct.Struct("<IB")


def _bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_width: int
    samples: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty, non-decreasing array of non-negative integers."""
        low_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        low_bits = values[:, None] >> np.arange(low_width) & 1
        positions = (values >> low_width) + np.arange(len(values))
        high_bits = np.zeros(positions[-1] + 1, bool)
        high_bits[positions] = True
        lows, highs = (
            np.packbits(bits, axis=None, bitorder="little")
            for bits in (low_bits, high_bits)
        )
        return cls(
            len(values), low_width, positions[::SAMPLE_STEP].astype("<u4"), lows, highs
        )

    def to_bytes(self) -> bytes:
        parts = (self.samples, self.lows, self.highs)
        return _HEADER.pack(self.count, self.low_width) + b"".join(
            part.tobytes() for part in parts
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_width = _HEADER.unpack_from(data)
        samples = np.frombuffer(data, "<u4", -(-count // SAMPLE_STEP), _HEADER.size)
        packed_bits = np.frombuffer(
            data, np.uint8, offset=_HEADER.size + samples.nbytes
        )
        n_low_bytes = -(-count * low_width // 8)
        return cls(
            count,
            low_width,
            samples,
            packed_bits[:n_low_bytes],
            packed_bits[n_low_bytes:],
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``, reading only the bits between the enclosing samples."""
        if not 0 <= start < stop <= self.count:
            raise IndexError(f"values {start} to {stop - 1} of {self.count}")
        next_sample = -(-stop // SAMPLE_STEP)
        first_bit = int(self.samples[start // SAMPLE_STEP])
        last_bit = (
            int(self.samples[next_sample])
            if next_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        positions = np.flatnonzero(_bits(self.highs, first_bit, last_bit))[
            start % SAMPLE_STEP :
        ][: stop - start]
        low_bits = _bits(
            self.lows, start * self.low_width, stop * self.low_width
        ).reshape(stop - start, self.low_width)
        highs = first_bit + positions - np.arange(start, stop)
        return highs << self.low_width | low_bits @ (1 << np.arange(self.low_width))
