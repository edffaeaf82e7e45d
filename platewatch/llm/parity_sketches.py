"""Shingle hashing and parity sketches: the task-local part of the Jaccard similarity join.

A parity sketch XORs each shingle hash into the bucket that the hash maps to. Shared shingles cancel out, so the number
of buckets in which two sketches differ is at most the size of the sets' symmetric difference. 64-bit buckets (*blocks*)
are selective enough to use as join keys. 1-bit buckets make the Hamming distance between sketches cheap to compute.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from platewatch.llm.ragged import RaggedArray
from platewatch.llm.words import split_words

# The low bits of a block key hold its size band.
BANDS = 64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SKETCH_BITS_PER_SHINGLE = 4


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text shorter than ``width`` words produces a single shingle. A text with no words produces none.
    """
    word_ids, vocab = split_words(pc.ascii_lower(texts))
    vocab_bytes = vocab.view(pa.binary()).to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    for word_hashes in RaggedArray(vocab_hashes[word_ids.values], word_ids.offsets):
        n_shingles = max(len(word_hashes) - width + 1, 1)
        shingles = word_hashes[:n_shingles].copy()
        for shift in range(1, min(width, len(word_hashes))):
            shingles *= _HASH_MULTIPLIER
            shingles += word_hashes[shift : shift + n_shingles]
        shingles.sort()
        yield np.concatenate(
            (shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest for detecting identical shingle sets."""
    return xxhash.xxh3_128_digest(shingles)


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity of ``shared / total``, with derived bounds computed in exact integer arithmetic."""

    shared: int
    total: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        if not 0.5 <= similarity <= 1:
            raise ValueError("parity sketches need a similarity from 0.5 to 1")
        return cls(*Fraction(similarity).limit_denominator().as_integer_ratio())

    def allows(
        self, difference: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check whether two sets meet the threshold, given their symmetric difference size and their summed sizes."""
        return difference * (self.total + self.shared) <= size_sum * (
            self.total - self.shared
        )

    def smallest_partner(self, size: int) -> int:
        return -(-size * self.shared // self.total)

    def largest_difference(self, size: int) -> int:
        """Return the maximum number of shingles, and therefore blocks, in which a set can differ from a similar set."""
        return size * (self.total - self.shared) // self.shared

    def spare_blocks(self, size: int) -> int:
        """Return how many more blocks a set emits than can differ. By the pigeonhole principle, that many match."""
        return 1 + self.largest_difference(size) // 4

    def offered_blocks(self, size: int) -> int:
        return self.largest_difference(size) + self.spare_blocks(size)

    def certain_matches(self, size: int) -> int:
        """Return the minimum number of emitted blocks shared with any similar set, in the smaller set's size band."""
        return self.spare_blocks(self.smallest_partner(size))


def block_keys(shingles: np.ndarray, threshold: JaccardThreshold) -> np.ndarray:
    """Return a non-empty set's join keys: sketch blocks for its own size band and for that of smaller similar sets.

    Sizes with the same bit length form a band and use the same number of blocks. Every set ranks blocks by descending
    shingle count and emits only a prefix, because blocks with many shingles rarely contain only common boilerplate.
    """
    size, keys = len(shingles), []
    prefix_xor = np.concatenate(
        (np.zeros(1, np.uint64), np.bitwise_xor.accumulate(shingles))
    )
    for band in range(
        threshold.smallest_partner(size).bit_length(), size.bit_length() + 1
    ):
        max_size = 2**band - 1
        n_blocks = max(16, threshold.offered_blocks(max_size) * 5 // 4)
        # The high bits of a hash determine its block, so each block's shingles are contiguous in the sorted array.
        block_sizes = np.bincount(
            ((shingles >> 32) * n_blocks >> 32).view(np.int64), minlength=n_blocks
        )
        block_ids = np.argsort(-block_sizes, kind="stable")[
            : threshold.offered_blocks(min(size, max_size))
        ]
        stops = block_sizes.cumsum()[block_ids]
        blocks = prefix_xor[stops] ^ prefix_xor[stops - block_sizes[block_ids]]
        keys.append(
            (
                (blocks * _HASH_MULTIPLIER + block_ids.view(np.uint64))
                * _HASH_MULTIPLIER
            ).view(np.int64)
            & -BANDS
            | band
        )
    return np.concatenate(keys)


def _build_bit_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    n_bits = 64 * -(-_SKETCH_BITS_PER_SHINGLE * max(map(len, sets)) // 64)
    parities = (
        np.bincount((shingles % n_bits).view(np.int64), minlength=n_bits) & 1
        for shingles in sets
    )
    return np.array([np.packbits(parity) for parity in parities]).view(np.uint64)


def find_similar_pairs(
    sets: Sequence[np.ndarray], group_ids: np.ndarray, threshold: JaccardThreshold
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(i, j, similarity)`` for each pair of sets that meets the threshold and has different ``group_ids``.

    Exact intersections are computed only for pairs within the Hamming bound. The caller may merge groups during
    iteration; pairs that end up in the same group are skipped.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    sketches = _build_bit_sketches(sets)
    for i in range(len(sets) - 1):
        candidates = i + 1 + np.flatnonzero(group_ids[i + 1 :] != group_ids[i])
        distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        for j in candidates[
            threshold.allows(distances, sizes[candidates] + sizes[i])
        ].tolist():
            if group_ids[j] != group_ids[i]:
                intersection_size = len(
                    np.intersect1d(sets[i], sets[j], assume_unique=True)
                )
                size_sum = len(sets[i]) + len(sets[j])
                if threshold.allows(size_sum - 2 * intersection_size, size_sum):
                    yield i, j, intersection_size / (size_sum - intersection_size)
