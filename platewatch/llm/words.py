"""Split text into words on ASCII whitespace."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc

from platewatch.llm.ragged import RaggedArray

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def dictionary_encode_parts(
    parts: pa.Array, keep_mask: pa.Array
) -> tuple[RaggedArray, pa.Array]:
    """Dictionary-encode the list items selected by ``keep_mask``, returning per-row indices and the dictionary."""
    items = parts.flatten()
    encoded = items.filter(keep_mask).dictionary_encode()
    row_masks = RaggedArray.from_lengths(
        keep_mask.to_numpy(zero_copy_only=False), parts.value_lengths().to_numpy()
    )
    return (
        RaggedArray.from_lengths(
            encoded.indices.to_numpy(), row_masks.sums(row_masks.values)
        ),
        encoded.dictionary,
    )


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split each text into words, returning per-text word indices and the dictionary of distinct words."""
    parts = pc.ascii_split_whitespace(texts)
    return dictionary_encode_parts(
        parts, pc.greater(pc.binary_length(parts.flatten()), 0)
    )
