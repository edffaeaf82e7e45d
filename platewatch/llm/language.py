"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-gram-based text categorization", 1994).

A profile ranks the most frequent character n-grams of a language or a document. The out-of-place distance between a
document and a language is the sum, over the document's n-grams, of their rank differences between the two profiles.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from platewatch.llm.labels import iter_texts_by_label, top_k_per_label
from platewatch.llm.tasks import (
    Columns,
    add_columns,
    quoted_col,
    map_batches,
    sanitize_text,
)

UNDETERMINED = "und"
PROFILE_SIZE = 400

# N-grams have one to three code points of 21 bits each, so an n-gram packs losslessly into a 64-bit integer.
_POINT_BITS = 21
_GAP = ord(" ")
_BLOCK_POINTS = 2**19

# Maps each language to its n-grams, most frequent first.
type Profiles = Mapping[str, Sequence[int]]


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    table = np.full(0x110000, _GAP, np.int32)
    for code_point, character in enumerate(map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LM":
            table[code_point] = ord(character.lower()[0])
    return table


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of the text's space-padded words, in ascending order, and their counts."""
    code_points = _build_case_fold_table()[
        np.frombuffer(f" {text}  ".encode("utf-32-le"), "<u4")
    ]
    block_counts = []
    for start in range(0, len(code_points) - 2, _BLOCK_POINTS):
        block = code_points[start : start + _BLOCK_POINTS + 2].astype(np.int64)
        unigrams, in_word = block[:-2], block != _GAP
        bigrams = unigrams << _POINT_BITS | block[1:-1]
        trigrams = bigrams << _POINT_BITS | block[2:]
        ngrams = np.concatenate(
            (
                unigrams[in_word[:-2]],
                bigrams[in_word[:-2] | in_word[1:-1]],
                trigrams[in_word[1:-1]],
            )
        )
        block_counts.append(np.unique(ngrams, return_counts=True))
    if len(block_counts) == 1:
        return block_counts[0]
    ngrams, counts = map(np.concatenate, zip(*block_counts, strict=True))
    ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    return ngrams, np.bincount(inverse_indices, counts).astype(np.int64)


def fit_profiles(
    docs_df: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE
) -> Profiles:
    """Return the ``size`` most frequent n-grams per language, using exact counts over the full text of all documents.

    Rows with a null language are ignored, and a language whose texts contain no letters gets no profile.
    """

    def count_ngrams_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for label, texts in iter_texts_by_label(batches):
            ngrams, counts = count_ngrams(" ".join(texts.to_pylist()))
            yield pa.repeat(label, len(ngrams)), ngrams, counts

    labelled_df = docs_df.select(
        quoted_col(lang).cast("string").alias("label"),
        sanitize_text(text).alias("text"),
    )
    counts_df = map_batches(
        labelled_df.where("label IS NOT NULL"),
        count_ngrams_by_label,
        "label string, item bigint, n bigint",
    )
    profiles = defaultdict(list)
    for row in top_k_per_label(counts_df, size):
        profiles[row.label].append(row.item)
    return dict(profiles)


def _make_predictor(profiles: Profiles) -> Callable[[pa.Array], Columns]:
    languages = sorted(profiles)
    size = max(map(len, profiles.values()), default=0)
    vocabulary = pd.Index(
        sorted({ngram for profile in profiles.values() for ngram in profile}),
        dtype=np.int64,
    )
    # The default rank is high enough to always incur the maximum penalty. The last row is for out-of-vocabulary n-grams.
    ranks = np.full((len(vocabulary) + 1, len(languages)), 2 * size, np.int32)
    for index, language in enumerate(languages):
        ranks[vocabulary.get_indexer(profiles[language]), index] = np.arange(
            len(profiles[language])
        )

    def predict(text: str) -> tuple[str, float]:
        if not (languages and any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0
        ngrams, counts = count_ngrams(text)
        profile = ngrams[np.argsort(-counts, kind="stable")[:size]]
        rank_diffs = np.abs(
            ranks[vocabulary.get_indexer(profile)] - np.arange(len(profile))[:, None]
        )
        distances = np.minimum(rank_diffs, size).sum(axis=0)
        return languages[distances.argmin()], 1 - distances.min() / (
            size * len(profile)
        )

    return lambda texts: list(zip(*map(predict, texts.to_pylist()), strict=True))


def identify_languages(
    docs_df: DataFrame, profiles: Profiles, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` (the closest language, based on the full text) and ``score`` columns without a shuffle.

    The score is 1 if all n-gram ranks match the language profile and 0 if no n-gram appears in it. Ties go to the
    language that sorts first. The result is ``und`` with score 0 if the text is null or has no letters, or if
    ``profiles`` is empty.
    """
    return add_columns(
        docs_df,
        sanitize_text(text),
        lambda: _make_predictor(profiles),
        "lang_pred string, score double",
    )
