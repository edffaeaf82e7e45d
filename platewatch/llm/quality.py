"""Document quality filtering based on distribution divergence.

Prose in a given language has a stable distribution of character classes and common words. All-caps text, symbol noise,
tables and keyword lists do not. Both of a document's histograms are compared with those of the nearest language using
the Jensen-Shannon distance, provided the document is long enough for them to be meaningful.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from platewatch.llm.labels import iter_texts_by_label, top_k_per_label
from platewatch.llm.ragged import RaggedArray
from platewatch.llm.tasks import (
    Columns,
    add_columns,
    quoted_col,
    map_batches,
    sanitize_text,
)
from platewatch.llm.words import dictionary_encode_parts, split_words

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "caseless",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)
SYMBOLS = "#*$%&|<>"
COMMON_WORDS = 32
# Must be a power of two, because window IDs are built by repeatedly doubling the window width.
REPEAT_WINDOW = 8

# Number of quantization steps for a character class's share of a document.
_SHARE_STEPS = 500

_QUALITY_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, nearest_lang string, class_distance double, word_distance double"
)


@dataclass(frozen=True)
class LanguageReference:
    """A language's reference distributions over ``CHARACTER_CLASSES`` and over its common ``words``.

    The last entry of ``word_shares`` covers all other words.
    """

    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    Distances range from 0 to 1. The two maximum distances are the semi-axes of an elliptical decision boundary, so each
    is the limit when the other distance is 0. Word distance is checked only for documents with at least
    ``min_words_for_common_words`` words.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_class_distance: float = 0.3
    max_word_distance: float = 0.27
    min_words_for_common_words: int = 30


DEFAULT_RULES = QualityRules()


@cache
def _build_char_class_table() -> np.ndarray:
    by_category = {"Ll": "lower", "Lu": "upper", "Lt": "upper"}
    by_major_category = {
        "L": "caseless",
        "M": "caseless",
        "N": "digit",
        "Z": "space",
        "P": "punctuation",
        "S": "symbol",
    }

    @cache
    def get_class_index(category: str) -> int:
        return CHARACTER_CLASSES.index(
            by_category.get(category) or by_major_category.get(category[0], "other")
        )

    table = np.fromiter(
        map(get_class_index, map(unicodedata.category, map(chr, range(0x110000)))),
        np.uint8,
    )
    table[0x09:0x0E] = CHARACTER_CLASSES.index("space")
    table[[*map(ord, SYMBOLS)]] = CHARACTER_CLASSES.index("symbol")
    return table


def _histograms(rows: RaggedArray, bins: np.ndarray, n_bins: int) -> np.ndarray:
    return np.bincount(
        rows.owners * n_bins + bins, minlength=len(rows) * n_bins
    ).reshape(len(rows), n_bins)


def _count_char_classes(code_points: RaggedArray) -> np.ndarray:
    return _histograms(
        code_points,
        _build_char_class_table()[code_points.values],
        len(CHARACTER_CLASSES),
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip surrounding punctuation."""
    return pc.utf8_trim(pc.utf8_lower(words), ".,;:!?¡¿…()\"'«»„“”‘’")


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the bias-corrected Jensen-Shannon distance (base 2) from each row of ``counts`` to ``reference``.

    A sample of size ``n`` from the reference itself has a divergence of about ``(bins - 1) / (8 n ln 2)``, so this
    sampling bias is subtracted.
    """

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    n = np.maximum(counts.sum(axis=1), 1)
    probs = counts / n[:, None]
    divergence = (
        entropy((probs + reference) / 2) - (entropy(probs) + entropy(reference)) / 2
    )
    return np.sqrt(
        np.maximum(divergence - (len(reference) - 1) / (8 * n * np.log(2)), 0)
    )


def fit_references(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    rules: QualityRules = DEFAULT_RULES,
) -> dict[str, LanguageReference]:
    """Fit a reference for each language from exact counts over its documents with at least ``rules.min_words`` words.

    Class shares are medians across documents, so low-quality outliers do not skew the reference. Rows with a null
    language are ignored.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for label, texts in iter_texts_by_label(batches):
            word_ids, vocab = split_words(texts)
            eligible_rows = np.flatnonzero(word_ids.lengths >= max(rules.min_words, 1))
            normalized_vocab = _normalize_words(vocab).dictionary_encode()
            word_counts = np.bincount(
                normalized_vocab.indices.to_numpy()[word_ids.take(eligible_rows).values]
            )
            histograms = {
                "word": (normalized_vocab.dictionary[: len(word_counts)], word_counts),
                "all words": ([""], [word_counts.sum()]),
            }

            class_counts = _count_char_classes(
                RaggedArray.from_code_points(texts.take(eligible_rows).to_pylist())
            )
            quantized_shares = np.rint(
                _SHARE_STEPS * class_counts / class_counts.sum(axis=1, keepdims=True)
            ).astype(np.int64)
            for name, class_shares in zip(
                CHARACTER_CLASSES, quantized_shares.T, strict=True
            ):
                bins, n_docs = np.unique(class_shares, return_counts=True)
                histograms[name] = bins.astype(str).tolist(), n_docs
            for kind, (items, counts) in histograms.items():
                yield pa.repeat(label, len(counts)), pa.repeat(
                    kind, len(counts)
                ), items, counts

    labelled_df = docs.select(
        quoted_col(lang_col).cast("string").alias("label"),
        sanitize_text(text_col).alias("text"),
    )
    counts_df = map_batches(
        labelled_df.where("label IS NOT NULL"),
        count_features,
        "label string, kind string, item string, n bigint",
    )
    # The top-k limit only applies to words. Every other count gets its own grouping key, so it is always kept.
    keyed_counts_df = counts_df.selectExpr("*", "IF(kind = 'word', NULL, item) AS cell")
    rows_per_label = COMMON_WORDS + 1 + len(CHARACTER_CLASSES) * (_SHARE_STEPS + 1)
    histograms_by_label = defaultdict(lambda: defaultdict(dict))
    for row in top_k_per_label(
        keyed_counts_df, COMMON_WORDS, "kind", "cell", rows_per_label=rows_per_label
    ):
        histograms_by_label[row.label][row.kind][row.item] = row.n

    def build_reference(histograms: Mapping[str, dict[str, int]]) -> LanguageReference:
        medians = [
            np.quantile(
                [*map(int, histograms[name])],
                0.5,
                weights=[*histograms[name].values()],
                method="inverted_cdf",
            )
            for name in CHARACTER_CLASSES
        ]
        # Clamp to at least half a quantization step so that rounding never gives a class zero probability.
        class_weights = np.maximum(medians, 0.5)
        words, counts = zip(
            *list(histograms["word"].items())[:COMMON_WORDS], strict=True
        )
        total = histograms["all words"][""]
        return LanguageReference(
            class_weights / class_weights.sum(),
            list(words),
            np.array([*counts, total - sum(counts)]) / total,
        )

    return {
        label: build_reference(histograms)
        for label, histograms in histograms_by_label.items()
    }


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a zero-based integer ID to each distinct ``(left, right)`` pair."""
    return pd.factorize(left << 32 | right)[0]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    line_ids, _ = dictionary_encode_parts(
        lines, pc.not_equal(pc.ascii_ltrim_whitespace(lines.flatten()), "")
    )
    return line_ids.sums(pd.Index(line_ids.owners << 32 | line_ids.values).duplicated())


def _count_repeated_words(word_ids: RaggedArray) -> np.ndarray:
    # IDs are assigned per document, so a window that crosses a document boundary never matches another.
    window_ids = _factorize_pairs(word_ids.owners, word_ids.values)
    width = 1
    while width < REPEAT_WINDOW:
        window_ids = _factorize_pairs(window_ids[:-width], window_ids[width:])
        width = 2 * width
    is_repeated = np.bincount(window_ids)[window_ids] > 1
    in_repeated_window = np.zeros(len(word_ids.values), bool)
    for shift in range(REPEAT_WINDOW):
        in_repeated_window[shift : shift + len(is_repeated)] |= is_repeated
    return word_ids.sums(in_repeated_window)


def _evaluate_batch(
    texts: pa.Array, references: Mapping[str, LanguageReference], rules: QualityRules
) -> Columns:
    word_ids, vocab = split_words(texts)
    code_points = RaggedArray.from_code_points(texts.to_pylist())
    n_words = word_ids.lengths
    n_repeat_words = _count_repeated_words(word_ids)
    word_chars = code_points.sums(
        (code_points.values != 0x20)
        & ((code_points.values < 0x09) | (code_points.values > 0x0D))
    )
    n_symbols = code_points.sums(
        np.isin(code_points.values, [*map(ord, SYMBOLS)], kind="sort")
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    base_columns = (
        n_words,
        word_chars,
        n_symbols,
        _count_duplicate_lines(texts),
        n_repeat_words,
        base_failed,
    )
    if not references:
        return *base_columns, ~base_failed, *[[None] * len(texts)] * 3

    class_counts = _count_char_classes(code_points)
    normalized_vocab = _normalize_words(vocab)
    class_distances, word_distances = np.empty((2, len(references), len(texts)))
    for lang_idx, reference in enumerate(references.values()):
        bins = (
            pc.index_in(normalized_vocab, pa.array(reference.words))
            .fill_null(len(reference.words))
            .to_numpy()
        )
        word_counts = _histograms(
            word_ids, bins[word_ids.values], len(reference.word_shares)
        )
        class_distances[lang_idx] = js_distance(class_counts, reference.class_shares)
        word_distances[lang_idx] = js_distance(word_counts, reference.word_shares)

    masked_word_distances = word_distances * (
        n_words >= rules.min_words_for_common_words
    )
    within_limits = (
        np.hypot(
            class_distances / rules.max_class_distance,
            masked_word_distances / rules.max_word_distance,
        )
        <= 1
    )
    nearest = np.argmin(class_distances + word_distances - 2 * within_limits, axis=0)
    doc_idx = np.arange(len(texts))
    lang_columns = (
        np.array(list(references), object)[nearest],
        class_distances[nearest, doc_idx],
        word_distances[nearest, doc_idx],
    )
    return (
        *base_columns,
        ~base_failed & within_limits.any(axis=0),
        *(pa.array(values, mask=n_words == 0) for values in lang_columns),
    )


def evaluate_quality(
    docs: DataFrame,
    references: Mapping[str, LanguageReference],
    text_col: str = "text",
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Add quality metrics and a pass/fail flag, computed over each full text without a shuffle.

    - ``n_words``: number of words.
    - ``word_chars``: number of code points in words.
    - ``n_symbols``: number of characters from ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in ``REPEAT_WINDOW``-word windows that occur more than once.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``kept``: the text passes the base rules and is within the distance limits of at least one language.
    - ``nearest_lang``, ``class_distance``, ``word_distance``: the best-matching language and the distances to it.

    Null text is treated as empty: it fails and has null distances. Without references, only the base rules apply.
    """
    return add_columns(
        docs,
        sanitize_text(text_col),
        lambda: lambda texts: _evaluate_batch(texts, references, rules),
        _QUALITY_SCHEMA,
    )
