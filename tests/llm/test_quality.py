"""Test quality metrics against a pure-Python implementation and filter decisions against held-out labels."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from platewatch.llm.quality import (
    CHARACTER_CLASSES,
    COMMON_WORDS,
    fit_references,
    js_distance,
    evaluate_quality,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_df,
    in_order,
    generate_random_texts,
    make_documents_df,
    words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.fixture(scope="module")
def references(documents):
    return fit_references(documents)


def compute_expected_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_python_implementation(spark, references, sample_texts):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(300),
        *["a b c d"] * 9,
        *["a " * 8] * 2,
        "a " * 9,
        "<#>\n<#>\n \n \n",
        *sample_texts,
    ]
    quality_df = evaluate_quality(
        make_documents_df(spark, texts, "kept", "n_words"), references
    )
    assert in_order(quality_df, *METRIC_COLUMNS) == [
        compute_expected_metrics(text) for text in texts
    ]


def test_rejects_low_quality_and_keeps_clean_documents(
    documents, references, sample_dir
):
    decisions = in_order(evaluate_quality(documents, references), "base_failed", "kept")
    assert (True, True) not in decisions
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    labeled_decisions = [
        (row["quality"], decisions[row["doc_id"]][1])
        for row in labels
        if not decisions[row["doc_id"]][0]
    ]
    assert (
        np.mean([is_kept for is_clean, is_kept in labeled_decisions if is_clean])
        >= 0.99
    )
    assert (
        np.mean([is_kept for is_clean, is_kept in labeled_decisions if not is_clean])
        <= 0.05
    )


def test_reference_contains_most_frequent_words_and_median_class_shares(spark):
    # 101 texts, each with a different uppercase ratio, so there are more distinct ratios than common words.
    vocabulary = [first + second for first in "abcdefgh" for second in "abcdefgh"]
    texts = [
        " ".join([*vocabulary[: 20 + i % 45], "X" * (5 + 3 * i)]) for i in range(101)
    ]
    docs = make_df(
        spark, "text string, lang string", [(text, "xx") for text in texts]
    ).repartition(5)
    reference = fit_references(docs)["xx"]

    word_counts = Counter(word.lower() for text in texts for word in words(text))
    assert reference.words == vocabulary[:COMMON_WORDS]
    assert reference.word_shares[:-1] == pytest.approx(
        [word_counts[word] / word_counts.total() for word in reference.words]
    )
    shares = dict(zip(CHARACTER_CLASSES, reference.class_shares))
    upper_median, space_median = (
        np.median([text.count(character) / len(text) for text in texts])
        for character in "X "
    )
    assert shares["upper"] / shares["space"] == pytest.approx(
        upper_median / space_median, rel=0.01
    )


def test_js_distance_of_identical_and_disjoint_distributions():
    counts = np.array([[10**9, 10**9, 0], [0, 0, 10**9], [0, 0, 0]])
    assert js_distance(counts, np.array([0.5, 0.5, 0]))[:2] == pytest.approx(
        [0, 1], abs=1e-6
    )


def test_only_base_rules_apply_without_references(spark):
    valid_text = " ".join(f"word{i}" for i in range(30))
    docs = make_df(
        spark,
        "doc_id int, text string, lang string",
        [(0, valid_text, None), (1, "short", "en"), (2, None, "en")],
    )
    assert fit_references(docs) == {}
    assert in_order(evaluate_quality(docs, {}), "kept", "word_distance") == [
        (True, None),
        (False, None),
        (False, None),
    ]
