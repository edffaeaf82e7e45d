"""Tests for n-gram profile counts and language identification on held-out documents."""

from __future__ import annotations

import zlib
from collections import Counter

from platewatch.llm import language, queries
from platewatch.llm.language import fit_profiles, identify_languages, count_ngrams
from tests.llm.samples import make_df, in_order, make_documents_df


def test_ngram_counts_are_independent_of_block_boundaries(monkeypatch):
    monkeypatch.setattr(language, "_BLOCK_POINTS", 7)
    padded_words = [f" {word} " for word in ("the", "thé", "a", "the", "字字")]
    ngrams = Counter(
        word[start : start + n]
        for word in padded_words
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    del ngrams[" "]
    expected = {
        sum(ord(char) << 21 * index for index, char in enumerate(ngram[::-1])): n
        for ngram, n in ngrams.items()
    }
    assert dict(zip(*count_ngrams("The  THÉ, 12 a-the\n字字"))) == expected


def test_held_out_accuracy(spark, sample_dir, sample_rows):
    predictions = in_order(
        queries.language_predictions(spark, sample_dir),
        "held_out",
        "lang_pred",
        "score",
    )
    expected_held_out = [
        zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1 for row in sample_rows
    ]
    assert [is_held_out for is_held_out, _, _ in predictions] == expected_held_out
    assert all(0 <= score <= 1 for _, _, score in predictions)
    correct = [
        lang == row["lang"]
        for (is_held_out, lang, _), row in zip(predictions, sample_rows)
        if is_held_out
    ]
    assert sum(correct) >= 0.97 * len(correct)


def test_handles_edge_cases_and_ties(spark):
    training_rows = [
        ("abab ab", "y"),
        ("abab ab", "x"),
        ("žuž žu", "z"),
        ("123", "digits"),
        (None, "x"),
        ("qqq", None),
    ]
    profiles = fit_profiles(make_df(spark, "text string, lang string", training_rows))
    assert sorted(profiles) == ["x", "y", "z"]
    docs = make_documents_df(
        spark, [None, "", "12 !? ́", "ABAB ab", "žu " * 400_000, "q"], "score"
    )
    predictions = in_order(identify_languages(docs, profiles), "lang_pred", "score")
    assert predictions[:4] == [("und", 0), ("und", 0), ("und", 0), ("x", 1)]
    assert (predictions[4][0], predictions[5]) == ("z", ("x", 0))
    assert set(in_order(identify_languages(docs, {}), "lang_pred", "score")) == {
        ("und", 0)
    }
