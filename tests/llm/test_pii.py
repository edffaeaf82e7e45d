"""Tests for regex-based and model-based PII detection and redaction. All data is synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from platewatch.llm import boosted_trees, pii
from platewatch.llm.pii_examples import generate_synthetic_examples
from tests.comparison import get_physical_plan
from tests.llm.samples import EDGE_CASE_TEXTS, make_df, in_order, make_documents_df


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value: str) -> bool:
    weighted_digits = (
        digit * (1 + index % 2) for index, digit in enumerate(reversed(digits(value)))
    )
    return sum(term - 9 * (term > 9) for term in weighted_digits) % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}

REDACTIONS = {
    "﻿🙂 write to ann@example.org or 10.0.0.1, thanks": "﻿🙂 write to [EMAIL] or [IP], thanks",
    "éloïse.9@example.org": "[EMAIL]",
    "reach bob [at] example [dot] org today": "reach [EMAIL] today",
    "ring (212) 555-0147 now": "ring [PHONE] now",
    "Tel: 030 5550123": "Tel: [PHONE]",
    "then +1 (826) 555-0181 192.0.2.204 and": "then [PHONE] [IP] and",
    "both 7536784127813051 4111111111111111 here": "both 7536784127813051 [CARD] here",
    "pay GB82 WEST 1234 5698 7654 32 soon": "pay [IBAN] soon",
    "my SSN is 123-45-6789.": "my SSN is [SSN].",
    'a token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" b': 'a token = "[SECRET]" b',
    "she was born 14/03/1985 in": "she was born [BIRTHDATE] in",
    "from 2001:db8::8a2e:7334 came": "from [IP] came",
}
NON_PII_TEXTS = [
    "order 7536784127813051 was shipped on 14/03/2021 at 12:30:45",
    "the number 9807915762804491 is long",
    "commit 04dbebab91ab85687d33eeaaf9ac699e1188f962 fixes it",
    "Licensed under the Apache License, Version 2.0. ISBN 978-3-16-148410-0",
    "build 300.1.2.999 has 1234567890 bytes; note: something",
]


@pytest.fixture(scope="module")
def model(spark):
    return pii.default_span_model(spark)


def find_base_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in BASE_DETECTORS.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_regex_reference(spark, model, sample_texts):
    rng = random.Random(0)
    fragments = [
        *"ab..@@+-_ (()0011259🙂é\n",
        "a@b.c",
        "1.2.3.4",
        "0255",
        "256",
        "4111 1111 1111 1111",
        "+1 212 555 0147",
    ]
    texts = [
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)),
        *sample_texts,
    ]
    detected_df = pii.find_personal_data(
        make_documents_df(spark, texts, "spans", "value", "found"), model
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(detected_df))
    for text, (spans,) in zip(texts, in_order(detected_df, "spans")):
        assert [
            (span["kind"], span["start"], span["stop"])
            for span in spans
            if span["base"]
        ] == find_base_spans(text), text


def test_redacts_pii_and_preserves_other_text(spark, model):
    long_runs = [
        "1" * 300_000,
        "1 " * 100_000,
        "a" * 300_000 + " @",
        "1." * 2 + "9" * 100_000,
    ]
    large_pii_cases = {
        "é a@b.org " * 20_000: "é [EMAIL] " * 20_000,
        "a@b" + ".c" * 100_000: "[EMAIL]",
    }
    expected = (
        REDACTIONS
        | large_pii_cases
        | {text: text for text in (*NON_PII_TEXTS, *EDGE_CASE_TEXTS, *long_runs)}
    )
    docs = make_documents_df(spark, expected, "spans", "original", "wide")
    redacted_df = pii.redact(docs, model)
    assert redacted_df.columns == docs.columns
    assert [text for (text,) in in_order(redacted_df, "text")] == list(
        expected.values()
    )


def test_held_out_precision_and_recall(spark, model):
    examples = generate_synthetic_examples(spark, 1500, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = pii.find_personal_data(examples, model).collect()
    predicted = {
        (row_index, *span[:3])
        for row_index, row in enumerate(rows)
        for span in row.spans
    }
    ground_truth = {
        (row_index, *span) for row_index, row in enumerate(rows) for span in row.truth
    }
    assert len(predicted & ground_truth) >= 0.95 * max(
        len(predicted), len(ground_truth)
    )


def test_compiled_sql_scores_match_tree_predictions(spark):
    features = np.random.default_rng(0).normal(size=(400, 3))
    labels = (features[:, 0] > 0) ^ (features[:, 1] > 0.5)
    trees = boosted_trees.fit(features, labels)
    scores = boosted_trees.predict(trees, features)
    assert (
        (scores >= boosted_trees.calibrated_threshold(scores, labels, 0.5)) == labels
    ).all()
    features_df = make_df(
        spark, "doc_id int, x array<double>", enumerate(features.tolist())
    )
    scored_df = features_df.selectExpr(
        "doc_id", f"{boosted_trees.to_sql(trees, 'x')} AS score"
    )
    assert [score for (score,) in in_order(scored_df, "score")] == pytest.approx(scores)
