"""Tests that source mixing meets its target sizes, samples without length bias and uses no Python UDFs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from platewatch.llm import queries
from platewatch.llm.mixing import fixed_weights, mix_sources, plan_mix
from tests.comparison import get_physical_plan
from tests.llm.samples import make_df, words

SCHEMA = "doc_id bigint, source string, text string"


def compute_expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets = {}
    while True:
        size_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(plan: list, rows: list[tuple]) -> None:
    sizes = defaultdict(int)
    plan_by_source = defaultdict(list)
    for _, source, text in rows:
        sizes[source] += len(words(text))
    for row in plan:
        plan_by_source[row.source].append(row)
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc_id, len(words(text))) for doc_id, _, text in rows
    )
    for source, target in compute_expected_targets(sizes).items():
        source_plan = plan_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_plan
        )
        max_group_size = max(
            n * size
            for (_, size), n in Counter(
                (row.doc_id, row.size) for row in source_plan
            ).items()
        )
        assert (
            abs(sum(row.size * row.copies for row in source_plan) - target)
            <= max_group_size / 2 + 1e-6
        )
        assert all(
            (
                abs(row.copies - target / sizes[source]) < 1
                if row.size
                else row.copies == 0
            )
            for row in source_plan
        )


def test_corpus_mix_meets_targets(spark, sample_dir, sample_rows):
    rows = [(row["doc_id"], row["source"], row["text"]) for row in sample_rows]
    assert_meets_targets(queries.source_mix(spark, sample_dir).collect(), rows)


def test_mix_matches_plan_with_edge_cases_and_skewed_source(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)
    sources = ["hot"] * 8 + ["", "Z", "é", "\U0001f642", "�", None]
    rows = [
        (doc_id, rng.choice(sources), "w " * rng.randrange(40))
        for doc_id in range(12_000)
    ]
    rows += [
        (None, "Z", "no id"),
        (1, "mute", None),
        (2, "mute", ""),
        (3, "Z", "long " * 50_000),
    ]
    rows += [(4, "é", "a b")] * 9
    docs = make_df(spark, SCHEMA, rows).selectExpr(
        "*", "'x' AS copies", "'y' AS row", "'z' AS `finger.print`"
    )

    plan = plan_mix(docs, **queries.MIX_CONFIG).collect()
    assert_meets_targets(plan, rows)
    mixed_df = mix_sources(docs.repartition(5), **queries.MIX_CONFIG)
    assert mixed_df.columns == docs.columns
    assert "Python" not in get_physical_plan(mixed_df)
    expected_counts = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, row.source) for row in mixed_df.collect())
        == expected_counts
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    rows = [
        (doc_id, "web", "w " * (1, 10, 100)[doc_id % 3]) for doc_id in range(6000)
    ] + [(-1, "unwanted", "w")]
    plan = plan_mix(
        make_df(spark, SCHEMA, rows), fixed_weights({"web": 1}), total_share=0.3
    )
    rates = {
        (row.source, row.size): row[2]
        for row in plan.groupBy("source", "size").avg("copies").collect()
    }
    assert rates.pop(("unwanted", 1)) == 0
    assert list(rates.values()) == pytest.approx([0.3] * 3, abs=0.035)
