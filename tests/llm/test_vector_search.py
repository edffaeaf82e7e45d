"""Test that probing finds every code within the Hamming radius, and check search recall against brute force."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from platewatch.llm import queries
from platewatch.llm.vector_search import (
    SUBSTRING_BITS,
    NUM_SUBSTRINGS,
    HashIndex,
    SubstringTables,
    recall,
)
from tests.llm.samples import make_df

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_top_k(
    vectors: np.ndarray, step: int, k: int
) -> dict[tuple[int, int], float]:
    top_k_scores = {}
    for query_id in range(0, len(vectors), step):
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ]
        top_k_scores |= {
            (query_id, vec_id): scores[vec_id] for vec_id in ranked_ids[:k]
        }
    return top_k_scores


@pytest.mark.parametrize("radius", [0, 9, 10, 25, 47, 60, 120])
def test_probing_finds_every_code_within_hamming_radius(radius):
    rng = np.random.default_rng(0)
    bit_flips = rng.random((3000, NUM_SUBSTRINGS, SUBSTRING_BITS)) < rng.random(
        (3000, 1, 1)
    )
    query = rng.integers(2**SUBSTRING_BITS, size=NUM_SUBSTRINGS)
    tables = SubstringTables(query ^ bit_flips @ (1 << np.arange(SUBSTRING_BITS)))
    matches = np.concatenate(list(tables.within(query, lambda: radius)))
    assert sorted(matches) == list(np.flatnonzero(bit_flips.sum(axis=(1, 2)) <= radius))


def test_recall_on_sample_embeddings(spark, sample_dir):
    vectors = np.array(
        pq.read_table(f"{sample_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    exact = brute_force_top_k(vectors, 20, 20)
    approximate = queries.nearest_embeddings(spark, sample_dir).collect()
    assert len(approximate) == len(exact)
    assert sum((row.query_id, row.vec_id) in exact for row in approximate) >= 0.9 * len(
        exact
    )
    assert all(
        row.score
        == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id], abs=1e-12)
        for row in approximate
    )


def test_recall_across_shards_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (
        (rng.normal(size=(3000, 24)) + 0.5) * rng.lognormal(0, 0.4, (3000, 1))
    ).astype(np.float32)
    vectors[rng.random(3000) < 1 / 3] = vectors[1]
    df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    index = replace(HashIndex.build(df), shard_rows=700, block_queries=25)
    query_df = df.filter("vec_id % 50 = 0")
    exact_df = index.exact_search(query_df, 10)
    assert {(row.query_id, row.vec_id) for row in exact_df.collect()} == set(
        brute_force_top_k(vectors, 50, 10)
    )
    assert recall(index.search(query_df, 10), exact_df) >= 0.9


def test_search_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [(0, [1, 0]), (0, [1, 0]), (3, [2, 5]), (2, [2, 7]), (1, [-1, 0])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("-inf"), 1],
        [1, 2, 3],
    ]
    df = make_df(
        spark, SCHEMA, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 1])]
    )
    df = df.selectExpr("*", "1 AS id", "2 AS code")
    neighbors_df = HashIndex.build(df).search(df.filter("vec_id NOT IN (1, 2, 3)"), 20)
    assert sorted(neighbors_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]
