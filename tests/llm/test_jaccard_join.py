"""Tests that the sketch-based Jaccard join exactly matches a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import string
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from platewatch.llm import queries
from platewatch.llm.jaccard_join import JaccardJoin
from platewatch.llm.parity_sketches import (
    BANDS,
    JaccardThreshold,
    block_keys,
    shingle_sets,
)
from tests.llm.samples import make_df, in_order, make_documents_df, words

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def build_shingles(text: str | None, width: int) -> frozenset:
    tokens = words((text or "").translate(ASCII_LOWERCASE_MAP))
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def find_similar_pairs(
    sets: list[frozenset], similarity: float
) -> dict[tuple[int, int], float]:
    threshold, pairs = Fraction(str(similarity)), {}
    for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2):
        if (
            set_a
            and min(len(set_a), len(set_b))
            >= similarity * max(len(set_a), len(set_b)) - 1
        ):
            overlap = len(set_a & set_b)
            if overlap >= threshold * (len(set_a) + len(set_b) - overlap):
                pairs[a, b] = overlap / len(set_a | set_b)
    return pairs


def components(sets: list[frozenset], similarity: float) -> list[tuple[int, int]]:
    labels = list(range(len(sets)))
    for a, b in find_similar_pairs(sets, similarity):
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return list(zip(map(len, sets), labels))


def generate_near_duplicates(
    rng: random.Random, length: int, count: int, drifting: bool = False
) -> list[str]:
    """Generate mutated or truncated copies of a random text. With ``drifting``, each derives from the previous copy."""
    base_tokens = [f"w{rng.randrange(5000)}" for _ in range(length)]
    texts = []
    for _ in range(count):
        tokens = base_tokens[
            : len(base_tokens) - (not drifting) * rng.randrange(length // 5 + 1)
        ]
        for _ in range(rng.randrange(length // 40 + 2)):
            tokens[rng.randrange(len(tokens))] = f"v{rng.randrange(5000)}"
        texts.append(" ".join(tokens))
        base_tokens = tokens if drifting else base_tokens
    return texts


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.9, 1.0])
def test_similar_sets_share_guaranteed_number_of_block_keys(similarity):
    rng = random.Random(1)
    threshold = JaccardThreshold.of(similarity)
    for length in (*range(1, 40), 66, 130, 280, 1100):
        texts = generate_near_duplicates(rng, length, 12)
        sets = list(shingle_sets(pa.array(texts), 1))
        for a, b in find_similar_pairs(
            [build_shingles(text, 1) for text in texts], similarity
        ):
            sizes = len(sets[a]), len(sets[b])
            shared_keys = set(block_keys(sets[a], threshold)) & set(
                block_keys(sets[b], threshold)
            )
            band_matches = sum(
                key % BANDS == min(sizes).bit_length() for key in shared_keys
            )
            assert band_matches >= threshold.certain_matches(max(sizes))


def test_finds_all_pairs_when_groups_span_many_tiles(spark):
    rng = random.Random(2)
    shared_prefix = generate_near_duplicates(rng, 70, 1)[0]
    texts = [
        *(
            text
            for length in (1, 3, 6, 9, 20, 36, 68, 70)
            for text in generate_near_duplicates(rng, length, 10)
        ),
        *generate_near_duplicates(rng, 140, 150),
        *generate_near_duplicates(rng, 200, 40, drifting=True),
        *(
            f"{shared_prefix} {generate_near_duplicates(rng, rng.randrange(1, 40), 1)[0]}"
            for _ in range(60)
        ),
        *[
            None,
            None,
            "",
            " \n",
            "Same WORDS",
            "same\twords ",
            "É",
            "é",
            "a " * 300_000,
            "a a a a a",
        ],
    ]
    rng.shuffle(texts)
    sets = [build_shingles(text, 5) for text in texts]
    join = JaccardJoin(
        make_documents_df(spark, texts, "id", "size", "component_id"),
        slice_shingles=4000,
    )

    assert in_order(join.components(), "n_shingles", "component_id") == components(
        sets, 0.8
    )
    representatives = {
        doc_id: sets.index(shingles) for doc_id, shingles in enumerate(sets) if shingles
    }
    assert dict(join.membership().collect()) == representatives
    expected_pairs = {
        pair: score
        for pair, score in find_similar_pairs(sets, 0.8).items()
        if set(pair) <= set(representatives.values())
    }
    assert sorted(join.pairs().collect()) == sorted(
        (*pair, score) for pair, score in expected_pairs.items()
    )


def test_corpus_near_duplicate_groups_match_brute_force(
    spark, sample_dir, sample_texts
):
    expected = components([build_shingles(text, 3) for text in sample_texts], 0.9)
    assert (
        in_order(
            queries.near_duplicate_groups(spark, sample_dir),
            "n_shingles",
            "component_id",
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (2, "a b", 0),
        (1, "A B", 1),
        (1, "A B", 1),
        (None, "a b", 2),
        (None, "a b", 3),
        (3, None, 4),
        (4, None, 5),
    ]
    deduplicated_df = JaccardJoin(
        make_df(spark, "doc_id int, text string, row int", rows)
    ).deduplicated()
    assert sorted(deduplicated_df.collect(), key=lambda row: row.row) == [
        rows[1],
        *rows[3:],
    ]
