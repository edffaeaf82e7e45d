"""Approximate maximum inner product search (MIPS) using multi-index hashing.

A vector's binary code is the signs of its coordinates after a learned rotation (Gong and Lazebnik, "Iterative
quantization", 2011), so the Hamming distance between two codes tracks the angle between their vectors. Codes are split
into substrings, each with its own hash table. If two codes differ in few bits, at least one substring differs in very
few, so probing the buckets near the query's substrings finds *every* code within a Hamming radius (Norouzi, Punjani and
Fleet, "Fast search in Hamming space with multi-index hashing", 2012). Candidates are ranked by exact inner product.

The index is hash-partitioned by id into shards, and the queries into blocks. A task searches one shard for one block.
Neither side is broadcast, and frequently duplicated vectors do not skew the partitions. Closer neighbours give a
smaller search radius, so the query scans fewer rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, size, xxhash64

from platewatch.functions.sql import aliased_columns
from platewatch.llm.ragged import RaggedArray
from platewatch.llm.tasks import add_columns, quoted_col
from platewatch.runtime import materialize_as_table

NUM_SUBSTRINGS = 10
SUBSTRING_BITS = 12
CODE_BITS = NUM_SUBSTRINGS * SUBSTRING_BITS

SHARD_ROWS = 16_384
QUERIES_PER_BLOCK = 2_048
# Maximum sample size for fitting the rotation. It does not limit how many vectors are indexed.
TRAINING_ROWS = 5_000

_ROTATION_ITERATIONS = 20
_SUBSTRING_VALUES = np.arange(2**SUBSTRING_BITS)
_FLIP_MASKS_BY_DISTANCE = [
    _SUBSTRING_VALUES[np.bitwise_count(_SUBSTRING_VALUES) == distance]
    for distance in range(SUBSTRING_BITS + 1)
]
_TABLE_OFFSETS = np.arange(NUM_SUBSTRINGS) << SUBSTRING_BITS
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Row indices within a shard and their scores.
type _Scored = tuple[np.ndarray, np.ndarray]


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _fit_rotation(sample: np.ndarray) -> np.ndarray:
    """Fit a rotation by iterative quantization: alternately compute the binary codes and refit the rotation to them."""

    def orthogonalize(matrix: np.ndarray) -> np.ndarray:
        u, _, vh = np.linalg.svd(matrix, full_matrices=False)
        return u @ vh

    scaled = sample / np.abs(sample).max(axis=1, keepdims=True)
    normalized = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    normalized -= normalized.mean(axis=0)
    rotation = orthogonalize(
        np.random.default_rng(0).normal(size=(sample.shape[1], CODE_BITS))
    )
    for _ in range(_ROTATION_ITERATIONS):
        # Add the previous rotation to preserve directions that the sample does not span.
        rotation = orthogonalize(
            normalized.T @ np.sign(normalized @ rotation) + rotation
        )
    return rotation


def _hash_to_substrings(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    bits = (vectors @ rotation > 0).reshape(-1, NUM_SUBSTRINGS, SUBSTRING_BITS)
    return (bits @ (1 << np.arange(SUBSTRING_BITS))).astype(np.int16)


def _pack_codes(codes: np.ndarray) -> np.ndarray:
    """Pack each code into two 64-bit words for fast Hamming distance computation."""
    halves = codes.reshape(-1, 2, NUM_SUBSTRINGS // 2)
    return np.ascontiguousarray(
        (halves @ (1 << SUBSTRING_BITS * np.arange(NUM_SUBSTRINGS // 2))).T
    ).view(np.uint64)


def _top_k(rows: np.ndarray, scores: np.ndarray, k: int) -> _Scored:
    """Return the top ``k`` rows and scores by descending score, breaking ties by lowest row index."""
    if len(rows) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        rows = rows[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


class SubstringTables:
    """One hash table per code substring, mapping substring values to row indices."""

    def __init__(self, codes: np.ndarray) -> None:
        self._words = _pack_codes(codes)
        buckets = (codes + _TABLE_OFFSETS).ravel()
        bucket_sizes = np.bincount(buckets, minlength=NUM_SUBSTRINGS << SUBSTRING_BITS)
        self._rows = RaggedArray.from_lengths(
            np.argsort(buckets) // NUM_SUBSTRINGS, bucket_sizes
        )

    def within(
        self, code: np.ndarray, get_radius: Callable[[], int]
    ) -> Iterator[np.ndarray]:
        """Yield all rows within Hamming distance ``get_radius()`` of ``code`` in batches, roughly nearest first.

        The radius may shrink between batches. A code within ``NUM_SUBSTRINGS * f + t`` bits is within ``f`` bits in one
        of the first ``t + 1`` substrings, or within ``f - 1`` bits in another.
        """
        packed_code = _pack_codes(code)
        unvisited = np.ones(self._words.shape[1], bool)
        for n_flips, flip_masks in enumerate(_FLIP_MASKS_BY_DISTANCE):
            n_tables = get_radius() - NUM_SUBSTRINGS * n_flips + 1
            if n_tables <= 0:
                return
            is_candidate = np.zeros_like(unvisited)
            is_candidate[
                self._rows.take(
                    ((code + _TABLE_OFFSETS)[:n_tables, None] ^ flip_masks).ravel()
                ).values
            ] = True
            rows = np.flatnonzero(is_candidate & unvisited)
            unvisited[rows] = False
            low_distances, high_distances = np.bitwise_count(
                self._words.take(rows, axis=1) ^ packed_code
            )
            yield rows[low_distances + high_distances <= get_radius()]


class _Shard:
    """An in-memory index shard whose rows are sorted by id."""

    def __init__(self, rows: pa.Table) -> None:
        self.ids = rows["id"].to_numpy()
        self.vectors = _to_matrix(rows["vector"])
        self.tables = SubstringTables(_to_matrix(rows["code"]))
        self.longest = np.linalg.norm(self.vectors, axis=1).max()

    def scored(self, rows: np.ndarray, query_id: int, query: np.ndarray) -> _Scored:
        """Score ``rows`` by inner product with the query, excluding the query's own id.

        Unlike a matrix product, ``einsum`` sums every row in the same order, so identical vectors tie exactly.
        """
        rows = rows[self.ids[rows] != query_id]
        return rows, np.einsum("ij,j->i", self.vectors.take(rows, axis=0), query)

    def search(
        self, query_id: int, query: np.ndarray, code: np.ndarray, k: int, margin: float
    ) -> _Scored:
        """Return the approximate top ``k`` rows and scores for one query.

        The current k-th best score bounds the angle of any better match, and that angle sets the Hamming radius.
        """
        max_score = float(np.linalg.norm(query) * self.longest)
        rows, scores, radius = np.empty(0, np.int64), np.empty(0), CODE_BITS
        for candidates in self.tables.within(code, lambda: radius):
            candidates, candidate_scores = self.scored(candidates, query_id, query)
            rows, scores = _top_k(
                np.concatenate((rows, candidates)),
                np.concatenate((scores, candidate_scores)),
                k,
            )
            if len(rows) == k and 0 < max_score < math.inf:
                flip_prob = (
                    math.acos(max(-1.0, min(1.0, scores[-1] / max_score))) / math.pi
                )
                mean_distance = CODE_BITS * flip_prob
                radius = min(
                    radius,
                    math.ceil(
                        mean_distance
                        + margin * math.sqrt(mean_distance * (1 - flip_prob))
                    ),
                )
        return rows, scores


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    all_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    return (
        df.select(
            quoted_col(id_col).cast("bigint").alias("id"),
            quoted_col(vector_col).cast("array<double>").alias("vector"),
        )
        .filter(f"id IS NOT NULL AND {all_finite} AND exists(vector, x -> x != 0)")
        .groupBy("id")
        .agg(*aliased_columns(vector="min(vector)"))
    )


def _encode_vectors(vectors_df: DataFrame, rotation: np.ndarray) -> DataFrame:
    """Materialise the vectors that match the rotation's dimension, adding ``code`` as an array of substrings."""

    def compute_codes(vectors: pa.Array) -> list[pa.Array]:
        return [
            pa.FixedSizeListArray.from_arrays(
                _hash_to_substrings(_to_matrix(vectors), rotation).ravel(),
                NUM_SUBSTRINGS,
            )
        ]

    valid_df = vectors_df.filter(f"size(vector) = {len(rotation)}")
    return materialize_as_table(
        add_columns(
            valid_df, col("vector"), lambda: compute_codes, "code array<smallint>"
        )
    )


@dataclass(frozen=True)
class HashIndex:
    """A vector index: its ``rows`` (``id``, ``vector``, ``code``) and the ``rotation`` used to compute the codes.

    Index and query rows are dropped if the id is null, or if the vector is null, all zeros or has a null or non-finite
    component. Vectors must also have the most common dimension in the indexed data. Rows are deduplicated by id,
    keeping the lexicographically smallest vector.
    """

    rows: DataFrame
    rotation: np.ndarray
    shard_rows: int = SHARD_ROWS
    block_queries: int = QUERIES_PER_BLOCK

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        training_rows: int = TRAINING_ROWS,
    ) -> HashIndex:
        vectors_df = materialize_as_table(_select_valid_vectors(df, id_col, vector_col))
        dim_counts_df = vectors_df.groupBy(size("vector").alias("length")).count()
        dim, n_vectors = dim_counts_df.orderBy(desc("count"), "length").first() or (
            1,
            0,
        )
        sampled_df = vectors_df.filter(
            f"size(vector) = {dim} AND pmod(xxhash64(id), {max(n_vectors, 1)}) < {training_rows}"
        )
        sample = (
            sampled_df.orderBy(xxhash64("id")).limit(training_rows).toArrow()["vector"]
        )
        rotation = _fit_rotation(
            _to_matrix(sample) if len(sample) else np.ones((1, dim))
        )
        return cls(_encode_vectors(vectors_df, rotation), rotation)

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        margin: float = 0.75,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score`` for each query's approximate top ``k``.

        Self-matches are excluded by id, and ties are broken by lowest id. If there are fewer than ``k`` rows, all are
        returned. The search radius extends ``margin`` standard deviations beyond the expected Hamming distance of the
        k-th neighbour. The default gives about 98% recall on random vectors; use ``recall`` to evaluate other data.
        """

        def search_shard(
            shard: _Shard, query_id: int, query: np.ndarray, code: np.ndarray
        ) -> _Scored:
            return shard.search(query_id, query, code, k, margin)

        return self._top(
            _select_valid_vectors(queries_df, id_col, vector_col), k, search_shard
        )

    def exact_search(
        self,
        queries_df: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return each query's exact top ``k`` by brute force, in the same format as ``search``."""

        def search_shard(
            shard: _Shard, query_id: int, query: np.ndarray, _: np.ndarray
        ) -> _Scored:
            return _top_k(*shard.scored(np.arange(len(shard.ids)), query_id, query), k)

        return self._top(
            _select_valid_vectors(queries_df, id_col, vector_col), k, search_shard
        )

    def _top(
        self, queries_df: DataFrame, k: int, search_shard: Callable[..., _Scored]
    ) -> DataFrame:
        queries_df = _encode_vectors(queries_df, self.rotation)
        n_shards = max(math.ceil(self.rows.count() / self.shard_rows), 1)
        n_blocks = max(math.ceil(queries_df.count() / self.block_queries), 1)

        def search_cogroup(rows: pa.Table, block: pa.Table) -> pa.Table:
            if not (len(rows) and len(block)):
                return _HITS_SCHEMA.empty_table()
            shard = _Shard(rows.sort_by("id"))
            query_ids = block["id"].to_numpy()
            queries = zip(
                query_ids,
                _to_matrix(block["vector"]),
                _to_matrix(block["code"]),
                strict=True,
            )
            hit_rows, scores = zip(
                *(search_shard(shard, *query) for query in queries), strict=True
            )
            hit_query_ids = np.repeat(
                query_ids, [len(top_rows) for top_rows in hit_rows]
            )
            return pa.table(
                [
                    hit_query_ids,
                    shard.ids[np.concatenate(hit_rows)],
                    np.concatenate(scores),
                ],
                schema=_HITS_SCHEMA,
            )

        def bucket_and_replicate(
            df: DataFrame,
            bucket_col: str,
            n_buckets: int,
            replica_col: str,
            n_replicas: int,
        ) -> DataFrame:
            key_exprs = (
                f"INT(pmod(xxhash64(id), {n_buckets})) AS {bucket_col}",
                f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
            )
            return df.selectExpr("*", *key_exprs)

        shards = bucket_and_replicate(
            self.rows, "shard", n_shards, "block", n_blocks
        ).groupBy("shard", "block")
        blocks = bucket_and_replicate(
            queries_df, "block", n_blocks, "shard", n_shards
        ).groupBy("shard", "block")
        rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return (
            shards.cogroup(blocks)
            .applyInArrow(
                search_cogroup, "query_id bigint, vec_id bigint, score double"
            )
            .selectExpr("query_id", rank_expr, "vec_id", "score")
            .filter(f"rank <= {k}")
        )


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours present in ``approx_df``, or 1 if ``exact_df`` is empty."""
    joined_df = exact_df.select("query_id", "vec_id").join(
        approx_df, ["query_id", "vec_id"], "left"
    )
    return joined_df.selectExpr(
        "coalesce(try_divide(count(rank), count(*)), 1D)"
    ).first()[0]
