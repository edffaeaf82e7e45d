"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Group documents with identical shingle sets and keep the smallest id of each group as its representative.
2. Emit the blocks of each set's sketch as join keys, per size band. Similar sets must share several keys, so each set
   can drop its most frequent ones. The remaining keys define the candidate buckets.
3. Merge buckets that have the same most central member, the *pivot*, into one neighbourhood. Each document is then
   shuffled to a few neighbourhoods instead of hundreds of buckets.
4. Split neighbourhoods into tiles of bounded size. Within each tile, prune pairs by Hamming distance and verify the
   rest against their shingle sets.

Candidate pairs are never materialized as rows, and bucket sizes are not capped. Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, xxhash64

from platewatch.functions.sql import aliased_columns
from platewatch.llm.parity_sketches import (
    BANDS,
    JaccardThreshold,
    block_keys,
    fingerprint,
    shingle_sets,
    find_similar_pairs,
)
from platewatch.llm.tasks import (
    Columns,
    quoted_col,
    map_batches,
    with_shuffle_hash_hint,
    sanitize_text,
)
from platewatch.operators.components import connected_components
from platewatch.operators.skew import salted_join
from platewatch.runtime import materialize_as_table, session_defaults

# Target number of shingles per neighbourhood slice. A tile consists of one or two slices.
SLICE_SHINGLES = 2**17
# Minimum load per set, in shingles. This also bounds the number of documents in a slice.
_MIN_LOAD = 256


def _materialize(df: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """Materialize an intermediate result as a table in the shared directory and clean up its shuffle files."""
    with session_defaults(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize_as_table(df, expected_rows)


def _signatures(
    texts_df: DataFrame, width: int, threshold: JaccardThreshold
) -> DataFrame:
    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], width))
            sizes = [len(shingles) for shingles in sets]
            yield batch["id"], sizes, [*map(threshold.certain_matches, sizes)], [
                *map(fingerprint, sets)
            ]

    return map_batches(
        texts_df,
        compute_signatures,
        "id bigint, size bigint, certain_matches bigint, fingerprint binary",
    )


def _find_shared_blocks(
    texts_df: DataFrame, width: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return ``key`` and ``id`` for the sketch blocks that occur more than once."""

    def emit_block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            batch = batch.sort_by([("id", "descending")])
            docs = zip(
                batch["id"].to_pylist(), shingle_sets(batch["text"], width), strict=True
            )
            distinct = {
                fingerprint(shingles): (doc_id, shingles)
                for doc_id, shingles in docs
                if len(shingles)
            }.values()
            if distinct:
                keys_per_doc = [
                    block_keys(shingles, threshold) for _, shingles in distinct
                ]
                keys = pd.Index(np.concatenate(keys_per_doc))
                ids = np.repeat(
                    [doc_id for doc_id, _ in distinct],
                    [len(doc_keys) for doc_keys in keys_per_doc],
                )
                yield keys.to_numpy(), ids, keys.duplicated(keep=False).astype(
                    np.int8
                ) + keys.duplicated()

    # ``company`` is 0 for a key that is unique in its batch, 1 for the first occurrence of a duplicate and 2 for later
    # ones. Later ones are known to be shared and are salted, so a hot key adds only one row per batch to its window.
    return (
        map_batches(
            texts_df.where("id IS NOT NULL"),
            emit_block_keys,
            "key bigint, id bigint, company tinyint",
        )
        .selectExpr(
            "key", "id", "company > 0 AS shared", "IF(company = 2, id, NULL) AS salt"
        )
        .selectExpr(
            "key",
            "id",
            "shared OR count(*) OVER (PARTITION BY key, salt) > 1 AS shared",
        )
        .where("shared")
        .drop("shared")
    )


def _build_neighbourhoods(
    shared_blocks_df: DataFrame, representatives_df: DataFrame, n_blocks: int
) -> DataFrame:
    """Return ``pivot``, ``id`` and ``load`` per neighbourhood member. Every similar pair shares a neighbourhood."""
    blocks_df = _materialize(shared_blocks_df.join(representatives_df, "id"), n_blocks)
    key_counts_df = (
        blocks_df.groupBy("key")
        .agg(*aliased_columns(n_docs="count(*)"))
        .where("n_docs > 1")
    )
    band_window = f"PARTITION BY id, key & {BANDS - 1}"
    # Prefix filtering: of the blocks a similar pair is guaranteed to share, both sets keep at least the rarest.
    buckets_df = _materialize(
        salted_join(blocks_df, key_counts_df, ["key"], row_key="id")
        .selectExpr(
            "key",
            "id",
            "size",
            f"row_number() OVER ({band_window} ORDER BY n_docs DESC, key) >= certain_matches AS needed",
            f"sum(n_docs) OVER ({band_window}) AS centrality",
        )
        .where("needed"),
        n_blocks,
    )
    pivots_df = buckets_df.groupBy("key").agg(
        *aliased_columns(pivot="max_by(id, (centrality, id))", n_docs="count(*)")
    )
    members_df = salted_join(
        buckets_df, pivots_df.where("n_docs > 1"), ["key"], row_key="id"
    )
    return _materialize(
        members_df.groupBy("pivot", "id").agg(
            *aliased_columns(load=f"greatest(max(size), {_MIN_LOAD})")
        ),
        n_blocks,
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``similarity``.

    Only ASCII letters are lowercased. A text shorter than ``width`` words yields a single shingle. Null texts and
    texts without words have an empty set and never match; rows with a null id never match either. Ids are integers,
    and rows that share an id are treated as one document with the matches of all its texts.
    """

    docs: DataFrame
    width: int = 5
    similarity: float = 0.8
    doc_id: str = "doc_id"
    text: str = "text"
    slice_shingles: int = SLICE_SHINGLES

    @cached_property
    def _texts(self) -> DataFrame:
        return self.docs.select(
            quoted_col(self.doc_id).cast("bigint").alias("id"),
            sanitize_text(self.text).alias("text"),
        )

    @cached_property
    def _signatures(self) -> DataFrame:
        return _materialize(
            _signatures(self._texts, self.width, JaccardThreshold.of(self.similarity))
        )

    @cached_property
    def _n_blocks(self) -> int:
        """Estimated number of blocks across all documents, used as an upper bound on the rows later steps write."""
        return self._signatures.selectExpr("coalesce(sum(1 + size DIV 4), 0)").first()[
            0
        ]

    @cached_property
    def _classes(self) -> DataFrame:
        eligible_df = self._signatures.where("size > 0 AND id IS NOT NULL")
        classes_df = eligible_df.groupBy("fingerprint", "size", "certain_matches").agg(
            *aliased_columns(id="min(id)")
        )
        return _materialize(classes_df, self._n_blocks)

    @cached_property
    def _members(self) -> DataFrame:
        shared_blocks_df = _find_shared_blocks(
            self._texts, self.width, JaccardThreshold.of(self.similarity)
        )
        return _build_neighbourhoods(
            shared_blocks_df, self._classes.drop("fingerprint"), self._n_blocks
        )

    @cached_property
    def _member_texts(self) -> DataFrame:
        member_ids_df = with_shuffle_hash_hint(self._members.select("id").distinct())
        return _materialize(
            self._texts.join(member_ids_df, "id", "left_semi"), self._n_blocks
        )

    def _sliced(self, members_df: DataFrame, **loads: str) -> DataFrame:
        """Add a column per load expression with the number of slices it requires in the member's neighbourhood."""
        slice_exprs = {
            name: f"ceil(sum({load}) / {self.slice_shingles})"
            for name, load in loads.items()
        }
        return salted_join(
            members_df,
            members_df.groupBy("pivot").agg(*aliased_columns(**slice_exprs)),
            ["pivot"],
            row_key="id",
        )

    def _tiles(self, members_df: DataFrame, is_open: str) -> DataFrame:
        """Replicate members so that each one matching ``is_open`` shares a ``tile`` with each of its neighbours."""
        slice_expr = f"IF({is_open}, pmod(xxhash64(id), n_open), n_open + pmod(xxhash64(id), n_settled))"
        return (
            self._sliced(
                members_df,
                n_open=f"IF({is_open}, load, 0)",
                n_settled=f"IF({is_open}, 0, load)",
            )
            .selectExpr(
                "*",
                f"{slice_expr} AS own",
                f"explode(sequence(0, n_open + IF({is_open}, n_settled, 0) - 1)) AS met",
            )
            .where("own != met OR n_open + n_settled = 1")
            .selectExpr(
                *members_df.columns,
                "shiftleft(least(own, met), 32) + greatest(own, met) AS tile",
            )
        )

    def _connect(self, tiled_df: DataFrame) -> DataFrame:
        """Assign one ``root`` to each connected component within a tile, using the pivot if it is in the component."""
        width = self.width
        threshold = JaccardThreshold.of(self.similarity)

        def merge_components(tile: pa.Table) -> pa.Table:
            pivot = tile["pivot"][0].as_py()
            roots = tile["root"].to_numpy().copy()
            sets = list(shingle_sets(tile["text"].combine_chunks(), width))
            for i, j, _ in find_similar_pairs(sets, roots, threshold):
                target, source = (j, i) if roots[j] == pivot else (i, j)
                roots[roots == roots[source]] = roots[target]
            return tile.select(["pivot", "tile", "id", "load"]).append_column(
                "root", pa.array(roots)
            )

        tiles = tiled_df.join(self._member_texts, "id").groupBy("pivot", "tile")
        return tiles.applyInArrow(
            merge_components,
            "pivot bigint, tile bigint, id bigint, load bigint, root bigint",
        )

    def _spanning_edges(self) -> DataFrame:
        """Return edges ``(a, b)`` between representatives with the same connected components as the similarity graph.

        The first pass compares members within each slice and against the pivot, which resolves a dense cluster of any
        size in linear time. Only members not yet connected to their pivot are then compared with the other slices.
        """
        slices_df = self._sliced(self._members, n_slices="load").selectExpr(
            *self._members.columns,
            "id AS root",
            # Tile 0 holds a neighbourhood that fits in a single slice.
            "explode(CASE WHEN n_slices = 1 THEN array(0L) WHEN id = pivot THEN sequence(1, n_slices) "
            "ELSE array(1 + pmod(xxhash64(id), n_slices)) END) AS tile",
        )
        intra_slice_df = _materialize(self._connect(slices_df), self._n_blocks)
        multi_slice_members_df = intra_slice_df.where(
            "tile = 1 OR (tile > 1 AND id != pivot)"
        ).drop("tile")
        cross_slice_df = self._connect(
            self._tiles(multi_slice_members_df, is_open="root != pivot")
        )
        return (
            intra_slice_df.union(cross_slice_df)
            .where("id != root")
            .selectExpr("id AS a", "root AS b")
        )

    def membership(self) -> DataFrame:
        """Map each ``doc_id`` that has words to its ``representative``, the smallest id with the same shingle set."""
        classes_df = self._classes.selectExpr("fingerprint", "id AS representative")
        members_df = salted_join(
            self._signatures.where("id IS NOT NULL"),
            classes_df,
            ["fingerprint"],
            row_key="id",
        )
        return members_df.selectExpr("id AS doc_id", "representative")

    def pairs(self) -> DataFrame:
        """Return all similar pairs of representatives, ``a`` < ``b``, with their ``similarity``."""
        width = self.width
        threshold = JaccardThreshold.of(self.similarity)
        pair_type = pa.struct(
            {"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()}
        )

        def find_tile_pairs(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("id")
            ids = tile["id"].to_numpy()
            sets = list(shingle_sets(tile["text"].combine_chunks(), width))
            matches = [
                (ids[i], ids[j], score)
                for i, j, score in find_similar_pairs(sets, ids, threshold)
            ]
            return pa.Table.from_struct_array(pa.array(matches, pair_type))

        tiles = (
            self._tiles(self._members, is_open="true")
            .join(self._member_texts, "id")
            .groupBy("pivot", "tile")
        )
        return tiles.applyInArrow(
            find_tile_pairs, "a bigint, b bigint, similarity double"
        ).distinct()

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the component) for every row."""
        duplicate_edges_df = (
            self.membership().where("doc_id != representative").toDF("a", "b")
        )
        components_df = connected_components(
            self._spanning_edges().union(duplicate_edges_df).distinct(), self._n_blocks
        )
        min_ids_df = components_df.groupBy("component").agg(
            *aliased_columns(component_id="min(node)")
        )
        labels_df = salted_join(
            components_df, min_ids_df, ["component"], row_key="node"
        ).selectExpr("node AS id", "component_id")
        return self._signatures.join(labels_df, "id", "left").selectExpr(
            "id AS doc_id",
            "size AS n_shingles",
            "coalesce(component_id, id) AS component_id",
        )

    def deduplicated(self) -> DataFrame:
        """Deduplicate ``docs``, keeping one row with the smallest id per component and all rows with a null id."""
        canonical_ids_df = (
            self.components().where("doc_id = component_id").selectExpr("doc_id AS id")
        )
        keyed_df = self.docs.select(
            struct("*").alias("row"),
            quoted_col(self.doc_id).cast("bigint").alias("id"),
            xxhash64(quoted_col(self.text)).alias("tie"),
        )
        deduplicated_df = (
            keyed_df.join(with_shuffle_hash_hint(canonical_ids_df), "id", "left_semi")
            .selectExpr(
                "row", "row_number() OVER (PARTITION BY id ORDER BY tie) AS copy"
            )
            .where("copy = 1")
        )
        return deduplicated_df.select("row.*").union(
            keyed_df.where("id IS NULL").select("row.*")
        )
