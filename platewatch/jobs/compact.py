"""Compact a store fragmented by many loads into a single load, partitioned by visit month."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from platewatch.jobs.load import VerificationError
from platewatch.runtime import run_concurrently
from platewatch.schemas import INSPECTION_VIOLATIONS, STORE_TABLES, TableSpec
from platewatch.sources.store import LOAD_LOG, PendingRewrite, Store, with_visit_months

logger = logging.getLogger(__name__)

_TABLES = (*STORE_TABLES, LOAD_LOG)


class CompactionResult(NamedTuple):
    """A table's file counts before and after compaction, and the superseded folders that need manual cleanup."""

    table_name: str
    files_before: int
    files_after: int
    leftovers: list[str]


def _checksum(df: DataFrame) -> Row:
    """Return the row count and an order-independent checksum. ``xxhash64`` skips nulls, so null flags are hashed too."""
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in df.columns)
    return df.selectExpr(
        "count(*)", f"sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(38, 0)))"
    ).first()


def compact_store(store: Store) -> list[CompactionResult]:
    """Compact all loads into a single load with the same rows, including the load log.

    The new files are verified and then committed with a single marker, so readers see each row exactly once even if
    the job is interrupted. Superseded folders are deleted only after the commit, and only if this run wrote them.
    Older folders may still be in use by readers, so they are reported as ``leftovers``.
    """
    rewrite = PendingRewrite(store)
    old_loads = rewrite.base.loads

    def compact_table(table: TableSpec) -> tuple[int, int]:
        df = store.read_traced(table, old_loads)
        rewrite.append(
            table,
            (
                with_visit_months(df, rewrite.before.inspections)
                if table is INSPECTION_VIOLATIONS
                else df
            ),
        )
        original_df = store.read(table, old_loads)
        compacted_df = store.read(table, [rewrite.id])
        if _checksum(original_df) != _checksum(compacted_df):
            raise VerificationError(
                f"the compacted {table.name} differs from the original"
            )
        return len(original_df.inputFiles()), len(compacted_df.inputFiles())

    file_counts = run_concurrently(
        store.spark, *(partial(compact_table, table) for table in _TABLES)
    )
    rewrite.commit()

    superseded_dirs = {f"load={load_id.partition('/')[0]}" for load_id in old_loads}
    results = []
    for table, counts in zip(_TABLES, file_counts, strict=True):
        folder = store.table_folder(table)
        retained_dirs = [
            name
            for name in sorted(superseded_dirs & set(folder.children()))
            if not folder.remove_own(name)
        ]
        results.append(
            CompactionResult(
                table.name,
                *counts,
                [f"{folder.uri()}/{name}" for name in retained_dirs],
            )
        )
        logger.info("%s: %d files before, %d after; no longer needed: %s", *results[-1])
    return results
