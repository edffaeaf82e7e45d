"""Per-label corpus counts for building small per-language models."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row

from platewatch.functions.sql import aliased_columns

# Models are serialized with every task, so reject columns with too many distinct labels to be language columns.
MAX_LABELS = 500


def iter_texts_by_label(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    """Yield each distinct ``label`` in each batch with its ``text`` values."""
    for batch in batches:
        for label in batch["label"].unique():
            yield label.as_py(), batch["text"].filter(pc.equal(batch["label"], label))


def top_k_per_label(
    counts_df: DataFrame, k: int, *subgroup_cols: str, rows_per_label: int | None = None
) -> list[Row]:
    """Collect the top ``k`` items by total ``n`` per ``label`` and subgroup, sorted by label and rank.

    Ties go to the smaller item. Counts are summed by item and each task keeps a local top ``k``, so a skewed label
    does not bottleneck on a single task. With ``subgroup_cols``, set ``rows_per_label`` to the maximum number of rows
    one label can return across all its subgroups.
    """
    group_cols = ["label", *subgroup_cols]
    ranked_df = (
        counts_df.groupBy(*group_cols, "item")
        .agg(*aliased_columns(n="sum(n)"))
        .filter("n > 0")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY n DESC, item) AS rank",
        )
    )
    rows = (
        ranked_df.filter(f"rank <= {k}")
        .limit(MAX_LABELS * (rows_per_label or k) + 1)
        .collect()
    )
    if len({row.label for row in rows}) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} distinct labels")
    return sorted(rows, key=lambda row: (row.label, row.rank))
