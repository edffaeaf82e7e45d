"""Skew-resistant per-key operations that stay parallel when one key holds a large share of all rows.

A window partitioned by permit or by file would send a hot key to a single task. These functions produce the same
results by aggregating before the shuffle or by splitting the key into slices.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from platewatch.functions.sql import column_map, aliased_columns, quoted
from platewatch.runtime import is_auto_broadcastable, materialize

# Lower bound on the target slice size when splitting a key.
MIN_SLICE_ROWS = 5000
MAX_SLICES_PER_DAY = 1024

# Approximate number of rows sampled per minimum-size slice when estimating key sizes.
_SAMPLES_PER_SLICE = 50


def _select_row_per_key(
    agg_function: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregations: dict[str, str],
) -> DataFrame:
    value_columns = ", ".join(quoted(name) for name in df.columns if name not in keys)
    # Build the structs before aggregating so they are copied as one block of bytes rather than field by field.
    packed_df = df.selectExpr(
        "*",
        f"struct({value_columns}) AS _candidate",
        f"struct({', '.join(order_by)}) AS _standing",
    )
    row_expr = f"{agg_function}(_candidate, _standing)"
    return (
        packed_df.groupBy(*keys)
        .agg(*aliased_columns(_chosen=row_expr, **aggregations))
        .select(*keys, "_chosen.*", *aggregations)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregations: str
) -> DataFrame:
    """Return the first row per key by ``order_by`` (ascending, nulls first), plus any per-key ``aggregations``."""
    return _select_row_per_key("min_by", df, keys, order_by, aggregations)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregations: str
) -> DataFrame:
    """Return the last row per key by ``order_by`` (ascending, nulls first), plus any per-key ``aggregations``."""
    return _select_row_per_key("max_by", df, keys, order_by, aggregations)


def _slice_count_expr(
    facts: DataFrame, key_hash_expr: str, min_slice_rows: int
) -> str | None:
    """Build a SQL expression for the number of slices per key, or return ``None`` if no key needs splitting.

    A slice should fill at most a quarter of an average shuffle partition, so fewer than four keys per partition can
    need splitting. Slice counts are powers of two, which limits the expression to a few set lookups.
    """
    samples_per_slice = min(_SAMPLES_PER_SLICE, min_slice_rows)
    max_hot_keys = 4 * int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_df = facts.selectExpr(f"{key_hash_expr} AS key").sample(
        samples_per_slice / min_slice_rows, seed=0
    )
    top_keys_df = (
        sample_df.rollup("key")
        .count()
        .filter(f"count > {samples_per_slice}")
        .orderBy(desc("count"))
        .limit(max_hot_keys + 1)
    )
    key_counts = dict(top_keys_df.collect())
    slice_size = max(samples_per_slice, key_counts.pop(None, 0) / max_hot_keys)

    keys_by_slice_count = defaultdict(list)
    for key, count in key_counts.items():
        if count > slice_size:
            keys_by_slice_count[2 ** math.ceil(math.log2(count / slice_size))].append(
                f"{key}L"
            )
    cases = [
        f"WHEN {key_hash_expr} IN ({', '.join(keys)}) THEN {slice_count}"
        for slice_count, keys in keys_by_slice_count.items()
    ]
    return f"CASE {' '.join(cases)} ELSE 1 END" if cases else None


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_key: str,
    how: str = "inner",
    min_slice_rows: int = MIN_SLICE_ROWS,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``facts`` with a hash of ``row_key``.

    One pass over the join keys detects the hot keys, and only their lookup rows are replicated. Detection affects only
    the salting, so the result is the same if a hot key is missed. It is skipped if Spark broadcasts the lookup.
    If ``facts`` is expensive to compute, pass the source table of its keys as ``probe`` to sample that instead.

    Adaptive query execution alone is not enough, because it splits a skewed join only when both sides come directly
    from a shuffle and nothing relies on the join's partitioning.
    """
    keys, dtypes = list(keys), dict(facts.dtypes)
    key_hash_expr = (
        "xxhash64("
        + ", ".join(f"CAST({quoted(key)} AS {dtypes[key]})" for key in keys)
        + ")"
    )
    key_source_df = facts if probe is None else probe
    salt_count_expr = (
        None
        if is_auto_broadcastable(lookup)
        else _slice_count_expr(key_source_df, key_hash_expr, min_slice_rows)
    )
    if salt_count_expr is None:
        return facts.join(lookup, keys, how)
    salted_facts = facts.selectExpr(
        "*", f"pmod(hash({row_key}), {salt_count_expr}) AS _salt"
    )
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS _salt"
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def with_lag(
    df: DataFrame,
    key: str,
    date_col: str,
    id_col: str,
    value_expr: str,
    block: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Add ``previous``, the lag of ``value_expr`` per key, ordered by ``date_col`` and the unique integer ``id_col``.

    The lag is first computed within each slice, which covers one day and one range of ids. A second window over only
    the first row of each slice then fills in the last value of the preceding slice. A range spans ``block`` ids, or
    more if sparse ids would otherwise put every row in its own slice.
    """
    min_width_expr = f"max({id_col}) DIV {MAX_SLICES_PER_DAY} - min({id_col}) DIV {MAX_SLICES_PER_DAY}"
    slice_width = df.selectExpr(f"greatest({block}, {min_width_expr})").first()[0]
    slice_window = f"PARTITION BY {key}, _slice ORDER BY {id_col}"
    boundary_window = (
        f"PARTITION BY {key}, IF(_opens, NULL, _slice) ORDER BY {date_col}, {id_col}"
    )
    return (
        df.withColumns(
            column_map(
                _slice=f"struct({date_col}, {id_col} DIV {slice_width})",
                _value=value_expr,
            )
        )
        .withColumns(
            column_map(
                _opens=f"row_number() OVER ({slice_window}) = 1",
                _before=f"lag(_value) OVER ({slice_window})",
                _closing=f"last(_value) OVER ({slice_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
            )
        )
        .select(
            *df.columns,
            *aliased_columns(
                previous=f"IF(_opens, lag(_closing) OVER ({boundary_window}), _before)"
            ),
        )
    )


def with_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each of a few large groups. ``order_by`` must not produce ties.

    Rows are range-partitioned and sorted across all tasks, and keep that order. Each partition looks up its offset
    within a group in a broadcast table, which has at most one row per partition plus one per group.
    """
    sorted_df = materialize(
        df.repartitionByRange(group_col, *map(expr, order_by))
        .sortWithinPartitions(group_col, *map(expr, order_by))
        .selectExpr(
            "*",
            "spark_partition_id() AS _run",
            "monotonically_increasing_id() AS _index",
        )
    )
    offsets_df = (
        sorted_df.groupBy(group_col, "_run")
        .agg(*aliased_columns(size="count(*)", opening="min(_index)"))
        .selectExpr(
            group_col,
            "_run",
            f"sum(size) OVER (PARTITION BY {group_col} ORDER BY _run) - size - opening AS _shift",
        )
    )
    return sorted_df.join(broadcast(offsets_df), [group_col, "_run"]).selectExpr(
        f"_index + _shift + 1 AS {output_col}", *df.columns
    )
