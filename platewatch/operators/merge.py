"""Normalize flat records into new rows for the four store tables.

The merge is insert-only: the first record per key (lowest ``file_name``, then ``row_id``) is kept and existing rows
are never updated. Every new row retains its source ``file_name``, so merging files in one batch gives the same
result as merging them sequentially.

By default a visit key containing a null matches nothing, as in a SQL unique constraint: such a visit is inserted once
per file and gets no violation links. With ``null_safe``, nulls compare as equal and the merge is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from platewatch.functions.dates import visit_month
from platewatch.functions.sql import all_not_null, literal, aliased_columns
from platewatch.operators.coercion import coerce_coordinates
from platewatch.operators.skew import first_per_key
from platewatch.schemas import (
    FILE_ORDER_COLUMNS,
    INSPECTION_VIOLATIONS,
    RESTAURANT_FIELDS,
    RESTAURANTS,
    VIOLATION_FIELDS,
    VIOLATIONS,
    INSPECTION_FIELDS,
    INSPECTION_KEY,
    TableSpec,
)

# Default high-water mark for a store that has no record date yet.
EMPTY_STORE_CURSOR = date(2000, 1, 1)

HAS_COMPLETE_KEY = all_not_null(INSPECTION_KEY)

# Each task assigns ids from its own range of 2**33, so 2**52 ids are enough for half a million tasks.
_ID_RANGE_BITS = 52
_JOIN_KEY_ALIASES = {f"_other_{name}": name for name in INSPECTION_KEY}


def high_water_mark(
    inspections_df: DataFrame, fallback: date = EMPTY_STORE_CURSOR
) -> DataFrame:
    """Return one row whose ``cursor`` is the latest stored ``record_date``, or ``fallback`` if there is none."""
    return inspections_df.selectExpr(
        f"coalesce(max(record_date), {literal(fallback)}) AS cursor"
    )


def _get_new_unique_rows(
    source_df: DataFrame, target_df: DataFrame, table: TableSpec, fields: Sequence[str]
) -> DataFrame:
    keys = list(table.unique_key)
    deduped_df = first_per_key(
        source_df.filter(all_not_null(keys)).selectExpr(*fields, *FILE_ORDER_COLUMNS),
        keys,
        FILE_ORDER_COLUMNS,
    )
    return deduped_df.join(target_df.select(*keys), keys, "left_anti")


def new_restaurants(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the first row for each permit not in ``target_df``. Nulls are not filled from later rows."""
    return coerce_coordinates(
        _get_new_unique_rows(source_df, target_df, RESTAURANTS, RESTAURANT_FIELDS)
    )


def new_violations(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the first description for each violation code not in ``target_df``.

    Duplicates are aggregated first to reduce the number of rows to sort.
    """
    first_row_expr = "IF(bool_or(row_id IS NULL), NULL, min(row_id))"
    descriptions_df = source_df.groupBy(*VIOLATION_FIELDS, "file_name").agg(
        *aliased_columns(row_id=first_row_expr)
    )
    return _get_new_unique_rows(
        descriptions_df, target_df, VIOLATIONS, VIOLATION_FIELDS
    )


def _visit_join_condition(null_safe: bool) -> Column:
    equality_op = "<=>" if null_safe else "="
    return expr(
        " AND ".join(
            f"{name} {equality_op} {alias}" for alias, name in _JOIN_KEY_ALIASES.items()
        )
    )


def _join_visit_ids(
    df: DataFrame, inspections_df: DataFrame, how: str, null_safe: bool
) -> DataFrame:
    """Join on the visit key to look up ``inspection_id``, the lowest stored id for that key."""
    ids_df = inspections_df.groupBy(*aliased_columns(**_JOIN_KEY_ALIASES)).agg(
        *aliased_columns(inspection_id="min(id)")
    )
    return df.join(ids_df, _visit_join_condition(null_safe), how).drop(
        *_JOIN_KEY_ALIASES
    )


def exclude_loaded_visits(visits_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Drop visits already loaded from the same file. The key comparison is always null-safe."""
    loaded_df = target_df.select(
        *aliased_columns(**_JOIN_KEY_ALIASES, _other_file="file_name")
    ).distinct()
    return visits_df.join(
        loaded_df,
        _visit_join_condition(null_safe=True) & expr("file_name = _other_file"),
        "left_anti",
    )


def new_inspections(
    source_df: DataFrame, target_df: DataFrame, null_safe: bool = False
) -> DataFrame:
    """The first row of each visit that is not stored, still without an id."""
    null_key_scope = (
        "CAST(NULL AS STRING)"
        if null_safe
        else f"IF({HAS_COMPLETE_KEY}, NULL, file_name)"
    )
    visits_df = source_df.selectExpr(
        *INSPECTION_FIELDS, *FILE_ORDER_COLUMNS, f"{null_key_scope} AS _apart"
    )
    deduped_df = first_per_key(
        visits_df, [*INSPECTION_KEY, "_apart"], FILE_ORDER_COLUMNS
    ).drop("_apart")
    return _join_visit_ids(deduped_df, target_df, "left_anti", null_safe)


def deduplicate_citations(source_df: DataFrame) -> DataFrame:
    """Keep the first row per visit and violation code, with the group's row count as ``source_rows``."""
    citations_df = source_df.filter("violation_code IS NOT NULL").select(
        *INSPECTION_KEY, *VIOLATION_FIELDS, *FILE_ORDER_COLUMNS
    )
    return first_per_key(
        citations_df,
        [*INSPECTION_KEY, "violation_code"],
        FILE_ORDER_COLUMNS,
        source_rows="count(*)",
    )


def resolve_citations(
    citations_df: DataFrame, inspections_df: DataFrame, null_safe: bool = False
) -> DataFrame:
    """Replace the visit key with ``visit_month`` and ``inspection_id``. The id is null for unmatched visits."""
    return _join_visit_ids(citations_df, inspections_df, "left", null_safe).select(
        *INSPECTION_VIOLATIONS.unique_key,
        "source_rows",
        *FILE_ORDER_COLUMNS,
        *aliased_columns(visit_month=visit_month("inspection_date")),
    )


def new_links(citations_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the resolved citations that have no link in ``target_df``. Ids are assigned later."""
    keys = list(INSPECTION_VIOLATIONS.unique_key)
    return citations_df.filter("inspection_id IS NOT NULL").join(
        target_df.select(*keys).distinct(), keys, "left_anti"
    )


def find_free_id_offset(used_ids_df: DataFrame, max_id: int) -> int:
    """Return ``max_id``, or the start of an unused id range if a load could overflow and such a range exists."""
    if max_id < 2**63 - 2**_ID_RANGE_BITS:
        return max_id
    used_ranges = set(
        used_ids_df.toDF("id")
        .selectExpr(f"collect_set(shiftright(id, {_ID_RANGE_BITS}))")
        .first()[0]
    )
    free_ranges = set(range(2 ** (63 - _ID_RANGE_BITS))) - used_ranges
    return min(free_ranges) << _ID_RANGE_BITS if free_ranges else max_id


def used_visit_ids(inspections_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return all visit ids in use, including those of orphaned links, which a new visit would otherwise inherit."""
    return inspections_df.select("id").union(links_df.select("inspection_id"))
