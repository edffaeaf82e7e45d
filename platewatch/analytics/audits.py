"""Data integrity checks for the store and reconciliation against its input files."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from platewatch.functions.grades import grade_for_score, normalize_grade
from platewatch.functions.sql import literals, aliased_columns
from platewatch.operators.merge import HAS_COMPLETE_KEY, high_water_mark
from platewatch.operators.skew import last_per_key, salted_join
from platewatch.schemas import (
    FIELDS,
    FILE_ORDER_COLUMNS,
    INSPECTIONS,
    INSPECTION_VIOLATIONS,
    RESTAURANTS,
    STORE_TABLES,
    INSPECTION_KEY,
    TableSpec,
)
from platewatch.sources.tables import StoreTables

# Restaurant attributes that can change between source extracts.
CHANGEABLE_FIELDS = (
    "dba",
    "boro",
    "building",
    "street",
    "zipcode",
    "phone",
    "cuisine_description",
)

_LATEST_ROW_ORDER = ("record_date", *FILE_ORDER_COLUMNS)


def _find_duplicate_rows(df: DataFrame, table: TableSpec) -> DataFrame:
    """Return all rows except the one with the lowest id per key. Joining on the unique id avoids skew from hot keys."""
    return df.join(
        df.groupBy(*table.unique_key).agg(*aliased_columns(id="min(id)")).select("id"),
        "id",
        "left_anti",
    )


def _find_orphan_rows(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Return the rows whose ``foreign_key`` has no match in the first column of ``parent_df``."""
    return salted_join(
        child_df,
        parent_df.selectExpr(f"{parent_df.columns[0]} AS {foreign_key}"),
        [foreign_key],
        row_key="id",
        how="left_anti",
    )


def _get_links_with_code(tables: StoreTables) -> DataFrame:
    return tables.links.filter("violation_code IS NOT NULL")


# Maps each check name to the table it validates and a function that returns the failing rows.
INTEGRITY_CHECKS: dict[str, tuple[TableSpec, Callable[[StoreTables], DataFrame]]] = {
    "inspection_without_restaurant": (
        INSPECTIONS,
        lambda t: _find_orphan_rows(t.inspections, "camis", t.restaurants),
    ),
    "inspection_null_key": (
        INSPECTIONS,
        lambda t: t.inspections.filter(f"NOT {HAS_COMPLETE_KEY}"),
    ),
    "inspection_repeated_key": (
        INSPECTIONS,
        lambda t: _find_duplicate_rows(t.inspections, INSPECTIONS),
    ),
    "link_without_inspection": (
        INSPECTION_VIOLATIONS,
        lambda t: _find_orphan_rows(t.links, "inspection_id", t.inspections),
    ),
    "link_null_code": (
        INSPECTION_VIOLATIONS,
        lambda t: t.links.filter("violation_code IS NULL"),
    ),
    "link_unknown_code": (
        INSPECTION_VIOLATIONS,
        lambda t: _find_orphan_rows(
            _get_links_with_code(t), "violation_code", t.violations
        ),
    ),
    "link_repeated_pair": (
        INSPECTION_VIOLATIONS,
        lambda t: _find_duplicate_rows(_get_links_with_code(t), INSPECTION_VIOLATIONS),
    ),
    "restaurant_without_inspection": (
        RESTAURANTS,
        lambda t: t.restaurants.join(
            t.inspections.select("camis").distinct(), "camis", "left_anti"
        ),
    ),
}


def find_integrity_failures(tables: StoreTables) -> DataFrame:
    """Return one row per check and failing row, with its id (``camis`` for restaurants) as ``row_key``.

    Parquet enforces neither unique nor foreign keys, so these checks take the place of database constraints.
    """
    failure_dfs = [
        check_fn(tables).selectExpr(
            f"'{name}' AS check_name",
            f"CAST({table.schema.names[0]} AS STRING) AS row_key",
        )
        for name, (table, check_fn) in INTEGRITY_CHECKS.items()
    ]
    return reduce(DataFrame.union, failure_dfs)


def summarize_integrity_checks(
    tables: StoreTables, failures_df: DataFrame
) -> DataFrame:
    """Return one row per check with the counts of checked and failing rows."""
    count_dfs = [failures_df.selectExpr("check_name", "0L AS checked", "1L AS bad")]
    for table in (RESTAURANTS, INSPECTIONS, INSPECTION_VIOLATIONS):
        check_names = literals(
            name
            for name, (checked_table, _) in INTEGRITY_CHECKS.items()
            if checked_table is table
        )
        count_dfs.append(
            tables.read(table)
            .selectExpr("count(*) AS n")
            .selectExpr(f"explode(array({check_names}))", "n", "0L")
        )
    return (
        reduce(DataFrame.union, count_dfs)
        .groupBy("check_name")
        .agg(
            *aliased_columns(
                checked_rows="sum(checked)", bad_rows="sum(bad)", passed="sum(bad) = 0"
            )
        )
    )


def describe_columns(tables: StoreTables) -> DataFrame:
    """Return one row per store column with its position, data type, required flag and non-null count."""

    def describe_table(table: TableSpec) -> DataFrame:
        df = tables.read(table)
        column_structs = ", ".join(
            f"""struct('{field.name}' AS column_name, {position} AS position,
                '{field.dataType.simpleString()}' AS data_type,
                {field.name in table.required} AS required, count({field.name}) AS filled_rows)"""
            for position, field in enumerate(df.schema, start=1)
        )
        return df.selectExpr(f"array({column_structs}) AS columns").selectExpr(
            f"'{table.name}' AS table_name", "inline(columns)"
        )

    return reduce(DataFrame.union, map(describe_table, STORE_TABLES))


def profile_columns(tables: StoreTables) -> DataFrame:
    """Return row, null and distinct counts and total text length per store column, for validating copies."""

    def unpivot_table(table: TableSpec) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', CAST({f'unix_micros({name})' if data_type == 'timestamp' else name} AS STRING)"
            for name, data_type in (
                (field.name, field.dataType.simpleString()) for field in table.schema
            )
        )
        stack_expr = f"stack({len(table.schema)}, {stack_args}) AS (column_name, value)"
        return tables.read(table).selectExpr(
            f"'{table.name}' AS table_name", stack_expr
        )

    stats_df = (
        reduce(DataFrame.union, map(unpivot_table, STORE_TABLES))
        .groupBy("table_name", "column_name", "value")
        .agg(*aliased_columns(n="count(*)"))
        .groupBy("table_name", "column_name")
        .agg(
            *aliased_columns(
                cells="sum(n)",
                nulls="sum(n) FILTER (WHERE value IS NULL)",
                kinds="count(value)",
                length="sum(n * length(value))",
            )
        )
    )
    schema_values = ", ".join(
        f"('{table.name}', '{field.name}', {field.dataType == StringType()})"
        for table in STORE_TABLES
        for field in table.schema
    )
    columns_df = stats_df.sparkSession.sql(
        f"SELECT * FROM VALUES {schema_values} AS columns(table_name, column_name, is_text)"
    )
    return columns_df.join(stats_df, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        *aliased_columns(
            row_count="coalesce(cells, 0)",
            null_count="coalesce(nulls, 0)",
            distinct_count="coalesce(kinds, 0)",
            total_length="IF(is_text, coalesce(length, 0), NULL)",
        ),
    )


def flatten(tables: StoreTables) -> DataFrame:
    """Denormalize the store into one row per link, or one row for an inspection without links.

    ``location`` is omitted because it is not stored. Inspections without links first get a placeholder link, so the
    wide join can be an inner join. It can then be salted for inspections with many links, just as the restaurant
    join is salted for restaurants with many inspections.
    """
    inspections_df = tables.inspections.withColumnRenamed("id", "inspection_id")
    links_df = tables.links.selectExpr(
        "inspection_id", "id AS link_id", "violation_code"
    )
    linked_ids_df = links_df.select("inspection_id").distinct()
    unlinked_ids_df = inspections_df.select("inspection_id").join(
        linked_ids_df, "inspection_id", "left_anti"
    )
    joined_df = salted_join(
        links_df.unionByName(unlinked_ids_df, allowMissingColumns=True),
        salted_join(
            inspections_df, tables.restaurants, ["camis"], row_key="inspection_id"
        ),
        ["inspection_id"],
        row_key="link_id",
        probe=links_df,
    )
    enriched_df = salted_join(
        joined_df,
        tables.violations,
        ["violation_code"],
        row_key="inspection_id, link_id",
        how="left",
        probe=links_df,
    )
    return enriched_df.selectExpr(
        "inspection_id", "link_id", *(name for name in FIELDS if name != "location")
    )


def grade_score_agreement(inspections_df: DataFrame) -> DataFrame:
    """Cross-tabulate recorded and score-implied grades to show how reliably missing grades can be inferred."""
    grade_cols = aliased_columns(
        recorded_grade=f"coalesce(nullif({normalize_grade('grade')}, ''), 'none')",
        implied_grade=f"coalesce({grade_for_score('score')}, 'none')",
    )
    counts_df = inspections_df.groupBy(*grade_cols).agg(
        *aliased_columns(inspections="count(*)")
    )
    return counts_df.selectExpr(
        "*", "inspections / sum(inspections) OVER (PARTITION BY implied_grade) AS share"
    )


def reconcile_files(cleaned_df: DataFrame, tables: StoreTables) -> DataFrame:
    """Count each cleaned file's rows by load status.

    A row is ``stored``, ``pending`` for the next incremental load, ``missed`` because it was published at or before
    the high-water mark, or has a ``null_key`` that can never match.
    """
    key_cols = list(INSPECTION_KEY)
    inspections_df = tables.inspections.filter(HAS_COMPLETE_KEY).selectExpr(
        *key_cols, "id AS inspection_id"
    )
    matched_df = salted_join(
        inspections_df,
        cleaned_df.select(*key_cols).distinct(),
        key_cols,
        row_key="inspection_id",
    )
    # Rows without a violation code match the stored inspection; rows with a code match its link for that code.
    finding_expr = "struct(violation_code) AS finding"
    stored_df = (
        salted_join(tables.links, matched_df, ["inspection_id"], row_key="id")
        .unionByName(matched_df, allowMissingColumns=True)
        .selectExpr(*key_cols, finding_expr, "true AS is_stored")
        .distinct()
    )
    status_expr = f"""CASE WHEN NOT {HAS_COMPLETE_KEY} THEN 'null_key' WHEN is_stored THEN 'stored'
        WHEN after_cursor THEN 'pending' ELSE 'missed' END"""
    return (
        cleaned_df.withColumn("cursor", high_water_mark(tables.inspections).scalar())
        .groupBy(
            "file_name",
            *key_cols,
            "violation_code",
            *aliased_columns(after_cursor="record_date > cursor"),
        )
        .agg(*aliased_columns(n="count(*)"))
        .selectExpr("*", finding_expr)
        .join(stored_df, [*key_cols, "finding"], "left")
        .groupBy("file_name", *aliased_columns(status=status_expr))
        .agg(
            *aliased_columns(
                row_count="sum(n)",
                visits=f"count(DISTINCT struct({', '.join(key_cols)}))",
                citations="sum(IF(violation_code IS NULL, 0, n))",
            )
        )
    )


def find_unapplied_restaurant_changes(
    cleaned_df: DataFrame, restaurants_df: DataFrame
) -> DataFrame:
    """Return fields where a stored restaurant differs from its latest cleaned row, since loads are insert-only."""
    latest_df = last_per_key(
        cleaned_df.selectExpr("camis", *CHANGEABLE_FIELDS, *_LATEST_ROW_ORDER),
        ["camis"],
        _LATEST_ROW_ORDER,
    )
    stack_args = ", ".join(
        f"'{name}', stored.{name}, newest.{name}" for name in CHANGEABLE_FIELDS
    )
    return (
        latest_df.alias("newest")
        .join(restaurants_df.alias("stored"), "camis")
        .selectExpr(
            "camis",
            f"stack({len(CHANGEABLE_FIELDS)}, {stack_args}) AS (field, stored_value, new_value)",
            "record_date",
        )
        .filter("new_value IS NOT NULL AND new_value IS DISTINCT FROM stored_value")
    )


def find_unapplied_score_changes(
    cleaned_df: DataFrame, inspections_df: DataFrame
) -> DataFrame:
    """Return stored inspections whose score differs from the latest non-null source score, with a version count."""
    scored_df = cleaned_df.filter(
        f"score IS NOT NULL AND {HAS_COMPLETE_KEY}"
    ).selectExpr(
        *INSPECTION_KEY, "score AS new_score", "grade AS new_grade", *_LATEST_ROW_ORDER
    )
    versions_df = last_per_key(
        scored_df, [*INSPECTION_KEY, "new_score"], _LATEST_ROW_ORDER
    )
    latest_df = last_per_key(
        versions_df, INSPECTION_KEY, _LATEST_ROW_ORDER, versions="count(*)"
    )
    stored_df = inspections_df.filter(HAS_COMPLETE_KEY).selectExpr(
        *INSPECTION_KEY,
        "id AS inspection_id",
        "score AS stored_score",
        "grade AS stored_grade",
    )
    return (
        salted_join(stored_df, latest_df, INSPECTION_KEY, row_key="inspection_id")
        .filter("stored_score IS DISTINCT FROM new_score")
        .selectExpr(
            "inspection_id",
            "camis",
            "stored_score",
            "new_score",
            "stored_grade",
            "new_grade",
            "row_id AS source_row_id",
            "versions",
        )
    )
