"""Create a repaired copy of a corrupted store, with unique keys and referential integrity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from platewatch.analytics.audits import find_integrity_failures
from platewatch.functions.sql import column_map, aliased_columns
from platewatch.jobs.load import VerificationError
from platewatch.operators.skew import salted_join
from platewatch.runtime import materialize_as_table, run_concurrently
from platewatch.schemas import (
    INSPECTIONS,
    INSPECTION_VIOLATIONS,
    RESTAURANTS,
    VIOLATIONS,
    INSPECTION_KEY,
)
from platewatch.sources.store import Store
from platewatch.sources.tables import StoreTables, save_table

_RETAINED_FILTER = "outcome IN ('kept', 'moved')"
# Integrity audit findings that violate neither key uniqueness nor referential integrity.
_NON_BLOCKING_CHECK_FILTER = (
    "check_name IN ('inspection_null_key', 'restaurant_without_inspection')"
)


def _classify_visits(tables: StoreTables) -> DataFrame:
    """Add ``outcome`` and ``survivor_id``, the lowest id per visit. The struct key makes comparisons null-safe."""
    visits = tables.inspections.selectExpr(
        "*", f"struct({', '.join(INSPECTION_KEY)}) AS visit"
    )
    survivors = (
        visits.groupBy("visit")
        .agg(*aliased_columns(survivor_id="min(id)"))
        .selectExpr("*", "visit.camis")
        .transform(
            salted_join,
            tables.restaurants.select("camis"),
            ["camis"],
            "survivor_id",
            "left_semi",
            probe=visits,
        )
        .drop("camis")
    )
    outcome_expr = "CASE WHEN survivor_id IS NULL THEN 'orphan' WHEN survivor_id < id THEN 'merged' ELSE 'kept' END"
    resolved = salted_join(visits, survivors, ["visit"], row_key="id", how="left")
    return resolved.select(
        *INSPECTIONS.schema.names,
        "survivor_id",
        *aliased_columns(outcome=outcome_expr, code_added="false"),
    )


def _classify_links(tables: StoreTables, visits: DataFrame) -> DataFrame:
    """Add ``outcome``, the ``survivor_id`` of the link's inspection, and whether its violation code must be added."""
    survivors = visits.selectExpr("id AS inspection_id", "survivor_id")
    resolved = materialize_as_table(
        salted_join(
            tables.links, survivors, ["inspection_id"], row_key="id", how="left"
        )
    )
    known_codes = tables.violations.selectExpr("violation_code", "true AS known")
    deduped_links = (
        resolved.filter("survivor_id IS NOT NULL AND violation_code IS NOT NULL")
        .groupBy("survivor_id", "violation_code")
        .agg(*aliased_columns(id="min(id)"))
        .transform(
            salted_join, known_codes, ["violation_code"], "id", "left", probe=resolved
        )
        .selectExpr("id", "known IS NULL AS first_lacks_code")
    )
    outcome_expr = """CASE WHEN survivor_id IS NULL THEN 'orphan' WHEN violation_code IS NULL THEN 'null_code'
        WHEN first_lacks_code IS NULL THEN 'merged' WHEN survivor_id != inspection_id THEN 'moved' ELSE 'kept' END"""
    return resolved.join(deduped_links, "id", "left").select(
        *INSPECTION_VIOLATIONS.schema.names,
        *aliased_columns(
            survivor_id="IF(violation_code IS NULL, NULL, survivor_id)",
            outcome=outcome_expr,
            code_added="first_lacks_code IS TRUE",
        ),
    )


def verify_integrity(tables: StoreTables) -> None:
    """Raise if the tables contain duplicate keys or dangling references."""
    failures = (
        find_integrity_failures(tables)
        .filter(f"NOT {_NON_BLOCKING_CHECK_FILTER}")
        .select("check_name")
    )
    for table in (RESTAURANTS, VIOLATIONS):
        duplicate_keys = (
            tables.read(table).groupBy(*table.unique_key).count().filter("count > 1")
        )
        failures = failures.union(
            duplicate_keys.selectExpr(f"'{table.name}_repeated_key'")
        )
    if failure_counts := dict(failures.groupBy("check_name").count().collect()):
        raise VerificationError(f"keys or references do not hold: {failure_counts}")


def repair_store(tables: StoreTables, output_dir: str) -> DataFrame:
    """Write the repaired tables to a new store at ``<output_dir>/store``, and return each visit's and link's outcome.

    Duplicate visits are merged into the one with the lowest id, and their links are reassigned to it. Missing violation
    codes referenced by links are added to the lookup table. Orphaned rows, links with a null code and duplicates are
    written unchanged to ``<output_dir>/quarantine``.
    """
    spark = tables.inspections.sparkSession
    store = Store(spark, f"{output_dir}/store")
    if store.committed_loads():
        raise ValueError(
            f"{store.root} holds a store already; a repair needs a new place"
        )
    visits = materialize_as_table(_classify_visits(tables))
    links = materialize_as_table(_classify_links(tables, visits))
    classified = {INSPECTIONS.name: visits, INSPECTION_VIOLATIONS.name: links}

    new_codes = (
        links.filter("code_added")
        .selectExpr("violation_code", "current_timestamp() AS created_at")
        .distinct()
    )
    repaired = {
        RESTAURANTS.name: tables.restaurants,
        VIOLATIONS.name: tables.violations.unionByName(
            new_codes, allowMissingColumns=True
        ),
        INSPECTIONS.name: visits.filter(_RETAINED_FILTER),
        INSPECTION_VIOLATIONS.name: links.filter(_RETAINED_FILTER).withColumns(
            column_map(inspection_id="survivor_id")
        ),
    }
    quarantined = {
        name: df.filter(f"NOT {_RETAINED_FILTER}").drop("code_added")
        for name, df in classified.items()
    }
    quarantine_dir = f"{output_dir}/quarantine"
    run_concurrently(
        spark,
        *(
            partial(save_table, df, quarantine_dir, name)
            for name, df in quarantined.items()
        ),
    )
    verify_integrity(
        store.import_tables(StoreTables(lambda table: repaired[table.name])).tables()
    )

    report_columns = ("id", "outcome", "survivor_id", "code_added")
    return DataFrame.union(
        *(
            df.selectExpr(f"'{name}' AS table_name", *report_columns)
            for name, df in classified.items()
        )
    )
