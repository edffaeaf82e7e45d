"""Queries that build, update and replicate a store. Those that start from existing tables work on a copy of them."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from contextlib import suppress
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from platewatch.analytics.audits import describe_columns, profile_columns
from platewatch.functions.sql import aliased_columns
from platewatch.jobs import end_to_end, repair, replicate
from platewatch.jobs.load import load_files, load_rows, count_table_rows
from platewatch.jobs.workspace import Workspace
from platewatch.operators import merge
from platewatch.operators.skew import salted_join
from platewatch.plans.ingestion import HISTORY_END, resumed_workspace
from platewatch.runtime import materialize, run_concurrently, scratch_dir
from platewatch.schemas import (
    INSPECTIONS,
    INSPECTION_VIOLATIONS,
    RESTAURANT_FIELDS,
    RESTAURANTS,
    STORE_TABLES,
    VIOLATION_FIELDS,
    VIOLATIONS,
    INSPECTION_FIELDS,
    INSPECTION_KEY,
    TableSpec,
)
from platewatch.sources.file_folder import FileTable
from platewatch.sources.store import LOAD_LOG, PendingLoad, Store, open_tables
from platewatch.sources.tables import StoreTables, read_table

logger = logging.getLogger(__name__)


def _read_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cleaned_inspections")


def _seed_store(
    store: Store, data_dir: str, tables: Collection[TableSpec] = STORE_TABLES
) -> Store:
    """Seed the store with a copy of the tables in ``data_dir`` and return it."""
    return store.restore(open_tables(store.spark, data_dir), tables)


def enrich_visits(tables: StoreTables, **link_aggs: str) -> DataFrame:
    """Add the restaurant name, borough and ``link_aggs`` aggregates (null without links) to each inspection."""
    enriched_links = salted_join(
        tables.links, tables.violations, ["violation_code"], row_key="id", how="left"
    )
    inspection_totals = enriched_links.groupBy(
        *aliased_columns(id="inspection_id")
    ).agg(*aliased_columns(**link_aggs))
    restaurants = tables.restaurants.select("camis", "dba", "boro")
    return salted_join(
        tables.inspections, restaurants, ["camis"], row_key="id", how="left"
    ).join(inspection_totals, "id", "left")


def _union_with_new_flag(
    existing_df: DataFrame, new_df: DataFrame, fields: Collection[str]
) -> DataFrame:
    return existing_df.selectExpr(*fields, "false AS is_new").union(
        new_df.selectExpr(*fields, "true")
    )


def create_store_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set up a store, seed it from ``data_dir``, rerun the setup, and describe its columns."""
    workspace = Workspace.at(spark, output_dir)
    workspace.set_up()
    _seed_store(workspace.store, data_dir)
    workspace.set_up()
    return describe_columns(workspace.store.tables())


def load_cleaned_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, mode: str = "all"
) -> DataFrame:
    """Load all cleaned files into a new store and return each inspection with its restaurant and violation codes."""
    store = Workspace.at(spark, output_dir).store.create()
    load_rows(store, _read_cleaned(spark, data_dir), mode)
    inspections = enrich_visits(
        store.tables(),
        codes="collect_set(violation_code)",
        critical="count_if(critical_flag = 'Critical')",
    )
    return inspections.selectExpr(
        *INSPECTION_FIELDS,
        "dba",
        "boro",
        "concat_ws(',', sort_array(codes)) AS violation_codes",
        "coalesce(critical, 0) AS critical_count",
    )


def load_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge cleaned rows published after the store's cursor and return inspections with total and new link counts."""
    store = _seed_store(Workspace.at(spark, output_dir).store, data_dir)
    previous_loads = store.committed_loads()
    load_rows(store, _read_cleaned(spark, data_dir), "incremental")
    new_loads = store.committed_loads() - previous_loads

    def read_with_new_flag(table: TableSpec) -> DataFrame:
        df = _union_with_new_flag(
            store.read(table, previous_loads),
            store.read(table, new_loads),
            table.schema.names,
        )
        return df.withColumnRenamed("is_new", f"new_in_{table.name}")

    inspections = enrich_visits(
        StoreTables(read_with_new_flag),
        cited="count(*)",
        gained=f"count_if(new_in_{INSPECTION_VIOLATIONS.name})",
    )
    return inspections.selectExpr(
        *INSPECTION_KEY,
        "score",
        "grade",
        "record_date",
        "dba",
        f"new_in_{INSPECTIONS.name} AS is_new",
        "coalesce(cited, 0) AS links",
        "coalesce(gained, 0) AS new_links",
    )


class _InjectedFailure(Exception):
    """Raised deliberately to interrupt a load and exercise failure recovery."""


class _LoadFailingBeforeLinks(PendingLoad):
    def append(
        self, table: TableSpec, rows: DataFrame, ids_after: int | None = None
    ) -> DataFrame:
        if table is INSPECTION_VIOLATIONS:
            raise _InjectedFailure
        return super().append(table, rows, ids_after)


class _StoreFailingBeforeLinks(Store):
    def begin(self, files: Sequence[str] = ()) -> PendingLoad:
        return _LoadFailingBeforeLinks(self, files)


def resume_load_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_pass: int | None = None,
) -> DataFrame:
    """Inject a failure partway through a file, restart the load, and return the per-file load log.

    The first half of the files are committed in order. The next fails after its inspections are written but before
    its links are. The restarted load receives all files and must determine where to resume.
    """
    store = _seed_store(Workspace.at(spark, output_dir).store, data_dir)
    files = FileTable(_read_cleaned(spark, data_dir))
    file_names = files.names()
    midpoint = len(file_names) // 2
    load_files(store, files, file_names[:midpoint], files_per_pass=files_per_pass)
    with suppress(_InjectedFailure):
        load_files(
            _StoreFailingBeforeLinks(spark, store.root),
            files,
            file_names[midpoint : midpoint + 1],
        )
    load_files(store, files, file_names, files_per_pass=files_per_pass)
    return store.read(LOAD_LOG).drop(
        "rows_rejected", "rows_before_cursor", "created_at"
    )


def reload_same_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the same files twice, with and without null-safe key matching, and count the rows after each load."""
    root = output_dir or scratch_dir(spark, "replay")
    cleaned_df = _read_cleaned(spark, data_dir)

    def load_twice(mode: str) -> DataFrame:
        store = Store(spark, f"{root}/{mode}")
        counts = []
        for column in ("after_first", "after_second"):
            load_rows(store, cleaned_df, null_safe=mode == "null_safe")
            counts.append(count_table_rows(store.tables()).toDF("table_name", column))
        return (
            counts[0].join(counts[1], "table_name").selectExpr(f"'{mode}' AS mode", "*")
        )

    return DataFrame.union(
        *run_concurrently(
            spark,
            partial(load_twice, "null_distinct"),
            partial(load_twice, "null_safe"),
        )
    )


def initial_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and verify a store from the raw files, and return each restaurant with its inspection totals."""
    workspace = Workspace.at(spark, output_dir)
    end_to_end.build_store(
        FileTable(read_table(spark, data_dir, "raw_inspections")), workspace
    )
    tables = workspace.store.tables()
    link_counts = tables.links.groupBy(*aliased_columns(id="inspection_id")).agg(
        *aliased_columns(cited="count(*)")
    )
    agg_columns = aliased_columns(
        inspections="count(*)",
        links="coalesce(sum(cited), 0)",
        score_sum="coalesce(sum(score), 0)",
        last_date="max(inspection_date)",
    )
    restaurant_totals = (
        tables.inspections.join(link_counts, "id", "left")
        .groupBy("camis")
        .agg(*agg_columns)
    )
    return tables.restaurants.select(
        "camis", "dba", "boro", "phone", "cuisine_description"
    ).join(restaurant_totals, "camis")


def daily_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    end: date = HISTORY_END,
) -> DataFrame:
    """Run the scheduled fetch, clean and load, and return every row inserted into any of the four tables."""
    workspace = resumed_workspace(spark, data_dir, output_dir)
    store = _seed_store(workspace.store, data_dir)
    previous_loads = store.committed_loads()
    end_to_end.update_store(read_table(spark, data_dir, "api_pages"), workspace, end)

    inserted = store.tables(store.committed_loads() - previous_loads)
    inspection_keys = store.read(INSPECTIONS).selectExpr(
        "id AS inspection_id", *INSPECTION_KEY
    )
    links = salted_join(
        inserted.links, inspection_keys, ["inspection_id"], row_key="id"
    )
    inserted_by_table = {
        RESTAURANTS.name: inserted.restaurants.select("camis", "dba"),
        VIOLATIONS.name: inserted.violations.select("violation_code"),
        INSPECTIONS.name: inserted.inspections.select(
            *INSPECTION_KEY, "score", "grade"
        ),
        INSPECTION_VIOLATIONS.name: links.select(*INSPECTION_KEY, "violation_code"),
    }
    tagged_dfs = (
        df.selectExpr(f"'{name}' AS table_name", "*")
        for name, df in inserted_by_table.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    ).select(
        "table_name",
        "camis",
        "dba",
        "inspection_date",
        "inspection_type",
        "violation_code",
        "score",
        "grade",
    )


def replicate_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refreshes: int = 2,
) -> DataFrame:
    """Replicate the store to the same location ``refreshes`` times and profile the replica's columns."""
    replica_dir = f"{output_dir or scratch_dir(spark, 'copy')}/replica"
    for _ in range(refreshes):
        replicate.replicate(spark, data_dir, replica_dir)
    is_ready = replicate.is_ready(spark, replica_dir)
    return profile_columns(open_tables(spark, replica_dir)).selectExpr(
        "*", f"{is_ready} AS ready"
    )


def repair_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the store with key and referential integrity restored, and return each inspection's and link's outcome."""
    return repair.repair_store(
        open_tables(spark, data_dir), output_dir or scratch_dir(spark, "repair")
    )


def merge_restaurants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new restaurants from the cleaned files and return the restaurant table with the new rows flagged."""
    load = _seed_store(
        Workspace.at(spark, output_dir).store, data_dir, [RESTAURANTS]
    ).begin()
    inserted_df = load.append(
        RESTAURANTS,
        merge.new_restaurants(_read_cleaned(spark, data_dir), load.before.restaurants),
    )
    load.commit()
    return _union_with_new_flag(load.before.restaurants, inserted_df, RESTAURANT_FIELDS)


def merge_violation_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new codes from the cleaned files and return the lookup table with distinct description counts."""
    cleaned_df = _read_cleaned(spark, data_dir)
    load = _seed_store(
        Workspace.at(spark, output_dir).store, data_dir, [VIOLATIONS]
    ).begin()
    inserted_df = load.append(
        VIOLATIONS, merge.new_violations(cleaned_df, load.before.violations)
    )
    load.commit()
    description_counts = cleaned_df.groupBy("violation_code").agg(
        *aliased_columns(wordings="count(DISTINCT violation_description)")
    )
    return (
        _union_with_new_flag(load.before.violations, inserted_df, VIOLATION_FIELDS)
        .join(description_counts, "violation_code", "left")
        .fillna(0, ["wordings"])
    )


def merge_inspections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new inspections from the cleaned files and return them with their assigned ids and source row ids."""
    load = _seed_store(
        Workspace.at(spark, output_dir).store, data_dir, [INSPECTIONS]
    ).begin()
    used_ids = merge.used_visit_ids(
        load.before.inspections, open_tables(spark, data_dir).links
    )
    id_offset = merge.find_free_id_offset(
        used_ids, used_ids.selectExpr("greatest(max(id), 0)").first()[0]
    )
    new_inspections = merge.new_inspections(
        _read_cleaned(spark, data_dir), load.before.inspections
    )
    inserted_df = load.append(INSPECTIONS, new_inspections, ids_after=id_offset)
    load.commit()
    return inserted_df.selectExpr("row_id AS source_row_id", "id", *INSPECTION_FIELDS)


def link_violations_to_stored_inspections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new violation links from the cleaned files for existing inspections and return every matched pair."""
    load = _seed_store(
        Workspace.at(spark, output_dir).store, data_dir, [INSPECTION_VIOLATIONS]
    ).begin()
    inspections = open_tables(spark, data_dir).inspections
    links = load.before.links
    citations = materialize(
        merge.resolve_citations(
            merge.deduplicate_citations(_read_cleaned(spark, data_dir)), inspections
        )
    )
    id_offset = merge.find_free_id_offset(links.select("id"), load.base.last_link_id)
    inserted_df, unmatched_count = run_concurrently(
        spark,
        lambda: load.append(
            INSPECTION_VIOLATIONS,
            merge.new_links(citations, links),
            ids_after=id_offset,
        ),
        lambda: citations.filter("inspection_id IS NULL")
        .selectExpr("coalesce(sum(source_rows), 0)")
        .first()[0],
    )
    load.commit()
    logger.info("%d rows cite a visit that is not stored", unmatched_count)
    join_keys = list(INSPECTION_VIOLATIONS.unique_key)
    matched_pairs = citations.filter("inspection_id IS NOT NULL").join(
        inserted_df.select(*join_keys, "id"), join_keys, "left"
    )
    return matched_pairs.selectExpr(
        *join_keys, "source_rows", "id IS NOT NULL AS is_new"
    )
