"""The writable store: four append-only Parquet tables with atomic multi-table commits.

A load writes its rows to ``<table>/load=<id>/`` and then the next numbered marker in ``_commits/``, which only one
writer can create. The latest marker lists all committed folders, so partial loads are never visible. It also stores
the cursor and the maximum ids, so the next load does not have to scan for them. A multi-file load can write each file
to its own ``part=<n>/`` partition and commit the partitions one at a time.

Inspections and their links are clustered by ``visit_month``, so scans filtered by month can skip the other months.
After compaction, each month has its own ``part=<month>/`` partition.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from contextlib import suppress
from datetime import date, datetime, timezone
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from platewatch.functions.dates import NO_MONTH, visit_month
from platewatch.functions.sql import literals, aliased_columns
from platewatch.operators.skew import salted_join
from platewatch.runtime import run_concurrently
from platewatch.schemas import (
    FILE_ORDER_COLUMNS,
    INSPECTIONS,
    INSPECTION_VIOLATIONS,
    STORE_TABLES,
    TableSpec,
    build_schema,
)
from platewatch.sources.replica import ReadyFlag
from platewatch.sources.storage import Folder
from platewatch.sources.tables import StoreTables, empty_table, read_table, table_path

LOAD_COUNTS = (
    "rows_read",
    "rows_rejected",
    "rows_before_cursor",
    "restaurants_added",
    "violations_added",
    "inspections_added",
    "links_added",
)

# One row per file and load, committed atomically with the rows it counts.
LOAD_LOG = TableSpec(
    "load_log",
    build_schema(
        ("file_name", *LOAD_COUNTS, "created_at"),
        created_at=TimestampType(),
        **dict.fromkeys(LOAD_COUNTS, LongType()),
    ),
    unique_key=("file_name", "created_at"),
    required=("file_name",),
)

# Lineage columns stored alongside the declared columns: each row's source record, commit number and visit month.
LINEAGE_SCHEMA = build_schema(
    (*FILE_ORDER_COLUMNS, "commit_no", "visit_month"),
    row_id=LongType(),
    commit_no=LongType(),
)

_AUDIT_COLUMNS = ("created_at", "updated_at")
# The snapshot high watermarks that a write to each table can advance. An id referenced only by an orphaned link counts
# as used, otherwise a new visit would inherit that link.
_HIGH_WATERMARK_EXPRS = {
    INSPECTIONS.name: {"cursor": "max(record_date)", "last_visit_id": "max(id)"},
    INSPECTION_VIOLATIONS.name: {
        "last_visit_id": "max(inspection_id)",
        "last_link_id": "max(id)",
    },
}


class ConcurrentLoadError(RuntimeError):
    """Raised when another load commits first, making this load's conflict checks and ids stale."""


class Snapshot(NamedTuple):
    """The contents of a commit marker: the committed folders, the latest ``record_date`` and the maximum ids."""

    loads: Sequence[str] = ()
    cursor: date | None = None
    last_visit_id: int = 0
    last_link_id: int = 0

    def to_json(self) -> str:
        return json.dumps(self._asdict(), default=str)

    @classmethod
    def from_json(cls, text: str) -> Snapshot:
        snapshot = cls(**json.loads(text))
        return snapshot._replace(
            cursor=snapshot.cursor and date.fromisoformat(snapshot.cursor)
        )


def with_visit_months(links_df: DataFrame, inspections_df: DataFrame) -> DataFrame:
    """Add the inspection's ``visit_month`` to each link, or null if there is no matching inspection."""
    months_df = inspections_df.select(
        *aliased_columns(inspection_id="id", visit_month=visit_month("inspection_date"))
    )
    return salted_join(
        links_df.drop("visit_month"),
        months_df,
        ["inspection_id"],
        row_key="id",
        how="left",
    )


class Store:
    """The store located at ``root``. Its tables read as empty until the first commit."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.commits = Folder(spark, f"{root}/_commits")

    def load_path(self, table: TableSpec, load_id: str) -> str:
        return f"{self.root}/{table.name}/load={load_id}"

    def table_folder(self, table: TableSpec) -> Folder:
        return Folder(self.spark, f"{self.root}/{table.name}")

    def present_tables(self) -> list[str]:
        """Return the names of the store tables that exist."""
        entries = Folder(self.spark, self.root).children()
        return [table.name for table in STORE_TABLES if table.name in entries]

    def create(self) -> Store:
        """Create each missing table, empty and with its declared schema. Existing tables are left unchanged."""

        def create_table(table: TableSpec) -> None:
            empty_table(self.spark, table.schema).write.mode("ignore").parquet(
                self.load_path(table, "schema")
            )

        existing = self.present_tables()
        run_concurrently(
            self.spark,
            *(
                partial(create_table, table)
                for table in STORE_TABLES
                if table.name not in existing
            ),
        )
        self.commits.create()
        return self

    def head(self) -> tuple[int, Snapshot]:
        """Return the highest marker number and the current snapshot. A truncated marker does not count as a commit."""
        markers = sorted(self.commits.children(), key=int, reverse=True)
        last_marker_no = int(markers[0]) if markers else 0
        for marker in markers:
            with suppress(json.JSONDecodeError):
                return last_marker_no, Snapshot.from_json(
                    self.commits.first_line(marker)
                )
        return last_marker_no, Snapshot()

    def snapshot(self) -> Snapshot:
        return self.head()[1]

    def committed_loads(self) -> frozenset[str]:
        return frozenset(self.snapshot().loads)

    def _paths(
        self, table: TableSpec, loads: Collection[str] | None = None
    ) -> list[str]:
        """Return the paths of the given loads, skipping any that did not write to the table."""
        list_folder = cache(lambda folder: Folder(self.spark, folder).children())
        paths = (
            self.load_path(table, load_id)
            for load_id in (self.committed_loads() if loads is None else loads)
        )
        return sorted(
            path
            for path in paths
            if path.rpartition("/")[2] in list_folder(path.rpartition("/")[0])
        )

    def _read(
        self, table: TableSpec, schema: StructType, loads: Collection[str] | None
    ) -> DataFrame:
        paths = self._paths(table, loads)
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def read(self, table: TableSpec, loads: Collection[str] | None = None) -> DataFrame:
        """Read the rows that the given loads added to a table, or all committed rows by default."""
        return self._read(table, table.schema, loads)

    def read_traced(
        self,
        table: TableSpec,
        loads: Collection[str] | None = None,
        months: Collection[str] | None = None,
    ) -> DataFrame:
        """Like ``read``, but include the ``LINEAGE_SCHEMA`` columns and optionally filter to the given ``months``."""
        lineage_fields = [
            field for field in LINEAGE_SCHEMA if field.name not in table.schema.names
        ]
        df = self._read(table, StructType([*table.schema, *lineage_fields]), loads)
        return df if months is None else df.filter(df["visit_month"].isin(list(months)))

    def tables(self, loads: Collection[str] | None = None) -> StoreTables:
        """Return a consistent snapshot of all four tables, isolated from later commits."""
        return StoreTables(
            partial(self.read, loads=self.committed_loads() if loads is None else loads)
        )

    def begin(self, files: Sequence[str] = ()) -> PendingLoad:
        """Start a load. If ``files`` are given, each is committed separately, in that order."""
        return PendingLoad(self, files)

    def import_tables(
        self,
        source: StoreTables,
        tables: Collection[TableSpec] = STORE_TABLES,
        files: Sequence[str] = (),
    ) -> Store:
        """Append whole tables, preserving ids and load timestamps, in a single commit or one per ``file_name``."""
        load = self.begin(files)

        def append_table(table: TableSpec) -> None:
            df = source.read(table)
            load.append(
                table,
                (
                    with_visit_months(df, source.inspections)
                    if table is INSPECTION_VIOLATIONS
                    else df
                ),
            )

        run_concurrently(
            self.spark, *(partial(append_table, table) for table in tables)
        )
        load.commit()
        return self

    def restore(
        self, source: StoreTables, tables: Collection[TableSpec] = STORE_TABLES
    ) -> Store:
        """Import only the tables that have no committed loads, so restoring is idempotent."""
        unloaded_tables = [table for table in tables if not self._paths(table)]
        if unloaded_tables:
            self.import_tables(source, unloaded_tables)
        return self


class PendingLoad:
    """An uncommitted load. ``base`` and ``before`` are the snapshot and the tables as of the start of the load."""

    def __init__(self, store: Store, files: Sequence[str] = ()) -> None:
        self.id = uuid.uuid4().hex[:16]
        self._store = store
        self._files = list(files)
        self._time = datetime.now(timezone.utc)
        self._highest: list[dict] = []
        self._last_marker, self.base = store.head()
        self.before = store.tables(self.base.loads)

    def stored_in(self, table: TableSpec, months: Collection[str]) -> DataFrame:
        """Read the given visit months from the base snapshot, including the ``LINEAGE_SCHEMA`` columns."""
        return self._store.read_traced(table, self.base.loads, months)

    def _typed(self, table: TableSpec, rows: DataFrame) -> DataFrame:
        def build_column_expr(field: StructField) -> str:
            name = field.name
            if name in _AUDIT_COLUMNS and name not in rows.columns:
                return f"TIMESTAMP'{self._time.isoformat()}'"
            cast_expr = f"CAST({name} AS {field.dataType.simpleString()})"
            if name in table.required:
                return f"coalesce({cast_expr}, raise_error('{table.name}.{name} must not be null'))"
            return cast_expr

        commit_offset = (
            f"array_position(array({literals(self._files)}), file_name)"
            if self._files
            else "1L"
        )
        lineage_exprs = {"commit_no": f"{self._last_marker} + {commit_offset}"} | {
            n: n for n in LINEAGE_SCHEMA.names if n in rows.columns
        }
        month_expr = (
            visit_month("inspection_date")
            if table is INSPECTIONS
            else lineage_exprs.get("visit_month", "NULL")
        )
        lineage_exprs["visit_month"] = f"coalesce({month_expr}, '{NO_MONTH}')"
        column_exprs = {field.name: build_column_expr(field) for field in table.schema}
        column_exprs |= {
            name: expr
            for name, expr in lineage_exprs.items()
            if name not in column_exprs
        }
        return rows.selectExpr(
            *(f"{expr} AS {name}" for name, expr in column_exprs.items())
        )

    @property
    def _part(self) -> str | None:
        """The column this load is partitioned by, or ``None`` if it is unpartitioned."""
        return "commit_no" if self._files else None

    def append(
        self, table: TableSpec, rows: DataFrame, ids_after: int | None = None
    ) -> DataFrame:
        """Write this load's rows for one table and return them as written, with any ``LINEAGE_SCHEMA`` columns.

        Columns are cast to their declared types, and missing audit columns default to the load time. A null in a required
        column fails the write. Links must include ``visit_month``. With ``ids_after``, each row gets a unique ``id`` above
        it, with gaps. Ids are only final once written, so child tables must take them from the returned DataFrame.
        """
        typed_df = self._typed(
            table, rows if ids_after is None else rows.selectExpr("0 AS id", "*")
        )
        partition_columns = ["part"] if self._part else []
        cluster_columns = (
            [*partition_columns, "visit_month"]
            if table.name in _HIGH_WATERMARK_EXPRS
            else partition_columns
        )
        output_df = (
            typed_df.selectExpr("*", f"{self._part} AS part")
            if partition_columns
            else typed_df
        )
        # The load log has only one row per file, so it does not need rebalancing.
        if cluster_columns and table is not LOAD_LOG:
            output_df = output_df.hint(
                "rebalance", *cluster_columns
            ).sortWithinPartitions(*cluster_columns)
        if ids_after is not None:
            id_expr = f"try_add({ids_after}L, monotonically_increasing_id() + 1)"
            output_df = output_df.selectExpr(
                f"coalesce({id_expr}, raise_error('no id is left')) AS id",
                "* EXCEPT (id)",
            )

        observation = Observation()
        output_df = output_df.observe(
            observation,
            *aliased_columns(
                rows="count(*)", **_HIGH_WATERMARK_EXPRS.get(table.name, {})
            ),
        )
        path = self._store.load_path(table, self.id)
        self._store.table_folder(table).claim(f"load={self.id}")
        output_df.write.partitionBy(*partition_columns).parquet(path)
        self._highest.append(observation.get)
        return self._store.spark.read.schema(typed_df.schema).parquet(
            path, recursiveFileLookup=True
        )

    def _snapshots(self) -> list[Snapshot]:
        """Build one snapshot per commit. Only the last advances the cursor, so a crash cannot skip pending files."""
        metrics = [self.base._asdict(), *self._highest]
        watermark_candidates = (
            [row[name] for row in metrics if row.get(name) is not None]
            for name in Snapshot._fields[1:]
        )
        final_snapshot = Snapshot(
            (), *(max(values, default=None) for values in watermark_candidates)
        )
        commit_numbers = range(
            self._last_marker + 1, self._last_marker + 1 + len(self._files)
        )
        new_loads = [f"{self.id}/part={commit_no}" for commit_no in commit_numbers] or [
            self.id
        ]
        snapshots = [
            final_snapshot._replace(loads=[*self.base.loads, *new_loads[: i + 1]])
            for i in range(len(new_loads))
        ]
        return [
            *(
                snapshot._replace(cursor=self.base.cursor)
                for snapshot in snapshots[:-1]
            ),
            snapshots[-1],
        ]

    def commit(self) -> None:
        """Make all appended rows visible, in a single commit or one commit per file."""
        conflict_error = ConcurrentLoadError(
            f"{self._store.root} changed during load {self.id}; run the load again"
        )
        if self._store.snapshot() != self.base:
            raise conflict_error
        try:
            for commit_no, snapshot in enumerate(
                self._snapshots(), self._last_marker + 1
            ):
                self._store.commits.write_new_marker(
                    f"{commit_no:010d}", snapshot.to_json()
                )
        except FileExistsError as error:
            raise conflict_error from error


class PendingRewrite(PendingLoad):
    """A load partitioned by visit month, whose commit replaces all earlier loads."""

    @property
    def _part(self) -> str:
        return "visit_month"

    def _snapshots(self) -> list[Snapshot]:
        return [self.base._replace(loads=[self.id])]


def open_tables(
    spark: SparkSession, location: str, missing_ok: bool = False
) -> StoreTables:
    """Open the four tables for reading from a store, a ready replica or a folder of ``<name>.parquet`` tables.

    A table missing from the folder is an error, so a mistyped path is not treated as an empty store. Pass
    ``missing_ok`` to read missing tables as empty instead.
    """

    def read_exported_table(table: TableSpec) -> DataFrame:
        if missing_ok and not Folder(spark, table_path(location, table.name)).exists():
            return empty_table(spark, table.schema)
        return read_table(spark, location, table.name)

    store = Store(spark, location)
    if store.commits.exists():
        return store.tables()
    ReadyFlag(spark, location).require()
    return StoreTables(read_exported_table)
