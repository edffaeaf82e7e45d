"""Parquet tables used as micro-batch sinks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platewatch.operators.skew import last_per_key
from platewatch.sources.storage import Folder
from platewatch.sources.tables import empty_table

SNAPSHOT_INTERVAL = 32


class BatchTable:
    """A table partitioned by batch ID. A retry overwrites its own partition, and readers see only committed batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._finished = Folder(spark, f"{path}/_finished")

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write and commit one batch, then return its rows read back from storage."""
        df.selectExpr(*self._schema.names).write.mode("overwrite").parquet(
            f"{self._path}/batch={batch_id}"
        )
        self._finished.write_marker(str(batch_id))
        return self.read_batches([batch_id]).drop("batch")

    def batch_ids(self, before: int | None = None) -> list[int]:
        return sorted(
            batch_id
            for batch_id in map(int, self._finished.children())
            if before is None or batch_id < before
        )

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = StructType(list(self._schema)).add("batch", "long")
        paths = [f"{self._path}/batch={batch_id}" for batch_id in batch_ids]
        if not paths:
            return empty_table(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*paths)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with IDs below ``before`` so that a retry sees the same rows."""
        return self.read_batches(self.batch_ids(before)).drop("batch")

    def read_stream(self) -> DataFrame:
        """Read the table as a stream."""
        return self._spark.readStream.schema(self._schema).parquet(
            self._path, recursiveFileLookup=True
        )


class SnapshotTable(BatchTable):
    """A small table for which every batch writes a full snapshot."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one preceding batch ``before``."""
        return self.read_batches(self.batch_ids(before)[-1:]).drop("batch")


class UpsertTable:
    """A merge-on-read table holding the latest row per key. Each batch writes only its changed rows.

    A full snapshot is written every ``snapshot_every`` batches, so a reader never merges more batches than that.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ) -> None:
        self.keys = list(keys)
        self._batches = BatchTable(spark, path, schema)
        self._columns = schema.names
        self._snapshot_every = snapshot_every

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Insert or update rows by key. ``updates`` must contain at most one row per key."""
        if batch_id and batch_id % self._snapshot_every == 0:
            versions = (
                self.read(batch_id)
                .selectExpr("*", "0 AS batch")
                .unionByName(updates.selectExpr("*", "1 AS batch"))
            )
            updates = last_per_key(versions, self.keys, ["batch"])
        self._batches.write(updates, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state prior to batch ``before``."""
        batch_ids = self._batches.batch_ids(before)
        snapshot_id = max(
            (
                batch_id
                for batch_id in batch_ids
                if batch_id % self._snapshot_every == 0
            ),
            default=0,
        )
        ids_to_merge = [batch_id for batch_id in batch_ids if batch_id >= snapshot_id]
        versions = self._batches.read_batches(ids_to_merge)
        return (
            last_per_key(versions, self.keys, ["batch"])
            if len(ids_to_merge) > 1
            else versions
        ).select(*self._columns)
