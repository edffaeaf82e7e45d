"""Persistent state for the fetch job's completed and failed windows."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platewatch.runtime import create_local_dataframe
from platewatch.schemas import FILE_NAMES_SCHEMA
from platewatch.sources.storage import Folder
from platewatch.sources.tables import empty_table


class Manifest:
    """An append-only table with the file names of completed windows, which do not need to be fetched again."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def read(self) -> DataFrame:
        if not Folder(self._spark, self._path).exists():
            return empty_table(self._spark, FILE_NAMES_SCHEMA)
        return self._spark.read.schema(FILE_NAMES_SCHEMA).parquet(self._path)

    def extend(self, entries_df: DataFrame) -> None:
        """Append the entries of another manifest."""
        entries_df.select("file_name").write.mode("append").parquet(self._path)

    def add(self, names: Collection[str]) -> None:
        """Mark windows as complete, writing a single part file so the update is atomic."""
        if names:
            self.extend(
                create_local_dataframe(
                    self._spark, [(name,) for name in names], FILE_NAMES_SCHEMA
                ).coalesce(1)
            )


class FailedWindows:
    """One marker file per window that has ever failed, recording the load cursor at its first failure.

    Loading later windows advances the store's cursor, so the marker preserves the cursor to apply to this window's rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def add(self, name: str, cursor: date) -> None:
        if not self._folder.has_text(name):
            self._folder.write_marker(name, cursor.isoformat())

    def cursors(self) -> dict[str, date]:
        """Map each failed window's file name to its cursor."""
        marker_contents = {
            name: self._folder.first_line(name) for name in self._folder.children()
        }
        return {
            name: date.fromisoformat(text)
            for name, text in marker_contents.items()
            if text
        }
