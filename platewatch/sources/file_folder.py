"""Staging folders that pass named files between the fetch, clean and load stages.

A logical file can be far too large for one task to write, so each is stored as a ``file_name=<name>/`` partition. The
``row_id`` column preserves record order. Plain ``*.csv`` files from external producers are also read.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from datetime import datetime, timezone
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from platewatch.runtime import create_local_dataframe
from platewatch.schemas import FIELDS, FILE_LISTING_SCHEMA, RAW_SCHEMA
from platewatch.sources.plain_csv import (
    CSV_OPTIONS,
    UnreadableFileError,
    read_plain_csv_files,
)
from platewatch.sources.storage import Folder
from platewatch.sources.tables import empty_table

# These vary by restaurant, so Parquet would build a dictionary for each part file only to discard it.
_HIGH_CARDINALITY_FIELDS = (
    "camis",
    "dba",
    "building",
    "street",
    "phone",
    "latitude",
    "longitude",
    "bin",
    "bbl",
    "location",
)

FORMAT_OPTIONS = {
    "parquet": {
        f"parquet.enable.dictionary#{name}": "false"
        for name in _HIGH_CARDINALITY_FIELDS
    },
    # A mismatched header fails the read. Multi-line part files are not splittable, so each is read by a single task.
    "csv": {
        **CSV_OPTIONS,
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "maxRecordsPerFile": "500000",
    },
}
_FORMAT_MARKER_PREFIX = "_stored_as_"

# Spark's partition directory naming: the characters it percent-encodes and its placeholder for empty strings.
_PARTITION_PREFIX = "file_name="
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _encode_partition_dir(name: str) -> str:
    return _PARTITION_PREFIX + (
        _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)
        or _DEFAULT_PARTITION
    )


def _decode_partition_dir(partition_dir: str) -> str:
    encoded = partition_dir.removeprefix(_PARTITION_PREFIX)
    return "" if encoded == _DEFAULT_PARTITION else unquote(encoded)


class FileSource(Protocol):
    """A source of input files for a pipeline stage."""

    def names(self) -> list[str]:
        """Return the sorted file names."""

    def read(self, names: Collection[str]) -> DataFrame:
        """Read the rows of the given files."""


class FileTable:
    """A file source backed by a single DataFrame with a ``file_name`` column."""

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows

    def names(self) -> list[str]:
        """Return the sorted file names."""
        return sorted(
            row.file_name for row in self._rows.select("file_name").distinct().collect()
        )

    def read(self, names: Collection[str]) -> DataFrame:
        """Read the rows of the given files."""
        return self._rows.filter(self._rows["file_name"].isin(list(names)))


class FileFolder:
    """A folder of ``parquet`` or ``csv`` files that share a schema, which must include ``file_name``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._format = file_format
        self._options = FORMAT_OPTIONS[file_format]
        self._part_schema = StructType(
            [field for field in schema if field.name != "file_name"]
        )
        self._folder = Folder(spark, path)
        self._require_format()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._folder.create()

    def _entries(self) -> dict[str, tuple[str, int]]:
        """Map file names to (folder entry, modification time). A partition shadows a plain file of the same name."""
        children = self._folder.children()
        partition_dirs = {
            _decode_partition_dir(child): child
            for child in children
            if child.startswith(_PARTITION_PREFIX)
        }
        plain_files = {
            child: child
            for child in children
            if child.endswith(".csv") and not child.startswith(_PARTITION_PREFIX)
        }
        return {
            name: (child, children[child])
            for name, child in (plain_files | partition_dirs).items()
        }

    def names(self) -> list[str]:
        """Return the sorted file names."""
        return sorted(self._entries())

    def listing(self, bucket: str) -> DataFrame:
        """Return a storage listing with one row per file."""
        entries = [
            (
                f"{self.path}/{child}",
                bucket,
                name,
                None,
                datetime.fromtimestamp(mtime_ms / 1000, timezone.utc),
            )
            for name, (child, mtime_ms) in self._entries().items()
        ]
        return create_local_dataframe(self.spark, entries, FILE_LISTING_SCHEMA)

    def _require_format(self) -> None:
        """Raise if the folder was first written in another format, since those files would silently read as empty."""
        for file_format in FORMAT_OPTIONS:
            if file_format != self._format and self._folder.has_text(
                _FORMAT_MARKER_PREFIX + file_format
            ):
                raise ValueError(
                    f"{self.path} holds {file_format} files, not {self._format}"
                )

    def _read_options(self) -> dict:
        read_schema = StructType([*self._part_schema, self.schema["file_name"]])
        return {
            "format": self._format,
            "schema": read_schema,
            "pathGlobFilter": f"*.{self._format}",
            **self._options,
        }

    def _as_declared(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *(
                "coalesce(file_name, '') AS file_name" if name == "file_name" else name
                for name in self.schema.names
            )
        )

    def read(self, names: Collection[str] | None = None) -> DataFrame:
        """Read the given files (default: all) without listing inside other partitions. Missing files yield no rows."""
        selected = {
            name: child
            for name, (child, _) in self._entries().items()
            if names is None or name in names
        }
        paths = sorted(
            f"{self.path}/{child}".replace("}", r"\}")
            for name, child in selected.items()
            if name != child
        )
        df = empty_table(self.spark, self.schema)
        if paths:
            df = self._as_declared(
                self.spark.read.load(paths, basePath=self.path, **self._read_options())
            )
        if plain_files := [name for name, child in selected.items() if name == child]:
            # The clean stage adds columns missing from raw files. Files in later stages must have every column.
            required_columns = () if self.schema == RAW_SCHEMA else FIELDS
            df = df.union(
                read_plain_csv_files(
                    self.spark, self.path, plain_files, self.schema, required_columns
                )
            )
        return df

    def read_stream(self, **options: int) -> DataFrame:
        """Stream rows as files arrive. Raise if the folder contains plain CSV files, which cannot be streamed."""
        self.create()
        if plain_files := sorted(
            name for name, (child, _) in self._entries().items() if name == child
        ):
            raise UnreadableFileError(
                f"import these files from another folder to stream them: {', '.join(plain_files)}"
            )
        return self._as_declared(
            self.spark.readStream.load(self.path, **self._read_options(), **options)
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if not self._folder.has_text(_FORMAT_MARKER_PREFIX + self._format):
            self._folder.write_marker(
                _FORMAT_MARKER_PREFIX + self._format, self._format
            )
        return (
            rows.write.format(self._format).options(**self._options).mode("overwrite")
        )

    def write(self, rows: DataFrame) -> None:
        """Write rows partitioned by ``file_name``, overwriting only the partitions present in ``rows``.

        Rebalancing writes a small partition as one part file and splits a large one evenly.
        """
        self.write_arranged(rows.hint("rebalance", "file_name"))

    def write_arranged(self, rows: DataFrame) -> None:
        """Like ``write`` but without the shuffle, for input with few files per task. Preserves ordering by file."""
        writer = self._writer(rows.selectExpr(*self.schema.names))
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            "file_name"
        ).save(self.path)

    def write_empty(self, name: str) -> None:
        """Write an empty partition for the file, which ``partitionBy`` cannot do."""
        self._writer(empty_table(self.spark, self._part_schema)).save(
            f"{self.path}/{_encode_partition_dir(name)}"
        )
