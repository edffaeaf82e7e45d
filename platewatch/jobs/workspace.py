"""Storage layout for the pipeline stages."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from platewatch.runtime import scratch_dir
from platewatch.schemas import CLEANED_SCHEMA, RAW_SCHEMA
from platewatch.sources.file_folder import FileFolder
from platewatch.sources.manifest import FailedWindows, Manifest
from platewatch.sources.store import Store

logger = logging.getLogger(__name__)

REJECTED_ROWS_SCHEMA = StructType(
    [*CLEANED_SCHEMA, StructField("reject_reason", StringType())]
)


class Workspace:
    """Pipeline folders under one root. Data flows from API pages to ``raw``, then ``cleaned``, then ``store``."""

    def __init__(
        self, spark: SparkSession, root: str, cleaned_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.root = root
        self.manifest = Manifest(spark, f"{root}/fetch_progress")
        self.failed_windows = FailedWindows(spark, f"{root}/failed_windows")
        self.raw = FileFolder(spark, f"{root}/raw", RAW_SCHEMA, "csv")
        self.cleaned = FileFolder(
            spark, f"{root}/cleaned", CLEANED_SCHEMA, cleaned_format
        )
        self.rejects = FileFolder(spark, f"{root}/rejects", REJECTED_ROWS_SCHEMA)
        self.store = Store(spark, f"{root}/store")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Workspace:
        """Return the workspace at ``root``, or a new one in the shared scratch folder if no root is given."""
        return cls(spark, root or scratch_dir(spark, "workspace"))

    def set_up(self) -> list[str]:
        """Create any missing file folders and store tables, and return the names of the tables present."""
        self.raw.create()
        self.cleaned.create()
        tables = self.store.create().present_tables()
        logger.info("tables present: %s", ", ".join(tables))
        return tables
