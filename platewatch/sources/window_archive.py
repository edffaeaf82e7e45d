"""Archive of cleaned rows, partitioned by inspection date rather than by source file."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platewatch.operators.date_windows import WINDOW_DAYS, window_name_for_date
from platewatch.schemas import LOADABLE_SCHEMA
from platewatch.sources.storage import Folder

UNASSIGNED = "unassigned"

_WINDOW_PARTITION_PATTERN = re.compile(r"window_name=([\d-]+)_([\d-]+)")


class WindowArchive:
    """Stores one partition per date window from ``start`` to ``end``, plus one for null or out-of-range dates."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        start: date,
        end: date,
        days: int = WINDOW_DAYS,
    ) -> None:
        self._spark = spark
        self._path = path
        self._window = f"coalesce({window_name_for_date('inspection_date', start, end, days)}, '{UNASSIGNED}')"

    def write(self, df: DataFrame) -> None:
        """Overwrite only the window partitions that ``df`` has rows for.

        Files are sorted by date and permit, so readers can skip most of them using Parquet statistics. Including
        ``row_id`` in the sort key lets a skewed date or permit be split across tasks.
        """
        windowed_df = df.selectExpr("*", f"{self._window} AS window_name")
        writer = windowed_df.orderBy(
            "window_name", "inspection_date", "camis", "row_id"
        ).write.partitionBy("window_name")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._path
        )

    def windows(self) -> list[tuple[date, date]]:
        """Return the first and last date of each non-empty window, oldest first."""
        matches = filter(
            None,
            map(
                _WINDOW_PARTITION_PATTERN.fullmatch,
                Folder(self._spark, self._path).children(),
            ),
        )
        return sorted(
            (date.fromisoformat(match[1]), date.fromisoformat(match[2]))
            for match in matches
        )

    def read(self) -> DataFrame:
        """Read all rows, including the ``window_name`` partition column."""
        return self._spark.read.schema(
            StructType(list(LOADABLE_SCHEMA)).add("window_name", "string")
        ).parquet(self._path)
