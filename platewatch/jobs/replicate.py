"""Maintain a full read replica of the store for dashboards."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession

from platewatch.jobs.batching import SPARK_ERRORS
from platewatch.runtime import run_concurrently
from platewatch.schemas import STORE_TABLES
from platewatch.sources.replica import ReadyFlag
from platewatch.sources.storage import Folder
from platewatch.sources.store import open_tables
from platewatch.sources.tables import save_table

logger = logging.getLogger(__name__)

MAX_ATTEMPTS = 5
RETRY_SECONDS = 5.0


def is_ready(spark: SparkSession, replica: str) -> bool:
    """Return whether the replica contains a complete copy of the store."""
    return ReadyFlag(spark, replica).is_set()


def _copy_store(spark: SparkSession, source: str, replica: str) -> None:
    ready_flag = ReadyFlag(spark, replica)
    ready_flag.withdraw()
    tables = open_tables(spark, source)
    run_concurrently(
        spark,
        *(
            partial(save_table, tables.read(table), replica, table.name)
            for table in STORE_TABLES
        ),
    )
    ready_flag.set()


def replicate(
    spark: SparkSession,
    source: str,
    replica: str,
    pause: Callable[[float], None] = time.sleep,
) -> None:
    """Overwrite the replica's four tables with those of ``source``, preserving column types, then mark it ready.

    A failed copy is retried from scratch with linear backoff, up to ``MAX_ATTEMPTS`` attempts in total.
    """
    if Folder(spark, source).uri() == Folder(spark, replica).uri():
        raise ValueError("the replica cannot be its own source")
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            return _copy_store(spark, source, replica)
        except SPARK_ERRORS:
            if attempt == MAX_ATTEMPTS:
                raise
            logger.warning(
                "attempt %d of %d failed", attempt, MAX_ATTEMPTS, exc_info=True
            )
            pause(RETRY_SECONDS * attempt)
