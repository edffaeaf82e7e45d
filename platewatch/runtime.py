"""Helpers for shared scratch directories, lineage truncation and concurrent job submission."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_FILE = 2**20
BYTES_PER_TASK = 16 * 2**20


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach and which outlives any of them.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="platewatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for the config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def large_row_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes Parquet I/O for rows that each hold a whole API page or file.

    By default a task reads 4,096 rows per batch and writes 100 before checking their size, which can take gigabytes
    of memory for rows this large.
    """
    return session_defaults(
        spark,
        {
            "spark.sql.parquet.columnarReaderBatchSize": "16",
            "parquet.page.size.row.check.min": "1",
        },
    )


def _input_size_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df``. The plan's own size estimate would be inflated by joins."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        source.relation().sizeInBytes()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )


def bounded_task_conf(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that bounds partition size for actions on ``df``.

    Use it when tasks hold their partition in memory, as when grouping by whole records. In memory such rows take
    about twenty times their Parquet size, so the partition count scales with the input size on both sides of a
    shuffle. A larger input then produces more tasks instead of larger ones.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(_input_size_bytes(df) / BYTES_PER_TASK)
    default_partitions = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": spark.conf.get(
            "spark.sql.shuffle.partitions"
        ),
    }
    return session_defaults(
        spark,
        {
            key: str(num_partitions)
            for key, count in default_partitions.items()
            if num_partitions > int(count)
        },
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so that it is cheap to reuse and survives executor loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """Materialize ``df`` as a Parquet table, giving the planner accurate size statistics and enabling column pruning.

    Loops that join a DataFrame with others derived from it must use this instead of ``materialize``. A checkpoint
    inherits the planner's size estimate, which each join multiplies. After a few dozen iterations, storing the
    estimate itself would exhaust the heap.

    The shuffle partition count is tuned for a job's largest step. Pass ``expected_rows`` to coalesce a small result
    and avoid writing a tiny file per partition.
    """
    if expected_rows is not None:
        df = df.coalesce(
            max(
                expected_rows // ROWS_PER_FILE,
                df.sparkSession.sparkContext.defaultParallelism,
            )
        )
    path = scratch_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` if it would use at most half the cores. Otherwise return it without a shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``df`` is within the session's auto-broadcast join threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python values. Using Arrow gives the planner its size and needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising, so no writes continue in the background.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
