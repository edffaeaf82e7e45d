"""Helpers for running streaming queries with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from platewatch.runtime import session_defaults
from platewatch.sources.file_folder import FileFolder, FileTable

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Split a backlog into micro-batches of roughly this size, so only one batch is reprocessed after a failure.
BYTES_PER_BATCH = 2**38
FILES_PER_CALL = 50


def _get_state_store_conf(spark: SparkSession) -> dict[str, str]:
    """Return state store defaults, which session settings override. A query captures them when it starts.

    State grows with the data, so it is kept in RocksDB rather than on the heap. State partitions are never coalesced,
    so local mode uses one per core instead of Spark's default of 200.
    """
    defaults = {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER}
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults


def run_available_now(
    stream_df: DataFrame, checkpoint_dir: str, handler: Callable[[DataFrame, int], None]
) -> None:
    """Call ``handler`` with the new or updated rows of each micro-batch until all available input is processed."""
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    with session_defaults(
        stream_df.sparkSession, _get_state_store_conf(stream_df.sparkSession)
    ):
        query = writer.trigger(availableNow=True).foreachBatch(handler).start()
    query.awaitTermination()


def process_new_files(
    folder: FileFolder,
    checkpoint_dir: str,
    handler: Callable[[DataFrame], object],
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> None:
    """Call ``handler`` with the rows of new files, several files at a time. The handler must be idempotent.

    The stream is used only to discover new files. Each is then read in full, so the handler never sees a partial file.
    """

    def handle_batch(batch_df: DataFrame, _: int) -> None:
        for file_names in batched(FileTable(batch_df).names(), FILES_PER_CALL):
            handler(folder.read(file_names))

    new_files = folder.read_stream(maxBytesPerTrigger=bytes_per_batch).select(
        "file_name"
    )
    run_available_now(new_files, checkpoint_dir, handle_batch)
