"""Helpers for running NumPy and Arrow code inside Spark tasks on size-bounded batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewatch.functions.sql import quoted
from platewatch.runtime import scratch_dir
from platewatch.sources.storage import Folder

# Keep batches small: intermediate arrays use dozens of times as much memory as the input text.
BATCH_BYTES = 2 * 2**20
_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# The columns of one output batch. Each must be convertible to an Arrow array.
type Columns = Sequence[Any]


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if the session has none, and ship this package to the Python workers."""
    if spark.conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_CONF, 4 * BATCH_BYTES)
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        # The package was already submitted as an archive.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_path in sorted(package_dir.rglob("*.py")):
            archive.write(source_path, source_path.relative_to(package_dir.parent))
    folder, _, filename = f"{scratch_dir(spark, package_dir.name)}.zip".rpartition("/")
    Folder(spark, folder).write_bytes(filename, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{filename}")


def with_shuffle_hash_hint(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow, corpus-scale table to avoid broadcasting it or sorting the texts."""
    return df.hint("shuffle_hash")


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots."""
    return col(quoted(name))


def sanitize_text(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(quoted_col(name), lit("")))


def unpack_struct(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Expand a struct into top-level columns, replacing any existing columns listed in ``field_names``.

    Using the ``inline`` generator stops the optimiser from re-evaluating an expensive struct for each reference.
    """
    replaced_names = {name.lower() for name in field_names}
    passthrough_cols = [
        quoted_col(name) for name in df.columns if name.lower() not in replaced_names
    ]
    return df.select(*passthrough_cols, inline(array(struct_col)))


def _iter_batch_slices(values: pa.Array) -> Iterator[slice]:
    """Yield row slices totalling about ``BATCH_BYTES`` text bytes or list items each, never splitting a value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    end_offsets = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64)
    total_size = int(end_offsets.max(initial=0)) + 1
    batch_ids = end_offsets * max(round(total_size / BATCH_BYTES), 1) // total_size
    batch_starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*batch_starts, len(values)])
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema)


def add_columns(
    df: DataFrame,
    input_col: Column,
    make_processor: Callable[[], Callable[[pa.Array], Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns in ``schema_ddl``, computed from ``input_col`` by an Arrow UDF.

    Each task calls ``make_processor`` once to create its batch function. Only ``input_col`` leaves the JVM.
    """
    prepare_workers(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_batch = make_processor()
        for batch in batches:
            for row_slice in _iter_batch_slices(batch):
                yield _to_record_batch(
                    process_batch(batch[row_slice]), schema
                ).to_struct_array()

    return unpack_struct(df, arrow_udf(compute, schema_ddl)(input_col), schema.names)


def map_batches(
    df: DataFrame,
    process_batches: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Map each partition's batches to any number of rows. Batches with a ``text`` column are first split by size."""
    prepare_workers(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    has_text = "text" in df.columns

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if has_text:
            batches = (
                batch[row_slice]
                for batch in batches
                for row_slice in _iter_batch_slices(batch["text"])
            )
        return (
            _to_record_batch(columns, schema) for columns in process_batches(batches)
        )

    return df.mapInArrow(compute, schema_ddl)
