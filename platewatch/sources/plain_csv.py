"""Read plain CSV files, each with its own header. Files with the same header share one Spark CSV read.

Cells may contain line breaks, so each file is parsed by a single task. To parse it only once, the records are
materialized as a table in the shared folder, which can then be read in parallel.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StringType, StructField, StructType

from platewatch.functions.sql import column_map, aliased_columns
from platewatch.operators.filters import where_computed
from platewatch.runtime import materialize_as_table
from platewatch.schemas import FILE_ORDER_COLUMNS, build_schema
from platewatch.sources.csv_text import SOURCE_FILE_NAME_EXPR
from platewatch.sources.storage import Folder

# Escape quotes by doubling, allow multi-line cells and disable trimming, so values round-trip unchanged.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_GLOB_SYNTAX = re.compile(r"[\\*?\[\]{}]")


class UnreadableFileError(ValueError):
    """Raised when a file cannot be read because of its name or header."""


def _read_csv_group(
    spark: SparkSession, paths: Sequence[str], header: Sequence[str], is_crlf: bool
) -> DataFrame:
    """Read records as ``file_name``, ``cells`` and an increasing ``row_id``. A cell count mismatch fails the read."""
    cell_exprs = [f"cell_{index}" for index in range(len(header))]
    records_df = spark.read.options(
        **CSV_OPTIONS, columnNameOfCorruptRecord="misfit"
    ).csv(list(paths), build_schema([*cell_exprs, "misfit"]))
    if is_crlf:
        # Strip the trailing CR here, because setting lineSep to CRLF would also rewrite line breaks inside cells.
        cell_exprs[-1] = rf"nullif(regexp_replace({cell_exprs[-1]}, '\r\\z', ''), '')"
    error_expr = f"raise_error({SOURCE_FILE_NAME_EXPR} || ' has a record with more or fewer cells than its header')"
    validated_cells_expr = rf"CASE WHEN misfit IS NULL THEN array({', '.join(cell_exprs)}) WHEN misfit RLIKE '\\S' THEN {error_expr} END"
    return (
        records_df.select(
            *aliased_columns(
                file_name=SOURCE_FILE_NAME_EXPR, cells=validated_cells_expr
            )
        )
        .transform(where_computed, "cells IS NOT NULL")
        .selectExpr("*", "monotonically_increasing_id() AS row_id")
    )


def _typed(field: StructField, header: Sequence[str]) -> str:
    if field.name in FILE_ORDER_COLUMNS:
        return field.name
    raw_expr = (
        f"nullif(cells[{header.index(field.name)}], '')"
        if field.name in header
        else "NULL"
    )
    cast_expr = f"try_cast({raw_expr} AS {field.dataType.simpleString()})"
    if field.dataType != StringType():
        error_expr = f"raise_error(file_name || ' has an unreadable {field.name}: ' || {raw_expr})"
        cast_expr = f"IF({raw_expr} IS NULL, NULL, coalesce({cast_expr}, {error_expr}))"
    return f"{cast_expr} AS {field.name}"


def read_plain_csv_files(
    spark: SparkSession,
    folder_path: str,
    names: Collection[str],
    schema: StructType,
    required_columns: Collection[str] = (),
) -> DataFrame:
    """Read one or more CSV files into the given schema, with a 1-based ``row_id`` within each file.

    Columns are matched by exact name. Empty cells and missing columns become null, but ``required_columns`` must be
    present. A record with the wrong cell count or an uncastable value raises an error that names the file.
    """
    folder = Folder(spark, folder_path)
    paths_by_header = defaultdict(list)
    for name in names:
        if name.startswith(("_", ".")):
            raise UnreadableFileError(f"{name} has a name that Spark treats as hidden")
        header_line = folder.first_line(name).removeprefix("\N{BYTE ORDER MARK}")
        header = tuple(
            next(csv.reader([header_line.removesuffix("\r").replace("\r", " ")]))
        ) or ("",)
        if missing_columns := [
            field for field in required_columns if field not in header
        ]:
            raise UnreadableFileError(
                f"{name} lacks the columns {', '.join(missing_columns)}"
            )
        paths_by_header[header, header_line.endswith("\r")].append(
            folder_path + "/" + _GLOB_SYNTAX.sub(r"\\\g<0>", name)
        )

    group_dfs = (
        _read_csv_group(spark, paths, header, is_crlf).selectExpr(
            *(_typed(field, header) for field in schema)
        )
        for (header, is_crlf), paths in paths_by_header.items()
    )
    records_df = materialize_as_table(reduce(DataFrame.union, group_dfs))
    # Safe to broadcast: one row per file name, and the names already fit on the driver.
    offsets_df = broadcast(
        records_df.groupBy("file_name").agg(*aliased_columns(opening="min(row_id)"))
    )
    numbered_df = records_df.join(offsets_df, "file_name").withColumns(
        column_map(row_id="row_id - opening + 1")
    )
    return numbered_df.select(*schema.names)
