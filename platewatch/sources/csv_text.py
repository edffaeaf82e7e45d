"""Parse many small CSV files, each with its own header, from one row of text per file.

Spark's CSV reader applies one header to all files and cannot reject an individual file. This module splits each file
into records and cells with regexes in a single task, so records are not shuffled. For large files see ``plain_csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions import csv_syntax
from platewatch.functions.csv_syntax import FIELD_NAMES
from platewatch.functions.sql import aliased_columns
from platewatch.functions.text import strip
from platewatch.operators.file_selection import IS_CSV
from platewatch.runtime import large_row_conf, materialize, repartition_if_needed

# The name of a row's source file. Spark reports it percent-encoded.
SOURCE_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B'))"


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a drop folder's ``.csv`` files as ``file_id``, ``file_name`` and ``content``, stripping any leading BOM."""
    return spark.read.text(path, wholetext=True, pathGlobFilter="*.csv").select(
        *aliased_columns(
            file_id="xxhash64(_metadata.file_path)",
            file_name=SOURCE_FILE_NAME_EXPR,
            content="trim(LEADING '\N{BYTE ORDER MARK}' FROM value)",
        )
    )


def _materialize_large_texts(files_df: DataFrame) -> DataFrame:
    with large_row_conf(files_df.sparkSession):
        return materialize(files_df)


def parse_files(files_df: DataFrame) -> DataFrame:
    """Return one row per ``.csv`` file with its ``header`` and ``records``, or a ``fault`` if it is malformed.

    A file is malformed if it has no header, an unclosed quote, or a record with more cells than the header.
    """
    fault_expr = f"""CASE
        WHEN array_size(lines) = 0 THEN 'no_header'
        WHEN {csv_syntax.ends_inside_quotes('element_at(lines, -1)')} THEN 'unclosed_quote'
        WHEN exists(cells, record -> array_size(record) > array_size(cells[0])) THEN 'too_many_cells'
    END"""
    # Wrapping these expressions in generators stops the optimiser from inlining them into downstream filters.
    lines_expr = f"explode(array({csv_syntax.split_records('content')})) AS lines"
    cells_expr = f"explode(array(transform(lines, line -> {csv_syntax.split_cells('line')}))) AS cells"
    return _materialize_large_texts(
        repartition_if_needed(files_df.filter(IS_CSV), "file_id")
        .selectExpr("file_id", "file_name", lines_expr)
        .selectExpr("*", cells_expr)
        .selectExpr("file_id", "file_name", "cells", f"{fault_expr} AS fault")
        .selectExpr(
            "* EXCEPT (cells)",
            "get(cells, 0) AS header",
            "IF(fault IS NULL, slice(cells, 2, array_size(cells)), NULL) AS records",
        )
    )


def explode_file_records(parsed_df: DataFrame) -> DataFrame:
    """Explode valid files into records with ``file_id``, ``file_name``, a 1-based ``record_no`` and the 27 fields."""
    return (
        parsed_df.selectExpr(
            "file_id",
            "file_name",
            "records",
            f"{csv_syntax.field_places('header')} AS places",
        )
        .selectExpr(
            "file_id", "file_name", "places", "posexplode(records) AS (place, record)"
        )
        .selectExpr(
            "file_id",
            "file_name",
            "place + 1 AS record_no",
            *csv_syntax.pick_fields("record", "places"),
        )
    )


def build_header_report(files_df: DataFrame) -> DataFrame:
    """Compare each ``.csv`` file's first non-empty line with the 27-field schema, ignoring the rest of the file."""
    is_expected_field = f"array_contains({FIELD_NAMES}, {{}})".format
    return _materialize_large_texts(
        files_df.filter(IS_CSV)
        .selectExpr(
            "file_id", "file_name", f"{csv_syntax.first_line('content')} AS line"
        )
        .selectExpr(
            "file_id",
            "file_name",
            f"IF(line = '', array(), {csv_syntax.split_cells('line')}) AS names",
        )
        .select(
            "*",
            *aliased_columns(
                surplus=f"filter(names, name -> NOT {is_expected_field('name')})",
                ranks=f"array_remove(transform(names, name -> array_position({FIELD_NAMES}, name)), 0L)",
            ),
        )
        .select(
            "file_id",
            "file_name",
            *aliased_columns(
                column_count="array_size(names)",
                missing_fields=f"array_join(array_except({FIELD_NAMES}, names), '|')",
                surplus_columns="concat_ws('|', surplus)",
                padded_columns=f"array_size(filter(surplus, name -> {is_expected_field(strip('name'))}))",
                in_order="ranks = sort_array(ranks)",
            ),
        )
    )
