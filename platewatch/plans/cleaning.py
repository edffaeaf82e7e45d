"""Queries that run the full cleaning pipeline, or a single rule in isolation to show its effect on the raw feed."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions import text
from platewatch.functions.sql import aliased_columns
from platewatch.jobs import clean
from platewatch.jobs.workspace import Workspace
from platewatch.operators import cleaning, coercion
from platewatch.runtime import (
    bounded_task_conf,
    create_local_dataframe,
    materialize,
    scratch_dir,
    repartition_if_needed,
)
from platewatch.schemas import COORDINATE_FIELDS, DATE_FIELDS, FIELDS
from platewatch.sources.file_folder import FileTable
from platewatch.sources.tables import (
    read_table_with_inferred_schema,
    read_table,
    save_table,
)

logger = logging.getLogger(__name__)


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_inspections")


def _read_raw_fields(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    return _read_raw(spark, data_dir).selectExpr("row_id", *fields)


def clean_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skip: Collection[str] = (),
) -> DataFrame:
    """Clean every raw file into a file of the same name and return the rows written. ``skip`` lists rules to disable."""
    cleaned_folder = Workspace.at(spark, output_dir).cleaned
    return cleaned_folder.read(
        [
            outcome.file_name
            for outcome in clean.clean_rows(
                _read_raw(spark, data_dir), cleaned_folder, skip
            )
        ]
    )


def clean_new_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the listed raw files that have no cleaned output yet, and report each file's status and row counts."""
    listing = read_table(spark, data_dir, "bucket_files")
    workspace = Workspace.at(spark, output_dir)
    outcomes = clean.clean_listed_files(
        listing, FileTable(_read_raw(spark, data_dir)), workspace.cleaned
    )
    report = create_local_dataframe(
        spark, outcomes, clean.FILE_OUTCOME_SCHEMA
    ).coalesce(1)
    return save_table(report, workspace.root, "cleaning_report").drop("error")


def clean_csv_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming CSV files, each using its own header, and report read status and output statistics per file."""
    return clean.clean_csv_texts(
        read_table(spark, data_dir, "csv_files"),
        output_dir or scratch_dir(spark, "csv"),
    ).drop("error")


def cleaning_changes_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning sets to null or fills in, per raw file and field."""
    return cleaning.count_changes_per_field(
        repartition_if_needed(_read_raw(spark, data_dir), "row_id")
    )


def normalize_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null tokens in the raw rows with nulls, and count the replaced cells per row."""
    null_count_expr = f"array_size(array_remove(array({', '.join(f'isnull({name})' for name in FIELDS)}), false))"
    df = repartition_if_needed(
        _read_raw_fields(spark, data_dir, FIELDS), "row_id"
    ).selectExpr("*", f"{null_count_expr} AS nulls_before")
    return cleaning.normalize_nulls(df).selectExpr(
        "* EXCEPT (nulls_before)", f"{null_count_expr} - nulls_before AS nulled_cells"
    )


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip and collapse whitespace in the raw rows, and count the stripped and changed cells per row."""
    raw_df = cleaning.strip_column_names(
        read_table_with_inferred_schema(spark, data_dir, "raw_inspections")
    )
    df = repartition_if_needed(
        cleaning.enforce_column_layout(raw_df).drop("file_name"), "row_id"
    )
    cells_expr = f"array({', '.join(FIELDS)})"
    return (
        cleaning.normalize_whitespace(df.selectExpr("*", f"{cells_expr} AS given"))
        .selectExpr(
            "* EXCEPT (given)",
            f"array_compact(zip_with(given, {cells_expr}, (old, new) -> IF(old = new, NULL, old))) AS changed",
        )
        .selectExpr(
            "* EXCEPT (changed)",
            f"array_size(filter(changed, old -> old != {text.strip('old')})) AS stripped_cells",
            "array_size(changed) AS changed_cells",
        )
    )


def title_case_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw row's trade name, borough, street and inspection type to title case."""
    return cleaning.normalize_caps(
        repartition_if_needed(
            _read_raw_fields(spark, data_dir, cleaning.TITLE_CASE_FIELDS), "row_id"
        )
    )


def normalize_location_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's borough, coordinates and location string, with source placeholders replaced by nulls."""
    df = _read_raw_fields(spark, data_dir, ("boro", *COORDINATE_FIELDS, "location"))
    return df.transform(cleaning.normalize_boro).transform(cleaning.normalize_coords)


def parse_and_fill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's three dates, filling a missing inspection or grade date from the other.

    ``filled`` names the column that was filled, if any.
    """
    filled_expr = """CASE WHEN inspection_date IS NULL AND grade_date IS NOT NULL THEN 'inspection_date'
        WHEN grade_date IS NULL AND inspection_date IS NOT NULL THEN 'grade_date' END"""
    df = cleaning.tidy_cells(_read_raw_fields(spark, data_dir, DATE_FIELDS)).selectExpr(
        "*", f"{filled_expr} AS filled"
    )
    return df.transform(cleaning.infer_dates).transform(cleaning.parse_dates)


def infer_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's score and grade, and whether the grade was ``inferred`` from the score."""
    df = cleaning.parse_numbers(
        _read_raw_fields(spark, data_dir, ("score", "grade")), ["score"]
    )
    graded_df = cleaning.infer_grades(
        df.selectExpr("*", "grade IS NULL AS was_missing")
    )
    return graded_df.selectExpr(
        "row_id", "score", "grade", "was_missing AND grade IS NOT NULL AS inferred"
    )


def clean_phone_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's ten-digit phone number (null if invalid) and the digit count of the original value."""
    df = _read_raw_fields(spark, data_dir, ["phone"])
    return cleaning.clean_phone(
        df.selectExpr("*", f"length({text.digits('phone')}) AS digit_count")
    )


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine raw rows that fail the type or required-field checks, and return the rejection reasons."""
    raw_df = read_table_with_inferred_schema(spark, data_dir, "raw_inspections")
    rejected_df = clean.quarantine_rows(
        raw_df, output_dir or scratch_dir(spark, "quarantine")
    )
    return rejected_df.select(
        "row_id", "file_name", "reason", "bad_types", "missing_required"
    )


def remove_duplicate_rows(
    spark: SparkSession, data_dir: str, compared: Sequence[str] = FIELDS
) -> DataFrame:
    """Deduplicate each raw file on the ``compared`` columns, keeping the first record and its count in ``copies``.

    The number of rows dropped from each file is logged.
    """
    raw_df = _read_raw(spark, data_dir)
    output_columns = (
        "row_id",
        "file_name",
        "camis",
        "inspection_date",
        "violation_code",
    )
    with bounded_task_conf(raw_df):
        deduplicated_df = materialize(
            cleaning.deduplicate_with_counts(raw_df, compared, output_columns)
        )
    for file_name, dropped_count in sorted(
        deduplicated_df.groupBy("file_name")
        .agg(*aliased_columns(dropped="sum(copies - 1)"))
        .collect()
    ):
        logger.info("%s: %d duplicate rows dropped", file_name, dropped_count)
    return deduplicated_df


def coerce_to_storage_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast raw scores and coordinates to the store's types, saving the rows that fail as ``rejected_rows``."""
    raw_df = _read_raw(spark, data_dir)
    save_table(
        coercion.get_rejected_rows(raw_df),
        output_dir or scratch_dir(spark, "rejects"),
        "rejected_rows",
    )
    return coercion.to_storage_types(
        raw_df.select("row_id", "score", *COORDINATE_FIELDS)
    )
