"""Coerce scores and coordinates to storage types, so that a bad value affects one row instead of failing the load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from platewatch.functions.numbers import (
    is_whole_number,
    text_to_coordinate,
    to_coordinate,
    to_number,
)
from platewatch.functions.sql import column_map
from platewatch.functions.text import strip
from platewatch.schemas import COORDINATE_FIELDS

_SMALLINT_RANGE = "BETWEEN -32768 AND 32767"


def _validate_score(df: DataFrame) -> DataFrame:
    """Add ``_points`` (the score as a double) and a ``reject_reason`` for scores that do not fit a smallint."""
    if dict(df.dtypes)["score"] == "string":
        input_expr = strip("score")
        points_expr = to_number("_given")
        is_integer = is_whole_number("_given")
    else:
        input_expr = "score"
        points_expr = "CAST(_given AS DOUBLE)"
        is_integer = "_points = rint(_points)"
    reason_expr = f"""CASE
        WHEN _points IS NULL THEN NULL
        WHEN NOT ({is_integer}) THEN 'score_fraction'
        WHEN _points NOT {_SMALLINT_RANGE} THEN 'score_range'
    END"""
    return (
        df.selectExpr("*", f"{input_expr} AS _given")
        .selectExpr("*", f"{points_expr} AS _points")
        .selectExpr("* EXCEPT (_given)", f"{reason_expr} AS reject_reason")
    )


def coerce_score(df: DataFrame) -> DataFrame:
    """Cast ``score`` to smallint and add ``reject_reason``. See ``to_storage_types``."""
    score_expr = "CAST(IF(reject_reason IS NULL, _points, NULL) AS SMALLINT)"
    return _validate_score(df).withColumns(column_map(score=score_expr)).drop("_points")


def coerce_coordinates(df: DataFrame) -> DataFrame:
    """Cast the coordinates to their storage type. This never rejects a row, so it can be deferred to the last step."""
    string_columns = [
        name
        for name, dtype in df.dtypes
        if name in COORDINATE_FIELDS and dtype == "string"
    ]
    if string_columns:
        df = df.withColumns(
            column_map(**{name: strip(name) for name in string_columns})
        )
    coordinate_exprs = {
        name: (text_to_coordinate if name in string_columns else to_coordinate)(name)
        for name in COORDINATE_FIELDS
    }
    return df.withColumns(column_map(**coordinate_exprs))


def to_storage_types(df: DataFrame) -> DataFrame:
    """Cast string or numeric ``score`` and coordinate columns to their storage types, and add ``reject_reason``.

    A fractional or out-of-range score becomes null and sets the reason. Non-numeric strings and coordinates that
    overflow the storage type become null without rejecting the row.
    """
    return coerce_score(coerce_coordinates(df))


def get_rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rows that ``to_storage_types`` rejects, with their original values and ``reject_reason``."""
    return _validate_score(df).filter("reject_reason IS NOT NULL").drop("_points")
