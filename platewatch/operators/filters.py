"""Row filters shared by the jobs and the reports."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def filter_isin(
    df: DataFrame, expression: str, allowed_values: Collection[str]
) -> DataFrame:
    """Keep rows where ``expression`` is in ``allowed_values``. An empty collection disables the filter."""
    return (
        df.filter(expr(expression).isin(list(allowed_values))) if allowed_values else df
    )


def where_computed(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns without predicate pushdown.

    Spark would push a plain filter below the projection by inlining the column expressions, repeating the parsing
    or cleaning for every reference. A non-deterministic column blocks the pushdown.
    """
    return (
        df.selectExpr("*", f"({condition}) AND spark_partition_id() >= 0 AS _keep")
        .filter("_keep")
        .drop("_keep")
    )
