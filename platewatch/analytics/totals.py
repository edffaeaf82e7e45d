"""Score totals per restaurant, the common first step of most analyses.

Inspections are pre-aggregated per permit before the join to restaurants to avoid skew: even a permit with a third of
all inspections contributes only a few rows. The sums and counts then roll up exactly to any coarser grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from platewatch.functions.numbers import to_decimal
from platewatch.functions.sql import aliased_columns

_INSPECTION_AGGREGATES = {
    "visits": "count(*)",
    "scored": "count(score)",
    "points": "sum(score)",
    "squares": "sum(CAST(score AS BIGINT) * score)",
}

SCORED = "score IS NOT NULL"
SCORED_AND_DATED = "score IS NOT NULL AND inspection_date IS NOT NULL"
MEAN_SCORE = "try_divide(points, scored)"


def aggregate_by_permit(inspections: DataFrame, **dimensions: str) -> DataFrame:
    """Aggregate inspections by ``camis`` and ``dimensions``.

    The totals are ``visits`` (row count), ``scored`` (non-null score count), ``points`` (sum of scores) and
    ``squares`` (sum of squared scores).
    """
    return inspections.groupBy("camis", *aliased_columns(**dimensions)).agg(
        *aliased_columns(**_INSPECTION_AGGREGATES)
    )


def aggregate_by_restaurant(
    inspections: DataFrame, restaurants: DataFrame, **dimensions: str
) -> DataFrame:
    """Join the ``aggregate_by_permit`` totals to ``restaurants``, dropping permits with no matching restaurant."""
    return aggregate_by_permit(inspections, **dimensions).join(restaurants, "camis")


def sum_totals(**extra_aggs: str) -> list[Column]:
    """Return aggregate columns that sum each total, plus any ``extra_aggs``. Spark prunes the unused ones."""
    return aliased_columns(
        **{name: f"sum({name})" for name in _INSPECTION_AGGREGATES}, **extra_aggs
    )


def aggregate_totals_by(
    totals: DataFrame, *columns: str, **expressions: str
) -> DataFrame:
    """Roll up totals to the grain of the given columns and named expressions."""
    return totals.groupBy(*columns, *aliased_columns(**expressions)).agg(*sum_totals())


def sum_squared_deviations(
    count_col: str = "scored", sum_col: str = "points", sum_sq_col: str = "squares"
) -> str:
    """Build a SQL expression for the sum of squared deviations from the mean.

    The subtraction uses exact decimal arithmetic, so constant scores give exactly 0.
    """
    return f"(CAST({to_decimal(count_col)} * {to_decimal(sum_sq_col)} - {to_decimal(sum_col)} * {to_decimal(sum_col)} AS DOUBLE) / {count_col})"
