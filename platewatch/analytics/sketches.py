"""Distinct counts, quantiles and frequent values computed from mergeable sketches and histograms."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from platewatch.analytics.totals import SCORED, aggregate_by_restaurant
from platewatch.functions.dates import month_label, month_start
from platewatch.functions.sql import column_map, aliased_columns
from platewatch.functions.text import ROLLUP_LABEL, label, fill_rollup_label
from platewatch.sources.tables import StoreTables

# 2**14 registers give a standard error of 0.8% and use at most 16 KB.
HLL_PRECISION = 14
PERCENTILES = (25, 50, 75, 90, 99)
PROFILED_FIELDS = ("camis", "dba", "phone", "zipcode", "violation_code")

_TASKS_PER_MERGE = 500


def restaurant_sketches(tables: StoreTables) -> DataFrame:
    """Count inspections and build a HyperLogLog ``sketch`` of the inspected permits per borough and month."""
    dated_inspections = tables.inspections.filter("inspection_date IS NOT NULL")
    return (
        aggregate_by_restaurant(
            dated_inspections, tables.restaurants, month=month_start("inspection_date")
        )
        .groupBy(*aliased_columns(boro=label("boro"), month=month_label("month")))
        .agg(
            *aliased_columns(
                inspections="sum(visits)",
                sketch=f"hll_sketch_agg(xxhash64(camis), {HLL_PRECISION})",
            )
        )
    )


def estimate_distinct_restaurants(sketches: DataFrame) -> DataFrame:
    """Estimate distinct restaurants per borough and month, with totals, from any subset of ``restaurant_sketches``."""
    return (
        sketches.cube("boro", "month")
        .agg(
            *aliased_columns(
                inspections="sum(inspections)",
                restaurants="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
        .withColumns(
            column_map(boro=fill_rollup_label("boro"), month=fill_rollup_label("month"))
        )
    )


def score_percentiles(
    tables: StoreTables, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute score percentiles city-wide, per borough and per cuisine.

    Scores are 16-bit integers, so a histogram has bounded size and gives exact percentiles.
    """
    cuisine_label = label("cuisine_description")
    stack_expr = f"stack(3, 'city', '{ROLLUP_LABEL}', 'boro', {label('boro')}, 'cuisine', {cuisine_label}) AS (level, label)"
    percentile_aggs = {
        f"p{pct}": f"min(value) FILTER (WHERE 100 * at_or_below >= {pct:d} * total)"
        for pct in percentiles
    }
    return (
        aggregate_by_restaurant(
            tables.inspections.filter(SCORED),
            tables.restaurants,
            value="CAST(score AS INT)",
        )
        .selectExpr(stack_expr, "value", "scored")
        .groupBy("level", "label", "value")
        .agg(*aliased_columns(n="sum(scored)"))
        .withColumns(
            column_map(
                total="sum(n) OVER (PARTITION BY level, label)",
                at_or_below="sum(n) OVER (PARTITION BY level, label ORDER BY value)",
            )
        )
        .groupBy("level", "label")
        .agg(*aliased_columns(inspections="sum(n)", **percentile_aggs))
    )


def find_frequent_values(
    df: DataFrame, fields: Sequence[str] = PROFILED_FIELDS, min_support: float = 0.01
) -> DataFrame:
    """Find the values of each text field that occur in at least a ``min_support`` fraction of all rows.

    False positives are possible, but none with a frequency below half of ``min_support``. A single pass builds one
    frequent-items sketch per field, sized to keep the frequency error under a quarter of ``min_support``.

    Sketches are merged in two stages so that no single task receives a sketch from every other task. The second
    stage is also a grouped aggregation, so empty input returns no rows instead of merging zero sketches.
    """
    max_tracked = math.ceil(14 / min_support)
    top_k = math.ceil(2 / min_support)
    partial_aggs = {
        name: f"approx_top_k_accumulate({name}, {max_tracked})" for name in fields
    }
    final_aggs = {
        name: f"approx_top_k_estimate(approx_top_k_combine({name}, {max_tracked}), {top_k})"
        for name in fields
    }
    stack_args = ", ".join(f"'{name}', {name}" for name in fields)
    return (
        df.selectExpr(
            *fields, f"spark_partition_id() DIV {_TASKS_PER_MERGE} AS task_group"
        )
        .groupBy("task_group")
        .agg(*aliased_columns(n="count(*)", **partial_aggs))
        .groupBy(*aliased_columns(any_rows="n > 0"))
        .agg(*aliased_columns(total_rows="sum(n)", **final_aggs))
        .selectExpr(
            f"stack({len(fields)}, {stack_args}) AS (field, items)", "total_rows"
        )
        .selectExpr("field", "inline(items) AS (value, estimated_rows)", "total_rows")
        .filter(
            f"value IS NOT NULL AND estimated_rows >= {0.75 * min_support}D * total_rows"
        )
    )
