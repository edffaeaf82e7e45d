"""Precompute the hosted dashboard's panels for every cuisine, so filtering by cuisine is a lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame

from platewatch.analytics.dashboard import (
    HOSTED,
    TOP_VIOLATIONS,
    Dashboard,
    average_scores,
    add_violation_descriptions,
)
from platewatch.analytics.totals import aggregate_by_restaurant, aggregate_totals_by
from platewatch.functions.dates import month_start
from platewatch.functions.sql import aliased_columns
from platewatch.operators.filters import filter_isin
from platewatch.operators.skew import salted_join
from platewatch.runtime import materialize


def _select_restaurant_dimensions(dashboard: Dashboard) -> DataFrame:
    return dashboard.restaurants.select(
        "camis", *aliased_columns(boro=HOSTED.text("boro"), cuisine=HOSTED.cuisine)
    )


def build_score_panels(dashboard: Dashboard) -> dict[str, DataFrame]:
    """Build the grade, month and borough panels by ``cuisine`` in one pass over the inspections."""
    restaurant_totals_df = aggregate_by_restaurant(
        dashboard.tables.inspections.filter(dashboard.selection.in_date_range),
        _select_restaurant_dimensions(dashboard),
        grade=f"IF({HOSTED.is_graded}, {HOSTED.grade}, NULL)",
        month=month_start("inspection_date"),
    )
    totals_df = materialize(
        aggregate_totals_by(restaurant_totals_df, "cuisine", "boro", "grade", "month")
    )
    filtered_df = filter_isin(totals_df, "boro", dashboard.selection.boroughs)
    graded_df = filtered_df.filter("grade IS NOT NULL")
    return {
        "grade_distribution": graded_df.groupBy("cuisine", "grade").agg(
            *aliased_columns(inspections="sum(visits)")
        ),
        "monthly_score_trend": average_scores(filtered_df, "month", "cuisine"),
        "score_by_borough": average_scores(totals_df, "boro", "cuisine"),
    }


def top_violations(dashboard: Dashboard, top_n: int = TOP_VIOLATIONS) -> DataFrame:
    """Return each cuisine's most cited violation codes with their descriptions. Ties go to the lower code."""
    tables = dashboard.tables
    filters = dashboard.selection
    restaurants_df = filter_isin(
        _select_restaurant_dimensions(dashboard), "boro", filters.boroughs
    ).drop("boro")
    inspections_df = salted_join(
        tables.inspections.filter(filters.in_date_range),
        restaurants_df,
        ["camis"],
        row_key="id",
    )
    links_df = tables.links.filter("violation_code IS NOT NULL")
    counts_df = (
        salted_join(
            links_df,
            inspections_df.selectExpr("id AS inspection_id", "cuisine"),
            ["inspection_id"],
            row_key="id",
        )
        .groupBy("cuisine", "violation_code")
        .agg(*aliased_columns(citations="count(*)"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY cuisine ORDER BY citations DESC, violation_code) AS position",
        )
        .filter(f"position <= {top_n:d}")
    )
    return add_violation_descriptions(counts_df, tables.violations)
