"""Comparisons between boroughs and neighbourhoods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from platewatch.analytics.totals import (
    MEAN_SCORE,
    SCORED,
    SCORED_AND_DATED,
    sum_totals,
    aggregate_by_permit,
    aggregate_by_restaurant,
    sum_squared_deviations,
    aggregate_totals_by,
)
from platewatch.functions.geo import IN_MAP_BOX, grid_cell
from platewatch.functions.grades import normalize_grade
from platewatch.functions.numbers import compare_means, to_decimal, rounded_ratio
from platewatch.functions.sql import column_map, aliased_columns
from platewatch.functions.text import ROLLUP_LABEL, label, trim_to_null
from platewatch.operators.filters import filter_isin
from platewatch.operators.ridge import fit_ridge_effects
from platewatch.runtime import materialize
from platewatch.sources.tables import StoreTables

REGION_LEVELS = ("boro", "nta", "community_board", "zipcode")


def _unpivot_expr(columns: Sequence[str], aliases: str) -> str:
    """Build a ``stack`` expression that unpivots ``columns`` into one (name, value) row each."""
    return (
        f"stack({len(columns)}, "
        + ", ".join(f"'{column}', {column}" for column in columns)
        + f") AS ({aliases})"
    )


def restaurant_density(
    restaurants: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Compute restaurant counts and density per region at each of the ``REGION_LEVELS``.

    Region boundaries are unavailable, so area is approximated by the number of occupied grid cells.
    """
    cell_exprs = {
        name: f"IF({IN_MAP_BOX}, {index}, NULL)"
        for name, index in grid_cell(cells_per_degree).items()
    }
    return (
        restaurants.select(
            *aliased_columns(
                **{level: label(level) for level in REGION_LEVELS}, **cell_exprs
            )
        )
        .selectExpr(_unpivot_expr(REGION_LEVELS, "level, region"), *cell_exprs)
        .groupBy("level", "region", *cell_exprs)
        .agg(*aliased_columns(n="count(*)"))
        .groupBy("level", "region")
        .agg(
            *aliased_columns(
                restaurants="sum(n)",
                located="sum(IF(cell_y IS NULL, 0, n))",
                cells="count(cell_y)",
            )
        )
        .selectExpr(
            "level",
            "region",
            "restaurants",
            "restaurants / sum(restaurants) OVER (PARTITION BY level) AS share",
            "located",
            "cells",
            "try_divide(located, cells) AS per_cell",
        )
    )


def score_histogram(tables: StoreTables, band_width: int = 10) -> DataFrame:
    """Count inspections per score band, with per-band and cumulative shares, city-wide and per borough."""
    band_start = f"CAST(score AS INT) - pmod(CAST(score AS INT), {band_width:d})"
    scope_total = "sum(inspections) OVER (PARTITION BY scope)"
    return (
        aggregate_by_restaurant(
            tables.inspections.filter(SCORED), tables.restaurants, band_start=band_start
        )
        .selectExpr(
            f"explode(array('{ROLLUP_LABEL}', {label('boro')})) AS scope",
            "band_start",
            "scored",
        )
        .groupBy("scope", "band_start")
        .agg(*aliased_columns(inspections="sum(scored)"))
        .withColumns(
            column_map(
                share=f"inspections / {scope_total}",
                cumulative_share=f"sum(inspections) OVER (PARTITION BY scope ORDER BY band_start) / {scope_total}",
            )
        )
    )


def region_strictness(tables: StoreTables, min_inspections: int = 20) -> DataFrame:
    """Compare each borough's and neighbourhood's mean score with the city mean, including standard error and rank."""
    regions = tables.restaurants.select(
        "camis", *aliased_columns(boro=trim_to_null("boro"), nta=trim_to_null("nta"))
    )
    totals = aggregate_by_restaurant(
        tables.inspections.filter(SCORED), regions
    ).selectExpr("*", _unpivot_expr(("boro", "nta"), "level, region"))
    return (
        aggregate_totals_by(totals, "level", "region")
        .selectExpr(
            "*",
            "sum(points) OVER (PARTITION BY level) / sum(scored) OVER (PARTITION BY level) AS city_mean",
        )
        .filter(f"region IS NOT NULL AND scored >= {min_inspections:d}")
        .select(
            "level",
            "region",
            *aliased_columns(
                inspections="scored",
                avg_score=MEAN_SCORE,
                difference=f"{MEAN_SCORE} - city_mean",
                std_error=f"sqrt(try_divide({sum_squared_deviations()}, scored - 1) / scored)",
                strictness_rank=f"rank() OVER (PARTITION BY level ORDER BY {to_decimal('points')} / {to_decimal('scored')} DESC)",
            ),
        )
    )


def label_consistent_areas(
    tables: StoreTables, min_inspections: int = 5, min_years: int = 3
) -> DataFrame:
    """Label each neighbourhood by how its yearly mean score compares with the city mean.

    The label is ``high`` if it is above in every qualifying year, ``low`` if below in every one, else ``mixed``.
    """
    totals = aggregate_by_restaurant(
        tables.inspections.filter(SCORED_AND_DATED),
        tables.restaurants,
        year="year(inspection_date)",
    )
    mean_comparison = compare_means("points", "scored", "city_points", "city_scored")
    return (
        aggregate_totals_by(totals, "year", nta=trim_to_null("nta"))
        .withColumns(
            column_map(
                city_points="sum(points) OVER (PARTITION BY year)",
                city_scored="sum(scored) OVER (PARTITION BY year)",
            )
        )
        .filter(f"nta IS NOT NULL AND scored >= {min_inspections:d}")
        .groupBy("nta")
        .agg(
            *aliased_columns(
                years="CAST(count(*) AS INT)",
                years_above=f"CAST(count_if({mean_comparison} > 0) AS INT)",
                years_below=f"CAST(count_if({mean_comparison} < 0) AS INT)",
                mean_gap="avg(points / scored - city_points / city_scored)",
            )
        )
        .filter(f"years >= {min_years:d}")
        .selectExpr(
            "*",
            "CASE years WHEN years_above THEN 'high' WHEN years_below THEN 'low' ELSE 'mixed' END AS label",
        )
    )


def adjusted_strictness(tables: StoreTables, penalty: float = 10.0) -> DataFrame:
    """Estimate the mean score per neighbourhood, cuisine and inspection type, controlling for the other two factors.

    This keeps an area from looking strict just because its dominant cuisine scores poorly everywhere. The ridge
    ``penalty`` shrinks rare levels towards the city mean, roughly like adding that many average inspections.
    """
    factors = ("nta", "cuisine", "inspection_type")
    totals = aggregate_by_restaurant(
        tables.inspections.filter(SCORED),
        tables.restaurants,
        inspection_type=label("inspection_type"),
    )
    group_totals = materialize(
        aggregate_totals_by(
            totals,
            "inspection_type",
            nta=label("nta"),
            cuisine=label("cuisine_description"),
        )
    )
    city_mean = group_totals.selectExpr(
        "coalesce(sum(points) / sum(scored), 0D)"
    ).first()[0]
    effects = fit_ridge_effects(
        group_totals.selectExpr(
            *factors, "scored AS n", f"points - scored * {city_mean}D AS residual"
        ),
        factors,
        penalty,
    )
    level_totals = aggregate_totals_by(
        group_totals.selectExpr("*", _unpivot_expr(factors, "factor, level")),
        "factor",
        "level",
    )
    return level_totals.join(effects, ["factor", "level"]).select(
        "factor",
        "level",
        *aliased_columns(
            inspections="scored",
            raw_mean=MEAN_SCORE,
            adjusted_mean=f"{city_mean}D + effect",
        ),
    )


def _expand_rollups(df: DataFrame, *dimensions: str) -> DataFrame:
    """Replicate each row for every roll-up of ``dimensions``. Unlike ``cube``, this preserves partitioning."""
    for dimension in dimensions:
        df = df.withColumns(
            column_map(**{dimension: f"explode(array({dimension}, '{ROLLUP_LABEL}'))"})
        )
    return df


def build_filter_cube(tables: StoreTables) -> DataFrame:
    """Build a cube of counts and mean score by borough, cuisine, inspection type and year, including all roll-ups.

    Each restaurant has one borough and one cuisine, so rolling up type and year per permit first makes the distinct
    restaurant count additive. That roll-up reuses the join's partitioning, which avoids replicating rows before a
    large shuffle.
    """
    dimensions = ("boro", "cuisine", "inspection_type", "year")
    base_aggs = {
        "inspections": "count(*)",
        "scored": "count(score)",
        "points": "sum(score)",
        "grade_a": f"count_if({normalize_grade('grade')} = 'A')",
    }
    rollup_aggs = {name: f"sum({name})" for name in base_aggs}
    year_label = label("lpad(CAST(year(inspection_date) AS STRING), 4, '0')")
    restaurants = tables.restaurants.select(
        "camis",
        *aliased_columns(boro=label("boro"), cuisine=label("cuisine_description")),
    )
    return (
        tables.inspections.groupBy(
            "camis",
            *aliased_columns(inspection_type=label("inspection_type"), year=year_label),
        )
        .agg(*aliased_columns(**base_aggs))
        .repartition("camis")
        .join(restaurants, "camis")
        .transform(_expand_rollups, "inspection_type", "year")
        .groupBy("camis", *dimensions)
        .agg(*aliased_columns(**rollup_aggs))
        .groupBy(*dimensions)
        .agg(*aliased_columns(restaurants="count(*)", **rollup_aggs))
        .transform(_expand_rollups, "boro", "cuisine")
        .groupBy(*dimensions)
        .agg(*aliased_columns(restaurants="sum(restaurants)", **rollup_aggs))
        .selectExpr(
            *dimensions,
            "inspections",
            "restaurants",
            "scored",
            f"{MEAN_SCORE} AS avg_score",
            "grade_a",
        )
    )


def quarterly_scores(
    tables: StoreTables,
    cuisines: Sequence[str] = (),
    inspection_types: Sequence[str] = (),
) -> DataFrame:
    """Compute the mean score per borough, cuisine and quarter for the given cuisines and inspection types.

    An empty sequence disables the corresponding filter.
    """
    inspections = filter_isin(
        tables.inspections.filter(SCORED_AND_DATED),
        "trim(inspection_type)",
        inspection_types,
    )
    restaurants = tables.restaurants.select(
        "camis",
        *aliased_columns(boro=label("boro"), cuisine="trim(cuisine_description)"),
    )
    return (
        aggregate_by_permit(inspections, quarter="trunc(inspection_date, 'QUARTER')")
        .join(filter_isin(restaurants, "cuisine", cuisines), "camis")
        .groupBy("boro", "cuisine", "quarter")
        .agg(*sum_totals(restaurants="count(*)"))
        .select(
            "boro",
            "cuisine",
            "quarter",
            *aliased_columns(
                inspections="scored",
                restaurants="restaurants",
                avg_score=rounded_ratio("points", "scored"),
            ),
        )
    )
