"""Spatial analysis of restaurant locations and scores, limited to restaurants inside the map's bounding box."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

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
from platewatch.functions import geo
from platewatch.functions.numbers import compare_means
from platewatch.functions.sql import column_map, aliased_columns
from platewatch.functions.statistics import correlation, regression_slope
from platewatch.functions.text import ROLLUP_LABEL, trim_to_null
from platewatch.operators.components import connected_components
from platewatch.operators.kmeans import assign_clusters, fit_centres
from platewatch.operators.neighbours import nearest_neighbours, sum_within_radius
from platewatch.operators.skew import salted_join
from platewatch.runtime import materialize
from platewatch.sources.tables import StoreTables

# Coarse cells are about 1 km wide (61 x 61 in the bounding box); fine cells are half that (121 x 121). Per-cell
# DataFrames stay this small at any restaurant count, so they are safe to broadcast or use in an unpartitioned window.
COARSE_CELL = geo.grid_cell(100)
FINE_CELL = geo.grid_cell(200)

_CITY_TOTALS = {
    f"city_{name}": f"sum({name}) OVER ()" for name in ("scored", "points", "squares")
}
_CENTRE_TOLERANCE_METRES = 45.0


def _get_geolocated_restaurants(tables: StoreTables) -> DataFrame:
    return tables.restaurants.filter(geo.IN_MAP_BOX)


def _get_geolocated_restaurants_with_scores(tables: StoreTables, how: str) -> DataFrame:
    """Return geolocated restaurants with their lattice coordinates, score totals and mean score (``own_score``)."""
    score_totals = aggregate_by_permit(tables.inspections.filter(SCORED))
    return (
        _get_geolocated_restaurants(tables)
        .join(score_totals, "camis", how)
        .withColumns(column_map(own_score=MEAN_SCORE, **geo.LATTICE_POINT))
    )


def density_score_correlation(tables: StoreTables) -> DataFrame:
    """Correlate restaurants' mean scores with the restaurant count of their grid cell, city-wide and per borough."""
    densities = (
        _get_geolocated_restaurants(tables)
        .groupBy(*aliased_columns(**COARSE_CELL))
        .agg(*aliased_columns(density="count(*)"))
    )
    return (
        _get_geolocated_restaurants_with_scores(tables, "inner")
        .withColumns(column_map(**COARSE_CELL))
        .join(broadcast(densities), list(COARSE_CELL))
        .selectExpr(
            f"explode(array('{ROLLUP_LABEL}', {trim_to_null('boro')})) AS scope",
            "density",
            "own_score",
        )
        .filter("scope IS NOT NULL")
        .groupBy("scope")
        .agg(
            *aliased_columns(
                restaurants="count(*)",
                mean_density="avg(density)",
                mean_score="avg(own_score)",
                correlation=correlation("density", "own_score"),
                slope=regression_slope("own_score", on="density"),
            )
        )
    )


def grid_hot_spots(
    tables: StoreTables, min_inspections: int = 10, z_threshold: float = 2.0
) -> DataFrame:
    """Compute the z-score of each grid cell's mean score relative to the city mean.

    Cells whose absolute z-score is at least ``z_threshold`` are labelled ``high`` or ``low``.
    """
    city_stddev = f"sqrt({sum_squared_deviations(*_CITY_TOTALS)} / city_scored)"
    return (
        aggregate_by_restaurant(
            tables.inspections.filter(SCORED), _get_geolocated_restaurants(tables)
        )
        .groupBy(*aliased_columns(**COARSE_CELL))
        .agg(*sum_totals(restaurants="count(*)"))
        .withColumns(column_map(**_CITY_TOTALS))
        .filter(f"scored >= {min_inspections:d}")
        .select(
            "cell_y",
            "cell_x",
            "restaurants",
            *aliased_columns(
                inspections="scored",
                avg_score=MEAN_SCORE,
                z_score=f"try_divide(({MEAN_SCORE} - city_points / city_scored) * sqrt(scored), {city_stddev})",
            ),
        )
        .selectExpr(
            "*",
            f"""CASE WHEN z_score >= {z_threshold}D THEN 'high'
                WHEN -z_score >= {z_threshold}D THEN 'low' ELSE 'none' END AS label""",
        )
    )


def spatial_autocorrelation(tables: StoreTables) -> DataFrame:
    """Compute Moran's I of cell mean scores per year: near 1 if adjacent cells are similar, near 0 if uncorrelated.

    Each cell's deviation is replicated to its eight neighbours, so the pairwise sums need no self-join.
    """
    totals = aggregate_by_restaurant(
        tables.inspections.filter(SCORED_AND_DATED),
        _get_geolocated_restaurants(tables),
        year="year(inspection_date)",
    )
    return (
        aggregate_totals_by(totals, "year", **COARSE_CELL)
        .selectExpr(
            "*",
            f"{MEAN_SCORE} - avg({MEAN_SCORE}) OVER (PARTITION BY year) AS deviation",
        )
        .selectExpr("*", geo.NEIGHBOUR_CELL_OFFSETS)
        .selectExpr(
            "year",
            "deviation",
            "cell_y + dy AS cell_y",
            "cell_x + dx AS cell_x",
            "dy = 0 AND dx = 0 AS is_own",
        )
        .groupBy("year", "cell_y", "cell_x")
        .agg(
            *aliased_columns(
                own="max(deviation) FILTER (WHERE is_own)",
                around="sum(deviation) FILTER (WHERE NOT is_own)",
                neighbours="count_if(NOT is_own)",
            )
        )
        .filter("own IS NOT NULL")
        .groupBy("year")
        .agg(
            *aliased_columns(
                cells="count(*)",
                neighbour_pairs="sum(neighbours)",
                morans_i="""IF(min(own) < max(own),
                    try_divide(count(*) * sum(own * around), sum(neighbours) * sum(own * own)), NULL)""",
            )
        )
    )


def hot_spot_regions(tables: StoreTables, min_inspections: int = 5) -> DataFrame:
    """Label fine cells as above or below the city mean and group adjacent cells with the same label into regions."""
    mean_comparison = compare_means("points", "scored", "city_points", "city_scored")
    cells = materialize(
        aggregate_totals_by(
            aggregate_by_restaurant(
                tables.inspections.filter(SCORED), _get_geolocated_restaurants(tables)
            ),
            **FINE_CELL,
        )
        .withColumns(column_map(**_CITY_TOTALS))
        .filter(f"scored >= {min_inspections:d} AND {mean_comparison} != 0")
        .select(
            "cell_y",
            "cell_x",
            "scored",
            "points",
            *aliased_columns(
                label=f"IF({mean_comparison} > 0, 'high', 'low')",
                node="row_number() OVER (ORDER BY cell_y, cell_x)",
            ),
        )
    )
    # Undirected edges need only half of the neighbour offsets; the (0, 0) self-loop keeps isolated cells in the graph.
    shifted_cells = cells.selectExpr(
        "*", geo.offsets([(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)])
    ).selectExpr("cell_y + dy AS cell_y", "cell_x + dx AS cell_x", "label", "node AS a")
    edges = shifted_cells.join(
        cells.withColumnRenamed("node", "b"), ["cell_y", "cell_x", "label"]
    )
    region_window = "OVER (PARTITION BY component)"
    return cells.join(connected_components(edges), "node").select(
        "cell_y",
        "cell_x",
        "label",
        *aliased_columns(
            region_y=f"min_by(cell_y, node) {region_window}",
            region_x=f"min_by(cell_x, node) {region_window}",
            region_cells=f"count(*) {region_window}",
            region_avg_score=f"sum(points) {region_window} / sum(scored) {region_window}",
        ),
    )


def summarize_neighbours_within_radius(
    tables: StoreTables, metres: float = 100.0
) -> DataFrame:
    """For each restaurant, count the other restaurants within ``metres`` and average their mean scores."""
    restaurants = materialize(
        _get_geolocated_restaurants_with_scores(tables, "left").select(
            "camis", "y", "x", "own_score"
        )
    )
    point_aggs = {
        "places": "count(*)",
        "rated": "count(own_score)",
        "score_sum": "sum(own_score)",
    }
    radius_totals = sum_within_radius(
        restaurants.groupBy("y", "x").agg(*aliased_columns(**point_aggs)),
        metres,
        list(point_aggs),
    )
    return salted_join(restaurants, radius_totals, ["y", "x"], row_key="camis").select(
        "camis",
        *aliased_columns(
            neighbours="places - 1",
            own_score="own_score",
            neighbour_score="try_divide(score_sum - coalesce(own_score, 0), rated - IF(own_score IS NULL, 0, 1))",
        ),
    )


def compare_with_nearest_neighbours(tables: StoreTables, k: int = 5) -> DataFrame:
    """Compare each scored restaurant's mean score with the average of its ``k`` nearest scored neighbours."""
    restaurants = _get_geolocated_restaurants_with_scores(tables, "inner").select(
        "camis", "y", "x", "own_score"
    )
    return nearest_neighbours(restaurants, "camis", "own_score", k).select(
        "camis",
        "own_score",
        *aliased_columns(
            nearest_camis="get(neighbours, 0).camis",
            reach_m="try_element_at(neighbours, -1).metres",
            neighbour_score="try_divide(aggregate(neighbours.own_score, 0D, (a, b) -> a + b), size(neighbours))",
        ),
    )


def cluster_by_location(tables: StoreTables, k: int = 20) -> DataFrame:
    """Assign each restaurant to a k-means cluster and attach the cluster's centre, size and mean score.

    Clustering uses location only; scores do not affect the assignment.
    """
    restaurants = materialize(
        _get_geolocated_restaurants_with_scores(tables, "left").select(
            "camis",
            "scored",
            "points",
            *aliased_columns(
                north=f"y * {geo.METRES_PER_STEP_Y}D",
                east=f"x * {geo.METRES_PER_STEP_X}D",
            ),
        )
    )
    assignments = assign_clusters(
        restaurants, fit_centres(restaurants, k, _CENTRE_TOLERANCE_METRES)
    )
    cluster_stats = assignments.groupBy("cluster").agg(
        *aliased_columns(
            cluster_size="count(*)", cluster_avg_score="sum(points) / sum(scored)"
        )
    )
    return assignments.join(broadcast(cluster_stats), "cluster", "left").select(
        "camis",
        "cluster",
        *aliased_columns(
            centre_latitude=f"{geo.SOUTH}D + centre_north / {geo.METRES_PER_DEGREE_LATITUDE}",
            centre_longitude=f"{geo.WEST}D + centre_east / {geo.METRES_PER_DEGREE_LONGITUDE}",
        ),
        "cluster_size",
        "cluster_avg_score",
    )
