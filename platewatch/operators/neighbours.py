"""Exact radius and k-nearest-neighbour searches on grid points (``y``, ``x``), without all-pairs joins in dense areas.

The city's area is fixed, so as the data grows any fixed-size cell eventually has too many points to compare pairwise.
Both searches therefore adapt their cell size to the local density.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from platewatch.functions.geo import (
    BOX_STEPS,
    METRES_PER_STEP_X,
    METRES_PER_STEP_Y,
    distance_sort_keys,
    squared_distance_metres,
)
from platewatch.functions.sql import column_map, aliased_columns
from platewatch.operators.skew import salted_join
from platewatch.runtime import materialize

# Cells with at most this many sites are searched by brute force; denser cells are subdivided.
MAX_LEAF_SITES = 512

_CELL_KEY = ["cell_y", "cell_x"]
# Each subdivision splits a cell into 4 x 4 children. Cells at level n are 2**n grid steps wide.
_LEVEL_STEP = 2
_MIN_METRES_PER_STEP = min(METRES_PER_STEP_Y, METRES_PER_STEP_X)


def _explode_search_cells(
    sites_df: DataFrame, radius_expr: str, level: int | str
) -> DataFrame:
    """Emit each site as ``from_y``, ``from_x``, once per cell that overlaps the bounding box of its search circle."""

    def explode_axis(axis: str, metres_per_step: float) -> str:
        radius_steps = f"CAST(ceil({radius_expr} / {metres_per_step}D) AS BIGINT)"
        bounds = f"shiftright(from_{axis} - {radius_steps}, {level}), shiftright(from_{axis} + {radius_steps}, {level})"
        return f"explode(sequence({bounds})) AS cell_{axis}"

    origins_df = sites_df.withColumnsRenamed({"y": "from_y", "x": "from_x"})
    return origins_df.selectExpr("*", explode_axis("y", METRES_PER_STEP_Y)).selectExpr(
        "*", explode_axis("x", METRES_PER_STEP_X)
    )


def _assign_cells(sites_df: DataFrame, level: int | str) -> DataFrame:
    return sites_df.withColumns(
        column_map(cell_y=f"shiftright(y, {level})", cell_x=f"shiftright(x, {level})")
    )


def _squared_distance_to_cell(level: int | str) -> str:
    """Build an expression for the squared distance from the query site to the nearest point of the cell."""

    def axis_distance(axis: str) -> str:
        low = f"shiftleft(cell_{axis}, {level})"
        high = f"(shiftleft(cell_{axis} + 1, {level}) - 1)"
        return f"greatest({low} - from_{axis}, from_{axis} - {high}, 0)"

    return squared_distance_metres(axis_distance("y"), axis_distance("x"))


_SQUARED_DISTANCE_TO_SITE = squared_distance_metres("y - from_y", "x - from_x")
_SQUARED_DISTANCE_TO_FAR_CORNER = squared_distance_metres(
    "greatest(from_y - min_y, max_y - from_y)",
    "greatest(from_x - min_x, max_x - from_x)",
)
_BOUNDING_BOX_AGGS = {
    f"{agg}_{axis}": f"{agg}({axis})" for agg in ("min", "max") for axis in "yx"
}


def _sum_exprs(value_columns: Sequence[str]) -> dict[str, str]:
    return {name: f"sum({name})" for name in value_columns}


def _search_leaves(
    probes_df: DataFrame,
    sites_df: DataFrame,
    value_columns: Sequence[str],
    squared_radius: str,
) -> DataFrame:
    """Search leaf cells, returning one row per site within the radius, or one row of totals per fully covered cell."""
    columns_sql = ", ".join(value_columns)
    cells_df = sites_df.groupBy(*_CELL_KEY).agg(
        *aliased_columns(
            members=f"collect_list(struct(y, x, {columns_sql}))",
            **_sum_exprs(value_columns),
            **_BOUNDING_BOX_AGGS,
        )
    )
    cell_totals_expr = f"array(struct(from_y AS y, from_x AS x, {columns_sql}))"
    return (
        salted_join(probes_df, cells_df, _CELL_KEY, row_key="from_y, from_x")
        .selectExpr(
            "from_y",
            "from_x",
            f"inline(IF({_SQUARED_DISTANCE_TO_FAR_CORNER} <= {squared_radius}, {cell_totals_expr}, members))",
        )
        .filter(f"{_SQUARED_DISTANCE_TO_SITE} <= {squared_radius}")
    )


def _explode_child_cells(matches_df: DataFrame, level: int) -> DataFrame:
    """Emit each probe once per child cell at ``level`` that overlaps the bounding box of the parent cell's sites."""
    for axis in "yx":
        children_expr = f"sequence(shiftright(min_{axis}, {level}), shiftright(max_{axis}, {level}))"
        matches_df = matches_df.withColumns(
            column_map(**{f"cell_{axis}": f"explode({children_expr})"})
        )
    return matches_df.select("from_y", "from_x", *_CELL_KEY)


def sum_within_radius(
    sites_df: DataFrame,
    radius_metres: float,
    value_columns: Sequence[str],
    max_leaf_sites: int = MAX_LEAF_SITES,
) -> DataFrame:
    """For each site, sum ``value_columns`` over all sites within ``radius_metres``, including the site itself.

    Input sites must be distinct. A cell fully inside the search circle contributes its totals in one row. Only dense
    cells on the circle's boundary are subdivided, so a site with m neighbours costs about sqrt(m) rather than m.
    """
    squared_radius = f"{float(radius_metres) ** 2}D"
    level = math.ceil(radius_metres / _MIN_METRES_PER_STEP).bit_length()

    def sum_per_site(df: DataFrame) -> DataFrame:
        return df.groupBy("from_y", "from_x").agg(
            *aliased_columns(**_sum_exprs(value_columns))
        )

    sites_df = materialize(sites_df.select("y", "x", *value_columns))
    probes_df = _explode_search_cells(
        sites_df.select("y", "x"), f"{float(radius_metres)}D", level
    )
    partial_dfs: list[DataFrame] = []
    while True:
        probes_df = probes_df.filter(
            f"{_squared_distance_to_cell(level)} <= {squared_radius}"
        )
        sites_df = _assign_cells(sites_df, level)
        cells_df = sites_df.groupBy(*_CELL_KEY).agg(
            *aliased_columns(
                _sites="count(*)", **_sum_exprs(value_columns), **_BOUNDING_BOX_AGGS
            )
        )
        dense_cells_df = materialize(cells_df.filter(f"_sites > {max_leaf_sites}"))
        if level == 0 or dense_cells_df.isEmpty():
            partial_dfs.append(
                _search_leaves(probes_df, sites_df, value_columns, squared_radius)
            )
            break
        leaf_sites_df = salted_join(
            sites_df, dense_cells_df, _CELL_KEY, row_key="y, x", how="left_anti"
        )
        partial_dfs.append(
            _search_leaves(probes_df, leaf_sites_df, value_columns, squared_radius)
        )
        matches_df = materialize(
            salted_join(probes_df, dense_cells_df, _CELL_KEY, row_key="from_y, from_x")
        )
        partial_dfs.append(
            matches_df.filter(f"{_SQUARED_DISTANCE_TO_FAR_CORNER} <= {squared_radius}")
        )

        level = max(level - _LEVEL_STEP, 0)
        probes_df = _explode_child_cells(
            matches_df.filter(f"{_SQUARED_DISTANCE_TO_FAR_CORNER} > {squared_radius}"),
            level,
        )
        sites_df = materialize(
            salted_join(
                sites_df, dense_cells_df, _CELL_KEY, row_key="y, x", how="left_semi"
            )
        )
    return sum_per_site(reduce(DataFrame.union, map(sum_per_site, partial_dfs))).toDF(
        "y", "x", *value_columns
    )


def _compute_search_radii(candidates_df: DataFrame, n_candidates: int) -> DataFrame:
    """For each site, compute a ``radius`` containing its ``n_candidates`` nearest candidates and a matching ``level``.

    Any ``n_candidates`` candidates give an upper bound; those adjacent to the site on a Z-order curve give a tight one.
    """
    # Parsing binary digits in base 4 puts a zero bit between them, so the sum interleaves the bits of y and x.
    z_order_expr = (
        "2 * CAST(conv(bin(y), 4, 10) AS BIGINT) + CAST(conv(bin(x), 4, 10) AS BIGINT)"
    )
    z_order_window = "OVER (PARTITION BY _run ORDER BY _z)"
    adjacent_exprs = {
        f"_{window_fn}_{n}": f"{window_fn}(_site, {n}) {z_order_window}"
        for window_fn in ("lag", "lead")
        for n in range(1, n_candidates + 2)
    }
    max_squared_distance = squared_distance_metres(str(BOX_STEPS), str(BOX_STEPS))
    squared_distances = ", ".join(
        f"coalesce({squared_distance_metres(f'{other}.y - y', f'{other}.x - x')}, {max_squared_distance})"
        for other in adjacent_exprs
    )
    return (
        candidates_df.selectExpr(
            "y", "x", "_rank", "struct(y, x) AS _site", f"{z_order_expr} AS _z"
        )
        .repartitionByRange("_z")
        .selectExpr("*", "spark_partition_id() AS _run")
        .select("*", *aliased_columns(**adjacent_exprs))
        .filter("_rank = 1")
        .selectExpr(
            "y",
            "x",
            f"sqrt(sort_array(array(0D, {squared_distances}))[{n_candidates - 1}]) + 1e-6 AS radius",
        )
        .selectExpr(
            "*",
            f"{_LEVEL_STEP} * CAST(ceil(log2(1 + radius / {_MIN_METRES_PER_STEP}D) / {_LEVEL_STEP}) AS INT) AS level",
        )
    )


def nearest_neighbours(
    points_df: DataFrame, key_column: str, value_column: str, k: int
) -> DataFrame:
    """Add ``neighbours``: the ``k`` nearest other points at any distance, with ties broken by lowest ``key_column``.

    Keys must be unique. Each neighbour is a struct of ``key_column``, ``value_column`` and ``metres``, nearest first.
    Points at the same site share one search, and only the ``k + 1`` lowest keys per site are candidates. Spark also
    applies both rank limits before their shuffles, so neither a dense site nor a large search radius causes skew.
    """
    n_candidates = k + 1
    points_df = materialize(points_df)
    ranked_df = points_df.selectExpr(
        key_column,
        value_column,
        "y",
        "x",
        f"row_number() OVER (PARTITION BY y, x ORDER BY {key_column}) AS _rank",
    )
    candidates_df = materialize(ranked_df.filter(f"_rank <= {n_candidates}"))
    radii_df = materialize(_compute_search_radii(candidates_df, n_candidates))
    levels_sql = ", ".join(
        str(level)
        for level in sorted(radii_df.selectExpr("collect_set(level)").first()[0] or [0])
    )

    indexed_df = _assign_cells(
        candidates_df.selectExpr(
            "* EXCEPT (_rank)", f"explode(array({levels_sql})) AS level"
        ),
        "level",
    )
    probes_df = _explode_search_cells(radii_df, "radius", "level").filter(
        f"{_squared_distance_to_cell('level')} <= radius * radius"
    )
    distance_window = f"PARTITION BY from_y, from_x ORDER BY {distance_sort_keys('y - from_y', 'x - from_x')}, {key_column}"
    nearest_df = (
        salted_join(indexed_df, probes_df, ["level", *_CELL_KEY], row_key=key_column)
        .filter(f"{_SQUARED_DISTANCE_TO_SITE} <= radius * radius")
        .selectExpr("*", f"row_number() OVER ({distance_window}) AS _rank")
        .filter(f"_rank <= {n_candidates}")
        .groupBy(*aliased_columns(y="from_y", x="from_x"))
        .agg(
            *aliased_columns(
                _nearest=f"collect_list(struct(_rank, struct({key_column}, {value_column}, sqrt({_SQUARED_DISTANCE_TO_SITE}) AS metres) AS place))"
            )
        )
    )
    neighbours_expr = f"filter(sort_array(_nearest).place, other -> other.{key_column} != {key_column})"
    return salted_join(
        points_df, nearest_df, ["y", "x"], row_key=key_column
    ).selectExpr(*points_df.columns, f"slice({neighbours_expr}, 1, {k}) AS neighbours")
