"""Reference DuckDB SQL for the expected results of the spatial reports. Neighbours are found by brute force."""

from __future__ import annotations

from platewatch.plans.shared_sql import (
    DATED_SCORED_VISITS,
    IN_MAP_BOUNDS,
    SCORED_VISITS,
    shown,
)


def _grid_cell(cells_per_degree: int) -> str:
    return f"floor(latitude * {cells_per_degree})::INT AS cell_y, floor(longitude * {cells_per_degree})::INT AS cell_x"


_PLACES_CTE = f"""places AS MATERIALIZED (
    SELECT camis, boro, {_grid_cell(100)}, (latitude * 10000000)::HUGEINT * 111195 AS north,
        (longitude * 10000000)::HUGEINT * 84300 AS east,
        (SELECT sum(score) / count(score) FROM inspections i WHERE i.camis = r.camis) AS own_score
    FROM restaurants r WHERE {IN_MAP_BOUNDS}
)"""
# In units of 1e-7 metres, squared.
_SQUARED_DISTANCE = "((a.north - b.north) * (a.north - b.north) + (a.east - b.east) * (a.east - b.east))"
_CELLS_ADJACENT = "greatest(abs(a.cell_y - b.cell_y), abs(a.cell_x - b.cell_x)) = 1"

DENSITY_SCORE_CORRELATION = f"""
WITH {_PLACES_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY cell_y, cell_x) AS density FROM places)
SELECT scope, count(*) AS restaurants, avg(density) AS mean_density, avg(own_score) AS mean_score,
    if(count(DISTINCT density) > 1 AND count(DISTINCT own_score) > 1, corr(own_score, density), NULL) AS correlation,
    if(count(DISTINCT density) > 1, regr_slope(own_score, density), NULL) AS slope
FROM (SELECT *, unnest(['(all)', {shown("boro", "NULL")}]) AS scope FROM counted)
WHERE own_score IS NOT NULL AND scope IS NOT NULL GROUP BY scope
"""

GRID_HOT_SPOTS = f"""
WITH scores AS (SELECT {_grid_cell(100)}, camis, score FROM {SCORED_VISITS} WHERE {IN_MAP_BOUNDS})
SELECT *, CASE WHEN z_score >= 2 THEN 'high' WHEN z_score <= -2 THEN 'low' ELSE 'none' END AS label FROM (
    SELECT cell_y, cell_x, count(DISTINCT camis) AS restaurants, count(*) AS inspections, avg(score) AS avg_score,
        (avg(score) - (SELECT avg(score) FROM scores)) * sqrt(count(*)) / (SELECT nullif(stddev_pop(score), 0)
            FROM scores) AS z_score
    FROM scores GROUP BY cell_y, cell_x HAVING count(*) >= 10
)
"""

HOT_SPOT_REGIONS = f"""
WITH RECURSIVE scores AS (SELECT {_grid_cell(200)}, score FROM {SCORED_VISITS} WHERE {IN_MAP_BOUNDS}),
cells AS MATERIALIZED (
    SELECT *, [cell_y, cell_x] AS cell, if(gap > 0, 'high', 'low') AS label FROM (
        SELECT cell_y, cell_x, count(*) AS n, sum(score) AS total,
            sum(score) / count(*) - (SELECT sum(score) / count(*) FROM scores) AS gap
        FROM scores GROUP BY cell_y, cell_x
    ) WHERE n >= 5 AND gap != 0
),
touching AS MATERIALIZED (SELECT a.cell AS a, b.cell AS b FROM cells a JOIN cells b ON a.label = b.label
    AND {_CELLS_ADJACENT}),
reached(origin, cell) AS (SELECT cell, cell FROM cells UNION SELECT origin, b FROM reached JOIN touching ON cell = a)
SELECT origin[1] AS cell_y, origin[2] AS cell_x, label, min(cell)[1] AS region_y, min(cell)[2] AS region_x,
    count(*) AS region_cells, sum(total) / sum(n) AS region_avg_score
FROM reached JOIN cells USING (cell) GROUP BY origin, label
"""

SPATIAL_AUTOCORRELATION = f"""
WITH means AS (
    SELECT year(inspection_date)::INT AS year, {_grid_cell(100)}, sum(score) / count(*) AS mean
    FROM {DATED_SCORED_VISITS} WHERE {IN_MAP_BOUNDS} GROUP BY ALL
), deviations AS (SELECT *, mean - avg(mean) OVER (PARTITION BY year) AS deviation FROM means),
pairs AS (
    SELECT a.year, count(*) AS n, sum(a.deviation * b.deviation) AS products
    FROM deviations a JOIN deviations b ON a.year = b.year AND {_CELLS_ADJACENT} GROUP BY ALL
)
SELECT year, count(*) AS cells, coalesce(n, 0) AS neighbour_pairs,
    if(count(DISTINCT mean) > 1, count(*) / n * products / sum(deviation * deviation), NULL) AS morans_i
FROM deviations LEFT JOIN pairs USING (year) GROUP BY year, n, products
"""

RESTAURANTS_WITHIN_100M = f"""
WITH {_PLACES_CTE}
SELECT a.camis, count(b.camis) AS neighbours, a.own_score, avg(b.own_score) AS neighbour_score
FROM places a LEFT JOIN places b ON a.camis != b.camis AND {_SQUARED_DISTANCE} <= 1000000000000000000 GROUP BY ALL
"""

NEAREST_RESTAURANT_COMPARISON = f"""
WITH {_PLACES_CTE}, scored AS (FROM places WHERE own_score IS NOT NULL),
nearest AS (
    SELECT a.camis, b.camis AS other, b.own_score AS other_score, {_SQUARED_DISTANCE} AS gap
    FROM scored a JOIN scored b ON a.camis != b.camis
    QUALIFY row_number() OVER (PARTITION BY a.camis ORDER BY gap, other) <= 5
)
SELECT camis, own_score, first(other ORDER BY gap, other) AS nearest_camis, sqrt(max(gap)) / 10000000 AS reach_m,
    avg(other_score) AS neighbour_score
FROM scored LEFT JOIN nearest USING (camis) GROUP BY ALL
"""
