"""Reference DuckDB SQL for the expected results of the regional reports."""

from __future__ import annotations

from platewatch.plans.shared_sql import (
    DATED_SCORED_VISITS,
    NORMALIZED_GRADE,
    IN_MAP_BOUNDS,
    SCORED_VISITS,
    VISITS,
    build_select_list,
    shown,
    divide_to_one_decimal,
)

RESTAURANT_DENSITY_BY_REGION = " UNION ALL ".join(
    f"""SELECT '{level}' AS level, {shown(level)} AS region, count(*) AS restaurants,
        count(*) / sum(count(*)) OVER () AS share,
        count(*) FILTER ({IN_MAP_BOUNDS}) AS located,
        count(DISTINCT (floor(latitude * 100), floor(longitude * 100))) FILTER ({IN_MAP_BOUNDS}) AS cells,
        located / nullif(cells, 0) AS per_cell
    FROM restaurants GROUP BY region"""
    for level in ("boro", "nta", "community_board", "zipcode")
)

SCORE_HISTOGRAM = f"""
SELECT *, inspections / sum(inspections) OVER (PARTITION BY scope) AS share,
    sum(inspections) OVER (PARTITION BY scope
        ORDER BY band_start) / sum(inspections) OVER (PARTITION BY scope) AS cumulative_share
FROM (
    SELECT scope, (floor(score / 10) * 10)::INT AS band_start, count(*) AS inspections
    FROM (SELECT unnest(['(all)', {shown("boro")}]) AS scope, score FROM {SCORED_VISITS}) GROUP BY ALL
)
"""

REGION_STRICTNESS = " UNION ALL ".join(
    f"""SELECT '{level}' AS level, trim({level}, ' ') AS region, count(*) AS inspections, avg(score) AS avg_score,
        avg(score) - (SELECT avg(score) FROM {SCORED_VISITS}) AS difference,
        stddev_samp(score) / sqrt(count(*)) AS std_error,
        rank() OVER (ORDER BY sum(score) / count(*) DESC)::INT AS strictness_rank
    FROM {SCORED_VISITS} WHERE region != '' GROUP BY region HAVING count(*) >= 20"""
    for level in ("boro", "nta")
)

CONSISTENTLY_HIGH_OR_LOW_AREAS = f"""
WITH scores AS (SELECT trim(nta, ' ') AS nta, year(inspection_date) AS year, score FROM {DATED_SCORED_VISITS}),
city AS (SELECT year, sum(score) / count(*) AS city_mean FROM scores GROUP BY year),
gaps AS (
    SELECT nta, sum(score) / count(*) - city_mean AS gap FROM scores JOIN city USING (year)
    WHERE nta != '' GROUP BY nta, year, city_mean HAVING count(*) >= 5
)
SELECT nta, count(*)::INT AS years, (count(*) FILTER (gap > 0))::INT AS years_above,
    (count(*) FILTER (gap < 0))::INT AS years_below,
    avg(gap) AS mean_gap, CASE WHEN min(gap) > 0 THEN 'high' WHEN max(gap) < 0 THEN 'low' ELSE 'mixed' END AS label
FROM gaps GROUP BY nta HAVING count(*) >= 3
"""

DASHBOARD_FILTER_CUBE = f"""
SELECT {build_select_list(lambda column: f"coalesce({column}, '(all)')", ("boro", "cuisine", "inspection_type", "year"))},
    count(*) AS inspections, count(DISTINCT camis) AS restaurants, count(score) AS scored, avg(score) AS avg_score,
    count(*) FILTER ({NORMALIZED_GRADE} = 'A') AS grade_a
FROM (
    SELECT camis, score, grade, {build_select_list(shown, ("boro", "inspection_type"))}, {shown("cuisine_description")} AS cuisine,
        {shown("strftime(inspection_date, '%Y')")} AS year
    FROM {VISITS}
)
GROUP BY CUBE (boro, cuisine, inspection_type, year) HAVING count(*) > 0
"""

SCORES_BY_CUISINE_AND_TYPE_FILTER = f"""
SELECT {shown("boro")} AS boro, trim(cuisine_description, ' ') AS cuisine,
    date_trunc('quarter', inspection_date)::DATE AS quarter,
    count(*) AS inspections, count(DISTINCT camis) AS restaurants, {divide_to_one_decimal()} AS avg_score
FROM {DATED_SCORED_VISITS}
WHERE cuisine IN ('Pizza', 'Bakery', 'Diner')
    AND trim(inspection_type, ' ') IN ('Routine / First Visit', 'Routine / Re-inspection')
GROUP BY ALL
"""

APPROX_SCORE_PERCENTILES = f"""
SELECT level, label, len(scores) AS inspections,
    {", ".join(f"scores[({percentile} * len(scores) + 99) // 100]::INT AS p{percentile}" for percentile in (25, 50, 75, 90, 99))}
FROM (
    SELECT level, label, list(score ORDER BY score) AS scores
    FROM (
        SELECT unnest(['city', 'boro', 'cuisine']) AS level,
            unnest(['(all)', {shown("boro")}, {shown("cuisine_description")}]) AS label, score
        FROM {SCORED_VISITS}
    ) GROUP BY ALL
)
"""

# The exact distinct counts that the sketches estimate.
EXACT_RESTAURANTS_INSPECTED = f"""
SELECT coalesce(boro, '(all)') AS boro, coalesce(month, '(all)') AS month, count(*) AS inspections,
    count(DISTINCT camis) AS restaurants
FROM (SELECT camis, {shown("boro")} AS boro, strftime(inspection_date, '%Y-%m') AS month FROM {VISITS}
    WHERE month IS NOT NULL)
GROUP BY CUBE (boro, month) HAVING count(*) > 0
"""
