"""DuckDB reference SQL that computes the expected results of the dashboard queries."""

from __future__ import annotations

from platewatch.plans.shared_sql import (
    NORMALIZED_GRADE,
    HAS_KNOWN_GRADE,
    IN_MAP_BOUNDS,
    SCORED_VISITS,
    VISITS,
    shown,
    divide_to_one_decimal,
)

_HAS_INSPECTION_DATE = "inspection_date IS NOT NULL"
_PERIOD_FILTER = "inspection_date BETWEEN DATE '2021-01-01' AND DATE '2023-12-31'"
_HOSTED_FILTER = f"{_PERIOD_FILTER} AND trim(boro, ' ') IN ('Midholm', 'Eastmere')"
_LOCAL_FILTER = f"{_PERIOD_FILTER} AND boro IN ('Midholm', 'Eastmere')"
_BORO = shown("boro", "NULL")
_CUISINE = shown("cuisine_description", "NULL")
_MONTH = "strftime(inspection_date, '%Y-%m')"


def _avg_scores_by(label_expr: str, condition: str) -> str:
    return f"""(
        SELECT {label_expr} AS label, {divide_to_one_decimal()} AS avg_score, count(*) AS inspections
        FROM {SCORED_VISITS} WHERE {condition} AND {label_expr} IS NOT NULL GROUP BY ALL
    )"""


def _worst_cuisines(label_expr: str, condition: str) -> str:
    return f"(FROM {_avg_scores_by(label_expr, condition)} WHERE inspections >= 20 ORDER BY avg_score DESC, label LIMIT 25)"


def _top_violation_codes(condition: str) -> str:
    return f"""(
        SELECT violation_code, count(*) AS citations,
            row_number() OVER (ORDER BY count(*) DESC, violation_code NULLS LAST)::INT AS position
        FROM inspection_violations JOIN {VISITS} v ON v.id = inspection_id
        WHERE {condition} GROUP BY violation_code QUALIFY position <= 10
    )"""


def _latest_graded_visits(grade_condition: str, null_order: str) -> str:
    return f"""(
        SELECT DISTINCT ON (camis) * FROM {VISITS} WHERE {grade_condition} AND {IN_MAP_BOUNDS}
        ORDER BY camis, inspection_date DESC NULLS {null_order}, id DESC
    )"""


_SUMMARY_AGGS = """(SELECT count(DISTINCT camis) FROM restaurants) AS total_restaurants, count(*) AS total_inspections,
    min(inspection_date) AS earliest_date, max(inspection_date) AS latest_date"""

SUMMARY_METRICS = f"""
SELECT *, coalesce(printf('%.1f%%', pct_grade_a), 'N/A') AS pct_label FROM (
    SELECT {_SUMMARY_AGGS}, max(record_date) AS last_updated,
        {divide_to_one_decimal(f"100 * count(*) FILTER ({NORMALIZED_GRADE} = 'A')", f"count(*) FILTER ({NORMALIZED_GRADE} != '')")} AS pct_grade_a
    FROM inspections
)
"""

LOCAL_SUMMARY_METRICS = f"""
SELECT {_SUMMARY_AGGS}, {divide_to_one_decimal("100 * count(*) FILTER (grade = 'A')", "count(grade)")} AS pct_grade_a FROM inspections
"""

BOROUGH_LIST = f"""
SELECT *, row_number() OVER (PARTITION BY variant ORDER BY boro)::INT AS position
FROM (SELECT 'hosted' AS variant, {_BORO} AS boro FROM restaurants UNION SELECT 'local', boro FROM restaurants)
WHERE boro IS NOT NULL
"""

GRADE_DISTRIBUTION = f"""
SELECT *, inspections / sum(inspections) OVER () AS share,
    row_number() OVER (ORDER BY inspections DESC, grade)::INT AS position
FROM (SELECT {NORMALIZED_GRADE} AS grade, count(*) AS inspections FROM {VISITS} WHERE {_HAS_INSPECTION_DATE} AND {HAS_KNOWN_GRADE} GROUP BY ALL)
"""

LOCAL_GRADE_DISTRIBUTION = f"""
SELECT grade, count(*) AS inspections, row_number() OVER (ORDER BY count(*) DESC, grade)::INT AS position
FROM {VISITS} WHERE {_LOCAL_FILTER} AND grade != '' GROUP BY grade
"""

SCORE_BY_BOROUGH = f"""
SELECT label AS boro, avg_score, inspections, row_number() OVER (ORDER BY avg_score, label)::INT AS position
FROM {_avg_scores_by(_BORO, _HAS_INSPECTION_DATE)}
"""

MONTHLY_SCORE_TREND = f"""
SELECT label AS month, avg_score, inspections FROM {_avg_scores_by("date_trunc('month', inspection_date)::DATE", _HAS_INSPECTION_DATE)}
"""

SCORE_BY_CUISINE = f"""
SELECT label AS cuisine, avg_score, inspections, row_number() OVER (ORDER BY avg_score, label)::INT AS chart_position
FROM {_worst_cuisines(_CUISINE, _HAS_INSPECTION_DATE)}
"""

LOCAL_SCORE_PANELS = f"""
SELECT 'borough' AS panel, * FROM {_avg_scores_by("nullif(boro, '')", _PERIOD_FILTER)}
UNION ALL SELECT 'month', * FROM {_avg_scores_by(_MONTH, _LOCAL_FILTER)}
UNION ALL SELECT 'cuisine', * FROM {_worst_cuisines("cuisine_description", _PERIOD_FILTER)}
"""

TOP_VIOLATIONS = f"""
SELECT violation_code, {shown("violation_description", "violation_code")} AS description,
    {shown("critical_flag")} AS critical_flag,
    citations, left(description, 60) || '…' AS short_label, position
FROM {_top_violation_codes(f"{_HAS_INSPECTION_DATE} AND violation_code IS NOT NULL")} LEFT JOIN violations USING (violation_code)
"""

LOCAL_TOP_VIOLATIONS = f"""
SELECT position, violation_code, coalesce(violation_description, violation_code) AS description, critical_flag,
    citations,
    left(description, 55) || '…' AS short_label,
    CASE critical_flag WHEN 'Critical' THEN '#e74c3c' WHEN 'Not Critical' THEN '#3498db' ELSE '#95a5a6' END AS colour
FROM {_top_violation_codes(_LOCAL_FILTER)} LEFT JOIN violations USING (violation_code)
"""

LATEST_GRADE_MAP = f"""
SELECT camis, {shown("dba")} AS dba, {shown("boro")} AS boro, {shown("cuisine_description", "'Other'")} AS cuisine,
    latitude, longitude, {NORMALIZED_GRADE} AS grade, score, inspection_date
FROM {_latest_graded_visits(HAS_KNOWN_GRADE, "LAST")} WHERE {NORMALIZED_GRADE} IN ('A', 'B', 'C')
"""

LOCAL_LATEST_GRADE_MAP = f"""
SELECT camis, dba, boro, cuisine_description, latitude, longitude, grade, score, inspection_date
FROM {_latest_graded_visits("grade != ''", "FIRST")} WHERE grade IN ('A', 'B', 'C')
"""

DASHBOARD_REFRESH = f"""
SELECT 'borough' AS panel, label, inspections AS n, avg_score FROM {_avg_scores_by(_BORO, _PERIOD_FILTER)}
UNION ALL SELECT 'month', label, inspections, avg_score FROM {_avg_scores_by(_MONTH, _HOSTED_FILTER)}
UNION ALL SELECT 'cuisine', label, inspections, avg_score FROM {_worst_cuisines(_CUISINE, _PERIOD_FILTER)}
UNION ALL SELECT 'grade', {NORMALIZED_GRADE}, count(*), NULL FROM {VISITS} WHERE {_HOSTED_FILTER} AND {HAS_KNOWN_GRADE} GROUP BY ALL
UNION ALL SELECT 'violation', violation_code, citations, NULL
FROM {_top_violation_codes(f"{_HOSTED_FILTER} AND violation_code IS NOT NULL")}
"""

_CUISINE_OR_OTHER = shown("cuisine_description", "'Other'")

CUISINE_DASHBOARDS = f"""
SELECT {_CUISINE_OR_OTHER} AS cuisine, 'month' AS panel, {_MONTH} AS label, count(*) AS n, {divide_to_one_decimal()} AS avg_score
FROM {SCORED_VISITS} WHERE {_HAS_INSPECTION_DATE} GROUP BY ALL
UNION ALL SELECT {_CUISINE_OR_OTHER}, 'borough', {_BORO}, count(*), {divide_to_one_decimal()}
FROM {SCORED_VISITS} WHERE {_HAS_INSPECTION_DATE} AND {_BORO} IS NOT NULL GROUP BY ALL
UNION ALL SELECT {_CUISINE_OR_OTHER}, 'grade', {NORMALIZED_GRADE}, count(*), NULL
FROM {VISITS} WHERE {_HAS_INSPECTION_DATE} AND {HAS_KNOWN_GRADE} GROUP BY ALL
UNION ALL SELECT cuisine, 'map', grade, count(*), NULL FROM ({LATEST_GRADE_MAP}) GROUP BY ALL
UNION ALL SELECT cuisine, 'violation', violation_code, n, NULL FROM (
    SELECT {_CUISINE_OR_OTHER} AS cuisine, violation_code, count(*) AS n
    FROM inspection_violations JOIN {VISITS} v ON v.id = inspection_id
    WHERE {_HAS_INSPECTION_DATE} AND violation_code IS NOT NULL GROUP BY ALL
) QUALIFY row_number() OVER (PARTITION BY cuisine ORDER BY n DESC, violation_code) <= 10
"""
