"""DuckDB reference SQL that computes the expected results of the trend and inspection history reports."""

from __future__ import annotations

from platewatch.plans.shared_sql import (
    DATED_SCORED_VISITS,
    NORMALIZED_GRADE,
    HAS_KNOWN_GRADE,
    VISITS,
    HAS_COMPLETE_KEY,
    shown,
)

_CITED_CTE = """cited AS (
    SELECT DISTINCT inspection_id AS id, violation_code FROM inspection_violations
    WHERE violation_code IS NOT NULL AND inspection_id IN (SELECT id FROM inspections)
)"""

RESTAURANT_INSPECTION_PROFILE = """
WITH citations AS (
    SELECT camis, count(violation_code) AS n, count(*) FILTER (trim(critical_flag, ' ') = 'Critical') AS critical
    FROM inspection_violations JOIN inspections i ON i.id = inspection_id LEFT JOIN violations USING (violation_code)
    GROUP BY camis
)
SELECT camis, count(id) AS inspections, count(score) AS scored, avg(score) AS avg_score, max(score) AS worst_score,
    min(inspection_date) AS first_date, max(inspection_date) AS last_date,
    coalesce(n, 0) AS citations, coalesce(critical, 0) AS critical_citations
FROM restaurants LEFT JOIN inspections USING (camis) LEFT JOIN citations USING (camis) GROUP BY ALL
"""

ROLLING_SCORE_TREND = f"""
WITH months AS (
    SELECT {shown("boro")} AS boro, date_trunc('month', inspection_date)::DATE AS month, count(*) AS n,
        sum(score) AS total
    FROM {DATED_SCORED_VISITS} GROUP BY ALL
)
SELECT m.boro, m.month, m.n AS inspections, m.total / m.n AS avg_score, sum(recent.n)::BIGINT AS rolling_inspections,
    sum(recent.total) / sum(recent.n) AS rolling_avg_score, year_ago.total / year_ago.n AS year_ago_avg_score
FROM months m
JOIN months recent ON recent.boro = m.boro AND date_diff('month', recent.month, m.month) BETWEEN 0 AND 11
LEFT JOIN months year_ago ON year_ago.boro = m.boro AND date_diff('month', year_ago.month, m.month) = 12
GROUP BY ALL
"""

GRADES_AT_MONTH_END = f"""
WITH ends AS (SELECT last_day(DATE '2020-01-01' + to_months(n::INT)) AS month_end FROM range(54) AS months(n))
SELECT month_end, {shown("boro")} AS boro, {NORMALIZED_GRADE} AS grade, count(*) AS restaurants
FROM (
    SELECT DISTINCT ON (month_end, camis) month_end, boro, grade FROM ends JOIN {VISITS} ON inspection_date <= month_end
    WHERE {HAS_KNOWN_GRADE} ORDER BY month_end, camis, inspection_date DESC, id DESC
) GROUP BY ALL
"""

GRADE_TRANSITIONS = f"""
SELECT from_grade, to_grade, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_grade) AS share,
    avg(gap) AS avg_days
FROM (
    SELECT lag({NORMALIZED_GRADE}) OVER visits AS from_grade, {NORMALIZED_GRADE} AS to_grade,
        inspection_date - lag(inspection_date) OVER visits AS gap
    FROM inspections WHERE inspection_date IS NOT NULL AND {HAS_KNOWN_GRADE}
    WINDOW visits AS (PARTITION BY camis ORDER BY inspection_date, id)
) WHERE from_grade IS NOT NULL GROUP BY from_grade, to_grade
"""

REINSPECTION_OUTCOMES = """
SELECT DISTINCT ON (v.id) v.id AS inspection_id, v.camis, v.inspection_date, v.score, f.id AS followup_id,
    (f.inspection_date - v.inspection_date)::INT AS days_between, f.score::INT - v.score AS score_change
FROM inspections v LEFT JOIN inspections f ON f.camis = v.camis AND f.inspection_date > v.inspection_date
    AND trim(f.inspection_type, ' ') = 'Routine / Re-inspection' AND f.score IS NOT NULL
WHERE trim(v.inspection_type, ' ') = 'Routine / First Visit' AND v.inspection_date IS NOT NULL AND v.score >= 14
ORDER BY v.id, f.inspection_date, f.id
"""

REPEAT_VIOLATIONS = f"""
WITH {_CITED_CTE},
visits AS (SELECT id, camis, lag(id) OVER (PARTITION BY camis ORDER BY inspection_date, id) AS earlier FROM inspections
    WHERE {HAS_COMPLETE_KEY})
SELECT c.violation_code, count(*) AS citations, count(e.id) AS repeats, count(e.id) / count(*) AS repeat_rate,
    count(DISTINCT camis) FILTER (e.id IS NOT NULL) AS restaurants_repeating
FROM visits JOIN cited c USING (id) LEFT JOIN cited e ON e.id = earlier AND e.violation_code = c.violation_code
GROUP BY ALL
"""

VIOLATION_PAIRS = f"""
WITH {_CITED_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY violation_code) AS n FROM cited)
SELECT a.violation_code AS code_a, b.violation_code AS code_b, count(*) AS together, a.n AS inspections_a,
    b.n AS inspections_b,
    count(*) * (SELECT count(DISTINCT id) FROM cited) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.id = b.id AND a.violation_code < b.violation_code
GROUP BY code_a, code_b, a.n, b.n HAVING count(*) >= 5
"""

TOP_VIOLATIONS_BY_AREA = f"""
WITH counts AS (
    SELECT {shown("nta")} AS nta, violation_code, count(*) AS citations
    FROM inspection_violations JOIN {VISITS} v ON v.id = inspection_id WHERE violation_code IS NOT NULL GROUP BY ALL
)
SELECT nta, row_number() OVER (PARTITION BY nta ORDER BY citations DESC, violation_code)::INT AS position,
    violation_code, citations,
    citations / sum(citations) OVER (PARTITION BY nta) AS area_share,
    sum(citations) OVER (PARTITION BY violation_code) / sum(citations) OVER () AS city_share
FROM counts QUALIFY position <= 3
"""

_TRACKED_FIELDS = (
    "dba",
    "boro",
    "building",
    "street",
    "zipcode",
    "phone",
    "cuisine_description",
)

RESTAURANT_VERSION_HISTORY = f"""
WITH days AS (
    SELECT DISTINCT ON (camis, inspection_date) * FROM cleaned_inspections WHERE inspection_date IS NOT NULL
    ORDER BY camis, inspection_date, record_date DESC NULLS LAST, file_name DESC, row_id DESC
), filled AS (
    SELECT camis, inspection_date, row_number() OVER w AS day_no, count(*) OVER (PARTITION BY camis) AS n_days,
        {", ".join(f"last_value({name} IGNORE NULLS) OVER w AS {name}" for name in _TRACKED_FIELDS)}
    FROM days WINDOW w AS (PARTITION BY camis ORDER BY inspection_date)
), starts AS (
    FROM filled WINDOW w AS (PARTITION BY camis ORDER BY day_no)
    QUALIFY day_no = 1 OR {" OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER w" for name in _TRACKED_FIELDS)}
)
SELECT camis, (row_number() OVER w)::INT AS version, {", ".join(_TRACKED_FIELDS)}, inspection_date AS valid_from,
    lead(inspection_date) OVER w AS valid_to, coalesce(lead(day_no) OVER w, n_days + 1) - day_no AS visit_days
FROM starts WINDOW w AS (PARTITION BY camis ORDER BY day_no)
"""

_STAR_RATINGS = "(SELECT DISTINCT * FROM customer_reviews WHERE rating BETWEEN 1 AND 5)"

RATING_CHANGE_AFTER_INSPECTION = f"""
SELECT *, rating_after - rating_before AS rating_change FROM (
    SELECT id AS inspection_id, camis, inspection_date, score,
        count(*) FILTER (gap BETWEEN -90 AND -1) AS reviews_before,
        count(*) FILTER (gap BETWEEN 1 AND 90) AS reviews_after,
        avg(rating) FILTER (gap BETWEEN -90 AND -1) AS rating_before,
        avg(rating) FILTER (gap BETWEEN 1 AND 90) AS rating_after
    FROM (SELECT *, review_date - inspection_date AS gap FROM inspections LEFT JOIN {_STAR_RATINGS} USING (camis))
    WHERE inspection_date IS NOT NULL AND score IS NOT NULL GROUP BY ALL
)
"""

SCORE_VS_CUSTOMER_REVIEWS = f"""
WITH scores AS (SELECT camis, avg(score) AS score FROM inspections WHERE score IS NOT NULL GROUP BY camis),
ratings AS (SELECT camis, count(*) AS reviews, avg(rating) AS rating FROM {_STAR_RATINGS} GROUP BY camis),
scoped AS (
    SELECT unnest(['(all)', coalesce(nullif(trim(boro, ' '), ''), 'Unknown')]) AS scope, score, reviews, rating
    FROM scores JOIN ratings USING (camis) JOIN restaurants USING (camis)
)
SELECT scope, count(*) AS restaurants, sum(reviews)::BIGINT AS reviews, avg(score) AS mean_score,
    avg(rating) AS mean_rating,
    CASE WHEN min(score) < max(score) AND min(rating) < max(rating) THEN corr(score, rating) END AS correlation,
    CASE WHEN min(score) < max(score) THEN regr_slope(rating, score) END AS rating_per_point
FROM scoped GROUP BY scope
"""
