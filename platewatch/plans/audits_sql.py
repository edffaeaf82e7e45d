"""The expected results of the data-quality reports, in DuckDB SQL."""

from __future__ import annotations

from platewatch.plans.loading_sql import AFTER_CURSOR
from platewatch.plans.shared_sql import (
    NORMALIZED_GRADE,
    VISIT_KEY_LIST,
    VISITS,
    HAS_COMPLETE_KEY,
    score_to_grade,
)
from platewatch.schemas import FIELDS

_NEWEST_FIRST = "record_date DESC NULLS LAST, file_name DESC, row_id DESC"
_RESTAURANT_ATTRIBUTES = (
    "dba",
    "boro",
    "building",
    "street",
    "zipcode",
    "phone",
    "cuisine_description",
)

_INTEGRITY_CHECKS = (
    (
        "inspection_without_restaurant",
        "inspections",
        "camis NOT IN (SELECT camis FROM restaurants)",
    ),
    ("inspection_null_key", "inspections", f"NOT {HAS_COMPLETE_KEY}"),
    (
        "inspection_repeated_key",
        "inspections",
        f"id > min(id) OVER (PARTITION BY {VISIT_KEY_LIST})",
    ),
    (
        "link_without_inspection",
        "inspection_violations",
        "inspection_id NOT IN (SELECT id FROM inspections)",
    ),
    ("link_null_code", "inspection_violations", "violation_code IS NULL"),
    (
        "link_unknown_code",
        "inspection_violations",
        "violation_code IS NOT NULL AND violation_code NOT IN (SELECT violation_code FROM violations)",
    ),
    (
        "link_repeated_pair",
        "inspection_violations",
        "violation_code IS NOT NULL AND id > min(id) OVER (PARTITION BY inspection_id, violation_code)",
    ),
    (
        "restaurant_without_inspection",
        "restaurants",
        "camis NOT IN (SELECT camis FROM inspections)",
    ),
)

STORE_INTEGRITY_AUDIT = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) AS checked_rows, count(*) FILTER (bad) AS bad_rows,
        bad_rows = 0 AS passed
    FROM (SELECT {failure_condition} AS bad FROM {table})"""
    for name, table, failure_condition in _INTEGRITY_CHECKS
)

FLATTEN_STORE = f"""
SELECT v.id AS inspection_id, l.id AS link_id, {", ".join(FIELDS[:-1])}
FROM {VISITS} v LEFT JOIN inspection_violations l ON l.inspection_id = v.id LEFT JOIN violations USING (violation_code)
"""

RECONCILE_FILES_WITH_STORE = f"""
WITH stored AS (
    SELECT {VISIT_KEY_LIST}, list(violation_code) AS codes
    FROM inspections i LEFT JOIN inspection_violations ON inspection_id = i.id GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN NOT {HAS_COMPLETE_KEY} THEN 'null_key'
        WHEN codes IS NOT NULL AND (violation_code IS NULL OR list_contains(codes, violation_code)) THEN 'stored'
        WHEN {AFTER_CURSOR} THEN 'pending' ELSE 'missed' END AS status
    FROM cleaned_inspections LEFT JOIN stored USING ({VISIT_KEY_LIST})
)
SELECT file_name, status, count(*) AS row_count, count(DISTINCT ({VISIT_KEY_LIST})) AS visits, count(violation_code) AS citations
FROM judged GROUP BY ALL
"""

IGNORED_RESTAURANT_CHANGES = f"""
WITH newest AS (SELECT DISTINCT ON (camis) * FROM cleaned_inspections ORDER BY camis, {_NEWEST_FIRST})
""" + " UNION ALL ".join(
    f"""SELECT camis, '{name}' AS field, r.{name} AS stored_value, n.{name} AS new_value, record_date
    FROM newest n JOIN restaurants r USING (camis) WHERE n.{name} IS NOT NULL AND n.{name} IS DISTINCT FROM r.{name}"""
    for name in _RESTAURANT_ATTRIBUTES
)

IGNORED_SCORE_AMENDMENTS = f"""
WITH newest AS (
    SELECT *, count(DISTINCT score) OVER (PARTITION BY {VISIT_KEY_LIST}) AS versions FROM cleaned_inspections
    WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {VISIT_KEY_LIST} ORDER BY {_NEWEST_FIRST}) = 1
)
SELECT id AS inspection_id, camis, i.score AS stored_score, n.score AS new_score, i.grade AS stored_grade,
    n.grade AS new_grade,
    row_id AS source_row_id, versions
FROM inspections i JOIN newest n USING ({VISIT_KEY_LIST}) WHERE i.score IS NULL OR i.score != n.score
"""

GRADE_SCORE_AGREEMENT = f"""
SELECT *, inspections / sum(inspections) OVER (PARTITION BY implied_grade) AS share FROM (
    SELECT coalesce(nullif({NORMALIZED_GRADE}, ''), 'none') AS recorded_grade, coalesce({score_to_grade("score")}, 'none') AS implied_grade,
        count(*) AS inspections
    FROM inspections GROUP BY ALL
)
"""

PUBLICATION_LAG = """
SELECT date_trunc('quarter', inspection_date)::DATE AS quarter, count(*) AS inspections, median(gap) AS median_days,
    quantile_cont(gap, 0.9) AS p90_days, max(gap)::INT AS longest_days, avg((gap > 90)::INT) AS late_share
FROM (SELECT inspection_date, record_date - inspection_date AS gap FROM inspections) WHERE gap IS NOT NULL GROUP BY ALL
"""

LINK_RESTAURANT_IDENTITIES = r"""
WITH RECURSIVE facts AS (
    SELECT camis, if(regexp_full_match(phone, '\d{10}') AND phone != repeat(left(phone, 1), 10), phone, NULL) AS phone,
        list_filter(list_transform([dba, building, street, boro], lambda part: lower(trim(part, ' '))),
            lambda part: part != '') AS premises
    FROM restaurants
), linked AS (
    SELECT a.camis AS a, b.camis AS b FROM facts a JOIN facts b USING (phone)
    UNION SELECT a.camis, b.camis FROM facts a JOIN facts b USING (premises) WHERE len(premises) = 4
), reached(camis, other) AS (
    SELECT camis, camis FROM restaurants UNION SELECT camis, b FROM reached JOIN linked ON other = a
)
SELECT camis, min(other) AS group_camis, count(*) AS group_size FROM reached GROUP BY camis
"""
