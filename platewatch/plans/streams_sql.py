"""Reference DuckDB SQL for the expected final tables of the streaming jobs, written as batch queries."""

from __future__ import annotations

from platewatch.plans.cleaning_sql import cleaned
from platewatch.plans.ingestion_sql import PAGES, PAGE_RECORDS
from platewatch.plans.loading_sql import first_row_per_key
from platewatch.plans.shared_sql import (
    NORMALIZED_GRADE,
    HAS_KNOWN_GRADE,
    VISIT_KEY_LIST,
    HAS_COMPLETE_KEY,
    shown,
    divide_to_one_decimal,
)

STREAM_API_PAGES = f"""
SELECT window_start, window_end, count(DISTINCT page_id) FILTER (good) AS good_pages,
    count(DISTINCT page_id) FILTER (NOT good) AS bad_pages, count(record_no) AS records,
    count(DISTINCT camis) AS restaurants
FROM {PAGES} LEFT JOIN ({PAGE_RECORDS}) USING (page_id) GROUP BY ALL
"""

STREAM_CLEAN_FILES = f"""
SELECT row_id, file_name, camis, dba, inspection_date, inspection_type, violation_code, score, grade
FROM {cleaned("raw_inspections")}
"""

STREAM_LOAD_STORE = f"""
WITH cited AS (
    SELECT min(struct_pack(file_name, row_id)).row_id AS row_id, count(DISTINCT violation_code) AS links,
        count(DISTINCT violation_code) FILTER (stored_flag = 'Critical') AS critical_links
    FROM cleaned_inspections
    LEFT JOIN (SELECT violation_code, critical_flag AS stored_flag
        FROM {first_row_per_key("cleaned_inspections", "violation_code")})
        USING (violation_code)
    GROUP BY {VISIT_KEY_LIST}
)
SELECT {VISIT_KEY_LIST}, score, grade, record_date, r.dba, links, critical_links
FROM cleaned_inspections JOIN cited USING (row_id)
JOIN (SELECT camis, dba FROM {first_row_per_key("cleaned_inspections", "camis")}) r USING (camis)
"""

STREAM_MONTHLY_SCORES = f"""
SELECT {shown("boro")} AS boro, date_trunc('month', inspection_date)::DATE AS month, count(*) AS inspections,
    {divide_to_one_decimal()} AS avg_score
FROM {first_row_per_key("cleaned_inspections", VISIT_KEY_LIST)} WHERE {HAS_COMPLETE_KEY} AND score IS NOT NULL GROUP BY ALL
"""

STREAM_LATEST_GRADE = f"""
SELECT camis, id AS inspection_id, {NORMALIZED_GRADE} AS grade, score, inspection_date,
    count(*) OVER (PARTITION BY camis) AS graded_inspections
FROM inspections WHERE {HAS_KNOWN_GRADE}
QUALIFY row_number() OVER (PARTITION BY camis ORDER BY inspection_date DESC NULLS LAST, id DESC) = 1
"""

STREAM_VIOLATION_COUNTS = f"""
SELECT violation_code, {shown("violation_description", "violation_code")} AS description,
    {shown("critical_flag")} AS critical_flag,
    count(*) AS citations, min(inspection_date) AS first_date, max(inspection_date) AS last_date
FROM (SELECT DISTINCT {VISIT_KEY_LIST}, violation_code FROM cleaned_inspections WHERE {HAS_COMPLETE_KEY} AND violation_code IS NOT NULL)
LEFT JOIN violations USING (violation_code) GROUP BY ALL
"""
