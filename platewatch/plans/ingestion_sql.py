"""DuckDB reference SQL that computes the expected results of the ingestion queries."""

from __future__ import annotations

from platewatch.plans.shared_sql import (
    FIELD_LIST,
    collapsed,
    build_select_list,
    parse_date,
    strip_text,
)
from platewatch.schemas import COORDINATE_FIELDS, DATE_FIELDS, FIELDS

_CURSOR = "(SELECT coalesce(max(record_date), DATE '2020-01-01') FROM inspections)"
_PARSED_INSPECTION_DATE = (
    r"TRY_CAST(regexp_extract(inspection_date, '^\d{4}-\d\d-\d\d') AS DATE)"
)
_FIELD_NAMES = str(list(FIELDS))
_TEXT_FIELDS = [
    name for name in FIELDS if name not in ("score", *DATE_FIELDS, *COORDINATE_FIELDS)
]


def _date_windows(start_expr: str) -> str:
    return f"""(
        SELECT (n + 1)::INT AS window_no, opening + 90 * n::INT AS window_start,
            least(window_start + 89, DATE '2025-06-30') AS window_end,
            window_start::VARCHAR || '_' || window_end::VARCHAR || '.csv' AS file_name
        FROM (SELECT {start_expr} AS opening, unnest(range(10000)) AS n) WHERE window_start < DATE '2025-06-30'
    )"""


_FULL_WINDOWS = _date_windows("DATE '2020-01-01'")

PAGES = """(
    SELECT *, coalesce(len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0,
        false) AS good
    FROM (
        SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS items
        FROM (SELECT DISTINCT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS document
            FROM api_pages)
    )
)"""

PAGE_RECORDS = f"""
SELECT page_id, record_no::INT AS record_no, {build_select_list(lambda name: f"(item ->> '$.{name}')")},
    TRY_CAST(item ->> '$.location.coordinates[0]' AS DOUBLE) AS point_longitude,
    TRY_CAST(item ->> '$.location.coordinates[1]' AS DOUBLE) AS point_latitude
FROM (SELECT page_id, unnest(items) AS item, generate_subscripts(items, 1) AS record_no FROM {PAGES} WHERE good)
"""

FETCH_HISTORY_TO_RAW_FILES = f"""
WITH landed AS (SELECT window_start, window_end, bool_and(good) AS good, sum(len(items)) AS n FROM {PAGES}
    GROUP BY ALL),
judged AS (
    SELECT *, CASE WHEN file_name IN (SELECT file_name FROM fetch_progress) THEN 'skipped'
        WHEN good IS NOT TRUE THEN 'failed' WHEN n = 0 THEN 'empty' ELSE 'written' END AS status
    FROM {_FULL_WINDOWS} LEFT JOIN landed USING (window_start, window_end)
)
SELECT file_name, window_start, window_end, status, if(status = 'written', n, 0)::BIGINT AS records,
    status != 'failed' AS complete
FROM judged
"""

FETCHED_ROWS = f"""(
    SELECT row_number() OVER (PARTITION BY file_name ORDER BY visited, camis NULLS LAST, page_id, record_no) AS row_id,
        file_name, visited, {FIELD_LIST}
    FROM (SELECT *, {_PARSED_INSPECTION_DATE} AS visited FROM ({PAGE_RECORDS}))
    JOIN {_date_windows(_CURSOR)} w ON visited BETWEEN window_start AND window_end
    WHERE file_name NOT IN (SELECT file_name FROM fetch_progress) AND NOT EXISTS (
        FROM {PAGES} p WHERE NOT good AND greatest(p.window_start, w.window_start) <= least(p.window_end, w.window_end)
    )
)"""

FETCH_SINCE_CURSOR = f"""
SELECT file_name, row_id AS position, visited AS inspection_date, camis, inspection_type, violation_code
FROM {FETCHED_ROWS}
"""

RECORDS_MISSED_BY_FETCH = f"""
SELECT date_trunc('month', visited)::DATE AS month, count(*) AS records, count(DISTINCT camis) AS restaurants,
    max(published) AS last_published
FROM (SELECT camis, {_PARSED_INSPECTION_DATE} AS visited, {parse_date(collapsed("record_date"))} AS published FROM ({PAGE_RECORDS}))
WHERE published > {_CURSOR} AND (visited IS NULL OR visited < {_CURSOR}) GROUP BY ALL
"""

FETCH_WINDOW_PROGRESS = f"""
SELECT *, avg(complete::INT) OVER (PARTITION BY mode) AS progress
FROM (
    SELECT *, file_name IN (SELECT file_name FROM fetch_progress) AS complete
    FROM (SELECT 'full' AS mode, * FROM {_FULL_WINDOWS} UNION ALL SELECT 'incremental', * FROM {_date_windows(_CURSOR)})
)
"""

_QUOTED_FIELD_PATTERN = '"(?:[^"]|"")*"'


def _split_csv_line(line_expr: str) -> str:
    unquote_expr = """if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)"""
    return f"list_transform(regexp_extract_all({line_expr} || ',', '({_QUOTED_FIELD_PATTERN}|[^,]*),', 1), lambda cell: {unquote_expr})"


CSV_TEXTS = rf"""(
    SELECT file_id, file_name, lines[1] AS header, lines[2:] AS records,
        len(lines) > 0 AND len(regexp_extract_all(content, '"')) % 2 = 0
            AND list_max(list_transform(lines, lambda line: len(line))) = len(lines[1]) AS readable
    FROM (
        SELECT *, list_transform(regexp_extract_all(content, '(?:{_QUOTED_FIELD_PATTERN}|[^"\r\n])+'),
            lambda line: {_split_csv_line("line")}) AS lines
        FROM csv_files WHERE file_name LIKE '%.csv'
    )
)"""

READ_CSV_FILES = f"""
SELECT file_id, record_no::INT AS record_no, {build_select_list(lambda name: f"nullif(cells[list_position(header, '{name}')], '')")}
FROM (SELECT file_id, header, unnest(records) AS cells, generate_subscripts(records, 1) AS record_no FROM {CSV_TEXTS}
    WHERE readable)
"""

CSV_LAYOUT_REPORT = rf"""
WITH lines AS (SELECT *, regexp_extract(content, '[^\r\n]+') AS line FROM csv_files WHERE file_name LIKE '%.csv'),
headers AS (SELECT *, if(line = '', [], {_split_csv_line("line")}) AS header, {_FIELD_NAMES} AS fields FROM lines),
sorted AS (
    SELECT *, list_filter(header, lambda name: NOT list_contains(fields, name)) AS surplus,
        list_filter(list_transform(header, lambda name: list_position(fields, name)), lambda place: place > 0) AS places
    FROM headers
)
SELECT file_id, file_name, len(header)::INT AS column_count,
    coalesce(array_to_string(list_filter(fields, lambda name: NOT list_contains(header, name)), '|'),
        '') AS missing_fields,
    coalesce(array_to_string(surplus, '|'), '') AS surplus_columns,
    len(list_filter(surplus, lambda name: list_contains(fields, {strip_text("name")})))::INT AS padded_columns,
    places = list_sort(places) AS in_order
FROM sorted
"""

SELECT_RECENT_FILES = """
SELECT file_name,
    CASE WHEN NOT is_csv THEN 'not_csv' WHEN landed IS NULL THEN 'no_time'
        WHEN landed < TIMESTAMPTZ '2025-06-30 07:00:00+00' THEN 'too_old'
        WHEN has_twin THEN 'already_cleaned' ELSE 'selected' END AS decision,
    is_csv AND NOT has_twin AS selected_in_mode_all
FROM (
    SELECT file_name, file_name LIKE '%.csv' AS is_csv, coalesce(created_at, updated_at) AS landed,
        file_name IN (SELECT file_name FROM bucket_files WHERE bucket = 'cleaned') AS has_twin
    FROM bucket_files WHERE bucket = 'raw'
)
"""

CLEANED_CSV_ROUND_TRIP = f"""
SELECT * REPLACE ({build_select_list(lambda name: f"nullif({name}, '')", _TEXT_FIELDS)}) FROM cleaned_inspections
"""

REWRITE_BY_DATE_WINDOW = f"""
SELECT coalesce(replace(w.file_name, '.csv', ''), 'unassigned') AS window_name, count(*) AS row_count,
    count(DISTINCT camis) AS restaurants, count(DISTINCT c.file_name) AS source_files,
    min(inspection_date) AS first_date, max(inspection_date) AS last_date
FROM cleaned_inspections c LEFT JOIN {_FULL_WINDOWS} w ON inspection_date BETWEEN window_start AND window_end
GROUP BY ALL
"""
