"""Reference DuckDB SQL for the expected results of the loading queries."""

from __future__ import annotations

from platewatch.plans.cleaning_sql import cleaned
from platewatch.plans.ingestion_sql import FETCHED_ROWS
from platewatch.plans.shared_sql import (
    VISIT_KEY_LIST,
    HAS_COMPLETE_KEY,
    coordinate,
    build_select_list,
)
from platewatch.schemas import COORDINATE_FIELDS, RESTAURANT_FIELDS, STORE_TABLES

_SCORE_FITS_SMALLINT = (
    "(score IS NULL OR (score = floor(score) AND score BETWEEN -32768 AND 32767))"
)
AFTER_CURSOR = "record_date > (SELECT coalesce(max(record_date), DATE '2000-01-01') FROM inspections)"
_COLUMNS = [(table.name, field) for table in STORE_TABLES for field in table.schema]
_NON_NULL_COUNT_QUERIES = [
    f"SELECT '{table}', '{field.name}', count({field.name}) FROM {table}"
    for table, field in _COLUMNS
]


def first_row_per_key(source: str, key: str) -> str:
    return f"(SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY file_name, row_id) = 1)"


def build_merge_ctes(source_query: str, onto_store: bool) -> str:
    """Build CTEs for the rows that loading ``source_query`` inserts. Without ``onto_store``, assume an empty store."""
    return f"""
    WITH delivered AS MATERIALIZED ({source_query}),
    old_ids AS (SELECT {VISIT_KEY_LIST}, min(id) AS inspection_id FROM inspections WHERE {onto_store} GROUP BY ALL),
    new_restaurants AS (
        SELECT * FROM {first_row_per_key("delivered", "camis")}
        WHERE camis NOT IN (SELECT camis FROM restaurants WHERE {onto_store})
    ),
    new_violations AS (
        SELECT * FROM {first_row_per_key("delivered", "violation_code")}
        WHERE violation_code IS NOT NULL
            AND violation_code NOT IN (SELECT violation_code FROM violations WHERE {onto_store})
    ),
    new_visits AS (
        SELECT * FROM {first_row_per_key("delivered", f"{VISIT_KEY_LIST}, if({HAS_COMPLETE_KEY}, NULL, file_name)")}
        ANTI JOIN old_ids USING ({VISIT_KEY_LIST})
    ),
    new_links AS (
        SELECT * FROM (
            SELECT file_name, {VISIT_KEY_LIST}, violation_code, inspection_id
            FROM {first_row_per_key("delivered", f"{VISIT_KEY_LIST}, violation_code")} LEFT JOIN old_ids USING ({VISIT_KEY_LIST})
            WHERE {HAS_COMPLETE_KEY} AND violation_code IS NOT NULL
        ) ANTI JOIN inspection_violations USING (inspection_id, violation_code)
    )"""


CREATE_STORE_TABLES = f"""
SELECT table_name, column_name, ordinal_position::INT AS position,
    replace(replace(lower(data_type), 'varchar', 'string'), ' with time zone', '') AS data_type,
    column_name IN ('id', 'camis', 'inspection_id')
    OR (table_name = 'violations' AND ordinal_position = 1) AS required, filled_rows
FROM ({" UNION ALL ".join(_NON_NULL_COUNT_QUERIES)}) AS counts(table_name, column_name, filled_rows)
JOIN information_schema.columns USING (table_name, column_name)
"""

LOAD_CLEANED_FILES = f"""
{build_merge_ctes("FROM cleaned_inspections", onto_store=False)},
cited AS (
    SELECT l.camis, l.inspection_date, l.inspection_type,
        string_agg(violation_code, ',' ORDER BY violation_code) AS codes,
        count(*) FILTER (critical_flag = 'Critical') AS critical
    FROM new_links l JOIN new_violations USING (violation_code) GROUP BY ALL
)
SELECT {VISIT_KEY_LIST}, action, score, grade, grade_date, record_date, r.dba, r.boro,
    coalesce(codes, '') AS violation_codes, coalesce(critical, 0) AS critical_count
FROM new_visits JOIN (SELECT camis, dba, boro FROM new_restaurants) r USING (camis) LEFT JOIN cited USING ({VISIT_KEY_LIST})
"""

LOAD_INCREMENTAL = f"""
{build_merge_ctes(f"FROM cleaned_inspections WHERE {AFTER_CURSOR}", onto_store=True)},
visits AS (
    SELECT {VISIT_KEY_LIST}, score, grade, record_date, false AS is_new,
        (SELECT count(*) FROM inspection_violations l WHERE l.inspection_id = i.id) AS kept,
        (SELECT count(*) FROM new_links l WHERE l.inspection_id = i.id) AS added
    FROM inspections i
    UNION ALL
    SELECT {VISIT_KEY_LIST}, score, grade, record_date, true, 0, coalesce(added, 0)
    FROM new_visits LEFT JOIN (SELECT {VISIT_KEY_LIST}, count(*) AS added FROM new_links GROUP BY ALL) USING ({VISIT_KEY_LIST})
)
SELECT {VISIT_KEY_LIST}, score, grade, record_date, dba, is_new, kept + added AS links, added AS new_links
FROM visits LEFT JOIN (SELECT camis, dba FROM restaurants UNION ALL SELECT camis, dba
    FROM new_restaurants) USING (camis)
"""

RESUME_LOAD_AFTER_STOP = f"""
{build_merge_ctes("FROM cleaned_inspections", onto_store=True)}
SELECT *,
    (SELECT count(*) FROM new_restaurants n WHERE n.file_name = f.file_name) AS restaurants_added,
    (SELECT count(*) FROM new_violations n WHERE n.file_name = f.file_name) AS violations_added,
    (SELECT count(*) FROM new_visits n WHERE n.file_name = f.file_name) AS inspections_added,
    (SELECT count(*) FROM new_links n WHERE n.file_name = f.file_name) AS links_added
FROM (SELECT file_name, count(*) AS rows_read FROM delivered GROUP BY ALL) f
"""


def _count_distinct(columns: str, condition: str = "true") -> str:
    return f"(SELECT count(*) FROM (SELECT DISTINCT {columns} FROM cleaned_inspections WHERE {condition}))"


RELOAD_SAME_FILES = f"""
SELECT unnest(modes) AS mode, table_name, once + each_load AS after_first, once + 2 * each_load AS after_second
FROM (VALUES
    (['null_distinct', 'null_safe'], 'restaurants', {_count_distinct("camis")}, 0),
    (['null_distinct', 'null_safe'], 'violations', {_count_distinct("violation_code", "violation_code IS NOT NULL")}, 0),
    (['null_distinct'], 'inspections', {_count_distinct(VISIT_KEY_LIST, HAS_COMPLETE_KEY)},
        {_count_distinct(f"file_name, {VISIT_KEY_LIST}", f"NOT {HAS_COMPLETE_KEY}")}),
    (['null_safe'], 'inspections', {_count_distinct(VISIT_KEY_LIST)}, 0),
    (['null_distinct'], 'inspection_violations',
        {_count_distinct(f"{VISIT_KEY_LIST}, violation_code", f"violation_code IS NOT NULL AND {HAS_COMPLETE_KEY}")}, 0),
    (['null_safe'], 'inspection_violations', {_count_distinct(f"{VISIT_KEY_LIST}, violation_code", "violation_code IS NOT NULL")}, 0)
) AS counts(modes, table_name, once, each_load)
"""

INITIAL_BUILD = f"""
{build_merge_ctes(f"FROM {cleaned('raw_inspections')} WHERE {_SCORE_FITS_SMALLINT}", onto_store=False)}
SELECT camis, dba, boro, phone, cuisine_description,
    (SELECT count(*) FROM new_visits v WHERE v.camis = r.camis) AS inspections,
    (SELECT count(*) FROM new_links l WHERE l.camis = r.camis) AS links,
    (SELECT coalesce(sum(score), 0)::BIGINT FROM new_visits v WHERE v.camis = r.camis) AS score_sum,
    (SELECT max(inspection_date) FROM new_visits v WHERE v.camis = r.camis) AS last_date
FROM new_restaurants r
"""

DAILY_UPDATE = f"""
{build_merge_ctes(f"FROM {cleaned(FETCHED_ROWS)} WHERE {_SCORE_FITS_SMALLINT} AND {AFTER_CURSOR}", onto_store=True)}
SELECT table_name, camis, dba, inspection_date, inspection_type, violation_code, score::SMALLINT AS score, grade FROM (
    SELECT 'restaurants' AS table_name, camis, dba FROM new_restaurants
    UNION ALL BY NAME SELECT 'violations' AS table_name, violation_code FROM new_violations
    UNION ALL BY NAME SELECT 'inspections' AS table_name, {VISIT_KEY_LIST}, score, grade FROM new_visits
    UNION ALL BY NAME SELECT 'inspection_violations' AS table_name, {VISIT_KEY_LIST}, violation_code FROM new_links
)
"""

REPLICATE_STORE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
        count(*) - count({field.name}) AS null_count, count(DISTINCT {field.name}) AS distinct_count,
        if('{field.dataType.simpleString()}' = 'string', coalesce(sum(length({field.name}::VARCHAR)), 0),
            NULL)::BIGINT AS total_length,
        true AS ready
    FROM {table}"""
    for table, field in _COLUMNS
)

MERGE_RESTAURANTS = f"""
{build_merge_ctes(f"SELECT * REPLACE ({build_select_list(coordinate, COORDINATE_FIELDS)}) FROM cleaned_inspections", onto_store=True)}
SELECT {", ".join(RESTAURANT_FIELDS)}, false AS is_new FROM restaurants
UNION ALL SELECT {", ".join(RESTAURANT_FIELDS)}, true FROM new_restaurants
"""

MERGE_VIOLATION_CODES = f"""
{build_merge_ctes("FROM cleaned_inspections", onto_store=True)}
SELECT *, (SELECT count(DISTINCT violation_description) FROM delivered d
    WHERE d.violation_code = v.violation_code) AS wordings
FROM (
    SELECT violation_code, violation_description, critical_flag, false AS is_new FROM violations
    UNION ALL SELECT violation_code, violation_description, critical_flag, true FROM new_violations
) v
"""

# The values of the generated IDs are unspecified, so select every column except the ID.
MERGED_INSPECTIONS_WITHOUT_IDS = f"""
{build_merge_ctes("FROM cleaned_inspections", onto_store=True)}
SELECT row_id AS source_row_id, {VISIT_KEY_LIST}, action, score, grade, grade_date, record_date FROM new_visits
"""

LINK_VIOLATIONS_TO_STORED_INSPECTIONS = f"""
SELECT *, NOT EXISTS (
    FROM inspection_violations l WHERE l.inspection_id = p.inspection_id AND l.violation_code = p.violation_code
) AS is_new
FROM (
    SELECT inspection_id, violation_code, count(*) AS source_rows
    FROM cleaned_inspections JOIN (SELECT {VISIT_KEY_LIST}, min(id) AS inspection_id FROM inspections
        GROUP BY ALL) USING ({VISIT_KEY_LIST})
    WHERE violation_code IS NOT NULL GROUP BY ALL
) p
"""

REPAIR_STORE = f"""
WITH visits AS (
    SELECT id, if(camis IN (SELECT camis FROM restaurants), min(id) OVER (PARTITION BY {VISIT_KEY_LIST}), NULL) AS survivor
    FROM inspections
), links AS (
    SELECT l.id, violation_code, survivor, CASE WHEN survivor IS NULL THEN 'orphan'
        WHEN violation_code IS NULL THEN 'null_code'
        WHEN l.id > min(l.id) OVER (PARTITION BY survivor, violation_code) THEN 'merged'
        WHEN survivor < inspection_id THEN 'moved' ELSE 'kept' END AS outcome
    FROM inspection_violations l LEFT JOIN visits v ON v.id = inspection_id
)
SELECT 'inspections' AS table_name, id,
    CASE WHEN survivor IS NULL THEN 'orphan' WHEN survivor = id THEN 'kept' ELSE 'merged' END AS outcome,
    survivor AS survivor_id, false AS code_added
FROM visits
UNION ALL SELECT 'inspection_violations', id, outcome, if(outcome = 'null_code', NULL, survivor),
    outcome IN ('kept', 'moved') AND violation_code NOT IN (SELECT violation_code FROM violations)
FROM links
"""
