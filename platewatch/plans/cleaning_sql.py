"""The expected results of the cleaning queries, in DuckDB SQL."""

from __future__ import annotations

from collections.abc import Callable

from platewatch.plans.ingestion_sql import CSV_TEXTS, READ_CSV_FILES
from platewatch.plans.shared_sql import (
    FIELD_LIST,
    NULL_TOKEN_LIST,
    score_to_grade,
    collapsed,
    coordinate,
    build_select_list,
    number,
    is_numeric,
    parse_date,
    strip_text,
)
from platewatch.schemas import COORDINATE_FIELDS, DATE_FIELDS, FIELDS

_TITLE_CASE_FIELDS = ("dba", "boro", "street", "inspection_type")
_TYPE_CHECKED_FIELDS = (
    "camis",
    "zipcode",
    "score",
    "grade",
    "community_board",
    "council_district",
    "census_tract",
    "bin",
    "bbl",
)


def _normalize_text(text: str) -> str:
    return f"CASE WHEN lower({collapsed(text)}) NOT IN {NULL_TOKEN_LIST} THEN {collapsed(text)} END"


def _title_case(text: str) -> str:
    split_expr = "string_split(word, '''')"
    part_expr = f"if(part = 's' AND place > 1 AND place = len({split_expr}), part, upper(left(part, 1)) || substr(part, 2))"
    word_expr = f"array_to_string(list_transform({split_expr}, lambda part, place: {part_expr}), '''')"
    return f"array_to_string(list_transform(string_split(lower({collapsed(text)}), ' '), lambda word: {word_expr}), ' ')"


def _count_fields(predicate: Callable[[str], str]) -> str:
    return (
        "(" + " + ".join(f"if({predicate(name)}, 1, 0)" for name in FIELDS) + ")::INT"
    )


def _numeric_text_or_null(text: str) -> str:
    return f"if({is_numeric(strip_text(text))}, {strip_text(text)}, NULL)"


def _field_name_if_invalid(name: str) -> str:
    invalid_condition = (
        "length(grade) > 1" if name == "grade" else f"NOT {is_numeric(name)}"
    )
    return f"if({invalid_condition}, '{name}', NULL)"


_BAD_TYPES = (
    f"concat_ws(',', {', '.join(map(_field_name_if_invalid, _TYPE_CHECKED_FIELDS))})"
)
_DATE_EXPRS = f"""{parse_date("coalesce(inspection_date, grade_date)")} AS inspection_date,
    {parse_date("coalesce(grade_date, inspection_date)")} AS grade_date, {parse_date("record_date")} AS record_date"""
_LOCATION_EXPRS = """nullif(boro, '0') AS boro, nullif(latitude, 0) AS latitude, nullif(longitude, 0) AS longitude,
    if(latitude = 0 OR longitude = 0, NULL, location) AS location"""


def _classify_rows(raw_relation: str) -> str:
    """Build a subquery that cleans every raw row and sets ``fate`` to its outcome: type, required, duplicate or kept."""
    return rf"""(
        WITH tidy AS MATERIALIZED (SELECT row_id, file_name, {build_select_list(_normalize_text)} FROM {raw_relation}),
        typed AS (
            SELECT * REPLACE (
                {build_select_list(_title_case, _TITLE_CASE_FIELDS)}, {build_select_list(number, ("score", *COORDINATE_FIELDS))}, {_DATE_EXPRS},
                regexp_replace(phone, '\P{{Nd}}', '', 'g') AS phone
            ), {_BAD_TYPES} != '' AS bad_type
            FROM tidy
        ),
        filled AS MATERIALIZED (
            SELECT * REPLACE ({_LOCATION_EXPRS}, coalesce(grade, {score_to_grade("score")}) AS grade,
                if(length(phone) = 10, phone, NULL) AS phone)
            FROM typed
        )
        SELECT * EXCLUDE (bad_type), CASE WHEN bad_type THEN 'type' WHEN camis IS NULL OR dba IS NULL THEN 'required'
            WHEN row_number() OVER (PARTITION BY bad_type, file_name, {FIELD_LIST} ORDER BY row_id) > 1 THEN 'duplicate'
            ELSE 'kept' END AS fate
        FROM filled
    )"""


def cleaned(raw_relation: str) -> str:
    """Build a subquery for the cleaned rows of ``raw_relation``, excluding invalid and duplicate rows."""
    return f"(SELECT * EXCLUDE (fate) FROM {_classify_rows(raw_relation)} WHERE fate = 'kept')"


CLEAN_RAW_FILES = f"SELECT * FROM {cleaned('raw_inspections')}"

CLEAN_NEW_FILES = f"""
WITH candidates AS (
    SELECT file_name, file_name IN (SELECT file_name FROM bucket_files WHERE bucket = 'cleaned') AS has_twin
    FROM bucket_files WHERE bucket = 'raw' AND file_name LIKE '%.csv'
), counts AS (
    SELECT file_name, count(*) AS rows_in, count(*) FILTER (fate = 'type') AS dropped_type,
        count(*) FILTER (fate = 'required') AS dropped_required,
        count(*) FILTER (fate = 'duplicate') AS dropped_duplicate,
        count(*) FILTER (fate = 'kept') AS rows_out
    FROM {_classify_rows("raw_inspections")} GROUP BY ALL
)
SELECT c.file_name, CASE WHEN has_twin THEN 'skipped' WHEN rows_in IS NULL THEN 'failed' ELSE 'success' END AS status,
    n.* EXCLUDE (file_name)
FROM candidates c LEFT JOIN counts n ON c.file_name = n.file_name AND NOT has_twin
"""

CLEAN_CSV_FOLDER = f"""
WITH csv_rows AS (SELECT *, record_no AS row_id, file_id AS file_name FROM ({READ_CSV_FILES}))
SELECT f.file_id, f.file_name, if(readable, 'success', 'failed') AS status,
    if(readable, max(len(records)), NULL) AS rows_in, if(readable, count(row_id), NULL) AS rows_out,
    if(readable, count(DISTINCT camis), NULL) AS restaurants, if(readable, count(grade), NULL) AS graded,
    min(inspection_date) AS first_date, max(inspection_date) AS last_date
FROM {CSV_TEXTS} f LEFT JOIN {cleaned("csv_rows")} c ON c.file_name = f.file_id
GROUP BY f.file_id, f.file_name, readable
"""

# A non-numeric score causes its row to be dropped, so it does not count as nulled.
_CLEANED_FIELD_EXPRS = [
    _normalize_text("r.score") if name == "score" else f"c.{name}" for name in FIELDS
]

CLEANING_CHANGES_BY_FIELD = f"""
SELECT file_name, field, count(*) AS row_count, count(*) FILTER (had) AS given,
    count(*) FILTER (had > has) AS nulled, count(*) FILTER (had < has) AS filled
FROM (
    SELECT r.file_name, unnest({list(FIELDS)}) AS field,
        unnest([{", ".join(f"r.{name} IS NOT NULL" for name in FIELDS)}]) AS had,
        unnest([{", ".join(f"{expr} IS NOT NULL" for expr in _CLEANED_FIELD_EXPRS)}]) AS has
    FROM raw_inspections r JOIN {_classify_rows("raw_inspections")} c USING (row_id)
) GROUP BY ALL
"""

NORMALIZE_NULL_TOKENS = f"""
SELECT row_id, {build_select_list(lambda name: f"if(lower({strip_text(name)}) IN {NULL_TOKEN_LIST}, NULL, {name})")},
    {_count_fields(lambda name: f"lower({strip_text(name)}) IN {NULL_TOKEN_LIST}")} AS nulled_cells
FROM raw_inspections
"""

NORMALIZE_WHITESPACE = f"""
SELECT row_id, {build_select_list(collapsed)}, {_count_fields(lambda name: f"{name} != {strip_text(name)}")} AS stripped_cells,
    {_count_fields(lambda name: f"{name} != {collapsed(name)}")} AS changed_cells
FROM raw_inspections
"""

TITLE_CASE_NAMES = f"SELECT row_id, {build_select_list(_title_case, _TITLE_CASE_FIELDS)} FROM raw_inspections"

NORMALIZE_LOCATION_FIELDS = f"""
SELECT row_id, {_LOCATION_EXPRS}
FROM (SELECT * REPLACE ({build_select_list(lambda name: number(strip_text(name)), COORDINATE_FIELDS)}) FROM raw_inspections)
"""

PARSE_AND_FILL_DATES = f"""
SELECT row_id, {_DATE_EXPRS},
    if((inspection_date IS NULL) = (grade_date IS NULL), NULL,
        if(grade_date IS NULL, 'grade_date', 'inspection_date')) AS filled
FROM (SELECT row_id, {build_select_list(_normalize_text, DATE_FIELDS)} FROM raw_inspections)
"""

INFER_GRADES = f"""
SELECT row_id, score, coalesce(grade, {score_to_grade("score")}) AS grade, grade IS NULL
    AND {score_to_grade("score")} IS NOT NULL AS inferred
FROM (SELECT row_id, {number(strip_text("score"))} AS score, grade FROM raw_inspections)
"""

CLEAN_PHONE_NUMBERS = r"""
SELECT row_id, if(len(digits) = 10, array_to_string(digits, ''), NULL) AS phone, len(digits)::INT AS digit_count
FROM (SELECT row_id, regexp_extract_all(phone, '\p{Nd}') AS digits FROM raw_inspections)
"""

QUARANTINE_INVALID_ROWS = f"""
SELECT row_id, file_name, if(bad_types != '', 'type', 'required') AS reason, bad_types, missing_required
FROM (
    SELECT *, {_BAD_TYPES} AS bad_types,
        concat_ws(',', if(camis IS NULL, 'camis', NULL), if(dba IS NULL, 'dba', NULL)) AS missing_required
    FROM (SELECT row_id, file_name, {build_select_list(_normalize_text)} FROM raw_inspections)
)
WHERE bad_types != '' OR missing_required != ''
"""

REMOVE_DUPLICATE_ROWS = f"""
SELECT row_id, file_name, camis, inspection_date, violation_code, count(*) OVER alike AS copies
FROM raw_inspections WINDOW alike AS (PARTITION BY file_name, {FIELD_LIST}) QUALIFY row_id = min(row_id) OVER alike
"""

COERCE_TO_STORAGE_TYPES = f"""
WITH numbers AS (
    SELECT row_id, {build_select_list(_numeric_text_or_null, ("score", *COORDINATE_FIELDS))}
    FROM raw_inspections
), judged AS (
    SELECT *, CASE WHEN score::DOUBLE != floor(score::DOUBLE) THEN 'score_fraction'
        WHEN score::DOUBLE NOT BETWEEN -32768 AND 32767 THEN 'score_range' END AS reject_reason
    FROM numbers
)
SELECT row_id, if(reject_reason IS NULL, score::DOUBLE, NULL)::SMALLINT AS score,
    {build_select_list(coordinate, COORDINATE_FIELDS)}, reject_reason
FROM judged
"""
