"""DuckDB SQL fragments shared by the reference queries in the ``*_sql`` modules.

They deliberately share no expressions with the Spark code, and favour readability over performance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from platewatch.schemas import FIELDS

FIELD_LIST = ", ".join(FIELDS)
VISIT_KEY_LIST = "camis, inspection_date, inspection_type"
HAS_COMPLETE_KEY = "(inspection_date IS NOT NULL AND inspection_type IS NOT NULL)"
NORMALIZED_GRADE = "upper(trim(grade, ' '))"
HAS_KNOWN_GRADE = f"{NORMALIZED_GRADE} IN ('A', 'B', 'C', 'Z', 'P', 'N')"
IN_MAP_BOUNDS = "latitude BETWEEN 40.4 AND 41.0 AND longitude BETWEEN -74.3 AND -73.7"
WHITESPACE_PATTERN = r"[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]"
NULL_TOKEN_LIST = "('', 'n/a', 'na', 'null', 'none', 'nil', 'nan', '#n/a', 'missing', 'unknown', '-', '--', '?')"

VISITS = "(SELECT i.*, r.* EXCLUDE (camis, created_at) FROM inspections i JOIN restaurants r USING (camis))"
SCORED_VISITS = f"(SELECT * FROM {VISITS} WHERE score IS NOT NULL)"
DATED_SCORED_VISITS = (
    f"(SELECT * FROM {SCORED_VISITS} WHERE inspection_date IS NOT NULL)"
)


def build_select_list(
    build_expr: Callable[[str], str], columns: Iterable[str] = FIELDS
) -> str:
    return ", ".join(f"{build_expr(column)} AS {column}" for column in columns)


def strip_text(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def collapsed(text: str) -> str:
    return f"trim(regexp_replace({text}, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def is_numeric(text: str) -> str:
    return rf"regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"


def number(text: str) -> str:
    return f"CASE WHEN {is_numeric(text)} THEN TRY_CAST({text} AS DOUBLE) END"


def coordinate(value: str) -> str:
    return f"TRY_CAST(round(TRY_CAST({value}::VARCHAR AS DECIMAL(38, 24)), 7) AS DECIMAL(10, 7))"


def parse_date(text: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN try_strptime({text}, '%Y-%m-%d')
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?')
            THEN try_strptime(replace(left({text}, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S')
        WHEN regexp_matches({text}, '\d{{4}}$') THEN try_strptime({text}, ['%m/%d/%Y', '%B %d, %Y'])
    END::DATE"""


def score_to_grade(score: str) -> str:
    return f"""CASE WHEN {score} BETWEEN 0 AND 13 THEN 'A' WHEN {score} BETWEEN 14 AND 27 THEN 'B'
        WHEN {score} >= 28 THEN 'C' END"""


def shown(text: str, default: str = "'Unknown'") -> str:
    return f"coalesce(nullif(trim({text}, ' '), ''), {default})"


def divide_to_one_decimal(
    numerator: str = "sum(score)", denominator: str = "count(*)"
) -> str:
    """Return SQL that divides and rounds to one decimal place, half away from zero, using integer arithmetic."""
    return f"(sign({numerator}) * ((20 * abs({numerator}) + {denominator}) // nullif(2 * {denominator}, 0)))::DOUBLE / 10"
