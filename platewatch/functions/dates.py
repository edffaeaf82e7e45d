"""Date parsing and formatting. No timestamps are used, so results do not depend on the session time zone."""

from __future__ import annotations

from platewatch.functions.sql import literal, literals
from platewatch.functions.text import matches

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"\A{_YEAR}-\d\d-\d\d"
_ISO_DATETIME_PATTERN = (
    _ISO_DATE_PATTERN + r"(?:[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)?\z"
)
_SLASH_DATE_PATTERN = rf"\A(\d\d?)/(\d\d?)/({_YEAR})\z"
_LONG_DATE_PATTERN = rf"\A(?i:{'|'.join(MONTH_NAMES)}) \d\d?, {_YEAR}\z"

NO_MONTH = "none"


def parse_date(text: str) -> str:
    """Parse dates formatted as ``2024-03-04`` (with an optional time), ``3/4/2024`` or ``March 4, 2024``.

    Returns null for other formats and invalid calendar dates.
    """
    month = f"array_position(array({literals(MONTH_NAMES)}), lower(substring_index({text}, ' ', 1)))"
    day = f"regexp_extract({text}, '[0-9]+', 0)"
    return f"""try_cast(CASE
        WHEN {matches(text, _ISO_DATETIME_PATTERN)} THEN left({text}, 10)
        WHEN {matches(text, _SLASH_DATE_PATTERN)} THEN regexp_replace({text}, {literal(_SLASH_DATE_PATTERN)}, '$3-$1-$2')
        WHEN {matches(text, _LONG_DATE_PATTERN)} THEN concat_ws('-', right({text}, 4), CAST({month} AS STRING), {day})
    END AS DATE)"""


def leading_iso_date(text: str) -> str:
    """Parse the ``yyyy-MM-dd`` prefix, which is the only part that the source's date filter uses."""
    return f"CASE WHEN {matches(text, _ISO_DATE_PATTERN)} THEN try_cast(left({text}, 10) AS DATE) END"


def month_start(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'MM')"


def month_label(date_expr: str) -> str:
    """Format a date as ``yyyy-MM``."""
    return f"substring_index(CAST({date_expr} AS STRING), '-', 2)"


def visit_month(date_expr: str) -> str:
    """Return a visit's month partition value, or ``NO_MONTH`` if its date is null."""
    return f"coalesce({month_label(date_expr)}, '{NO_MONTH}')"
