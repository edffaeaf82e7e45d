"""Helpers for using SQL expression strings with the DataFrame API."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | date) -> str:
    """Format a string or date as a SQL literal."""
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(values: Iterable[str]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def all_not_null(names: Iterable[str]) -> str:
    """Build a predicate that is true when all the named columns are non-null."""
    return "(" + " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) + ")"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def column_map(**expressions: str) -> dict[str, Column]:
    """Build a column mapping for ``withColumns``. All expressions are evaluated against the input columns."""
    return {name: expr(expression) for name, expression in expressions.items()}
