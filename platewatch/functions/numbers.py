"""Strict number parsing, conversion to the store's types, and exact averages."""

from __future__ import annotations

from collections.abc import Sequence

from platewatch.functions.sql import literal
from platewatch.functions.text import matches
from platewatch.schemas import COORDINATE_TYPE

# Spark's cast also accepts "12d", "NaN" and "0x1p3", none of which is a valid number in this feed.
_DECIMAL_LITERAL = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def is_number(text: str) -> str:
    """Check whether trimmed text is a decimal literal with an optional sign, fraction and exponent."""
    return matches(text, _DECIMAL_LITERAL)


def are_digits(columns: Sequence[str]) -> str:
    """Check with a single regex match that every column is null or one or more ASCII digits. Never returns null."""
    only_digits = matches(
        "concat_ws(" + ", ".join(["''", *columns]) + ")", r"\A[0-9]*\z"
    )
    return (
        "("
        + " AND ".join([only_digits, *(f"NOT {column} <=> ''" for column in columns)])
        + ")"
    )


def to_number(text: str) -> str:
    """Parse a trimmed decimal literal as a double. Returns null for any other text."""
    return f"CASE WHEN {is_number(text)} THEN CAST({text} AS DOUBLE) END"


def is_whole_number(text: str) -> str:
    """Check whether a decimal literal is an integer, using its digits because a double would lose a tiny fraction."""
    mantissa = f"regexp_extract({text}, '[0-9.]+', 0)"
    scale = "length(regexp_extract({}, {}))".format(text, literal(r"\.([0-9]*)"))
    exponent = (
        f"coalesce(CAST(nullif(regexp_extract({text}, '[eE](.+)'), '') AS DOUBLE), 0)"
    )
    digits = f"replace({mantissa}, '.', '')"
    significant_length = f"length(trim(TRAILING '0' FROM {digits}))"
    trailing_zeros = f"length({digits}) - {significant_length}"
    return f"(NOT {matches(text, '[.eE]')} OR {significant_length} = 0 OR {exponent} + {trailing_zeros} >= {scale})"


def to_coordinate(number: str) -> str:
    """Cast to the coordinate type, rounding half away from zero. Returns null on overflow or non-finite input."""
    return f"try_cast({number} AS {COORDINATE_TYPE.simpleString()})"


def text_to_coordinate(text: str) -> str:
    """Apply ``to_coordinate`` to the exact value of a decimal literal.

    The magnitude is checked as a double first, so an extreme exponent such as ``1e-999999999`` is never expanded.
    """
    magnitude = f"abs(CAST({text} AS DOUBLE))"
    bounded_text = f"""CASE WHEN NOT {is_number(text)} THEN NULL
        WHEN {magnitude} < 1e-9 THEN '0' WHEN {magnitude} < 1e3 THEN {text} END"""
    return to_coordinate(bounded_text)


def to_decimal(integer: str) -> str:
    """Cast a bigint to a decimal to preserve precision when multiplying or dividing totals."""
    return f"CAST({integer} AS DECIMAL(19, 0))"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Divide two integers, rounding half away from zero to one decimal place. Returns null for a zero denominator.

    Decimal division prevents a mean such as 14.35 from being represented as 14.3499... and rounded to 14.3.
    """
    return f"CAST(round(try_divide({to_decimal(numerator)}, {to_decimal(denominator)}), 1) AS DOUBLE)"


def compare_means(sum_a: str, count_a: str, sum_b: str, count_b: str) -> str:
    """Return -1, 0 or 1 if the first mean is below, equal to or above the second, without floating-point error."""
    return f"CAST(sign({to_decimal(sum_a)} * {to_decimal(count_b)} - {to_decimal(sum_b)} * {to_decimal(count_a)}) AS INT)"
