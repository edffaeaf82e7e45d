"""Consecutive date windows, used to batch records for fetching and to split them into files."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from platewatch.functions.sql import column_map, literal

WINDOW_DAYS = 90


class DateWindow(NamedTuple):
    """An inclusive date range and its file name."""

    file_name: str
    window_start: date
    window_end: date

    @property
    def days(self) -> range:
        return range(self.window_start.toordinal(), self.window_end.toordinal() + 1)


def parse_window_file_names(file_names: Iterable[str | None]) -> Iterator[DateWindow]:
    """Parse ``START_END.csv`` file names into windows, skipping names that do not match."""
    for name in filter(None, file_names):
        with suppress(ValueError):
            start, end = map(date.fromisoformat, name.removesuffix(".csv").split("_"))
            if name == f"{start}_{end}.csv":
                yield DateWindow(name, start, end)


def uncovered_windows(
    windows: Iterable[DateWindow], completed_windows: Iterable[DateWindow]
) -> Iterator[DateWindow]:
    """Yield the windows that contain a day not covered by a completed or previously yielded window.

    Windows are processed by start date, longest first on ties.
    """
    covered_days = {day for window in completed_windows for day in window.days}
    for window in sorted(
        windows, key=lambda window: (window.window_start, -len(window.days))
    ):
        if not covered_days.issuperset(window.days):
            covered_days.update(window.days)
            yield window


def _validate_window_length(days: int) -> None:
    if days < 1:
        raise ValueError(f"a window must be at least one day long, not {days}")


def _window_end(start_expr: str, end: date, days: int) -> str:
    return f"least(date_add({start_expr}, {days - 1}), {literal(end)})"


def _window_name(start_expr: str, end: date, days: int) -> str:
    return f"concat(CAST({start_expr} AS STRING), '_', CAST({_window_end(start_expr, end, days)} AS STRING))"


def date_windows(
    start_dates_df: DataFrame, end: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Split the range from each row's ``start`` to ``end`` into inclusive windows, truncating the last at ``end``.

    Adds ``window_no``, ``window_start``, ``window_end`` and ``file_name``. No window starts on ``end`` itself: that
    day is still incomplete, and the next fetch covers it.
    """
    _validate_window_length(days)
    window_count_expr = f"CAST(ceil(datediff({literal(end)}, start) / {days}) AS INT)"
    return (
        start_dates_df.filter(f"start < {literal(end)}")
        .selectExpr("*", f"explode(sequence(1, {window_count_expr})) AS window_no")
        .selectExpr(
            "* EXCEPT (start)",
            f"date_add(start, (window_no - 1) * {days}) AS window_start",
        )
        .withColumns(
            column_map(
                window_end=_window_end("window_start", end, days),
                file_name=f"concat({_window_name('window_start', end, days)}, '.csv')",
            )
        )
    )


def window_name_for_date(
    date_expr: str, start: date, end: date, days: int = WINDOW_DAYS
) -> str:
    """Build an expression for the ``START_END`` name of the window containing ``date_expr``; null if out of range."""
    _validate_window_length(days)
    start_expr = (
        f"date_sub({date_expr}, pmod(datediff({date_expr}, {literal(start)}), {days}))"
    )
    in_range = f"{date_expr} >= {literal(start)} AND {date_expr} <= {literal(end)}"
    return f"CASE WHEN {in_range} THEN {_window_name(start_expr, end, days)} END"


def mark_complete(windows_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Add a ``complete`` flag that is true if the window's exact file name is in the manifest."""
    completed_df = manifest_df.selectExpr("file_name", "true AS complete").distinct()
    return windows_df.join(completed_df, "file_name", "left").withColumns(
        column_map(complete="complete IS NOT NULL")
    )
