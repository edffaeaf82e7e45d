"""Source publication lag and the late-arriving records missed by an incremental fetch on inspection date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from platewatch.functions.dates import leading_iso_date, month_start, parse_date
from platewatch.functions.sql import literal, aliased_columns
from platewatch.functions.text import collapse
from platewatch.operators.date_windows import WINDOW_DAYS
from platewatch.operators.filters import where_computed

TIMING_FIELDS = ("camis", "inspection_date", "record_date")


def publication_lag(
    inspections: DataFrame, late_after_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute the median, p90 and maximum publication lag in days, and the late share, per inspection quarter.

    Percentiles are computed from a histogram of lag days, whose size is bounded by the range of possible dates.
    """
    return (
        inspections.filter("inspection_date IS NOT NULL AND record_date IS NOT NULL")
        .groupBy(
            *aliased_columns(
                quarter="trunc(inspection_date, 'QUARTER')",
                days="datediff(record_date, inspection_date)",
            )
        )
        .agg(*aliased_columns(n="count(*)"))
        .groupBy("quarter")
        .agg(
            *aliased_columns(
                inspections="sum(n)",
                median_days="percentile(days, 0.5, n)",
                p90_days="percentile(days, 0.9, n)",
                longest_days="max(days)",
                late_share=f"sum(IF(days > {late_after_days:d}, n, 0)) / sum(n)",
            )
        )
    )


def count_records_missed_by_fetch(raw_records: DataFrame, cursor: date) -> DataFrame:
    """Count raw source records published after ``cursor`` but inspected before it, per inspection month.

    The cursor is a publication date, but a fetch filters on ``inspection_date >= cursor`` and so misses these records.
    It also misses records whose inspection date the source's filter cannot parse; these count under a null month.
    """
    date_columns = aliased_columns(
        visited=leading_iso_date("inspection_date"), published=collapse("record_date")
    )
    return (
        raw_records.select("camis", *date_columns)
        .selectExpr("camis", "visited", f"{parse_date('published')} AS published")
        .transform(
            where_computed,
            f"published > {literal(cursor)} AND (visited >= {literal(cursor)}) IS NOT TRUE",
        )
        .groupBy(*aliased_columns(month=month_start("visited")))
        .agg(
            *aliased_columns(
                records="count(*)",
                restaurants="count(DISTINCT camis)",
                last_published="max(published)",
            )
        )
    )
