"""Relationships between inspection scores and customer ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from platewatch.analytics.totals import (
    MEAN_SCORE,
    SCORED,
    SCORED_AND_DATED,
    aggregate_by_restaurant,
)
from platewatch.functions.sql import aliased_columns
from platewatch.functions.statistics import correlation, regression_slope
from platewatch.functions.text import ROLLUP_LABEL, label
from platewatch.operators.skew import salted_join
from platewatch.sources.tables import StoreTables


def get_distinct_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return deduplicated reviews rated 1 to 5. Reviews collected more than once are exact duplicates."""
    return reviews.filter("rating BETWEEN 1 AND 5").distinct()


def correlate_scores_with_ratings(
    tables: StoreTables, reviews: DataFrame, min_reviews: int = 1
) -> DataFrame:
    """Correlate mean inspection score with mean rating, city-wide and per borough, weighting restaurants equally.

    The inspection feed has no reviews, so the caller supplies ``reviews``: one row per review with ``camis`` and a
    numeric ``rating``. ``rating_per_point`` is the regression slope, the change in rating per extra penalty point.
    """
    ratings = (
        reviews.filter("rating IS NOT NULL AND NOT isnan(rating)")
        .groupBy("camis")
        .agg(*aliased_columns(reviews="count(*)", rating="avg(rating)"))
        .filter(f"reviews >= {min_reviews:d}")
    )
    return (
        aggregate_by_restaurant(tables.inspections.filter(SCORED), tables.restaurants)
        .join(ratings, "camis")
        .selectExpr(
            f"explode(array('{ROLLUP_LABEL}', {label('boro')})) AS scope",
            f"{MEAN_SCORE} AS score",
            "rating",
            "reviews",
        )
        .groupBy("scope")
        .agg(
            *aliased_columns(
                restaurants="count(*)",
                reviews="sum(reviews)",
                mean_score="avg(score)",
                mean_rating="avg(rating)",
                correlation=correlation("score", "rating"),
                rating_per_point=regression_slope("rating", on="score"),
            )
        )
    )


def rating_changes(
    inspections: DataFrame, reviews: DataFrame, days: int = 90
) -> DataFrame:
    """Compare a restaurant's mean rating in the ``days`` before and after each scored and dated inspection.

    Reviews on the inspection date are excluded from both windows. Reviews and inspections are pre-aggregated to one
    row per permit and day, then summed over range windows, which avoids joining individual reviews to inspections.
    """
    scored_inspections = inspections.filter(SCORED_AND_DATED).selectExpr(
        "id AS inspection_id", "camis", "inspection_date", "score"
    )
    daily_totals = (
        reviews.filter("review_date IS NOT NULL")
        .selectExpr(
            "camis", "review_date AS inspection_date", "rating", "false AS visited"
        )
        .union(
            scored_inspections.selectExpr("camis", "inspection_date", "NULL", "true")
        )
        .groupBy("camis", "inspection_date")
        .agg(
            *aliased_columns(
                n="count(rating)", stars="sum(rating)", visited="bool_or(visited)"
            )
        )
    )
    range_window = "OVER (PARTITION BY camis ORDER BY unix_date(inspection_date) RANGE BETWEEN {})".format
    windows = {
        "before": range_window(f"{days:d} PRECEDING AND 1 PRECEDING"),
        "after": range_window(f"1 FOLLOWING AND {days:d} FOLLOWING"),
    }
    metrics = {
        f"reviews_{period}": f"coalesce(sum(n) {window}, 0)"
        for period, window in windows.items()
    }
    metrics |= {
        f"rating_{period}": f"try_divide(sum(stars) {window}, sum(n) {window})"
        for period, window in windows.items()
    }
    rating_stats = daily_totals.select(
        "camis", "inspection_date", "visited", *aliased_columns(**metrics)
    ).filter("visited")
    return salted_join(
        scored_inspections,
        rating_stats,
        ["camis", "inspection_date"],
        row_key="inspection_id",
    ).selectExpr(
        *scored_inspections.columns,
        *metrics,
        "rating_after - rating_before AS rating_change",
    )
