"""Score and grade trends over time, by borough and by restaurant."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from platewatch.analytics.totals import (
    MEAN_SCORE,
    SCORED_AND_DATED,
    aggregate_by_restaurant,
    aggregate_totals_by,
)
from platewatch.functions.dates import month_start
from platewatch.functions.grades import (
    GRADE_B_MIN_SCORE,
    is_known_grade,
    normalize_grade,
)
from platewatch.functions.sql import column_map, literal, aliased_columns
from platewatch.functions.text import label
from platewatch.operators.skew import last_per_key, salted_join, with_lag
from platewatch.sources.tables import StoreTables

FIRST_VISIT = "Routine / First Visit"
REINSPECTION = "Routine / Re-inspection"


def _select_dated_grades(inspections_df: DataFrame) -> DataFrame:
    graded_df = inspections_df.filter(
        f"inspection_date IS NOT NULL AND {is_known_grade('grade')}"
    )
    return graded_df.selectExpr(
        "camis", "id", "inspection_date", f"{normalize_grade('grade')} AS grade"
    )


def build_restaurant_profiles(tables: StoreTables) -> DataFrame:
    """Build one feature row per restaurant, inspected or not: counts, mean and worst score, dates and citations."""
    severity_df = tables.violations.selectExpr(
        "violation_code", "trim(critical_flag) = 'Critical' AS critical"
    )
    links_df = tables.links.filter("violation_code IS NOT NULL")
    citation_counts_df = (
        salted_join(links_df, severity_df, ["violation_code"], row_key="id", how="left")
        .groupBy(*aliased_columns(id="inspection_id"))
        .agg(*aliased_columns(cited="count(*)", critical="count_if(critical)"))
    )
    restaurant_stats_df = (
        tables.inspections.join(citation_counts_df, "id", "left")
        .groupBy("camis")
        .agg(
            *aliased_columns(
                inspections="count(*)",
                scored="count(score)",
                avg_score="sum(score) / count(score)",
                worst_score="max(score)",
                first_date="min(inspection_date)",
                last_date="max(inspection_date)",
                citations="sum(cited)",
                critical_citations="sum(critical)",
            )
        )
    )
    zero_fill_exprs = {
        name: f"coalesce({name}, 0)"
        for name in ("inspections", "scored", "citations", "critical_citations")
    }
    return (
        tables.restaurants.select("camis")
        .join(restaurant_stats_df, "camis", "left")
        .withColumns(column_map(**zero_fill_exprs))
    )


def rolling_score_trend(tables: StoreTables, window_months: int = 12) -> DataFrame:
    """Return the mean score per borough and month, with the rolling mean and the mean from a year earlier.

    The rolling window covers the last ``window_months`` calendar months.
    """
    totals_df = aggregate_by_restaurant(
        tables.inspections.filter(SCORED_AND_DATED),
        tables.restaurants,
        month=month_start("inspection_date"),
    )
    window_prefix = "PARTITION BY boro ORDER BY month_no RANGE BETWEEN"
    rolling_window = (
        f"OVER ({window_prefix} {window_months - 1:d} PRECEDING AND CURRENT ROW)"
    )
    prior_year_window = f"OVER ({window_prefix} 12 PRECEDING AND 12 PRECEDING)"
    return (
        aggregate_totals_by(totals_df, "month", boro=label("boro"))
        .selectExpr("*", "year(month) * 12 + month(month) AS month_no")
        .select(
            "boro",
            "month",
            *aliased_columns(
                inspections="scored",
                avg_score=MEAN_SCORE,
                rolling_inspections=f"sum(scored) {rolling_window}",
                rolling_avg_score=f"sum(points) {rolling_window} / sum(scored) {rolling_window}",
                year_ago_avg_score=f"max({MEAN_SCORE}) {prior_year_window}",
            ),
        )
    )


def grades_at_month_end(
    tables: StoreTables, first_month: date, last_month: date
) -> DataFrame:
    """Count restaurants by borough and grade as of each month end in the range.

    Each restaurant is reduced to its latest grade per month, valid until its next grade. Identical validity
    intervals are aggregated before they are exploded into months.
    """
    start_expr = month_start(literal(first_month))
    end_expr = month_start(literal(last_month))
    grades_df = (
        _select_dated_grades(tables.inspections)
        .filter(
            f"inspection_date <= last_day({end_expr}) AND {start_expr} <= {end_expr}"
        )
        .selectExpr(
            "*",
            f"greatest({month_start('inspection_date')}, {start_expr}) AS held_from",
        )
    )
    held_to_expr = f"coalesce(add_months(lead(held_from) OVER (PARTITION BY camis ORDER BY held_from), -1), {end_expr})"
    return (
        last_per_key(grades_df, ["camis", "held_from"], ["inspection_date", "id"])
        .selectExpr("*", f"{held_to_expr} AS held_to")
        .join(tables.restaurants, "camis")
        .groupBy("grade", "held_from", "held_to", *aliased_columns(boro=label("boro")))
        .agg(*aliased_columns(n="count(*)"))
        .selectExpr(
            "*",
            "explode(sequence(0, CAST(months_between(held_to, held_from) AS INT))) AS elapsed",
        )
        .groupBy(
            *aliased_columns(month_end="last_day(add_months(held_from, elapsed))"),
            "boro",
            "grade",
        )
        .agg(*aliased_columns(restaurants="sum(n)"))
    )


def grade_transitions(inspections_df: DataFrame) -> DataFrame:
    """Count grade transitions between a restaurant's consecutive graded inspections, with the mean gap in days."""
    return (
        with_lag(
            _select_dated_grades(inspections_df),
            "camis",
            "inspection_date",
            "id",
            "struct(grade, inspection_date)",
        )
        .filter("previous IS NOT NULL")
        .groupBy(*aliased_columns(from_grade="previous.grade", to_grade="grade"))
        .agg(
            *aliased_columns(
                transitions="count(*)",
                avg_days="avg(datediff(inspection_date, previous.inspection_date))",
            )
        )
        .selectExpr(
            "* EXCEPT (avg_days)",
            "transitions / sum(transitions) OVER (PARTITION BY from_grade) AS share",
            "avg_days",
        )
    )


def reinspection_outcomes(
    inspections_df: DataFrame,
    initial_type: str = FIRST_VISIT,
    reinspection_type: str = REINSPECTION,
) -> DataFrame:
    """Pair each initial inspection that missed grade A with the earliest scored re-inspection on a later day, if any.

    The window runs over one row per restaurant and day, so the number of days bounds its size even for hot keys.
    """
    missed_grade_a = f"trim(inspection_type) = {literal(initial_type)} AND score >= {GRADE_B_MIN_SCORE}"
    is_reinspection = f"trim(inspection_type) = {literal(reinspection_type)}"
    scored_df = inspections_df.filter(SCORED_AND_DATED)
    later_days_window = "PARTITION BY camis ORDER BY inspection_date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    followups_df = (
        scored_df.filter(f"({missed_grade_a}) OR {is_reinspection}")
        .groupBy("camis", "inspection_date")
        .agg(
            *aliased_columns(
                offered=f"min(struct(id, inspection_date, score)) FILTER (WHERE {is_reinspection})",
                needed=f"any({missed_grade_a})",
            )
        )
        .selectExpr(
            "camis",
            "inspection_date",
            "needed",
            f"last(offered, true) OVER ({later_days_window}) AS followup",
        )
        .filter("needed AND followup IS NOT NULL")
    )
    joined_df = salted_join(
        scored_df.filter(missed_grade_a),
        followups_df,
        ["camis", "inspection_date"],
        row_key="id",
        how="left",
    )
    return joined_df.selectExpr(
        "id AS inspection_id",
        "camis",
        "inspection_date",
        "score",
        "followup.id AS followup_id",
        "datediff(followup.inspection_date, inspection_date) AS days_between",
        "CAST(followup.score AS INT) - score AS score_change",
    )
