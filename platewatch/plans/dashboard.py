"""Queries for the panels of the hosted and local dashboards."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from platewatch.analytics.dashboard import (
    HOSTED,
    LOCAL,
    MAP_POINTS,
    MIN_CUISINE_INSPECTIONS,
    TOP_VIOLATIONS,
    Dashboard,
    Selection,
)
from platewatch.functions.dates import month_label
from platewatch.jobs.publish import publish_cuisine_dashboards, publish_dashboard
from platewatch.runtime import scratch_dir
from platewatch.sources.store import open_tables

EVERYTHING = Selection()
FEATURED = Selection(
    boroughs=("Midholm", "Eastmere"), start=date(2021, 1, 1), end=date(2023, 12, 31)
)


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary metrics: restaurant and inspection counts, date range, last update and share of grade A."""
    return Dashboard(open_tables(spark, data_dir)).summary_metrics()


def borough_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the borough filter options for each dashboard edition."""
    tables = open_tables(spark, data_dir)
    hosted, local = (
        Dashboard(tables, edition=e)
        .borough_list()
        .selectExpr(f"'{e.name}' AS variant", "*")
        for e in (HOSTED, LOCAL)
    )
    return hosted.union(local)


def grade_distribution(
    spark: SparkSession, data_dir: str, filters: Selection = EVERYTHING
) -> DataFrame:
    """Return the count and share of inspections per grade."""
    return Dashboard(open_tables(spark, data_dir), filters).grade_distribution()


def score_by_borough(
    spark: SparkSession, data_dir: str, filters: Selection = EVERYTHING
) -> DataFrame:
    """Return the average score per borough, best first."""
    return Dashboard(open_tables(spark, data_dir), filters).score_by_borough()


def monthly_score_trend(
    spark: SparkSession, data_dir: str, filters: Selection = EVERYTHING
) -> DataFrame:
    """Return the average score per calendar month."""
    return Dashboard(open_tables(spark, data_dir), filters).monthly_score_trend()


def top_violations(
    spark: SparkSession, data_dir: str, filters: Selection = EVERYTHING
) -> DataFrame:
    """Return the ten most cited violations with description, severity and chart label."""
    return (
        Dashboard(open_tables(spark, data_dir), filters).top_violations().drop("colour")
    )


def score_by_cuisine(
    spark: SparkSession, data_dir: str, filters: Selection = EVERYTHING
) -> DataFrame:
    """Return the 25 cuisines with the worst average score, among those with at least 20 scored inspections."""
    return Dashboard(open_tables(spark, data_dir), filters).score_by_cuisine()


def latest_grade_map(
    spark: SparkSession, data_dir: str, filters: Selection = EVERYTHING
) -> DataFrame:
    """Return every geocoded restaurant whose latest grade is one of the selected grades."""
    return Dashboard(open_tables(spark, data_dir), filters).map_points()


def map_point_sample(
    spark: SparkSession,
    data_dir: str,
    filters: Selection = EVERYTHING,
    size: int = MAP_POINTS,
) -> DataFrame:
    """Return a deterministic sample of map points (8,000 by default), stratified by grade."""
    return (
        Dashboard(open_tables(spark, data_dir), filters)
        .map_sample(size)
        .select("camis", "latitude", "longitude", "grade")
    )


def local_summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary metrics using grades exactly as stored."""
    return (
        Dashboard(open_tables(spark, data_dir), edition=LOCAL)
        .summary_metrics()
        .drop("last_updated", "pct_label")
    )


def local_grade_distribution(
    spark: SparkSession, data_dir: str, filters: Selection = FEATURED
) -> DataFrame:
    """Count inspections per grade as stored, including non-standard grades."""
    return (
        Dashboard(open_tables(spark, data_dir), filters, LOCAL)
        .grade_distribution()
        .drop("share")
    )


def local_score_panels(
    spark: SparkSession,
    data_dir: str,
    filters: Selection = FEATURED,
    min_inspections: int = MIN_CUISINE_INSPECTIONS,
) -> DataFrame:
    """Return the local edition's average scores by borough, month and cuisine in one table."""
    dashboard = Dashboard(open_tables(spark, data_dir), filters, LOCAL).sharing_totals()
    metric_columns = ("avg_score", "inspections")
    return (
        dashboard.score_by_borough()
        .selectExpr("'borough' AS panel", "boro AS label", *metric_columns)
        .union(
            dashboard.monthly_score_trend().selectExpr(
                "'month'", month_label("month"), *metric_columns
            )
        )
        .union(
            dashboard.score_by_cuisine(min_inspections).selectExpr(
                "'cuisine'", "cuisine", *metric_columns
            )
        )
    )


def local_top_violations(
    spark: SparkSession,
    data_dir: str,
    filters: Selection = FEATURED,
    top_n: int = TOP_VIOLATIONS,
) -> DataFrame:
    """Return the most cited violations with their stored descriptions and a severity colour."""
    return (
        Dashboard(open_tables(spark, data_dir), filters, LOCAL)
        .top_violations(top_n)
        .selectExpr("position", "* EXCEPT (position)")
    )


def local_latest_grade_map(
    spark: SparkSession, data_dir: str, filters: Selection = EVERYTHING
) -> DataFrame:
    """Return the map points with grades as stored, treating an inspection with a null date as the latest."""
    return (
        Dashboard(open_tables(spark, data_dir), filters, LOCAL)
        .map_points()
        .withColumnRenamed("cuisine", "cuisine_description")
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    filters: Selection = FEATURED,
) -> DataFrame:
    """Save all panels for the given filters, and return the five charts' metrics in one table."""
    panels = publish_dashboard(
        Dashboard(open_tables(spark, data_dir), filters),
        output_dir or scratch_dir(spark, "dashboard"),
    )
    charts = (
        panels["score_by_borough"].selectExpr(
            "'borough' AS panel", "boro AS label", "inspections AS n", "avg_score"
        ),
        panels["score_by_cuisine"].selectExpr(
            "'cuisine'", "cuisine", "inspections", "avg_score"
        ),
        panels["monthly_score_trend"].selectExpr(
            "'month'", month_label("month"), "inspections", "avg_score"
        ),
        panels["grade_distribution"].selectExpr(
            "'grade'", "grade", "inspections", "NULL"
        ),
        panels["top_violations"].selectExpr(
            "'violation'", "violation_code", "citations", "NULL"
        ),
    )
    return reduce(DataFrame.union, charts)


def cuisine_dashboards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    filters: Selection = EVERYTHING,
) -> DataFrame:
    """Save the panels and map for each selected cuisine, and return their metrics in one table."""
    panels = publish_cuisine_dashboards(
        Dashboard(open_tables(spark, data_dir), filters),
        output_dir or scratch_dir(spark, "cuisines"),
    )
    point_counts = panels["map_points"].groupBy("cuisine", "grade").count()
    metric_columns = ("inspections AS n", "avg_score")
    charts = (
        panels["score_by_borough"].selectExpr(
            "cuisine", "'borough' AS panel", "boro AS label", *metric_columns
        ),
        panels["monthly_score_trend"].selectExpr(
            "cuisine", "'month'", month_label("month"), *metric_columns
        ),
        panels["grade_distribution"].selectExpr(
            "cuisine", "'grade'", "grade", "inspections", "NULL"
        ),
        panels["top_violations"].selectExpr(
            "cuisine", "'violation'", "violation_code", "citations", "NULL"
        ),
        point_counts.selectExpr("cuisine", "'map'", "grade", "count", "NULL"),
    )
    return reduce(DataFrame.union, charts)
