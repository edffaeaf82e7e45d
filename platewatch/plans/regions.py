"""Reports that compare boroughs, neighbourhoods and cuisines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from platewatch.analytics import regions, sketches
from platewatch.analytics.history import FIRST_VISIT, REINSPECTION
from platewatch.runtime import scratch_dir
from platewatch.sources.store import open_tables
from platewatch.sources.tables import save_table


def restaurant_density_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restaurant counts and density per borough, neighbourhood, community board and zip code."""
    return regions.restaurant_density(open_tables(spark, data_dir).restaurants)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of scores in ten-point bins, city-wide and per borough."""
    return regions.score_histogram(open_tables(spark, data_dir))


def region_strictness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the average score of each borough and neighbourhood with the city average."""
    return regions.region_strictness(open_tables(spark, data_dir))


def adjusted_area_strictness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score levels by neighbourhood, cuisine and inspection type, each controlling for the other two."""
    return regions.adjusted_strictness(open_tables(spark, data_dir))


def consistently_high_or_low_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label neighbourhoods by whether they score above or below the city average in every year."""
    return regions.label_consistent_areas(open_tables(spark, data_dir))


def dashboard_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics for every combination of the borough, cuisine, inspection type and year filters."""
    return regions.build_filter_cube(open_tables(spark, data_dir))


def scores_by_cuisine_and_type_filter(
    spark: SparkSession,
    data_dir: str,
    cuisines: Sequence[str] = ("Pizza", "Bakery", "Diner"),
    inspection_types: Sequence[str] = (FIRST_VISIT, REINSPECTION),
) -> DataFrame:
    """Return quarterly scores per borough for the given cuisines and inspection types.

    Only routine inspections are included by default. An empty list disables the corresponding filter.
    """
    return regions.quarterly_scores(
        open_tables(spark, data_dir), cuisines, inspection_types
    )


def approx_restaurants_inspected(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct restaurants per borough and month, with totals. Save the sketches for use with other filters."""
    monthly_sketches = sketches.restaurant_sketches(open_tables(spark, data_dir))
    return sketches.estimate_distinct_restaurants(
        save_table(
            monthly_sketches,
            output_dir or scratch_dir(spark, "sketches"),
            "restaurant_sketches",
        )
    )


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, quartiles and upper percentiles of scores city-wide, per borough and per cuisine."""
    return sketches.score_percentiles(open_tables(spark, data_dir))
