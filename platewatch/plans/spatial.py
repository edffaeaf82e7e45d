"""Spatial reports: density, hot spots, neighbours and clusters."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from platewatch.analytics import models, spatial
from platewatch.runtime import materialize
from platewatch.sources.store import open_tables

logger = logging.getLogger(__name__)


def density_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between restaurant density and score, city-wide and per borough."""
    return spatial.density_score_correlation(open_tables(spark, data_dir))


def grid_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grid cells with the z-score of their average score relative to the city average."""
    return spatial.grid_hot_spots(open_tables(spark, data_dir))


def hot_spot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions of grid cells that all score above, or all below, the city average."""
    return spatial.hot_spot_regions(open_tables(spark, data_dir))


def spatial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spatial autocorrelation (Moran's I) of scores in adjacent grid cells for each year."""
    return spatial.spatial_autocorrelation(open_tables(spark, data_dir))


def restaurants_within_100m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and average score of each restaurant's neighbours within 100 metres."""
    return spatial.summarize_neighbours_within_radius(
        open_tables(spark, data_dir), metres=100
    )


def nearest_restaurant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each restaurant's average score with that of its five nearest inspected neighbours."""
    return spatial.compare_with_nearest_neighbours(open_tables(spark, data_dir))


def restaurant_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign restaurants to twenty geographic clusters, with each cluster's centroid, size and average score."""
    return spatial.cluster_by_location(open_tables(spark, data_dir))


def impute_missing_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict boroughs from restaurant coordinates, impute missing values and log agreement with the recorded ones."""
    imputed = materialize(
        models.impute_boroughs(open_tables(spark, data_dir).restaurants)
    )
    logger.info(
        "agreement with the stated boroughs: %s",
        models.evaluate_borough_imputation(imputed).first().asDict(),
    )
    return imputed
