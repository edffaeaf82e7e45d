"""Reports on score trends, restaurant inspection history and cited violations."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from platewatch.analytics import history, models, reviews, violations
from platewatch.analytics.versions import restaurant_versions
from platewatch.functions.sql import literal
from platewatch.runtime import materialize, scratch_dir
from platewatch.sources.store import open_tables
from platewatch.sources.tables import read_table, save_table

logger = logging.getLogger(__name__)


def restaurant_inspection_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inspection counts, scores, dates and citations per restaurant."""
    return history.build_restaurant_profiles(open_tables(spark, data_dir))


def rolling_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly average score per borough, with its 12-month rolling average and prior-year value."""
    return history.rolling_score_trend(open_tables(spark, data_dir))


def grades_at_month_end(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2020, 1, 1),
    last_month: date = date(2024, 6, 1),
) -> DataFrame:
    """Count restaurants by borough and latest grade as of each month end."""
    return history.grades_at_month_end(
        open_tables(spark, data_dir), first_month, last_month
    )


def grade_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize grade transitions between consecutive graded inspections of the same restaurant."""
    return history.grade_transitions(open_tables(spark, data_dir).inspections)


def reinspection_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each first visit that missed grade A, with the days until re-inspection and the score change."""
    return history.reinspection_outcomes(open_tables(spark, data_dir).inspections)


def repeat_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each violation recurs at the restaurant's next inspection."""
    return violations.repeat_violations(open_tables(spark, data_dir))


def violation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence counts and lift for pairs of violations cited in the same inspection."""
    return violations.violation_pairs(open_tables(spark, data_dir))


def top_violations_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most cited violations per neighbourhood, with their local and city-wide shares."""
    return violations.top_violations_by_area(open_tables(spark, data_dir))


def predict_missed_a_grade(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = date(2023, 7, 1),
) -> DataFrame:
    """Train on inspections before ``held_out_from`` and predict the probability of missing grade A for the rest.

    The model is saved as ``risk_model`` and reloaded for scoring. Evaluation metrics for the holdout period are logged.
    """
    features = materialize(models.build_risk_features(open_tables(spark, data_dir)))
    model_path = f"{output_dir or scratch_dir(spark, 'models')}/risk_model"
    models.train_risk_model(features, held_out_from).write().overwrite().save(
        model_path
    )
    holdout_df = features.filter(f"inspection_date >= {literal(held_out_from)}")
    predictions = materialize(
        models.predict_risk(PipelineModel.load(model_path), holdout_df)
    )
    logger.info(
        "quality from %s on: %s",
        held_out_from,
        models.evaluate_risk_predictions(predictions).first().asDict(),
    )
    return predictions


def restaurant_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the SCD Type 2 history of restaurant names, addresses, phones and cuisines as ``restaurant_versions``."""
    versions = restaurant_versions(read_table(spark, data_dir, "cleaned_inspections"))
    return save_table(
        versions, output_dir or scratch_dir(spark, "versions"), "restaurant_versions"
    )


def _read_star_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.get_distinct_valid_reviews(
        read_table(spark, data_dir, "customer_reviews")
    )


def score_vs_customer_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate restaurants' mean inspection scores with their mean customer ratings, city-wide and per borough."""
    return reviews.correlate_scores_with_ratings(
        open_tables(spark, data_dir), _read_star_ratings(spark, data_dir)
    )


def rating_change_after_inspection(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """Compare mean customer ratings in the ``days`` days before and after each scored inspection."""
    return reviews.rating_changes(
        open_tables(spark, data_dir).inspections,
        _read_star_ratings(spark, data_dir),
        days,
    )
