"""Data-quality reports on the store and its source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.analytics import audits, identities, sketches, timeliness
from platewatch.runtime import scratch_dir
from platewatch.sources.store import open_tables
from platewatch.sources.tables import read_table, save_table


def store_integrity_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows that violate the store's unique and foreign key constraints, saving their ids as ``offenders``."""
    tables = open_tables(spark, data_dir)
    failures_df = save_table(
        audits.find_integrity_failures(tables),
        output_dir or scratch_dir(spark, "audit"),
        "offenders",
    )
    return audits.summarize_integrity_checks(tables, failures_df)


def flatten_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the four tables into one record per violation per visit."""
    return audits.flatten(open_tables(spark, data_dir))


def reconcile_files_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cleaned file's rows by status: stored, pending, null key, or late-arriving (behind the cursor)."""
    return audits.reconcile_files(
        read_table(spark, data_dir, "cleaned_inspections"), open_tables(spark, data_dir)
    )


def ignored_restaurant_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name, address, phone and cuisine changes in the cleaned files that were never applied to the store."""
    cleaned_df = read_table(spark, data_dir, "cleaned_inspections")
    return audits.find_unapplied_restaurant_changes(
        cleaned_df, open_tables(spark, data_dir).restaurants
    )


def ignored_score_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored inspections that the source has republished with a different score."""
    cleaned_df = read_table(spark, data_dir, "cleaned_inspections")
    return audits.find_unapplied_score_changes(
        cleaned_df, open_tables(spark, data_dir).inspections
    )


def grade_score_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate recorded grades against the grades implied by the scores."""
    return audits.grade_score_agreement(open_tables(spark, data_dir).inspections)


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days between visit and publication for stored inspections, by quarter."""
    return timeliness.publication_lag(open_tables(spark, data_dir).inspections)


def link_restaurant_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each permit to its connected component of permits linked by a shared phone number or premises."""
    return identities.resolve_identities(open_tables(spark, data_dir).restaurants)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the permits, names, phones, zip codes and violation codes that occur in at least 1% of raw rows."""
    return sketches.find_frequent_values(read_table(spark, data_dir, "raw_inspections"))
