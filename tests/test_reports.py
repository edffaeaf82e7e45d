"""Tests for query side outputs: rejected rows and logged metrics."""

from __future__ import annotations

import logging
import re

import pytest

from platewatch.plans import cleaning, history, loading, spatial
from platewatch.sources.tables import read_table_with_inferred_schema
from tests.comparison import run_sql
from tests.samples import collect_sorted_rows


@pytest.fixture
def log(caplog):
    caplog.set_level(logging.INFO, "platewatch")
    return caplog


@pytest.fixture
def expected(awkward_dir):
    return lambda sql: sorted(
        tuple(row.values()) for row in run_sql(awkward_dir, sql).to_pylist()
    )


def test_rejected_rows_are_saved_with_original_values(spark, awkward_dir, tmp_path):
    invalid_df = cleaning.coerce_to_storage_types(
        spark, awkward_dir, str(tmp_path)
    ).filter("reject_reason IS NOT NULL")
    rejected_df = read_table_with_inferred_schema(spark, str(tmp_path), "rejected_rows")
    assert collect_sorted_rows(
        rejected_df, "row_id", "reject_reason"
    ) == collect_sorted_rows(invalid_df, "row_id", "reject_reason")
    assert {("13.5", "score_fraction"), ("40000", "score_range")} <= set(
        collect_sorted_rows(rejected_df, "score", "reject_reason")
    )


def test_deduplication_on_column_subset_logs_counts_per_file(
    spark, awkward_dir, expected, log
):
    deduplicated_df = cleaning.remove_duplicate_rows(
        spark, awkward_dir, compared=["camis"]
    )
    groups_sql = "SELECT file_name, min(row_id) AS row_id, count(*) AS n FROM raw_inspections GROUP BY file_name, camis"
    assert collect_sorted_rows(
        deduplicated_df, "file_name", "row_id", "copies"
    ) == expected(groups_sql)
    for file_name, dropped_count in expected(
        f"SELECT file_name, sum(n - 1) FROM ({groups_sql}) GROUP BY ALL"
    ):
        assert f"{file_name}: {dropped_count} duplicate rows dropped" in log.text


def test_logs_count_of_violations_without_matching_inspection(
    spark, awkward_dir, expected, log
):
    loading.link_violations_to_stored_inspections(spark, awkward_dir)
    [(unmatched_count,)] = expected(
        """SELECT count(violation_code) FROM cleaned_inspections
        ANTI JOIN inspections USING (camis, inspection_date, inspection_type)"""
    )
    assert f"{unmatched_count} rows cite a visit that is not stored" in log.messages


def test_models_log_evaluation_metrics(spark, sample_dir, log):
    spatial.impute_missing_borough(spark, sample_dir)
    history.predict_missed_a_grade(spark, sample_dir)
    assert re.search(r"agreement with the stated boroughs: .*(0\.9|1\.0)", log.text)
    assert re.search(r"quality from .* on: .*0\.[6-9]", log.text)


def test_setup_logs_table_names(workspace, log):
    workspace.set_up()
    assert (
        "tables present: restaurants, violations, inspections, inspection_violations"
        in log.messages
    )
