"""Backfills that replay a stored table through the streaming jobs.

The whole table is staged in an inbox directory in two batches, and the job is restarted after each. This produces
the same outputs and checkpoints as a continuous run, and verifies that the job resumes correctly.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from platewatch.jobs.workspace import Workspace
from platewatch.plans.loading import enrich_visits
from platewatch.runtime import large_row_conf, scratch_dir
from platewatch.schemas import INSPECTION_KEY
from platewatch.sources.file_folder import FileFolder, FileTable
from platewatch.sources.store import open_tables
from platewatch.sources.tables import read_table
from platewatch.streaming.ingest import PageIngest, clean_new_files, load_new_files
from platewatch.streaming.live_tables import (
    LatestGrades,
    MonthlyScores,
    ViolationCounts,
)
from platewatch.streaming.tables import BatchTable


def _stage_file_batches(rows: DataFrame, output_dir: str) -> Iterator[FileFolder]:
    """Stage new files in the inbox in two batches, ordered by file name, and yield the inbox after each."""
    inbox = FileFolder(rows.sparkSession, f"{output_dir}/inbox", rows.schema)
    source_files = FileTable(rows)
    pending_names = sorted(set(source_files.names()) - set(inbox.names()))
    midpoint = len(pending_names) // 2
    for batch_names in (pending_names[:midpoint], pending_names[midpoint:]):
        inbox.write(source_files.read(batch_names))
        yield inbox


def _stage_row_batches(
    rows: DataFrame, key: str, output_dir: str
) -> Iterator[DataFrame]:
    """Stage rows in the inbox in two unordered batches, split by key hash, and yield its stream after each."""
    inbox = BatchTable(rows.sparkSession, f"{output_dir}/inbox", rows.schema)
    for batch_id, hash_condition in enumerate(("< 0", ">= 0")):
        if batch_id not in inbox.batch_ids():
            inbox.write(rows.filter(f"xxhash64({key}) {hash_condition}"), batch_id)
        yield inbox.read_stream()


def stream_api_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the landed API pages into a raw table, and count pages, records and restaurants per window."""
    output_dir = output_dir or scratch_dir(spark, "page-stream")
    ingest_job = PageIngest(spark, output_dir)
    with large_row_conf(spark):
        for pages in _stage_row_batches(
            read_table(spark, data_dir, "api_pages"), "page_id", output_dir
        ):
            ingest_job.run(pages)
    return ingest_job.window_summary()


def stream_clean_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw files as they arrive, and return the main columns of the cleaned rows."""
    workspace = Workspace.at(spark, output_dir)
    for inbox in _stage_file_batches(
        read_table(spark, data_dir, "raw_inspections"), workspace.root
    ):
        clean_new_files(inbox, workspace.cleaned, f"{workspace.root}/progress")
    return workspace.cleaned.read().select(
        "row_id",
        "file_name",
        "camis",
        "dba",
        "inspection_date",
        "inspection_type",
        "violation_code",
        "score",
        "grade",
    )


def stream_load_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge cleaned files into a new store as they arrive, and return each inspection with its violation counts."""
    workspace = Workspace.at(spark, output_dir)
    for inbox in _stage_file_batches(
        read_table(spark, data_dir, "cleaned_inspections"), workspace.root
    ):
        load_new_files(inbox, workspace.store, f"{workspace.root}/progress")
    visits = enrich_visits(
        workspace.store.tables(),
        cited="count(*)",
        critical="count_if(critical_flag = 'Critical')",
    )
    return visits.selectExpr(
        *INSPECTION_KEY,
        "score",
        "grade",
        "record_date",
        "dba",
        "coalesce(cited, 0) AS links",
        "coalesce(critical, 0) AS critical_links",
    )


def stream_monthly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the monthly average score per borough as cleaned files arrive, and return the final table."""
    output_dir = output_dir or scratch_dir(spark, "score-stream")
    scores_job = MonthlyScores(spark, output_dir)
    cleaned_df = read_table(spark, data_dir, "cleaned_inspections").select(
        "row_id", "file_name", *INSPECTION_KEY, "score", "boro"
    )
    for inbox in _stage_file_batches(cleaned_df, output_dir):
        scores_job.run(inbox.read_stream())
    return scores_job.table.read().drop("points")


def stream_latest_grade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each restaurant's latest grade from inspections that arrive out of order, and return the final table."""
    output_dir = output_dir or scratch_dir(spark, "grade-stream")
    grades_job = LatestGrades(spark, output_dir)
    for inspections in _stage_row_batches(
        open_tables(spark, data_dir).inspections, "id", output_dir
    ):
        grades_job.run(inspections)
    return grades_job.table.read()


def stream_violation_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the citation count per violation code from overlapping files, and return the final table."""
    output_dir = output_dir or scratch_dir(spark, "citation-stream")
    counts_job = ViolationCounts(open_tables(spark, data_dir).violations, output_dir)
    cleaned_df = read_table(spark, data_dir, "cleaned_inspections").select(
        "row_id", *INSPECTION_KEY, "violation_code"
    )
    for stream in _stage_row_batches(cleaned_df, "row_id", output_dir):
        counts_job.run(stream)
    return counts_job.table.read()
