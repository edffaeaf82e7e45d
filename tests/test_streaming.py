"""Streaming tests for restarts, batch retries, late data and duplicate deliveries. All input is synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from platewatch.jobs.load import count_table_rows
from platewatch.plans import streams
from platewatch.schemas import LOADABLE_SCHEMA
from platewatch.sources.file_folder import FileFolder
from platewatch.sources.store import PendingLoad
from platewatch.streaming.ingest import PageIngest, clean_new_files, load_new_files
from platewatch.streaming.live_tables import (
    LatestGrades,
    MonthlyScores,
    ViolationCounts,
)
from platewatch.streaming.tables import BatchTable, UpsertTable
from tests.samples import make_df, table, collect_sorted_rows

DAY, LONG_AGO = date(2024, 5, 1), date(2001, 1, 1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows of a known table to a source directory and reads it as a stream."""

    def append_rows(table_name, rows):
        batch_df = table(spark, table_name, rows)
        batch_df.write.mode("append").parquet(f"{tmp_path}/inbox")
        return spark.readStream.schema(batch_df.schema).parquet(f"{tmp_path}/inbox")

    return append_rows


@pytest.fixture
def crash_and_retry(monkeypatch):
    """Return a helper that fails a stream between a method call and the checkpoint commit, then reruns it."""

    def fail_then_retry(target, method_name, run_stream):
        original_method = getattr(target, method_name)

        def call_then_fail(*args):
            original_method(*args)
            raise OSError("lost the cluster")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(target, method_name, call_then_fail)
            run_stream()
        run_stream()

    return fail_then_retry


def visit(file_name: str, row_id: int, camis: str, **overrides) -> dict:
    key = {"camis": camis, "inspection_date": DAY, "inspection_type": "Routine"}
    return {
        "file_name": file_name,
        "row_id": row_id,
        "dba": "Diner",
        "violation_code": "A1",
        **key,
        **overrides,
    }


def test_pages_are_ingested_exactly_once(spark, tmp_path, deliver, crash_and_retry):
    def make_page(page_id, body):
        return {
            "page_id": page_id,
            "window_start": DAY,
            "window_end": DAY,
            "http_status": 200,
            "body": body,
        }

    ingest = PageIngest(spark, f"{tmp_path}/out")
    first_batch = [make_page(1, '[{"camis":"1"},{"camis":"1"}]'), make_page(2, "[{")]
    ingest.run(deliver("api_pages", first_batch * 2))
    stream_df = deliver(
        "api_pages", [*first_batch, make_page(3, '[{"camis":"2"}]'), make_page(4, "[]")]
    )
    crash_and_retry(BatchTable, "write", lambda: ingest.run(stream_df))
    assert collect_sorted_rows(ingest.window_summary()) == [(DAY, DAY, 3, 1, 3, 2)]
    assert collect_sorted_rows(
        ingest.quarantine.read(), "page_id", "body", "reason"
    ) == [(2, "[{", "malformed_json")]


def test_only_new_files_are_cleaned(spark, workspace):
    def write_and_clean(*names):
        rows = [
            {"file_name": name, "row_id": row_id, "camis": "1", "dba": "DINER"}
            for name in names
            for row_id in (2, 1)
        ]
        workspace.raw.write(table(spark, "raw_inspections", rows))
        clean_new_files(workspace.raw, workspace.cleaned, f"{workspace.root}/progress")
        return set(Path(workspace.cleaned.path).rglob("part-*"))

    assert write_and_clean() == set()
    first_run_files = write_and_clean("c.csv")
    second_run_files = write_and_clean("a.csv", "b.csv")
    assert first_run_files < second_run_files == write_and_clean()
    assert collect_sorted_rows(
        workspace.cleaned.read(), "file_name", "row_id", "dba"
    ) == [(f"{name}.csv", 1, "Diner") for name in "abc"]


@pytest.mark.parametrize("crash_after", ["append", "commit"])
def test_load_is_idempotent_under_retries_and_redelivery(
    spark, workspace, crash_and_retry, crash_after
):
    source = FileFolder(spark, f"{workspace.root}/inbox", LOADABLE_SCHEMA)

    def run_load():
        load_new_files(source, workspace.store, f"{workspace.root}/progress")

    first_batch = [visit("a.csv", 1, "1", inspection_type=None, score=5)]
    source.write(table(spark, "cleaned_inspections", first_batch))
    run_load()
    initial_rows = collect_sorted_rows(workspace.store.tables().inspections)
    second_batch = [
        visit("b.csv", 2, "1", inspection_type=None, score=9, violation_code="B2"),
        visit("b.csv", 3, "2", inspection_date=None),
    ]
    source.write(table(spark, "cleaned_inspections", first_batch + second_batch))
    crash_and_retry(PendingLoad, crash_after, run_load)
    tables = workspace.store.tables()
    assert dict(count_table_rows(tables).collect()) == {
        "restaurants": 2,
        "violations": 2,
        "inspections": 2,
        "inspection_violations": 3,
    }
    assert collect_sorted_rows(tables.inspections.filter("camis = '1'")) == initial_rows


def test_monthly_scores_deduplicate_inspections_keeping_first_row(
    spark, tmp_path, deliver, crash_and_retry
):
    scores = MonthlyScores(spark, f"{tmp_path}/out")
    scores.run(
        deliver(
            "cleaned_inspections",
            [
                visit("a", 2, "1", score=99),
                visit("a", 1, "1", score=10),
                visit("a", 3, "2"),
            ],
        )
    )
    duplicates = [visit("b", 4, "1", score=50), visit("b", 5, "2", score=50)]
    stream_df = deliver(
        "cleaned_inspections",
        [
            *duplicates,
            visit("b", 6, "3", score=15),
            visit("b", 7, "1", score=1, inspection_date=LONG_AGO),
        ],
    )
    crash_and_retry(BatchTable, "write", lambda: scores.run(stream_df))
    assert collect_sorted_rows(scores.table.read().drop("points")) == [
        ("Unknown", LONG_AGO, 1, 1.0),
        ("Unknown", DAY, 2, 12.5),
    ]


def test_violation_counts_deduplicate_citations(
    spark, tmp_path, deliver, crash_and_retry
):
    counts = ViolationCounts(
        table(
            spark,
            "violations",
            [{"violation_code": "A1", "violation_description": " Mice "}],
        ),
        f"{tmp_path}/out",
    )
    first_batch = [
        visit("a", 1, "1"),
        visit("a", 2, "1"),
        visit("a", 3, "1", inspection_type=None),
    ]
    counts.run(deliver("cleaned_inspections", first_batch))
    stream_df = deliver(
        "cleaned_inspections",
        [*first_batch, visit("b", 4, "1", inspection_date=LONG_AGO)],
    )
    crash_and_retry(BatchTable, "write", lambda: counts.run(stream_df))
    assert collect_sorted_rows(counts.table.read()) == [
        ("A1", "Mice", "Unknown", 2, LONG_AGO, DAY)
    ]


def test_late_inspection_is_counted_without_overwriting_latest_grade(
    spark, tmp_path, deliver, crash_and_retry
):
    grades = LatestGrades(spark, f"{tmp_path}/out")
    grades.run(
        deliver(
            "inspections",
            [
                {"id": n, "camis": str(n), "grade": " b", "inspection_date": DAY}
                for n in (1, 2, 3)
            ],
        )
    )
    late_rows = [
        {"id": 8, "camis": "1", "grade": "C", "inspection_date": LONG_AGO},
        {"id": 9, "camis": "2", "grade": "A", "inspection_date": DAY},
    ]
    stream_df = deliver("inspections", late_rows)
    crash_and_retry(BatchTable, "write", lambda: grades.run(stream_df))
    assert collect_sorted_rows(
        grades.table.read(), "camis", "grade", "graded_inspections"
    ) == [("1", "B", 2), ("2", "A", 2), ("3", "B", 1)]


def test_upserts_are_preserved_across_snapshots(spark, tmp_path):
    upsert_table = UpsertTable(
        spark,
        str(tmp_path),
        StructType.fromDDL("k string, v int"),
        ["k"],
        snapshot_every=2,
    )
    for batch_id, key in enumerate("abca"):
        upsert_table.upsert(
            make_df(spark, "k string, v int", [(key, batch_id)]), batch_id
        )
    assert collect_sorted_rows(upsert_table.read()) == [("a", 3), ("b", 1), ("c", 2)]
    assert collect_sorted_rows(upsert_table.read(before=2)) == [("a", 0), ("b", 1)]
    assert all(
        "batch=2" in path or "batch=3" in path
        for path in upsert_table.read().inputFiles()
    )


@pytest.mark.parametrize(
    "backfill", [streams.stream_latest_grade, streams.stream_monthly_scores]
)
def test_backfill_is_idempotent(spark, awkward_dir, tmp_path, backfill):
    first_run_rows = collect_sorted_rows(backfill(spark, awkward_dir, str(tmp_path)))
    first_run_files = set(tmp_path.rglob("part-*"))
    assert (
        collect_sorted_rows(backfill(spark, awkward_dir, str(tmp_path)))
        == first_run_rows
    )
    assert set(tmp_path.rglob("part-*")) == first_run_files
