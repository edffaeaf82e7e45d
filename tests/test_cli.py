"""End-to-end tests that chain CLI commands into typical workflows. All records are synthetic."""

from __future__ import annotations

import json
import re
from datetime import date
from pathlib import Path

import pytest

from platewatch.cli import main, discover_queries
from platewatch.sources.store import open_tables
from platewatch.streaming.ingest import PageIngest
from platewatch.streaming.live_tables import LatestGrades, MonthlyScores
from tests.samples import table, collect_sorted_rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


@pytest.fixture(autouse=True)
def inputs(spark, tmp_path):
    def make_page(page_id, start, end, day):
        record = {
            "camis": str(page_id),
            "dba": "DINER",
            "inspection_date": day,
            "record_date": day,
            "inspection_type": "x",
            "score": "9",
        }
        return {
            "page_id": page_id,
            "window_start": start,
            "window_end": end,
            "http_status": 200,
            "body": json.dumps([record]),
        }

    pages = [
        make_page(1, date(2020, 1, 1), date(2020, 1, 31), "2020-01-05"),
        make_page(2, date(2020, 2, 1), date(2020, 2, 29), "2020-02-05"),
    ]
    table(spark, "api_pages", pages).write.parquet(f"{tmp_path}/pages")
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "old.csv").write_text(
        "score,dba,camis,inspection_date,inspection_type\n30,o'bar,3,3/4/2019,x\n"
    )


def test_pipeline_runs_from_api_pages_to_dashboard(spark, tmp_path, run):
    run("setup --root @site")
    run("fetch-history --root @site --pages @pages --end 2020-01-31")
    run("import-csv --root @site --source @drop")
    run("build --root @site --cleaned-format csv")
    run("update --root @site --cleaned-format csv --pages @pages --end 2020-02-29")
    run("compact --store @site/store")
    run("repair --store @site/store --output @repaired")
    run("replicate --store @repaired/store --output @replica")
    run("cuisine-dashboards --store @replica --output @cuisines --cuisines Other")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/cuisines/grade_distribution.parquet")
    ) == [("Other", "A", 2), ("Other", "C", 1)]
    run(
        "dashboard --store @replica --output @panels --start 2020-01-01 --end 2020-12-31"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/panels/grade_distribution.parquet")
    ) == [("A", 2, 1.0, 1)]
    run("query grade_distribution --data @site/store --output @report")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/report/grade_distribution.parquet"),
        "grade",
        "inspections",
    ) == [("A", 2), ("C", 1)]


def test_stages_run_individually(spark, tmp_path, run):
    run("fetch-new --root @site --pages @pages --end 2020-02-29 --days 30")
    run(
        "clean --raw @site/raw --cleaned @site/cleaned --files recent --skip normalize_caps"
    )
    run("load --root @site --mode all --null-safe")
    assert collect_sorted_rows(
        open_tables(spark, f"{tmp_path}/site/store").restaurants, "camis", "dba"
    ) == [("1", "DINER"), ("2", "DINER")]
    run("clean-csv --source @drop --output @dropped")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/dropped/cleaned_rows.parquet"),
        "file_name",
        "dba",
        "grade",
    ) == [("old.csv", "O'Bar", "C")]


def test_restored_store_backfills_late_arriving_records(spark, tmp_path, run):
    (tmp_path / "export").mkdir()
    write_tables(
        tmp_path / "export",
        inspections=[{"id": 1, "camis": "9", "record_date": date(2020, 1, 20)}],
    )
    late_record = {
        "camis": "4",
        "dba": "x",
        "inspection_date": "2020-01-10",
        "record_date": "2020-02-20",
    }
    page = {"page_id": 3, "http_status": 200, "body": json.dumps([late_record])}
    table(spark, "api_pages", [page]).write.mode("append").parquet(f"{tmp_path}/pages")
    run("setup --root @site --restore @export")
    run("setup --root @site --restore @export")
    run("update --root @site --pages @pages --end 2020-02-29 --look-back 30")
    assert collect_sorted_rows(
        open_tables(spark, f"{tmp_path}/site/store").inspections, "camis"
    ) == [("2",), ("4",), ("9",)]


def test_streaming_commands_populate_output_tables(spark, tmp_path, run):
    run("stream-pages --source @pages --output @taken")
    assert PageIngest(spark, f"{tmp_path}/taken").records.read().count() == 2
    run("import-csv --root @site --source @drop")
    run("stream-files --root @site")
    assert collect_sorted_rows(
        MonthlyScores(spark, f"{tmp_path}/site/live/scores").table.read()
    ) == [("Unknown", date(2019, 3, 1), 1, 30.0, 30)]
    open_tables(spark, f"{tmp_path}/site/store").inspections.write.parquet(
        f"{tmp_path}/visits"
    )
    run("stream-grades --source @visits --output @grades")
    assert collect_sorted_rows(
        LatestGrades(spark, f"{tmp_path}/grades").table.read(), "camis", "grade"
    ) == [("3", "C")]


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    assert set(re.findall(r"(?m)^\| `(\w+)`", query_docs)) == set(discover_queries())
    assert all(query.__doc__ for query in discover_queries().values())
