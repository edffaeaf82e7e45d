"""Tests for batch job outputs, failure handling and reruns. All input data is synthetic."""

from __future__ import annotations

import csv
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from platewatch.analytics.audits import find_integrity_failures
from platewatch.jobs import clean, compact, end_to_end, fetch, load, repair, replicate
from platewatch.plans.cleaning import quarantine_invalid_rows
from platewatch.schemas import FIELDS, INSPECTIONS, INSPECTION_VIOLATIONS, STORE_TABLES
from platewatch.sources.file_folder import FileTable
from platewatch.sources.plain_csv import UnreadableFileError
from platewatch.sources.replica import READY_FLAG, ReadyFlag, ReplicaNotReadyError
from platewatch.sources.storage import Folder
from platewatch.sources.store import LOAD_LOG, PendingLoad, Store, open_tables
from platewatch.sources.tables import read_table, save_table
from tests.samples import make_store_tables, table, collect_sorted_rows

START, END = date(2020, 1, 1), date(2020, 1, 25)
WINDOWS = [
    (date(2020, 1, 1), date(2020, 1, 10)),
    (date(2020, 1, 11), date(2020, 1, 20)),
    (date(2020, 1, 21), END),
]
FIRST, SECOND, THIRD = (f"{start}_{end}.csv" for start, end in WINDOWS)


def record(camis: str, **overrides: str) -> dict:
    defaults = {
        "inspection_date": "2020-01-02",
        "inspection_type": "Routine",
        "record_date": "2020-01-03",
        "violation_code": "A1",
    }
    return {"camis": camis, "dba": "DINER", **defaults, **overrides}


def page(
    page_id: int, window_index: int, records: list[dict], status: int = 200
) -> dict:
    start, end = WINDOWS[window_index]
    return {
        "page_id": page_id,
        "window_start": start,
        "window_end": end,
        "http_status": status,
        "body": json.dumps(records),
    }


def make_raw_df(spark, **records_by_file: list[dict]):
    rows = [
        {**row, "file_name": f"{name}.csv"}
        for name, records in records_by_file.items()
        for row in records
    ]
    return table(
        spark,
        "raw_inspections",
        [{**row, "row_id": row_id} for row_id, row in enumerate(rows)],
    )


def list_part_files(path: str) -> set[Path]:
    return set(Path(path).rglob("part-*"))


def counts(store: Store) -> list[int]:
    row_counts = dict(load.count_table_rows(store.tables()).collect())
    return [row_counts[spec.name] for spec in STORE_TABLES]


def collect_store_rows(store: Store, *ignored_columns: str) -> list[list[tuple]]:
    return [
        collect_sorted_rows(store.read(spec).drop(*ignored_columns))
        for spec in (*STORE_TABLES, LOAD_LOG)
    ]


def write_plain_csv(path: Path, records: list[dict], header=FIELDS) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="") as file:
        csv.writer(file).writerows(
            [header, *([row.get(name) for name in header] for row in records)]
        )


def clean_listed_raw_files(workspace) -> list[clean.FileOutcome]:
    return clean.clean_listed_files(
        workspace.raw.listing("raw"), workspace.raw, workspace.cleaned
    )


def inject_append_failure(monkeypatch, failing_table) -> None:
    original_append = PendingLoad.append

    def failing_append(self, spec, rows, **options):
        if spec is failing_table:
            raise OSError("lost the cluster")
        return original_append(self, spec, rows, **options)

    monkeypatch.setattr(PendingLoad, "append", failing_append)


def test_history_fetch_retries_failed_windows_and_overwrites_stale_files(
    spark, workspace
):
    workspace.raw.write(
        table(
            spark,
            "raw_inspections",
            [
                {"row_id": 1, "file_name": name, "camis": "stale"}
                for name in (FIRST, THIRD)
            ],
        )
    )
    later_page = page(9, 0, [record("1")])
    earlier_page = page(2, 0, [record("3"), record("2")])
    valid_pages = [
        later_page,
        earlier_page,
        later_page,
        page(3, 1, [record("4")]),
        page(5, 2, []),
    ]

    def run_fetch(pages):
        return collect_sorted_rows(
            fetch.fetch_history(
                table(spark, "api_pages", pages), workspace, START, END, 10
            ),
            "file_name",
            "status",
            "records",
        )

    assert run_fetch([*valid_pages, page(4, 1, [], status=503)]) == [
        (FIRST, "written", 3),
        (SECOND, "failed", 0),
        (THIRD, "empty", 0),
    ]
    written_files = sorted(list_part_files(f"{workspace.raw.path}/file_name={FIRST}"))
    assert [
        row["camis"]
        for part_file in written_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ] == ["3", "2", "1"]
    assert [
        camis
        for _, camis in collect_sorted_rows(workspace.raw.read(), "row_id", "camis")
    ] == ["3", "2", "1"]

    assert run_fetch([*valid_pages, page(4, 1, [record("5")])]) == [
        (FIRST, "skipped", 0),
        (SECOND, "written", 2),
        (THIRD, "skipped", 0),
    ]
    assert set(written_files) <= list_part_files(workspace.raw.path)
    assert collect_sorted_rows(workspace.manifest.read()) == [
        (FIRST,),
        (SECOND,),
        (THIRD,),
    ]


def test_fetch_from_same_cursor_is_idempotent(spark, workspace):
    workspace.raw.write(
        table(
            spark,
            "raw_inspections",
            [{"row_id": 1, "file_name": THIRD, "camis": "stale"}],
        )
    )
    pages_df = table(
        spark,
        "api_pages",
        [
            page(
                1,
                2,
                [record("2"), record("1"), record("3", inspection_date="2019-12-31")],
            )
        ],
    )
    fetch.fetch_from(
        pages_df,
        workspace,
        fetch.compute_fetch_cursor(workspace.store.tables().inspections),
        END,
        10,
    )
    assert collect_sorted_rows(
        workspace.raw.read(), "file_name", "row_id", "camis", "dba"
    ) == [(FIRST, 1, "1", "DINER"), (FIRST, 2, "2", "DINER")]
    assert workspace.manifest.read().count() == 3
    files_before = list_part_files(workspace.root)
    assert fetch.fetch_from(pages_df, workspace, START, END, 10).isEmpty()
    assert list_part_files(workspace.root) == files_before


def test_window_with_failed_page_is_reported_and_retried(spark, workspace, caplog):
    valid_pages = [page(1, 0, [record("1"), record("2", inspection_date="2020-01-12")])]
    fetch.fetch_from(
        table(spark, "api_pages", [*valid_pages, page(2, 1, [], status=503)]),
        workspace,
        START,
        END,
        10,
    )
    assert collect_sorted_rows(workspace.manifest.read()) == [
        (FIRST,),
        (THIRD,),
    ] and workspace.raw.names() == [FIRST]
    failed_df = spark.read.parquet(f"{workspace.root}/failed_pages.parquet")
    assert (
        collect_sorted_rows(failed_df, "file_name", "page_id", "reason")
        == [(SECOND, 2, "http_503")]
        and SECOND in caplog.text
    )

    valid_pages.append(page(2, 1, [record("3", inspection_date="2020-01-11")]))
    retried_df = fetch.fetch_from(
        table(spark, "api_pages", valid_pages), workspace, START, END, 10
    )
    assert collect_sorted_rows(retried_df, "file_name", "row_id", "camis") == [
        (SECOND, 1, "3"),
        (SECOND, 2, "2"),
    ]


def test_history_fetch_logs_uncovered_end_date(spark, workspace, caplog):
    fetch.fetch_history(
        table(spark, "api_pages", []), workspace, START, date(2020, 1, 11), 10
    )
    assert "last day, 2020-01-11" in caplog.text


def test_build_accepts_directories_with_only_plain_csv_files(workspace):
    write_plain_csv(
        Path(workspace.raw.path, FIRST),
        [record("1", boro="MIDHOLM")],
        header=FIELDS[::-1],
    )
    write_plain_csv(Path(workspace.cleaned.path, SECOND), [record("002")])
    end_to_end.build_store(workspace.raw, workspace)
    restaurants_df = workspace.store.tables().restaurants
    assert collect_sorted_rows(restaurants_df, "camis", "dba", "boro") == [
        ("002", "DINER", None),
        ("1", "Diner", "Midholm"),
    ]


def test_plain_csv_load_commits_only_if_all_files_are_readable(workspace, tmp_path):
    write_plain_csv(tmp_path / "a.csv", [record("1"), record("")])
    write_plain_csv(tmp_path / "b.csv", [record("2", inspection_date="soon")])
    with pytest.raises(UnreadableFileError, match="could not read b.csv"):
        load.load_plain_files(workspace.store, str(tmp_path))
    assert not workspace.store.committed_loads()
    write_plain_csv(tmp_path / "b.csv", [])
    load.load_plain_files(workspace.store, str(tmp_path), rejects=workspace.rejects)
    log_df = workspace.store.read(LOAD_LOG)
    assert collect_sorted_rows(log_df, "file_name", "rows_read", "rows_rejected") == [
        ("a.csv", 2, 1),
        ("b.csv", 0, 0),
    ]
    assert collect_sorted_rows(workspace.rejects.read(), "row_id", "reject_reason") == [
        (2, "no_camis")
    ]


def test_import_skips_malformed_csv_file(workspace, tmp_path):
    for name, text in {
        "good.csv": "camis,dba\n2,b\n1,\n",
        "wide.csv": "camis,dba\n3,c\n4,Cakes, Pies\n",
        "blank.csv": "",
    }.items():
        (tmp_path / name).write_text(text)
    assert list(fetch.import_plain_files(str(tmp_path), workspace.raw)) == ["wide.csv"]
    imported_rows = collect_sorted_rows(
        workspace.raw.read(), "file_name", "row_id", "camis", "dba"
    )
    assert imported_rows == [("good.csv", 1, "2", "b"), ("good.csv", 2, "1", None)]


def test_unreadable_file_fails_in_isolation_and_is_retried(spark, workspace):
    workspace.raw.write(
        make_raw_df(spark, good=[record("1"), record("1")], useless=[record("x")])
    )
    corrupt_partition = Path(workspace.raw.path, "file_name=broken.csv")
    corrupt_partition.mkdir()
    (corrupt_partition / "part-0.csv").write_text("row_id\nnot a number\n")

    outcomes = clean_listed_raw_files(workspace)
    assert [outcome[:7] for outcome in outcomes] == [
        ("broken.csv", "failed", *[None] * 5),
        ("good.csv", "success", 2, 0, 0, 1, 1),
        ("useless.csv", "success", 1, 1, 0, 0, 0),
    ]
    with pytest.raises(end_to_end.CleaningFailedError, match="broken.csv"):
        end_to_end.update_store(table(spark, "api_pages", []), workspace, START)
    assert not workspace.store.committed_loads()

    files_before = list_part_files(workspace.cleaned.path)
    workspace.raw.write(make_raw_df(spark, broken=[record("2")]))
    statuses = {
        outcome.file_name: outcome.status
        for outcome in clean_listed_raw_files(workspace)
    }
    assert statuses == {
        "broken.csv": "success",
        "good.csv": "skipped",
        "useless.csv": "skipped",
    }
    assert files_before < list_part_files(workspace.cleaned.path)


def test_each_raw_row_is_accepted_or_quarantined_unchanged(
    spark, awkward_dir, tmp_path
):
    raw_df = read_table(spark, awkward_dir, "raw_inspections")
    quarantined_df = clean.quarantine_rows(raw_df, str(tmp_path)).select(
        *raw_df.columns
    )
    accepted_df = spark.read.parquet(f"{tmp_path}/rows/outcome=accepted").select(
        *raw_df.columns
    )
    assert not quarantined_df.isEmpty()
    assert collect_sorted_rows(
        accepted_df.union(quarantined_df)
    ) == collect_sorted_rows(raw_df)


def test_quarantine_raises_on_missing_column(spark, tmp_path):
    save_table(
        make_raw_df(spark, a=[record("1")]).drop("grade"),
        str(tmp_path),
        "raw_inspections",
    )
    with pytest.raises(ValueError, match="grade"):
        quarantine_invalid_rows(spark, str(tmp_path))


def test_interrupted_load_keeps_committed_files_and_resumes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    files = FileTable(read_table(spark, awkward_dir, "cleaned_inspections"))
    file_names = files.names()[:4]
    batch_store, per_file_store = (
        Store(spark, str(tmp_path / name)) for name in ("together", "apart")
    )
    load.load_rows(batch_store, files.read(file_names))
    original_write_marker = Folder.write_new_marker

    def fail_on_third_commit(folder, name, text):
        if int(name) == 3:
            raise OSError("lost the cluster")
        original_write_marker(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "write_new_marker", fail_on_third_commit)
        load.load_files(per_file_store, files, file_names)
    sum_exprs = [
        f"sum({name}_added)"
        for name in ("restaurants", "violations", "inspections", "links")
    ]
    assert FileTable(per_file_store.read(LOAD_LOG)).names() == file_names[:2]
    assert [tuple(counts(per_file_store))] == collect_sorted_rows(
        FileTable(batch_store.read(LOAD_LOG)).read(file_names[:2]), *sum_exprs
    )
    assert per_file_store.snapshot().cursor is None

    assert (
        load.load_files(per_file_store, files, file_names, files_per_pass=1)
        == file_names[2:]
    )
    assert (
        len(batch_store.committed_loads()),
        len(per_file_store.committed_loads()),
    ) == (1, 4)
    assert (
        per_file_store.snapshot().cursor
        == batch_store.snapshot().cursor
        == date(2025, 1, 1)
    )
    ignored_columns = ("id", "inspection_id", "created_at", "updated_at")
    assert collect_store_rows(batch_store, *ignored_columns) == collect_store_rows(
        per_file_store, *ignored_columns
    )
    for spec in (INSPECTIONS, INSPECTION_VIOLATIONS):
        assert collect_sorted_rows(
            per_file_store.read(spec),
            "count(*) - count(DISTINCT id)",
            "count(*) - count(created_at)",
        ) == [(0, 0)]
    assert set(
        collect_sorted_rows(
            find_integrity_failures(per_file_store.tables()), "check_name"
        )
    ) <= {("inspection_null_key",), ("inspection_repeated_key",)}
    assert load.load_files(per_file_store, files, file_names) == []


@pytest.mark.parametrize("link_id", [70, 2**63 - 1])
def test_new_ids_do_not_collide_with_existing_or_referenced_ids(
    spark, workspace, link_id
):
    orphan_links = [
        {"id": existing_id, "inspection_id": 6, "violation_code": "old"}
        for existing_id in (1, link_id)
    ]
    store = workspace.store.import_tables(
        make_store_tables(
            spark,
            inspections=[{"id": 5, "camis": "9"}],
            inspection_violations=orphan_links,
        )
    )
    row = {
        **record("1"),
        "row_id": 1,
        "file_name": "a.csv",
        "inspection_date": START,
        "record_date": START,
    }
    load.load_rows(store, table(spark, "cleaned_inspections", [row]))
    (link,) = (
        store.read(INSPECTION_VIOLATIONS).filter("violation_code = 'A1'").collect()
    )
    assert link.id not in (1, link_id) and link.inspection_id > 6


def test_incremental_load_reports_rows_skipped_by_cursor(spark, workspace):
    store = workspace.store.import_tables(
        make_store_tables(
            spark, inspections=[{"id": 1, "camis": "9", "record_date": START}]
        )
    )
    rows = [
        {"row_id": i, "file_name": "a.csv", "camis": str(i), "record_date": day}
        for i, day in enumerate((None, START, END))
    ]
    cleaned_df = table(spark, "cleaned_inspections", rows)
    assert collect_sorted_rows(
        load.load_rows(store, cleaned_df, "incremental"),
        "rows_read",
        "rows_before_cursor",
        "inspections_added",
    ) == [(3, 2, 1)]
    assert collect_sorted_rows(
        load.load_rows(store, cleaned_df, "incremental"),
        "rows_read",
        "rows_before_cursor",
        "inspections_added",
    ) == [(3, 3, 0)]
    with pytest.raises(ValueError, match="cursor"):
        load.load_files(
            store, FileTable(cleaned_df), ["b.csv"], "incremental", files_per_pass=1
        )
    with pytest.raises(ValueError, match="mode"):
        load.load_rows(store, cleaned_df, "newest")


def test_full_load_reprocesses_file_with_rows_skipped_by_cursor(spark, workspace):
    store = workspace.store.restore(
        make_store_tables(
            spark, inspections=[{"id": 1, "camis": "9", "record_date": END}]
        )
    )
    old_row = {"row_id": 1, "file_name": FIRST, "camis": "1", "record_date": START}
    undated_rows = [
        {**old_row, "row_id": i, "camis": "2", "record_date": day}
        for i, day in ((2, START), (3, date(2021, 1, 1)))
    ]
    files = FileTable(table(spark, "cleaned_inspections", [old_row, *undated_rows]))
    files_per_run = [
        load.load_files(store, files, [FIRST, SECOND], mode)
        for mode in ["incremental"] * 2 + ["all"] * 2
    ]
    assert files_per_run == [[FIRST, SECOND], [], [FIRST], []]
    assert counts(store) == [2, 0, 3, 0]


def test_build_quarantines_rejected_rows_and_verifies_store(spark, workspace):
    raw_df = make_raw_df(
        spark,
        a=[record("1", latitude="5000"), record("2", score="13.5")],
        b=[record("3", score="4e4")],
    )
    end_to_end.build_store(FileTable(raw_df), workspace, files_per_pass=1)
    written_files = list_part_files(workspace.root)
    end_to_end.build_store(FileTable(raw_df), workspace)
    assert list_part_files(workspace.root) == written_files
    assert collect_sorted_rows(
        workspace.rejects.read(), "camis", "score", "reject_reason"
    ) == [("2", 13.5, "score_fraction"), ("3", 4e4, "score_range")]
    assert collect_sorted_rows(
        workspace.store.tables().restaurants, "camis", "dba", "latitude"
    ) == [("1", "Diner", None)]
    workspace.store.import_tables(
        make_store_tables(spark, restaurants=[{"camis": "stray"}])
    )
    with pytest.raises(load.VerificationError):
        load.verify_full_load(workspace.store, workspace.cleaned.read())


def test_update_loads_files_fetched_by_previous_failed_run(
    spark, workspace, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_append_failure(patch, INSPECTION_VIOLATIONS)
        end_to_end.update_store(
            table(spark, "api_pages", [page(1, 0, [record("1"), record("2")])]),
            workspace,
            END,
            10,
        )
    assert counts(workspace.store) == [0, 0, 0, 0]
    assert end_to_end.update_store(
        table(spark, "api_pages", []), workspace, END, 10
    ) == [FIRST]
    assert counts(workspace.store) == [2, 1, 2, 2]


def test_update_backfills_failed_window_before_cursor(spark, workspace):
    def run_update(*pages: dict) -> list[str]:
        return end_to_end.update_store(
            table(spark, "api_pages", list(pages)), workspace, END, 10
        )

    valid_pages = page(1, 0, [record("1")]), page(
        3, 2, [record("3", inspection_date="2020-01-22", record_date="2020-01-25")]
    )
    failed_page = page(2, 1, [], status=503)
    late_record = record("2", inspection_date="2020-01-12", record_date="2020-01-13")
    retried_page = page(
        2,
        1,
        [
            late_record,
            {**late_record, "inspection_type": None},
            {**late_record, "camis": "4", "record_date": "1999-12-31"},
        ],
    )

    assert run_update(*valid_pages, failed_page) == [FIRST, THIRD]
    assert run_update(*valid_pages, failed_page) == []
    assert run_update(*valid_pages, retried_page) == [SECOND]
    assert run_update(*valid_pages, retried_page) == []
    inspections_df = workspace.store.read(INSPECTIONS).selectExpr(
        "camis", "inspection_type IS NULL"
    )
    assert collect_sorted_rows(inspections_df) == [
        ("1", False),
        ("2", False),
        ("2", True),
        ("3", False),
    ]


def test_replica_is_ready_only_after_complete_copy(spark, awkward_dir, tmp_path):
    replica_dir = str(tmp_path / "replica")
    retry_delays = []
    replicate.replicate(spark, awkward_dir, replica_dir)
    assert replicate.is_ready(spark, replica_dir)
    assert collect_sorted_rows(
        open_tables(spark, replica_dir).restaurants
    ) == collect_sorted_rows(open_tables(spark, awkward_dir).restaurants)
    with pytest.raises(ValueError, match="own source"):
        replicate.replicate(spark, replica_dir, f"file://{replica_dir}/")
    with pytest.raises(AnalysisException):
        replicate.replicate(
            spark, str(tmp_path / "absent"), replica_dir, retry_delays.append
        )
    assert retry_delays == [5, 10, 15, 20]
    assert not replicate.is_ready(spark, replica_dir)


def test_partial_replication_failure_leaves_no_ready_flag(
    spark, empty_dir, tmp_path, monkeypatch
):
    replica_dir, flag_states = str(tmp_path), []
    replicate.replicate(spark, empty_dir, replica_dir)

    def fail_on_third_table(rows, folder, name):
        flag_states.append((tmp_path / READY_FLAG).exists())
        if name == STORE_TABLES[2].name:
            raise AnalysisException("disk full")

    monkeypatch.setattr(replicate, "save_table", fail_on_third_table)
    with pytest.raises(AnalysisException):
        replicate.replicate(spark, empty_dir, replica_dir, pause=lambda seconds: None)
    assert flag_states == [False] * 20 and not (tmp_path / READY_FLAG).exists()
    with pytest.raises(ReplicaNotReadyError):
        open_tables(spark, replica_dir)


def test_ready_flag_from_previous_run_is_truncated(spark, tmp_path):
    (tmp_path / READY_FLAG).write_text("2020-01-01T00:00:00+00:00")
    ReadyFlag(spark, str(tmp_path)).withdraw()
    assert (tmp_path / READY_FLAG).read_text() == ""
    with pytest.raises(ReplicaNotReadyError):
        open_tables(spark, str(tmp_path))


def test_compaction_preserves_rows_and_recovers_from_failure(
    spark, awkward_dir, workspace, monkeypatch
):
    store = workspace.store.restore(open_tables(spark, awkward_dir))
    (restored_load,) = store.committed_loads()
    monkeypatch.setattr("platewatch.sources.storage._made_in_this_run", set())
    files = FileTable(read_table(spark, awkward_dir, "cleaned_inspections"))
    file_names = load.load_files(store, files, files.names())
    rows_before = collect_store_rows(store)
    snapshot = store.snapshot()

    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_append_failure(patch, INSPECTION_VIOLATIONS)
        compact.compact_store(store)
    assert collect_store_rows(store) == rows_before

    restaurant_stats, *_ = compact.compact_store(store)
    assert (
        collect_store_rows(store) == rows_before
        and store.snapshot()[1:] == snapshot[1:]
    )
    assert restaurant_stats.files_before > restaurant_stats.files_after == 1
    assert [path.rpartition("=")[2] for path in restaurant_stats.leftovers] == [
        restored_load
    ]
    assert not Path(store.load_path(INSPECTION_VIOLATIONS, snapshot.loads[1])).exists()
    assert load.load_files(store, files, file_names) == []

    (compacted_load,) = store.committed_loads()
    july_partitions = [f"{compacted_load}/part=2024-07"]
    july_df = store.read(INSPECTIONS).filter(
        "inspection_date BETWEEN '2024-07-01' AND '2024-07-31'"
    )
    assert (
        collect_sorted_rows(store.read(INSPECTIONS, july_partitions))
        == collect_sorted_rows(july_df)
        != []
    )
    links_df = store.read(INSPECTION_VIOLATIONS).join(
        july_df.selectExpr("id AS inspection_id"), "inspection_id"
    )
    assert collect_sorted_rows(
        store.read(INSPECTION_VIOLATIONS, july_partitions), "id"
    ) == collect_sorted_rows(links_df, "id")


def test_repair_quarantines_removed_rows_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    source_tables = open_tables(spark, awkward_dir)
    repair.repair_store(source_tables, f"{tmp_path}/once")
    repaired_tables = open_tables(spark, f"{tmp_path}/once/store")
    for spec in (INSPECTIONS, INSPECTION_VIOLATIONS):
        quarantined_df = spark.read.parquet(
            f"{tmp_path}/once/quarantine/{spec.name}.parquet"
        )
        removed_df = source_tables.read(spec).join(
            repaired_tables.read(spec), "id", "left_anti"
        )
        assert (
            collect_sorted_rows(quarantined_df, *spec.schema.names)
            == collect_sorted_rows(removed_df)
            != []
        )
    assert set(
        collect_sorted_rows(
            repair.repair_store(repaired_tables, f"{tmp_path}/twice"),
            "outcome",
            "code_added",
        )
    ) == {("kept", False)}
    assert collect_store_rows(
        Store(spark, f"{tmp_path}/twice/store")
    ) == collect_store_rows(Store(spark, f"{tmp_path}/once/store"))
    with pytest.raises(load.VerificationError, match="link_without_inspection"):
        repair.verify_integrity(source_tables)
