"""Tests for readers and writers. The malformed JSON and CSV inputs are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from platewatch.schemas import (
    FIELDS,
    INSPECTIONS,
    LOADABLE_SCHEMA,
    RAW_SCHEMA,
    RESTAURANTS,
    STORE_TABLES,
)
from platewatch.sources import api_pages, csv_text
from platewatch.sources.file_folder import FileFolder
from platewatch.sources.plain_csv import UnreadableFileError, read_plain_csv_files
from platewatch.sources.store import ConcurrentLoadError, open_tables
from platewatch.sources.window_archive import WindowArchive
from tests.samples import make_store_tables, table, collect_sorted_rows


def pages(spark, bodies):
    return table(
        spark,
        "api_pages",
        [
            {"page_id": n, "http_status": 200, "body": body}
            for n, body in enumerate(bodies)
        ],
    )


def is_array_of_objects(body: str) -> bool:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return False
    return isinstance(value, list) and all(isinstance(item, dict) for item in value)


@pytest.mark.parametrize("text_fields", [(), ("camis", "dba")])
def test_page_is_valid_iff_body_is_array_of_objects(spark, text_fields):
    payload = (
        ' [{"camis":"1","location":{"coordinates":[1,2]}},\n{"dba":"a\\"]}","x":[{}]}] '
    )
    bodies = [payload[:n] for n in range(len(payload) + 1)] + [
        payload[:n] + payload[n + 1 :] for n in range(len(payload))
    ]
    bodies += [
        "[null]",
        "[{},2]",
        "[[]]",
        "null",
        "[],[]",
        "[]]",
        "[{}] x",
        "[{},]",
        "[{'dba':'x'}]",
        '[{"x":NaN}]',
        '[{"dba":"\t"}]',
        '[{}]],"x":[1',
        '[{}]],"closed":true} junk',
        '[{}],[{}]],"x":[1',
        "[{}],[{}]]}",
        '[{"location":{"type":"Point","type":"Point"}}]',
    ]
    parsed_df = api_pages.parse_pages(pages(spark, bodies), text_fields)
    with api_pages.parsing_pages(spark):
        parsed_pages = parsed_df.selectExpr(
            "body", "fault", "array_size(records) AS n"
        ).collect()
    for page in parsed_pages:
        expected = (
            (None, len(json.loads(page.body)))
            if is_array_of_objects(page.body)
            else ("malformed_json", None)
        )
        assert (page.fault, page.n) == expected, page.body


def test_date_filter_skips_only_pages_that_cannot_match_range(spark):
    escaped_date = "".join(f"\\u{ord(character):04x}" for character in "2024-12-31")
    days = [
        "2024-12-31",
        "2025-01-02T00:00:00",
        escaped_date,
        "2024-11-30",
        "2025-02-01",
    ]
    bodies = [
        f'[{{"record_date":"2025-01-01","inspection_date" :\n"{day}"}}]' for day in days
    ]
    filtered_df = api_pages.filter_pages_by_date_range(
        pages(spark, bodies), date(2024, 12, 30), date(2025, 1, 2)
    )
    assert collect_sorted_rows(filtered_df, "page_id") == [(0,), (1,), (2,)]


def test_reads_pages_from_json_files(spark, tmp_path, caplog):
    window_dir = tmp_path / "2020-01-01_2020-03-30"
    window_dir.mkdir()
    (window_dir / "007.json").write_text('[\n{"camis": "1"}\n]')
    (window_dir / "notes.txt").write_text("not a page")
    (tmp_path / "progress.json").write_text("{}")
    pages_df = api_pages.read_page_files(spark, str(tmp_path))
    assert "progress.json" in caplog.text
    assert pages_df.dtypes == pages(spark, []).dtypes
    assert collect_sorted_rows(pages_df) == [
        (7, date(2020, 1, 1), date(2020, 3, 30), 200, '[\n{"camis": "1"}\n]')
    ]


def test_invalid_pages_have_reject_reason(spark):
    pages_df = table(
        spark,
        "api_pages",
        [
            {"http_status": s, "body": b}
            for s, b in ((None, "[]"), (503, "[]"), (200, None), (200, "[]"))
        ],
    )
    assert collect_sorted_rows(
        api_pages.bad_pages(api_pages.parse_pages(pages_df)), "reason"
    ) == [("http_503",), ("no_body",), ("no_response",)]


def generate_csv_texts(count: int, token_limit: int, header: str) -> list[str]:
    rng = random.Random(3)
    tokens = ["x", " ", ",", '"', '"', "\n", "\r\n", "\\"]
    return [
        f"{header}\n" + "".join(rng.choices(tokens, k=rng.randrange(token_limit)))
        for _ in range(count)
    ]


def parse_csv_with_python(text: str) -> tuple[str | None, list | None]:
    """Return ``(error, None)`` for malformed CSV text, otherwise ``(None, records)``."""
    header, *records, last_record = filter(
        None, csv.reader(io.StringIO(text + "\nend", newline=""))
    )
    if last_record != ["end"]:
        return "unclosed_quote", None
    return (
        ("too_many_cells", None)
        if any(len(record) > len(header) for record in records)
        else (None, records)
    )


def test_csv_parsing_matches_python_csv_reader(spark):
    texts = generate_csv_texts(1500, 12, "a,b,c")
    files = [
        {"file_id": n, "file_name": "a.csv", "content": text}
        for n, text in enumerate(texts)
    ]
    for file in csv_text.parse_files(table(spark, "csv_files", files)).collect():
        assert (file.fault, file.records) == parse_csv_with_python(
            texts[file.file_id]
        ), repr(texts[file.file_id])


def test_plain_csv_round_trips_across_column_orders_and_line_endings(spark, tmp_path):
    rng, expected = random.Random(4), []
    tokens = ["a", " ", ",", '"', "\n", "\r\n", "\\", "#", "é", "007"]
    for index, line_ending in enumerate(["\n", "\r\n", "\n", "\r\n\r\n"]):
        header = ["camis", "dba", "extra"] if index < 3 else ["extra", "dba", "camis"]
        records = [
            {name: "".join(rng.choices(tokens, k=rng.randrange(5))) for name in header}
            for _ in range(300)
        ]
        with open(tmp_path / f"{index}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=line_ending).writerows(
                [header, *(record.values() for record in records)]
            )
        expected += [
            (f"{index}.csv", n, r["camis"] or None, r["dba"] or None)
            for n, r in enumerate(records, 1)
        ]
    raw_df = FileFolder(spark, str(tmp_path), RAW_SCHEMA, "csv").read()
    assert (
        collect_sorted_rows(raw_df, "file_name", "row_id", "camis", "dba") == expected
    )


@pytest.mark.parametrize("record", ["1,2,3", "1", '"open,2\n3,4', "1,twelve"])
def test_malformed_plain_csv_error_includes_file_name(spark, tmp_path, record):
    (tmp_path / "bad.csv").write_text(f"camis,score\n{record}\n")
    with pytest.raises(Exception, match="bad.csv has a"):
        read_plain_csv_files(spark, str(tmp_path), ["bad.csv"], LOADABLE_SCHEMA)


def test_cleaned_file_requires_all_columns_and_stream_rejects_plain_csv(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("camis\n1\n")
    folder = FileFolder(spark, str(tmp_path), LOADABLE_SCHEMA)
    for read in (folder.read, folder.read_stream):
        with pytest.raises(UnreadableFileError, match="a.csv"):
            read()


def test_rejects_part_file_with_reordered_columns(spark, tmp_path):
    (tmp_path / "file_name=a.csv").mkdir()
    (tmp_path / "file_name=a.csv" / "part.csv").write_text(
        f"row_id,{','.join(reversed(FIELDS))}\n1{',x' * 27}\n"
    )
    with pytest.raises(Exception, match="header"):
        FileFolder(spark, str(tmp_path), RAW_SCHEMA, "csv").read().collect()


def test_large_fields_and_files_are_not_truncated(spark):
    large_field = 'ab""\n,' * 100_000
    files_df = table(
        spark,
        "csv_files",
        [
            {
                "file_id": 1,
                "file_name": "a.csv",
                "content": f'dba\n"{large_field}"\n' + "x\n" * 50_000,
            }
        ],
    )
    assert collect_sorted_rows(
        csv_text.explode_file_records(csv_text.parse_files(files_df)),
        "count(*)",
        "max(length(dba))",
    ) == [(50_001, 500_000)]


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "a [1]+.csv").write_text(
        '\N{BYTE ORDER MARK}dba,x,camis\n"two\n""lines""",?,007\n', encoding="utf-8"
    )
    (tmp_path / "b.csv").write_text("camis,DBA\r\n2,other\r\n")
    (tmp_path / "c.txt").write_text("camis\n3\n")
    expected = [("a [1]+.csv", "007", 'two\n"lines"'), ("b.csv", "2", None)]
    input_dir = str(tmp_path)
    assert (
        collect_sorted_rows(
            csv_text.explode_file_records(
                csv_text.parse_files(csv_text.read_csv_folder(spark, input_dir))
            ),
            "file_name",
            "camis",
            "dba",
        )
        == expected
    )
    raw_df = FileFolder(spark, input_dir, RAW_SCHEMA, "csv").read()
    assert collect_sorted_rows(raw_df, "file_name", "camis", "dba") == expected


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_files_round_trip_and_are_overwritten_by_name(spark, tmp_path, file_format):
    rng = random.Random(5)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        "'",
        "\n",
        "\r",
        "\\",
        "\t",
        "#",
        "é",
        "\U0001f35c",
        "\N{BYTE ORDER MARK}",
        "N/A",
        "007",
        "\0",
    ]
    file_names = ["a.csv", "", "007", "x/y=%41{z}*.csv"]
    rows = [
        {
            "row_id": n,
            "file_name": rng.choice(file_names),
            **{
                name: "".join(rng.choices(tokens, k=rng.randrange(1, 5)))
                for name in ("camis", "dba", "location")
            },
            "latitude": rng.choice([rng.random(), 1e-300, float("-inf"), None]),
            "inspection_date": rng.choice(
                [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31), None]
            ),
        }
        for n in range(600)
    ]
    folder = FileFolder(spark, str(tmp_path), LOADABLE_SCHEMA, file_format)
    folder.write(
        table(
            spark, "cleaned_inspections", [*rows, {"row_id": -1, "file_name": "a.csv"}]
        )
    )
    folder.write(
        table(
            spark,
            "cleaned_inspections",
            [row for row in rows if row["file_name"] == "a.csv"],
        )
    )
    assert folder.names() == sorted(file_names)
    assert collect_sorted_rows(folder.read()) == collect_sorted_rows(
        table(spark, "cleaned_inspections", rows)
    )
    folder.write_empty(file_names[-1])
    assert (folder.names(), folder.read([file_names[-1], "absent"]).count()) == (
        sorted(file_names),
        0,
    )


def test_file_folder_rejects_format_mismatch(spark, tmp_path):
    FileFolder(spark, str(tmp_path), LOADABLE_SCHEMA, "csv").write_empty("a.csv")
    with pytest.raises(ValueError, match="holds csv"):
        FileFolder(spark, str(tmp_path), LOADABLE_SCHEMA)


def test_archive_sorts_part_files_and_overwrites_only_affected_windows(spark, tmp_path):
    rows = [
        {
            "row_id": n,
            "camis": str(n * 7 % 10),
            "inspection_date": date(2024, 1, 1 + n * 11 % 20),
        }
        for n in range(60)
    ]
    archive = WindowArchive(
        spark, str(tmp_path), date(2024, 1, 1), date(2024, 1, 15), days=10
    )
    archive.write(table(spark, "cleaned_inspections", rows))
    for part_file in tmp_path.glob("*/*.parquet"):
        sort_keys = (
            spark.read.parquet(str(part_file))
            .select("inspection_date", "camis")
            .collect()
        )
        assert sort_keys == sorted(sort_keys)
    archive.write(table(spark, "cleaned_inspections", rows[:1]))
    assert collect_sorted_rows(archive.read().groupBy("window_name").count()) == [
        ("2024-01-01_2024-01-10", 1),
        ("2024-01-11_2024-01-15", 15),
        ("unassigned", 15),
    ]


def test_setup_creates_empty_tables_with_expected_schemas(spark, workspace):
    assert workspace.set_up() == [spec.name for spec in STORE_TABLES]
    for spec in STORE_TABLES:
        stored_df = spark.read.parquet(f"{workspace.store.root}/{spec.name}").drop(
            "load"
        )
        assert (stored_df.schema, stored_df.count()) == (spec.schema, 0)


def test_missing_table_reads_as_empty_only_with_missing_ok(spark, tmp_path):
    assert open_tables(spark, str(tmp_path), missing_ok=True).inspections.isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        open_tables(spark, str(tmp_path)).inspections.isEmpty()


def test_rows_are_visible_only_after_commit(spark, workspace):
    store = workspace.store.create()
    load = store.begin()
    concurrent_load = store.begin()
    for writer in (load, concurrent_load):
        writer.append(RESTAURANTS, table(spark, "restaurants", [{"camis": "1"}]))
    pre_commit_tables = open_tables(spark, store.root)
    load.commit()
    with pytest.raises(ConcurrentLoadError):
        concurrent_load.commit()
    assert (
        pre_commit_tables.restaurants.count(),
        open_tables(spark, store.root).restaurants.count(),
    ) == (0, 1)


def test_only_one_concurrent_load_writes_commit_marker(workspace, monkeypatch):
    store = workspace.store
    load = store.begin()
    concurrent_load = store.begin()
    monkeypatch.setattr(store, "snapshot", lambda: concurrent_load.base)
    load.commit()
    with pytest.raises(ConcurrentLoadError):
        concurrent_load.commit()
    assert store.head()[1].loads == [load.id]


def test_truncated_commit_marker_is_ignored(workspace):
    store = workspace.store
    store.commits.write_marker("0000000001", '{"loads": ["ab')
    load = store.begin()
    load.commit()
    assert store.committed_loads() == {load.id}


def test_null_in_required_column_fails_entire_load(spark, workspace):
    with pytest.raises(Exception, match="inspections.camis must not be null"):
        workspace.store.import_tables(
            make_store_tables(
                spark, restaurants=[{"camis": "1"}], inspections=[{"id": 1}]
            )
        )
    assert (
        workspace.store.read(RESTAURANTS).count()
        == workspace.store.read(INSPECTIONS).count()
        == 0
    )
