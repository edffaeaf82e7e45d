"""Small test datasets and helpers. All names, phone numbers and corrupted texts are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewatch.runtime import create_local_dataframe
from platewatch.schemas import FIELDS
from platewatch.sources.tables import SCHEMAS, StoreTables, table_path


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema_ddl))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling columns missing from a row with null."""
    schema = SCHEMAS[name]
    return create_local_dataframe(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def make_store_tables(spark: SparkSession, **rows: list[dict]) -> StoreTables:
    return StoreTables(lambda spec: table(spark, spec.name, rows.get(spec.name, [])))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, selecting only ``columns`` if given."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def write_tables(output_dir: Path, **rows: list[dict]) -> str:
    """Write every table in ``SCHEMAS`` to ``output_dir`` as Parquet. Tables not in ``rows`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), to_arrow_schema(schema)),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


BOROUGHS = (
    ["Midholm"] * 4
    + ["Eastmere"] * 3
    + [" Midholm ", "MIDHOLM", "Stony Isle", "\tEastmere", "", "  ", None]
)
CUISINES = ["Pizza", "Pizza", " Pizza", "Bakery", "Diner ", "pizza", "", " ", None]
TYPES = (
    ["Routine / First Visit"] * 3
    + ["Routine / Re-inspection"] * 2
    + [" Routine / Re-inspection ", "Complaint", "", None]
)
GRADES = ["A"] * 4 + ["B", "B", "C", "Z", "P", "N", " a", "b ", "G", "", " ", None]
CODES = ["A1"] * 4 + ["B2", "B2", "C3", "a1", " A1", "", "é9", "\U0001f35c", "ｚ", None]
NAMES = [
    "O'VARN'S",
    "baker's  DOZEN",
    "L'ÉTÉ",
    "'s",
    "S'",
    "(BAR) re-open",
    'Say "hi", all',
    "back\\slash\\",
    "two\nlines",
    "小馆",
]
FILES = [
    "2024-01-01_2024-03-30.csv",
    "2024-03-31_2024-06-28.csv",
    "007",
    "été \U0001f35c.csv",
    "ｚ.csv",
    "a b=c%20d/e.csv",
    "{x}[1]*'s.csv",
    "Z.CSV",
]
RAW_FIELD_VALUES = {
    "camis": ["1"] * 9 + ["2", "3", "4", "5", "600", "601", " 602 ", "1e1", "T-1"],
    "dba": NAMES,
    "boro": ["0", " 0 ", "00", "MIDHOLM", "eastmere"],
    "zipcode": ["21001"] * 20 + ["21001.0", "00501", "2100A"],
    "phone": [
        "(290) 555-0100",
        "1-290-555-0100",
        "555",
        "２９０５５５０１００",
        "0000000000",
    ],
    "score": [
        "0",
        "-0",
        "13",
        "13.5",
        "14",
        "27",
        "27.5",
        "28",
        "-1",
        "2e1",
        "12.0",
        "+7",
        "40000",
        "-32768",
        "1200e-2",
        "12d",
    ],
    "grade": [None] * 8 + ["A", "a", " B ", "\U0001f35c", "A+"],
    "latitude": [
        "40.7",
        "0",
        "-0",
        "0.0",
        "x",
        "40,7",
        "40.7d",
        "40.12345675",
        "999.99999995",
        "1e3",
        "1e-20",
    ],
    "longitude": ["-73.9", "-73.12345675", "0", "NaN", "Infinity", ".5"],
    "inspection_date": [
        "2024-07-04T00:00:00.000",
        "2024-07-04",
        "2024-12-31 23:59:59",
        "2025-06-30",
        "2025-07-01",
        " 2024-08-01",
        "2024-08-02x",
        "7/4/2024",
        "July 4, 2024",
        "1900-01-01",
        "2025-02-30",
        "13/1/2024",
        "2024-07-04T25:00:00",
        "soon",
    ],
    "record_date": [
        "2024-06-30",
        "2024-07-01T06:00:11.000",
        "2025-01-01",
        "2025-01-01",
        "never",
    ],
    "grade_date": ["2024-07-05", "02/29/2024", "pending"],
    "inspection_type": ["ROUTINE / FIRST VISIT", "routine /  re-inspection"],
    "violation_code": ["A1", "B2", "N7"],
}
PADDING_CHARS = [
    " ",
    "\t",
    "\r\n",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\x1c",
    "\x85",
    "\N{ZERO WIDTH SPACE}",
]


def _generate_raw_records(rng: random.Random, count: int) -> list[dict]:
    def generate_value(name: str) -> str | None:
        value = rng.choice(
            ["N/A", "--", "?", "", "Unknown", None]
            if rng.random() < 0.06
            else RAW_FIELD_VALUES.get(name, ["12"])
        )
        return (
            rng.choice(PADDING_CHARS) + value + rng.choice(PADDING_CHARS)
            if value is not None and rng.random() < 0.03
            else value
        )

    records = [{name: generate_value(name) for name in FIELDS} for _ in range(count)]
    return [
        dict(rng.choice(records[:3]) if rng.random() < 0.3 else record)
        for record in records
    ]


def _generate_pages(rng: random.Random) -> list[dict]:
    invalid_responses = [
        (500, "[]"),
        (None, "[]"),
        (200, None),
        (200, '[{"camis":"1"},{"ca'),
        (200, '{"camis":"1"}'),
        (200, "[1]"),
        (200, "[] x"),
    ]
    pages = []
    for page_id in rng.sample(range(-20, 200), 50):
        records = [
            {
                **record,
                "extra": [1],
                "location": rng.choice(
                    [{"coordinates": [-73.5, 40]}, '{"coordinates":[1,2]}', "N/A", None]
                ),
            }
            for record in _generate_raw_records(rng, rng.choice([0, 3, 12]))
        ]
        status, body = (
            invalid_responses.pop()
            if invalid_responses
            else (200, json.dumps(records, indent=rng.choice([None, 1])))
        )
        start = date(2020, 1, 1) + timedelta(90 * rng.randrange(22))
        end = start + timedelta(rng.choice([89] * 9 + [30]))
        pages.append(
            {
                "page_id": page_id,
                "window_start": start,
                "window_end": end,
                "http_status": status,
                "body": body,
            }
        )
    return pages + rng.choices(pages, k=15)


def _generate_csv_files(rng: random.Random) -> list[dict]:
    contents = [
        "",
        "\n\r\n",
        "camis,dba\n",
        'camis,dba\n1,"open\n',
        "camis,dba\n1,a,b\n",
        "camis,dba,camis\n1,a,2\n3\n\n4,b",
    ]
    for _ in range(12):
        header = [
            *rng.sample(FIELDS, rng.randrange(22, 28)),
            *rng.sample([" dba ", "CAMIS", "x,y", ""], rng.randrange(3)),
        ]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n", "\r\n\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerows(
            [
                header,
                *(
                    [record.get(name) for name in header]
                    for record in _generate_raw_records(rng, 8)
                ),
            ]
        )
        contents.append(rng.choice(["", "\n"]) + buffer.getvalue())
    return [
        {
            "file_id": file_id,
            "file_name": rng.choice(["a.csv"] * 8 + ["a.CSV"]),
            "content": content,
        }
        for file_id, content in enumerate(contents)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables from low-cardinality values to get many nulls, blanks, duplicates, ties, orphan keys and hot keys."""
    rng = random.Random(seed)
    pick = rng.choice
    dates = [date(2019, 12, 31) + timedelta(rng.randrange(1700)) for _ in range(40)] + [
        date(1900, 1, 1),
        date(2024, 7, 4),
        None,
    ]
    scores = [*range(-1, 40), None, None, None, 32767, -32768]

    def generate_inspection(num_restaurants: int) -> dict:
        return {
            "camis": (
                "1" if rng.random() < 0.33 else str(rng.randrange(num_restaurants))
            ),
            "inspection_date": pick(dates),
            "inspection_type": pick(TYPES),
            "score": pick(scores[:-2] if rng.random() < 0.9 else scores),
            "grade": pick(GRADES),
        }

    def generate_restaurant() -> dict:
        return {
            "dba": pick([*NAMES, " BAKER'S  dozen ", ""]),
            "boro": pick(BOROUGHS),
            "building": pick(["1", " 1", "", None]),
            "street": pick(["Main St", "MAIN ST"]),
            "zipcode": pick(["00501", "21001.0", "N/A", None]),
            "phone": pick(
                [f"29055501{rng.randrange(70):02d}"] * 3
                + ["0000000000", "290555010", None]
            ),
            "cuisine_description": pick(CUISINES),
            "nta": pick(["N1", "N1", "N2", " N2", "N3", "", None]),
        }

    def generate_violation() -> dict:
        return {
            "violation_description": pick([*NAMES, " padded " * 20, " ", None]),
            "critical_flag": pick(["Critical", " Critical", "Not Critical", "", None]),
        }

    def generate_coordinate(center: str, *edge_cases: str | None) -> Decimal | None:
        if rng.random() < 0.08:
            return (edge_case := pick(edge_cases)) and Decimal(edge_case)
        return Decimal(center) + rng.randrange(-3, 4) * pick(
            [Decimal("0"), Decimal("0.0004"), Decimal("0.005"), Decimal("0.005")]
        )

    inspections = [
        {
            **generate_inspection(130),
            "id": inspection_id,
            "record_date": pick([date(2024, 6, 30), date(2023, 1, 1), None]),
        }
        for inspection_id in rng.sample(
            [*range(-50, 1200), *range(2**40, 2**40 + 50)], 900
        )
    ]
    inspection_ids = (
        [row["id"] for row in inspections]
        + [inspections[0]["id"]] * 400
        + [2**40 + 50, 2**40 + 51] * 5
    )
    base_time = datetime(2025, 6, 30, 7, tzinfo=timezone.utc)
    timestamps = [
        None,
        base_time,
        base_time - timedelta(microseconds=1),
        base_time + timedelta(days=9),
    ]
    return {
        "api_pages": _generate_pages(rng),
        "csv_files": _generate_csv_files(rng),
        "raw_inspections": [
            {**record, "row_id": row_id, "file_name": pick(FILES)}
            for row_id, record in zip(
                rng.sample(range(-100, 5000), 500),
                _generate_raw_records(rng, 500),
                strict=True,
            )
        ]
        + [{"row_id": 9000, "file_name": "nothing-valid.csv"}],
        "cleaned_inspections": [
            {
                **generate_inspection(160),
                **generate_restaurant(),
                **generate_violation(),
                "row_id": row_id,
                "file_name": pick(FILES),
                "violation_code": pick([*CODES, "N7"]),
                "record_date": pick(
                    [date(2024, 6, 30), date(2024, 7, 1), date(2025, 1, 1), None]
                ),
                "latitude": pick(
                    [40.12345675, 999.99999995, 1e300, 0.0, float("inf"), None]
                ),
                "longitude": pick([-73.00000005, -999.9999999, 5e-324, None]),
                "action": pick(
                    ["a\r\nb", "a\rb", "\r", " ", '"', '""', "#x", "\\N", "null", None]
                ),
            }
            for row_id in rng.sample(range(5000), 700)
        ],
        "restaurants": [
            {
                **generate_restaurant(),
                "camis": str(camis),
                "latitude": generate_coordinate(
                    "40.7", "40.4", "41.0", "41.0000001", None
                ),
                "longitude": generate_coordinate("-74", "-74.3", "-73.7", "0", None),
            }
            for camis in [*range(120), *range(200, 210)]
        ],
        "violations": [
            {**generate_violation(), "violation_code": code}
            for code in ("A1", "B2", "a1", "", "unused")
        ],
        "inspections": inspections,
        "inspection_violations": [
            {
                "id": row_id,
                "inspection_id": pick(inspection_ids),
                "violation_code": pick(CODES),
            }
            for row_id in range(2500)
        ],
        "bucket_files": [
            {
                "object_path": f"{bucket}/{name}",
                "bucket": bucket,
                "file_name": name,
                "created_at": pick(timestamps),
                "updated_at": pick(timestamps),
            }
            for bucket, names in (
                ("raw", [*FILES, "absent.csv", "nothing-valid.csv"]),
                ("cleaned", FILES[:1]),
                ("other", FILES),
            )
            for name in names
        ],
        "customer_reviews": [
            {
                "review_id": review_id,
                "camis": pick(["1", "1", " 1", None, str(rng.randrange(130))]),
                "review_date": base_date
                and base_date + timedelta(pick([-91, -90, -1, 0, 1, 90, 91])),
                "rating": pick([*range(-1, 7), None]),
            }
            for review_id, base_date in enumerate(rng.choices(dates, k=600))
        ]
        * 2,
        "fetch_progress": [
            {"file_name": name}
            for name in (
                "2020-01-01_2020-03-30.csv",
                "2024-09-28_2024-12-26.csv",
                "stale.csv",
            )
        ],
    }
