"""Explicit schemas for the flat records, the landed inputs and the four store tables.

The library never infers schemas from text: that would turn ``01234`` into a number and cost an extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The fields of a flat record (one record per violation per visit), in source column order.
FIELDS = (
    "camis",
    "dba",
    "boro",
    "building",
    "street",
    "zipcode",
    "phone",
    "cuisine_description",
    "inspection_date",
    "action",
    "violation_code",
    "violation_description",
    "critical_flag",
    "score",
    "grade",
    "grade_date",
    "record_date",
    "inspection_type",
    "latitude",
    "longitude",
    "community_board",
    "council_district",
    "census_tract",
    "bin",
    "bbl",
    "nta",
    "location",
)
DATE_FIELDS = ("inspection_date", "grade_date", "record_date")
COORDINATE_FIELDS = ("latitude", "longitude")

# The fields that each store table takes from a flat record.
RESTAURANT_FIELDS = (
    "camis",
    "dba",
    "boro",
    "building",
    "street",
    "zipcode",
    "phone",
    "cuisine_description",
    "latitude",
    "longitude",
    "community_board",
    "council_district",
    "census_tract",
    "bin",
    "bbl",
    "nta",
)
VIOLATION_FIELDS = ("violation_code", "violation_description", "critical_flag")
INSPECTION_KEY = ("camis", "inspection_date", "inspection_type")
INSPECTION_FIELDS = (
    *INSPECTION_KEY,
    "action",
    "score",
    "grade",
    "grade_date",
    "record_date",
)

# Provenance columns. Sorting by them puts records in arrival order.
FILE_ORDER_COLUMNS = ("file_name", "row_id")

COORDINATE_TYPE = DecimalType(10, 7)


def build_schema(names: Iterable[str], **types: DataType) -> StructType:
    """Build a schema whose columns are ``StringType`` unless overridden in ``types``."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


_DATE_TYPES = dict.fromkeys(DATE_FIELDS, DateType())
_COORDINATE_TYPES = dict.fromkeys(COORDINATE_FIELDS, DoubleType())
_FILE_ROW_FIELDS = ("row_id", "file_name", *FIELDS)

RAW_SCHEMA = build_schema(_FILE_ROW_FIELDS, row_id=LongType())
CLEANED_SCHEMA = build_schema(
    _FILE_ROW_FIELDS,
    row_id=LongType(),
    score=DoubleType(),
    **_DATE_TYPES,
    **_COORDINATE_TYPES,
)
LOADABLE_SCHEMA = build_schema(
    _FILE_ROW_FIELDS,
    row_id=LongType(),
    score=ShortType(),
    **_DATE_TYPES,
    **_COORDINATE_TYPES,
)

API_PAGES_SCHEMA = build_schema(
    ("page_id", "window_start", "window_end", "http_status", "body"),
    page_id=LongType(),
    window_start=DateType(),
    window_end=DateType(),
    http_status=IntegerType(),
)
CSV_FILES_SCHEMA = build_schema(("file_id", "file_name", "content"), file_id=LongType())
FILE_LISTING_SCHEMA = build_schema(
    ("object_path", "bucket", "file_name", "created_at", "updated_at"),
    created_at=TimestampType(),
    updated_at=TimestampType(),
)
FILE_NAMES_SCHEMA = build_schema(("file_name",))
CUSTOMER_REVIEWS_SCHEMA = build_schema(
    ("review_id", "camis", "review_date", "rating"),
    review_id=LongType(),
    review_date=DateType(),
    rating=ShortType(),
)


@dataclass(frozen=True)
class TableSpec:
    """A store table definition: its schema, the unique key on which loads skip conflicts, and its non-nullable columns."""

    name: str
    schema: StructType
    unique_key: tuple[str, ...]
    required: tuple[str, ...]


RESTAURANTS = TableSpec(
    "restaurants",
    build_schema(
        (*RESTAURANT_FIELDS, "created_at", "updated_at"),
        latitude=COORDINATE_TYPE,
        longitude=COORDINATE_TYPE,
        created_at=TimestampType(),
        updated_at=TimestampType(),
    ),
    unique_key=("camis",),
    required=("camis",),
)
VIOLATIONS = TableSpec(
    "violations",
    build_schema((*VIOLATION_FIELDS, "created_at"), created_at=TimestampType()),
    unique_key=("violation_code",),
    required=("violation_code",),
)
INSPECTIONS = TableSpec(
    "inspections",
    build_schema(
        ("id", *INSPECTION_FIELDS, "created_at"),
        id=LongType(),
        score=ShortType(),
        created_at=TimestampType(),
        **_DATE_TYPES,
    ),
    unique_key=INSPECTION_KEY,
    required=("id", "camis"),
)
INSPECTION_VIOLATIONS = TableSpec(
    "inspection_violations",
    build_schema(
        ("id", "inspection_id", "violation_code", "created_at"),
        id=LongType(),
        inspection_id=LongType(),
        created_at=TimestampType(),
    ),
    unique_key=("inspection_id", "violation_code"),
    required=("id", "inspection_id"),
)

# In dependency order: parent tables come before the tables that reference them.
STORE_TABLES = (RESTAURANTS, VIOLATIONS, INSPECTIONS, INSPECTION_VIOLATIONS)
