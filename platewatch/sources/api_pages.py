"""Landed source API responses: one row per page, whose body should be a JSON array of flat records."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.sql import column_map, literal, literals, aliased_columns
from platewatch.functions.text import matches
from platewatch.runtime import large_row_conf, materialize, session_defaults
from platewatch.schemas import API_PAGES_SCHEMA, FIELDS

logger = logging.getLogger(__name__)

# Every value is a JSON string, except that location is usually a GeoJSON point.
_TEXT_FIELDS = tuple(name for name in FIELDS if name != "location")
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Randomly generated at import time, so it cannot collide with page content.
_SENTINEL = f"seal_{uuid.uuid4().hex}"
_PAGE_PATH_PATTERN = r"/(\d{4}-\d\d-\d\d)_(\d{4}-\d\d-\d\d)/(\d{1,18})\.json$"


@contextmanager
def parsing_pages(spark: SparkSession) -> Iterator[None]:
    """Configure the session for actions that parse pages, which are large and may contain duplicate JSON keys."""
    with large_row_conf(spark), session_defaults(
        spark, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        yield


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read successful responses that a downloader saved as ``<window start>_<window end>/<page number>.json``.

    Page numbers must increase across windows because they define the request order. Other JSON files are logged
    and skipped.
    """
    files_df = spark.read.text(
        path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    if unmatched_files := sorted(
        name
        for name in files_df.inputFiles()
        if not re.search(_PAGE_PATH_PATTERN, name)
    ):
        logger.warning("these files are not pages: %s", ", ".join(unmatched_files))
    start, end, page_number = (
        f"regexp_extract(_metadata.file_path, {literal(_PAGE_PATH_PATTERN)}, {group})"
        for group in (1, 2, 3)
    )
    return files_df.filter(matches("_metadata.file_path", _PAGE_PATH_PATTERN)).select(
        *aliased_columns(
            page_id=f"bigint({page_number})",
            window_start=f"date({start})",
            window_end=f"date({end})",
            http_status="200",
            body="value",
        )
    )


def filter_pages_by_date_range(
    pages_df: DataFrame, start: date, end: date
) -> DataFrame:
    """Keep pages that were requested for the date range or may contain an inspection within it.

    Searching the raw body is much cheaper than shuffling and parsing it, and lets a daily run skip old pages. Pages
    with Unicode-escaped ASCII characters are always kept, because the search could miss an escaped date.
    """
    month_indexes = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    month_pattern = "|".join(
        f"{year:04d}-{month + 1:02d}"
        for year, month in (divmod(index, 12) for index in month_indexes)
    )
    has_matching_month = matches(
        "body", rf'"inspection_date"\s*:\s*"(?:{month_pattern})'
    )
    has_ascii_escape = matches("body", r"\\u00[2-7]")
    return pages_df.filter(
        f"window_end >= {literal(start)} AND window_start <= {literal(end)} OR {has_matching_month} OR {has_ascii_escape}"
    )


def deduplicate_pages(pages_df: DataFrame) -> DataFrame:
    """Drop duplicate pages. Re-landed pages are exact copies, so partial aggregation merges them before the shuffle."""
    return pages_df.select(*API_PAGES_SCHEMA.names).distinct()


def parse_pages(
    pages_df: DataFrame, text_fields: Sequence[str] = _TEXT_FIELDS
) -> DataFrame:
    """Add ``records`` for valid pages and ``fault`` for invalid pages, which yield no records.

    A valid page has status 200 and a body that is exactly one JSON array of objects. ``from_json`` alone would accept
    a single object and ignore trailing text, so the body is wrapped in an envelope with a sentinel to detect both.
    Run actions inside ``parsing_pages``. Passing fewer ``text_fields`` speeds up parsing without affecting validation.
    """
    record_fields = ", ".join(
        [*(f"{name}: STRING" for name in text_fields), "location: VARIANT"]
    )
    schema = f"{_SENTINEL} ARRAY<ARRAY<STRUCT<{record_fields}>>>, corrupt STRING"
    options = literals(
        part for option in _STRICT_JSON_OPTIONS.items() for part in option
    )
    prefix = literal(f'{{"{_SENTINEL}":[')
    suffix = literal(f',[{{"location":"{_SENTINEL}"}}]]}}')
    envelope = f"concat({prefix}, IF(http_status = 200, body, NULL), {suffix})"
    is_well_formed = f"""_json.corrupt IS NULL AND CAST(get(get(_json.{_SENTINEL}, 1), 0).location AS STRING) = '{_SENTINEL}'
        AND forall(get(_json.{_SENTINEL}, 0), record -> record IS NOT NULL)"""
    fault_expr = f"""CASE
        WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status != 200 THEN concat('http_', CAST(http_status AS STRING))
        WHEN body IS NULL THEN 'no_body'
        WHEN ({is_well_formed}) IS NOT TRUE THEN 'malformed_json'
    END"""
    # Wrapping from_json in a generator stops the optimiser from inlining it into downstream filters.
    parse_expr = f"explode(array(from_json({envelope}, {literal(schema)}, map({options})))) AS _json"
    return (
        pages_df.selectExpr("*", parse_expr)
        .selectExpr("*", f"{fault_expr} AS fault")
        .selectExpr(
            "* EXCEPT (_json)",
            f"IF(fault IS NULL, get(_json.{_SENTINEL}, 0), NULL) AS records",
        )
    )


def parse_and_materialize_pages(
    pages_df: DataFrame, text_fields: Sequence[str] = _TEXT_FIELDS
) -> DataFrame:
    """Run ``parse_pages`` and materialize the result for reuse. Only invalid pages keep their ``body``."""
    parsed_df = parse_pages(pages_df, text_fields).withColumns(
        column_map(body="IF(fault IS NULL, NULL, body)")
    )
    with parsing_pages(pages_df.sparkSession):
        return materialize(parsed_df)


def explode_page_records(parsed_df: DataFrame, *page_columns: str) -> DataFrame:
    """Return one row per record with the ``page_columns``, a 1-based ``record_no`` and the fields as raw strings.

    A ``location`` object is serialised to JSON and also populates ``point_longitude`` and ``point_latitude``.
    """
    return (
        parsed_df.selectExpr(*page_columns, "posexplode(records) AS (place, record)")
        .selectExpr(*page_columns, "place + 1 AS record_no", "record.*")
        .withColumns(
            column_map(
                location="CAST(location AS STRING)",
                point_longitude="try_variant_get(location, '$.coordinates[0]', 'double')",
                point_latitude="try_variant_get(location, '$.coordinates[1]', 'double')",
            )
        )
    )


def bad_pages(parsed_df: DataFrame) -> DataFrame:
    """Return invalid pages with their original columns, plus ``fault`` as ``reason``."""
    return parsed_df.filter("fault IS NOT NULL").selectExpr(
        *API_PAGES_SCHEMA.names, "fault AS reason"
    )
