"""Incremental versions of the fetch, clean and load stages."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from platewatch.functions.sql import aliased_columns
from platewatch.jobs.clean import clean_rows
from platewatch.jobs.load import load_rows
from platewatch.jobs.workspace import Workspace
from platewatch.operators.coercion import to_storage_types
from platewatch.runtime import large_row_conf, run_concurrently
from platewatch.schemas import API_PAGES_SCHEMA, FIELDS, build_schema
from platewatch.sources.api_pages import (
    bad_pages,
    deduplicate_pages,
    explode_page_records,
    parse_and_materialize_pages,
)
from platewatch.sources.file_folder import FileFolder
from platewatch.sources.store import Store
from platewatch.streaming.live_tables import MonthlyScores, ViolationCounts
from platewatch.streaming.runner import process_new_files, run_available_now
from platewatch.streaming.tables import BatchTable

_WINDOW_COLUMNS = ["window_start", "window_end"]
_PAGE_COLUMN_TYPES = {
    "page_id": LongType(),
    **dict.fromkeys(_WINDOW_COLUMNS, DateType()),
}


class PageIngest:
    """Appends records from landed API pages to a raw table, skipping duplicate pages however late they arrive.

    The ledger of processed pages has one small row per page, so the lookup is cheap compared with parsing a batch.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._progress_dir = f"{output_dir}/progress"
        self.records = BatchTable(
            spark,
            f"{output_dir}/records",
            build_schema(
                (*_PAGE_COLUMN_TYPES, "record_no", *FIELDS),
                record_no=IntegerType(),
                **_PAGE_COLUMN_TYPES,
            ),
        )
        self.quarantine = BatchTable(
            spark,
            f"{output_dir}/quarantine",
            StructType([*API_PAGES_SCHEMA, StructField("reason", StringType())]),
        )
        self.ledger = BatchTable(
            spark,
            f"{output_dir}/pages",
            build_schema(
                (*_PAGE_COLUMN_TYPES, "good"), good=BooleanType(), **_PAGE_COLUMN_TYPES
            ),
        )

    def _take(self, pages: DataFrame, batch_id: int) -> None:
        new_pages = deduplicate_pages(pages).join(
            self.ledger.read(before=batch_id), "page_id", "left_anti"
        )
        parsed_pages = parse_and_materialize_pages(new_pages)
        run_concurrently(
            pages.sparkSession,
            lambda: self.records.write(
                explode_page_records(parsed_pages, *_PAGE_COLUMN_TYPES), batch_id
            ),
            lambda: self.quarantine.write(bad_pages(parsed_pages), batch_id),
            lambda: self.ledger.write(
                parsed_pages.selectExpr(*_PAGE_COLUMN_TYPES, "fault IS NULL AS good"),
                batch_id,
            ),
        )

    def run(self, pages: DataFrame) -> None:
        """Ingest all pages currently available in the stream."""
        with large_row_conf(pages.sparkSession):
            run_available_now(pages, self._progress_dir, self._take)

    def window_summary(self) -> DataFrame:
        """Count valid pages, invalid pages, ingested records and distinct permits per request window."""
        page_counts = (
            self.ledger.read()
            .groupBy(*_WINDOW_COLUMNS)
            .agg(
                *aliased_columns(
                    good_pages="count_if(good)", bad_pages="count_if(NOT good)"
                )
            )
        )
        record_counts = (
            self.records.read()
            .groupBy(*_WINDOW_COLUMNS)
            .agg(
                *aliased_columns(
                    records="count(*)", restaurants="count(DISTINCT camis)"
                )
            )
        )
        return page_counts.join(record_counts, _WINDOW_COLUMNS, "left").fillna(
            0, ["records", "restaurants"]
        )


def clean_new_files(
    raw: FileFolder,
    cleaned: FileFolder,
    checkpoint_dir: str,
    skip: Collection[str] = (),
) -> None:
    """Clean the raw files that have arrived since the last run. A retried batch overwrites its own output."""
    process_new_files(raw, checkpoint_dir, lambda df: clean_rows(df, cleaned, skip))


def load_new_files(
    cleaned: FileFolder,
    store: Store,
    checkpoint_dir: str,
    rejects: FileFolder | None = None,
) -> None:
    """Merge the cleaned files that have arrived since the last run into the store.

    Key comparison is null-safe, so retried batches and redelivered files create no duplicates.
    """
    process_new_files(
        cleaned,
        checkpoint_dir,
        lambda df: load_rows(store, df, null_safe=True, rejects=rejects),
    )


def run_incremental_pipeline(workspace: Workspace) -> None:
    """Clean new raw files, load them into the store and update the aggregates under ``live/``."""
    root = workspace.root
    workspace.set_up()
    clean_new_files(workspace.raw, workspace.cleaned, f"{root}/progress/clean")
    load_new_files(
        workspace.cleaned, workspace.store, f"{root}/progress/load", workspace.rejects
    )
    valid_df = to_storage_types(workspace.cleaned.read_stream()).filter(
        "reject_reason IS NULL"
    )
    MonthlyScores(workspace.spark, f"{root}/live/scores").run(valid_df)
    ViolationCounts(workspace.store.tables().violations, f"{root}/live/violations").run(
        valid_df
    )
