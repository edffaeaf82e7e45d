"""Convert landed API pages into one raw CSV file per date window.

A window is added to the manifest only after its file is written. If a run is interrupted between the two steps, the
next run overwrites the file.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast

from platewatch.functions.dates import leading_iso_date
from platewatch.functions.sql import literal, literals, aliased_columns
from platewatch.jobs.batching import isolate_failures
from platewatch.jobs.workspace import Workspace
from platewatch.operators.date_windows import (
    WINDOW_DAYS,
    DateWindow,
    date_windows,
    mark_complete,
    parse_window_file_names,
    uncovered_windows,
    window_name_for_date,
)
from platewatch.operators.filters import where_computed
from platewatch.operators.merge import EMPTY_STORE_CURSOR, high_water_mark
from platewatch.operators.skew import with_row_number
from platewatch.runtime import create_local_dataframe, run_concurrently
from platewatch.schemas import FIELDS, FILE_ORDER_COLUMNS, RAW_SCHEMA
from platewatch.sources.api_pages import (
    bad_pages,
    deduplicate_pages,
    explode_page_records,
    filter_pages_by_date_range,
    parse_and_materialize_pages,
    parse_pages,
    parsing_pages,
)
from platewatch.sources.file_folder import FileFolder, FileTable
from platewatch.sources.store import Store
from platewatch.sources.tables import empty_table, save_table

logger = logging.getLogger(__name__)

# Start date of the historical data, also used as the fetch cursor for an empty store.
HISTORY_START = date(2020, 1, 1)

_WINDOW_COLUMNS = ["window_start", "window_end"]


def _build_windows(
    workspace: Workspace, start: date, end: date, days: int
) -> DataFrame:
    """Build the date windows with a ``complete`` flag. The result is small enough to collect or broadcast."""
    if days > 0 and start <= end and (end - start).days % days == 0:
        logger.warning(
            "no window opens on the last day, %s; fetch to a later day to get its records",
            end,
        )
    start_df = workspace.spark.sql(f"SELECT {literal(start)} AS start")
    return mark_complete(date_windows(start_df, end, days), workspace.manifest.read())


def _finalize_windows(
    workspace: Workspace, written_files: Collection[str], empty_files: Collection[str]
) -> None:
    """Truncate stale files for the empty windows, then mark both written and empty windows complete."""
    for name in set(empty_files) & set(workspace.raw.names()):
        workspace.raw.write_empty(name)
    workspace.manifest.add([*written_files, *empty_files])
    logger.info("%d windows written, %d empty", len(written_files), len(empty_files))


def _get_window_outcomes(pages: DataFrame, windows: DataFrame) -> DataFrame:
    pending_pages = pages.join(
        broadcast(windows.filter("NOT complete")), _WINDOW_COLUMNS, "left_semi"
    )
    counts = (
        parse_pages(pending_pages, text_fields=())
        .selectExpr("page_id", *_WINDOW_COLUMNS, "fault", "array_size(records) AS size")
        .distinct()
        .groupBy(*_WINDOW_COLUMNS)
        .agg(*aliased_columns(faults="count(fault)", size="sum(size)"))
    )
    status_expr = """CASE WHEN complete THEN 'skipped' WHEN faults IS NULL OR faults > 0 THEN 'failed'
        WHEN size = 0 THEN 'empty' ELSE 'written' END"""
    return (
        windows.join(counts, _WINDOW_COLUMNS, "left")
        .selectExpr("file_name", *_WINDOW_COLUMNS, f"{status_expr} AS status", "size")
        .selectExpr(
            "* EXCEPT (size)",
            "IF(status = 'written', size, 0) AS records",
            "status != 'failed' AS complete",
        )
    )


def _write_in_page_order(pages: DataFrame, windows: DataFrame, raw: FileFolder) -> None:
    """Write records in page order, range-partitioning pages before parsing to avoid shuffling individual records."""
    matched_pages = pages.join(
        broadcast(windows.select("file_name", *_WINDOW_COLUMNS)), _WINDOW_COLUMNS
    )
    # Duplicate pages land in the same partition, so deduplication needs no extra shuffle.
    partitioned_pages = matched_pages.repartitionByRange(
        "file_name", "page_id"
    ).distinct()
    rows = (
        explode_page_records(parse_pages(partitioned_pages), "file_name", "page_id")
        .sortWithinPartitions("file_name", "page_id", "record_no")
        .selectExpr("monotonically_increasing_id() AS row_id", "file_name", *FIELDS)
    )
    with parsing_pages(raw.spark):
        raw.write_arranged(rows)


def fetch_history(
    pages: DataFrame,
    workspace: Workspace,
    start: date,
    end: date,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Write the records of each window missing from the manifest, in page order, and return one row per window.

    Pages are matched to a window by their exact request bounds. A window with no pages or with any bad page gets the
    ``status`` ``failed``. It is not written, does not block other windows, and is retried on the next run.
    """
    outcomes_query = _get_window_outcomes(
        pages, _build_windows(workspace, start, end, days)
    )
    with parsing_pages(workspace.spark):
        windows = sorted(outcomes_query.collect())
    outcomes = create_local_dataframe(workspace.spark, windows, outcomes_query.schema)
    files = {
        status: [w.file_name for w in windows if w.status == status]
        for status in ("written", "empty", "failed")
    }

    if files["written"]:
        _write_in_page_order(
            pages, outcomes.filter("status = 'written'"), workspace.raw
        )
    _finalize_windows(workspace, files["written"], files["empty"])
    for name in files["failed"]:
        logger.warning("%s has a missing or bad page and will be tried again", name)
    return outcomes


def compute_fetch_cursor(inspections: DataFrame) -> date:
    """Return the high-water mark: the date from which the source may have records not yet in the store."""
    return high_water_mark(inspections, HISTORY_START).first().cursor


def read_store_cursor(store: Store) -> date:
    """Return the fetch cursor saved with the store's last commit (see ``compute_fetch_cursor``)."""
    return store.snapshot().cursor or HISTORY_START


def _record_failed_windows(
    parsed_pages: DataFrame, windows: Sequence[DateWindow], workspace: Workspace
) -> list[str]:
    """Record the windows that overlap a bad page and return their file names.

    The bad pages are saved per window to ``failed_pages``.
    """
    bounds = ", ".join(
        f"({literal(w.file_name)}, {literal(w.window_start)}, {literal(w.window_end)})"
        for w in windows
    )
    failures = (
        bad_pages(parsed_pages)
        .selectExpr(
            f"inline(array({bounds})) AS (file_name, first_day, last_day)",
            "* EXCEPT (body)",
        )
        .filter(
            "window_start <= window_end AND window_start <= last_day AND first_day <= window_end"
        )
    )
    metrics = Observation()
    observed = failures.drop("first_day", "last_day").observe(
        metrics, *aliased_columns(names="collect_set(file_name)")
    )
    save_table(observed, workspace.root, "failed_pages")
    failed_files = sorted(metrics.get.get("names", ()))
    for name in failed_files:
        workspace.failed_windows.add(
            name, workspace.store.snapshot().cursor or EMPTY_STORE_CURSOR
        )
        logger.warning("%s has a bad page and will be tried again", name)
    return failed_files


def _get_records_with_row_ids(
    parsed_pages: DataFrame, window_name_expr: str, file_names: Collection[str]
) -> DataFrame:
    """Return the records of the named windows, with a 1-based ``row_id`` per window."""
    records = (
        explode_page_records(parsed_pages, "page_id")
        .selectExpr(
            "page_id",
            "record_no",
            *FIELDS,
            f"{leading_iso_date('inspection_date')} AS day",
        )
        .selectExpr("*", f"concat({window_name_expr}, '.csv') AS file_name")
        .transform(where_computed, f"file_name IN ({literals(file_names)})")
    )
    return with_row_number(
        records,
        "file_name",
        ["day", "camis IS NULL", "camis", "page_id", "record_no"],
        "row_id",
    )


def _fetch_windows(
    pages: DataFrame,
    workspace: Workspace,
    windows: Sequence[DateWindow],
    start: date,
    end: date,
    days: int,
) -> DataFrame:
    """Fetch the given subset of the ``days``-long windows from ``start`` to ``end``, and return the rows written."""
    if not windows:
        return empty_table(workspace.spark, RAW_SCHEMA)
    parsed_pages = parse_and_materialize_pages(
        deduplicate_pages(filter_pages_by_date_range(pages, start, end))
    )
    file_names = [window.file_name for window in windows]
    numbered_records, failed_files = run_concurrently(
        workspace.spark,
        lambda: _get_records_with_row_ids(
            parsed_pages, window_name_for_date("day", start, end, days), file_names
        ),
        lambda: _record_failed_windows(parsed_pages, windows, workspace),
    )
    pending_files = set(file_names) - set(failed_files)
    if not pending_files:
        return empty_table(workspace.spark, RAW_SCHEMA)

    rows = FileTable(numbered_records).read(pending_files)
    _, written_files = run_concurrently(
        workspace.spark,
        lambda: workspace.raw.write_arranged(
            rows.sortWithinPartitions(*FILE_ORDER_COLUMNS)
        ),
        FileTable(rows).names,
    )
    _finalize_windows(workspace, written_files, pending_files - set(written_files))
    return rows.selectExpr(*RAW_SCHEMA.names)


def fetch_from(
    pages: DataFrame,
    workspace: Workspace,
    start: date,
    end: date,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Write the records inspected from ``start`` to ``end`` into the windows missing from the manifest.

    Records are assigned to windows by inspection date, regardless of which valid page contains them. Each file follows
    the source order (date, then permit) and has a 1-based ``row_id``. A window that overlaps a bad page fails without
    blocking the others, and is neither written nor added to the manifest. Returns the rows written.
    """
    missing = (
        _build_windows(workspace, start, end, days)
        .filter("NOT complete")
        .select(*DateWindow._fields)
    )
    return _fetch_windows(
        pages,
        workspace,
        [DateWindow(*row) for row in missing.collect()],
        start,
        end,
        days,
    )


def retry_overdue_windows(pages: DataFrame, workspace: Workspace) -> None:
    """Retry failed windows that the store's cursor has since reached and that no other fetch has covered.

    An incremental fetch from the cursor would never revisit them.
    """
    failed = workspace.failed_windows.cursors()
    cursor = workspace.store.snapshot().cursor or EMPTY_STORE_CURSOR
    overdue = [
        w
        for w in parse_window_file_names(failed)
        if failed[w.file_name] < cursor and w.window_start <= cursor
    ]
    if not overdue:
        return
    completed = parse_window_file_names(
        row.file_name for row in workspace.manifest.read().distinct().collect()
    )
    for window in uncovered_windows(overdue, completed):
        _fetch_windows(
            pages,
            workspace,
            [window],
            window.window_start,
            window.window_end,
            len(window.days),
        )


def import_plain_files(source_dir: str, raw: FileFolder) -> dict[str, str]:
    """Import a folder's plain CSV files that are not yet in ``raw``, and return the error for each unreadable file.

    This is the entry point for files fetched outside the pipeline.
    """
    source = FileFolder(raw.spark, source_dir, RAW_SCHEMA, "csv")
    new_files = sorted(set(source.names()) - set(raw.names()))
    errors = isolate_failures(new_files, lambda batch: raw.write(source.read(batch)))
    logger.info(
        "%d files imported; unreadable: %s",
        len(new_files) - len(errors),
        ", ".join(errors) or "none",
    )
    return errors
