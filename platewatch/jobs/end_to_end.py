"""Initial build and scheduled incremental update. Each stage detects its pending work, so both are safe to rerun."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from platewatch.jobs.clean import NO_ROWS_ERROR, FileOutcome, clean_files
from platewatch.jobs.fetch import fetch_from, retry_overdue_windows, read_store_cursor
from platewatch.jobs.load import load_files, verify_full_load
from platewatch.jobs.workspace import Workspace
from platewatch.operators.date_windows import WINDOW_DAYS
from platewatch.sources.file_folder import FileSource


class CleaningFailedError(RuntimeError):
    """Raised when one or more raw files could not be cleaned."""


def raise_on_cleaning_failure(outcomes: Sequence[FileOutcome]) -> None:
    """Raise if any non-empty file failed. Loading the others would advance the cursor past its records."""
    failed = [
        outcome.file_name
        for outcome in outcomes
        if outcome.status == "failed" and outcome.error != NO_ROWS_ERROR
    ]
    if failed:
        raise CleaningFailedError(f"could not clean {', '.join(failed)}")


def _clean_new_files(
    raw: FileSource, workspace: Workspace, files_per_pass: int | None = None
) -> None:
    pending = sorted(set(raw.names()) - set(workspace.cleaned.names()))
    raise_on_cleaning_failure(
        clean_files(raw, pending, workspace.cleaned, files_per_pass=files_per_pass)
    )


def _load_cleaned_files(workspace: Workspace, mode: str) -> list[str]:
    cleaned = workspace.cleaned
    cursors = workspace.failed_windows.cursors()
    return load_files(
        workspace.store,
        cleaned,
        cleaned.names(),
        mode,
        rejects=workspace.rejects,
        cursors=cursors,
    )


def build_store(
    raw: FileSource, workspace: Workspace, files_per_pass: int | None = None
) -> None:
    """Build the store from raw files: clean them, create the tables, run a full load and verify the row counts."""
    _clean_new_files(raw, workspace, files_per_pass)
    workspace.set_up()
    _load_cleaned_files(workspace, "all")
    verify_full_load(workspace.store, workspace.cleaned.read())


def update_store(
    pages_df: DataFrame,
    workspace: Workspace,
    end: date,
    window_days: int = WINDOW_DAYS,
    look_back_days: int = 0,
) -> list[str]:
    """Fetch from the store's cursor to ``end``, then clean and merge the new records. Returns the loaded file names.

    Also retries windows that an earlier run failed to fetch and processes files that it did not clean or load.
    ``look_back_days`` starts the fetch that many days before the cursor to capture late-arriving visits.
    """
    workspace.set_up()
    retry_overdue_windows(pages_df, workspace)
    start = read_store_cursor(workspace.store) - timedelta(look_back_days)
    fetch_from(pages_df, workspace, start, end, window_days)
    _clean_new_files(workspace.raw, workspace)
    return _load_cleaned_files(workspace, "incremental")
