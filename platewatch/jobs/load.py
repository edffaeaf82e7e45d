"""Merge cleaned files into the store.

The input is scanned twice: once to deduplicate by visit and file, and once to deduplicate citations. All four tables
are derived from those results, and compared only with the stored rows for the months in the batch.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Observation

from platewatch.functions.dates import visit_month
from platewatch.functions.sql import literal, aliased_columns
from platewatch.jobs.batching import in_batches, isolate_failures
from platewatch.operators import merge
from platewatch.operators.coercion import get_rejected_rows, coerce_score
from platewatch.operators.skew import first_per_key
from platewatch.runtime import (
    create_local_dataframe,
    materialize_as_table,
    run_concurrently,
)
from platewatch.schemas import (
    CLEANED_SCHEMA,
    FILE_NAMES_SCHEMA,
    FILE_ORDER_COLUMNS,
    INSPECTIONS,
    INSPECTION_VIOLATIONS,
    RESTAURANT_FIELDS,
    RESTAURANTS,
    STORE_TABLES,
    VIOLATIONS,
    INSPECTION_FIELDS,
    INSPECTION_KEY,
)
from platewatch.sources.file_folder import FileFolder, FileTable, FileSource
from platewatch.sources.plain_csv import UnreadableFileError
from platewatch.sources.storage import Folder
from platewatch.sources.store import LOAD_COUNTS, LOAD_LOG, PendingLoad, Store
from platewatch.sources.tables import StoreTables, empty_table

logger = logging.getLogger(__name__)

MODES = ("all", "incremental")

_VALID_ROW_FILTER = "reject_reason IS NULL AND camis IS NOT NULL"


class VerificationError(RuntimeError):
    """Raised when the store's contents fail verification."""


def _deduplicate_visit_rows(df: DataFrame) -> tuple[DataFrame, list[str], int]:
    """Keep the first row per visit, file and ``fate``, with the group size in ``n_rows``.

    Returns the deduplicated rows, the months to merge, and the number of rejected rows after deduplication.
    """
    columns = dict.fromkeys(
        (*RESTAURANT_FIELDS, *INSPECTION_FIELDS, *FILE_ORDER_COLUMNS, "fate")
    )
    deduped = first_per_key(
        df.select(*columns),
        [*INSPECTION_KEY, "file_name", "fate"],
        ["row_id"],
        n_rows="count(*)",
    )
    metrics = Observation()
    months_expr = (
        f"collect_set(IF(fate = 'merged', {visit_month('inspection_date')}, NULL))"
    )
    visits = materialize_as_table(
        deduped.observe(
            metrics,
            *aliased_columns(
                months=months_expr, rejected="count_if(fate = 'rejected')"
            ),
        )
    )
    return visits, metrics.get.get("months", []), metrics.get.get("rejected", 0)


def _published_after(cursor: date, file_cursors: Mapping[str, date]) -> str:
    overrides = [
        f"IF(file_name = {literal(name)}, {literal(day)}, NULL)"
        for name, day in file_cursors.items()
    ]
    return f"record_date > coalesce({', '.join([*overrides, literal(cursor)])})"


def _get_rejected_rows(df: DataFrame) -> DataFrame:
    missing_camis = df.filter("camis IS NULL").selectExpr(
        "*", "'no_camis' AS reject_reason"
    )
    return get_rejected_rows(df.filter("camis IS NOT NULL")).unionByName(missing_camis)


def _count_per_file(
    visit_rows: DataFrame, file_names: Collection[str], **added_rows: DataFrame
) -> DataFrame:
    read_counts = visit_rows.selectExpr(
        "file_name",
        "n_rows AS rows_read",
        "IF(fate = 'rejected', n_rows, 0) AS rows_rejected",
        "IF(fate = 'before_cursor', n_rows, 0) AS rows_before_cursor",
    )
    files_df = create_local_dataframe(
        visit_rows.sparkSession, [(name,) for name in file_names], FILE_NAMES_SCHEMA
    )
    count_dfs = [
        read_counts,
        files_df,
        *(
            df.selectExpr("file_name", f"1 AS {name}")
            for name, df in added_rows.items()
        ),
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    return unioned.groupBy("file_name").agg(
        *aliased_columns(**{name: f"coalesce(sum({name}), 0)" for name in LOAD_COUNTS})
    )


def _append_visits_and_links(
    load: PendingLoad,
    incoming: DataFrame,
    citations: DataFrame,
    months: Collection[str],
    null_safe: bool,
    resuming: bool,
) -> tuple[DataFrame, DataFrame]:
    """Append the new visits for the given months, then the new links, which depend on the visit ids."""
    snapshot, stored = load.base, load.before
    existing_visits, existing_links = (
        load.stored_in(table, months) for table in (INSPECTIONS, INSPECTION_VIOLATIONS)
    )
    new_visits = merge.new_inspections(incoming, existing_visits, null_safe)
    if resuming:
        new_visits = merge.exclude_loaded_visits(new_visits, existing_visits)
    last_visit_id = merge.find_free_id_offset(
        merge.used_visit_ids(stored.inspections, stored.links), snapshot.last_visit_id
    )
    visits = load.append(INSPECTIONS, new_visits, ids_after=last_visit_id)

    resolved = merge.resolve_citations(
        citations, visits.unionByName(existing_visits), null_safe
    )
    last_link_id = merge.find_free_id_offset(
        stored.links.select("id"), snapshot.last_link_id
    )
    return visits, load.append(
        INSPECTION_VIOLATIONS,
        merge.new_links(resolved, existing_links),
        ids_after=last_link_id,
    )


def load_rows(
    store: Store,
    df: DataFrame,
    mode: str = "all",
    null_safe: bool = False,
    rejects: FileFolder | None = None,
    file_names: Sequence[str] = (),
    resuming: bool = False,
    cursors: Mapping[str, date] | None = None,
) -> DataFrame:
    """Merge complete cleaned files into the four tables in one pass, and return one load log row per file.

    If ``file_names`` lists all the files, each is committed separately in that order and logged even if it is empty.
    Otherwise there is a single commit. Mode ``incremental`` loads only rows published after the store's latest
    ``record_date``; ``cursors`` overrides that date for late-arriving files in ``file_names``. Rows with no permit or
    with a score that does not fit the store's schema are counted as rejected, and written to ``rejects`` if provided.
    Set ``resuming`` if an earlier run partially loaded these files.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode!r}")
    load = store.begin(file_names)

    cursor_filter = "true"
    if mode == "incremental":
        cursor = load.base.cursor or merge.EMPTY_STORE_CURSOR
        cursor_filter = _published_after(
            cursor,
            {name: day for name, day in (cursors or {}).items() if name in file_names},
        )
        logger.info("loading rows published after %s", cursor)
    status_expr = f"CASE WHEN NOT ({_VALID_ROW_FILTER}) THEN 'rejected' WHEN {cursor_filter} THEN 'merged' ELSE 'before_cursor' END"
    classified = coerce_score(df).selectExpr("*", f"{status_expr} AS fate")
    (visit_rows, months, n_rejected), citations = run_concurrently(
        store.spark,
        lambda: _deduplicate_visit_rows(classified),
        lambda: materialize_as_table(
            merge.deduplicate_citations(classified.filter("fate = 'merged'"))
        ),
    )

    incoming = visit_rows.filter("fate = 'merged'")
    (visits, links), restaurants, violations, _ = run_concurrently(
        store.spark,
        lambda: _append_visits_and_links(
            load, incoming, citations, months, null_safe, resuming
        ),
        lambda: load.append(
            RESTAURANTS, merge.new_restaurants(incoming, load.before.restaurants)
        ),
        lambda: load.append(
            VIOLATIONS, merge.new_violations(citations, load.before.violations)
        ),
        lambda: rejects and n_rejected and rejects.write(_get_rejected_rows(df)),
    )

    counts = _count_per_file(
        visit_rows,
        file_names,
        restaurants_added=restaurants,
        violations_added=violations,
        inspections_added=visits,
        links_added=links,
    )
    log_entries = load.append(LOAD_LOG, counts).select(*LOAD_LOG.schema.names)
    load.commit()
    if logger.isEnabledFor(logging.INFO):
        for entry in sorted(log_entries.drop("created_at").collect()):
            logger.info("loaded %s", entry.asDict())
    return log_entries


def _get_pending_files(
    store: Store, file_names: Collection[str], mode: str
) -> tuple[list[str], bool]:
    """Return the sorted names of the files left to load in this mode, and whether any is partially loaded."""
    load_log = FileTable(store.read(LOAD_LOG)).read(file_names)
    is_complete = dict(
        load_log.groupBy("file_name")
        .agg(*aliased_columns(whole="min(rows_before_cursor) = 0"))
        .collect()
    )
    pending_files = sorted(
        name
        for name in set(file_names)
        if name not in is_complete or (mode == "all" and not is_complete[name])
    )
    return pending_files, any(name in is_complete for name in pending_files)


def load_files(
    store: Store,
    files: FileSource,
    file_names: Sequence[str],
    mode: str = "all",
    files_per_pass: int | None = None,
    null_safe: bool = False,
    rejects: FileFolder | None = None,
    cursors: Mapping[str, date] | None = None,
) -> list[str]:
    """Load the named files that no earlier run has committed, and return their names.

    Each file is committed separately, in name order. Files are merged in batches (a single batch by default), and the
    batch size does not affect the result. Smaller batches lose less work if interrupted; larger ones need fewer
    comparisons with the store.

    Mode ``all`` also resumes files in which an incremental load skipped rows, such as an old window fetched late.
    """
    if files_per_pass is not None and mode == "incremental":
        raise ValueError(
            "an incremental load takes one pass, or the first would move the cursor past later files"
        )
    pending_files, resuming = _get_pending_files(store, file_names, mode)
    for batch in in_batches(pending_files, files_per_pass):
        load_rows(
            store, files.read(batch), mode, null_safe, rejects, batch, resuming, cursors
        )
    return pending_files


def load_plain_files(
    store: Store, folder: str, mode: str = "all", rejects: FileFolder | None = None
) -> DataFrame:
    """Load a folder's cleaned 27-column ``*.csv`` files without cleaning them again, and return the records read.

    If any files are unreadable, the error lists them all and nothing is loaded, because file order determines which
    duplicate row is kept.
    """
    if not Folder(store.spark, folder).exists():
        raise FileNotFoundError(folder)
    files = FileFolder(store.spark, folder, CLEANED_SCHEMA)
    file_names = files.names()
    logger.info("%d files found: %s", len(file_names), ", ".join(file_names))
    pending_files, _ = _get_pending_files(store, file_names, mode)
    record_dfs = [empty_table(store.spark, CLEANED_SCHEMA)]
    if failures := isolate_failures(
        pending_files, lambda batch: record_dfs.append(files.read(batch))
    ):
        raise UnreadableFileError(f"could not read {', '.join(failures)}")
    load_files(store, FileTable(record_dfs[-1]), pending_files, mode, rejects=rejects)
    return record_dfs[-1]


def trace_added_rows(store: Store, records: DataFrame) -> DataFrame:
    """Return each source record once per store row it produced, with that row's ``table_name``."""
    lineage_dfs = (
        store.read_traced(table).selectExpr(
            f"'{table.name}' AS table_name", *FILE_ORDER_COLUMNS
        )
        for table in STORE_TABLES
    )
    return reduce(DataFrame.union, lineage_dfs).join(records, list(FILE_ORDER_COLUMNS))


def count_table_rows(tables: StoreTables) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each of the four tables."""
    counts = (
        tables.read(table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count"
        )
        for table in STORE_TABLES
    )
    return reduce(DataFrame.union, counts)


def verify_full_load(store: Store, df: DataFrame) -> None:
    """Raise unless each table's row count matches a full load of the cleaned rows in ``df`` into an empty store."""
    visit_key = f"struct({', '.join(INSPECTION_KEY)}, IF({merge.HAS_COMPLETE_KEY}, NULL, file_name))"
    count_exprs = {
        RESTAURANTS.name: "count(DISTINCT camis)",
        VIOLATIONS.name: "count(DISTINCT violation_code)",
        INSPECTIONS.name: f"count(DISTINCT {visit_key})",
        INSPECTION_VIOLATIONS.name: f"count(DISTINCT {', '.join(INSPECTION_KEY)}, violation_code)",
    }
    expected, actual = run_concurrently(
        store.spark,
        lambda: coerce_score(df)
        .filter(_VALID_ROW_FILTER)
        .agg(*aliased_columns(**count_exprs))
        .first()
        .asDict(),
        lambda: dict(count_table_rows(store.tables()).collect()),
    )
    if actual != expected:
        raise VerificationError(
            f"the cleaned files give {expected}, but the store holds {actual}"
        )
    logger.info("verified row counts: %s", actual)
