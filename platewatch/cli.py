"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from platewatch.analytics.dashboard import HOSTED, LOCAL, Dashboard, Selection
from platewatch.functions.grades import AWARDED_GRADES
from platewatch.jobs import (
    clean,
    compact,
    end_to_end,
    fetch,
    load,
    publish,
    repair,
    replicate,
)
from platewatch.jobs.workspace import Workspace
from platewatch.operators.cleaning import RULE_NAMES
from platewatch.operators.date_windows import WINDOW_DAYS
from platewatch.operators.file_selection import RECENT
from platewatch.plans import (
    audits,
    cleaning,
    dashboard,
    history,
    ingestion,
    loading,
    regions,
    spatial,
    streams,
)
from platewatch.schemas import API_PAGES_SCHEMA, CLEANED_SCHEMA, INSPECTIONS, RAW_SCHEMA
from platewatch.session import build_session
from platewatch.sources.api_pages import read_page_files
from platewatch.sources.csv_text import read_csv_folder
from platewatch.sources.file_folder import FORMAT_OPTIONS, FileFolder
from platewatch.sources.store import Store, open_tables
from platewatch.sources.tables import save_table
from platewatch.streaming import ingest, live_tables

Command = Callable[[SparkSession, Namespace], None]

EDITIONS = {edition.name: edition for edition in (HOSTED, LOCAL)}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the public functions in ``platewatch.plans`` that take a ``data_dir`` and return a DataFrame."""
    return {
        name: function
        for module in (
            ingestion,
            cleaning,
            loading,
            dashboard,
            audits,
            regions,
            spatial,
            history,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in function.__annotations__
        and function.__annotations__["return"] == "DataFrame"
    }


def _get_workspace(spark: SparkSession, args: Namespace) -> Workspace:
    return Workspace(spark, args.root, args.cleaned_format)


def _read_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.pages_format == "json":
        return read_page_files(spark, args.pages)
    return spark.read.schema(API_PAGES_SCHEMA).parquet(args.pages)


def _setup(spark: SparkSession, args: Namespace) -> None:
    """Create the folders and store tables that are absent."""
    workspace = _get_workspace(spark, args)
    workspace.set_up()
    if args.restore:
        workspace.store.restore(open_tables(spark, args.restore))


def _fetch_history(spark: SparkSession, args: Namespace) -> None:
    """Write one raw file for each window that the manifest lacks."""
    fetch.fetch_history(
        _read_pages(spark, args),
        _get_workspace(spark, args),
        args.start,
        args.end,
        args.days,
    )


def _fetch_new(spark: SparkSession, args: Namespace) -> None:
    """Write the records of overdue windows, and those from the store's cursor on, to raw files."""
    workspace = _get_workspace(spark, args)
    pages_df = _read_pages(spark, args)
    fetch.retry_overdue_windows(pages_df, workspace)
    fetch.fetch_from(
        pages_df,
        workspace,
        args.start or fetch.read_store_cursor(workspace.store),
        args.end,
        args.days,
    )


def _import_csv(spark: SparkSession, args: Namespace) -> None:
    """Take plain CSV files, each by its own header, into the raw folder."""
    errors = fetch.import_plain_files(args.source, _get_workspace(spark, args).raw)
    if errors:
        raise SystemExit(f"could not import {', '.join(errors)}")


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Clean raw files into cleaned files of the same names."""
    raw = FileFolder(spark, args.raw, RAW_SCHEMA, "csv")
    cleaned = FileFolder(spark, args.cleaned, CLEANED_SCHEMA, args.cleaned_format)
    if args.files == "all":
        outcomes = clean.clean_files(
            raw, raw.names(), cleaned, args.skip, args.files_per_pass
        )
    else:
        since = datetime.now(timezone.utc) - RECENT if args.files == "recent" else None
        outcomes = clean.clean_listed_files(
            raw.listing("raw"), raw, cleaned, since, args.skip, args.files_per_pass
        )
    end_to_end.raise_on_cleaning_failure(outcomes)


def _clean_csv(spark: SparkSession, args: Namespace) -> None:
    """Clean a drop folder of many small CSV files into one table."""
    clean.clean_csv_texts(read_csv_folder(spark, args.source), args.output, args.skip)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Merge the cleaned files that are not loaded yet into the store."""
    workspace = _get_workspace(spark, args)
    workspace.set_up()
    store = workspace.store
    files = workspace.cleaned
    rejects = workspace.rejects
    if args.again:
        load.load_rows(store, files.read(), args.mode, args.null_safe, rejects)
    else:
        cursors = workspace.failed_windows.cursors()
        load.load_files(
            store,
            files,
            files.names(),
            args.mode,
            args.files_per_pass,
            args.null_safe,
            rejects,
            cursors,
        )


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load any folder of plain cleaned CSV files into the store, without cleaning them again."""
    workspace = _get_workspace(spark, args)
    workspace.set_up()
    load.load_plain_files(workspace.store, args.source, rejects=workspace.rejects)


def _build(spark: SparkSession, args: Namespace) -> None:
    """Clean all raw files, create the store, load it and verify it."""
    workspace = _get_workspace(spark, args)
    end_to_end.build_store(workspace.raw, workspace, args.files_per_pass)


def _update(spark: SparkSession, args: Namespace) -> None:
    """The scheduled run: fetch, clean and load what is new."""
    end_to_end.update_store(
        _read_pages(spark, args),
        _get_workspace(spark, args),
        args.end,
        args.days,
        args.look_back,
    )


def _replicate(spark: SparkSession, args: Namespace) -> None:
    """Replace a replica with a full copy of the store."""
    replicate.replicate(spark, args.store, args.output)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite all loads of a store as one, laid out by visit month."""
    store = Store(spark, args.store)
    if not store.commits.exists():
        raise SystemExit(f"{args.store} is not a store")
    compact.compact_store(store)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the store whose keys and references hold, and quarantine what had to go."""
    repair.repair_store(open_tables(spark, args.store), args.output).groupBy(
        "table_name", "outcome"
    ).count().show()


def _build_filters(args: Namespace) -> Selection:
    return Selection(args.boroughs, args.start, args.end, args.grades, args.cuisines)


def _cuisine_dashboards(spark: SparkSession, args: Namespace) -> None:
    """Save the panels and the map of each cuisine."""
    publish.publish_cuisine_dashboards(
        Dashboard(open_tables(spark, args.store), _build_filters(args)), args.output
    )


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Save all dashboard panels for one selection."""
    panels = Dashboard(
        open_tables(spark, args.store), _build_filters(args), EDITIONS[args.edition]
    )
    publish.publish_dashboard(panels, args.output)


def _stream_pages(spark: SparkSession, args: Namespace) -> None:
    """Append the records of newly landed pages to a raw table."""
    ingest.PageIngest(spark, args.output).run(
        spark.readStream.schema(API_PAGES_SCHEMA).parquet(args.source)
    )


def _stream_grades(spark: SparkSession, args: Namespace) -> None:
    """Update each permit's current grade from newly landed inspections."""
    live_tables.LatestGrades(spark, args.output).run(
        spark.readStream.schema(INSPECTIONS.schema).parquet(args.source)
    )


def _stream_files(spark: SparkSession, args: Namespace) -> None:
    """Clean and load newly arrived raw files, and update the monthly scores and violation counts."""
    ingest.run_incremental_pipeline(_get_workspace(spark, args))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and show or save its result."""
    result_df = discover_queries()[args.name](spark, args.data)
    if args.output:
        save_table(result_df, args.output, args.name)
    else:
        result_df.show(args.rows, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="platewatch",
        description="Fetch, clean, load and analyse food-safety inspections.",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *path_options: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for option in path_options:
            sub.add_argument(f"--{option}", required=True, metavar="PATH")
        if {"root", "cleaned"} & set(path_options):
            sub.add_argument(
                "--cleaned-format", choices=FORMAT_OPTIONS, default="parquet"
            )
        if "pages" in path_options:
            sub.add_argument(
                "--pages-format", choices=("parquet", "json"), default="parquet"
            )
            sub.add_argument(
                "--end",
                type=date.fromisoformat,
                default=date.today(),
                help="last day to fetch (default: today)",
            )
            sub.add_argument(
                "--days", type=int, default=WINDOW_DAYS, help="length of a window"
            )
        if handler in (_clean, _build):
            sub.add_argument(
                "--files-per-pass",
                type=int,
                help="clean in steps; fewer files give larger parts",
            )
        if handler in (_clean, _clean_csv):
            sub.add_argument(
                "--skip",
                nargs="*",
                choices=RULE_NAMES,
                default=[],
                metavar="RULE",
                help="rules to switch off",
            )
        return sub

    sub = add_command("setup", _setup, "root")
    sub.add_argument(
        "--restore",
        metavar="PATH",
        help="fill a new store from a replica or an export of the four tables",
    )

    sub = add_command("fetch-history", _fetch_history, "root", "pages")
    sub.add_argument(
        "--start",
        type=date.fromisoformat,
        default=fetch.HISTORY_START,
        help="first day to fetch",
    )
    sub = add_command("fetch-new", _fetch_new, "root", "pages")
    sub.add_argument(
        "--start",
        type=date.fromisoformat,
        help="the first day to fetch, in place of the cursor",
    )
    add_command("import-csv", _import_csv, "root", "source")

    sub = add_command("clean", _clean, "raw", "cleaned")
    sub.add_argument(
        "--files",
        choices=("new", "recent", "all"),
        default="new",
        help="those without a twin, the recent ones of those, or all again",
    )
    add_command("clean-csv", _clean_csv, "source", "output")

    sub = add_command("load", _load, "root")
    sub.add_argument("--mode", choices=load.MODES, default="incremental")
    scope = sub.add_mutually_exclusive_group()
    scope.add_argument(
        "--files-per-pass", type=int, help="merge in steps (mode 'all' only)"
    )
    scope.add_argument(
        "--again",
        action="store_true",
        help="also merge the files that the load log has already",
    )
    sub.add_argument(
        "--null-safe",
        action="store_true",
        help="take null parts of a visit's key for equal",
    )
    add_command("load-csv", _load_csv, "root", "source")

    add_command("build", _build, "root")
    sub = add_command("update", _update, "root", "pages")
    sub.add_argument(
        "--look-back",
        type=int,
        default=0,
        metavar="DAYS",
        help="also fetch visits this long before the cursor",
    )

    add_command("replicate", _replicate, "store", "output")
    add_command("compact", _compact, "store")
    add_command("repair", _repair, "store", "output")

    sub = add_command("dashboard", _dashboard, "store", "output")
    sub.add_argument("--edition", choices=EDITIONS, default=HOSTED.name)
    for subparser in (
        sub,
        add_command("cuisine-dashboards", _cuisine_dashboards, "store", "output"),
    ):
        subparser.add_argument(
            "--boroughs", nargs="*", default=[], help="none means all"
        )
        subparser.add_argument(
            "--cuisines", nargs="*", default=[], help="none means all"
        )
        subparser.add_argument(
            "--grades",
            nargs="*",
            default=AWARDED_GRADES,
            help="grades on the map; none means all",
        )
        subparser.add_argument("--start", type=date.fromisoformat)
        subparser.add_argument("--end", type=date.fromisoformat)

    add_command("stream-pages", _stream_pages, "source", "output")
    add_command("stream-files", _stream_files, "root")
    add_command("stream-grades", _stream_grades, "source", "output")

    sub = add_command("query", _query, "data")
    sub.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    sub.add_argument(
        "--output",
        metavar="PATH",
        help="save the result in this folder instead of showing it",
    )
    sub.add_argument("--rows", type=int, default=30, help="rows to show")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("platewatch").setLevel(logging.INFO)
    args.run(build_session(args.master), args)
