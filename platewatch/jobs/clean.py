"""Clean raw files into output files with the same names, accounting for every dropped row."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import LongType

from platewatch.functions.sql import aliased_columns
from platewatch.jobs.batching import in_batches, isolate_failures
from platewatch.operators import cleaning
from platewatch.operators.file_selection import select_raw_files
from platewatch.runtime import bounded_task_conf, repartition_if_needed
from platewatch.schemas import build_schema
from platewatch.sources import csv_text
from platewatch.sources.file_folder import FileFolder, FileSource
from platewatch.sources.tables import save_table

logger = logging.getLogger(__name__)

NO_ROWS_ERROR = "the file has no rows"

# Every task writes one part file per input file in the batch, so larger batches would make the part files too small.
FILES_PER_BATCH = 50


class FileOutcome(NamedTuple):
    """Cleaning status and row counts for one file. Counts are None if the file failed."""

    file_name: str
    status: str
    rows_in: int | None = None
    dropped_type: int | None = None
    dropped_required: int | None = None
    dropped_duplicate: int | None = None
    rows_out: int | None = None
    error: str | None = None


FILE_OUTCOME_SCHEMA = build_schema(
    FileOutcome._fields, **dict.fromkeys(FileOutcome._fields[2:-1], LongType())
)


def _log_totals(total: int, failed: int) -> None:
    logger.info(
        "files: %d in total, %d succeeded, %d failed", total, total - failed, failed
    )


def clean_rows(
    raw_df: DataFrame, cleaned: FileFolder, skip_rules: Collection[str] = ()
) -> list[FileOutcome]:
    """Clean a batch of complete files, overwriting their previous output. ``skip_rules`` lists rules to disable.

    Rows are scanned once, shuffled once on the full record, and written without another shuffle, so a large file is
    distributed across all tasks.
    """
    observation = Observation()
    metrics = aliased_columns(
        tallies="collect_list(IF(tally IS NULL, NULL, struct(file_name, verdict, tally)))"
    )

    def observe_and_sort_records(df: DataFrame) -> DataFrame:
        return (
            df.observe(observation, *metrics)
            .filter("tally IS NULL")
            .sortWithinPartitions("file_name")
        )

    with bounded_task_conf(raw_df):
        cleaned.write_arranged(
            cleaning.clean_and_tally(
                repartition_if_needed(raw_df, "row_id"),
                skip_rules,
                observe_and_sort_records,
            )
        )
    counts_by_file = defaultdict(Counter)
    for name, status, row_count in observation.get.get("tallies", ()):
        counts_by_file[name][status] = row_count
    for name in (
        name for name, counts in counts_by_file.items() if not counts["valid"]
    ):
        cleaned.write_empty(name)
    output_counts = dict(
        cleaned.read(counts_by_file).groupBy("file_name").count().collect()
    )

    outcomes = []
    for name, counts in sorted(counts_by_file.items()):
        rows_in = counts.total()
        rows_out = output_counts.get(name, 0)
        dropped_counts = counts["type"], counts["required"], counts["valid"] - rows_out
        outcomes.append(
            FileOutcome(name, "success", rows_in, *dropped_counts, rows_out)
        )
        logger.info("%s: %d rows before cleaning, %d after", name, rows_in, rows_out)
    return outcomes


def clean_files(
    raw: FileSource,
    names: Sequence[str],
    cleaned: FileFolder,
    skip_rules: Collection[str] = (),
    files_per_pass: int | None = None,
) -> list[FileOutcome]:
    """Clean the named files in batches, isolating failures so that one bad file does not block the others.

    The batch size defaults to ``FILES_PER_BATCH``. Smaller batches produce larger part files and lose less work if
    the run is interrupted.
    """
    outcomes = {
        name: FileOutcome(name, "failed", error=NO_ROWS_ERROR) for name in names
    }

    def clean_batch(batch: Sequence[str]) -> None:
        for outcome in clean_rows(raw.read(batch), cleaned, skip_rules):
            outcomes[outcome.file_name] = outcome

    for batch in in_batches(names, files_per_pass or FILES_PER_BATCH):
        for name, error in isolate_failures(batch, clean_batch).items():
            outcomes[name] = FileOutcome(name, "failed", error=error)
    _log_totals(
        len(outcomes), sum(outcome.status == "failed" for outcome in outcomes.values())
    )
    return list(outcomes.values())


def clean_listed_files(
    listing_df: DataFrame,
    raw: FileSource,
    cleaned: FileFolder,
    since: datetime | None = None,
    skip_rules: Collection[str] = (),
    files_per_pass: int | None = None,
) -> list[FileOutcome]:
    """Clean the listed raw CSV files. Files with cleaned output in the listing or in ``cleaned`` are ``skipped``.

    A failed file has no cleaned output, so the next run retries it. If ``since`` is set, older files are ignored.
    """
    decisions = sorted(
        select_raw_files(
            listing_df.unionByName(cleaned.listing("cleaned")), since
        ).collect()
    )
    skipped = [
        FileOutcome(row.file_name, "skipped")
        for row in decisions
        if row.decision == "already_cleaned"
    ]
    selected = [row.file_name for row in decisions if row.decision == "selected"]
    return skipped + clean_files(raw, selected, cleaned, skip_rules, files_per_pass)


def clean_csv_texts(
    files_df: DataFrame, output_dir: str, skip_rules: Collection[str] = ()
) -> DataFrame:
    """Clean small CSV files, each with its own header, and return one row per file with its status and counts.

    Rows from all readable files are written to a single ``cleaned_rows`` table with their ``file_id``, to avoid
    creating many small output files. The returned report is saved as ``file_report``.
    """
    with bounded_task_conf(files_df):
        parsed_df = csv_text.parse_files(files_df)
        records_df = csv_text.explode_file_records(parsed_df).selectExpr(
            "* EXCEPT (record_no)", "CAST(record_no AS BIGINT) AS row_id"
        )
        cleaned_df = save_table(
            cleaning.clean(records_df, skip_rules), output_dir, "cleaned_rows"
        )

    count_exprs = {
        "rows_out": "count(*)",
        "restaurants": "count(DISTINCT camis)",
        "graded": "count(grade)",
    }
    file_stats_df = cleaned_df.groupBy("file_id").agg(
        *aliased_columns(
            **count_exprs,
            first_date="min(inspection_date)",
            last_date="max(inspection_date)",
        )
    )
    report_df = (
        parsed_df.selectExpr(
            "file_id",
            "file_name",
            "fault",
            "CAST(array_size(records) AS BIGINT) AS rows_in",
        )
        .join(file_stats_df, "file_id", "left")
        .selectExpr(
            "file_id",
            "file_name",
            "IF(fault IS NULL, 'success', 'failed') AS status",
            "rows_in",
            *(
                f"IF(fault IS NULL, coalesce({name}, 0), NULL) AS {name}"
                for name in count_exprs
            ),
            "first_date",
            "last_date",
            "fault AS error",
        )
    )
    saved_report_df = save_table(report_df, output_dir, "file_report")
    _log_totals(*saved_report_df.selectExpr("count(*)", "count(error)").first())
    return saved_report_df


def quarantine_rows(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Split raw rows, values unchanged, into ``rows/outcome=accepted`` and ``rows/outcome=quarantined``.

    One write fills both, so each row lands in exactly one. Returns the quarantined rows with their reasons.
    """
    validated_df = cleaning.explain_invalid(
        repartition_if_needed(raw_df, "row_id")
    ).selectExpr("*", "IF(reason IS NULL, 'accepted', 'quarantined') AS outcome")
    path = f"{output_dir}/rows"
    validated_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("outcome").parquet(path)
    return (
        raw_df.sparkSession.read.schema(validated_df.schema)
        .parquet(path)
        .filter("outcome = 'quarantined'")
        .drop("outcome")
    )
