"""Incrementally maintained dashboard aggregates. Per-batch cost scales with batch size, not with total history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, DoubleType, LongType, ShortType

from platewatch.analytics.dashboard import add_violation_descriptions
from platewatch.functions.dates import month_start, visit_month
from platewatch.functions.grades import is_known_grade, normalize_grade
from platewatch.functions.numbers import rounded_ratio
from platewatch.functions.sql import all_not_null, aliased_columns
from platewatch.functions.text import label
from platewatch.operators.skew import last_per_key
from platewatch.schemas import FILE_ORDER_COLUMNS, INSPECTION_KEY, build_schema
from platewatch.streaming.runner import run_available_now
from platewatch.streaming.tables import BatchTable, SnapshotTable, UpsertTable


def register_new_keys(
    batch_df: DataFrame,
    batch_id: int,
    ledger_dir: str,
    keys: Sequence[str],
    **agg_exprs: str,
) -> DataFrame:
    """Record and return the keys not seen in earlier batches, with ``agg_exprs`` computed over this batch's rows.

    Rows with a null in any key column are dropped. New keys are stored under the batch ID, clustered by month. The
    lookup reads only earlier batches and this batch's months, so retries are idempotent and cost scales with the batch.
    """
    valid_df = batch_df.filter(all_not_null(keys)).selectExpr(
        "*", f"{visit_month('inspection_date')} AS visit_month"
    )
    batch_keys = valid_df.groupBy(*keys, "visit_month").agg(
        *aliased_columns(n_rows="count(*)", **agg_exprs)
    )
    ledger = BatchTable(batch_df.sparkSession, ledger_dir, batch_keys.schema)
    months = valid_df.selectExpr("collect_set(visit_month)").first()[0]
    seen_keys = ledger.read(before=batch_id).filter(col("visit_month").isin(months))
    new_keys = batch_keys.join(seen_keys, list(keys), "left_anti")
    return ledger.write(
        new_keys.hint("rebalance", "visit_month").sortWithinPartitions("visit_month"),
        batch_id,
    )


class MonthlyScores:
    """Maintains the average score per borough and month, using only the first cleaned row of each inspection."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._progress_dir = f"{output_dir}/progress"
        self._ledger_dir = f"{output_dir}/visits"
        schema = build_schema(
            ("boro", "month", "inspections", "avg_score", "points"),
            month=DateType(),
            inspections=LongType(),
            avg_score=DoubleType(),
            points=LongType(),
        )
        self.table = SnapshotTable(spark, f"{output_dir}/monthly_scores", schema)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        first_row_expr = f"min(struct({', '.join(FILE_ORDER_COLUMNS)}, score, boro))"
        new_inspections = register_new_keys(
            batch_df, batch_id, self._ledger_dir, INSPECTION_KEY, opening=first_row_expr
        )
        increments = new_inspections.filter("opening.score IS NOT NULL").select(
            *aliased_columns(
                boro=label("opening.boro"),
                month=month_start("inspection_date"),
                inspections="1L",
                points="opening.score",
            )
        )
        totals = (
            self.table.read(before=batch_id)
            .drop("avg_score")
            .unionByName(increments)
            .groupBy("boro", "month")
            .agg(*aliased_columns(inspections="sum(inspections)", points="sum(points)"))
        )
        self.table.write(
            totals.selectExpr(
                "*", f"{rounded_ratio('points', 'inspections')} AS avg_score"
            ),
            batch_id,
        )

    def run(self, stream_df: DataFrame) -> None:
        """Process the available files, which must arrive complete and in file name order."""
        run_available_now(
            stream_df.select(*INSPECTION_KEY, *FILE_ORDER_COLUMNS, "score", "boro"),
            self._progress_dir,
            self._add,
        )


class ViolationCounts:
    """Counts distinct citations per violation code in cleaned rows, adding descriptions from the lookup table."""

    def __init__(self, violations: DataFrame, output_dir: str) -> None:
        self._violations = violations
        self._progress_dir = f"{output_dir}/progress"
        self._ledger_dir = f"{output_dir}/citations"
        schema = build_schema(
            (
                "violation_code",
                "description",
                "critical_flag",
                "citations",
                "first_date",
                "last_date",
            ),
            citations=LongType(),
            first_date=DateType(),
            last_date=DateType(),
        )
        self.table = SnapshotTable(
            violations.sparkSession, f"{output_dir}/violation_counts", schema
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        new_citations = register_new_keys(
            batch_df, batch_id, self._ledger_dir, batch_df.columns
        )
        increments = new_citations.select(
            "violation_code",
            *aliased_columns(
                citations="1L",
                first_date="inspection_date",
                last_date="inspection_date",
            ),
        )
        totals = (
            self.table.read(before=batch_id)
            .select(*increments.columns)
            .union(increments)
            .groupBy("violation_code")
            .agg(
                *aliased_columns(
                    citations="sum(citations)",
                    first_date="min(first_date)",
                    last_date="max(last_date)",
                )
            )
        )
        self.table.write(add_violation_descriptions(totals, self._violations), batch_id)

    def run(self, stream_df: DataFrame) -> None:
        """Process the available rows, which may arrive in any order."""
        run_available_now(
            stream_df.select(*INSPECTION_KEY, "violation_code"),
            self._progress_dir,
            self._add,
        )


class LatestGrades:
    """Maintains the latest graded inspection per permit. Late arrivals are counted but never overwrite newer ones."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._progress_dir = f"{output_dir}/progress"
        schema = build_schema(
            (
                "camis",
                "inspection_id",
                "grade",
                "score",
                "inspection_date",
                "graded_inspections",
            ),
            inspection_id=LongType(),
            score=ShortType(),
            inspection_date=DateType(),
            graded_inspections=LongType(),
        )
        self.table = UpsertTable(
            spark, f"{output_dir}/latest_grades", schema, ["camis"]
        )

    def run(self, inspections: DataFrame) -> None:
        """Process the available inspections, which may arrive in any order."""
        graded_df = inspections.filter(is_known_grade("grade")).selectExpr(
            "camis",
            "id AS inspection_id",
            f"{normalize_grade('grade')} AS grade",
            "score",
            "inspection_date",
        )
        latest_df = last_per_key(
            graded_df,
            ["camis"],
            ["inspection_date", "inspection_id"],
            graded_inspections="count(*)",
        )
        run_available_now(latest_df, self._progress_dir, self.table.upsert)
