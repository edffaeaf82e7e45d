"""Panel queries for the hosted and local dashboard variants."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from platewatch.analytics.totals import (
    SCORED,
    aggregate_by_restaurant,
    aggregate_totals_by,
)
from platewatch.functions.dates import month_start
from platewatch.functions.geo import IN_MAP_BOX
from platewatch.functions.grades import AWARDED_GRADES, is_known_grade, normalize_grade
from platewatch.functions.numbers import rounded_ratio
from platewatch.functions.sql import literal, aliased_columns
from platewatch.functions.text import UNKNOWN, trim_to_null, short_label
from platewatch.operators.filters import filter_isin
from platewatch.operators.sampling import stratified_sample
from platewatch.operators.skew import last_per_key, salted_join
from platewatch.runtime import materialize
from platewatch.sources.tables import StoreTables

TOP_VIOLATIONS = 10
TOP_CUISINES = 25
MIN_CUISINE_INSPECTIONS = 20
MAP_POINTS = 8000

# Bar colours by severity, with a fallback for any other flag.
SEVERITY_COLOURS = {"Critical": "#e74c3c", "Not Critical": "#3498db"}
NEUTRAL_COLOUR = "#95a5a6"


@dataclass(frozen=True)
class Selection:
    """Filter values. An empty list matches everything; if either date bound is missing, all dated inspections match."""

    boroughs: Sequence[str] = ()
    start: date | None = None
    end: date | None = None
    map_grades: Sequence[str] = AWARDED_GRADES
    cuisines: Sequence[str] = ()

    @property
    def in_date_range(self) -> str:
        if self.start is None or self.end is None:
            return "inspection_date IS NOT NULL"
        return f"inspection_date >= {literal(self.start)} AND inspection_date <= {literal(self.end)}"


@dataclass(frozen=True)
class DashboardVariant:
    """Settings for how a dashboard handles legacy data from earlier loads.

    When ``tidies`` is true, text is trimmed, blanks become null, defaults are applied and only known grades are
    counted (case-insensitively). Otherwise, values are shown as stored.
    """

    name: str
    tidies: bool
    undated_is_newest: bool
    label_length: int

    def text(self, column: str, default: str | None = None) -> str:
        if not self.tidies:
            return column
        return (
            trim_to_null(column)
            if default is None
            else f"coalesce({trim_to_null(column)}, {literal(default)})"
        )

    @property
    def cuisine(self) -> str:
        return self.text("cuisine_description", "Other")

    @property
    def grade(self) -> str:
        return f"nullif({normalize_grade('grade')}, '')" if self.tidies else "grade"

    @property
    def is_graded(self) -> str:
        return is_known_grade("grade") if self.tidies else "grade != ''"


HOSTED = DashboardVariant(
    "hosted", tidies=True, undated_is_newest=False, label_length=60
)
LOCAL = DashboardVariant("local", tidies=False, undated_is_newest=True, label_length=55)


def add_violation_descriptions(
    counts_df: DataFrame, violations_df: DataFrame, variant: DashboardVariant = HOSTED
) -> DataFrame:
    """Add ``description`` and ``critical_flag`` to per-code counts. A missing description falls back to the code."""
    return counts_df.join(violations_df, "violation_code", "left").select(
        "violation_code",
        *aliased_columns(
            description=f"coalesce({variant.text('violation_description')}, violation_code)",
            critical_flag=variant.text("critical_flag", UNKNOWN),
        ),
        *(name for name in counts_df.columns if name != "violation_code"),
    )


def average_scores(totals_df: DataFrame, dimension: str, *group_cols: str) -> DataFrame:
    """Return ``avg_score`` and the count of scored ``inspections`` for each non-null dimension value with scores."""
    agg_cols = aliased_columns(
        avg_score=rounded_ratio("sum(points)", "sum(scored)"), inspections="sum(scored)"
    )
    return (
        totals_df.filter(f"scored > 0 AND {dimension} IS NOT NULL")
        .groupBy(*group_cols, dimension)
        .agg(*agg_cols)
    )


def _add_row_number(
    panel_df: DataFrame, order_by: str, output_col: str = "position"
) -> DataFrame:
    """Number a panel's rows in display order. The window is unpartitioned, so the panel should be small."""
    return panel_df.selectExpr(
        "*", f"row_number() OVER (ORDER BY {order_by}) AS {output_col}"
    )


@dataclass(frozen=True)
class Dashboard:
    """Dashboard panels for one set of filters.

    The borough filter does not apply to the borough and cuisine comparisons. The cuisine filter applies to every
    chart and to the map. Summary metrics and filter options are never filtered.
    """

    tables: StoreTables
    selection: Selection = Selection()
    edition: DashboardVariant = HOSTED
    shared_totals: DataFrame | None = None

    @property
    def restaurants(self) -> DataFrame:
        """Restaurants filtered to the selected cuisines."""
        return filter_isin(
            self.tables.restaurants, self.edition.cuisine, self.selection.cuisines
        )

    def sharing_totals(self) -> Dashboard:
        """Return a copy whose grade, month, borough and cuisine panels share totals materialized in one pass."""
        totals_df = aggregate_totals_by(
            self._totals("grade", "month"), "boro", "cuisine", "grade", "month"
        )
        return replace(self, shared_totals=materialize(totals_df))

    def _totals(self, *dimensions: str, only: str = "true") -> DataFrame:
        """Return totals in the date range by ``boro``, ``cuisine`` and ``dimensions``.

        ``only`` is a SQL predicate that skips unneeded rows. Shared totals, if set, are returned as is.
        """
        if self.shared_totals is not None:
            return self.shared_totals
        variant = self.edition
        dimension_exprs = {
            "grade": f"IF({variant.is_graded}, {variant.grade}, NULL)",
            "month": month_start("inspection_date"),
        }
        return aggregate_by_restaurant(
            self.tables.inspections.filter(
                f"{self.selection.in_date_range} AND {only}"
            ),
            self.restaurants.select(
                "camis",
                *aliased_columns(
                    boro=variant.text("boro"),
                    cuisine=variant.text("cuisine_description"),
                ),
            ),
            **{name: dimension_exprs[name] for name in dimensions},
        )

    def _in_boroughs(self, df: DataFrame) -> DataFrame:
        return filter_isin(df, self.edition.text("boro"), self.selection.boroughs)

    def summary_metrics(self) -> DataFrame:
        """Return one row of summary metrics for the whole store."""
        grade_expr = self.edition.grade
        metrics_df = self.tables.inspections.agg(
            *aliased_columns(
                total_inspections="count(*)",
                earliest_date="min(inspection_date)",
                latest_date="max(inspection_date)",
                last_updated="max(record_date)",
                pct_grade_a=rounded_ratio(
                    f"100 * count_if({grade_expr} = 'A')", f"count({grade_expr})"
                ),
            )
        )
        restaurant_count = (
            self.tables.restaurants.selectExpr("count(DISTINCT camis)")
            .scalar()
            .alias("total_restaurants")
        )
        return metrics_df.select(
            restaurant_count,
            "*",
            *aliased_columns(
                pct_label="coalesce(concat(CAST(pct_grade_a AS STRING), '%'), 'N/A')"
            ),
        )

    def borough_list(self) -> DataFrame:
        """Return the options for the borough filter."""
        boroughs_df = self.tables.restaurants.select(
            *aliased_columns(boro=self.edition.text("boro"))
        )
        return _add_row_number(
            boroughs_df.filter("boro IS NOT NULL").distinct(), "boro"
        )

    def cuisine_list(self) -> DataFrame:
        """Return the options for the cuisine filter."""
        cuisines_df = self.tables.restaurants.select(
            *aliased_columns(cuisine=self.edition.cuisine)
        )
        return _add_row_number(
            cuisines_df.filter("cuisine IS NOT NULL").distinct(), "cuisine"
        )

    def grade_distribution(self) -> DataFrame:
        """Return the inspection count and share per grade, most frequent first."""
        totals_df = self._in_boroughs(
            self._totals("grade", only="grade IS NOT NULL")
        ).filter("grade IS NOT NULL")
        counts_df = totals_df.groupBy("grade").agg(
            *aliased_columns(inspections="sum(visits)")
        )
        return _add_row_number(
            counts_df.selectExpr(
                "*", "inspections / sum(inspections) OVER () AS share"
            ),
            "inspections DESC, grade",
        )

    def score_by_borough(self) -> DataFrame:
        """Return the average score per borough, best (lowest) first."""
        totals_df = self._totals(only=SCORED).filter("boro != ''")
        return _add_row_number(average_scores(totals_df, "boro"), "avg_score, boro")

    def monthly_score_trend(self) -> DataFrame:
        """Return the average score for each month that has scored inspections."""
        totals_df = self._in_boroughs(self._totals("month", only=SCORED))
        return average_scores(totals_df, "month").orderBy("month")

    def score_by_cuisine(
        self, min_inspections: int = MIN_CUISINE_INSPECTIONS, top_n: int = TOP_CUISINES
    ) -> DataFrame:
        """Return the cuisines with the worst average scores, among those with at least ``min_inspections`` scores."""
        averages_df = average_scores(self._totals(only=SCORED), "cuisine")
        worst_df = (
            averages_df.filter(f"inspections >= {min_inspections:d}")
            .orderBy(desc("avg_score"), "cuisine")
            .limit(top_n)
        )
        return _add_row_number(worst_df, "avg_score, cuisine", "chart_position")

    def top_violations(self, top_n: int = TOP_VIOLATIONS) -> DataFrame:
        """Return the most cited codes with chart labels and colours. The local variant counts nulls as one code."""
        restaurants_df = self._in_boroughs(self.restaurants).select("camis")
        in_range_df = self.tables.inspections.filter(self.selection.in_date_range)
        inspection_ids_df = salted_join(
            in_range_df, restaurants_df, ["camis"], row_key="id", how="left_semi"
        ).selectExpr("id AS inspection_id")
        links_df = (
            self.tables.links.filter("violation_code IS NOT NULL")
            if self.edition.tidies
            else self.tables.links
        )
        counts_df = (
            salted_join(
                links_df,
                inspection_ids_df,
                ["inspection_id"],
                row_key="id",
                how="left_semi",
            )
            .groupBy("violation_code")
            .agg(*aliased_columns(citations="count(*)"))
            .orderBy(desc("citations"), asc_nulls_last("violation_code"))
            .limit(top_n)
        )
        colour_cases = " ".join(
            f"WHEN '{flag}' THEN '{colour}'"
            for flag, colour in SEVERITY_COLOURS.items()
        )
        chart_cols = aliased_columns(
            short_label=short_label("description", self.edition.label_length),
            colour=f"CASE critical_flag {colour_cases} ELSE '{NEUTRAL_COLOUR}' END",
        )
        enriched_df = add_violation_descriptions(
            counts_df, self.tables.violations, self.edition
        ).select("*", *chart_cols)
        return _add_row_number(enriched_df, "citations DESC, violation_code NULLS LAST")

    def map_points(self) -> DataFrame:
        """Return restaurants within the map bounds with their latest graded inspection, ignoring the date range.

        The grade filter is applied after selecting the latest inspection, so a superseded grade is never shown.
        """
        variant = self.edition
        graded_df = self.tables.inspections.filter(variant.is_graded).selectExpr(
            "camis", "id", f"{variant.grade} AS grade", "score", "inspection_date"
        )
        null_ordering = ["inspection_date IS NULL"] if variant.undated_is_newest else []
        latest_df = last_per_key(
            graded_df, ["camis"], [*null_ordering, "inspection_date", "id"]
        )
        in_bounds_df = self._in_boroughs(self.restaurants.filter(IN_MAP_BOX))
        return in_bounds_df.join(
            filter_isin(latest_df, "grade", self.selection.map_grades), "camis"
        ).select(
            "camis",
            *aliased_columns(
                dba=variant.text("dba", UNKNOWN),
                boro=variant.text("boro", UNKNOWN),
                cuisine=variant.cuisine,
            ),
            "latitude",
            "longitude",
            "grade",
            "score",
            "inspection_date",
        )

    def map_sample(self, sample_size: int = MAP_POINTS) -> DataFrame:
        """Return a sample of map points, stratified by grade and small enough for a browser to render."""
        return stratified_sample(self.map_points(), "grade", "camis", sample_size)
