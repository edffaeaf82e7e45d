"""Save everything that the dashboard shows for one selection."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from platewatch.analytics import cuisines
from platewatch.analytics.dashboard import Dashboard
from platewatch.runtime import run_concurrently
from platewatch.sources.tables import save_table


def publish_dashboard(dashboard: Dashboard, output_dir: str) -> dict[str, DataFrame]:
    """Write each panel as a table named after it, and return the saved panels by name. The store is only read."""
    spark = dashboard.tables.inspections.sparkSession

    def save(panel: Callable[[], DataFrame]) -> tuple[str, DataFrame]:
        return panel.__name__, save_table(panel(), output_dir, panel.__name__)

    def save_all(*panels: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        return dict(
            run_concurrently(spark, *(partial(save, panel) for panel in panels))
        )

    def save_charts() -> dict[str, DataFrame]:
        shared = dashboard.sharing_totals()
        return save_all(
            shared.grade_distribution,
            shared.monthly_score_trend,
            shared.score_by_borough,
            shared.score_by_cuisine,
        )

    others = (
        dashboard.summary_metrics,
        dashboard.borough_list,
        dashboard.top_violations,
        dashboard.map_points,
    )
    charts, rest = run_concurrently(spark, save_charts, partial(save_all, *others))
    return charts | rest


def publish_cuisine_dashboards(
    dashboard: Dashboard, output_dir: str
) -> dict[str, DataFrame]:
    """Write the panels, the map points and the list of choices by ``cuisine``, and return the saved tables by name.

    Each table is clustered by cuisine, so that a reader of one cuisine skips the others.
    """
    spark = dashboard.tables.inspections.sparkSession
    panels = {
        **cuisines.build_score_panels(dashboard),
        "top_violations": cuisines.top_violations(dashboard),
        "map_points": dashboard.map_points(),
        "cuisine_list": dashboard.cuisine_list(),
    }

    def save(name: str) -> tuple[str, DataFrame]:
        clustered = (
            panels[name].hint("rebalance", "cuisine").sortWithinPartitions("cuisine")
        )
        return name, save_table(clustered, output_dir, name)

    return dict(run_concurrently(spark, *(partial(save, name) for name in panels)))
