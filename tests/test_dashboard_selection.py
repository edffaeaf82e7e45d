"""Tests for dashboard filters and the differences between the two dashboard editions."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from platewatch.analytics.dashboard import LOCAL, Dashboard, Selection
from platewatch.analytics.regions import quarterly_scores
from platewatch.functions.sql import column_map
from platewatch.jobs.publish import publish_cuisine_dashboards, publish_dashboard
from tests.samples import make_store_tables, collect_sorted_rows

MAY, JUNE = date(2024, 5, 31), date(2024, 6, 1)


@pytest.fixture
def tables(spark):
    defaults = {
        "latitude": Decimal("40.4"),
        "longitude": Decimal("-73.7"),
        "cuisine_description": "Pizza",
    }
    inspections = [
        ("1", MAY, "A"),
        ("1", JUNE, "Z"),
        ("1", None, "B"),
        ("2", MAY, " a "),
        ("3", JUNE, ""),
        ("3", JUNE, None),
    ]
    return make_store_tables(
        spark,
        restaurants=[
            {"camis": camis, "boro": boro, **defaults}
            for camis, boro in (("1", "O'Hara"), ("2", " O'Hara "), ("3", None))
        ],
        inspections=[
            {
                "id": i,
                "camis": camis,
                "inspection_date": day,
                "grade": grade,
                "score": i,
            }
            for i, (camis, day, grade) in enumerate(inspections)
        ],
    )


def test_grade_a_rate_depends_on_edition(tables):
    assert Dashboard(tables).summary_metrics().first().pct_label == "50.0%"
    assert (
        Dashboard(tables, edition=LOCAL).summary_metrics().first().pct_label == "20.0%"
    )


@pytest.mark.parametrize(
    "selection, expected",
    [
        (Selection(), [("A", 2), ("Z", 1)]),
        (Selection(start=JUNE), [("A", 2), ("Z", 1)]),
        (Selection(start=MAY, end=MAY, boroughs=["O'Hara"]), [("A", 2)]),
        (Selection(boroughs=["o'hara"]), []),
    ],
)
def test_panels_filter_by_borough_and_date(tables, selection, expected):
    assert (
        collect_sorted_rows(
            Dashboard(tables, selection).grade_distribution(), "grade", "inspections"
        )
        == expected
    )


def test_map_filters_after_selecting_latest_grade(tables):
    assert collect_sorted_rows(Dashboard(tables).map_points(), "camis", "grade") == [
        ("2", "A")
    ]
    assert collect_sorted_rows(
        Dashboard(tables, Selection(map_grades=())).map_points(), "camis", "grade"
    ) == [("1", "Z"), ("2", "A")]
    assert collect_sorted_rows(
        Dashboard(tables, edition=LOCAL).map_points(), "camis", "grade"
    ) == [("1", "B")]


def test_score_by_cuisine_requires_min_inspections(tables):
    assert collect_sorted_rows(
        Dashboard(tables).score_by_cuisine(min_inspections=5)
    ) == [("Pizza", 2.6, 5, 1)]
    assert Dashboard(tables).score_by_cuisine(min_inspections=6).isEmpty()


def test_quarterly_scores_default_to_all_cuisines_and_inspection_types(tables):
    assert collect_sorted_rows(
        quarterly_scores(tables), "boro", "inspections", "restaurants"
    ) == [("O'Hara", 3, 2), ("Unknown", 2, 1)]
    assert quarterly_scores(tables, inspection_types=["Routine"]).isEmpty()


def test_published_panels_match_computed_panels_even_when_empty(
    spark, tables, tmp_path
):
    dashboard = Dashboard(tables, Selection(boroughs=["O'Hara"]))
    panels = publish_dashboard(dashboard, str(tmp_path))
    assert len(panels) == 8 and panels["top_violations"].isEmpty()
    for name in panels:
        published_df = spark.read.parquet(f"{tmp_path}/{name}.parquet")
        expected_df = getattr(dashboard, name)()
        assert (published_df.dtypes, collect_sorted_rows(published_df)) == (
            expected_df.dtypes,
            collect_sorted_rows(expected_df),
        )


@pytest.fixture
def two_cuisines(tables):
    tables.restaurants = tables.restaurants.withColumns(
        column_map(cuisine_description="IF(camis = '2', ' ', 'Pizza')")
    )
    return tables


@pytest.mark.parametrize(
    "cuisines, expected",
    [(["Other"], [("A", 1)]), (["Pizza", "Bakery"], [("A", 1), ("Z", 1)])],
)
def test_panels_filter_by_cuisine(two_cuisines, cuisines, expected):
    panel_df = Dashboard(
        two_cuisines, Selection(cuisines=cuisines)
    ).grade_distribution()
    assert collect_sorted_rows(panel_df, "grade", "inspections") == expected


def test_cuisine_filter_applies_to_published_panels_but_not_cuisine_list(
    two_cuisines, tmp_path
):
    panels = publish_cuisine_dashboards(
        Dashboard(two_cuisines, Selection(cuisines=["Other"])), str(tmp_path)
    )
    assert {path.stem for path in tmp_path.iterdir()} == set(panels)
    assert collect_sorted_rows(panels["grade_distribution"]) == [("Other", "A", 1)]
    assert collect_sorted_rows(panels["map_points"], "camis") == [("2",)]
    assert collect_sorted_rows(panels["cuisine_list"]) == [("Other", 1), ("Pizza", 2)]
    assert "description" in panels["top_violations"].columns
