"""Tests for approximate queries and models, validated against exact counts, brute force or holdout accuracy."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from platewatch.analytics import models, reviews, sketches
from platewatch.plans import (
    audits,
    dashboard,
    dashboard_sql,
    history,
    regions,
    regions_sql,
    spatial,
)
from platewatch.plans.shared_sql import (
    DATED_SCORED_VISITS,
    IN_MAP_BOUNDS,
    SCORED_VISITS,
    build_select_list,
    shown,
)
from platewatch.sources.tables import table_path
from tests.comparison import run_sql
from tests.samples import make_df, make_store_tables, collect_sorted_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_tolerance_and_sketches_merge(
    spark, data_dir, tmp_path
):
    estimates = {
        (row.boro, row.month): row
        for row in regions.approx_restaurants_inspected(
            spark, data_dir, str(tmp_path)
        ).collect()
    }
    exact_counts = run_sql(
        data_dir, regions_sql.EXACT_RESTAURANTS_INSPECTED
    ).to_pylist()
    assert len(estimates) == len(exact_counts)
    for expected in exact_counts:
        estimate = estimates[expected["boro"], expected["month"]]
        assert estimate.inspections == expected["inspections"]
        assert estimate.restaurants == pytest.approx(
            expected["restaurants"], rel=0.05, abs=2
        )
    borough_df = spark.read.parquet(
        table_path(str(tmp_path), "restaurant_sketches")
    ).where("boro = 'Midholm'")
    assert (
        estimates["Midholm", "(all)"]
        in sketches.estimate_distinct_restaurants(borough_df).collect()
    )


def assert_frequency_estimates(estimates, pdf: pd.DataFrame) -> None:
    exact_counts = Counter(
        (field, value) for field in pdf for value in pdf[field].dropna()
    )
    assert {item for item, n in exact_counts.items() if n >= 0.01 * len(pdf)} <= {
        (row.field, row.value) for row in estimates
    }
    for field, value, estimate, total in estimates:
        assert total == len(pdf)
        assert (
            exact_counts[field, value]
            >= 0.005 * total
            >= abs(estimate - exact_counts[field, value])
        )


def test_frequent_raw_values_are_within_tolerance(spark, data_dir):
    raw_pdf = run_sql(
        data_dir, f"SELECT {', '.join(sketches.PROFILED_FIELDS)} FROM raw_inspections"
    ).to_pandas()
    assert_frequency_estimates(
        audits.approx_frequent_values(spark, data_dir).collect(), raw_pdf
    )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = """CASE WHEN id < 2000 THEN 'edge' WHEN id < 2999 THEN 'rare'
        WHEN id % 3 = 0 THEN 'hot' WHEN id % 5 > 0 THEN string(id) END"""
    df = spark.range(0, 200_000, 1, 7).selectExpr(f"{value_expr} AS v")
    assert_frequency_estimates(
        sketches.find_frequent_values(df, ["v"]).collect(), df.toArrow().to_pandas()
    )


def test_adjusted_means_match_ridge_regression(spark, data_dir):
    factors_sql = f"{build_select_list(shown, ('nta', 'inspection_type'))}, {shown('cuisine_description')} AS cuisine"
    pdf = run_sql(
        data_dir, f"SELECT {factors_sql}, score::DOUBLE AS score FROM {SCORED_VISITS}"
    ).to_pandas()
    actual = regions.adjusted_area_strictness(spark, data_dir).collect()
    design = np.column_stack([pdf[row.factor] == row.level for row in actual]).astype(
        float
    )
    assert (design.sum(axis=1) == 3).all()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(actual)),
        design.T @ (pdf.score - pdf.score.mean()),
    )
    assert [row.adjusted_mean for row in actual] == pytest.approx(
        pdf.score.mean() + effects
    )
    assert [row.raw_mean for row in actual] == pytest.approx(
        design.T @ pdf.score / design.sum(axis=0)
    )
    assert [row.inspections for row in actual] == design.sum(axis=0).tolist()


def test_map_sample_is_stratified_subset_of_map_points(spark, data_dir):
    candidates = run_sql(
        data_dir,
        f"SELECT camis, latitude, longitude, grade FROM ({dashboard_sql.LATEST_GRADE_MAP})",
    ).to_pylist()
    sample = [
        row.asDict()
        for row in dashboard.map_point_sample(spark, data_dir, size=40).collect()
    ]
    assert len({row["camis"] for row in sample}) == len(sample) == 40
    assert all(row in candidates for row in sample)
    sample_counts = Counter(row["grade"] for row in sample)
    assert all(
        abs(sample_counts[grade] - 40 * n / len(candidates)) < 1
        for grade, n in Counter(row["grade"] for row in candidates).items()
    )


def test_clusters_are_compact_and_have_correct_aggregates(spark, data_dir):
    locations_sql = f"""SELECT camis, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude,
            sum(score)::DOUBLE AS points, count(score) AS n
        FROM restaurants LEFT JOIN inspections USING (camis) WHERE {IN_MAP_BOUNDS} GROUP BY ALL"""
    clusters_pdf = (
        spatial.restaurant_location_clusters(spark, data_dir).toArrow().to_pandas()
    )
    joined_pdf = (
        run_sql(data_dir, locations_sql)
        .to_pandas()
        .merge(clusters_pdf, on="camis", how="outer", validate="1:1")
    )
    assert set(joined_pdf.cluster) == set(range(20))
    points, centroids = (
        joined_pdf[[f"{prefix}latitude", f"{prefix}longitude"]].to_numpy()
        * (111195, 84300)
        for prefix in ("", "centre_")
    )
    min_distances = np.linalg.norm(
        points[:, None] - np.unique(centroids, axis=0), axis=2
    ).min(axis=1)
    assert np.linalg.norm(points - centroids, axis=1) == pytest.approx(
        min_distances, abs=0.01
    )
    assert ((points - centroids) ** 2).sum() <= 0.06 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    for _, members in joined_pdf.groupby("cluster"):
        assert np.linalg.norm((points - centroids)[members.index].mean(axis=0)) <= 50
        assert set(members.cluster_size) == {len(members)}
        expected_mean = (
            members.points.sum() / members.n.sum() if members.n.any() else np.nan
        )
        assert members.cluster_avg_score.to_numpy() == pytest.approx(
            expected_mean, nan_ok=True
        )


def test_boroughs_are_imputed_from_coordinates(spark, sample_dir):
    rows = spatial.impute_missing_borough(spark, sample_dir).collect()
    assert (
        len(rows)
        == run_sql(sample_dir, f"FROM restaurants WHERE {IN_MAP_BOUNDS}").num_rows
    )
    assert (
        np.mean(
            [row.predicted_boro == row.known_boro for row in rows if row.known_boro]
        )
        >= 0.93
    )
    assert {row.predicted_boro for row in rows} <= {row.known_boro for row in rows} - {
        None
    }
    assert all(
        row.filled_boro == (row.known_boro or row.predicted_boro) for row in rows
    )


def test_borough_imputation_excludes_self_from_neighbours(spark):
    locations = [
        ("1", " west", "40.4", "-74.3"),
        ("2", "East", "41.0", "-73.7"),
        ("3", " ", "41.0", "-73.7"),
        ("4", "Off", "50", "0"),
    ]
    df = make_df(
        spark,
        "camis string, boro string, latitude decimal(10,7), longitude decimal(10,7)",
        [
            (camis, boro, Decimal(latitude), Decimal(longitude))
            for camis, boro, latitude, longitude in locations
        ],
    )
    assert collect_sorted_rows(models.impute_boroughs(df)) == [
        ("1", "WEST", "EAST", "WEST"),
        ("2", "EAST", "WEST", "EAST"),
        ("3", None, "EAST", "EAST"),
    ]
    assert collect_sorted_rows(models.impute_boroughs(df.where("camis = '3'"))) == [
        ("3", None, None, None)
    ]


def test_risk_predictions_meet_auc_and_calibration_thresholds_on_holdout(
    spark, sample_dir
):
    predictions_df = history.predict_missed_a_grade(spark, sample_dir)
    pdf = predictions_df.toArrow().to_pandas()
    holdout = run_sql(
        sample_dir,
        f"SELECT id, score >= 14 AS missed FROM {DATED_SCORED_VISITS} WHERE inspection_date >= '2023-07-01'",
    )
    assert sorted(zip(pdf.inspection_id, pdf.missed_a, strict=True)) == sorted(
        tuple(row.values()) for row in holdout.to_pylist()
    )
    pairwise_diffs = (
        pdf.probability[pdf.missed_a].to_numpy()[:, None]
        - pdf.probability[~pdf.missed_a].to_numpy()
    )
    auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    assert auc >= 0.68
    assert pdf.probability.mean() == pytest.approx(pdf.missed_a.mean(), abs=0.08)
    assert models.evaluate_risk_predictions(
        predictions_df
    ).first().auc == pytest.approx(auc, abs=1e-3)


def test_risk_features_do_not_leak_same_day_scores(spark):
    def build_features(score):
        inspections = [
            (1, date(2023, 1, 1), 30),
            (2, date(2024, 1, 1), score),
            (3, date(2024, 1, 1), 5),
            (4, date(2024, 2, 1), 5),
        ]
        rows = [
            {"id": i, "camis": "1", "inspection_date": day, "score": row_score}
            for i, day, row_score in inspections
        ]
        return collect_sorted_rows(
            models.build_risk_features(
                make_store_tables(spark, restaurants=[{"camis": "1"}], inspections=rows)
            ).drop("missed_a")
        )

    assert [
        a == b for a, b in zip(build_features(0), build_features(90), strict=True)
    ] == [True, True, True, False]


def test_risk_probabilities_are_valid_without_training_data(spark, awkward_dir):
    predictions_df = history.predict_missed_a_grade(
        spark, awkward_dir, held_out_from=date(1800, 1, 1)
    )
    assert collect_sorted_rows(
        predictions_df,
        "count(*) > 0",
        "count_if(probability BETWEEN 0 AND 1) = count(*)",
    ) == [(True, True)]


def test_correlates_scores_with_ratings(spark):
    tables = make_store_tables(
        spark,
        restaurants=[
            {"camis": camis, "boro": boro}
            for camis, boro in (("1", "A"), ("2", " A"), ("3", None), ("4", "A"))
        ],
        inspections=[
            {"camis": camis, "score": score}
            for camis, score in (("1", 0), ("2", 5), ("2", 15), ("3", 20), ("4", 9))
        ],
    )
    ratings_df = make_df(
        spark,
        "camis string, rating double",
        [
            ("1", 5),
            ("2", 3),
            ("2", 5),
            ("3", 3),
            ("4", None),
            ("4", float("nan")),
            ("9", 1),
        ],
    )
    assert collect_sorted_rows(
        reviews.correlate_scores_with_ratings(tables, ratings_df)
    ) == [
        pytest.approx(("(all)", 3, 4, 10, 4, -1, -0.1)),
        pytest.approx(("A", 2, 3, 5, 4.5, -1, -0.1)),
        ("Unknown", 1, 1, 20, 3, None, None),
    ]


@pytest.mark.parametrize(
    "query",
    [
        regions.approx_restaurants_inspected,
        regions.adjusted_area_strictness,
        audits.approx_frequent_values,
        dashboard.map_point_sample,
        spatial.restaurant_location_clusters,
        spatial.impute_missing_borough,
        history.predict_missed_a_grade,
    ],
)
def test_queries_return_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
