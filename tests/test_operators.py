"""Tests comparing distributed operators with brute force, using low thresholds so small inputs cover every branch."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from platewatch.operators.components import connected_components
from platewatch.operators.date_windows import (
    date_windows,
    parse_window_file_names,
    uncovered_windows,
    window_name_for_date,
)
from platewatch.operators.kmeans import assign_clusters, fit_centres
from platewatch.operators.neighbours import nearest_neighbours, sum_within_radius
from platewatch.operators.ridge import fit_ridge_effects
from platewatch.operators.sampling import stratified_sample
from platewatch.operators.skew import (
    first_per_key,
    last_per_key,
    with_row_number,
    salted_join,
    with_lag,
)
from platewatch.runtime import materialize_as_table
from tests.comparison import get_physical_plan
from tests.samples import make_df, table, collect_sorted_rows


@pytest.fixture
def rng():
    return random.Random(7)


def test_first_and_last_per_key_return_whole_rows(spark):
    df = make_df(
        spark,
        "k string, a int, b int, v string",
        [("x", None, 2, None), ("x", 1, 1, "m"), ("x", 1, 2, "z"), (None, 0, 0, "n")],
    )
    assert collect_sorted_rows(first_per_key(df, ["k"], ["a", "b"], n="count(*)")) == [
        (None, 0, 0, "n", 1),
        ("x", None, 2, None, 3),
    ]
    assert collect_sorted_rows(last_per_key(df, ["k"], ["a", "b"]), "v") == [
        ("n",),
        ("z",),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rng, settings, how):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    facts_df = make_df(
        spark,
        "k int, id int",
        [(rng.choice([1] * 6 + [2, 3, 9, None, i]), i) for i in range(400)],
    )
    lookup_df = make_df(
        spark, "k long, v string", [(1, "a"), (1, "b"), (2, "c"), (4, "d"), (None, "e")]
    )
    salted_df = salted_join(facts_df, lookup_df, ["k"], "id", how, min_slice_rows=25)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "k", how)
    )


@pytest.mark.parametrize("block", [1, 16, 10**6])
def test_with_lag_matches_window_function(spark, rng, block):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(4)]
    rows = [
        (rng.choice("aaaabc"), rng.choice(days), row_id, rng.choice([None, row_id]))
        for row_id in rng.sample(range(-200, 200), 250)
    ]
    df = make_df(spark, "k string, day date, id long, v long", rows)
    expected_df = df.selectExpr("*", "lag(v) OVER (PARTITION BY k ORDER BY day, id)")
    assert collect_sorted_rows(
        with_lag(df, "k", "day", "id", "v", block)
    ) == collect_sorted_rows(expected_df)


def test_with_row_number_matches_window_function_across_partitions(
    spark, rng, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = make_df(
        spark,
        "g string, v int, id int",
        [
            (rng.choice("aaaaabc"), rng.choice([None, 1, 1, 1, 2]), i)
            for i in range(500)
        ],
    )
    numbered_df = with_row_number(df, "g", ["v IS NULL", "v", "id"], "place")
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        df, "row_number() OVER (PARTITION BY g ORDER BY v NULLS LAST, id)", "*"
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    numbered_df.filter("g = 'a'"), "spark_partition_id()"
                )
            )
        )
        > 3
    )


def test_connected_components_handles_chains_stars_and_cycles(spark, rng):
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((250, leaf) for leaf in range(200, 250)),
        (300, 300),
        (400, 401),
        (401, 400),
    ]
    members = {}
    for node, component in connected_components(
        make_df(spark, "a int, b int", edges)
    ).collect():
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        list(range(100)),
        list(range(200, 251)),
        [300],
        [400, 401],
    ]


def test_materialize_as_table_resets_plan_size_estimate(spark):
    df = spark.range(10)
    for _ in range(4):
        df = materialize_as_table(df.join(df, "id").join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**5


def squared_distance(a: tuple, b: tuple) -> int:
    """Return the squared distance between two points, with distance measured in units of 1e-7 metres."""
    return ((a[0] - b[0]) * 111195) ** 2 + ((a[1] - b[1]) * 84300) ** 2


@pytest.fixture
def points(rng):
    """Return nested Gaussian clusters, a grid with tied distances, a heavily duplicated point and boundary points."""
    blobs = [
        (round(rng.gauss(3e6, stddev)), round(rng.gauss(3e6, stddev)))
        for stddev in (30, 3000, 15000, 5e5)
        for _ in range(120)
    ]
    grid = [(10**6 + 5620 * y, 10**6 + 7413 * x) for y in range(8) for x in range(8)]
    return [
        *blobs,
        *grid,
        *[(3_008_993, 3 * 10**6)] * 60,
        (0, 0),
        (0, 8993),
        (8993, 0),
        (8994, 0),
        (6 * 10**6, 6 * 10**6),
    ]


@pytest.mark.parametrize("leaf_sites", [3, 1000])
def test_sum_within_radius_matches_brute_force(spark, points, leaf_sites):
    sites_df = make_df(
        spark,
        "y long, x long, n long",
        [(*site, n) for site, n in Counter(points).items()],
    )
    expected = sorted(
        (*site, sum(squared_distance(site, other) <= 10**18 for other in points))
        for site in set(points)
    )
    assert (
        collect_sorted_rows(sum_within_radius(sites_df, 100, ["n"], leaf_sites))
        == expected
    )


@pytest.mark.parametrize("count", [1, 4, None])
def test_nearest_neighbours_match_brute_force(spark, rng, points, settings, count):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    points_by_key = {
        str(i): point
        for i, point in enumerate(rng.sample(points, count or len(points)))
    }
    df = make_df(
        spark,
        "k string, v int, y long, x long",
        [(key, int(key), *point) for key, point in points_by_key.items()],
    )
    actual = nearest_neighbours(df, "k", "v", 5).collect()
    assert len(actual) == len(points_by_key)
    for row in actual:
        expected = sorted(
            (squared_distance(points_by_key[row.k], point), key)
            for key, point in points_by_key.items()
            if key != row.k
        )[:5]
        assert [(n.k, n.v) for n in row.neighbours] == [
            (key, int(key)) for _, key in expected
        ]
        assert [n.metres for n in row.neighbours] == pytest.approx(
            [math.sqrt(dist_sq) / 1e7 for dist_sq, _ in expected]
        )


def test_ridge_effects_match_augmented_least_squares(spark, rng):
    rows = [
        (rng.choice("pqr"), rng.choice("pq"), "only", 1, rng.gauss(0, 9))
        for _ in range(200)
    ]
    groups_df = make_df(
        spark, "a string, b string, c string, n long, residual double", rows
    )
    actual = collect_sorted_rows(fit_ridge_effects(groups_df, "abc", 10))
    design = np.array(
        [
            [row["abc".index(factor)] == level for factor, level, _ in actual]
            for row in rows
        ],
        dtype=float,
    )
    expected = np.linalg.lstsq(
        np.vstack([design, math.sqrt(10) * np.eye(6)]),
        [row[-1] for row in rows] + [0] * 6,
    )[0]
    assert [effect for *_, effect in actual] == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize(
    "distinct, extent", [(1, 1.0), (3, 0.1), (40, 5.0), (400, 30_000.0)]
)
def test_kmeans_converges_with_no_empty_clusters(spark, rng, distinct, extent):
    coordinates = [
        (1000 + rng.random() * extent, 1000 + rng.random() * extent)
        for _ in range(distinct)
    ]
    df = make_df(spark, "north double, east double", coordinates + coordinates[:1] * 50)
    centroids = fit_centres(df, 6, tolerance=45)
    assignments = assign_clusters(df, centroids).collect()
    assert {row.cluster for row in assignments} == set(range(min(6, distinct)))
    for cluster_id, centroid in enumerate(centroids):
        members = [
            (row.north, row.east) for row in assignments if row.cluster == cluster_id
        ]
        assert math.dist(centroid, np.mean(members, axis=0)) <= 45
        assert all(
            math.dist(point, centroid)
            <= min(math.dist(point, other) for other in centroids) + 1e-6
            for point in members
        )


@pytest.mark.parametrize("size", [0, 1, 10, 333, 5000])
def test_stratified_sample_has_exact_size_and_preserves_proportions(spark, size):
    strata = {"A": 1301, "B": 650, "C": 48, "D": 1}
    df = make_df(
        spark,
        "s string, k int",
        [(s, k) for k, s in enumerate(Counter(strata).elements())],
    )
    sample = collect_sorted_rows(stratified_sample(df, "s", "k", size))
    assert len(set(sample)) == len(sample) == min(size, 2000)
    assert all(
        abs(sum(s == stratum for s, _ in sample) - len(sample) * n / 2000) < 1
        for stratum, n in strata.items()
    )


def test_stratified_sample_is_uniform_and_deterministic(spark):
    df = spark.range(20_000).selectExpr("'A' AS s", "CAST(id AS STRING) AS k")
    sample = collect_sorted_rows(stratified_sample(df, "s", "k", 4000))
    assert sample == collect_sorted_rows(
        stratified_sample(df.repartition(3), "s", "k", 4000)
    )
    assert all(
        320 < n < 480 for n in Counter(int(k) // 2000 for _, k in sample).values()
    )


def test_no_window_starts_on_end_date(spark):
    starts_df = make_df(
        spark,
        "start date",
        [
            (date(2024, 1, 1),),
            (date(2024, 3, 30),),
            (date(2024, 3, 31),),
            (date(2025, 1, 1),),
        ],
    )
    assert collect_sorted_rows(
        date_windows(starts_df, date(2024, 3, 31)), "file_name"
    ) == [("2024-01-01_2024-03-30.csv",), ("2024-03-30_2024-03-31.csv",)]
    with pytest.raises(ValueError):
        date_windows(starts_df, date(2024, 3, 31), days=0)


def test_dates_are_assigned_to_windows(spark):
    dates_df = make_df(
        spark,
        "day date",
        [(day and date(2024, 1, day),) for day in (1, 2, 11, 12, 15, 16, None)],
    )
    window_names = [
        name
        for (name,) in dates_df.selectExpr(
            window_name_for_date("day", date(2024, 1, 2), date(2024, 1, 15), 10)
        ).collect()
    ]
    assert window_names == [
        None,
        *["2024-01-02_2024-01-11"] * 2,
        *["2024-01-12_2024-01-15"] * 2,
        None,
        None,
    ]


def test_uncovered_windows_excludes_fully_covered_windows():
    def make_file_names(*day_ranges: tuple[int, int]) -> list[str]:
        return [
            f"{date(2024, 1, start)}_{date(2024, 1, end)}.csv"
            for start, end in day_ranges
        ]

    completed = parse_window_file_names(
        [
            *make_file_names((1, 5), (6, 9)),
            None,
            "",
            "notes.csv",
            "2024-01-01_2024-01-31",
        ]
    )
    failed = parse_window_file_names(
        make_file_names((3, 8), (9, 12), (9, 14), (20, 20))
    )
    assert [
        window.file_name for window in uncovered_windows(failed, completed)
    ] == make_file_names((9, 14), (20, 20))
