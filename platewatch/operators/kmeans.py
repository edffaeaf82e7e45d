"""K-means for points in the map's bounding box, in a few passes over the data.

MLlib's k-means scans its input dozens of times, so it is fitted on a weighted grid summary whose size is limited by
the bounding box. The resulting centres are close to convergence. Lloyd's iterations over the full data then refine
them and ensure that no cluster is empty.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from platewatch.functions.sql import aliased_columns
from platewatch.runtime import materialize

Point = tuple[float, float]

# At this size, the bounding box contains fewer than 220,000 grid cells.
SUMMARY_CELL_METRES = 125

_MAX_ITERATIONS = 200


def _init_centres(
    points_df: DataFrame, k: int, tolerance: float, seed: int
) -> list[Point]:
    cell_keys = aliased_columns(
        cell_y=f"floor(north / {SUMMARY_CELL_METRES})",
        cell_x=f"floor(east / {SUMMARY_CELL_METRES})",
    )
    grid_df = points_df.groupBy(*cell_keys).agg(
        *aliased_columns(n="count(*)", mean="array(avg(north), avg(east))")
    )
    summary_df = materialize(
        grid_df.select("n", array_to_vector("mean").alias("features"))
    )
    if k == 1 or summary_df.count() < k:
        # Too few cells to cluster: start from one arbitrary centre and let later iterations split it.
        return [(0.0, 0.0)]
    model = KMeans(
        k=k, weightCol="n", tol=tolerance / 2, maxIter=_MAX_ITERATIONS, seed=seed
    ).fit(summary_df)
    return [tuple(centre.tolist()) for centre in model.clusterCenters()]


def assign_clusters(points_df: DataFrame, centres: list[Point]) -> DataFrame:
    """Add the nearest centre as ``cluster``, ``centre_north`` and ``centre_east``, and its ``squared_distance``."""
    centres_expr = (
        "array(" + ", ".join(f"struct({y}D AS y, {x}D AS x)" for y, x in centres) + ")"
    )
    distances_expr = f"transform({centres_expr}, c -> (north - c.y) * (north - c.y) + (east - c.x) * (east - c.x))"
    return (
        points_df.selectExpr("*", f"{distances_expr} AS _distances")
        .selectExpr("*", "array_min(_distances) AS squared_distance")
        .selectExpr(
            "* EXCEPT (_distances)",
            "coalesce(int(array_position(_distances, squared_distance)) - 1, 0) AS cluster",
        )
        .selectExpr(
            "*",
            f"{centres_expr}[cluster].y AS centre_north",
            f"{centres_expr}[cluster].x AS centre_east",
        )
    )


def fit_centres(
    points_df: DataFrame, k: int, tolerance: float, seed: int = 0
) -> list[Point]:
    """Fit ``k`` cluster centres, or one per distinct point if there are fewer than ``k``.

    Points are given as ``north`` and ``east`` in metres. With ``assign_clusters``, every cluster is non-empty and its
    centre lies within ``tolerance`` metres of the cluster mean.
    """
    centres = _init_centres(points_df, k, tolerance, seed)
    cluster_aggs = aliased_columns(
        n="count(*)",
        mean="struct(avg(north), avg(east))",
        cost="sum(squared_distance)",
        divisible="min(north) < max(north) OR min(east) < max(east)",
    )
    for _ in range(_MAX_ITERATIONS):
        assigned_df = assign_clusters(points_df, centres)
        clusters = sorted(assigned_df.groupBy("cluster").agg(*cluster_aggs).collect())
        if not clusters:
            return centres
        means = [tuple(cluster.mean) for cluster in clusters]
        split_candidates = sorted(
            (cluster for cluster in clusters if cluster.divisible),
            key=lambda cluster: -cluster.cost,
        )
        ids_to_split = [
            cluster.cluster for cluster in split_candidates[: k - len(clusters)]
        ]
        if ids_to_split:
            farthest_point_agg = aliased_columns(
                point="max_by(struct(north, east), squared_distance)"
            )
            farthest_points = dict(
                assigned_df.groupBy("cluster").agg(*farthest_point_agg).collect()
            )
            centres = means + [
                tuple(farthest_points[cluster_id]) for cluster_id in ids_to_split
            ]
            continue
        rms_distance = math.sqrt(
            sum(cluster.cost for cluster in clusters)
            / sum(cluster.n for cluster in clusters)
        )
        max_shift = max(
            math.dist(centres[cluster.cluster], cluster.mean) for cluster in clusters
        )
        if max_shift <= min(tolerance, rms_distance / 10 + 1e-6):
            return [centres[cluster.cluster] for cluster in clusters]
        centres = means
    raise RuntimeError(f"the centres did not settle in {_MAX_ITERATIONS} passes")
