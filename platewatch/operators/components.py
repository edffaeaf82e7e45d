"""Connected components by graph contraction.

Each iteration merges every node into one of its neighbours and drops the resulting self-loops. With pseudo-random
choices an iteration shrinks any graph by a constant factor on average, so even a long chain converges quickly
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from platewatch.functions.sql import aliased_columns
from platewatch.operators.skew import salted_join
from platewatch.runtime import materialize_as_table


def _replace(df: DataFrame, mapping_df: DataFrame, *columns: str) -> DataFrame:
    """Replace each node in ``columns`` with its component from ``mapping_df``, leaving unmapped nodes unchanged."""
    joined_df = df
    for column in columns:
        lookup_df = mapping_df.selectExpr(
            f"node AS {column}", f"component AS new_{column}"
        )
        joined_df = salted_join(
            joined_df,
            lookup_df,
            [column],
            row_key=", ".join(df.columns),
            how="left",
            probe=df,
        )
    return joined_df.selectExpr(
        *(
            f"coalesce(new_{name}, {name}) AS {name}" if name in columns else name
            for name in df.columns
        )
    )


def connected_components(
    edges_df: DataFrame, expected_edges: int | None = None
) -> DataFrame:
    """Return ``node`` and ``component`` for every node in the undirected edge list ``(a, b)``.

    A self-loop only adds its node to the graph. Each component is labelled with one of its nodes. Neighbours are
    aggregated map-side and the joins are salted, so a high-degree node does not cause skew. Every iteration is
    materialized as a table in the shared directory.
    """
    edges_df = materialize_as_table(edges_df.select("a", "b"), expected_edges)
    iterations: list[tuple[DataFrame, int]] = []
    while (n_edges := edges_df.count()) or not iterations:
        # The first iteration picks the minimum node, which contracts a star centred on its lowest node in one step.
        component_expr = (
            f"min_by(b, xxhash64(b, {len(iterations)}))" if iterations else "min(b)"
        )
        neighbours_df = edges_df.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, b)"
        )
        mapping_df = materialize_as_table(
            neighbours_df.groupBy("node").agg(
                *aliased_columns(component=component_expr)
            ),
            n_edges,
        )
        iterations.append((mapping_df, n_edges))
        contracted_df = _replace(edges_df, mapping_df, "a", "b").filter("a != b")
        edges_df = materialize_as_table(
            contracted_df.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct(),
            n_edges,
        )

    components_df, _ = iterations.pop()
    for mapping_df, n_edges in reversed(iterations):
        components_df = materialize_as_table(
            _replace(mapping_df, components_df, "component"), n_edges
        )
    return components_df
