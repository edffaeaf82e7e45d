"""Ridge regression on categorical factors, fitted from aggregated counts rather than individual rows.

One pass reduces the data to the normal equations: the co-occurrence count of each pair of levels. These are solved by
Jacobi-preconditioned conjugate gradient, with each vector stored as a column. The Chronopoulos-Gear (1989) variant
computes its inner products at a single point, so each iteration is one write that collects them as observed metrics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation

from platewatch.functions.sql import column_map, aliased_columns
from platewatch.runtime import materialize_as_table

_TOLERANCE = 1e-11
_TERM_KEY = ["factor", "level"]
# Solver state per level, in order: the regularised diagonal, the current solution, the residual, the search
# direction, and the product of the matrix and that direction.
_STATE_COLUMNS = ("diagonal", "effect", "gap", "direction", "pull")


def _compute_matvec(
    state: DataFrame, cooccurrences: DataFrame
) -> tuple[DataFrame, float, float]:
    """Multiply the matrix by the preconditioned residual ``z = gap / diagonal``.

    Return the state with the product in ``image``, and the inner products of ``z`` with ``gap`` and with ``image``.
    """
    preconditioned = state.selectExpr(
        "factor AS other_factor", "level AS other_level", "gap / diagonal AS guess"
    )
    off_diagonal = cooccurrences.join(
        preconditioned, ["other_factor", "other_level"]
    ).selectExpr(*_TERM_KEY, "n * guess AS image")
    inner_products = Observation()
    state = materialize_as_table(
        state.selectExpr(*_TERM_KEY, *_STATE_COLUMNS, "gap AS image")
        .unionByName(off_diagonal, allowMissingColumns=True)
        .groupBy(*_TERM_KEY)
        .agg(
            *aliased_columns(
                **{name: f"sum({name})" for name in (*_STATE_COLUMNS, "image")}
            )
        )
        .observe(
            inner_products,
            *aliased_columns(
                error="sum(gap * gap / diagonal)",
                curvature="sum(image * gap / diagonal)",
            ),
        )
    )
    return (
        state,
        inner_products.get.get("error") or 0.0,
        inner_products.get.get("curvature") or 0.0,
    )


def fit_ridge_effects(
    groups: DataFrame, factors: Sequence[str], penalty: float
) -> DataFrame:
    """Fit a ridge regression and return the ``effect`` of each ``factor`` and ``level``.

    Minimises the sum of squared errors plus ``penalty`` times the sum of squared effects. The penalty must be positive.
    ``groups`` needs a non-null string column per factor, the row count ``n`` for each combination of levels, and
    ``residual``, the sum of the regression target over those rows.
    """
    if not penalty > 0:
        raise ValueError("without a positive penalty the effects are not unique")
    terms = (
        "array("
        + ", ".join(f"struct('{name}' AS factor, {name} AS level)" for name in factors)
        + ")"
    )
    equations = materialize_as_table(
        groups.selectExpr("n", "residual", f"{terms} AS terms")
        .selectExpr("*", "inline(terms)")
        .selectExpr("*", "inline(terms) AS (other_factor, other_level)")
        .groupBy(*_TERM_KEY, "other_factor", "other_level")
        .agg(*aliased_columns(n="sum(n)", residual="sum(residual)"))
    )
    cooccurrences = equations.filter("factor != other_factor")
    initial_columns = aliased_columns(
        diagonal=f"n + {float(penalty)}D",
        effect="0D",
        gap="residual",
        direction="0D",
        pull="0D",
    )
    state, residual_norm_sq, curvature = _compute_matvec(
        equations.filter("factor = other_factor").select(*_TERM_KEY, *initial_columns),
        cooccurrences,
    )

    convergence_threshold = _TOLERANCE**2 * residual_norm_sq
    beta = 0.0
    step_size = 1.0
    while residual_norm_sq > convergence_threshold:
        step_size = residual_norm_sq / (curvature - beta * residual_norm_sq / step_size)
        direction_update = column_map(
            direction=f"gap / diagonal + {beta}D * direction",
            pull=f"image + {beta}D * pull",
        )
        solution_update = column_map(
            effect=f"effect + {step_size}D * direction",
            gap=f"gap - {step_size}D * pull",
        )
        previous_norm_sq = residual_norm_sq
        state, residual_norm_sq, curvature = _compute_matvec(
            state.withColumns(direction_update).withColumns(solution_update),
            cooccurrences,
        )
        beta = residual_norm_sq / previous_norm_sq
    return state.select(*_TERM_KEY, "effect")
