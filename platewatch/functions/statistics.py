"""Aggregates that return null for constant input, where Spark's built-ins raise an error or return rounding noise."""

from __future__ import annotations


def _has_variance(value: str) -> str:
    return f"min({value}) < max({value})"


def correlation(a: str, b: str) -> str:
    """Compute the Pearson correlation coefficient."""
    coefficient = f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
    return f"IF({_has_variance(a)} AND {_has_variance(b)}, {coefficient}, NULL)"


def regression_slope(outcome: str, on: str) -> str:
    """Compute the least-squares slope of ``outcome`` against the predictor ``on``."""
    return f"IF({_has_variance(on)}, try_divide(covar_pop({on}, {outcome}), var_pop({on})), NULL)"
