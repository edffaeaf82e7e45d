"""SQL expression builders for per-row array operations."""

from __future__ import annotations


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in named bindings. Each is evaluated once and can reference earlier bindings.

    A column is not a substitute: the optimiser may inline it into a lambda, where it is re-evaluated for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(array_expr: str, combine_template: str) -> str:
    """Build an inclusive prefix scan over an array, using an associative template such as ``{} + {}``.

    Doubling the stride at each step takes O(n log n), whereas appending to an immutable array would take O(n^2).
    """
    combine_expr = combine_template.format("_own", "_sofar[_at - shiftleft(1, _level)]")
    levels_expr = "sequence(0, CAST(log2(greatest(size(_items), 1)) AS INT))"
    step_expr = f"transform(_sofar, (_own, _at) -> IF(_at < shiftleft(1, _level), _own, {combine_expr}))"
    return let(
        f"aggregate({levels_expr}, _items, (_sofar, _level) -> {step_expr})",
        _items=array_expr,
    )
