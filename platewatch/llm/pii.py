"""PII detection and redaction with gradient-boosted trees, using only Spark SQL functions.

Generators produce overlapping candidate spans with high recall. Boosted trees score each candidate on format and
context features, and a threshold per PII type, calibrated on held-out examples, selects the spans to redact.
Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are *base* spans, which are
kept regardless of score.

The trees are compiled into a SQL expression, so a corpus is processed in one pass with no shuffle or Python UDF.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from platewatch.functions.sql import literals, quoted
from platewatch.llm import boosted_trees
from platewatch.llm.array_sql import let, prefix_scan
from platewatch.llm.pii_candidates import PII_TYPES, N_FEATURES, generate_candidates
from platewatch.llm.pii_examples import generate_synthetic_examples
from platewatch.llm.tasks import unpack_struct

# The model is fitted on at most this many labelled candidates.
MAX_TRAINING_CANDIDATES = 50_000
DEFAULT_EXAMPLES = 4_000

_PII_TYPE_NAMES = f"array({literals(PII_TYPES)})"


@dataclass(frozen=True)
class SpanModel:
    """Selects candidates whose summed tree score meets their type's threshold. ``thresholds`` follows ``PII_TYPES``."""

    trees: list[boosted_trees.Tree]
    thresholds: list[float]


def fit_span_model(
    labelled_df: DataFrame,
    min_probability: float = 0.5,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
) -> SpanModel:
    """Fit a model on ``text`` and its ground-truth ``spans`` (``kind``, ``start``, ``stop``).

    A candidate is positive if it appears in ``spans``. Up to ``max_candidates`` are sampled by hash. Candidates from
    two thirds of the texts train the trees. The rest calibrate each PII type's threshold, so that a selected span is a
    true positive with probability at least ``min_probability``.
    """
    span_expr = (
        f"named_struct('kind', {_PII_TYPE_NAMES}[kind], 'start', start, 'stop', stop)"
    )
    sampled_rows = (
        labelled_df.selectExpr(
            "xxhash64(text) AS draw", "spans", f"inline({generate_candidates('text')})"
        )
        .filter("NOT base")
        .orderBy(xxhash64("draw", "start", "features"))
        .limit(max_candidates)
        .selectExpr(
            "pmod(draw, 3) = 0",
            "kind",
            f"array_contains(spans, {span_expr}) IS TRUE",
            "features",
        )
        .collect()
    )
    samples = np.array(
        [[*row[:3], *row.features] for row in sampled_rows], float
    ).reshape(-1, 3 + N_FEATURES)
    held_out = samples[:, 0] == 1
    type_ids = samples[:, 1]
    labels = samples[:, 2]
    features = samples[:, 3:]

    trees = boosted_trees.fit(features[~held_out], labels[~held_out])
    scores = boosted_trees.predict(trees, features)
    calibration_masks = (
        held_out & (type_ids == type_id) for type_id in range(len(PII_TYPES))
    )
    thresholds = [
        boosted_trees.calibrated_threshold(scores[mask], labels[mask], min_probability)
        for mask in calibration_masks
    ]
    return SpanModel(trees, thresholds)


def default_span_model(spark: SparkSession) -> SpanModel:
    """Fit a model on synthetic examples, for use when no labelled spans are available."""
    return fit_span_model(generate_synthetic_examples(spark, DEFAULT_EXAMPLES))


def _running_max_stop(spans_expr: str) -> str:
    """Build SQL for the running maximum of ``stop`` over spans sorted by ``start``."""
    return prefix_scan(f"{spans_expr}.stop", "greatest({}, {})")


def _detect_spans_expr(text_expr: str, model: SpanModel) -> str:
    score = let(boosted_trees.to_sql(model.trees, "x"), x="span.features")
    threshold = (
        f"array({', '.join(f'{value}D' for value in model.thresholds)})[span.kind]"
    )
    length_sort_key = "struct(span.start, -span.stop AS tie, NOT span.base AS added, span.kind, span.stop)"
    type_sort_key = "struct(span.start, span.kind, span.stop, NOT span.added AS base)"
    return let(
        f"transform(listed, span -> struct({_PII_TYPE_NAMES}[span.kind] AS kind, span.start, span.stop, span.base))",
        selected=f"filter({generate_candidates(text_expr)}, span -> span.base OR {score} >= {threshold})",
        ordered=f"sort_array(transform(selected, span -> {length_sort_key}))",
        reach=_running_max_stop("ordered"),
        needed="filter(ordered, (span, i) -> NOT span.added OR i = 0 OR span.stop > reach[i - 1])",
        listed=f"sort_array(transform(needed, span -> {type_sort_key}))",
    )


def find_personal_data(
    docs: DataFrame, model: SpanModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``spans`` column of detected PII: ``kind``, ``start``, exclusive ``stop`` (in code points) and ``base``.

    Spans are sorted by start, then in ``PII_TYPES`` order. They may overlap, but non-base spans contained in another
    span are dropped. Null and empty texts have no spans.
    """
    spans_expr = let(_detect_spans_expr("original", model), original=quoted(text_col))
    return unpack_struct(docs, expr(f"struct({spans_expr} AS spans)"), ["spans"])


def redact(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Replace each PII span in ``text_col`` with a placeholder for its type, such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's placeholder. Null texts, texts without PII and all other
    columns are unchanged.
    """

    # Slicing UTF-8 by code point would rescan from the start for every span. A UTF-32 slice takes constant time.
    # The decoder strips one leading byte order mark, so prepend one.
    def slice_expr(start: str, stop: str) -> str:
        return f"decode(X'0000FEFF' || substring(wide, 4 * {start} + 1, 4 * ({stop} - {start})), 'UTF-32')"

    prev_max_stop = "coalesce(get(reach, i - 1), 0)"
    segment_expr = f"IF(span.start < {prev_max_stop}, '', {slice_expr(prev_max_stop, 'span.start')} || '[' || upper(span.kind) || ']')"
    replaced_expr = let(
        f"array_join(transform(spans, (span, i) -> {segment_expr}), '') || substring(original, element_at(reach, -1) + 1)",
        wide="encode(original, 'UTF-32')",
        reach=_running_max_stop("spans"),
    )
    spans_expr = _detect_spans_expr("original", model)
    redacted_expr = let(
        f"IF(size(spans) = 0, original, {replaced_expr})",
        original=quoted(text_col),
        spans=spans_expr,
    )
    return unpack_struct(
        docs, expr(f"struct({redacted_expr} AS {quoted(text_col)})"), [text_col]
    ).select(*map(quoted, docs.columns))
