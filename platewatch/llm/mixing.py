"""Mix sources to target weights with pivotal sampling (dependent rounding), using only DataFrame functions.

A source with sampling rate ``r`` contributes ``floor(r)`` copies of each document, plus one more with probability
``r - floor(r)``. Independent draws would miss the target by many documents. Instead, undecided documents are paired
and their expected word counts are randomly redistributed, preserving each expectation, until one of the two is
decided (Deville and Tillé, "Unequal probability sampling without replacement through a splitting method", 1998).
The other is carried into the next pair. This runs as a tree reduction: each small group leaves one residual, the
residuals form the groups of the next level, and a single document per source reaches the root.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct, xxhash64

from platewatch.functions.sql import literal, aliased_columns, quoted
from platewatch.llm.array_sql import let
from platewatch.llm.tasks import with_shuffle_hash_hint
from platewatch.llm.words import WORD_PATTERN
from platewatch.operators.skew import with_row_number, salted_join
from platewatch.runtime import materialize_as_table

# The expected number of documents or residuals in a group.
FAN_IN = 64

# Adds a non-negative ``weight`` column to a DataFrame with one row per ``source`` and a ``source_size`` column.
type Weigher = Callable[[DataFrame], DataFrame]

_SOURCE_COLUMNS = ("source", "source_size", "target", "rate")
_DOCUMENT_COLUMNS = ("fingerprint", "doc_id", "size", "n_rows")


def fixed_weights(weights: Mapping[str, float], default: float = 0.0) -> Weigher:
    """Return a weigher that looks up weights by source name. Unlisted sources, including null, get ``default``."""
    cases = [
        f"IF(source = {literal(source)}, {float(weight)}D, NULL)"
        for source, weight in weights.items()
    ]
    return lambda sources_df: sources_df.selectExpr(
        "*", f"coalesce({', '.join([*cases, f'{float(default)}D'])}) AS weight"
    )


def cyclic_weights(pattern: Sequence[float]) -> Weigher:
    """Return a weigher that assigns ``pattern`` round-robin to the sources in code point order, with null last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_row_number(
            sources_df.selectExpr("*", "0 AS mix"),
            "mix",
            ["source IS NULL", "source"],
            "position",
        )
        weights = ", ".join(f"{float(weight)}D" for weight in pattern)
        return ranked_df.selectExpr(
            *sources_df.columns,
            f"array({weights})[(position - 1) % {len(pattern)}] AS weight",
        )

    return add_weights


def _allocate_targets(
    sources_df: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` word count proportional to weight, redistributing any excess over a source's cap to the rest."""
    cap = f"{max_copies} * source_size"
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = f"weight * {words_per_weight}D >= {cap}"
        n_capped, remaining_words, uncapped_weight = sources_df.selectExpr(
            f"count_if({is_capped})",
            f"{float(total_share)}D * sum(source_size) - sum(IF({is_capped}, {cap}, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources_df.selectExpr(
                "*", f"least(weight * {words_per_weight}D, {cap}) AS target"
            )
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_n_capped = n_capped


def _pivotal_sampling_expr(level: int) -> str:
    """Build a SQL expression that runs pivotal sampling over the ``units`` array.

    The result holds the positions selected for an extra copy (``won``), the undecided position (``holder``) and its
    ``mass``. A unit's mass is its expected number of extra words, between 0 and its ``words``.
    """

    def state_expr(holder: str, mass: str, selected: str | None = None) -> str:
        selected_expr = (
            f"array_append(state.won, {selected})" if selected else "state.won"
        )
        return (
            f"named_struct('holder', {holder}, 'mass', {mass}, 'won', {selected_expr})"
        )

    transfer_to_current = f"""IF(pot >= units[state.holder].words,
        {state_expr("rival", "pot - units[state.holder].words", selected="state.holder")}, {state_expr("state.holder", "pot")})"""
    transfer_to_next = f"""IF(pot >= units[rival].words,
        {state_expr("state.holder", "pot - units[rival].words", selected="rival")}, {state_expr("rival", "pot")})"""
    merge_expr = let(
        f"IF(draw * (gain + loss) < loss, {transfer_to_current}, {transfer_to_next})",
        pot="state.mass + units[rival].mass",
        gain="least(units[state.holder].words - state.mass, units[rival].mass)",
        loss="least(units[rival].words - units[rival].mass, state.mass)",
        draw=f"shiftrightunsigned(xxhash64(units[rival].fingerprint, {level}), 11) / {2.0**53}D",
    )
    initial_state = "named_struct('holder', 0, 'mass', units[0].mass, 'won', CAST(array() AS ARRAY<INT>))"
    return f"aggregate(array_remove(sequence(0, size(units) - 1), 0), {initial_state}, (state, rival) -> {merge_expr})"


def _sample_level(undecided_df: DataFrame, level: int) -> DataFrame:
    """Set ``extra`` for all but one unit per node. The residual gets a null, its updated mass and the parent node."""
    unit_expr = f"struct({', '.join(_DOCUMENT_COLUMNS)}, size * n_rows AS words, mass)"
    return (
        undecided_df.groupBy(*_SOURCE_COLUMNS, "node")
        .agg(*aliased_columns(units=f"sort_array(collect_list({unit_expr}))"))
        .selectExpr("*", f"inline(array({_pivotal_sampling_expr(level)}))")
        .selectExpr(
            *_SOURCE_COLUMNS,
            "node",
            "holder",
            "mass",
            "won",
            "posexplode(units) AS (position, unit)",
        )
        .selectExpr(
            *_SOURCE_COLUMNS,
            *(f"unit.{name}" for name in _DOCUMENT_COLUMNS),
            f"node DIV {FAN_IN} AS node",
            "mass",
            "IF(position = holder, NULL, array_contains(won, position)) AS extra",
        )
    )


def _fingerprint(doc_id: str, source: str, text: str, seed: int) -> Column:
    """Return a row hash that distinguishes rows sharing an id and seeds all of their random draws."""
    return xxhash64(lit(seed), *map(quoted, (doc_id, source, text)))


def _compute_copy_counts(
    docs_df: DataFrame,
    weigh: Weigher,
    total_share: float,
    max_copies: int,
    seed: int,
    doc_id: str,
    source: str,
    text: str,
) -> DataFrame:
    """Return one row per distinct document with its input row count (``n_rows``) and the ``copies`` to emit per row."""
    if total_share < 0 or max_copies < 1:
        raise ValueError(
            "total_share must not be negative, and max_copies must be at least 1"
        )
    word_count_expr = f"CAST(coalesce(regexp_count({quoted(text)}, {literal(WORD_PATTERN)}), 0) AS BIGINT)"
    units_df = materialize_as_table(
        docs_df.select(
            _fingerprint(doc_id, source, text, seed).alias("fingerprint"),
            # Wrap the source in a struct for a null-safe join key: structs compare equal even with null fields.
            *aliased_columns(
                doc_id=quoted(doc_id),
                origin=f"struct({quoted(source)} AS source)",
                size=word_count_expr,
            ),
        )
        .groupBy("fingerprint", "doc_id", "origin", "size")
        .agg(*aliased_columns(n_rows="count(*)"))
    )
    totals_df = units_df.groupBy("origin").agg(
        *aliased_columns(
            source_size="sum(size * n_rows)", leaves=f"ceil(count(*) / {FAN_IN})"
        )
    )
    sources_df = materialize_as_table(weigh(totals_df.selectExpr("*", "origin.source")))
    undecided_df = (
        salted_join(
            units_df,
            _allocate_targets(sources_df, total_share, max_copies),
            ["origin"],
            row_key="fingerprint",
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(target, source_size), 0) AS rate",
            "pmod(fingerprint, leaves) AS node",
        )
        .selectExpr("*", "(rate - floor(rate)) * size * n_rows AS mass")
    )

    max_leaves, n_units = sources_df.selectExpr(
        "coalesce(max(leaves), 1)", f"coalesce(sum(leaves), 0) * {FAN_IN}"
    ).first()
    levels = [materialize_as_table(_sample_level(undecided_df, 0), n_units)]
    while FAN_IN ** (len(levels) - 1) < max_leaves:
        residuals_df = levels[-1].filter("extra IS NULL")
        levels.append(
            materialize_as_table(
                _sample_level(residuals_df, len(levels)), n_units // FAN_IN
            )
        )
    decided_df = reduce(
        DataFrame.union,
        [level_df.filter("extra IS NOT NULL") for level_df in levels[:-1]],
        levels[-1],
    )
    has_extra_copy = "coalesce(extra, 2 * mass > size * n_rows)"
    return decided_df.selectExpr(
        *_DOCUMENT_COLUMNS,
        *_SOURCE_COLUMNS,
        f"INT(IF(size = 0, 0, floor(rate) + INT({has_extra_copy}))) AS copies",
    )


def plan_mix(
    docs_df: DataFrame,
    weigh: Weigher,
    total_share: float = 1.0,
    max_copies: int = 4,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies`` for every input row.

    A budget of ``total_share`` times the total word count is split across sources by weight, with each source capped
    at ``max_copies`` times its own size. The last undecided document is rounded to the nearest copy count, so a source
    misses its target by at most half of that document. The plan is deterministic for the same rows and seed,
    regardless of row order or partitioning.

    A null source is treated as a regular source. Texts without words are never sampled. Duplicate rows all count
    towards the totals and share one sampling decision, as if they were one long document.
    """
    copy_counts_df = _compute_copy_counts(
        docs_df, weigh, total_share, max_copies, seed, doc_id, source, text
    )
    return (
        copy_counts_df.selectExpr(
            "*", "explode(sequence(0, n_rows - 1, 4096)) AS first_row"
        )
        .selectExpr(
            "*", "explode(sequence(first_row, least(first_row + 4095, n_rows - 1)))"
        )
        .select("doc_id", "source", "size", "source_size", "target", "copies")
    )


def mix_sources(
    docs_df: DataFrame,
    weigh: Weigher,
    total_share: float = 1.0,
    max_copies: int = 4,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return the mixed dataset, repeating each row of ``docs_df`` unchanged as many times as ``plan_mix`` specifies."""
    plan_df = _compute_copy_counts(
        docs_df, weigh, total_share, max_copies, seed, doc_id, source, text
    ).filter("copies > 0")
    keyed_df = docs_df.select(
        struct("*").alias("row"),
        _fingerprint(doc_id, source, text, seed).alias("row_fingerprint"),
        *aliased_columns(row_id=quoted(doc_id)),
    )
    joined_df = keyed_df.join(
        with_shuffle_hash_hint(plan_df),
        expr("row_fingerprint = fingerprint AND row_id <=> doc_id"),
    )
    return joined_df.selectExpr("row", "explode(sequence(1, copies))").select("row.*")
