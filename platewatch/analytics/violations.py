"""Violation frequency by area, co-occurrence and repeat citations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from platewatch.functions.sql import aliased_columns
from platewatch.functions.text import label
from platewatch.operators.merge import HAS_COMPLETE_KEY
from platewatch.operators.skew import salted_join, with_lag
from platewatch.runtime import materialize, materialize_as_table
from platewatch.sources.tables import StoreTables


def _get_links_with_code(tables: StoreTables) -> DataFrame:
    """Return the inspection ``id``, ``link_id`` and ``violation_code`` of each link with a non-null code."""
    links_with_code = tables.links.filter("violation_code IS NOT NULL")
    return links_with_code.selectExpr(
        "inspection_id AS id", "id AS link_id", "violation_code"
    )


def repeat_violations(tables: StoreTables) -> DataFrame:
    """Count citations per violation code, and how many are repeats from the restaurant's previous inspection."""
    inspections = with_lag(
        tables.inspections.filter(HAS_COMPLETE_KEY).select(
            "id", "camis", "inspection_date"
        ),
        "camis",
        "inspection_date",
        "id",
        "id",
    )
    citations = _get_links_with_code(tables).drop("link_id").distinct()
    previous_citations = citations.selectExpr(
        "id AS earlier_id", "violation_code", "true AS cited_then"
    )
    # To avoid skew from null join keys, a first inspection joins on its own id and is then excluded from the repeats.
    return (
        inspections.join(citations, "id")
        .selectExpr("*", "coalesce(previous, id) AS earlier_id")
        .join(previous_citations, ["earlier_id", "violation_code"], "left")
        .groupBy(
            "violation_code",
            *aliased_columns(
                repeater="IF(cited_then AND previous IS NOT NULL, camis, NULL)"
            ),
        )
        .agg(*aliased_columns(n="count(*)"))
        .groupBy("violation_code")
        .agg(
            *aliased_columns(
                citations="sum(n)",
                repeats="sum(IF(repeater IS NULL, 0, n))",
                restaurants_repeating="count(repeater)",
            )
        )
        .selectExpr(
            "violation_code",
            "citations",
            "repeats",
            "repeats / citations AS repeat_rate",
            "restaurants_repeating",
        )
    )


def violation_pairs(tables: StoreTables, min_cooccurrences: int = 5) -> DataFrame:
    """Find code pairs cited in the same inspection at least ``min_cooccurrences`` times and compute their lift.

    Pairs are generated from per-inspection code sets to avoid a self-join on links. Codes too rare to meet the
    threshold are pruned first, so a set holds only frequent codes however many links the inspection has. Identical
    sets are collapsed into one weighted set, and pair counts are partially aggregated map-side.
    """
    links = _get_links_with_code(tables)
    frequent_codes = materialize_as_table(
        links.groupBy("violation_code")
        .agg(
            *aliased_columns(
                is_common=f"IF(min(id) = max(id), 1, count(*)) >= {min_cooccurrences:d}"
            )
        )
        .filter("is_common")
    )
    code_sets = materialize(
        salted_join(
            links, frequent_codes, ["violation_code"], row_key="link_id", how="left"
        )
        .groupBy("id")
        .agg(
            *aliased_columns(
                codes="sort_array(collect_set(IF(is_common, violation_code, NULL)))"
            )
        )
        .join(tables.inspections, "id", "left_semi")
        .groupBy("codes")
        .agg(*aliased_columns(n="count(*)"))
    )
    exploded_codes = code_sets.selectExpr(
        "codes", "n", "posexplode(codes) AS (place, code_a)"
    )
    code_counts = exploded_codes.groupBy("code_a").agg(
        *aliased_columns(inspections_a="sum(n)")
    )
    return (
        exploded_codes.selectExpr(
            "code_a", "n", "explode(slice(codes, place + 2, size(codes))) AS code_b"
        )
        .groupBy("code_a", "code_b")
        .agg(*aliased_columns(together="sum(n)"))
        .filter(f"together >= {min_cooccurrences:d}")
        .join(code_counts, "code_a")
        .join(code_counts.toDF("code_b", "inspections_b"), "code_b")
        .withColumn("cited_visits", code_sets.selectExpr("sum(n)").scalar())
        .selectExpr(
            "code_a",
            "code_b",
            "together",
            "inspections_a",
            "inspections_b",
            "CAST(together AS DOUBLE) * cited_visits / (CAST(inspections_a AS DOUBLE) * inspections_b) AS lift",
        )
    )


def top_violations_by_area(tables: StoreTables, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` most cited codes per neighbourhood, with their local and city-wide share of citations."""
    citation_counts = materialize(
        salted_join(
            _get_links_with_code(tables),
            tables.inspections.select("id", "camis"),
            ["id"],
            row_key="link_id",
        )
        .groupBy("camis", "violation_code")
        .agg(*aliased_columns(n="count(*)"))
        .join(tables.restaurants, "camis")
        .groupBy("violation_code", *aliased_columns(nta=label("nta")))
        .agg(*aliased_columns(citations="sum(n)"))
    )
    return (
        citation_counts.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY nta ORDER BY citations DESC, violation_code) AS position",
        )
        .filter(f"position <= {top_n:d}")
        .join(
            citation_counts.groupBy("nta").agg(
                *aliased_columns(in_area="sum(citations)")
            ),
            "nta",
        )
        .join(
            citation_counts.groupBy("violation_code").agg(
                *aliased_columns(of_code="sum(citations)")
            ),
            "violation_code",
        )
        .withColumn("in_city", citation_counts.selectExpr("sum(citations)").scalar())
        .selectExpr(
            "nta",
            "position",
            "violation_code",
            "citations",
            "citations / in_area AS area_share",
            "of_code / in_city AS city_share",
        )
    )
