"""Tests for invariants that must hold for any input, checked against the edge-case dataset."""

from __future__ import annotations

import pytest

from platewatch.analytics.audits import flatten
from platewatch.functions.sql import column_map
from platewatch.jobs.load import load_rows
from platewatch.operators import cleaning, merge
from platewatch.plans import loading, spatial
from platewatch.schemas import FIELDS, INSPECTION_KEY
from platewatch.sources.store import LOAD_COUNTS
from platewatch.sources.tables import read_table
from tests.samples import collect_sorted_rows


@pytest.fixture
def raw(spark, awkward_dir):
    return read_table(spark, awkward_dir, "raw_inspections")


@pytest.fixture
def cleaned(spark, awkward_dir):
    return read_table(spark, awkward_dir, "cleaned_inspections")


@pytest.mark.parametrize("rule", cleaning.RULES)
def test_cleaning_rule_is_idempotent(raw, rule):
    assert collect_sorted_rows(rule(rule(raw))) == collect_sorted_rows(rule(raw))


def test_cleaning_normalises_whitespace_and_name_case(raw):
    uppercased_df = raw.withColumns(
        column_map(**{name: f"upper({name})" for name in cleaning.TITLE_CASE_FIELDS})
    )
    padded_df = uppercased_df.withColumns(
        column_map(
            **{name: rf"concat('\t', replace({name}, ' ', ' \n'))" for name in FIELDS}
        )
    )
    assert collect_sorted_rows(cleaning.clean(padded_df)) == collect_sorted_rows(
        cleaning.clean(raw)
    )


@pytest.mark.parametrize("null_safe", [False, True])
def test_load_and_flatten_round_trip_returns_distinct_citations(
    cleaned, workspace, null_safe
):
    load_rows(workspace.store, cleaned, null_safe=null_safe)
    citation_key = (*INSPECTION_KEY, "violation_code")
    linkable_df = cleaned.filter(
        f"violation_code IS NOT NULL AND ({null_safe} OR {merge.HAS_COMPLETE_KEY})"
    )
    stored_df = flatten(workspace.store.tables()).filter("link_id IS NOT NULL")
    assert collect_sorted_rows(stored_df, *citation_key) == collect_sorted_rows(
        linkable_df.select(*citation_key).distinct()
    )


def test_table_row_counts_match_load_log(cleaned, workspace):
    log_df = load_rows(workspace.store, cleaned)
    tables = workspace.store.tables()
    row_counts = tuple(
        df.count()
        for df in (
            tables.restaurants,
            tables.violations,
            tables.inspections,
            tables.links,
        )
    )
    assert collect_sorted_rows(
        log_df, *(f"sum({name})" for name in LOAD_COUNTS if name.endswith("_added"))
    ) == [row_counts]


@pytest.mark.parametrize(
    "query",
    [
        loading.merge_restaurants,
        loading.merge_violation_codes,
        loading.link_violations_to_stored_inspections,
    ],
)
def test_merge_is_idempotent(spark, awkward_dir, tmp_path, query):
    first_df, second_df = (query(spark, awkward_dir, str(tmp_path)) for _ in range(2))
    assert collect_sorted_rows(first_df.drop("is_new")) == collect_sorted_rows(
        second_df.drop("is_new")
    )
    assert collect_sorted_rows(first_df, "any(is_new)") + collect_sorted_rows(
        second_df, "any(is_new)"
    ) == [(True,), (False,)]


def test_neighbour_relation_is_symmetric(spark, awkward_dir):
    ((total,),) = collect_sorted_rows(
        spatial.restaurants_within_100m(spark, awkward_dir), "sum(neighbours)"
    )
    assert total > 0 and total % 2 == 0
