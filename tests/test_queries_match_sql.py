"""Check that each deterministic query matches its reference SQL on sample data, edge cases and empty tables."""

from __future__ import annotations

import json
import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pyarrow as pa
import pytest

from platewatch.cli import discover_queries
from platewatch.plans import loading, loading_sql
from tests.comparison import assert_tables_equal, get_physical_plan, run_sql

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_name(request):
    return request.param


@pytest.fixture(scope="module")
def data_dir(request, data_name):
    return request.getfixturevalue(data_name)


@pytest.fixture(scope="module")
def results(request, spark, data_name, data_dir):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    callspecs = [getattr(item, "callspec", None) for item in request.session.items]
    query_names = [
        spec.params["query"]
        for spec in callspecs
        if spec and spec.params.get("data_name") == data_name and "query" in spec.params
    ]

    def run_query(name: str) -> tuple[pa.Table, str]:
        result_df = QUERIES[name](spark, data_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_STATEMENTS)
def test_query_matches_sql_without_python_udfs_or_cross_joins(results, data_dir, query):
    actual, plan = results[query].result()
    assert_tables_equal(actual, run_sql(data_dir, SQL_STATEMENTS[query]))
    assert not re.search("EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plan)


def test_merged_inspections_match_sql_and_get_unused_ids(spark, data_dir):
    inserted = loading.merge_inspections(spark, data_dir).toArrow()
    assert_tables_equal(
        inserted.drop_columns("id"),
        run_sql(data_dir, loading_sql.MERGED_INSPECTIONS_WITHOUT_IDS),
    )
    existing_ids = run_sql(
        data_dir,
        "SELECT id FROM inspections UNION SELECT inspection_id FROM inspection_violations",
    )["id"].to_pylist()
    assert (
        len(set(inserted["id"].to_pylist()) - {None, *existing_ids})
        == inserted.num_rows
    )
