"""Tests for query plan properties that matter at cluster scale, using small data and lowered thresholds."""

from __future__ import annotations

import random
import re
from datetime import date
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from platewatch import runtime
from platewatch.analytics.dashboard import Dashboard
from platewatch.jobs.clean import clean_rows
from platewatch.jobs.load import load_rows
from platewatch.operators import cleaning
from platewatch.operators.skew import salted_join, with_lag
from platewatch.plans import (
    audits,
    audits_sql,
    dashboard,
    dashboard_sql,
    history,
    history_sql,
    loading,
    loading_sql,
    regions,
)
from platewatch.plans.cleaning import remove_duplicate_rows
from platewatch.sources.store import open_tables
from platewatch.sources.tables import read_table, save_table
from tests.comparison import (
    assert_tables_equal,
    executed_nodes,
    get_physical_plan,
    run_sql,
)
from tests.samples import make_store_tables, collect_sorted_rows, write_tables


@pytest.fixture
def as_on_a_cluster(settings):
    """Disable automatic broadcast joins and partition coalescing to simulate large inputs."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.fixture
def hot_visits(spark):
    """Return skewed inspections where half the rows share one permit and date."""
    return spark.range(20_000).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS camis", "DATE'2024-01-01' AS day"
    )


def get_largest_task_share(df) -> float:
    partition_ids = df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_salted_join_distributes_hot_key(hot_visits, as_on_a_cluster):
    counts_df = hot_visits.groupBy("camis").count()
    assert get_largest_task_share(hot_visits.join(counts_df, "camis")) > 0.5
    assert (
        get_largest_task_share(
            salted_join(hot_visits, counts_df, ["camis"], "id", min_slice_rows=100)
        )
        < 0.15
    )


@pytest.mark.parametrize("serial", ["id", "xxhash64(id)"])
def test_with_lag_distributes_hot_key(hot_visits, as_on_a_cluster, serial):
    inspections_df = hot_visits.selectExpr("camis", "day", f"{serial} AS id")
    assert (
        get_largest_task_share(
            with_lag(inspections_df, "camis", "day", "id", "id", block=200)
        )
        < 0.15
    )


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write a skewed store: one permit has half the inspections; one inspection and one code have half the links."""
    ids = range(24_000)
    return write_tables(
        tmp_path_factory.mktemp("hot"),
        restaurants=[{"camis": str(n)} for n in ids[:9000]],
        violations=[{"violation_code": "0"}],
        inspections=[
            {"id": n, "camis": str(n % 2 * n), "inspection_date": date(2022, 1, 1)}
            for n in ids
        ],
        inspection_violations=[
            {
                "id": n,
                "inspection_id": n % 2 * 3 * n,
                "violation_code": str(n % 2 * (n % 7)),
            }
            for n in ids
        ],
    )


@pytest.mark.parametrize(
    "query, sql, hot_keys",
    [
        (audits.flatten_store, audits_sql.FLATTEN_STORE, 3),
        (dashboard.top_violations, dashboard_sql.TOP_VIOLATIONS, 2),
        (
            history.restaurant_inspection_profile,
            history_sql.RESTAURANT_INSPECTION_PROFILE,
            1,
        ),
    ],
    ids=["flatten", "top", "profile"],
)
def test_row_level_joins_are_salted_and_match_sql(
    spark, hot_dir, as_on_a_cluster, query, sql, hot_keys
):
    result_df = query(spark, hot_dir)
    assert (
        len(re.findall(r"SortMergeJoin \[\S+ _salt", get_physical_plan(result_df)))
        == hot_keys
    )
    assert_tables_equal(result_df.toArrow(), run_sql(hot_dir, sql))


def test_repair_store_matches_sql_with_hot_keys(spark, hot_dir, as_on_a_cluster):
    assert_tables_equal(
        loading.repair_store(spark, hot_dir).toArrow(),
        run_sql(hot_dir, loading_sql.REPAIR_STORE),
    )


def test_load_scans_input_twice_and_prunes_other_months(
    spark, workspace, tmp_path, as_on_a_cluster, settings
):
    settings({"parquet.page.row.count.limit": "100"})
    ids = range(3000)
    inspection = {
        "camis": "1",
        "inspection_date": date(2022, 2, 9),
        "inspection_type": "x",
    }
    store = workspace.store.restore(
        make_store_tables(
            spark,
            inspections=[
                {**inspection, "id": n, "inspection_date": date(2022, 1 + n % 3, 1)}
                for n in ids
            ],
            inspection_violations=[
                {"id": n, "inspection_id": n, "violation_code": "A1"} for n in ids
            ],
        )
    )
    inspection["record_date"] = date(2023, 1, 1)
    write_tables(
        tmp_path,
        cleaned_inspections=[
            {**inspection, "row_id": 1, "file_name": "a.csv", "violation_code": "A1"}
        ],
    )
    batch_df = read_table(spark, str(tmp_path), "cleaned_inspections")
    with executed_nodes(spark) as nodes:
        load_rows(store, batch_df, "incremental", rejects=workspace.rejects)

    def get_scan_row_counts(path: str) -> list[int]:
        return [
            node.rows
            for node in nodes
            if node.name.startswith("Scan") and path in node.text
        ]

    restore_load_id, _ = store.snapshot().loads
    assert get_scan_row_counts("cleaned_inspections") == [1, 1]
    assert set(
        get_scan_row_counts(f"inspection_violations/load={restore_load_id}")
    ) == {1000}
    assert set(get_scan_row_counts(f"inspections/load={restore_load_id}")) == {1000}


def test_cleaning_scans_and_shuffles_once_and_distributes_skewed_file(
    spark, sample_dir, workspace, as_on_a_cluster
):
    raw_df = read_table(spark, sample_dir, "raw_inspections")
    raw_df = raw_df.withColumn("file_name", expr("IF(row_id % 9 = 0, 'a', 'b')"))
    raw_df = save_table(
        raw_df.repartition(spark.sparkContext.defaultParallelism),
        workspace.root,
        "raw_inspections",
    )
    with executed_nodes(spark) as nodes:
        clean_rows(raw_df, workspace.cleaned)
    assert (
        sum(
            node.name.startswith("Scan") and "raw_inspections" in node.text
            for node in nodes
        )
        == 1
    )
    assert sum(node.name == "Exchange" and node.rows > 100 for node in nodes) == 1
    assert not any("RLIKE" in node.text for node in nodes if node.name == "Filter")
    assert len(workspace.cleaned.read(["b"]).inputFiles()) == 16


def test_cleaning_shuffles_record_text_as_single_column(
    spark, awkward_dir, as_on_a_cluster
):
    plan = get_physical_plan(
        cleaning.clean_and_tally(read_table(spark, awkward_dir, "raw_inspections"))
    )
    (shuffle_keys,) = re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
    assert "_line" in shuffle_keys and "violation_description" not in shuffle_keys


def test_load_casts_coordinates_only_for_retained_restaurants(
    spark, awkward_dir, workspace, settings
):
    settings({"spark.sql.debug.maxToStringFields": "100"})
    with executed_nodes(spark) as nodes:
        load_rows(
            workspace.store, read_table(spark, awkward_dir, "cleaned_inspections")
        )
    cast_node_texts = [node.text for node in nodes if "as decimal(10,7)" in node.text]
    assert cast_node_texts and not any(
        "inspection_date" in text for text in cast_node_texts
    )


@pytest.fixture
def forty_shares_dir(spark, tmp_path, monkeypatch, settings):
    """Write raw rows as adjacent duplicate pairs totalling 40x BYTES_PER_TASK, and set two shuffle partitions."""
    raw_df = spark.range(0, 8000, 1, 80).selectExpr(
        "id AS row_id",
        "'a.csv' AS file_name",
        "string(id DIV 2) AS camis",
        "'x' AS dba",
    )
    save_table(raw_df, str(tmp_path), "raw_inspections")
    total_bytes = sum(
        part_file.stat().st_size
        for part_file in tmp_path.glob("raw_inspections.parquet/*.parquet")
    )
    monkeypatch.setattr(runtime, "BYTES_PER_TASK", total_bytes // 40, raising=False)
    settings(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        }
    )
    return str(tmp_path)


def count_tasks_per_stage(spark, action) -> list[int]:
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids() -> set[int]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    prior_job_ids = get_job_ids()
    action()
    stage_ids = sorted(
        {
            stage
            for job in get_job_ids() - prior_job_ids
            for stage in tracker.getJobInfo(job).stageIds
        }
    )
    return [
        info.numCompletedTasks
        for info in map(tracker.getStageInfo, stage_ids)
        if info and info.numCompletedTasks
    ]


def test_cleaning_parallelism_scales_with_input_size(
    spark, forty_shares_dir, workspace
):
    raw_df = read_table(spark, forty_shares_dir, "raw_inspections")
    scan_tasks, write_tasks, *_ = count_tasks_per_stage(
        spark, lambda: clean_rows(raw_df, workspace.cleaned)
    )
    assert scan_tasks >= 40 and write_tasks >= 40
    assert collect_sorted_rows(workspace.cleaned.read(), "row_id") == [
        (n,) for n in range(0, 8000, 2)
    ]
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_deduplication_parallelism_scales_with_input_size_without_shuffling_long_text(
    spark, forty_shares_dir
):
    with executed_nodes(spark) as nodes:
        scan_tasks, reduce_tasks, *_ = count_tasks_per_stage(
            spark, lambda: remove_duplicate_rows(spark, forty_shares_dir)
        )
    assert scan_tasks >= 40 and reduce_tasks >= 40
    (shuffle,) = (
        node for node in nodes if node.name == "Exchange" and "camis" in node.text
    )
    assert "violation_description" not in shuffle.text
    deduplicated_df = remove_duplicate_rows(spark, forty_shares_dir)
    assert collect_sorted_rows(deduplicated_df, "row_id", "copies") == [
        (n, 2) for n in range(0, 8000, 2)
    ]


@pytest.mark.parametrize("clean", [cleaning.clean, cleaning.clean_and_tally])
def test_cleaning_codegen_stays_below_jit_method_size_limit(
    spark, sample_dir, settings, capsys, clean
):
    settings({"spark.sql.adaptive.enabled": "false"})
    clean(read_table(spark, sample_dir, "raw_inspections")).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(
        Dashboard(open_tables(spark, sample_dir), dashboard.FEATURED).score_by_cuisine()
    )
    assert (
        "GreaterThanOrEqual(inspection_date,2021-01-01)" in plan
        and "TakeOrderedAndProject" in plan
    )
    assert set(re.findall("ReadSchema: struct<(.*)>", plan)) == {
        "camis:string,inspection_date:date,score:smallint",
        "camis:string,cuisine_description:string",
    }


def test_repartitions_only_inputs_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, 1, parallelism)
    assert runtime.repartition_if_needed(partitioned_df, "id") is partitioned_df
    assert (
        runtime.repartition_if_needed(
            spark.range(0, 100, 1, 1), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "job")
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert runtime.scratch_dir(session, "job").startswith("hdfs:///shared/job-")


def test_conf_defaults_respect_session_values_and_are_unset_on_exit(spark, settings):
    explicit_key = "spark.sql.parquet.columnarReaderBatchSize"
    unset_key = "parquet.page.size.row.check.min"
    settings({explicit_key: "99"})
    with runtime.large_row_conf(spark):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("99", "1")
    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key, None)) == (
        "99",
        None,
    )


def test_strictness_matches_ridge_solution_with_over_1000_levels(spark, tmp_path):
    rng = random.Random(0)
    restaurants = [
        {
            "camis": str(n),
            "nta": f"n{n % 1200}",
            "cuisine_description": rng.choice("abcde"),
        }
        for n in range(3000)
    ]
    inspections = [
        {**row, "inspection_type": rng.choice("xy"), "score": rng.randrange(50)}
        for row in restaurants * 2
    ]
    data_dir = write_tables(tmp_path, restaurants=restaurants, inspections=inspections)
    actual = regions.adjusted_area_strictness(spark, data_dir).collect()

    levels = np.array([row.level for row in actual])
    scores = np.array([row["score"] for row in inspections])
    factors = ("nta", "cuisine_description", "inspection_type")
    design = sum(
        np.array([row[name] for row in inspections])[:, None] == levels
        for name in factors
    ).astype(float)
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(levels)),
        design.T @ (scores - scores.mean()),
    )
    assert len(actual) > 1000
    assert [row.adjusted_mean for row in actual] == pytest.approx(
        scores.mean() + effects, abs=1e-8
    )


def test_identity_linking_resolves_long_chain_to_one_component(spark, tmp_path):
    # Synthetic permits: each shares a phone with one neighbour and a name and address with the other.
    chain = [
        {
            "camis": str(permit),
            "phone": f"290555{n // 2:04d}",
            "dba": f"N{(n + 1) // 2}",
        }
        for n, permit in enumerate(random.Random(0).sample(range(10_000), 600))
    ]
    address = {"building": "1", "street": "A", "boro": "B", "zipcode": "21001"}
    data_dir = write_tables(tmp_path, restaurants=[row | address for row in chain])
    linked_rows = (
        audits.link_restaurant_identities(spark, data_dir).drop("camis").collect()
    )
    assert len(linked_rows) == 600 and len(set(linked_rows)) == 1
