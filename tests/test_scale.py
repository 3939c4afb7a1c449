"""Test scalability on large, skewed tables: query plans, hot keys and long chains in graphs."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from rxreach.operators import components
from rxreach.operators.joins import join_lookup, create_local_table
from rxreach.operators.ordering import priority_order
from rxreach.operators.running import with_row_numbers
from rxreach.queries import all_queries, get_reference_sql
from rxreach.scratch import stage
from tests.support import assert_matches_sql, assert_same_rows

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, datasets, capsys):
    def explain_query(name):
        QUERIES[name](spark, datasets["delivered"]).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def nodes(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


@pytest.mark.parametrize(
    "name", ["tier_call_list", "flag_priority", "reconcile_tier_lists", "sample_fixed"]
)
def test_tiering_and_sampling_do_not_shuffle(plan_of, name):
    assert set(nodes(plan_of(name))) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
        "AdaptiveSparkPlan",
    }


def test_cleaning_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("project_prescribers")
    pushed_filters = re.search("PushedFilters: (.*)", plan).group(1)
    assert "In(prscrbr_type" in pushed_filters and "LessThan(tot_clms" in pushed_filters
    assert "prscrbr_city" not in plan and "Exchange" not in nodes(plan)


def test_call_list_pushes_down_tier_boundary_filter(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThan\(trx_count", plan_of("tier_call_list")
    )


def test_regional_workload_prunes_columns_and_avoids_window_sort(plan_of):
    plan = plan_of("regional_workload")
    assert (
        "ReadSchema: struct<row_no:bigint,region:string,trx_count:bigint,nrx_count:bigint>"
        in plan
    )
    assert "Window" not in nodes(plan) and "partial_sum" in plan


@pytest.mark.parametrize(
    "name", ["tile_decile", "equal_volume_deciles", "tier_history", "snapshot_diff"]
)
def test_row_level_windows_share_one_partitioned_shuffle(plan_of, name):
    plan = plan_of(name)
    assert nodes(plan).count("Exchange") == 1 and "SinglePartition" not in plan


def test_grouped_running_sums_shuffle_input_once(spark, setting, capsys):
    df = spark.range(5000).selectExpr(
        "id AS row_no", "id % 7 AS trx_count", "nullif(id % 3, 0) AS team"
    )
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        with_row_numbers(df, priority_order(), "place", ["team"]).explain()
    plan = capsys.readouterr().out
    large_side_lines = [
        line for line in plan.splitlines() if line.lstrip().startswith(":")
    ]
    assert (
        sum("Exchange" in line for line in large_side_lines) == 1
        and "SinglePartition" not in plan
    )


@pytest.mark.parametrize(
    ("team", "largest", "scans"),
    [("id % 100", 50, 1), ("if(id < 1000, 0, id)", 1000, 2)],
)
def test_row_numbering_splits_only_oversized_groups(
    spark, capsys, team, largest, scans
):
    df = spark.range(5000).selectExpr(
        "id AS row_no", "nullif(id % 7, 0) AS trx_count", f"nullif({team}, 0) AS team"
    )
    numbered_df = with_row_numbers(
        df, priority_order(), "place", ["team"], rows=5000, largest_group=largest
    )
    numbered_df.explain()
    assert capsys.readouterr().out.count("Range (") == scans
    assert_same_rows(
        numbered_df, with_row_numbers(df, priority_order(), "place", ["team"])
    )


@pytest.mark.parametrize(
    "name",
    [
        "capacity_coverage",
        "check_extract_files",
        "nrx_proxy_error",
        "reallocate_headcount",
        "regional_concentration",
        "tile_within_state",
        "validate_prescribers",
        "volume_concentration",
        "volume_outliers",
    ],
)
def test_results_match_reference_sql_with_broadcast_disabled(
    spark, datasets, setting, name
):
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        result_df = QUERIES[name](spark, datasets["delivered"])
        assert_matches_sql(
            result_df, get_reference_sql(QUERIES[name]), datasets["delivered"]
        )


@pytest.mark.parametrize("hot_key", ["7L", "NULL"])
def test_join_distributes_hot_key_across_tasks(spark, setting, hot_key):
    skewed_df = spark.range(120_000, numPartitions=16).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(100_000).selectExpr("id AS key", "-id AS value")
    with (
        setting("spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting("spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        by_task = (
            join_lookup(skewed_df, lookup_df, ["key"])
            .withColumn("task", spark_partition_id())
            .groupBy("task")
        )
        task_stats = by_task.agg(
            expr("count_if(value <=> if(key < 100000, -key, NULL)) AS right"),
            F.count("*"),
        ).collect()
    assert (
        sum(correct_count for _, correct_count, _ in task_stats)
        == sum(count for _, _, count in task_stats)
        == 120_000
    )
    assert max(count for _, _, count in task_stats) < 120_000 / 4


def test_size_is_measured_before_compression(spark):
    assert stage(spark.range(1000).selectExpr("repeat('x', 10) AS text")).is_small
    assert not stage(
        spark.range(1000).selectExpr("repeat('x', 50000) AS text")
    ).is_small


def test_connected_components_handles_chains_stars_and_cycles(
    spark, lookup_size, monkeypatch
):
    node_ids = random.Random(6).sample(range(-(10**15), 10**15), 150)
    chain = sorted(node_ids[:100])
    star = node_ids[100:140]
    cycle = node_ids[140:]
    edges = [
        *zip(chain, chain[1:]),
        *[(max(star), node) for node in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    merge_calls = []
    merge_targets = components._merge_targets
    monkeypatch.setattr(
        components,
        "_merge_targets",
        lambda *args: merge_calls.append(args) or merge_targets(*args),
    )
    components_df = components.connected_components(
        create_local_table(spark, edges + edges[:9], "a long, b long")
    )
    assert_same_rows(
        components_df,
        [
            (node, min(group), len(group))
            for group in (chain, star, cycle)
            for node in group
        ],
    )
    assert len(merge_calls) <= 12
