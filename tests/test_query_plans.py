"""Tests for the physical plan properties that determine whether queries scale to large datasets."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, nullifzero, spark_partition_id, when

from tests.comparing import as_tuples, assert_rows_equal
from tripmart.catalog import ready_made_queries
from tripmart.dashboard import panels
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.facts import project_fact
from tripmart.operators.lookup import semi_join, lookup
from tripmart.plans.load import replace_fact
from tripmart.sources.tables import YELLOW, read_bundle, read_facts, read_zones

READ_ONLY_QUERIES = {
    name: query
    for name, query in ready_made_queries().items()
    if query.__module__.split(".")[1]
    in ("dashboard", "operators", "quality", "reports", "models")
}


def get_query_plan(df, mode="simple"):
    with redirect_stdout(StringIO()) as stdout:
        df.explain(mode=mode)
    return stdout.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_queries_avoid_cross_joins_single_partition_sorts_and_python_udfs(
    spark, odd_dir, name
):
    plan = get_query_plan(READ_ONLY_QUERIES[name](spark, odd_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
    assert not re.search(r"(Window|Sort) [^\n]*\n[^\n]*Exchange SinglePartition", plan)


def test_cleaning_and_projection_run_in_single_stage(spark, sample_dir):
    plan = get_query_plan(
        project_fact(clean_trips(read_bundle(spark, sample_dir, YELLOW)))
    )
    assert "Exchange" not in plan and "*(2)" not in plan


def test_month_filter_prunes_warehouse_partitions_and_reads_one_column(
    spark, warehouse, odd_dir
):
    replace_fact(warehouse, read_facts(spark, odd_dir))
    plan = get_query_plan(
        panels.daily_trips(warehouse.facts(), ["2024-05", "2023-02"]), "formatted"
    )
    assert re.search(
        r"PartitionFilters: \[pickup_month#\d+ IN \(2023-02,2024-05\)\]", plan
    )
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz>" in plan


def test_adjacent_months_push_down_as_single_range_on_unpartitioned_table(
    spark, sample_dir
):
    facts_df = read_facts(spark, sample_dir)
    plan = get_query_plan(
        panels.incident_rate(facts_df, ["2024-01", "2023-12"]), "formatted"
    )
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2023-12-01T00:00)" in plan
    assert "LessThan(tpep_pickup_datetime,2024-02-01T00:00)" in plan


def test_top_zones_aggregates_before_join(spark, sample_dir):
    plan = get_query_plan(
        panels.top_zones(read_facts(spark, sample_dir), read_zones(spark, sample_dir))
    )
    assert (
        plan.index("TakeOrderedAndProject")
        < plan.index("Join")
        < plan.index("HashAggregate")
    )


def test_wait_for_next_pickup_shuffles_events_and_daily_rows_once_each(
    spark, sample_dir
):
    plan = get_query_plan(READ_ONLY_QUERIES["wait_for_next_pickup"](spark, sample_dir))
    daily_plan, _, event_plan = plan.rpartition("Window")
    assert (daily_plan.count("Exchange"), event_plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_above_broadcast_limit_is_salted_and_returns_same_rows(
    spark, session_setting, how
):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    id_col = col("id")
    skewed_key = when(id_col % 2 == 0, 0).when(id_col % 7 > 0, id_col % 50)
    skewed_df = spark.range(4000, numPartitions=32).withColumn("key", skewed_key)
    lookup_df = spark.range(40).select(
        id_col.alias("listed"), (id_col * 2).alias("value")
    )
    on = col("key") == col("listed")

    broadcast_df = lookup(skewed_df, lookup_df, on, how)
    salted_df = lookup(skewed_df, lookup_df, on, how, limit_bytes=100)

    assert "BroadcastHashJoin" in get_query_plan(
        broadcast_df
    ) and "Broadcast" not in get_query_plan(salted_df)
    assert_rows_equal(salted_df, as_tuples(broadcast_df))
    partition_counts_df = salted_df.groupBy(spark_partition_id()).agg(
        count_if(col("key") == 0).alias("hot")
    )
    assert partition_counts_df.agg(F.max("hot")).first()[0] <= 2000 / 3


@pytest.mark.parametrize(("limit_keys", "joins"), [(4, False), (3, True)])
def test_semi_join_switches_from_filter_to_join_above_key_limit(
    spark, limit_keys, joins
):
    left_df = spark.range(12).select(nullifzero(col("id") % 6).alias("key"))
    right_df = spark.range(8).select(nullifzero(col("id") % 4).alias("key"))
    matched_df = semi_join(left_df, right_df, "key", limit_keys)
    assert ("Join" in get_query_plan(matched_df)) == joins
    assert_rows_equal(matched_df, [(1,), (2,), (3,)] * 2)
