"""Tests for the skew-resistant operators: lookups, upserts and running sums."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tabfit.core.workspace import pin_as_parquet
from tabfit.operators.lookup import can_broadcast, lookup
from tabfit.operators.merge import get_latest_per_key, upsert
from tabfit.operators.ordering import with_running_sums
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows


def get_max_partition_fraction(df) -> float:
    sizes = [
        size
        for _, size in collect_sorted_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def entries(spark):
    return spark.range(0, 30_000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )


@pytest.mark.parametrize("hot_key", [4, 5, None], ids=["known", "unknown", "null"])
def test_lookup_distributes_hot_key_across_partitions(
    spark, as_if_large, entries, hot_key
):
    key = (
        F.when(F.col("id") % 2 == 1, F.lit(hot_key))
        .otherwise(F.col("id") / 2)
        .cast("bigint")
    )
    df = spark.range(0, 40_000, numPartitions=64).withColumn("key", key)

    joined_df = lookup(df, entries, ["key"])
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_rows(
        joined_df,
        collect_sorted_rows(df.join(entries, "key", "left").select(*joined_df.columns)),
    )
    assert (
        get_max_partition_fraction(joined_df.filter(~F.col("value").eqNullSafe(1)))
        < 0.3
    )


def test_hot_key_matches_lookup_key_of_wider_type(spark, as_if_large, entries):
    df = spark.range(0, 80, numPartitions=8).select(F.lit(4).alias("key"))
    assert_rows(lookup(df, entries, ["key"]), [(4, -4)] * 80)


def test_small_lookup_table_is_broadcast_without_shuffle(spark, entries):
    plan = get_physical_plan(lookup(spark.range(10).toDF("key"), entries, ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_can_broadcast_counts_bytes_rather_than_rows(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "64KB")
    assert can_broadcast(spark.range(1000))
    assert not can_broadcast(
        spark.range(10).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    )
    assert not can_broadcast(
        spark.range(10).select(F.array_repeat("id", 10_000).alias("list"))
    )


def test_lookup_rejects_column_name_collision(entries):
    with pytest.raises(ValueError, match="'value'"):
        lookup(entries, entries, ["key"])


def test_latest_per_key_keeps_entire_row_and_orders_nulls_first(table):
    df = table(
        "value string, key int, time int, id int",
        [("a", 1, None, 9), ("b", 1, 5, 1), (None, 1, 5, 2), ("d", None, None, 3)],
    )
    latest_df = get_latest_per_key(df, ["key"], ["time", "id"])
    assert_rows(latest_df, [(None, 1, 5, 2), ("d", None, None, 3)])
    assert "partial_max_by" in get_physical_plan(latest_df)


@pytest.mark.parametrize("keys", [[1, 1], [None]])
def test_upsert_rejects_duplicate_or_null_source_keys(table, keys):
    target_df = table("key int, value int", [(1, 0)])
    with pytest.raises(ValueError, match="unique and not null"):
        upsert(
            target_df, table("key int, value int", [(key, 1) for key in keys]), "key"
        )


def test_upsert_scans_and_shuffles_target_values_once(spark, as_if_large, entries):
    target_df = pin_as_parquet(entries)
    plan = get_physical_plan(
        upsert(target_df, spark.range(5).selectExpr("id AS key", "id AS value"), "key")
    )
    plan_above_scan, _ = plan.split("ReadSchema: struct<key:bigint,value:bigint>")
    assert plan_above_scan.count("Exchange") == 1 and plan.count("SortMergeJoin") == 2


def test_running_sums_cross_partition_boundaries(table, as_if_large):
    rng = random.Random(3)
    groups = ["hot"] * 6 + [None] * 3 + ["a", "z"]
    rows = [
        (rng.choice(groups), position, rng.randrange(-3, 9)) for position in range(3000)
    ]
    totals, expected = defaultdict(int), []
    for group, position, value in reversed(rows):
        totals[group] += value
        expected.append((group, position, value, totals[group]))

    df = table("group string, place int, value int", rows)
    result_df = with_running_sums(
        df, ["group"], [F.desc("place")], {"total": F.col("value")}
    )
    assert_rows(result_df, expected)


def test_running_sums_distribute_single_group_across_partitions(spark, as_if_large):
    ranked_df = with_running_sums(
        spark.range(20_000), [], [F.col("id")], {"rank": F.lit(1)}
    )
    matching_df = ranked_df.filter(F.col("rank") == F.col("id") + 1)
    assert matching_df.count() == 20_000
    assert get_max_partition_fraction(matching_df) < 0.3
