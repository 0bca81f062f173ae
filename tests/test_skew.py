"""Test that skew handling matches standard joins and windows and distributes hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyward.functions.joins import (
    HOT_KEY_SETTING,
    skew_join_lookup,
    skew_join_children,
    find_hot_keys,
)
from tallyward.operators.sequences import OrderedGroups
from tallyward.session import session_settings
from tallyward.sources.partitioned import RangeTable
from tests.compare import assert_same_rows, rows

HOT_KEY = 7


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    settings = {
        HOT_KEY_SETTING: "300",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows share one hot key and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, HOT_KEY).when(row_id % 6 != 1, row_id % 200)
    value = F.nullif(row_id % 5, F.lit(0))
    return spark.range(0, 6000, numPartitions=8).select(
        row_id, key.alias("key"), value.alias("value")
    )


@pytest.fixture
def lookup(spark):
    return spark.range(5, 250).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )


def max_hot_key_partition_share(df):
    partition_counts = rows(
        df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count_if(F.col("key") == HOT_KEY))
    )
    return max(count for _, count in partition_counts) / sum(
        count for _, count in partition_counts
    )


def test_find_hot_keys_flags_only_frequent_keys(facts):
    is_hot_key = find_hot_keys(facts, F.col("key"))
    assert_same_rows(
        facts.filter(is_hot_key).select("key").distinct(), [(None,), (HOT_KEY,)]
    )
    assert facts.filter(is_hot_key.isNull()).isEmpty()
    assert find_hot_keys(facts, F.col("id")) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_lookup_matches_standard_join(facts, lookup, how):
    assert_same_rows(
        skew_join_lookup(facts, lookup, "key", how), facts.join(lookup, "key", how)
    )


def test_skew_join_children_matches_left_join(facts, lookup):
    assert_same_rows(
        skew_join_children(lookup, facts, "key"), lookup.join(facts, "key", "left")
    )


def test_skew_joins_distribute_hot_key_across_partitions(facts, lookup):
    assert max_hot_key_partition_share(facts.join(lookup, "key")) == 1
    assert max_hot_key_partition_share(skew_join_lookup(facts, lookup, "key")) < 0.2
    assert max_hot_key_partition_share(skew_join_children(lookup, facts, "key")) < 0.2


def test_range_table_distributes_hot_key_across_partitions(
    spark, facts, lookup, target
):
    table = RangeTable(spark, target, ["key"], skewed=True)
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    ):
        table.replace(facts)
        table.upsert(facts.filter("key = 8"))
    matched = table.lookup(lookup)
    assert_same_rows(table.read(), facts)
    assert_same_rows(matched, facts.filter("key >= 5"))
    assert max_hot_key_partition_share(table.read()) < 0.4
    assert max_hot_key_partition_share(matched) < 0.4


def test_ordered_groups_match_standard_window_functions(facts):
    groups = OrderedGroups(["key"], ["id"], facts)
    window = Window.partitionBy("key").orderBy("id")
    value = F.col("value")
    assert_same_rows(
        groups.with_next(facts, value, "x"),
        facts.withColumn("x", F.lead(value).over(window)),
    )
    assert_same_rows(
        groups.with_previous(facts, value, "x"),
        facts.withColumn("x", F.lag(value).over(window)),
    )
    assert_same_rows(
        groups.with_running_total(facts, value, "x"),
        facts.withColumn("x", F.sum(F.zeroifnull(value)).over(window)),
    )


def test_ordered_groups_distribute_hot_key_across_partitions(facts):
    windowed = OrderedGroups(["key"], ["id"], facts).with_next(
        facts, F.col("id"), "next"
    )
    assert max_hot_key_partition_share(windowed.filter("next IS NOT NULL")) < 0.4
