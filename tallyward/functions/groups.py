"""Grouped operations on high-cardinality keys, with bounded memory per task."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.frames import union_by_name
from tallyward.functions.joins import find_hot_keys

# Approximate number of rows each task aggregates, sorts or joins. This also bounds the groups per task.
ROWS_PER_TASK_SETTING = "spark.tallyward.idRowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000


def in_bounded_tasks(
    step: Callable[..., DataFrame],
    key: str,
    *inputs: DataFrame,
    shortlist: Callable[[DataFrame], DataFrame] = lambda df: df,
    weight: int = 1,
) -> DataFrame:
    """Run `step(*inputs)` on partitions of bounded size. The step must process each `key` independently.

    Adaptive query execution (AQE) sizes tasks by compressed bytes and never exceeds the shuffle partition count.
    This function sizes them by row count instead. Inputs are counted and sampled first, so persist expensive ones.

    Only hot keys benefit from map-side reduction, so their rows are passed to the step without repartitioning.
    A step that sorts would buffer all of those rows, so pass a `shortlist` that prefilters to the ones it may need.
    `weight` multiplies the partition count, for steps that buffer wide rows.
    """
    keys_df = union_by_name(df.select(key) for df in inputs)
    spark = keys_df.sparkSession
    num_tasks = ceil(
        weight
        * keys_df.count()
        / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    )
    if num_tasks <= 1:
        return step(*inputs)
    num_tasks = max(num_tasks, weight * spark.sparkContext.defaultParallelism)
    is_hot = find_hot_keys(keys_df, F.col(key))
    if is_hot is None:
        return step(*(df.repartition(num_tasks, key) for df in inputs))
    non_hot_df = step(
        *(df.filter(~is_hot).repartition(num_tasks, key) for df in inputs)
    )
    return non_hot_df.unionByName(
        step(*(shortlist(df.filter(is_hot)) for df in inputs))
    )


def aggregate_per_id(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by `key`, excluding null keys. Triggers a row count to choose the number of partitions.

    ID-only rows compress so well that AQE would give a single task a hash table with over ten million entries.
    """
    return in_bounded_tasks(
        lambda subset: subset.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*aggregates),
        key,
        df,
    )
