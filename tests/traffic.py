"""Test helpers that measure rows read, rows shuffled and rows per task."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.groups import (
    ROWS_PER_TASK_SETTING,
    aggregate_per_id,
    in_bounded_tasks,
)
from tallyward.functions.joins import HOT_KEY_SETTING
from tallyward.operators import payments, periods
from tallyward.plans import books
from tallyward.session import session_settings
from tallyward.sources.partitioned import RangeTable


def count_rows_read(
    spark: SparkSession, job: Callable[..., object], *args: object
) -> int:
    """Run the job and return the number of rows its tasks read from storage, including repeated reads."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job(spark, *args)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


@contextmanager
def gathered_rows() -> Iterator[Counter[str]]:
    """Count the rows shuffled into partitions by writes within the block, keyed by table name."""
    original_stage = RangeTable._stage
    row_counts = Counter()

    def stage_spy(self: RangeTable, df: DataFrame, *args: object) -> object:
        row_counts[Path(self.path).name] += df.count()
        return original_stage(self, df, *args)

    with patch.object(RangeTable, "_stage", stage_spy):
        yield row_counts


@contextmanager
def ids_per_task(spark: SparkSession, limit: int) -> Iterator[list[int]]:
    """Record how many IDs each quality check task aggregates within the block, targeting `limit` rows per task."""
    partition_sizes = []

    def aggregate_spy(*args: object) -> DataFrame:
        counts_df = aggregate_per_id(*args)
        partition_sizes.extend(
            size
            for _, size in counts_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return counts_df

    with (
        session_settings(spark, {ROWS_PER_TASK_SETTING: str(limit)}),
        patch("tallyward.operators.quality.aggregate_per_id", aggregate_spy),
    ):
        yield partition_sizes


@contextmanager
def orders_per_task(spark: SparkSession, limit: int) -> Iterator[Counter[str]]:
    """Record each `Books` step's maximum output rows per task within the block, targeting `limit` rows per task."""
    original_materialise = books.materialise
    max_partition_sizes = Counter()

    def record_max_size(step: str, df: DataFrame) -> DataFrame:
        for _, size in df.groupBy(F.spark_partition_id()).count().collect():
            max_partition_sizes[step] = max(max_partition_sizes[step], size)
        return df

    def make_spy(
        step: str, transform: Callable[..., DataFrame]
    ) -> Callable[..., DataFrame]:
        return lambda *args, **kwargs: record_max_size(step, transform(*args, **kwargs))

    def materialise_spy(df: DataFrame) -> DataFrame:
        if "order_id" in df.columns:
            record_max_size(
                "ledger" if "revenue_category" in df.columns else "settlements", df
            )
        return original_materialise(df)

    with (
        session_settings(spark, {ROWS_PER_TASK_SETTING: str(limit)}),
        patch.object(books, "materialise", materialise_spy),
        patch.object(
            payments, "order_attempts", make_spy("attempts", payments.order_attempts)
        ),
        patch.object(
            periods,
            "_sales_with_refunds",
            make_spy("sales", periods._sales_with_refunds),
        ),
    ):
        yield max_partition_sizes


@contextmanager
def sorted_payments_per_task(spark: SparkSession, limit: int) -> Iterator[list[int]]:
    """Record how many payments each task sorts for shared `Books` within the block, targeting `limit` rows per task."""
    original_first_per_key = payments.first_per_key
    partition_sizes = []

    def first_per_key_spy(df: DataFrame, *args: object) -> DataFrame:
        partition_sizes.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_first_per_key(df, *args)

    def bounded_tasks_spy(*args: object, **kwargs: object) -> DataFrame:
        with patch.object(payments, "first_per_key", first_per_key_spy):
            return in_bounded_tasks(*args, **kwargs)

    with (
        session_settings(
            spark,
            {ROWS_PER_TASK_SETTING: str(limit), HOT_KEY_SETTING: str(limit // 10)},
        ),
        patch.object(books, "in_bounded_tasks", bounded_tasks_spy),
    ):
        yield partition_sizes
