"""Streaming jobs for payment attempts and gateway webhooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.money import ratio
from tallyward.functions.times import day_of, hour_of
from tallyward.operators.payments import (
    SETTLEMENT_COLUMNS,
    failed,
    first_settlement_value,
    succeeded,
)
from tallyward.operators.staging import stg_payments
from tallyward.operators.webhooks import accepted, validate_deliveries
from tallyward.streaming.rollup import maintain_rollup
from tallyward.streaming.runner import StreamJob


def stream_settlement_dedup(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Deduplicate successful payments to the earliest settlement per order, and quarantine those with no order id.

    `dropDuplicates` would keep the first row to arrive. An aggregation keeps the earliest settlement even when
    it arrives late.
    """
    job = StreamJob(
        "stream_settlement_dedup",
        spark,
        source,
        target,
        files_per_batch,
        interval,
        state_partitions,
    )
    successful_payments = stg_payments(job.feed("raw_payments")).filter(succeeded())
    has_order = F.col("order_id").isNotNull()
    earliest_settlements = (
        successful_payments.filter(has_order)
        .groupBy("order_id")
        .agg(first_settlement_value(F.struct(*SETTLEMENT_COLUMNS)).alias("survivor"))
        .select("survivor.*")
    )
    settlements_table = job.range_table(
        "settlements", ["order_id"], like=earliest_settlements
    )
    quarantine_table = job.range_table(
        "quarantine", ["payment_id"], like=successful_payments
    )

    def upsert_settlements(batch_df: DataFrame, _batch_id: int) -> None:
        settlements_table.upsert(batch_df)

    def quarantine_payments(batch_df: DataFrame, _batch_id: int) -> None:
        quarantine_table.append_new(batch_df.distinct())

    job.run(
        settlements=earliest_settlements.writeStream.outputMode("update").foreachBatch(
            upsert_settlements
        ),
        quarantine=successful_payments.filter(~has_order).writeStream.foreachBatch(
            quarantine_payments
        ),
    )
    return settlements_table.read()


def stream_gateway_health(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain hourly counts of rejected deliveries, redeliveries and failed payments in the webhook stream."""
    job = StreamJob(
        "stream_gateway_health",
        spark,
        source,
        target,
        files_per_batch,
        interval,
        state_partitions,
    )
    # Each hour's rejected deliveries are grouped under a null `attempt` key.
    is_attempt = F.col("attempt").isNotNull()
    attempt_metrics = (
        validate_deliveries(job.feed("payment_webhooks"))
        .groupBy(
            hour_of("received_at").alias("hour_start"),
            F.when(accepted(), F.col("payment_id")).alias("attempt"),
        )
        .agg(
            F.count("*").alias("deliveries"),
            (F.count_if(failed()) > 0).cast("bigint").alias("failed_attempts"),
        )
        .withColumn("attempts", is_attempt.cast("bigint"))
        .withColumn("rejected", F.when(is_attempt, 0).otherwise(F.col("deliveries")))
    )

    def build_report(hourly_totals: DataFrame) -> DataFrame:
        return hourly_totals.select(
            "hour_start",
            "deliveries",
            "rejected",
            "attempts",
            (F.col("deliveries") - F.col("rejected") - F.col("attempts")).alias(
                "redeliveries"
            ),
            "failed_attempts",
            ratio("failed_attempts", "attempts").alias("failure_rate"),
        )

    return maintain_rollup(
        job,
        attempt_metrics,
        key=["attempt", "hour_start"],
        by=["hour_start"],
        present=build_report,
    )


def stream_retry_recovery(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain the share of orders with a failed payment that were eventually paid, by date of first failure."""
    job = StreamJob(
        "stream_retry_recovery",
        spark,
        source,
        target,
        files_per_batch,
        interval,
        state_partitions,
    )
    order_metrics = (
        stg_payments(job.feed("raw_payments"))
        .filter(F.col("order_id").isNotNull() & (failed() | succeeded()))
        .groupBy("order_id")
        .agg(
            F.min(F.when(failed(), day_of("attempted_at"))).alias("failure_date"),
            F.bool_or(succeeded()).cast("bigint").alias("recovered"),
            F.lit(1).cast("bigint").alias("orders_with_failure"),
        )
        .filter(F.col("failure_date").isNotNull())
    )

    def build_report(daily_totals: DataFrame) -> DataFrame:
        # Drop dates left empty after late-arriving failures moved all their orders to earlier dates.
        return daily_totals.filter(F.col("orders_with_failure") > 0).select(
            "failure_date",
            "orders_with_failure",
            "recovered",
            (F.col("orders_with_failure") - F.col("recovered")).alias(
                "never_recovered"
            ),
            ratio("recovered", "orders_with_failure").alias("recovery_rate"),
        )

    return maintain_rollup(
        job, order_metrics, key=["order_id"], by=["failure_date"], present=build_report
    )
