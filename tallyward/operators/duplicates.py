"""Audits of duplicate gateway settlements: counts, revenue impact and row-level detail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.frames import union_by_name
from tallyward.functions.joins import skew_join_lookup
from tallyward.functions.money import cast_to_total_type
from tallyward.functions.times import seconds_between
from tallyward.operators.payments import succeeded


def duplicate_payment_audit(payments: DataFrame) -> DataFrame:
    """Count orders with multiple successful payments and their duplicate rows, and estimate overstated revenue.

    The estimate is (n - 1) / n of the sum of an order's n successful payments. It does not depend on which row is
    retained, so it validates deduplication independently. The two agree when duplicates have equal amounts.
    """
    order_totals = (
        payments.filter(succeeded())
        .groupBy("order_id")
        .agg(F.count("*").alias("copies"), F.sum("payment_amount").alias("logged"))
    )
    totals_by_payment_count = (
        order_totals.filter(F.col("copies") > 1)
        .groupBy("copies")
        .agg(
            F.count("*").alias("orders"),
            (F.sum("logged") * 100).cast("decimal(28,0)").alias("cents"),
        )
    )

    # Sum whole and fractional cents separately to avoid intermediate rounding.
    cents = F.col("cents")
    payment_count = F.col("copies").cast("decimal(15,0)")
    whole_cents = F.sum(
        cents - ((cents - cents % payment_count) / payment_count).cast("decimal(28,0)")
    ).cast("decimal(24,0)")
    fractional_cents = F.sum(cents % payment_count / payment_count).cast(
        "decimal(24,13)"
    )
    return totals_by_payment_count.agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders_double_logged"),
        F.sum(F.col("orders") * (F.col("copies") - 1)).alias("duplicate_rows"),
        cast_to_total_type(F.round(whole_cents - fractional_cents) / 100).alias(
            "overstated_revenue"
        ),
    )


def dedup_row_reconciliation(payments: DataFrame, settled: DataFrame) -> DataFrame:
    """Count successful payment rows before and after deduplication."""
    before_dedup = payments.filter(succeeded()).select(F.lit(1).alias("before_dedup"))
    after_dedup = settled.select(F.lit(1).alias("after_dedup"))
    combined = union_by_name([before_dedup, after_dedup])
    return combined.agg(*(F.count(name).alias(name) for name in combined.columns))


def duplicate_webhook_evidence(payments: DataFrame, settled: DataFrame) -> DataFrame:
    """Pair each dropped settlement with the retained one, reporting the lag and whether amount and currency match."""
    successful_payments = payments.filter(succeeded() & F.col("order_id").isNotNull())
    retained_payments = settled.select(
        "order_id",
        F.struct("payment_id", "payment_amount", "currency", "processed_at").alias(
            "kept"
        ),
    )
    same_amount = F.col("payment_amount").eqNullSafe(F.col("kept.payment_amount"))
    same_currency = F.col("currency").eqNullSafe(F.col("kept.currency"))
    return (
        skew_join_lookup(successful_payments, retained_payments, "order_id", "inner")
        .filter(F.col("payment_id") != F.col("kept.payment_id"))
        .select(
            "payment_id",
            "order_id",
            F.col("kept.payment_id").alias("kept_payment_id"),
            "payment_amount",
            "currency",
            "gateway_fee",
            F.floor(seconds_between("kept.processed_at", "processed_at"))
            .cast("bigint")
            .alias("lag_seconds"),
            (same_amount & same_currency).alias("same_charge"),
        )
        .distinct()
    )
