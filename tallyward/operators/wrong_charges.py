"""Report charges on cancelled or stalled orders, the customers affected and the refunds owed.

These functions take `cash`, which has one row per order and is built by `ledger.order_cash`. The amount
owed therefore does not depend on how many shipment rows the carrier sent.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.frames import band_label
from tallyward.functions.joins import skew_join_lookup
from tallyward.functions.money import percent, total, total_or_zero
from tallyward.functions.times import day_of, timestamp_ntz_lit, whole_hours_between
from tallyward.operators.ledger import (
    is_charged,
    is_refund_completed,
    net_charged_amount,
)
from tallyward.operators.treasury import running_balance

# The statuses in which an order should not have been charged.
UNFULFILLED_STATUSES = ("cancelled", "placed")

# How long a charged order may stay in `placed`.
PLACED_LIMIT_HOURS = 48

AGE_BAND_DAYS = (30, 90, 180)

_WHITE_SPACE = r"[\x09-\x0D\pZ]"


def stuck_placed_alerts(
    cash: DataFrame, as_of: datetime, limit_hours: float = PLACED_LIMIT_HOURS
) -> DataFrame:
    """Return charged orders that are still `placed` more than `limit_hours` after they were ordered."""
    is_overdue = F.col("ordered_at") < timestamp_ntz_lit(
        as_of - timedelta(hours=limit_hours)
    )
    return cash.filter(
        (F.col("order_status") == "placed") & is_charged() & is_overdue
    ).select(
        "order_id",
        "customer_id",
        "currency",
        "ordered_at",
        whole_hours_between("ordered_at", timestamp_ntz_lit(as_of)).alias(
            "hours_in_placed"
        ),
        "payment_amount",
        net_charged_amount().alias("still_held"),
    )


def _get_orders_owed_refunds(cash: DataFrame) -> DataFrame:
    """Return unfulfilled orders with a positive net charge. An over-refund on one order does not offset another."""
    is_unfulfilled = F.col("order_status").isin(*UNFULFILLED_STATUSES)
    return (
        cash.filter(is_unfulfilled & is_charged())
        .withColumn("owed", net_charged_amount())
        .filter(F.col("owed") > 0)
    )


def customer_refunds_owed(cash: DataFrame) -> DataFrame:
    """Aggregate outstanding refunds by customer and currency."""
    status = F.col("order_status")
    return (
        _get_orders_owed_refunds(cash)
        .groupBy("customer_id", "currency")
        .agg(
            F.count("*").alias("orders"),
            *(
                total_or_zero("owed", where=status == name).alias(f"owed_{name}")
                for name in UNFULFILLED_STATUSES
            ),
            total("owed").alias("amount_owed"),
            F.min("ordered_at").alias("first_ordered_at"),
        )
    )


def refunds_owed_ageing(cash: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate outstanding refunds by currency, order status and age band (days since payment).

    A recent balance may have a refund in progress; an old one will not be refunded without intervention.
    """
    days_held = F.datediff(day_of(timestamp_ntz_lit(as_of)), day_of("paid_at"))
    return (
        _get_orders_owed_refunds(cash)
        .groupBy(
            "currency",
            "order_status",
            band_label(days_held, AGE_BAND_DAYS).alias("days_held"),
        )
        .agg(F.count("*").alias("orders"), total("owed").alias("amount_owed"))
    )


def refund_reason_breakdown(refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate completed refunds by order status, refund currency and reason, grouping orphan refunds separately.

    Shows whether incorrect charges are deliberately corrected or only refunded through ordinary returns. Any
    single word counts as a reason code; multi-word reasons are grouped as `free_text`.
    """
    trimmed_reason = F.trim("refund_reason")
    reason = (
        F.when(trimmed_reason.isNull() | (trimmed_reason == ""), "not_given")
        .when(trimmed_reason.rlike(_WHITE_SPACE), "free_text")
        .otherwise(trimmed_reason)
    )
    completed = refunds.filter(is_refund_completed()).select(
        "order_id", "currency", "refund_amount", reason.alias("reason")
    )
    totals_window = Window.partitionBy("order_known", "order_status", "currency")
    return (
        skew_join_lookup(
            completed,
            orders.select("order_id", "order_status", F.lit(True).alias("found")),
            "order_id",
        )
        .groupBy(
            F.isnotnull("found").alias("order_known"),
            "order_status",
            "currency",
            "reason",
        )
        .agg(
            F.count("*").alias("refunds"),
            total_or_zero("refund_amount").alias("refunded"),
        )
        .withColumn(
            "share_pct", percent("refunded", F.sum("refunded").over(totals_window))
        )
    )


def daily_cancellation_reconciliation(cash: DataFrame) -> DataFrame:
    """Reconcile each day's cancellations against their charges and refunds, with a running outstanding balance."""
    return (
        cash.filter(F.col("order_status") == "cancelled")
        .groupBy(day_of("status_updated_at").alias("cancel_date"), "currency")
        .agg(
            F.count("*").alias("cancelled_orders"),
            F.count_if(is_charged()).alias("charged_orders"),
            total_or_zero("payment_amount").alias("charged"),
            total_or_zero("refund_amount", where=is_charged()).alias("refunded"),
            total_or_zero(net_charged_amount()).alias("outstanding"),
        )
        .withColumn(
            "running_outstanding", running_balance("outstanding", "cancel_date")
        )
    )
