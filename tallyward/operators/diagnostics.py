"""Profiling and diagnostic queries for validating source feeds before reporting on them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.frames import explode_records, union_by_name
from tallyward.functions.joins import skew_join_lookup, skew_join_children, join_orders
from tallyward.functions.money import ratio, total, total_or_zero
from tallyward.functions.times import month_of, week_of
from tallyward.operators.checks import check_timestamp_order, updated_before_created
from tallyward.operators.ledger import (
    is_charged,
    has_settlement,
    order_cash,
    net_charged_amount,
    with_settlement,
)


def source_preview(feed: DataFrame, key: str, n: int = 20) -> DataFrame:
    """Return the first `n` rows, ordered by `key` so the preview is repeatable."""
    return feed.orderBy(key).limit(n)


def source_row_counts(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the label and row count of each feed."""
    return union_by_name(
        feed.agg(F.lit(label).alias("tbl"), F.count("*").alias("row_count"))
        for label, feed in feeds.items()
    )


def timestamp_year_check(
    raw_orders: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return each order's creation year, flagging out-of-range years that suggest the wrong timestamp unit."""
    year = F.year("created_at")
    return raw_orders.select(
        "order_id",
        "created_at",
        year.alias("yr"),
        (~year.between(first_year, last_year)).alias("out_of_range"),
    )


def order_status_breakdown(orders: DataFrame) -> DataFrame:
    """Summarise order count and value by status. On the raw feed, this also shows spelling variants."""
    return (
        orders.groupBy("order_status")
        .agg(F.count("*").alias("orders"), total("order_amount").alias("value"))
        .orderBy(F.desc("orders"), "order_status")
    )


def grain_check(df: DataFrame, key: str) -> DataFrame:
    """Count rows and distinct keys. If they differ, a join on the key can fan out or drop rows."""
    return df.agg(
        F.count("*").alias("row_count"), F.count_distinct(key).alias("distinct_keys")
    )


def cash_by_order_status(orders: DataFrame, settled: DataFrame) -> DataFrame:
    """Sum cash collected by order status, including statuses that should never have been charged."""
    return (
        with_settlement(orders, settled)
        .filter(has_settlement())
        .groupBy("order_status")
        .agg(
            F.count("*").alias("orders_charged"),
            total("payment_amount").alias("cash_collected"),
        )
        .orderBy(F.desc("cash_collected"), "order_status")
    )


def cash_still_held(
    orders: DataFrame, settled: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Sum charged, refunded and net amounts for settled orders by status."""
    return (
        order_cash(orders, settled, refunds)
        .filter(has_settlement())
        .groupBy("order_status")
        .agg(
            F.count("*").alias("orders"),
            total("payment_amount").alias("charged"),
            total("refund_amount").alias("refunded"),
            total(net_charged_amount()).alias("still_held"),
        )
        .orderBy(F.desc("still_held"), "order_status")
    )


def shipping_evidence(
    orders: DataFrame, settled: DataFrame, shipping: DataFrame
) -> DataFrame:
    """Count how many settled orders in each status have a shipment, a ship date and a delivery date."""
    order_shipments = skew_join_children(
        with_settlement(orders, settled).filter(has_settlement()), shipping, "order_id"
    )
    unshipped_amount = F.when(
        F.col("shipped_at").isNull(), F.col("payment_amount")
    ).otherwise(0)
    return (
        order_shipments.groupBy("order_status")
        .agg(
            F.count("*").alias("paid_orders"),
            F.count("shipment_id").alias("has_shipment_row"),
            F.count("shipped_at").alias("has_ship_date"),
            F.count("delivered_at").alias("has_delivery_date"),
            total(unshipped_amount).alias("cash_never_shipped"),
        )
        .orderBy(F.desc("cash_never_shipped"), "order_status")
    )


def revenue_category_summary(revenue: DataFrame) -> DataFrame:
    """Summarise ledger row count, cash, refunds and recognised revenue by revenue category."""
    return (
        revenue.groupBy("revenue_category")
        .agg(
            F.count("*").alias("orders"),
            total_or_zero("payment_amount").alias("cash_collected"),
            total("refund_amount").alias("refunded"),
            total("recognised_revenue").alias("recognised"),
        )
        .orderBy(F.desc("cash_collected"), "revenue_category")
    )


def recognised_by_currency(revenue: DataFrame) -> DataFrame:
    """Sum positive recognised revenue by currency, excluding fully refunded and over-refunded orders."""
    return (
        revenue.filter(F.col("recognised_revenue") > 0)
        .groupBy("currency")
        .agg(
            F.count("*").alias("orders"),
            total("recognised_revenue").alias("recognised"),
        )
        .orderBy(F.desc("recognised"), "currency")
    )


def is_missing_ship_date() -> Column:
    """Flag shipments that have a delivery date but no ship date."""
    return F.col("shipped_at").isNull() & F.col("delivered_at").isNotNull()


def feed_anomalies(
    orders: DataFrame, settled: DataFrame, shipping: DataFrame
) -> DataFrame:
    """Count the orders affected by each known anomaly. An order can have more than one."""
    shipment_flags = shipping.groupBy("order_id").agg(
        F.bool_or(is_missing_ship_date()).alias("lost_ship_date")
    )
    no_shipment = F.col("lost_ship_date").isNull()
    anomalies = {
        "delivered_without_ship_date": F.col("lost_ship_date"),
        "updated_before_created": updated_before_created(),
        "cancelled_charged_no_shipment": (F.col("order_status") == "cancelled")
        & is_charged()
        & no_shipment,
        "never_charged": ~is_charged(),
    }
    enriched_orders = join_orders(with_settlement(orders, settled), shipment_flags)
    counts = enriched_orders.agg(
        *(F.count_if(condition).alias(name) for name, condition in anomalies.items())
    )
    return counts.select(
        explode_records({"anomaly": name, "orders": F.col(name)} for name in anomalies)
    )


def worst_clock_skew(orders: DataFrame, n: int = 20) -> DataFrame:
    """Return the `n` orders whose update timestamp precedes their creation by the most hours."""
    return (
        check_timestamp_order(orders).orderBy("hours_difference", "order_id").limit(n)
    )


def clock_skew_trend(
    orders: DataFrame, threshold_denominator: int = 500, replay_hours: int = 24
) -> DataFrame:
    """Compute the weekly rate of orders updated before creation, flagging rates above 1 / `threshold_denominator`.

    A gap of `replay_hours` or more is too large for clock drift and indicates a replayed record.
    """
    is_replayed = F.col("status_updated_at") <= F.col("ordered_at") - F.lit(
        timedelta(hours=replay_hours)
    )
    order_count = F.count("*")
    skewed_count = F.count_if(updated_before_created())
    return (
        orders.filter(F.col("ordered_at").isNotNull())
        .groupBy(week_of("ordered_at").alias("week_start"))
        .agg(
            order_count.alias("orders"),
            skewed_count.alias("skewed_orders"),
            F.count_if(updated_before_created() & is_replayed).alias("replayed_orders"),
            ratio(skewed_count, order_count).alias("skew_rate"),
            (skewed_count * threshold_denominator > order_count).alias("escalate"),
        )
        .orderBy("week_start")
    )


def carrier_defect_scorecard(shipping: DataFrame, orders: DataFrame) -> DataFrame:
    """Summarise missing and out-of-order shipment timestamps by carrier and order month."""
    defects = {
        "delivered_without_ship_date": is_missing_ship_date(),
        "no_dates": F.col("shipped_at").isNull() & F.col("delivered_at").isNull(),
        "delivered_before_shipped": F.col("delivered_at") < F.col("shipped_at"),
    }
    return (
        skew_join_lookup(
            shipping,
            orders.select("order_id", month_of("ordered_at").alias("order_month")),
            "order_id",
        )
        .groupBy("carrier", "order_month")
        .agg(
            F.count("*").alias("shipments"),
            *(F.count_if(condition).alias(name) for name, condition in defects.items()),
        )
        .withColumn("defect_rate", ratio(sum(map(F.col, defects)), "shipments"))
    )
