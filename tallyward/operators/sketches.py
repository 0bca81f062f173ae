"""Approximate aggregations that use fixed-size sketches to avoid shuffling every distinct value."""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.frames import explode_records, union_by_name
from tallyward.functions.joins import skew_join_lookup
from tallyward.functions.times import month_label, month_of, seconds_between
from tallyward.operators.ledger import is_refund_completed, with_settlement

# 2^14 HyperLogLog registers give a standard error of 0.8% and near-exact results at low cardinality.
DISTINCT_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def _build_distinct_sketch(column: str) -> Column:
    """Build an HLL sketch. Values are hashed first because the sketch supports few types and skips empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), DISTINCT_PRECISION
    )


def approx_affected_customers(revenue: DataFrame) -> DataFrame:
    """Estimate distinct customers per revenue category and month, merging the sketches for an all-time count."""
    monthly = revenue.groupBy(
        "revenue_category", month_of("ordered_at").alias("month")
    ).agg(
        F.count("*").alias("orders"),
        _build_distinct_sketch("customer_id").alias("sketch"),
    )
    return (
        monthly.withColumn(
            "period", F.explode(F.array(month_label("month"), F.lit("all")))
        )
        .groupBy("revenue_category", "period")
        .agg(
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
    )


def approx_refund_lag(
    orders: DataFrame, settled: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Estimate the p50, p90 and p99 lag in seconds from payment to refund, per order status."""
    paid_orders = with_settlement(orders, settled).filter(F.col("paid_at").isNotNull())
    refund_times = refunds.filter(
        is_refund_completed() & F.col("refunded_at").isNotNull()
    ).select("order_id", "refunded_at")
    lag_seconds = F.floor(seconds_between("paid_at", "refunded_at")).cast("bigint")
    quantiles = F.percentile_approx(
        lag_seconds, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        skew_join_lookup(refund_times, paid_orders, "order_id", "inner")
        .groupBy("order_status")
        .agg(
            F.count("*").alias("refunds"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_retry_storms(payments: DataFrame, share: float = 0.01) -> DataFrame:
    """Find orders that account for at least `share` of a month's payment attempts.

    Uses a monthly frequent-items sketch instead of a count per order. The sketch is sized to keep the error
    below `share / 10` and the threshold is `0.75 * share`, so no retry storm is missed and no order below
    `share / 2` is reported.
    """
    threshold = 0.75 * share
    top_orders = F.call_function(
        "approx_top_k",
        F.col("order_id"),
        F.lit(ceil(2 / share)),
        F.lit(ceil(30 / share)),
    )
    return (
        payments.dropna(subset=["order_id", "attempted_at"])
        .groupBy(month_of("attempted_at").alias("month"))
        .agg(F.count("*").alias("month_attempts"), top_orders.alias("heaviest"))
        .select(
            "month",
            F.inline("heaviest").alias("order_id", "attempts"),
            "month_attempts",
        )
        .filter(F.col("attempts") >= threshold * F.col("month_attempts"))
    )


def _profile_feed(source: str, feed: DataFrame) -> DataFrame:
    stats = feed.agg(
        F.count("*").alias("row_count"),
        *(F.count_if(F.isnull(name)).alias(f"{name}_nulls") for name in feed.columns),
        *(
            F.hll_sketch_estimate(_build_distinct_sketch(name)).alias(f"{name}_values")
            for name in feed.columns
        ),
    )
    return stats.select(
        explode_records(
            {
                "source": source,
                "column_name": name,
                "row_count": F.col("row_count"),
                "null_count": F.col(f"{name}_nulls"),
                "distinct_values": F.col(f"{name}_values"),
            }
            for name in feed.columns
        )
    )


def approx_feed_profile(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's exact null count and approximate distinct count, in one pass per feed."""
    return union_by_name(_profile_feed(source, feed) for source, feed in feeds.items())
