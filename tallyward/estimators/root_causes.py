"""Root cause analysis that finds the segments where each leakage type is concentrated.

Uniform rates indicate a single defect in shared systems, with a single fix. An outlier segment indicates a local
cause. Every combination of the five dimensions is tested in a single pass over the feeds.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.frames import explode_records, band_label, alias_columns
from tallyward.functions.joins import join_orders
from tallyward.functions.money import cast_to_total_type, or_zero, ratio, total_or_zero
from tallyward.functions.times import month_label, month_of
from tallyward.operators.ledger import is_charged, aggregate_refunds_by_order
from tallyward.operators.payments import first_settlement_value, succeeded
from tallyward.operators.policy import (
    CANCELLED_BUT_CHARGED,
    CHARGED_NOT_SHIPPED,
    PLACED_BUT_CHARGED,
    STANDARD,
    is_recognisable,
    classify_revenue,
)

DIMENSIONS = ("currency", "payment_method", "carrier", "amount_band", "period")
AMOUNT_BAND_EDGES = (25, 50, 100, 250)

# Carrier placeholder for orders with no shipment. A shipment with a null carrier is `unknown`, like any missing code.
NO_SHIPMENT = "No shipment"


def _get_charged_orders(
    orders: DataFrame, payments: DataFrame, refunds: DataFrame, shipping: DataFrame
) -> DataFrame:
    """Return one classified row per charged order. Any shipment counts as evidence; the first sets the carrier."""
    settlements = (
        payments.filter(succeeded())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("successes"),
            F.sum("payment_amount").alias("logged"),
            first_settlement_value(F.struct("payment_amount", "payment_method")).alias(
                "kept"
            ),
        )
        .select("order_id", "successes", "logged", "kept.*")
    )
    shipments = shipping.groupBy("order_id").agg(
        F.coalesce(F.min_by("carrier", "shipment_id"), F.lit("unknown")).alias(
            "carrier"
        ),
        F.min("shipped_at").alias("shipped_at"),
        F.min("delivered_at").alias("delivered_at"),
    )
    charged_orders = join_orders(orders, settlements.filter(is_charged()), "inner")
    order_facts = join_orders(
        join_orders(charged_orders, aggregate_refunds_by_order(refunds)), shipments
    )
    return order_facts.fillna({"carrier": NO_SHIPMENT}).withColumn(
        "revenue_category", classify_revenue(STANDARD)
    )


def _aggregate_segments(charged_orders: DataFrame, max_depth: int) -> DataFrame:
    """Aggregate order counts and amounts by leakage type and segment. A null dimension means "all values"."""
    paid = F.col("payment_amount")
    category = F.col("revenue_category")
    leak_rules = {
        "duplicate_settlement": (F.col("successes") > 1, F.col("logged") - paid),
        **{
            name: (category == name, paid)
            for name in (CANCELLED_BUT_CHARGED, PLACED_BUT_CHARGED, CHARGED_NOT_SHIPPED)
        },
        "refunded_sale": (
            is_recognisable() & (F.col("refund_amount") > 0),
            F.col("refund_amount"),
        ),
    }
    codes = {
        name: F.coalesce(F.trim(name), F.lit("unknown"))
        for name in ("currency", "payment_method", "carrier")
    }
    base_agg = charged_orders.groupBy(
        *alias_columns(
            {
                **codes,
                "amount_band": band_label(paid, AMOUNT_BAND_EDGES),
                "period": month_of("ordered_at"),
            }
        )
    ).agg(
        F.count("*").alias("orders"),
        *(
            F.count_if(cond).alias(f"{leak}_orders")
            for leak, (cond, _) in leak_rules.items()
        ),
        *(
            total_or_zero(amount, where=cond).alias(f"{leak}_amount")
            for leak, (cond, amount) in leak_rules.items()
        ),
    )
    metrics = (
        dict(leak=leak, leaking=F.col(f"{leak}_orders"), amount=F.col(f"{leak}_amount"))
        for leak in leak_rules
    )
    unpivoted = base_agg.withColumn("period", month_label("period")).select(
        *DIMENSIONS, "orders", explode_records(metrics)
    )
    grouping_sets = [
        ["leak", *dims]
        for depth in range(max_depth + 1)
        for dims in combinations(DIMENSIONS, depth)
    ]
    return unpivoted.groupingSets(grouping_sets, "leak", *DIMENSIONS).agg(
        F.sum("orders").alias("charged_orders"),
        F.sum("leaking").alias("leaking_orders"),
        total_or_zero("amount").alias("leaked_amount"),
    )


def _log_likelihood(leak_count: Column, order_count: Column) -> Column:
    return sum(
        or_zero(count * F.log(ratio(count, order_count)))
        for count in (leak_count, order_count - leak_count)
    )


def _compare_with_peers(segments: DataFrame) -> DataFrame:
    """Score each segment against the peer groups that differ from it in one dimension, and keep the lowest score.

    For example, "pay later in GBP" is an outlier only if it is worse than both the rest of GBP and pay later in
    other currencies, so it is not flagged just because pay later has a high rate overall.
    """
    varied_dim = F.col("varied")
    fixed_dims = [F.when(varied_dim != name, F.col(name)) for name in DIMENSIONS]
    # A missing shipment is an effect of cancellation, not a cause, so it is never compared with actual carriers.
    peer_window = Window.partitionBy(
        "leak", varied_dim, F.col("carrier") == NO_SHIPMENT, *fixed_dims
    )
    segment_dims = F.array_compact(
        F.array(*(F.when(F.col(name).isNotNull(), name) for name in DIMENSIONS))
    )
    orders = F.col("charged_orders")
    leaking = F.col("leaking_orders")
    peer_orders = F.col("peer_orders")
    peer_leaking = F.col("peer_leaking")
    comparisons = segments.withColumn(
        "varied", F.explode_outer(segment_dims)
    ).withColumns(
        {
            "peer_orders": F.sum(orders).over(peer_window) - orders,
            "peer_leaking": F.sum(leaking).over(peer_window) - leaking,
        }
    )

    # The signed root of the likelihood-ratio statistic is comparable to a z-score but more reliable for small counts.
    peer_rate = ratio(peer_leaking, peer_orders)
    log_likelihood_ratio = (
        _log_likelihood(leaking, orders)
        + _log_likelihood(peer_leaking, peer_orders)
        - _log_likelihood(leaking + peer_leaking, orders + peer_orders)
    )
    z_score = F.signum(ratio(leaking, orders) - peer_rate) * F.sqrt(
        2 * F.greatest(log_likelihood_ratio, F.lit(0.0))
    )
    return comparisons.groupBy(*segments.columns).agg(
        F.max(peer_rate).alias("peer_rate"),
        F.min(F.when(varied_dim.isNotNull(), or_zero(z_score))).alias("z_score"),
    )


def leakage_root_cause_search(
    orders: DataFrame,
    payments: DataFrame,
    refunds: DataFrame,
    shipping: DataFrame,
    max_depth: int = len(DIMENSIONS),
    false_alarm_rate: float = 0.05,
    min_lift: float = 1.2,
) -> DataFrame:
    """Return one row per leakage type and segment, with findings sorted first.

    A segment is a `root_cause` if its leak rate is at least `min_lift` times its peers' and is significant after
    correcting for multiple comparisons; otherwise it is `in_line`. `excess_amount` is what it would save at the peer
    rate. The row with all dimensions null summarises its type as `concentrated`, `shared_defect` or `no_leakage`.
    """
    segments = _compare_with_peers(
        _aggregate_segments(
            _get_charged_orders(orders, payments, refunds, shipping), max_depth
        )
    )
    leak_window = Window.partitionBy("leak")
    rate = F.col("leak_rate")
    peer_rate = F.col("peer_rate")
    is_outlier = F.col("stands_out")
    z_threshold = F.sqrt(2 * F.log(F.count("*").over(leak_window) / false_alarm_rate))
    depth = sum(F.col(name).isNotNull().cast("int") for name in DIMENSIONS)
    finding = (
        F.when(is_outlier, "root_cause")
        .when(depth > 0, "in_line")
        .when(F.col("leaking_orders") == 0, "no_leakage")
        .when(F.bool_or(is_outlier).over(leak_window), "concentrated")
        .otherwise("shared_defect")
    )
    return (
        segments.withColumn("leak_rate", ratio("leaking_orders", "charged_orders"))
        .withColumn(
            "stands_out",
            (F.col("z_score") > z_threshold) & (rate >= min_lift * peer_rate),
        )
        .select(
            "leak",
            finding.alias("finding"),
            *DIMENSIONS,
            "charged_orders",
            "leaking_orders",
            "leaked_amount",
            rate,
            peer_rate,
            "z_score",
            cast_to_total_type(
                F.when(is_outlier, F.col("leaked_amount") * (1 - peer_rate / rate))
            ).alias("excess_amount"),
        )
        .orderBy(
            F.col("finding") == "in_line",
            "leak",
            F.desc_nulls_first("z_score"),
            *DIMENSIONS,
        )
    )
