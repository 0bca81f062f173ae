"""Build the order ledger by joining orders to their settlements, refunds and shipments.

Payments and refunds are reduced to one row per order first. All joins are on `order_id`, so each feed is
shuffled once and the joins share that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.frames import union_by_name
from tallyward.functions.joins import skew_join_children, find_hot_keys, join_orders
from tallyward.functions.money import cast_to_total_type, or_zero, total

LEDGER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "currency",
    "order_amount",
    "ordered_at",
    "payment_amount",
    "gateway_fee",
    "paid_at",
    "refund_amount",
    "refunded_at",
    "shipped_at",
    "delivered_at",
)


def is_refund_completed() -> Column:
    """Flag completed refunds, the only ones for which funds have been returned."""
    return F.col("refund_status") == "completed"


def has_settlement() -> Column:
    """Flag orders with a successful payment, even if its amount is null."""
    return F.col("payment_id").isNotNull()


def is_charged() -> Column:
    """Flag orders with a non-null settlement amount, including 0."""
    return F.col("payment_amount").isNotNull()


def net_charged_amount() -> Column:
    """Return the charged amount net of refunds, which is negative for over-refunded orders."""
    return cast_to_total_type(F.col("payment_amount") - F.col("refund_amount"))


def aggregate_refunds_by_order(refunds: DataFrame) -> DataFrame:
    """Aggregate completed refunds to one row per order to prevent join fan-out."""
    return (
        refunds.filter(is_refund_completed())
        .groupBy("order_id")
        .agg(
            total("refund_amount").alias("refund_amount"),
            F.min("refunded_at").alias("first_refunded_at"),
        )
    )


def _select_settlement_columns(settled: DataFrame) -> DataFrame:
    return settled.select(
        "order_id",
        "payment_id",
        "payment_amount",
        F.col("currency").alias("payment_currency"),
        "payment_method",
        "gateway_fee",
        F.col("processed_at").alias("paid_at"),
    )


def _with_refunds(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    refund_totals = aggregate_refunds_by_order(refunds).withColumnRenamed(
        "first_refunded_at", "refunded_at"
    )
    return join_orders(orders, refund_totals).withColumn(
        "refund_amount", or_zero("refund_amount")
    )


def with_settlement(orders: DataFrame, settled: DataFrame) -> DataFrame:
    """Join settlement columns onto orders, leaving them null for orders without a settlement."""
    return join_orders(orders, _select_settlement_columns(settled))


def order_cash(orders: DataFrame, settled: DataFrame, refunds: DataFrame) -> DataFrame:
    """Return one row per order with its settlement and refund total. The refund total defaults to 0."""
    return _with_refunds(with_settlement(orders, settled), refunds)


def build_detailed_ledger(
    orders: DataFrame, settled: DataFrame, refunds: DataFrame, shipping: DataFrame
) -> DataFrame:
    """Build the ledger with all columns, one row per order and shipment. Orders without shipments get one row.

    Multiple shipments duplicate the order with its full amounts. This fan-out is intentional: the uniqueness and
    balance checks then expose the defect, whereas selecting one shipment would hide it.
    """
    return skew_join_children(
        order_cash(orders, settled, refunds), shipping, "order_id"
    )


def order_ledger(
    orders: DataFrame, settled: DataFrame, refunds: DataFrame, shipping: DataFrame
) -> DataFrame:
    """Select the detailed ledger columns used for revenue recognition."""
    return build_detailed_ledger(orders, settled, refunds, shipping).select(
        *LEDGER_COLUMNS
    )


def build_ledger_with_orphans(
    orders: DataFrame, settled: DataFrame, refunds: DataFrame, shipping: DataFrame
) -> DataFrame:
    """Build the detailed ledger, flagged `in_ledger`, plus a row for each settlement with no matching order.

    Each settlement is flagged `is_settlement` in exactly one row, so ledger and settlement totals can be computed
    in one pass. If shipments are skewed on `order_id`, settlements are unioned as separate rows to avoid
    processing a hot key in a single task.
    """
    if (
        find_hot_keys(shipping.filter(F.col("order_id").isNotNull()), F.col("order_id"))
        is not None
    ):
        ledger = build_detailed_ledger(orders, settled, refunds, shipping).withColumn(
            "in_ledger", F.lit(True)
        )
        return union_by_name(
            [
                ledger,
                _select_settlement_columns(settled).withColumn(
                    "is_settlement", F.lit(True)
                ),
            ]
        )
    row_number = F.row_number().over(Window.partitionBy("order_id").orderBy("order_id"))
    order_shipments = join_orders(_with_refunds(orders, refunds), shipping).withColumn(
        "nth_row", row_number
    )
    joined = join_orders(
        order_shipments,
        _select_settlement_columns(settled).withColumn("is_settlement", F.lit(True)),
        "full",
    )
    return joined.withColumns(
        {
            "in_ledger": F.isnotnull("nth_row"),
            "is_settlement": F.col("is_settlement") & (or_zero("nth_row") <= 1),
        }
    )
