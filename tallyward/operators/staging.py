"""Staging layer: normalise the case of codes and rename ambiguous columns.

Staging never filters, trims, joins or classifies, so every data quality issue stays visible to the checks. The
functions also support streams; `extra_columns` lists pass-through columns, such as a message number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _lower(name: str) -> Column:
    return F.lower(name).alias(name)


def _upper(name: str) -> Column:
    return F.upper(name).alias(name)


def stg_orders(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Stage orders: one row per order, in its current state."""
    return raw.select(
        "order_id",
        "customer_id",
        _lower("order_status"),
        "order_amount",
        _upper("currency"),
        F.col("created_at").alias("ordered_at"),
        F.col("updated_at").alias("status_updated_at"),
        *extra_columns,
    )


def stg_payments(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Stage payments: one row per attempt, including failures, retries and duplicate webhooks."""
    return raw.select(
        "payment_id",
        "order_id",
        _lower("payment_status"),
        F.col("amount").alias("payment_amount"),
        _upper("currency"),
        _lower("payment_method"),
        "gateway_fee",
        "attempted_at",
        "processed_at",
        *extra_columns,
    )


def stg_refunds(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Stage refunds: one row per refund of any status. An order can have several."""
    return raw.select(
        "refund_id",
        "order_id",
        "payment_id",
        "refund_amount",
        _upper("currency"),
        _lower("refund_reason"),
        _lower("refund_status"),
        "requested_at",
        F.col("processed_at").alias("refunded_at"),
        *extra_columns,
    )


def stg_shipping(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Stage shipments: one row per shipment. `shipped_at` and `delivered_at` are both nullable."""
    return raw.select(
        "shipment_id",
        "order_id",
        _lower("carrier"),
        "shipping_cost",
        F.lower("status").alias("shipment_status"),
        "shipped_at",
        "delivered_at",
        *extra_columns,
    )
