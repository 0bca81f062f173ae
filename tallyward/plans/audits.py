"""Audit jobs that identify individual orders, customers and refunds requiring action."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators import audits, bridge, wrong_charges
from tallyward.operators.audits import TARIFF_FIXED_FEE, TARIFF_RATE
from tallyward.operators.wrong_charges import PLACED_LIMIT_HOURS
from tallyward.plans.books import Books
from tallyward.plans.calendar import AS_OF


def bridge_by_order(spark: SparkSession, source: str) -> DataFrame:
    """Break down the revenue bridge by order and identify orders that do not reconcile."""
    books = Books(spark, source)
    return bridge.bridge_by_order(books.revenue, books.payments)


def stuck_placed_alerts(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    limit_hours: float = PLACED_LIMIT_HOURS,
) -> DataFrame:
    """List the charged orders that have stayed in `placed` for too long."""
    return wrong_charges.stuck_placed_alerts(
        Books(spark, source).cash, as_of, limit_hours
    )


def customer_refunds_owed(spark: SparkSession, source: str) -> DataFrame:
    """List the customers charged for cancelled or stalled orders and the amount owed to each."""
    return wrong_charges.customer_refunds_owed(Books(spark, source).cash)


def refunds_owed_ageing(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build an ageing report of refunds owed on cancelled and stalled orders."""
    return wrong_charges.refunds_owed_ageing(Books(spark, source).cash, as_of)


def refund_reason_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Break down refund reasons by order status to distinguish corrections from ordinary returns."""
    books = Books(spark, source)
    return wrong_charges.refund_reason_breakdown(books.refunds, books.orders)


def daily_cancellation_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each day's cancellations against settled payments and refunds."""
    return wrong_charges.daily_cancellation_reconciliation(Books(spark, source).cash)


def charge_mismatch_audit(spark: SparkSession, source: str) -> DataFrame:
    """List the orders whose amount or currency does not match the charge."""
    books = Books(spark, source)
    return audits.charge_mismatch_audit(books.orders, books.settled)


def gateway_fee_audit(
    spark: SparkSession,
    source: str,
    rate: Decimal = TARIFF_RATE,
    fixed_fee: Decimal = TARIFF_FIXED_FEE,
) -> DataFrame:
    """Compare the fees charged by the gateway with its tariff."""
    return audits.gateway_fee_audit(Books(spark, source).settled, rate, fixed_fee)


def refund_integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """List the completed refunds that have no settled payment, predate it, exceed it or use another currency."""
    books = Books(spark, source)
    return audits.refund_integrity_audit(books.refunds, books.settled)
