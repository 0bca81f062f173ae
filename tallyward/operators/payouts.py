"""Calculate the amounts still owed on cancelled and stalled orders, net of refunds and chargebacks."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.joins import join_orders
from tallyward.functions.money import cast_to_total_type, or_zero, total
from tallyward.functions.times import timestamp_ntz_lit
from tallyward.operators.payments import payments_deduplicated

SETTLED = "settled"
HOLD = "hold"
REFUND = "refund"


def _aggregate_disputes_by_order(disputes: DataFrame, payments: DataFrame) -> DataFrame:
    """Pre-aggregate disputes by `payment_id`, join to payments to look up `order_id`, then aggregate by order."""
    outcome = F.lower("outcome")
    per_payment = (
        disputes.select("dispute_id", "payment_id", "amount", "outcome")
        .distinct()
        .groupBy("payment_id")
        .agg(
            total("amount", where=outcome == "lost").alias("charged_back"),
            F.bool_or(outcome.isNull() | ~outcome.isin("won", "lost")).alias(
                "undecided"
            ),
        )
    )
    return (
        per_payment.join(payments.select("payment_id", "order_id"), "payment_id")
        .groupBy("order_id")
        .agg(
            total("charged_back").alias("charged_back"),
            F.bool_or("undecided").alias("undecided"),
        )
    )


def refund_payouts(
    orders: DataFrame,
    payments: DataFrame,
    refunds: DataFrame,
    disputes: DataFrame,
    as_of: datetime,
    limit_hours: float,
) -> DataFrame:
    """Return the amount due and payout action for each incorrectly charged order. `payments` has one row per attempt.

    Pending refunds count as paid to avoid issuing duplicates. Orders with an open dispute are put on hold,
    because the customer would be reimbursed twice if the dispute were later lost.
    """
    status = F.col("order_status")
    is_stalled = (status == "placed") & (
        F.col("ordered_at") < timestamp_ntz_lit(as_of - timedelta(hours=limit_hours))
    )
    eligible_orders = orders.filter((status == "cancelled") | is_stalled).select(
        "order_id", "customer_id"
    )
    settlements = payments_deduplicated(payments).select(
        "order_id", "payment_id", "currency", "payment_amount"
    )
    charges = join_orders(
        eligible_orders, settlements.filter(F.col("payment_amount") > 0), "inner"
    )
    refund_totals = (
        refunds.filter(F.col("refund_status").isin("completed", "pending"))
        .select("refund_id", "order_id", "refund_amount")
        .distinct()
        .groupBy("order_id")
        .agg(total("refund_amount").alias("refunded"))
    )
    due = cast_to_total_type(
        F.greatest(
            F.col("payment_amount") - or_zero("refunded") - or_zero("charged_back"),
            F.lit(0),
        )
    )
    return join_orders(
        join_orders(charges, refund_totals),
        _aggregate_disputes_by_order(disputes, payments),
    ).select(
        *charges.columns,
        or_zero("refunded").alias("refunded"),
        or_zero("charged_back").alias("charged_back"),
        due.alias("amount_due"),
        F.when(due == 0, SETTLED)
        .when(F.col("undecided"), HOLD)
        .otherwise(REFUND)
        .alias("action"),
    )
