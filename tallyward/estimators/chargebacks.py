"""Estimate chargebacks from incorrectly charged customers in order to prioritise refunds.

The probability that a charge is refunded without intervention is estimated from the feeds. Customer dispute behaviour
is a set of explicit assumptions, which `dispute_experience` measures from the disputes table.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from math import exp

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.joins import join_orders
from tallyward.functions.money import or_zero, ratio, total
from tallyward.functions.times import day_of, timestamp_ntz_lit
from tallyward.operators.ledger import (
    is_refund_completed,
    order_cash,
    net_charged_amount,
)
from tallyward.operators.payments import payments_deduplicated
from tallyward.operators.wrong_charges import UNFULFILLED_STATUSES
from tallyward.sources.workspace import materialise


@dataclass(frozen=True)
class DisputeAssumptions:
    """Assumed dispute rates for unrefunded customers, mean dispute delay, dispute window and fee per dispute.

    Rates differ by status: a customer who cancelled expects a refund, while a stalled order may go unnoticed.
    """

    cancelled_rate: float = 0.40
    placed_rate: float = 0.25
    mean_delay_days: float = 60.0
    window_days: int = 540
    fee: float = 15.0

    def chance(self, status: Column, age_days: Column) -> Column:
        """Return the probability of a future dispute, given that none has been raised so far."""
        rate = F.when(status == "cancelled", self.cancelled_rate).otherwise(
            self.placed_rate
        )
        survival_at_age = F.exp(-age_days / self.mean_delay_days)
        survival_at_deadline = exp(-self.window_days / self.mean_delay_days)
        p_within_window = F.when(
            age_days < self.window_days, survival_at_age - survival_at_deadline
        ).otherwise(0.0)
        return or_zero(
            F.try_divide(rate * p_within_window, 1 - rate + rate * survival_at_age)
        )


def _estimate_no_refund_probability(charges: DataFrame) -> DataFrame:
    """Return the Kaplan-Meier probability that an open charge stays unrefunded, per status and age in days."""
    life_table = charges.groupBy("order_status", "days").agg(
        F.count("*").alias("charges"), F.count_if("returned").alias("returned")
    )
    oldest_first = Window.partitionBy("order_status").orderBy(F.desc("days"))
    later_days = oldest_first.rowsBetween(Window.unboundedPreceding, -1)
    return life_table.withColumn(
        "stays_open", 1 - F.col("returned") / F.sum("charges").over(oldest_first)
    ).select(
        "order_status",
        "days",
        F.coalesce(F.product("stays_open").over(later_days), F.lit(1.0)).alias(
            "p_unreturned"
        ),
    )


def _get_unfulfilled_charges(
    orders: DataFrame, payments: DataFrame, refunds: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the charges on unfulfilled orders at `as_of`, with the date each was first fully refunded."""

    def is_known_as_of(*timestamp_cols: str) -> Column:
        return F.coalesce(
            F.coalesce(*timestamp_cols) <= timestamp_ntz_lit(as_of), F.lit(True)
        )

    refunds = refunds.filter(
        is_refund_completed() & is_known_as_of("refunded_at", "requested_at")
    )
    settled = payments_deduplicated(
        payments.filter(is_known_as_of("processed_at", "attempted_at"))
    )
    unfulfilled = orders.filter(F.col("order_status").isin(*UNFULFILLED_STATUSES))
    charges = order_cash(unfulfilled, settled, refunds).filter(
        F.col("payment_amount") > 0
    )

    # Pre-aggregate to at most one row per order and day, regardless of the number of refunds.
    refund_date = F.coalesce(
        day_of(F.coalesce("refunded_at", "requested_at")), F.lit(as_of.date())
    )
    daily_refunds = refunds.groupBy("order_id", refund_date.alias("day")).agg(
        total("refund_amount").alias("refunded")
    )
    cumulative_refunded = F.sum("refunded").over(
        Window.partitionBy("order_id").orderBy("day")
    )
    charged_on = day_of(F.coalesce("paid_at", "ordered_at")).alias("charged_on")
    owed = net_charged_amount().alias("owed")
    return (
        join_orders(charges, daily_refunds.withColumn("so_far", cumulative_refunded))
        .groupBy(
            "order_id", "customer_id", "currency", "order_status", charged_on, owed
        )
        .agg(
            F.min(
                F.when(F.col("so_far") >= F.col("payment_amount"), F.col("day"))
            ).alias("cleared_on")
        )
    )


def dispute_experience(
    orders: DataFrame,
    payments: DataFrame,
    refunds: DataFrame,
    disputes: DataFrame,
    as_of: datetime,
    min_age_days: int,
) -> DataFrame:
    """Compute the dispute rate, mean delay and mean fee of unrefunded charges at `as_of`, per unfulfilled status.

    Only charges at least `min_age_days` old are included, since disputes take months to arrive. Each order is counted
    once, using the earliest dispute across its payments. The results can be used to calibrate `DisputeAssumptions`.
    """
    disputes_by_payment = disputes.filter(
        F.col("raised_at") <= timestamp_ntz_lit(as_of)
    ).groupBy("payment_id")
    first_disputes = disputes_by_payment.agg(
        F.min(F.struct("raised_at", "dispute_id", "fee")).alias("first")
    )
    first_disputes = first_disputes.join(
        payments.select("payment_id", "order_id").distinct(), "payment_id"
    )
    first_disputes = first_disputes.groupBy("order_id").agg(
        F.min("first").alias("first")
    )
    is_eligible = (F.col("owed") > 0) & (
        F.datediff(F.lit(as_of.date()), "charged_on") >= min_age_days
    )
    delay_days = F.datediff(day_of("first.raised_at"), "charged_on")
    return (
        join_orders(
            _get_unfulfilled_charges(orders, payments, refunds, as_of).filter(
                is_eligible
            ),
            first_disputes,
        )
        .groupBy("order_status")
        .agg(
            F.count("*").alias("unreturned_charges"),
            F.count("first").alias("disputed"),
            ratio(F.count("first"), F.count("*")).alias("dispute_rate"),
            F.avg(F.when(delay_days >= 0, delay_days)).alias("mean_delay_days"),
            F.avg(F.col("first.fee").cast("double")).alias("mean_fee"),
        )
    )


def chargeback_exposure(
    orders: DataFrame,
    payments: DataFrame,
    refunds: DataFrame,
    as_of: datetime,
    assumptions: DisputeAssumptions | None = None,
) -> DataFrame:
    """Return one row per customer and currency with a refund owed at `as_of`, sorted by descending expected loss.

    `expected_loss` is the disputed amounts plus dispute fees. The amount is owed either way, so refunding now saves
    only `avoidable_fees`; `saving_per_unit_refunded` ranks customers when the refund budget is limited.
    Payments and refunds after `as_of` are ignored. A charge without a usable date is conservatively treated
    as new.
    """
    params = assumptions or DisputeAssumptions()
    is_refunded = F.col("owed") <= 0
    days_open = F.greatest(
        F.datediff(
            F.when(is_refunded, F.col("cleared_on")).otherwise(as_of.date()),
            "charged_on",
        ),
        F.lit(0),
    )
    # Right-censor charges at the end of the dispute window, since a later refund cannot prevent a dispute.
    censored_cols = {
        "returned": is_refunded & (days_open <= params.window_days),
        "days": F.least(days_open, F.lit(params.window_days)),
    }
    charges = materialise(
        _get_unfulfilled_charges(orders, payments, refunds, as_of).withColumns(
            censored_cols
        )
    )
    # Safe to broadcast: the life table has at most one row per status and day of the dispute window.
    unrefunded = charges.filter(~is_refunded).join(
        F.broadcast(_estimate_no_refund_probability(charges)), ["order_status", "days"]
    )
    p_chargeback = F.col("p_unreturned") * params.chance(
        F.col("order_status"), F.col("days")
    )
    return (
        unrefunded.groupBy("customer_id", "currency")
        .agg(
            F.count("*").alias("orders"),
            total("owed").alias("amount_owed"),
            F.sum(p_chargeback).alias("expected_chargebacks"),
            F.sum(p_chargeback * (F.col("owed") + params.fee)).alias("expected_loss"),
            F.sum(p_chargeback * params.fee).alias("avoidable_fees"),
        )
        .withColumn("saving_per_unit_refunded", ratio("avoidable_fees", "amount_owed"))
        .orderBy(F.desc("expected_loss"), "customer_id", "currency")
    )
