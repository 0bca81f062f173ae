"""Jobs that quantify revenue leakage and its sensitivity to policy, timing and currency."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators import (
    findings,
    payments,
    periods,
    policy,
    sketches,
    treasury,
    webhooks,
)
from tallyward.operators.audits import TARIFF_RATE
from tallyward.operators.policy import STANDARD, STRICT, Policy
from tallyward.plans.books import Books
from tallyward.plans.calendar import PERIOD_END


def leakage_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compute the amount and percentage by which reported revenue overstates defensible revenue."""
    return findings.leakage_summary(Books(spark, source).bridge)


def currency_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Compare leakage rate and revenue share across currencies."""
    return findings.currency_exposure(Books(spark, source).bridge_by_currency)


def status_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of order value, charge rate and share of cash refunded for each order status."""
    return findings.status_rates(Books(spark, source).revenue)


def cash_impact(spark: SparkSession, source: str) -> DataFrame:
    """Compute the cash impact of leakage: unrefunded charges, sunk fees and uncollected demand."""
    books = Books(spark, source)
    return findings.cash_impact(books.revenue, books.attempts)


def fee_analysis(
    spark: SparkSession, source: str, rate: Decimal = TARIFF_RATE
) -> DataFrame:
    """Compute payment fees on recognised revenue, other charges and refunds."""
    return findings.fee_analysis(Books(spark, source).revenue, rate)


def approx_affected_customers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct customers per revenue category, by month and overall."""
    return sketches.approx_affected_customers(Books(spark, source).revenue)


def retry_recovery_rate(spark: SparkSession, source: str) -> DataFrame:
    """Count orders with a failed payment and compute the share that were eventually paid."""
    return payments.retry_recovery_rate(Books(spark, source).attempts)


def retry_attempt_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute the success rate by attempt number to distinguish transient failures from hard declines."""
    return payments.retry_attempt_curve(Books(spark, source).payments)


def unrecovered_by_method(spark: SparkSession, source: str) -> DataFrame:
    """Break down orders whose payments all failed by payment method and currency."""
    books = Books(spark, source)
    return payments.unrecovered_by_method(books.orders, books.payments)


def unrecovered_by_issuer_region(spark: SparkSession, source: str) -> DataFrame:
    """Break down orders whose payments all failed by issuer region."""
    books = Books(spark, source)
    deliveries_df = webhooks.get_accepted_deliveries(
        webhooks.validate_deliveries(books.feed("payment_webhooks"))
    )
    return payments.unrecovered_by_issuer_region(deliveries_df, books.payments)


def policy_comparison(
    spark: SparkSession,
    source: str,
    policy_a: Policy = STRICT,
    policy_b: Policy = STANDARD,
) -> DataFrame:
    """Report orders whose revenue category differs between two recognition policies."""
    return policy.policy_comparison(Books(spark, source).ledger, policy_a, policy_b)


def policy_scenarios(spark: SparkSession, source: str) -> DataFrame:
    """Compute totals by revenue category for every policy in `recognition_rules`."""
    books = Books(spark, source)
    return policy.policy_scenarios(books.ledger, books.feed("recognition_rules"))


def deferred_revenue_rollforward(spark: SparkSession, source: str) -> DataFrame:
    """Roll forward the balance of paid but undelivered sales, which recognition on delivery would defer."""
    return periods.deferred_revenue_rollforward(Books(spark, source).detailed_revenue)


def refund_period_spill(
    spark: SparkSession, source: str, period_end: date = PERIOD_END
) -> DataFrame:
    """Measure refunds booked outside the month of sale, and the amount booked after `period_end`."""
    books = Books(spark, source)
    return periods.refund_period_spill(books.revenue, books.refunds, period_end)


def monthly_growth_distortion(spark: SparkSession, source: str) -> DataFrame:
    """Measure how refund timing distorts month-on-month growth and year-to-date revenue."""
    return periods.monthly_growth_distortion(Books(spark, source).monthly)


def refund_cohort_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute cumulative refunds for each monthly sales cohort over the following months."""
    books = Books(spark, source)
    return periods.refund_cohort_matrix(books.revenue, books.refunds)


def refund_reserve(
    spark: SparkSession, source: str, closing_month: date = PERIOD_END
) -> DataFrame:
    """Estimate future refunds on each month's sales as of the period close."""
    books = Books(spark, source)
    return periods.refund_reserve(books.revenue, books.refunds, closing_month)


def approx_refund_lag(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the lag from payment to refund, to help decide how long a period should stay open."""
    books = Books(spark, source)
    return sketches.approx_refund_lag(books.orders, books.settled, books.refunds)


def treasury_cash_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily cash flows and the running balance per currency for treasury."""
    books = Books(spark, source)
    return treasury.treasury_cash_by_day(books.settled, books.refunds)


def revenue_restated_usd(spark: SparkSession, source: str) -> DataFrame:
    """Restate monthly recognised revenue in USD under each of three FX rate conventions."""
    books = Books(spark, source)
    return treasury.revenue_restated_usd(books.revenue, books.feed("fx_rates"))
