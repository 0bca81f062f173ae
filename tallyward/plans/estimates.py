"""Statistical and ML jobs: predictions, forecasts, baselines and root cause analysis."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyward.estimators import (
    chargebacks,
    control_limits,
    fee_schedule,
    forecast,
    outlook,
    predictions,
    root_causes,
)
from tallyward.estimators.chargebacks import DisputeAssumptions
from tallyward.estimators.root_causes import DIMENSIONS
from tallyward.operators import reorders
from tallyward.plans.books import Books
from tallyward.plans.calendar import AS_OF, FORECAST_ORIGIN, PAYOUT_DAY, TRAINING_CUTOFF
from tallyward.plans.upserts import ORDERS


def reorder_chains(
    spark: SparkSession,
    source: str,
    window_hours: float = reorders.REORDER_WINDOW_HOURS,
) -> DataFrame:
    """Classify demand as lost or recovered by tracing the reorders of each order whose payments all failed."""
    books = Books(spark, source)
    return reorders.reorder_chains(books.orders, books.payments, window_hours)


def open_order_outlook(spark: SparkSession, source: str) -> DataFrame:
    """Estimate completions and cancellations of open orders from observed status transitions."""
    return outlook.open_order_outlook(ORDERS.versions(Books(spark, source)))


def leakage_control_limits(spark: SparkSession, source: str) -> DataFrame:
    """Compute control limits per currency to separate baseline leakage from anomalous days."""
    books = Books(spark, source)
    return control_limits.leakage_control_limits(books.orders, books.payments)


def leakage_root_cause_search(
    spark: SparkSession, source: str, max_depth: int = len(DIMENSIONS)
) -> DataFrame:
    """Search currency, method, carrier, amount and month for segments that explain each leakage type."""
    books = Books(spark, source)
    return root_causes.leakage_root_cause_search(
        books.orders, books.payments, books.refunds, books.shipping, max_depth
    )


def chargeback_exposure(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    assumptions: DisputeAssumptions | None = None,
) -> DataFrame:
    """Estimate expected chargebacks from incorrectly charged customers, sorted by refund priority."""
    books = Books(spark, source)
    return chargebacks.chargeback_exposure(
        books.orders, books.payments, books.refunds, as_of, assumptions
    )


def dispute_experience(
    spark: SparkSession,
    source: str,
    as_of: datetime = PAYOUT_DAY,
    min_age_days: int = 180,
) -> DataFrame:
    """Measure the dispute rate and time to dispute for incorrect charges, to calibrate `chargeback_exposure`."""
    books = Books(spark, source)
    disputes_df = books.feed("chargebacks")
    return chargebacks.dispute_experience(
        books.orders, books.payments, books.refunds, disputes_df, as_of, min_age_days
    )


def payment_recovery_model(
    spark: SparkSession, source: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict whether an order will eventually be paid, as of its first payment failure."""
    return predictions.payment_recovery_model(Books(spark, source).payments, cutoff)


def refund_risk_model(
    spark: SparkSession, source: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict which recognised sales will be refunded, so a provision can be booked in the month of sale."""
    books = Books(spark, source)
    return predictions.refund_risk_model(books.sales, books.refunds, cutoff)


def fee_schedule_fit(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the gateway's fee schedule per payment method and currency with an outlier-robust fit."""
    return fee_schedule.fee_schedule_fit(Books(spark, source).settled)


def ship_date_imputation(
    spark: SparkSession, source: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Impute ship dates missing from the carrier feed."""
    books = Books(spark, source)
    return predictions.ship_date_imputation(books.shipping, books.orders, cutoff)


def revenue_forecast(
    spark: SparkSession,
    source: str,
    trained_through: date = FORECAST_ORIGIN,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast daily recognisable sales per currency and include actuals for comparison."""
    return forecast.revenue_forecast(
        Books(spark, source).revenue, trained_through, horizon_days
    )
