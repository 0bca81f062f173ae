"""Metrics for the findings report: leakage summary, rates, cash impact and fees."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.frames import explode_records, union_by_name
from tallyward.functions.money import cast_to_total_type, percent, total, total_or_zero
from tallyward.operators.audits import TARIFF_RATE
from tallyward.operators.bridge import (
    DEFENSIBLE_STEP,
    GATEWAY_STEP,
    NET_OF_FEES_STEP,
    step_amount,
)
from tallyward.operators.diagnostics import revenue_category_summary
from tallyward.operators.duplicates import (
    dedup_row_reconciliation,
    duplicate_payment_audit,
)
from tallyward.operators.ledger import is_charged, net_charged_amount
from tallyward.operators.payments import ALL_FAILED, NO_ATTEMPT
from tallyward.operators.policy import (
    CANCELLED_BUT_CHARGED,
    NEVER_CHARGED,
    PLACED_BUT_CHARGED,
    is_recognisable,
)
from tallyward.sources.workspace import materialise


def _with_percent_of_total(
    report: DataFrame, amount_col: str, output_col: str
) -> DataFrame:
    """Add each row's percentage of the total. The report is materialised first to avoid computing it twice."""
    materialised = materialise(report)
    return materialised.withColumn(
        "whole", materialised.agg(total(amount_col)).scalar()
    ).withColumn(output_col, percent(amount_col, "whole"))


def leakage_summary(bridge: DataFrame) -> DataFrame:
    """Summarise how much the gateway total overstates defensible revenue."""
    gateway_total = step_amount(GATEWAY_STEP)
    defensible_revenue = step_amount(DEFENSIBLE_STEP)
    return bridge.agg(
        gateway_total.alias("gateway_total"),
        defensible_revenue.alias("defensible_revenue"),
        cast_to_total_type(gateway_total - defensible_revenue).alias("overstatement"),
        percent(gateway_total - defensible_revenue, gateway_total).alias(
            "overstatement_pct"
        ),
        step_amount(NET_OF_FEES_STEP).alias("net_of_fees"),
    )


def currency_exposure(bridge_by_currency: DataFrame) -> DataFrame:
    """Compute each currency's leakage rate and revenue share. Similar rates suggest a defect in shared systems."""
    return _with_percent_of_total(
        bridge_by_currency, "defensible_revenue", "revenue_share_pct"
    ).select(
        "currency",
        "defensible_revenue",
        percent("overstatement", "gateway_total").alias("overstatement_pct"),
        "revenue_share_pct",
    )


def status_rates(revenue: DataFrame) -> DataFrame:
    """Compute each status's share of order value, charge rate and percentage of the charged amount refunded."""
    status_metrics = revenue.groupBy("order_status").agg(
        total("order_amount").alias("value"),
        percent(F.count_if(is_charged()), F.count("*")).alias("charged_pct"),
        percent(
            total("refund_amount", where=is_charged()), total("payment_amount")
        ).alias("returned_pct"),
    )
    return _with_percent_of_total(status_metrics, "value", "value_share_pct").select(
        "order_status", "value_share_pct", "charged_pct", "returned_pct"
    )


def cash_impact(revenue: DataFrame, attempts: DataFrame) -> DataFrame:
    """Sum incorrect charges net of refunds, their sunk fees, and the value of orders whose payments all failed."""
    incorrect_charges = revenue.filter(
        F.col("revenue_category").isin(CANCELLED_BUT_CHARGED, PLACED_BUT_CHARGED)
    )
    failed_payment_orders = attempts.filter(F.col("attempt_outcome") == ALL_FAILED)
    losses = union_by_name(
        [
            incorrect_charges.select(
                net_charged_amount().alias("unreturned_cash"),
                F.col("gateway_fee").alias("sunk_fees"),
            ),
            failed_payment_orders.select(
                F.col("order_amount").alias("uncollected_demand")
            ),
        ]
    )
    return losses.agg(*(total_or_zero(name).alias(name) for name in losses.columns))


def fee_analysis(revenue: DataFrame, fee_rate: Decimal = TARIFF_RATE) -> DataFrame:
    """Sum fees on recognised revenue and sunk fees on other charges, and estimate fees lost on refunds."""
    recognised_fees = total_or_zero("gateway_fee", where=is_recognisable())
    refund_total = total_or_zero("refund_amount", where=is_recognisable())
    return revenue.agg(
        recognised_fees.alias("fees_recognised"),
        percent(recognised_fees, total("recognised_revenue")).alias("fee_pct"),
        total_or_zero("gateway_fee", where=~is_recognisable()).alias("fees_sunk"),
        cast_to_total_type(refund_total * F.lit(Decimal(str(fee_rate)))).alias(
            "est_fees_on_refunds"
        ),
    )


def cross_report_reconciliation(
    payments: DataFrame,
    settled: DataFrame,
    revenue: DataFrame,
    bridge: DataFrame,
    bridge_by_currency: DataFrame,
    monthly_report: DataFrame,
    attempt_report: DataFrame,
) -> DataFrame:
    """Check five invariants across independently computed metrics. All of them hold for clean feeds."""
    is_unpaid = F.col("attempt_outcome").isin(NO_ATTEMPT, ALL_FAILED)
    category_summary = revenue_category_summary(revenue)
    metrics = union_by_name(
        [
            dedup_row_reconciliation(payments, settled).select(
                (F.col("before_dedup") - F.col("after_dedup")).alias("rows_dropped")
            ),
            duplicate_payment_audit(payments).select("duplicate_rows"),
            category_summary.select(
                "cash_collected",
                F.when(
                    F.col("revenue_category") == NEVER_CHARGED, F.col("orders")
                ).alias("never_charged"),
            ),
            settled.agg(total("payment_amount").alias("cash_settled")),
            bridge_by_currency.select("defensible_revenue"),
            bridge.agg(step_amount(DEFENSIBLE_STEP).alias("bridge_total")),
            monthly_report.select("distortion"),
            attempt_report.select(
                F.when(is_unpaid, F.col("orders")).alias("unpaid_orders")
            ),
        ]
    )
    totals = metrics.agg(*(total_or_zero(name).alias(name) for name in metrics.columns))
    invariants = {
        "dedup_rows": ("rows_dropped", "duplicate_rows"),
        "cash_conserved": ("cash_collected", "cash_settled"),
        "currency_total": ("defensible_revenue", "bridge_total"),
        "distortion_zero": ("distortion", F.lit(0)),
        "never_charged": ("unpaid_orders", "never_charged"),
    }
    comparisons = (
        dict(invariant=name, lhs=cast_to_total_type(lhs), rhs=cast_to_total_type(rhs))
        for name, (lhs, rhs) in invariants.items()
    )
    return totals.select(explode_records(comparisons)).withColumn(
        "holds", F.col("lhs") == F.col("rhs")
    )
