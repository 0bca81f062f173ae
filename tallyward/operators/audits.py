"""Audits that reconcile individual charges, fees and refunds against their expected values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.frames import explode_records
from tallyward.functions.joins import skew_join_lookup
from tallyward.functions.money import cast_to_total_type, total_or_zero
from tallyward.operators.ledger import (
    is_charged,
    is_refund_completed,
    has_settlement,
    with_settlement,
)
from tallyward.operators.sequences import OrderedGroups

# The gateway's published tariff: a percentage of the amount plus a fixed fee per settlement.
TARIFF_RATE = Decimal("0.029")
TARIFF_FIXED_FEE = Decimal("0.30")


def charge_mismatch_audit(orders: DataFrame, settled: DataFrame) -> DataFrame:
    """Return orders whose settlement differs in amount or currency, or cannot be compared because of nulls."""
    difference = cast_to_total_type(F.col("payment_amount") - F.col("order_amount"))
    same_currency = F.col("currency") == F.col("payment_currency")
    mismatch = (
        F.when(difference.isNull() | same_currency.isNull(), "incomplete")
        .when(~same_currency, "currency")
        .when(difference > 0, "overcharged")
        .when(difference < 0, "undercharged")
    )
    return (
        with_settlement(orders, settled)
        .filter(has_settlement() & mismatch.isNotNull())
        .select(
            "order_id",
            "payment_id",
            mismatch.alias("mismatch"),
            "order_amount",
            F.col("currency").alias("order_currency"),
            "payment_amount",
            "payment_currency",
            F.when(same_currency, difference).alias("difference"),
        )
    )


def gateway_fee_audit(
    settled: DataFrame,
    rate: Decimal = TARIFF_RATE,
    fixed_fee: Decimal = TARIFF_FIXED_FEE,
) -> DataFrame:
    """Compare the gateway fees charged with the tariff, grouped by payment method and currency."""
    fee = F.col("gateway_fee")
    expected_fee = F.round(
        F.col("payment_amount") * F.lit(Decimal(str(rate)))
        + F.lit(Decimal(str(fixed_fee))),
        2,
    )
    return (
        settled.filter(is_charged())
        .withColumn("tariff", expected_fee)
        .groupBy("payment_method", "currency")
        .agg(
            F.count("*").alias("payments"),
            F.count_if(fee.isNull()).alias("missing_fees"),
            F.count_if(fee > F.col("tariff")).alias("above_tariff"),
            F.count_if(fee < F.col("tariff")).alias("below_tariff"),
            total_or_zero(fee).alias("fees_charged"),
            total_or_zero("tariff", where=fee.isNotNull()).alias("fees_expected"),
        )
        .withColumn(
            "excess", cast_to_total_type(F.col("fees_charged") - F.col("fees_expected"))
        )
    )


def refund_integrity_audit(refunds: DataFrame, settled: DataFrame) -> DataFrame:
    """Validate completed refunds against their order's settlement, returning one row per refund and failed check."""
    completed = refunds.filter(is_refund_completed()).select(
        "refund_id", "order_id", "refund_amount", "currency", "refunded_at"
    )
    settlements = settled.select(
        "order_id",
        "payment_amount",
        F.col("currency").alias("payment_currency"),
        "processed_at",
    )
    refund_window = OrderedGroups(
        ["order_id"],
        [F.col("refunded_at").isNull(), "refunded_at", "refund_id"],
        like=completed,
    )
    running_totals = refund_window.with_running_total(
        skew_join_lookup(completed, settlements, "order_id").distinct(),
        F.col("refund_amount"),
        "refunded_so_far",
    )
    checks = {
        "no_settlement": ~is_charged(),
        "currency": is_charged() & (F.col("currency") != F.col("payment_currency")),
        "before_payment": is_charged() & (F.col("refunded_at") < F.col("processed_at")),
        "exceeds_payment": F.col("refunded_so_far") > F.col("payment_amount"),
    }
    return (
        running_totals.select(
            "*",
            explode_records(
                {"issue": name, "applies": check} for name, check in checks.items()
            ),
        )
        .filter("applies")
        .select("refund_id", "issue", "order_id", "refund_amount")
    )
