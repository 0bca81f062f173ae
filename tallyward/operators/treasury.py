"""Treasury reports: daily cash flow and revenue converted to the reporting currency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.frames import explode_records, union_by_name
from tallyward.functions.money import cast_to_total_type, or_zero, total_or_zero
from tallyward.functions.times import day_of, month_of
from tallyward.operators.ledger import is_refund_completed
from tallyward.operators.policy import is_recognisable

REPORTING_CURRENCY = "USD"


def running_balance(amount_col: str, date_col: str) -> Column:
    """Return the running total per currency, excluding null dates. Expects one row per currency and day."""
    window = Window.partitionBy("currency").orderBy(F.asc_nulls_last(date_col))
    return F.when(
        F.col(date_col).isNotNull(), cast_to_total_type(F.sum(amount_col).over(window))
    )


def treasury_cash_by_day(settled: DataFrame, refunds: DataFrame) -> DataFrame:
    """Compute receipts, fees, refunds and the running balance per day and currency, regardless of revenue category."""
    cash_flows = union_by_name(
        [
            settled.select(
                day_of("processed_at").alias("cash_date"),
                "currency",
                "payment_amount",
                "gateway_fee",
            ),
            refunds.filter(is_refund_completed()).select(
                day_of("refunded_at").alias("cash_date"), "currency", "refund_amount"
            ),
        ]
    )
    collected, fees, refunded = map(
        total_or_zero, ("payment_amount", "gateway_fee", "refund_amount")
    )
    return (
        cash_flows.groupBy("cash_date", "currency")
        .agg(
            collected.alias("collected"),
            fees.alias("fees"),
            refunded.alias("refunded"),
            cast_to_total_type(collected - fees - refunded).alias("net_cash"),
        )
        .withColumn("running_cash", running_balance("net_cash", "cash_date"))
    )


def _with_latest_rate(amounts: DataFrame, rates: DataFrame) -> DataFrame:
    """As-of join `amounts` to `rates` by unioning them and forward-filling the rate in date order."""
    timeline = union_by_name(
        [
            rates.withColumn("is_amount", F.lit(False)),
            amounts.withColumn("is_amount", F.lit(True)),
        ]
    )
    window = Window.partitionBy("currency", "rate_type").orderBy(
        "rate_date", "is_amount"
    )
    return timeline.withColumn(
        "usd_rate", F.last("usd_rate", ignorenulls=True).over(window)
    ).filter("is_amount")


def revenue_restated_usd(revenue: DataFrame, rates: DataFrame) -> DataFrame:
    """Restate monthly recognised revenue in USD at the transaction-date spot, month-end spot and hedged rates.

    Finance chooses the convention, so all three are reported. A sale without a rate is counted as
    unconverted; there is no default rate. Sales are aggregated by day before the rate lookup.
    """
    # Precision 25 leaves room to multiply by a rate without losing any of its six decimal places.
    daily_revenue = (
        revenue.filter(is_recognisable())
        .groupBy("currency", day_of("paid_at").alias("paid_on"))
        .agg(
            F.count("*").alias("orders"),
            F.sum("recognised_revenue").cast("decimal(25,2)").alias("revenue"),
        )
    )
    paid_on = F.col("paid_on")
    conventions = [
        {"convention": "transaction_date", "rate_type": "spot", "rate_date": paid_on},
        {
            "convention": "month_end",
            "rate_type": "spot",
            "rate_date": F.last_day(paid_on),
        },
        {"convention": "hedged", "rate_type": "hedged", "rate_date": paid_on},
    ]
    rate = (
        F.when(F.col("currency") == REPORTING_CURRENCY, 1)
        .otherwise(F.col("usd_rate"))
        .cast("decimal(12,6)")
    )
    return (
        _with_latest_rate(
            daily_revenue.select("*", explode_records(conventions)), rates
        )
        .groupBy("convention", month_of(paid_on).alias("month"))
        .agg(
            or_zero(F.sum(F.when(rate.isNotNull(), F.col("orders")))).alias(
                "converted_orders"
            ),
            or_zero(F.sum(F.when(rate.isNull(), F.col("orders")))).alias(
                "unconverted_orders"
            ),
            total_or_zero(F.col("revenue") * rate).alias("revenue_usd"),
        )
    )
