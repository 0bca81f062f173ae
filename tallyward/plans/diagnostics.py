"""Jobs for profiling the source feeds and diagnosing data quality issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.frames import union_by_name
from tallyward.operators import diagnostics, duplicates, sketches
from tallyward.plans.books import MODELS, Books
from tallyward.plans.calendar import PERIOD_END
from tallyward.sources.feeds import read_feed


def source_preview(
    spark: SparkSession, source: str, feed: str = "raw_orders", n: int = 20
) -> DataFrame:
    """Return the first `n` rows of a raw feed, ordered by its ID column."""
    feed_df = read_feed(spark, source, feed)
    return diagnostics.source_preview(feed_df, feed_df.columns[0], n)


def timestamp_year_check(
    spark: SparkSession,
    source: str,
    first_year: int = PERIOD_END.year,
    last_year: int = PERIOD_END.year,
) -> DataFrame:
    """Report each order's creation year to detect timestamps parsed with the wrong unit."""
    return diagnostics.timestamp_year_check(
        read_feed(spark, source, "raw_orders"), first_year, last_year
    )


def approx_feed_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile nulls and approximate distinct counts for every column of the stored feeds."""
    return sketches.approx_feed_profile(Books(spark, source).stored_feeds())


def order_status_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Summarise orders by their raw, unnormalised status."""
    return diagnostics.order_status_breakdown(read_feed(spark, source, "raw_orders"))


def grain_check(spark: SparkSession, source: str) -> DataFrame:
    """Check whether each staging model has one row per order."""
    staging_models = Books(spark, source).models(
        name for name, model in MODELS.items() if model.layer == "staging"
    )
    return union_by_name(
        diagnostics.grain_check(df, "order_id").select(
            F.lit(name).alias("relation"), "*"
        )
        for name, df in staging_models.items()
    )


def duplicate_payment_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report the number of orders with duplicate payments and the resulting overstatement."""
    return duplicates.duplicate_payment_audit(Books(spark, source).payments)


def dedup_row_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Count the successful payments before and after deduplication."""
    books = Books(spark, source)
    return duplicates.dedup_row_reconciliation(books.payments, books.settled)


def duplicate_webhook_evidence(spark: SparkSession, source: str) -> DataFrame:
    """Pair each dropped duplicate settlement with the retained one, as evidence for the payment provider."""
    books = Books(spark, source)
    return duplicates.duplicate_webhook_evidence(books.payments, books.settled)


def approx_retry_storms(
    spark: SparkSession, source: str, share: float = 0.01
) -> DataFrame:
    """Find orders whose share of a month's payment attempts is large enough to skew its metrics."""
    return sketches.approx_retry_storms(Books(spark, source).payments, share)


def cash_by_order_status(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate collected cash by order status."""
    books = Books(spark, source)
    return diagnostics.cash_by_order_status(books.orders, books.settled)


def cash_still_held(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate charged, refunded and retained amounts by order status."""
    books = Books(spark, source)
    return diagnostics.cash_still_held(books.orders, books.settled, books.refunds)


def shipping_evidence(spark: SparkSession, source: str) -> DataFrame:
    """Count paid orders with a shipment, a ship date and a delivery date, by order status."""
    books = Books(spark, source)
    return diagnostics.shipping_evidence(books.orders, books.settled, books.shipping)


def revenue_category_summary(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate orders, cash, refunds and recognised revenue by revenue category."""
    return diagnostics.revenue_category_summary(Books(spark, source).revenue)


def recognised_by_currency(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate positive recognised revenue by currency."""
    return diagnostics.recognised_by_currency(Books(spark, source).revenue)


def feed_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Count the orders affected by each known data quality issue in the feeds."""
    books = Books(spark, source)
    return diagnostics.feed_anomalies(books.orders, books.settled, books.shipping)


def worst_clock_skew(spark: SparkSession, source: str, n: int = 20) -> DataFrame:
    """Return the `n` orders whose update time precedes their creation time by the largest margin."""
    return diagnostics.worst_clock_skew(Books(spark, source).orders, n)


def clock_skew_trend(
    spark: SparkSession, source: str, tolerated_one_in: int = 500
) -> DataFrame:
    """Compute the weekly rate of orders updated before creation, and flag weeks that breach the threshold."""
    return diagnostics.clock_skew_trend(Books(spark, source).orders, tolerated_one_in)


def carrier_defect_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Summarise missing and invalid shipment timestamps by carrier and month."""
    books = Books(spark, source)
    return diagnostics.carrier_defect_scorecard(books.shipping, books.orders)
