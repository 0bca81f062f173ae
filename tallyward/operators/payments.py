"""Deduplicate payment attempts into one settlement and one outcome per order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.frames import first_per_key
from tallyward.functions.joins import skew_join_lookup, join_orders
from tallyward.functions.money import (
    or_zero,
    percent,
    ratio,
    rounded_quotient,
    total,
    total_or_zero,
)

SETTLEMENT_COLUMNS = (
    "payment_id",
    "order_id",
    "payment_amount",
    "currency",
    "payment_method",
    "gateway_fee",
    "attempted_at",
    "processed_at",
)

# Possible outcomes of an order's payment attempts.
NO_ATTEMPT = "no_payment_attempted"
ALL_FAILED = "all_attempts_failed"
FIRST_TIME = "first_time_success"
RECOVERED = "recovered_after_retry"

_ATTEMPTS_PER_CHUNK = 100_000


def succeeded() -> Column:
    """Match successful attempts. Statuses with extra whitespace do not match; the quality checks report them."""
    return F.col("payment_status") == "succeeded"


def failed() -> Column:
    """Match declined attempts. Pending attempts count as neither failed nor succeeded."""
    return F.col("payment_status") == "failed"


def settlement_sort_keys() -> list[Column]:
    """Return ascending sort keys that rank the original settlement first: `processed_at` (nulls last), then ID."""
    return [F.col("processed_at").isNull(), F.col("processed_at"), F.col("payment_id")]


def first_settlement_value(value: Column | str) -> Column:
    """Return an aggregate expression that selects `value` from an order's earliest successful payment."""
    return F.min_by(value, F.when(succeeded(), F.struct(*settlement_sort_keys())))


def payments_deduplicated(payments: DataFrame) -> DataFrame:
    """Return the earliest successful payment for each order.

    The gateway sometimes logs a duplicate settlement under a new ID, so `order_id` is the only usable
    deduplication key. Later successful payments are dropped even if their amount differs.
    """
    successful_payments = payments.filter(succeeded()).select(*SETTLEMENT_COLUMNS)
    return first_per_key(successful_payments, ["order_id"], settlement_sort_keys())


def settlement_candidates(payments: DataFrame) -> DataFrame:
    """Return the distinct successful payments that rank first per order by `settlement_sort_keys`.

    Intended for skewed orders with too many payments to sort. Each order's minimum timestamp and then its
    minimum ID are aggregated and broadcast, so pass only a few orders.
    """
    min_exprs = {
        "processed_at": F.min("processed_at"),
        # Null IDs sort first, unlike null timestamps.
        "payment_id": F.when(F.every(F.isnotnull("payment_id")), F.min("payment_id")),
    }
    candidates = payments.filter(succeeded())
    for name, min_expr in min_exprs.items():
        per_order = candidates.groupBy(F.col("order_id").alias("_order")).agg(
            min_expr.alias("_first")
        )
        is_first = F.col("order_id").eqNullSafe(F.col("_order")) & F.col(
            name
        ).eqNullSafe(F.col("_first"))
        candidates = candidates.join(F.broadcast(per_order), is_first, "left_semi")
    return candidates.distinct()


def with_attempts(orders: DataFrame, payments: DataFrame, *more: Column) -> DataFrame:
    """Add attempt counts, the attempt outcome and any extra payment aggregates in `more` to each order.

    Attempts are counted before deduplication, and their sequence does not affect the outcome.
    """
    count_exprs = {
        "total_attempts": F.count("*"),
        "failed_attempts": F.count_if(failed()),
        "successful_attempts": F.count_if(succeeded()),
    }
    per_order = payments.groupBy("order_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()), *more
    )
    has_success = F.col("successful_attempts") > 0
    has_failure = F.col("failed_attempts") > 0
    outcome = (
        F.when(has_success & has_failure, RECOVERED)
        .when(has_success, FIRST_TIME)
        .when(F.col("total_attempts") > 0, ALL_FAILED)
        .otherwise(NO_ATTEMPT)
    )
    orders_with_counts = join_orders(orders, per_order).withColumns(
        {name: or_zero(name) for name in count_exprs}
    )
    return orders_with_counts.withColumn("attempt_outcome", outcome)


def order_attempts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per order with its payment attempt counts and outcome."""
    return with_attempts(
        orders.select("order_id", "order_status", "order_amount"), payments
    )


def payment_attempts(attempts: DataFrame) -> DataFrame:
    """Aggregate retry metrics and order value by outcome. The value of all-failed orders is uncollected demand."""
    avg_attempts = rounded_quotient(F.sum("total_attempts"), F.count("*"), places=2)
    return attempts.groupBy("attempt_outcome").agg(
        F.count("*").alias("orders"),
        F.sum("failed_attempts").alias("failed_attempts"),
        avg_attempts.cast("decimal(18,2)").alias("avg_attempts_per_order"),
        total("order_amount").alias("order_value"),
    )


def retry_recovery_rate(attempts: DataFrame) -> DataFrame:
    """Count orders with a failed payment and compute the percentage that were eventually paid."""
    outcome = F.col("attempt_outcome")
    counts = attempts.filter(outcome.isin(RECOVERED, ALL_FAILED)).agg(
        F.count("*").alias("orders_with_failure"),
        F.count_if(outcome == RECOVERED).alias("recovered"),
        F.count_if(outcome == ALL_FAILED).alias("never_recovered"),
    )
    return counts.withColumn(
        "recovery_pct", percent("recovered", "orders_with_failure")
    )


def _attempt_sort_key() -> Column:
    return F.struct(
        F.col("attempted_at").isNull().alias("undated"), "attempted_at", "payment_id"
    )


def _first_payment_method() -> Column:
    return F.min_by("payment_method", _attempt_sort_key()).alias("payment_method")


def retry_attempt_curve(payments: DataFrame) -> DataFrame:
    """Count the orders that reached, paid at or were abandoned at each attempt number, by first payment method.

    A success rate that stays high on later attempts means that failures are transient and retries are worth
    prompting. Only distinct failures before an order's first success are counted. Every attempt number up to the
    maximum gets a row, even if all orders failed and retried at that attempt.
    """
    resolved = payments.filter(F.col("order_id").isNotNull() & (succeeded() | failed()))
    per_order = resolved.groupBy("order_id").agg(
        _first_payment_method(),
        F.min(F.when(succeeded(), _attempt_sort_key())).alias("success"),
    )
    attempt_counts = (
        skew_join_lookup(
            resolved.select("order_id", _attempt_sort_key().alias("position")),
            per_order,
            "order_id",
            "inner",
        )
        .filter(F.col("success").isNull() | (F.col("position") <= F.col("success")))
        .groupBy(
            "order_id", "payment_method", F.col("success").isNotNull().alias("is_paid")
        )
        .agg(F.count_distinct("position.payment_id").alias("attempt"))
    )
    outcome_counts = attempt_counts.groupBy("payment_method", "attempt").agg(
        F.count_if("is_paid").alias("paid"),
        F.count_if(~F.col("is_paid")).alias("gave_up"),
    )
    attempt_desc_window = Window.partitionBy("payment_method").orderBy(
        F.desc("attempt")
    )
    attempt_ranges = outcome_counts.withColumns(
        {
            "orders_trying": F.sum(F.col("paid") + F.col("gave_up")).over(
                attempt_desc_window
            ),
            "first": F.lead("attempt", default=0).over(attempt_desc_window) + 1,
        }
    ).withColumnRenamed("attempt", "last")
    # A bot can generate millions of attempts, so split each range into chunks and repartition before exploding.
    chunk_start = F.col("piece")
    range_end = F.col("last")
    is_range_end = F.col("attempt") == F.col("last")
    return (
        attempt_ranges.withColumn(
            "piece",
            F.explode(F.sequence("first", range_end, F.lit(_ATTEMPTS_PER_CHUNK))),
        )
        .repartition("piece")
        .withColumn(
            "attempt",
            F.explode(
                F.sequence(
                    chunk_start,
                    F.least(chunk_start + _ATTEMPTS_PER_CHUNK - 1, range_end),
                )
            ),
        )
        .withColumns(
            {
                name: F.when(is_range_end, F.col(name)).otherwise(0)
                for name in ("paid", "gave_up")
            }
        )
        .select(
            *outcome_counts.columns,
            "orders_trying",
            ratio("paid", "orders_trying").alias("success_rate"),
        )
    )


def _failure_counts(is_unrecovered: Column) -> list[Column]:
    return [
        F.count("*").alias("orders_with_failure"),
        F.count_if(is_unrecovered).alias("never_recovered"),
        ratio(F.count_if(is_unrecovered), F.count("*")).alias("never_recovered_rate"),
    ]


def unrecovered_by_method(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Count orders with a failed payment and those never paid, by first payment method and order currency."""
    attempts = with_attempts(orders, payments, _first_payment_method())
    is_unrecovered = F.col("attempt_outcome") == ALL_FAILED
    return (
        attempts.filter(F.col("attempt_outcome").isin(RECOVERED, ALL_FAILED))
        .groupBy("payment_method", "currency")
        .agg(
            *_failure_counts(is_unrecovered),
            total_or_zero("order_amount", where=is_unrecovered).alias(
                "uncollected_value"
            ),
        )
    )


def unrecovered_by_issuer_region(
    deliveries: DataFrame, payments: DataFrame
) -> DataFrame:
    """Count orders with a failed payment and those never paid, by issuer region.

    The region is only available on accepted webhook `deliveries`. Each order is assigned the region of its first
    failed delivery, and counts as recovered if either input contains a successful payment for it.
    """
    has_order_id = F.col("order_id").isNotNull()
    per_order = (
        deliveries.filter(has_order_id)
        .groupBy("order_id")
        .agg(
            F.min_by("issuer_region", F.when(failed(), F.col("delivery_id"))).alias(
                "issuer_region"
            ),
            F.count_if(failed()).alias("failures"),
            F.count_if(succeeded()).alias("successes"),
        )
    )
    paid_orders = (
        payments.filter(succeeded())
        .select("order_id")
        .distinct()
        .withColumn("paid_before", F.lit(True))
    )
    return (
        join_orders(per_order.filter(F.col("failures") > 0), paid_orders)
        .groupBy("issuer_region")
        .agg(
            *_failure_counts((F.col("successes") == 0) & F.col("paid_before").isNull())
        )
    )
