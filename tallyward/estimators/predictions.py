"""Row-level predictions: payment recovery, refund risk and missing ship dates.

Each model is trained on rows before a cutoff date and returns predictions for later rows alongside the actuals, so
the result doubles as a backtest. Outcomes of the returned rows never leak into training.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.estimators.linear import (
    Features,
    fit_logistic_regression,
    fit_robust_regression,
)
from tallyward.functions.frames import first_per_key
from tallyward.functions.joins import skew_join_lookup, join_orders
from tallyward.functions.times import SECONDS_PER_HOUR, day_of, hours_between
from tallyward.operators.ledger import is_refund_completed
from tallyward.operators.payments import failed, succeeded
from tallyward.sources.workspace import materialise


def _log_amount() -> Column:
    """Return the log-scaled payment amount, centred on a typical order value of 50."""
    return F.log((F.abs("payment_amount").cast("double") + 1) / 50)


def _hours_to_delivery() -> Column:
    hours = hours_between("ordered_at", "delivered_at")
    return F.when(hours > 0, hours)


def _delivery_time_bucket(log_base: float) -> Column:
    """Bucket the order-to-delivery time on a log scale with base `log_base`.

    Categorical buckets let the model use durations of any length, while a corrupted timestamp affects only its bucket.
    """
    return F.floor(F.log(log_base, "waited_hours"))


def payment_recovery_model(payments: DataFrame, cutoff: date) -> DataFrame:
    """Predict the recovery probability of orders first failing on or after `cutoff`, from features known at failure."""
    is_dated_failure = failed() & F.col("attempted_at").isNotNull()
    attempt = F.struct(
        "attempted_at", "payment_id", "payment_method", "payment_amount", "currency"
    )
    failures = materialise(
        payments.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min(F.when(is_dated_failure, attempt)).alias("first"),
            (F.count_if(succeeded()) > 0).alias("recovered"),
        )
        .filter(F.col("first").isNotNull())
        .select("order_id", "recovered", "first.*")
    )
    features = Features(
        categories={
            "method": F.col("payment_method"),
            "currency": F.col("currency"),
            "quarter_of_day": F.floor(F.hour("attempted_at") / 6),
        },
        numbers={"size": _log_amount()},
    )
    is_training = day_of("attempted_at") < cutoff
    model = fit_logistic_regression(
        failures.filter(is_training), F.col("recovered"), features
    )
    return model(failures.filter(~is_training)).select(
        "order_id", "recovered", F.col("prediction").alias("p_recovered")
    )


def refund_risk_model(sales: DataFrame, refunds: DataFrame, cutoff: date) -> DataFrame:
    """Predict the refund probability of orders in `sales` that were paid on or after `cutoff`."""
    refunded_orders = (
        refunds.filter(is_refund_completed())
        .select("order_id")
        .distinct()
        .withColumn("refunded", F.lit(True))
    )
    paid_orders = first_per_key(
        sales.filter(F.col("paid_at").isNotNull()), ["order_id"], [F.col("shipment_id")]
    )
    labelled_orders = materialise(
        join_orders(paid_orders, refunded_orders).select(
            "order_id",
            F.col("refunded").isNotNull().alias("refunded"),
            "paid_at",
            "payment_method",
            "payment_amount",
            "currency",
            "carrier",
            _hours_to_delivery().alias("waited_hours"),
        )
    )
    features = Features(
        categories={
            "method": F.col("payment_method"),
            "currency": F.col("currency"),
            "carrier": F.col("carrier"),
            "wait": _delivery_time_bucket(1.5),
        },
        numbers={"size": _log_amount()},
    )
    is_training = day_of("paid_at") < cutoff
    model = fit_logistic_regression(
        labelled_orders.filter(is_training), F.col("refunded"), features
    )
    return model(labelled_orders.filter(~is_training)).select(
        "order_id", "refunded", F.col("prediction").alias("p_refunded")
    )


def ship_date_imputation(
    shipping: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Impute missing ship times, and predict known ones for deliveries on or after `cutoff` as a holdout set.

    Transit time is modelled on a log scale with a robust loss to limit the effect of outliers and corrupted timestamps.
    Order-to-delivery time is the strongest predictor; without it, the model relies on carrier and currency.
    """
    transit_hours = hours_between("shipped_at", "delivered_at")
    is_valid = F.col("delivered_at").isNotNull() & (
        F.col("shipped_at").isNull() | (transit_hours >= 0)
    )
    deliveries = materialise(
        skew_join_lookup(
            shipping.filter(is_valid),
            orders.select("order_id", "currency", "ordered_at"),
            "order_id",
        ).select(
            "shipment_id",
            "shipped_at",
            "delivered_at",
            "carrier",
            "shipping_cost",
            "currency",
            _hours_to_delivery().alias("waited_hours"),
        )
    )
    magnitude_bucket = _delivery_time_bucket(100.0)
    features = Features(
        categories={
            "wait_magnitude": magnitude_bucket,
            "wait_roughly": _delivery_time_bucket(2.0),
            "wait": _delivery_time_bucket(1.08),
            "carrier": F.col("carrier"),
            "carrier_by_wait": F.concat_ws("/", magnitude_bucket, F.trim("carrier")),
            "currency_by_wait": F.concat_ws("/", magnitude_bucket, F.trim("currency")),
        },
        numbers={"cost": F.log((F.abs("shipping_cost").cast("double") + 1) / 8)},
    )
    is_training = F.col("shipped_at").isNotNull() & (day_of("delivered_at") < cutoff)
    model = fit_robust_regression(
        deliveries.filter(is_training), F.log1p(transit_hours), features, spread=0.5
    )

    # Clamp the prediction so that the ship time falls between the order time and the delivery time.
    predicted_hours = F.greatest(
        F.lit(0.0), F.least(F.expm1("prediction"), "waited_hours")
    )
    predicted_seconds = F.when(
        F.col("prediction").isNotNull(), F.floor(predicted_hours * SECONDS_PER_HOUR)
    )
    return model(deliveries.filter(~is_training)).select(
        "shipment_id",
        F.when(F.col("shipped_at").isNull(), "imputed")
        .otherwise("held_out")
        .alias("kind"),
        "shipped_at",
        "delivered_at",
        (F.col("delivered_at") - F.lit(timedelta(seconds=1)) * predicted_seconds).alias(
            "estimated_shipped_at"
        ),
    )
