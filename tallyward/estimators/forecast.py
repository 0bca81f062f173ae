"""Short-term sales forecast per currency, using a linear trend with multiplicative weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyward.functions.money import or_zero, total
from tallyward.functions.times import day_of
from tallyward.operators.policy import is_recognisable

# Half-life of the exponential decay applied to training weights.
HALF_LIFE_DAYS = 120

# The trend is shrunk towards zero unless the training data spans a much longer period than this.
TREND_SHRINKAGE_DAYS = 20

# Outliers, such as promotion days, are clipped to within this many mean absolute errors of the initial fit.
OUTLIER_ERROR_MULTIPLIER = 2.5


def _daily_sales(revenue: DataFrame, end_date: date) -> DataFrame:
    """Return daily sales from each currency's first sale through `end_date`, filling missing days with 0."""
    daily_totals = (
        revenue.filter(
            is_recognisable()
            & F.col("currency").isNotNull()
            & (day_of("paid_at") <= end_date)
        )
        .groupBy("currency", day_of("paid_at").alias("sold_on"))
        .agg(total("payment_amount").alias("sales"))
    )
    date_window = Window.partitionBy("currency").orderBy("sold_on")
    span_end = F.coalesce(
        F.date_sub(F.lead("sold_on").over(date_window), 1), F.lit(end_date)
    )
    spans = daily_totals.withColumns(
        {"until": span_end, "first_sale": F.first("sold_on").over(date_window)}
    )
    return spans.withColumn(
        "sale_date", F.explode(F.sequence("sold_on", "until"))
    ).withColumn(
        "actual",
        or_zero(F.when(F.col("sale_date") == F.col("sold_on"), F.col("sales"))),
    )


def _weighted_sum(value: Column, window: WindowSpec) -> Column:
    return or_zero(F.sum(F.col("weight") * value).over(window))


def _weighted_mean(value: Column) -> Column:
    currency_window = Window.partitionBy("currency")
    return F.try_divide(
        _weighted_sum(value, currency_window), _weighted_sum(F.lit(1), currency_window)
    )


def _add_fitted_values(daily_sales: DataFrame) -> DataFrame:
    """Add a `fitted` value for every day, estimated from the `observed` values of the days that have a `weight`."""
    observed = F.col("observed")
    level = F.col("level")
    weekday_window = Window.partitionBy("currency", F.dayofweek("sale_date"))
    # One pseudo-observation at the mean shrinks the seasonal index towards 1 for weekdays with little data.
    seasonal_index = F.try_divide(
        _weighted_sum(observed, weekday_window) + level,
        (_weighted_sum(F.lit(1), weekday_window) + 1) * level,
    )
    deseasonalised = observed / F.col("index")
    time = F.col("time")
    slope = _weighted_mean(time * deseasonalised) / (
        _weighted_mean(time * time) + TREND_SHRINKAGE_DAYS**2
    )
    return (
        daily_sales.withColumn("level", _weighted_mean(observed))
        .withColumn("index", F.when(seasonal_index > 0, seasonal_index).otherwise(1.0))
        .withColumn(
            "fitted", F.col("index") * (_weighted_mean(deseasonalised) + slope * time)
        )
    )


def revenue_forecast(
    revenue: DataFrame, trained_through: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily recognisable sales after `trained_through` and return them alongside the actuals."""
    days_ahead = F.datediff("sale_date", F.lit(trained_through))
    is_training = days_ahead <= 0
    daily_sales = (
        _daily_sales(revenue, trained_through + timedelta(days=horizon_days))
        .filter(F.col("first_sale") <= trained_through)
        .withColumn("observed", F.when(is_training, F.col("actual").cast("double")))
        .withColumn(
            "weight",
            F.when(is_training, F.pow(F.lit(2.0), days_ahead / HALF_LIFE_DAYS)),
        )
        .withColumn("time", days_ahead - _weighted_mean(days_ahead))
    )
    observed = F.col("observed")
    fitted = F.col("fitted")
    max_residual = OUTLIER_ERROR_MULTIPLIER * _weighted_mean(F.abs(observed - fitted))
    clipped = _add_fitted_values(daily_sales).withColumn(
        "observed",
        F.greatest(fitted - max_residual, F.least(observed, fitted + max_residual)),
    )
    return (
        _add_fitted_values(clipped)
        .filter(~is_training)
        .select(
            "currency",
            "sale_date",
            "actual",
            F.greatest(fitted, F.lit(0.0)).alias("forecast"),
        )
    )
