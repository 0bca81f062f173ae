"""A control chart (p-chart) that separates systemic revenue leakage from incident days."""

from __future__ import annotations

import sys
from itertools import count

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.joins import join_orders
from tallyward.functions.times import day_of
from tallyward.operators.ledger import is_charged
from tallyward.operators.payments import first_settlement_value, succeeded
from tallyward.operators.wrong_charges import UNFULFILLED_STATUSES

SIGMAS = 3

# Dates are passed as days since the epoch, because a corrupted year can be outside Python's date range.
_SCHEMA = (
    "currency string, order_date int, charged_orders long, leaking_orders long, "
    "baseline_rate double, excluded_round int"
)

# Pickle the per-currency UDF by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _refine_baseline(days: pd.DataFrame) -> pd.DataFrame:
    """Recompute one currency's baseline, excluding days above the upper control limit until no outliers remain.

    The test x > np + 3 sqrt(np(1 - p)) is rearranged to use arbitrary-precision integers, so that a day exactly
    on the limit is kept.
    """
    charged_orders = days["charged_orders"].astype(object)
    leaking_orders = days["leaking_orders"].astype(object)
    excluded_round = pd.Series(pd.NA, index=days.index, dtype="Int32")
    for iteration in count(1):
        in_baseline = excluded_round.isna()
        total_charged = charged_orders[in_baseline].sum()
        total_leaking = leaking_orders[in_baseline].sum()
        excess = leaking_orders * total_charged - charged_orders * total_leaking
        variance = charged_orders * total_leaking * (total_charged - total_leaking)
        is_outlier = (
            in_baseline & (excess > 0) & (excess * excess > SIGMAS**2 * variance)
        )
        if not is_outlier.any():
            return days.assign(
                baseline_rate=total_leaking / total_charged,
                excluded_round=excluded_round,
            )
        excluded_round[is_outlier] = iteration


def leakage_control_limits(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return charged and leaking order counts, the baseline rate and the exclusion round, per currency and day.

    An order counts as leaking if it was charged but unfulfilled, or has more than one successful payment record.
    The baseline is fitted on daily aggregates.
    """
    settlements = (
        payments.where(succeeded())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("successes"),
            first_settlement_value("payment_amount").alias("payment_amount"),
        )
    )
    is_leaking = F.col("order_status").isin(*UNFULFILLED_STATUSES) | (
        F.col("successes") > 1
    )
    daily_counts = (
        join_orders(
            orders.where(F.col("ordered_at").isNotNull()),
            settlements.where(is_charged()),
            "inner",
        )
        .groupBy("currency", F.unix_date(day_of("ordered_at")).alias("order_date"))
        .agg(
            F.count("*").alias("charged_orders"),
            F.count_if(is_leaking).alias("leaking_orders"),
        )
    )
    chart = daily_counts.groupBy("currency").applyInPandas(_refine_baseline, _SCHEMA)
    return chart.withColumn("order_date", F.date_from_unix_date("order_date"))
