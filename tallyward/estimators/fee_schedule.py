"""Estimate the gateway's effective fee schedule by least-absolute-deviation (LAD) regression of fee on amount.

Uses the aggregate and iterative disaggregate algorithm (Park and Klabjan, Machine Learning 105, 2016). Each iteration
groups the payments into cells that lie entirely on one side of every candidate line so far. The cell centroids give
the exact error of the current line, and the best fit to the centroids gives both a lower bound on the error
of any line and the next candidate. A group converges when its error is within tolerance of that bound, which
certifies the fit. This usually takes two or three iterations.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.frames import union_by_name
from tallyward.functions.joins import skew_join_lookup
from tallyward.operators.audits import TARIFF_FIXED_FEE, TARIFF_RATE
from tallyward.sources.workspace import materialise

# Allowed gap between the mean error and its lower bound: a fraction of the bound plus an absolute currency amount.
RELATIVE_TOLERANCE = 0.002
ABSOLUTE_TOLERANCE = 0.0002

_CELLS_PER_DOUBLING = 4
_SMALLEST_STEP = 0.01
_STEP_SCHEMA = "group string, payments long, error double, done boolean, rates array<double>, fixed array<double>"

# Pickle the per-group UDF by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_lad_line(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Fit a weighted least-absolute-deviation line and return its slope, intercept and mean absolute error.

    For a given slope the optimal intercept is a weighted median, and the remaining error is convex in the slope.
    """

    def evaluate_slope(slope: float) -> tuple[float, float, float]:
        residuals = y - slope * x
        intercept = np.quantile(residuals, 0.5, weights=weights, method="inverted_cdf")
        return (
            slope,
            float(intercept),
            float(np.average(np.abs(residuals - intercept), weights=weights)),
        )

    # The slope is bounded because an optimal line passes through two payments whose amounts differ by at least a cent.
    high = 4 * float(np.abs(y).max()) / _SMALLEST_STEP
    low = -high
    precision = 1e-7 / max(float(np.abs(x).max()), 1.0)
    while high - low > max(precision, 1e-14 * max(abs(low), abs(high))):
        left = low + 0.45 * (high - low)
        right = low + 0.55 * (high - low)
        low, high = (
            (low, right)
            if evaluate_slope(left)[2] <= evaluate_slope(right)[2]
            else (left, high)
        )
    return min(
        evaluate_slope(0.0), evaluate_slope((low + high) / 2), key=lambda line: line[2]
    )


def _refine_fit(cells: pd.DataFrame) -> pd.DataFrame:
    """Evaluate one group's latest line on its cells and append a new candidate if it has not converged.

    Returns an empty DataFrame if all amounts in the group are equal, since the slope is undefined.
    """
    if cells["lowest"].min() == cells["highest"].max():
        return pd.DataFrame()
    weights = cells["payments"].to_numpy(float)
    residuals = cells["residual"].to_numpy()
    error = float(np.average(np.abs(residuals), weights=weights))
    slope, intercept, lower_bound = fit_lad_line(
        cells["amount"].to_numpy(), residuals, weights
    )
    converged = error <= lower_bound * (1 + RELATIVE_TOLERANCE) + ABSOLUTE_TOLERANCE

    first_cell = cells.iloc[0]
    rates = list(first_cell["rates"])
    fixed_fees = list(first_cell["fixed"])
    candidate = (rates[-1] + slope, fixed_fees[-1] + intercept)
    # A candidate can repeat only at the limit of floating-point precision.
    converged = converged or candidate in zip(rates, fixed_fees, strict=True)
    if not converged:
        rates = [*rates, candidate[0]]
        fixed_fees = [*fixed_fees, candidate[1]]
    row = dict(
        group=first_cell["group"],
        payments=cells["payments"].sum(),
        error=error,
        done=converged,
        rates=rates,
        fixed=fixed_fees,
    )
    return pd.DataFrame([row])


def _log_bucket(value: Column, unit: float) -> Column:
    """Bucket a value on a signed log scale, which covers every possible amount in a few hundred buckets."""
    return F.signum(value) * (
        1 + F.floor(_CELLS_PER_DOUBLING * F.log2(1 + F.abs(value) / unit))
    )


def _run_fit_iteration(points: DataFrame) -> DataFrame:
    """Run one iteration over points annotated with their group's candidate lines, returning one row per group."""
    amount = F.col("amount")
    payment_count = F.col("payments")
    residuals = F.zip_with(
        "rates",
        "fixed",
        lambda rate, fixed_fee: F.col("fee") - (rate * amount + fixed_fee),
    )
    latest_residual = F.element_at("residuals", -1)
    cells = (
        points.withColumn("residuals", residuals)
        .groupBy(
            "group",
            "rates",
            "fixed",
            F.transform("residuals", lambda value: F.signum(value)).alias("sides"),
            _log_bucket(amount, 1.0).alias("amount_band"),
            _log_bucket(latest_residual, _SMALLEST_STEP).alias("residual_band"),
        )
        .agg(
            F.sum(payment_count).alias("payments"),
            (F.sum(payment_count * amount) / F.sum(payment_count)).alias("amount"),
            (F.sum(payment_count * latest_residual) / F.sum(payment_count)).alias(
                "residual"
            ),
            F.min("payment_amount").alias("lowest"),
            F.max("payment_amount").alias("highest"),
        )
    )
    return materialise(
        cells.drop("sides").groupBy("group").applyInPandas(_refine_fit, _STEP_SCHEMA)
    )


def fee_schedule_fit(settled_payments: DataFrame) -> DataFrame:
    """Fit the rate and fixed fee for each payment method and currency with at least two distinct amounts."""
    # Serialise method and currency as JSON to get a single null-safe join key.
    keys = settled_payments.select("payment_method", "currency")
    points = materialise(
        settled_payments.dropna(subset=["payment_amount", "gateway_fee"])
        .groupBy(*keys.columns, "payment_amount", "gateway_fee")
        .agg(F.count("*").alias("payments"))
        .select(
            F.to_json(F.struct(*keys.columns)).alias("group"),
            "payments",
            "payment_amount",
            F.col("payment_amount").cast("double").alias("amount"),
            F.col("gateway_fee").cast("double").alias("fee"),
        )
    )
    published_tariff = {
        "rates": F.lit([float(TARIFF_RATE)]),
        "fixed": F.lit([float(TARIFF_FIXED_FEE)]),
    }
    iterations = [_run_fit_iteration(points.withColumns(published_tariff))]
    while not (unconverged := iterations[-1].where(~F.col("done"))).isEmpty():
        iterations.append(
            _run_fit_iteration(
                skew_join_lookup(
                    points,
                    unconverged.select("group", "rates", "fixed"),
                    "group",
                    "inner",
                )
            )
        )

    return (
        union_by_name(iterations)
        .where("done")
        .withColumn("group", F.from_json("group", keys.schema))
        .select(
            "group.*",
            "payments",
            F.element_at("rates", -1).alias("fee_rate"),
            F.element_at("fixed", -1).alias("fixed_fee"),
            F.col("error").alias("mean_abs_error"),
        )
    )
