"""Test the predictive models for row coverage, holdout accuracy and data leakage."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import mean, median

import pandas as pd
import pytest

from tallyward.plans import estimates
from tests.compare import assert_same_rows, get_reference_rows, rows
from tests.feeds import failed_payment, order, payment, refund, shipment
from tests.messy import generate_messy_tables

CUTOFF = datetime(2024, 10, 1)
FORECAST_ORIGIN = date(2024, 12, 3)


@pytest.fixture
def sample(data_dir):
    return str(data_dir / "sf0.1")


def assert_discriminates(predictions, least_auc, calibration):
    outcomes = pd.DataFrame(
        rows(predictions), columns=["order_id", "happened", "chance"]
    )
    positives = outcomes.happened.sum()
    negatives = (~outcomes.happened).sum()
    auc = (
        outcomes.chance.rank()[outcomes.happened].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc >= least_auc
    assert outcomes.chance.mean() == pytest.approx(
        outcomes.happened.mean(), abs=calibration
    )


def test_recovery_model_meets_holdout_auc_and_calibration_thresholds(spark, sample):
    assert_discriminates(
        estimates.payment_recovery_model(spark, sample),
        least_auc=0.68,
        calibration=0.02,
    )


def test_recovery_model_scores_holdout_orders_without_label_leakage(
    spark, messy, feeds
):
    attempts = [
        row
        for row in get_reference_rows(messy, "stg_payments")
        if row["order_id"] is not None
    ]
    paid_ids = {
        row["order_id"] for row in attempts if row["payment_status"] == "succeeded"
    }
    failures = [
        row
        for row in attempts
        if row["payment_status"] == "failed" and row["attempted_at"]
    ]
    holdout_ids = {row["order_id"] for row in failures} - {
        row["order_id"] for row in failures if row["attempted_at"] < CUTOFF
    }
    result = estimates.payment_recovery_model(spark, messy)
    assert_same_rows(
        result.drop("p_recovered"),
        [(order_id, order_id in paid_ids) for order_id in holdout_ids],
    )
    assert all(0 <= probability <= 1 for (probability,) in rows(result, "p_recovered"))

    tables = generate_messy_tables(seed=1)
    tables["raw_payments"] += [
        payment(1000 + order_id, order_id) for order_id in holdout_ids
    ]
    perturbed_result = estimates.payment_recovery_model(spark, feeds(**tables))
    assert_same_rows(perturbed_result.drop("recovered"), result.drop("recovered"))


@pytest.mark.parametrize(
    ("earlier", "chance"),
    [
        ([], None),
        ([failed_payment(2, 2)], 0.0),
        ([failed_payment(2, 2), payment(3, 2)], 1.0),
    ],
)
def test_recovery_model_handles_empty_or_minimal_training_data(
    spark, feeds, earlier, chance
):
    source = feeds(
        raw_payments=[
            failed_payment(1, 1, tried="2024-10-01", method="unseen", amount=None),
            *earlier,
        ]
    )
    assert rows(estimates.payment_recovery_model(spark, source)) == [(1, False, chance)]


def test_perfectly_separable_training_data_does_not_saturate_probabilities(
    spark, feeds
):
    training_failures = [
        failed_payment(n, n, method="card" if n % 2 else "wallet") for n in range(40)
    ]
    recoveries = [payment(100 + n, n) for n in range(1, 40, 2)]
    methods = {201: "wallet", 202: None, 203: "card"}
    holdout_failures = [
        failed_payment(n, n, method=method, tried="2024-11-01")
        for n, method in methods.items()
    ]
    result = estimates.payment_recovery_model(
        spark, feeds(raw_payments=training_failures + recoveries + holdout_failures)
    )
    p_wallet, p_unknown, p_card = (
        probability
        for _, probability in sorted(rows(result, "order_id", "p_recovered"))
    )
    assert 0 < p_wallet < p_unknown < p_card < 1


@pytest.mark.parametrize("orders", [2, 12])
def test_recovery_model_predicts_base_rate_without_usable_features(
    spark, feeds, orders
):
    training_failures = [
        failed_payment(n, n, method=f"method {n}", amount=None) for n in range(orders)
    ]
    recoveries = [payment(100 + n, n) for n in range(orders // 2)]
    source = feeds(
        raw_payments=[
            *training_failures,
            *recoveries,
            failed_payment(200, 200, tried="2024-11-01"),
        ]
    )
    assert rows(estimates.payment_recovery_model(spark, source), "p_recovered") == [
        (pytest.approx(0.5, abs=0.01),)
    ]


def test_refund_risk_model_meets_holdout_auc_and_calibration_thresholds(spark, sample):
    assert_discriminates(
        estimates.refund_risk_model(spark, sample), least_auc=0.62, calibration=0.01
    )


def test_refund_risk_model_scores_holdout_sales_without_label_leakage(
    spark, messy, feeds
):
    refunded_ids = {
        row["order_id"] for row in get_reference_rows(messy, "completed_refunds")
    }
    holdout_ids = {
        row["order_id"]
        for row in get_reference_rows(messy, "sales")
        if row["paid_at"] and row["paid_at"] >= CUTOFF
    }
    result = estimates.refund_risk_model(spark, messy)
    assert_same_rows(
        result.drop("p_refunded"),
        [(order_id, order_id in refunded_ids) for order_id in holdout_ids],
    )
    assert all(0 <= probability <= 1 for (probability,) in rows(result, "p_refunded"))

    tables = generate_messy_tables(seed=1)
    tables["raw_refunds"] += [
        refund(1000 + order_id, order_id) for order_id in holdout_ids
    ]
    perturbed_result = estimates.refund_risk_model(spark, feeds(**tables))
    assert_same_rows(perturbed_result.drop("refunded"), result.drop("refunded"))


def has_valid_shipping_dates(row):
    return bool(
        row["shipped_at"]
        and row["delivered_at"]
        and row["shipped_at"] <= row["delivered_at"]
    )


def test_ship_date_imputation_beats_median_transit_baseline_on_holdout(spark, sample):
    training_rows = [
        row
        for row in get_reference_rows(sample, "stg_shipping")
        if has_valid_shipping_dates(row) and row["delivered_at"] < CUTOFF
    ]
    median_transit = median(
        row["delivered_at"] - row["shipped_at"] for row in training_rows
    )
    holdout_rows = (
        estimates.ship_date_imputation(spark, sample)
        .where("kind = 'held_out'")
        .collect()
    )
    mae = mean(
        abs(row.estimated_shipped_at - row.shipped_at).total_seconds()
        for row in holdout_rows
    )
    assert mae <= 0.5 * mean(
        abs(row.delivered_at - median_transit - row.shipped_at).total_seconds()
        for row in holdout_rows
    )


def test_ship_date_imputation_covers_missing_and_holdout_dates_without_label_leakage(
    spark, messy, feeds
):
    tables = generate_messy_tables(seed=1)
    delivered_rows = [row for row in tables["raw_shipping"] if row["delivered_at"]]
    holdout_rows = [
        row
        for row in delivered_rows
        if has_valid_shipping_dates(row) and row["delivered_at"] >= CUTOFF
    ]
    result = estimates.ship_date_imputation(spark, messy)
    assert_same_rows(
        result.select("shipment_id", "kind"),
        [(row["shipment_id"], "held_out") for row in holdout_rows]
        + [
            (row["shipment_id"], "imputed")
            for row in delivered_rows
            if not row["shipped_at"]
        ],
    )
    assert all(row.estimated_shipped_at <= row.delivered_at for row in result.collect())

    for row in holdout_rows:
        row["shipped_at"] -= timedelta(days=30)
    perturbed_result = estimates.ship_date_imputation(spark, feeds(**tables))
    assert_same_rows(perturbed_result.drop("shipped_at"), result.drop("shipped_at"))


@pytest.mark.parametrize(
    "transit_days",
    [[1 + n % 20 for n in range(600)], [130, 200]],
    ids=["many carriers", "very slow carriers"],
)
def test_ship_date_imputation_learns_carrier_transit_times_despite_outliers(
    spark, feeds, transit_days
):
    def make_shipment(n, delivered_at):
        carrier = n % len(transit_days)
        # Deliberately corrupt about 1% of the ship timestamps in the training data.
        shipped_at = (
            datetime(1970, 1, 1)
            if n % 101 == 0 and n < 6000
            else delivered_at - timedelta(transit_days[carrier])
        )
        return shipment(n, n, shipped_at, delivered_at, carrier=f"carrier {carrier}")

    shipments = [
        make_shipment(n, CUTOFF + timedelta(days=-9 if n < 6000 else 9))
        for n in range(7200)
    ]
    holdout_rows = estimates.ship_date_imputation(
        spark, feeds(raw_shipping=shipments)
    ).collect()
    mae = mean(
        abs(row.estimated_shipped_at - row.shipped_at) / timedelta(days=1)
        for row in holdout_rows
    )
    assert mae <= 0.3 * mean(abs(days - median(transit_days)) for days in transit_days)


def test_ship_date_imputation_returns_null_without_training_data(spark, feeds):
    result = estimates.ship_date_imputation(
        spark, feeds(raw_shipping=[shipment(1, 1, shipped=None)])
    )
    assert rows(result, "kind", "estimated_shipped_at") == [("imputed", None)]


def daily_sales(source):
    sales = defaultdict(lambda: defaultdict(int))
    for row in get_reference_rows(source, "sales"):
        if row["currency"] is not None and row["paid_at"]:
            sales[row["currency"]][row["paid_at"].date()] += row["payment_amount"]
    return {
        currency: daily_totals
        for currency, daily_totals in sales.items()
        if min(daily_totals) <= FORECAST_ORIGIN
    }


def test_forecast_beats_daily_mean_baseline(spark, sample):
    daily_mean = {
        currency: sum(
            amount for day, amount in daily_totals.items() if day <= FORECAST_ORIGIN
        )
        / ((FORECAST_ORIGIN - min(daily_totals)).days + 1)
        for currency, daily_totals in daily_sales(sample).items()
    }
    result = estimates.revenue_forecast(spark, sample).collect()
    total_abs_error = sum(abs(row.forecast - float(row.actual)) for row in result)
    assert total_abs_error <= 0.6 * float(
        sum(abs(daily_mean[row.currency] - row.actual) for row in result)
    )


def test_forecast_covers_four_weeks_per_currency(spark, messy):
    horizon = [FORECAST_ORIGIN + timedelta(days=offset) for offset in range(1, 29)]
    result = estimates.revenue_forecast(spark, messy)
    assert_same_rows(
        result.drop("forecast"),
        [
            (currency, day, daily_totals[day])
            for currency, daily_totals in daily_sales(messy).items()
            for day in horizon
        ],
    )
    assert all(0 <= forecast < float("inf") for (forecast,) in rows(result, "forecast"))


def test_forecast_captures_weekly_seasonality_and_ignores_promotions_and_future_sales(
    spark, feeds
):
    def get_baseline_sales(day):
        return 300 if day.weekday() == 5 else 100

    def run_forecast(overrides):
        days = [FORECAST_ORIGIN + timedelta(days=offset) for offset in range(-200, 29)]
        daily_totals = {
            day: overrides.get(day, get_baseline_sales(day)) for day in days
        }
        source = feeds(
            raw_orders=[order(n) for n in range(len(days))],
            raw_shipping=[shipment(n, n) for n in range(len(days))],
            raw_payments=[
                payment(n, n, amount=daily_totals[day], at=str(day))
                for n, day in enumerate(days)
            ],
        )
        return dict(
            rows(estimates.revenue_forecast(spark, source), "sale_date", "forecast")
        )

    promotion = {date(2024, 11, 29): 500}
    expected = run_forecast(promotion)
    assert expected == {
        day: pytest.approx(get_baseline_sales(day), rel=0.06) for day in expected
    }
    assert run_forecast(promotion | {date(2024, 12, 4): 10**6}) == expected
