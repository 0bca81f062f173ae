from __future__ import annotations

from datetime import datetime
from math import exp

import pytest

from tallyward.estimators.chargebacks import DisputeAssumptions
from tallyward.plans.estimates import chargeback_exposure, dispute_experience
from tests.compare import assert_same_rows, get_reference_rows, rows
from tests.feeds import dispute, order, payment, refund


def test_exposure_covers_exactly_the_customers_owed_refunds(spark, messy):
    columns = ("customer_id", "currency", "orders", "amount_owed")
    actual = chargeback_exposure(spark, messy, as_of=datetime(9999, 1, 1)).collect()
    expected = get_reference_rows(messy, "customer_refunds_owed")
    assert_same_rows(
        *(
            [[row[name] for name in columns] for row in records]
            for records in (actual, expected)
        )
    )
    assert all(0 <= row.expected_chargebacks <= row.orders for row in actual)
    assert [row.expected_loss for row in actual] == sorted(
        (row.expected_loss for row in actual), reverse=True
    )


def test_expected_refunds_and_expired_dispute_windows_reduce_exposure(spark, feeds):
    # Of the two cancelled orders whose dispute window has closed, one was refunded after ten days.
    charges = {
        1: ("cancelled", "2024-01-01"),
        2: ("cancelled", "2024-01-01"),
        3: ("cancelled", "2024-12-31"),
        4: ("placed", "2024-12-31"),
    }
    source = feeds(
        raw_orders=[order(n, status, customer=n) for n, (status, _) in charges.items()],
        raw_payments=[payment(n, n, at=day) for n, (_, day) in charges.items()],
        raw_refunds=[refund(1, 1, "100", "2024-01-11")],
    )
    assumptions = DisputeAssumptions(
        cancelled_rate=0.4, placed_rate=0.4, mean_delay_days=30, window_days=120, fee=20
    )
    dispute_probability = 0.4 * (1 - exp(-4))
    result_df = chargeback_exposure(spark, source, datetime(2024, 12, 31), assumptions)
    assert rows(result_df, "customer_id", "expected_chargebacks", "expected_loss") == [
        pytest.approx((4, dispute_probability, 120 * dispute_probability)),
        pytest.approx((3, dispute_probability / 2, 60 * dispute_probability)),
        (2, 0, 0),
    ]


def test_exposure_ignores_events_after_as_of_date(spark, feeds):
    orders = [order(n, "cancelled", customer=n) for n in (1, 2)]
    june_payment = payment(1, 1, at="2024-06-01")
    baseline = feeds(raw_orders=orders, raw_payments=[june_payment])
    with_future = feeds(
        raw_orders=orders,
        raw_payments=[june_payment, payment(2, 2, at="2024-07-01")],
        raw_refunds=[refund(1, 1, "100", "2024-09-01")],
    )
    expected, actual = (
        chargeback_exposure(spark, source, datetime(2024, 6, 30))
        for source in (baseline, with_future)
    )
    assert rows(actual, "customer_id", "amount_owed") == [(1, 100)]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("cleared_on", "expected"), [("2024-03-01", 0), ("2024-12-01", 1 - exp(-1))]
)
def test_only_full_refund_within_window_prevents_disputes(
    spark, feeds, cleared_on, expected
):
    source = feeds(
        raw_orders=[order(n, "cancelled", customer=n) for n in (1, 2)],
        raw_payments=[payment(1, 1, at="2024-01-01"), payment(2, 2, at="2024-12-01")],
        raw_refunds=[refund(1, 1, "10", "2024-01-02"), refund(2, 1, "90", cleared_on)],
    )
    assumptions = DisputeAssumptions(
        cancelled_rate=1, mean_delay_days=90, window_days=120
    )
    result_df = chargeback_exposure(spark, source, datetime(2024, 12, 31), assumptions)
    assert rows(result_df, "customer_id", "expected_chargebacks") == [
        (2, pytest.approx(expected))
    ]


def test_dispute_rates_count_mature_unrefunded_charges_once(spark, feeds):
    source = feeds(
        raw_orders=[*(order(n, "cancelled") for n in (1, 2, 3, 4)), order(5)],
        raw_payments=[
            *(payment(n, n) for n in (1, 2, 3, 5)),
            payment(4, 4, at="2025-01-01"),
            payment(11, 1),
        ],
        raw_refunds=[refund(1, 3, "100")],
        chargebacks=[
            dispute(1, 11, raised="2024-01-30", fee="20"),
            *(dispute(1 + n, n) for n in (1, 3, 4, 5)),
        ],
    )
    assert rows(dispute_experience(spark, source)) == [("cancelled", 2, 1, 0.5, 20, 20)]
