"""Test the models against manually calculated expected values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyward import STANDARD, STRICT, Books, Rule
from tallyward.plans import audits, diagnostics, findings, models, quality
from tests import nine_orders
from tests.compare import parse_amounts, assert_same_rows, rows
from tests.feeds import order, payment, refund, shipment


@pytest.fixture(scope="module")
def source(feeds):
    return feeds(**nine_orders.TABLES)


def get_verdicts_by_order(books):
    return dict(rows(books.revenue, "order_id", "revenue_category"))


def test_deduplication_keeps_earliest_settlement(spark, source):
    payment_ids = rows(models.payments_deduplicated(spark, source), "payment_id")
    assert sorted(payment_ids) == [(11,), (22,), (31,), (42,), (51,), (61,), (92,)]


def test_each_order_has_one_revenue_category(spark, source):
    assert sorted(
        rows(
            models.order_revenue(spark, source),
            "order_id",
            "revenue_category",
            "recognised_revenue",
        )
    ) == [
        (1, "recognisable", 100),
        (2, "recognisable", 125),
        (3, "recognisable", 80),
        (4, "charged_not_shipped", 0),
        (5, "cancelled_but_charged", 0),
        (6, "placed_but_charged", 0),
        (7, "never_charged", 0),
        (8, "never_charged", 0),
        (9, "recognisable", 0),
    ]


def test_strict_policy_treats_delivery_without_ship_date_as_not_shipped(spark, source):
    assert get_verdicts_by_order(Books(spark, source, STRICT)) == get_verdicts_by_order(
        Books(spark, source)
    ) | {3: "charged_not_shipped"}


def test_first_matching_rule_takes_precedence(spark, source):
    shipping_first = [STANDARD[0], STANDARD[3], STANDARD[1], STANDARD[2]]
    assert (
        get_verdicts_by_order(Books(spark, source, shipping_first))[5]
        == "charged_not_shipped"
    )


def test_rule_accepts_column_expression(spark, source):
    policy = [*STANDARD, Rule("held_for_approval", F.col("payment_amount") > 150)]
    assert get_verdicts_by_order(Books(spark, source, policy)) == get_verdicts_by_order(
        Books(spark, source)
    ) | {2: "held_for_approval"}


def test_unknown_rule_condition_is_rejected(spark, source):
    with pytest.raises(ValueError, match="Unknown rule test"):
        models.order_revenue(spark, source, [Rule("deferred", "no_shipment")])


def test_bridge(spark, source):
    bridge = models.revenue_bridge(spark, source)
    assert rows(bridge, "step", "amount") == list(
        enumerate(parse_amounts(nine_orders.EXPECTED_BRIDGE), 1)
    )


def test_bridge_by_currency(spark, source):
    assert rows(models.revenue_bridge_by_currency(spark, source)) == [
        ("USD", 595, -175, -50, 0, 0, -145, 225, 370),
        ("GBP", 120, 0, 0, -40, 0, 0, 80, 40),
        ("EUR", 120, -60, 0, 0, -60, 0, 0, 120),
    ]


def test_revenue_by_month(spark, source):
    assert rows(models.revenue_by_month(spark, source)) == [
        (date(2024, 1, 1), 300, 0, 75, 300, 225, -75),
        (date(2024, 2, 1), 150, 120, 70, 30, 80, 50),
        (date(2024, 3, 1), 0, 25, 0, -25, 0, 25),
    ]


def test_payment_attempts(spark, source):
    assert rows(models.payment_attempts(spark, source)) == [
        ("first_time_success", 6, 0, Decimal("1.50"), 400),
        ("all_attempts_failed", 1, 2, 2, 30),
        ("no_payment_attempted", 1, 0, 0, 20),
        ("recovered_after_retry", 1, 1, 2, 200),
    ]


def test_duplicates_with_different_amounts_are_estimated_pro_rata(spark, source):
    assert rows(diagnostics.duplicate_payment_audit(spark, source)) == [
        (3, 3, Decimal("232.50"))
    ]
    assert rows(diagnostics.dedup_row_reconciliation(spark, source)) == [(10, 7)]


def test_duplicate_estimate_rounds_exact_half_cent_up(spark, feeds):
    # The per-order estimates, 2/3 and 5/6 of a cent, sum to exactly 1.5 cents.
    cents_by_order = {1: [1, 0, 0], 2: [1, 0, 0, 0, 0, 0]}
    payments = [
        payment(10 * order_id + n, order_id, amount=Decimal(amount) / 100)
        for order_id, amounts in cents_by_order.items()
        for n, amount in enumerate(amounts)
    ]
    assert rows(
        diagnostics.duplicate_payment_audit(spark, feeds(raw_payments=payments))
    ) == [(2, 7, Decimal("0.02"))]


def test_leakage_summary(spark, source):
    assert rows(findings.leakage_summary(spark, source)) == [
        tuple(parse_amounts("835 305 530 63.5 293.37"))
    ]


def test_clean_feeds_pass_cross_report_reconciliation(spark, source):
    assert (
        rows(quality.cross_report_reconciliation(spark, source), "holds")
        == [(True,)] * 5
    )


def test_bridge_imbalance_is_attributed_to_orders(spark, feeds):
    orphan_payment = payment(99, 404, amount="7")
    second_shipment = shipment(7, 1)
    invalid_source = feeds(
        **nine_orders.with_extra_rows(
            raw_payments=[orphan_payment], raw_shipping=[second_shipment]
        )
    )
    unexplained = audits.bridge_by_order(spark, invalid_source).filter(
        "unexplained <> 0 OR cause IS NOT NULL"
    )
    assert sorted(rows(unexplained, "order_id", "unexplained", "cause")) == [
        (1, -100, "several_shipments"),
        (404, 7, "no_order"),
    ]
    assert rows(quality.check_bridge_balances(spark, invalid_source)) == [(312, 405)]


def test_refund_reserve_uses_prior_months_and_ignores_refunds_after_cutoff(
    spark, feeds
):
    sales = {
        1: ("1000", "2024-10-05"),
        2: ("1000", "2024-11-05"),
        3: ("500", "2024-12-05"),
    }
    source = feeds(
        raw_orders=[order(n) for n in sales],
        raw_shipping=[shipment(n, n) for n in sales],
        raw_payments=[
            payment(n, n, amount=amount, at=day) for n, (amount, day) in sales.items()
        ],
        raw_refunds=[
            refund(1, 1, "100", "2024-11-01"),
            refund(2, 1, "20", "2024-12-01"),
            refund(3, 2, "60", "2024-12-31"),
            refund(4, 3, "499", "2025-01-01"),
        ],
    )
    assert_same_rows(
        findings.refund_reserve(spark, source).drop("currency", "gross_revenue"),
        [
            (date(2024, 10, 1), 120, 0.0, 0),
            (date(2024, 11, 1), 60, 20.0, 0),
            (date(2024, 12, 1), 0, 50.0, 499),
        ],
    )
