from __future__ import annotations

import random
from itertools import product

from tallyward.estimators.root_causes import DIMENSIONS
from tallyward.plans.estimates import leakage_root_cause_search
from tests.compare import get_reference_rows
from tests.feeds import order, payment, shipment


def extract_segment(row):
    return {name: row[name] for name in DIMENSIONS if row[name] is not None}


def test_detects_injected_root_cause_and_classifies_uniform_defect_as_shared(
    spark, feeds
):
    rng = random.Random(6)
    tables = {"raw_orders": [], "raw_payments": [], "raw_shipping": []}
    for n in range(6000):
        currency, method = rng.choice(["USD", "GBP", "EUR"]), rng.choice(
            ["card", "wallet", "pay_later"]
        )
        amount, is_cancelled = rng.choice(["10", "60", "300"]), rng.random() < 0.1
        created_at = f"2024-0{rng.randint(1, 4)}-15"
        tables["raw_orders"].append(
            order(
                n,
                "cancelled" if is_cancelled else "completed",
                amount,
                currency,
                created_at,
            )
        )
        num_payments = 2 if rng.random() < (0.3 if method == "wallet" else 0.02) else 1
        tables["raw_payments"] += [
            payment(2 * n + offset, n, amount=amount, method=method)
            for offset in range(num_payments)
        ]
        if not is_cancelled:
            tables["raw_shipping"].append(
                shipment(n, n, carrier=rng.choice(["swift", "slow"]))
            )

    result = leakage_root_cause_search(spark, feeds(**tables)).collect()
    (cause,) = [row for row in result if row.finding == "root_cause"]
    assert (cause.leak, extract_segment(cause)) == (
        "duplicate_settlement",
        {"payment_method": "wallet"},
    )
    assert 0.85 < cause.excess_amount / cause.leaked_amount < 1
    assert {row.leak: row.finding for row in result if not extract_segment(row)} == {
        "duplicate_settlement": "concentrated",
        "cancelled_but_charged": "shared_defect",
        "placed_but_charged": "no_leakage",
        "charged_not_shipped": "no_leakage",
        "refunded_sale": "no_leakage",
    }


def test_segments_count_each_charged_order_once(spark, messy):
    charged_orders = [
        row
        for row in get_reference_rows(messy, "order_cash")
        if row["payment_amount"] is not None
    ]
    result = (
        leakage_root_cause_search(spark, messy, max_depth=1)
        .filter("leak = 'cancelled_but_charged'")
        .collect()
    )
    by_currency = [row for row in result if extract_segment(row).keys() <= {"currency"}]
    assert len(by_currency) > 3
    for row in by_currency:
        segment_orders = [
            order_row
            for order_row in charged_orders
            if row.currency
            in (
                None,
                (
                    "unknown"
                    if order_row["currency"] is None
                    else order_row["currency"].strip()
                ),
            )
        ]
        leaked_amounts = [
            order_row["payment_amount"]
            for order_row in segment_orders
            if order_row["order_status"] == "cancelled"
        ]
        assert (row.charged_orders, row.leaking_orders, row.leaked_amount) == (
            len(segment_orders),
            len(leaked_amounts),
            sum(leaked_amounts),
        )


def test_detects_four_dimension_root_cause_with_null_carrier(spark, feeds):
    combinations = product(
        ["USD", "GBP"], ["card", "wallet"], ["swift", None], ["10", "300"], range(200)
    )
    tables = {"raw_orders": [], "raw_payments": [], "raw_shipping": []}
    for n, (currency, method, carrier, amount, index_in_segment) in enumerate(
        combinations
    ):
        has_duplicate = index_in_segment < (
            80
            if (currency, method, carrier, amount) == ("GBP", "wallet", None, "300")
            else 4
        )
        tables["raw_orders"].append(order(n, amount=amount, currency=currency))
        tables["raw_payments"] += [
            payment(2 * n + offset, n, amount=amount, method=method)
            for offset in {0, has_duplicate}
        ]
        tables["raw_shipping"].append(shipment(n, n, carrier=carrier))
    causes = (
        leakage_root_cause_search(spark, feeds(**tables))
        .filter("finding = 'root_cause'")
        .collect()
    )
    worst_segment = extract_segment(max(causes, key=lambda row: row.leak_rate))
    assert worst_segment == {
        "currency": "GBP",
        "payment_method": "wallet",
        "carrier": "unknown",
        "amount_band": "250 or more",
    }
