"""Tests against hand-calculated results, to catch logic errors shared by a job and its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal

import pytest

from tallyward.jobs import JOBS
from tests.feeds import (
    change_event,
    failed_payment,
    order,
    payment,
    refund,
    policy_rule_rows,
    settlement_body,
    shipment,
    webhook,
)
from tests.nine_orders import TABLES as NINE
from tests.nine_orders import with_extra_rows

# The nine-order dataset plus invalid rows that trigger every type of data quality check.
BAD_DATA_TABLES = with_extra_rows(
    raw_orders=[order(10, "On_Hold", None, "cad"), order(11, None, "0", "USD ")],
    raw_payments=[
        *[failed_payment(101, 404)] * 2,
        payment(102, None),
        payment(103, 1, "Pending"),
    ],
    raw_refunds=[refund(6, 405, status="rejected"), refund(7, None, None)],
    raw_shipping=[shipment(7, 1), shipment(8, None), shipment(9, None)],
)


def declined_webhook(delivery_id, order_id, region):
    return webhook(
        delivery_id,
        delivery_id,
        order_id,
        settlement_body(status="failed") | {"issuer_region": region},
    )


def fx_rate(rate_date, rate_type, usd_rate):
    return dict(
        rate_date=rate_date, currency="GBP", rate_type=rate_type, usd_rate=usd_rate
    )


# Job name -> (input tables, expected rows). Rows are semicolon-separated and unordered.
# A dash represents null; rates are rounded to three decimal places.
EXAMPLES = {
    "source_scan": (
        {"raw_payments": [payment(1, None, " Succeeded", at=None, currency="usd")]},
        "1 - ' Succeeded' 100 usd card 3.2 2024-01-10 -",
    ),
    "source_row_counts": (NINE, "ORDERS 9; PAYMENTS 13; REFUNDS 5; SHIPPING 6"),
    "source_preview": (
        {"raw_orders": [order(n, "Placed") for n in reversed(range(25))]},
        "; ".join(f"{n} 1 Placed 100 USD 2024-01-10 2024-01-10" for n in range(20)),
    ),
    "timestamp_year_check": (
        {
            "raw_orders": [
                order(1, created="2024-12-31 23:59"),
                order(2, created="1970-01-20"),
                order(3, created=None),
            ]
        },
        "1 2024-12-31T23:59 2024 False; 2 1970-01-20 1970 True; 3 - - -",
    ),
    "order_status_breakdown": (
        BAD_DATA_TABLES,
        "completed 3 330; Completed 1 100; confirmed 1 80; cancelled 2 70; placed 2 70; On_Hold 1 -; - 1 0",
    ),
    "grain_check": (
        BAD_DATA_TABLES,
        "stg_orders 11 11; stg_payments 17 9; stg_refunds 7 5; stg_shipping 9 6",
    ),
    "check_unique": (
        BAD_DATA_TABLES,
        "stg_payments payment_id 101 2; stg_shipping order_id 1 2; order_revenue order_id 1 2",
    ),
    "check_not_null": (
        BAD_DATA_TABLES,
        "stg_orders order_amount 10; stg_payments order_id 102; payments_deduplicated order_id 102;"
        "stg_refunds order_id 7; stg_refunds refund_amount 7; stg_shipping order_id 8; stg_shipping order_id 9",
    ),
    "check_accepted_values": (
        BAD_DATA_TABLES,
        "stg_orders order_status on_hold 1; stg_orders currency CAD 1; stg_orders currency 'USD ' 1;"
        "stg_payments payment_status pending 1",
    ),
    "check_relationships": (
        BAD_DATA_TABLES,
        "stg_payments 101 404; stg_payments 101 404; stg_refunds 6 405",
    ),
    "feed_silence_gaps": (
        {
            "raw_shipping": [
                shipment(day, 1, f"2024-01-{day}") for day in (10, 13, 17, 22)
            ]
        },
        "raw_shipping 2024-01-13 2024-01-17 96 warn; raw_shipping 2024-01-17 2024-01-22 120 error",
    ),
    "duplicate_webhook_evidence": (
        NINE,
        "12 1 11 100 USD 3.2 0 True; 41 4 42 60 EUR 2.04 86400 True; 91 9 92 75 USD 2.48 - False",
    ),
    "cash_by_order_status": (
        NINE,
        "completed 4 430; confirmed 1 80; cancelled 1 50; placed 1 40",
    ),
    "cash_still_held": (
        NINE,
        "completed 4 430 145 285; confirmed 1 80 0 80; cancelled 1 50 30 20; placed 1 40 0 40",
    ),
    "shipping_evidence": (
        NINE,
        "completed 4 4 3 2 60; confirmed 1 1 0 1 80; cancelled 1 0 0 0 50; placed 1 1 1 1 0",
    ),
    "revenue_category_summary": (
        NINE,
        "recognisable 4 450 145 305; charged_not_shipped 1 60 0 0; cancelled_but_charged 1 50 30 0;"
        "placed_but_charged 1 40 0 0; never_charged 2 0 0 0",
    ),
    "recognised_by_currency": (NINE, "USD 2 225; GBP 1 80"),
    "feed_anomalies": (
        NINE,
        "delivered_without_ship_date 1; updated_before_created 1; cancelled_charged_no_shipment 1; never_charged 2",
    ),
    "worst_clock_skew": (NINE, "8 cancelled 2024-02-10T10:01 2024-02-10T09:59 -1"),
    "clock_skew_trend": (
        NINE,
        "2024-01-08 1 0 0 0 False; 2024-01-29 2 0 0 0 False; 2024-02-05 6 1 0 0.167 True",
    ),
    "carrier_defect_scorecard": (
        with_extra_rows(
            raw_shipping=[shipment(7, 404, "2024-01-11", "2024-01-10", carrier=None)]
        ),
        "swift 2024-01-01 3 1 0 0 0.333; swift 2024-02-01 3 0 1 0 0.333; - - 1 0 0 1 1",
    ),
    "cash_impact": (NINE, "60 3.21 30"),
    "fee_analysis": (NINE, "11.63 3.8 5.25 4.21"),
    "currency_exposure": (NINE, "USD 225 62.2 73.8; GBP 80 33.3 26.2; EUR 0 100 0"),
    "status_rates": (
        NINE,
        "completed 66.2 100 33.7; confirmed 12.3 100 0; cancelled 10.8 50 60; placed 10.8 50 0",
    ),
    "retry_recovery_rate": (NINE, "2 1 1 50"),
    "retry_attempt_curve": (
        {
            "raw_payments": [
                *(failed_payment(n, n // 3) for n in range(15)),
                failed_payment(20, 9),
                payment(21, 9),
                failed_payment(22, 9),
            ]
        },
        "card 1 0 0 6 0; card 2 1 0 6 0.167; card 3 0 5 5 0",
    ),
    "unrecovered_by_method": (NINE, "card USD 2 1 0.5 30"),
    "unrecovered_by_issuer_region": (
        with_extra_rows(
            payment_webhooks=[
                declined_webhook(1, 2, "north"),
                declined_webhook(2, 7, "north"),
                declined_webhook(3, 7, "south"),
            ]
        ),
        "north 2 1 0.5",
    ),
    "policy_comparison": (
        NINE,
        "recognisable recognisable 3 370 225 225; charged_not_shipped recognisable 1 80 0 80;"
        "charged_not_shipped charged_not_shipped 1 60 0 0; cancelled_but_charged cancelled_but_charged 1 50 0 0;"
        "placed_but_charged placed_but_charged 1 40 0 0; never_charged never_charged 2 0 0 0",
    ),
    "policy_scenarios": (
        with_extra_rows(
            recognition_rules=policy_rule_rows(
                "late", [("waiting", "no_delivery_date", None)]
            )
        ),
        "late USD recognisable 2 300 225; late GBP recognisable 2 120 120; late USD waiting 3 120 0;"
        "late EUR waiting 2 60 0",
    ),
    "deferred_revenue_rollforward": (
        {
            "raw_orders": [order(1), order(2, "confirmed"), order(3, "cancelled")],
            "raw_payments": [payment(1, 1), payment(2, 2, amount="40"), payment(3, 3)],
            "raw_shipping": [shipment(1, 1, delivered="2024-04-02")],
        },
        "USD 2024-01-01 0 140 0 140 40; USD 2024-02-01 140 0 0 140 40; USD 2024-03-01 140 0 0 140 40;"
        "USD 2024-04-01 140 0 100 40 40",
    ),
    "refund_period_spill": (
        with_extra_rows(
            raw_refunds=[refund(6, 1, "7", "2025-01-01"), refund(7, 1, at=None)]
        ),
        "5 3 60 7",
    ),
    "monthly_growth_distortion": (
        NINE,
        "2024-01-01 - - - -75; 2024-02-01 -0.9 -0.644 False -25; 2024-03-01 -1.833 -1 False 0",
    ),
    "refund_cohort_matrix": (
        NINE,
        "USD 2024-01-01 1 1 50 50 300 0.167; USD 2024-01-01 2 1 25 75 300 0.25; USD 2024-02-01 0 1 70 70 70 1",
    ),
    "monthly_restatement": (
        with_extra_rows(
            raw_order_changes=[
                change_event(1, order(2, "cancelled", updated="2025-01-05"))
            ]
        ),
        "2024-01-01 300 100 225 100 -125; 2024-02-01 150 150 80 80 0; 2024-03-01 0 0 0 0 0",
    ),
    "treasury_cash_by_day": (
        NINE,
        "2024-01-10 USD 100 3.2 0 96.8 96.8; 2024-01-31 USD 200 6.1 0 193.9 290.7;"
        "2024-02-07 USD 50 1.75 0 48.25 338.95;"
        "2024-02-09 USD 0 0 30 -30 308.95; 2024-02-11 USD 70 2.33 0 67.67 376.62; 2024-02-15 USD 0 0 50 -50 326.62;"
        "2024-02-20 USD 0 0 70 -70 256.62; 2024-03-02 USD 0 0 25 -25 231.62; 2024-02-01 GBP 80 0 0 80 80;"
        "2024-02-08 GBP 40 1.46 0 38.54 118.54; 2024-02-06 EUR 60 2.04 0 57.96 57.96",
    ),
    "revenue_restated_usd": (
        with_extra_rows(
            fx_rates=[
                fx_rate("2024-01-02", "spot", "1.25"),
                fx_rate("2024-02-29", "spot", "1.5"),
            ]
        ),
        "transaction_date 2024-01-01 2 0 225; transaction_date 2024-02-01 2 0 100; month_end 2024-01-01 2 0 225;"
        "month_end 2024-02-01 2 0 120; hedged 2024-01-01 2 0 225; hedged 2024-02-01 1 1 0",
    ),
    "stuck_placed_alerts": (
        {
            "raw_orders": [
                order(n, "placed", created=f"2025-01-02 {at}")
                for n, at in ((1, "17:30"), (2, "18:00"))
            ],
            "raw_payments": [payment(1, 1), payment(2, 2)],
            "raw_refunds": [refund(1, 1, "110")],
        },
        "1 1 USD 2025-01-02T17:30 48 100 -10",
    ),
    "refunds_owed_ageing": (
        with_extra_rows(raw_payments=[payment(81, 8, amount="20", at="2024-12-05")]),
        "USD cancelled '180 or more' 1 20; GBP placed '180 or more' 1 40; EUR cancelled '30 to 90' 1 20",
    ),
    "refund_reason_breakdown": (
        {
            "raw_orders": [order(1), order(2, None)],
            "raw_refunds": [
                *(
                    refund(n, 1, reason=reason)
                    for n, reason in enumerate(
                        ["3DS_failed", "wrong-item", "x" * 41, "it broke"]
                    )
                ),
                *(
                    refund(10 + n, order_id, reason=None)
                    for n, order_id in enumerate([2, 404, None])
                ),
                refund(20, 1, status="pending"),
            ],
        },
        "True completed USD 3ds_failed 1 10 25; True completed USD wrong-item 1 10 25; True - USD not_given 1 10 100;"
        f"True completed USD {'x' * 41} 1 10 25; True completed USD free_text 1 10 25; False - USD not_given 2 20 100",
    ),
    "daily_cancellation_reconciliation": (
        NINE,
        "2024-02-08 USD 1 1 50 30 20 20; 2024-02-10 EUR 1 0 0 0 0 0",
    ),
    "charge_mismatch_audit": (
        {
            "raw_orders": [order(n) for n in range(5)],
            "raw_payments": [
                *(
                    payment(n, n, amount=amount)
                    for n, amount in enumerate(["100", "100.01", "99", None])
                ),
                payment(4, 4, amount="1", currency="GBP"),
            ],
        },
        "1 1 overcharged 100 USD 100.01 USD 0.01; 2 2 undercharged 100 USD 99 USD -1; 3 3 incomplete 100 USD - USD -;"
        "4 4 currency 100 USD 1 GBP -",
    ),
    "gateway_fee_audit": (
        with_extra_rows(raw_payments=[payment(100, 404, fee="3.21")]),
        "card USD 5 0 1 0 16.59 16.58 0.01; card GBP 2 1 0 0 1.46 1.46 0; card EUR 1 0 0 0 2.04 2.04 0",
    ),
    "refund_integrity_audit": (
        with_extra_rows(
            raw_refunds=[refund(6, 7), refund(7, 9, "1", "2024-02-10", currency="EUR")]
        ),
        "6 no_settlement 7 10; 7 currency 9 1; 7 before_payment 9 1; 5 exceeds_payment 9 70",
    ),
}


def written(value):
    if isinstance(value, (Decimal, float)):
        return f"{value:.3f}".rstrip("0").rstrip(".")
    if isinstance(value, datetime):
        return value.isoformat(timespec="minutes").removesuffix("T00:00")
    return "-" if value is None else repr(value) if " " in str(value) else str(value)


@pytest.fixture(scope="module")
def results(spark, feeds):
    """Run the jobs concurrently, since a single job this small leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda job, source: job(spark, source).collect(),
                JOBS[name],
                feeds(**tables),
            )
            for name, (tables, _) in EXAMPLES.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_worked_example(results, name):
    actual_rows = [" ".join(map(written, row)) for row in results[name].result()]
    assert sorted(actual_rows) == sorted(
        row.strip() for row in EXAMPLES[name][1].split(";")
    )
