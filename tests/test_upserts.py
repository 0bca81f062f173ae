"""Tests that merge results are independent of batching, event order, duplicate delivery and interrupted runs."""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

import pytest

from tallyward.functions.joins import HOT_KEY_SETTING
from tallyward.jobs import JOBS
from tallyward.plans import upserts
from tallyward.session import session_settings
from tallyward.sources.sinks import read_table
from tests import nine_orders
from tests.compare import assert_matches_reference, assert_same_rows, rows
from tests.feeds import (
    change_event,
    dispute,
    failed_payment,
    order,
    payment,
    make_simple_sales,
    refund,
    settlement_body,
    shipment,
    webhook,
)
from tests.messy import generate_messy_tables
from tests.stops import run_with_injected_failure
from tests.traffic import gathered_rows, count_rows_read

CDC_FEEDS = ("raw_order_changes", "raw_shipping_changes", "payment_webhooks")


@pytest.mark.parametrize(
    "name",
    [
        "merge_payment_webhooks",
        "merge_order_changes",
        "merge_shipping_changes",
        "order_status_history",
        "refresh_order_revenue",
    ],
)
def test_out_of_order_and_replayed_batches_match_single_batch(
    spark, feeds, target, small_ranges, name
):
    tables = generate_messy_tables(seed=2)
    rng = random.Random(2)
    shuffled = {feed: rng.sample(tables[feed], len(tables[feed])) for feed in CDC_FEEDS}
    for part in (0, 1, 2, 0):
        batch = {feed: events[part::3] for feed, events in shuffled.items()}
        result_df = JOBS[name](spark, feeds(**tables | batch), target)
    assert_matches_reference(result_df, feeds(**tables), name)


def test_older_event_fills_nulls_without_overwriting_newer_values(spark, feeds, target):
    existing_shipments = [shipment(1, 1, "2024-12-30", None, cost="5")]
    newer_event = change_event(2, shipment(1, None, None, None, cost="7"))
    older_event = change_event(1, shipment(1, None, None, "2025-01-02", cost="6"))
    for event in (newer_event, older_event):
        source = feeds(raw_shipping=existing_shipments, raw_shipping_changes=[event])
        merged_df = upserts.merge_shipping_changes(spark, source, target)
    assert rows(
        merged_df, "order_id", "shipping_cost", "shipped_at", "delivered_at"
    ) == [(1, 7, datetime(2024, 12, 30), datetime(2025, 1, 2))]


def test_null_key_events_are_quarantined_exactly_once(spark, feeds, target):
    for change_ids in ([1, 1], [1, 2]):
        upserts.merge_order_changes(
            spark,
            feeds(raw_order_changes=[change_event(n, order(None)) for n in change_ids]),
            target,
        )
    assert sorted(
        rows(read_table(spark, target, "quarantine/raw_order_changes"), "change_id")
    ) == [(1,), (2,)]


@pytest.fixture(scope="module")
def moved_payment(feeds):
    """Return feeds in which a gateway webhook reassigns a payment from order 3 to order 7."""
    return feeds(
        **nine_orders.with_extra_rows(
            payment_webhooks=[webhook(1, 31, 7, settlement_body("80.00"))]
        )
    )


def test_refresh_rewrites_only_affected_partitions(spark, feeds, target, small_ranges):
    ids = range(0, 500, 50)
    base_tables = dict(
        raw_orders=[order(n) for n in ids],
        raw_payments=[payment(n, n) for n in ids],
        raw_shipping=[shipment(n, n) for n in ids],
    )
    upserts.refresh_order_revenue(spark, feeds(**base_tables), target)
    initial_folders = set(Path(target).rglob("id_range=*"))
    late_changes = [
        change_event(1, order(0, "cancelled", updated="2025-01-05")),
        change_event(2, order(900)),
    ]
    source = feeds(
        **base_tables,
        raw_order_changes=late_changes,
        payment_webhooks=[webhook(1, 900, 900, settlement_body())],
    )
    upserts.refresh_order_revenue(spark, source, target)
    assert {
        folder.name
        for folder in set(Path(target).rglob("id_range=*")) - initial_folders
    } == {"id_range=0", "id_range=9"}
    assert_matches_reference(
        read_table(spark, target, "current_order_revenue"),
        source,
        "refresh_order_revenue",
    )


def test_initial_refresh_shuffles_each_existing_row_once(spark, feeds, target):
    ids = range(50)
    source = feeds(
        raw_orders=[order(n) for n in ids],
        raw_payments=[payment(n, n) for n in ids],
        raw_shipping=[shipment(n, n) for n in ids],
        raw_order_changes=[
            change_event(1, order(1, "cancelled", updated="2025-01-05"))
        ],
        payment_webhooks=[webhook(1, 2, 2, settlement_body("80.00"))],
        raw_shipping_changes=[change_event(1, shipment(3, 3, None, "2025-01-02"))],
    )
    with gathered_rows() as shuffled_row_counts:
        refreshed_df = upserts.refresh_order_revenue(spark, source, target)
    assert [
        shuffled_row_counts[name]
        for name in ("orders", "payments", "shipping", "current_order_revenue")
    ] == [50, 50, 50, 53]
    assert_matches_reference(refreshed_df, source, "refresh_order_revenue")


def test_refresh_looks_up_affected_order_records_once(spark, feeds, target):
    order_count = 2000
    upserts.refresh_order_revenue(
        spark, feeds(**make_simple_sales(order_count)), target
    )
    source = feeds(
        **make_simple_sales(order_count),
        raw_order_changes=[
            change_event(1, order(1, "cancelled", updated="2025-01-05"))
        ],
        payment_webhooks=[webhook(1, 2, 2, settlement_body("80.00"))],
        raw_shipping_changes=[change_event(1, shipment(3, 3, None, "2025-01-02"))],
    )
    # With this threshold the tables are large enough to be sampled for hot keys.
    with session_settings(spark, {HOT_KEY_SETTING: "20"}):
        rows_read = count_rows_read(
            spark, upserts.refresh_order_revenue, source, target
        )
    # Expected scans: three each of payments and shipments, two each of orders and order revenue, one of each index.
    assert order_count < rows_read < 12.5 * order_count
    assert_matches_reference(
        read_table(spark, target, "current_order_revenue"),
        source,
        "refresh_order_revenue",
    )


def test_duplicate_null_key_and_stale_orders_do_not_corrupt_later_batches(
    spark, feeds, target
):
    base_tables = dict(
        raw_orders=[
            *[order(1)] * 2,
            order(2, None, updated=None),
            order(3),
            order(None),
        ],
        raw_payments=[
            *[payment(1, 1)] * 2,
            payment(2, 2),
            payment(3, 3),
            payment(4, None),
        ],
    )
    events = [
        change_event(1, order(1, "cancelled", updated="2023-01-01")),
        *[change_event(2, order(2, "placed", updated=None))] * 2,
        change_event(None, order(3, "cancelled", updated="2025-01-05")),
        change_event(4, order(None, "cancelled")),
    ]
    upserts.refresh_order_revenue(
        spark, feeds(**base_tables, raw_order_changes=events), target
    )
    shipping_source = feeds(
        raw_shipping_changes=[change_event(n, shipment(n, n)) for n in (1, 2, 3)]
    )
    assert_same_rows(
        upserts.refresh_order_revenue(spark, shipping_source, target).select(
            "order_id", "revenue_category"
        ),
        [
            (None, "never_charged"),
            (1, "recognisable"),
            (2, "placed_but_charged"),
            (3, "cancelled_but_charged"),
        ],
    )


def test_incremental_runs_ignore_changes_to_base_feed(spark, feeds, target):
    upserts.order_status_history(spark, feeds(raw_orders=[order(1, "placed")]), target)
    updated_order = order(1, "completed", updated="2025-01-05")
    source = feeds(
        raw_orders=[updated_order], raw_order_changes=[change_event(1, updated_order)]
    )
    history_df = upserts.order_status_history(spark, source, target).orderBy(
        "valid_from"
    )
    assert rows(history_df, "order_status") == [("placed",), ("completed",)]


def test_payouts_deduct_refunds_and_chargebacks_and_are_issued_once(
    spark, feeds, target
):
    source = feeds(
        raw_orders=[
            *(order(n, "cancelled") for n in (1, 2, 3)),
            order(4, "placed", created="2025-02-26 23:59:59"),
            order(5, "placed", created="2025-02-27"),
        ],
        raw_payments=[*(payment(n, n) for n in range(1, 6)), failed_payment(30, 3)],
        raw_refunds=[
            *[refund(1, 1, "30", status="pending")] * 2,
            refund(2, 1, status="rejected"),
            refund(3, 2, "50"),
        ],
        chargebacks=[
            dispute(1, 1, "Won"),
            *[dispute(2, 2, "LOST", "60")] * 2,
            dispute(3, 30, None),
            dispute(4, None),
        ],
    )
    run_with_injected_failure(
        lambda: upserts.refund_payout_run(spark, source, target),
        "payout_instructions",
        committed=True,
    )
    decisions_df = upserts.refund_payout_run(spark, source, target)
    assert_same_rows(
        decisions_df.select(
            "order_id", "refunded", "charged_back", "amount_due", "action"
        ),
        [
            (1, 30, 0, 70, "refund"),
            (2, 50, 60, 0, "settled"),
            (3, 0, 0, 100, "hold"),
            (4, 0, 0, 100, "refund"),
        ],
    )
    assert sorted(
        rows(read_table(spark, target, "payout_instructions"), "order_id")
    ) == [(1,), (4,)]
    assert rows(read_table(spark, target, "payouts_on_hold"), "order_id") == [(3,)]


@pytest.mark.parametrize(
    "table", ["current_order_revenue", "inputs/payments", "inputs/orders"]
)
def test_retried_refresh_corrects_previous_order_of_reassigned_payment(
    spark, feeds, moved_payment, target, table
):
    upserts.refresh_order_revenue(spark, feeds(**nine_orders.TABLES), target)
    run_with_injected_failure(
        lambda: upserts.refresh_order_revenue(spark, moved_payment, target), table
    )
    refreshed_df = upserts.refresh_order_revenue(spark, moved_payment, target)
    assert_matches_reference(refreshed_df, moved_payment, "refresh_order_revenue")


def test_initial_refresh_recovers_from_failure_before_input_commit(
    spark, moved_payment, target
):
    run_with_injected_failure(
        lambda: upserts.refresh_order_revenue(spark, moved_payment, target),
        "inputs/payments",
    )
    refreshed_df = upserts.refresh_order_revenue(spark, moved_payment, target)
    assert_matches_reference(refreshed_df, moved_payment, "refresh_order_revenue")


def test_restatement_is_zero_without_change_events(spark, feeds):
    assert (
        rows(
            upserts.monthly_restatement(spark, feeds(**nine_orders.TABLES)),
            "restatement",
        )
        == [(0,)] * 3
    )
