"""Tests that streaming results are independent of batching, arrival order and restarts."""

from __future__ import annotations

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyward import STRICT, Books, Rule
from tallyward.jobs import JOBS
from tallyward.sources.feeds import FeedError
from tallyward.sources.sinks import read_table
from tallyward.streaming import alerts, payments, revenue
from tests.compare import assert_matches_reference, rows
from tests.feeds import (
    change_event,
    append_feed_file,
    failed_payment,
    order,
    payment,
    settlement_body,
    webhook,
)
from tests.messy import generate_messy_tables
from tests.stops import run_with_injected_failure

# Job name -> (streamed feeds, a table written early in each micro-batch, the table written last).
STREAMS = {
    "stream_settlement_dedup": (["raw_payments"], "quarantine", "settlements"),
    "stream_gateway_health": (["payment_webhooks"], "totals", "report"),
    "stream_retry_recovery": (["raw_payments"], "contributions", "report"),
    "stream_cancelled_charges": (["raw_orders", "raw_payments"], "charges", "matches"),
    "stream_stuck_placed_alerts": (
        ["raw_order_changes", "payment_webhooks"],
        "events",
        "alerts",
    ),
    "stream_refund_matching": (["raw_refunds"], "journal", "journal"),
    "stream_revenue_bridge": (
        ["raw_orders", "raw_payments", "raw_refunds", "raw_shipping"],
        "totals",
        "report",
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_files_and_replayed_batches_match_reference(
    spark, feeds, target, small_ranges, name
):
    streamed_feeds, early_table, last_table = STREAMS[name]
    tables = generate_messy_tables(seed=3)
    rng = random.Random(3)
    shuffled = {
        feed: rng.sample(tables[feed], len(tables[feed])) for feed in streamed_feeds
    }
    source = feeds(**tables | {feed: shuffled[feed][0::4] for feed in streamed_feeds})
    run_job = partial(JOBS[name], spark, source, target, files_per_batch=1)

    def append_part(part):
        for feed in streamed_feeds:
            append_feed_file(source, feed, shuffled[feed][part::4])

    run_with_injected_failure(run_job, f"/{last_table}", committed=True)
    run_job()
    append_part(1)
    run_with_injected_failure(run_job, f"/{early_table}", committed=True)
    append_part(2)
    append_part(3)
    assert_matches_reference(run_job(), source, name)
    assert_matches_reference(
        read_table(spark, target, f"{name}/{last_table}"), source, name
    )
    assert not spark.streams.active


def test_late_arriving_earlier_settlement_replaces_existing_record(
    spark, feeds, target
):
    source = feeds(
        raw_payments=[
            payment(1, 7, at="2024-06-01"),
            payment(2, None),
            payment(2, None),
        ]
    )
    assert rows(
        payments.stream_settlement_dedup(spark, source, target), "payment_id"
    ) == [(1,)]
    append_feed_file(
        source, "raw_payments", [payment(3, 7, at="2024-01-01"), payment(2, None)]
    )
    assert rows(
        payments.stream_settlement_dedup(spark, source, target), "payment_id"
    ) == [(3,)]
    assert rows(
        read_table(spark, target, "stream_settlement_dedup/quarantine"), "payment_id"
    ) == [(2,)]


def test_interval_trigger_keeps_processing_new_files(spark, feeds, target):
    source = feeds(raw_payments=[payment(1, 7)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            payments.stream_settlement_dedup, spark, source, target, interval="1 second"
        )
        while len(spark.streams.active) < 2 and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
        append_feed_file(source, "raw_payments", [payment(2, 8)])
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert sorted(rows(future.result(), "order_id")) == [(7,), (8,)]


def test_uses_rocksdb_state_store_without_changing_session_config(spark, feeds, target):
    payments.stream_settlement_dedup(
        spark, feeds(raw_payments=[payment(1, 7)]), target, state_partitions=5
    )
    assert len(list(Path(target).rglob("*.changelog"))) == 5
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_missing_feed_raises_feed_error(spark, tmp_path):
    with pytest.raises(FeedError, match="nothing to stream"):
        payments.stream_settlement_dedup(spark, str(tmp_path))


def test_earlier_failure_reassigns_order_and_removes_empty_day(spark, feeds, target):
    source = feeds(raw_payments=[failed_payment(1, 7, tried="2024-06-02")])
    assert rows(payments.stream_retry_recovery(spark, source, target)) == [
        (date(2024, 6, 2), 1, 0, 1, 0.0)
    ]
    append_feed_file(
        source,
        "raw_payments",
        [failed_payment(2, 7, tried="2024-06-01"), payment(3, 7)],
    )
    assert rows(payments.stream_retry_recovery(spark, source, target)) == [
        (date(2024, 6, 1), 1, 1, 0, 1.0)
    ]


def test_revenue_bridge_retracts_settlement_replaced_by_one_with_null_amount(
    spark, feeds, target
):
    source = feeds(raw_payments=[payment(1, 7, at="2024-06-01")])
    revenue.stream_revenue_bridge(spark, source, target)
    append_feed_file(
        source, "raw_payments", [payment(2, 7, amount=None, at="2024-01-01")]
    )
    assert_matches_reference(
        revenue.stream_revenue_bridge(spark, source, target), source, "revenue_bridge"
    )


def test_revenue_bridge_applies_and_validates_policy(spark, messy, target):
    policy = [Rule("deferred", "status_is", "confirmed"), *STRICT]
    bridge_df = revenue.stream_revenue_bridge(spark, messy, target, policy=policy)
    assert (
        rows(bridge_df)
        == rows(Books(spark, messy, policy).bridge)
        != rows(Books(spark, messy).bridge)
    )
    with pytest.raises(ValueError, match="another policy"):
        revenue.stream_revenue_bridge(spark, messy, target)
    with pytest.raises(ValueError, match="named rule tests"):
        revenue.stream_revenue_bridge(
            spark, messy, policy=[Rule("late", F.year("delivered_at") > 2024)]
        )


def test_stuck_placed_alert_lifecycle(spark, feeds, target):
    source = feeds(
        raw_order_changes=[change_event(1, order(7, "placed", updated="2025-01-10"))],
        payment_webhooks=[webhook(1, 1, 7, settlement_body())],
    )

    def process_changes(*changes):
        append_feed_file(source, "raw_order_changes", changes)
        return rows(
            alerts.stream_stuck_placed_alerts(spark, source, target),
            "placed_at",
            "resolved_at",
        )

    assert process_changes(change_event(2, order(8, updated="2025-01-12"))) == []
    assert process_changes(
        change_event(3, order(8, updated="2025-01-12 00:00:01"))
    ) == [(datetime(2025, 1, 10), None)]
    assert process_changes(change_event(4, order(7, updated="2025-01-14"))) == [
        (datetime(2025, 1, 10), datetime(2025, 1, 14))
    ]
    assert (
        process_changes(change_event(5, order(7, "confirmed", updated="2025-01-12")))
        == []
    )
    assert process_changes(
        change_event(6, order(7, "placed", updated="2025-01-05"))
    ) == [(datetime(2025, 1, 5), datetime(2025, 1, 12))]
