from __future__ import annotations

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest

from tallyward import Books
from tallyward.operators import quarantine
from tallyward.operators.quality import ERROR, quality_report, select_checks
from tallyward.plans import loading
from tallyward.session import session_settings
from tallyward.sources.feeds import FeedError, read_feed
from tallyward.sources.schemas import SCHEMAS, STORED_FEEDS
from tallyward.sources.sinks import read_table
from tallyward.sources.tables import Table
from tests import nine_orders
from tests.compare import assert_same_rows, rows
from tests.feeds import to_arrow_table, append_feed_file, order, payment
from tests.stops import run_with_injected_failure

STAGING_MODELS = ("stg_orders", "stg_payments", "stg_refunds", "stg_shipping")


def test_rerun_of_interrupted_load_writes_every_row_exactly_once(spark, messy, target):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        run_with_injected_failure(
            lambda: loading.load_raw_feeds(spark, messy, target), "raw_refunds"
        )
        loading.load_raw_feeds(spark, messy, target)
    for feed in STORED_FEEDS:
        loaded_df = read_feed(spark, target, feed)
        assert loaded_df.schema == SCHEMAS[feed]
        assert_same_rows(loaded_df, read_feed(spark, messy, feed))


def test_rejects_feed_with_missing_column_before_any_write(spark, feeds, target):
    incomplete = to_arrow_table("raw_payments", [payment(1, 1)]).drop_columns(
        "gateway_fee"
    )
    with pytest.raises(FeedError, match="raw_payments lacks the columns gateway_fee"):
        loading.load_raw_feeds(
            spark, feeds(raw_orders=[order(1)], raw_payments=incomplete), target
        )
    assert not Path(target).exists()


@pytest.mark.parametrize(
    "column", ["customer_id", "currency", "order_amount", "updated_at"]
)
def test_rejects_feed_with_column_missing_from_one_file(spark, feeds, target, column):
    source = feeds(raw_orders=[order(1, status="1601"), order(2) | {column: None}])
    loading.load_raw(spark, source, target)
    append_feed_file(
        source,
        "raw_orders",
        to_arrow_table("raw_orders", [order(3)]).drop_columns(column),
    )
    with pytest.raises(
        FeedError, match=f"Some files of raw_orders lack the columns {column}$"
    ):
        loading.load_raw_feeds(spark, source, target)
    assert read_feed(spark, target, "raw_orders").count() == 2


def with_created_at(values):
    orders = to_arrow_table("raw_orders", [order(1)])
    return orders.set_column(
        orders.column_names.index("created_at"), "created_at", values
    )


def test_rejects_timestamps_without_unit(spark, feeds):
    with pytest.raises(FeedError, match="without a unit in created_at"):
        loading.load_raw_feeds(
            spark, feeds(raw_orders=with_created_at(pa.array([1_704_067_200_000])))
        )


def test_timezone_aware_timestamps_are_stored_as_utc(spark, feeds):
    aware_timestamps = pa.array(
        [datetime(2024, 6, 1, 12, tzinfo=UTC)], pa.timestamp("ms", "UTC")
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        loaded_df = loading.load_raw(
            spark, feeds(raw_orders=with_created_at(aware_timestamps))
        )
        assert rows(loaded_df, "created_at") == [(datetime(2024, 6, 1, 12),)]


def test_row_count_mismatch_does_not_overwrite_previous_load(
    spark, feeds, target, monkeypatch
):
    loading.load_raw(spark, feeds(raw_orders=[order(1)]), target)
    original_stage = Table._stage
    monkeypatch.setattr(
        Table,
        "_stage",
        lambda self, df, *args: original_stage(self, df.limit(8), *args),
    )
    with pytest.raises(FeedError, match="9 rows were sent but 8 were stored"):
        loading.load_raw(spark, feeds(**nine_orders.TABLES), target)
    assert rows(read_feed(spark, target, "raw_orders"), "order_id") == [(1,)]


def test_reads_feeds_from_catalog_tables(spark, messy):
    source_df = read_feed(spark, messy, "raw_orders")
    spark.sql("CREATE DATABASE IF NOT EXISTS landed")
    source_df.select(*reversed(source_df.columns)).write.saveAsTable(
        "landed.raw_orders"
    )
    assert_same_rows(read_feed(spark, "catalog:landed", "raw_orders"), source_df)


def test_quarantine_preserves_all_rows_and_produces_clean_tables(spark, messy, target):
    for _ in range(2):
        loading.quarantine_bad_rows(spark, messy, target)
    clean_tables = {
        name: read_table(spark, target, f"clean/{name}") for name in STAGING_MODELS
    }
    for name, staged_df in Books(spark, messy).models(STAGING_MODELS).items():
        quarantined_df = read_table(spark, target, f"quarantine/{name}").drop(
            "disposition"
        )
        assert_same_rows(clean_tables[name].unionByName(quarantined_df), staged_df)
    assert (ERROR,) not in rows(
        quality_report(clean_tables, select_checks(STAGING_MODELS)), "status"
    )


@pytest.mark.parametrize("copies", [9, 10])
def test_quarantines_all_duplicates_across_chunks(spark, feeds, monkeypatch, copies):
    monkeypatch.setattr(quarantine, "COPIES_PER_CHUNK", 4)
    counts_df = loading.quarantine_bad_rows(
        spark, feeds(raw_orders=[order(1)], raw_payments=[payment(1, 1)] * copies)
    )
    assert sorted(rows(counts_df)) == [
        ("stg_orders", "clean", 1),
        ("stg_payments", "clean", 1),
        ("stg_payments", "repeat", copies - 1),
    ]


def test_backfill_is_split_into_repaired_and_quarantined_orders(spark, feeds, target):
    repairable = order(1) | {
        "created_epoch": 1_678_588_200,
        "updated_epoch": 1_678_588_200_123_456_789,
    }
    unrepairable = order(2) | {
        "created_epoch": 2**63 - 1,
        "updated_epoch": 1_678_588_200_000,
    }
    source = feeds(raw_order_backfill=[repairable, repairable, unrepairable])
    for _ in range(2):
        loading.repair_timestamp_units(spark, source, target)
    orders_df = read_table(spark, target, "backfilled_orders")
    assert orders_df.schema == SCHEMAS["raw_orders"]
    assert rows(orders_df, "created_at", "updated_at") == [
        (datetime(2023, 3, 12, 2, 30), datetime(2023, 3, 12, 2, 30, 0, 123_456))
    ]
    assert_same_rows(
        read_table(spark, target, "quarantine/raw_order_backfill"),
        read_feed(spark, source, "raw_order_backfill").filter("order_id = 2"),
    )
