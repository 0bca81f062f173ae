"""Test that each type of data quality check fails on its target defect, with no false positives."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyward.functions.groups import ROWS_PER_TASK_SETTING
from tallyward.functions.joins import HOT_KEY_SETTING
from tallyward.operators import checks
from tallyward.operators.freshness import FRESHNESS_THRESHOLDS
from tallyward.operators.quality import SUITE, Check, quality_report, select_checks
from tallyward.plans import quality
from tallyward.plans.books import Books, SharedBooks
from tallyward.session import session_settings
from tests import nine_orders
from tests.compare import assert_matches_reference, assert_same_rows, rows
from tests.feeds import (
    failed_payment,
    order,
    payment,
    make_simple_sales,
    refund,
    shipment,
)
from tests.traffic import ids_per_task, orders_per_task

CLOCK_SKEW_FAILURES = {"stg_orders.status_updated_at.timestamp_order": 1}
IMBALANCE_FAILURES = {"revenue_bridge.amount.bridge_balances": 1}

BAD_DATA_CASES = {
    "none": ({}, {}),
    "second shipment": (
        {"raw_shipping": [shipment(7, 1), shipment(8, 1)]},
        {
            "stg_shipping.order_id.unique": 1,
            "order_revenue.order_id.unique": 1,
            **IMBALANCE_FAILURES,
        },
    ),
    "unknown and missing values": (
        {
            "raw_orders": [
                order(10, "returned", None),
                order(11, "returned", currency="CAD"),
                order(12, None),
            ]
        },
        {
            "stg_orders.order_amount.not_null": 1,
            "stg_orders.order_status.accepted_values": 1,
            "stg_orders.currency.accepted_values": 1,
        },
    ),
    "orphans": (
        {
            "raw_payments": [payment(98, 404), failed_payment(99, 404)],
            "raw_refunds": [refund(9, 405)],
        },
        {
            "stg_payments.order_id.relationships": 2,
            "stg_refunds.order_id.relationships": 1,
            **IMBALANCE_FAILURES,
        },
    ),
    "undated sale": (
        {
            "raw_orders": [order(10)],
            "raw_payments": [payment(99, 10, at=None)],
            "raw_shipping": [shipment(7, 10)],
        },
        {"revenue_by_month.month.not_null": 1},
    ),
}


def failures(report):
    return {".".join(row[:3]): row.failures for row in report if row.status != "pass"}


@pytest.mark.parametrize(
    ("extra", "expected"), BAD_DATA_CASES.values(), ids=BAD_DATA_CASES
)
def test_each_defect_fails_only_expected_checks(spark, feeds, extra, expected):
    report = quality.quality_report(
        spark, feeds(**nine_orders.with_extra_rows(**extra))
    ).collect()
    assert len(report) == 41
    assert failures(report) == CLOCK_SKEW_FAILURES | expected


def test_id_checks_bound_task_size_and_detect_hot_key_violations(spark, feeds):
    tables = make_simple_sales(300)
    tables["raw_payments"] += [
        *[failed_payment(900, 404)] * 60,
        failed_payment(901, None),
        failed_payment(902, 405),
    ]
    tables["raw_shipping"].append(shipment(900, 1))
    source = feeds(**tables)
    with session_settings(spark, {HOT_KEY_SETTING: "20"}), ids_per_task(
        spark, 100
    ) as task_sizes:
        report = quality.quality_report(spark, source)
    assert max(task_sizes) < 150
    assert_matches_reference(report, source, "quality_report")


@pytest.mark.parametrize("orders", [200, 800])
def test_model_task_size_stays_bounded_as_order_count_grows(spark, feeds, orders):
    with orders_per_task(spark, 100) as max_task_sizes:
        report = quality.quality_report(spark, feeds(**make_simple_sales(orders)))
    assert set(max_task_sizes) == {"settlements", "ledger", "attempts", "sales"}
    assert {step: size for step, size in max_task_sizes.items() if size >= 150} == {}
    assert rows(report, "status") == [("pass",)] * 41


def test_repartitioning_preserves_models_with_hot_null_and_duplicate_keys(spark, feeds):
    tables = make_simple_sales(100)
    tables["raw_orders"] += [order(4), order(None)]
    tables["raw_payments"] += [
        *[failed_payment(900, 1)] * 30,
        *(payment(1000 + n, None) for n in range(30)),
        payment(901, 5),
    ]
    tables["raw_refunds"] = [
        *(refund(n, 2, "1") for n in range(30)),
        refund(31, 3),
        refund(32, 6),
        refund(33, None),
    ]
    tables["raw_shipping"] += [
        *(shipment(900 + n, 3) for n in range(30)),
        shipment(999, None),
    ]
    source = feeds(**tables)
    with session_settings(spark, {HOT_KEY_SETTING: "20", ROWS_PER_TASK_SETTING: "50"}):
        shared_books = SharedBooks(spark, source)
        repartitioned_models = {
            name: getattr(shared_books, name)
            for name in ("ledger", "attempts", "bridge", "monthly")
        }
    for name, model in repartitioned_models.items():
        assert_same_rows(model, getattr(Books(spark, source), name))


def test_checks_apply_to_any_relation(spark):
    labels = spark.range(5).select(F.when(F.col("id") < 3, "same").alias("label"))
    suite = [
        Check("labels", "label", "unique"),
        Check("labels", "label", "not_null", severity="warn"),
    ]
    assert rows(quality_report({"labels": labels}, suite), "failures", "status") == [
        (1, "error"),
        (2, "warn"),
    ]


def test_checks_are_selected_by_name_model_or_type():
    assert select_checks([]) == list(SUITE)
    assert len(select_checks(["unique"])) == 12
    assert len(select_checks(["stg_shipping", "*.currency.accepted_values"])) == 5
    with pytest.raises(ValueError, match="No check matches"):
        select_checks(["unique", "stg_shiping"])
    with pytest.raises(ValueError, match="Unknown check type"):
        Check("stg_orders", "order_id", "uniq")


def test_quality_gate_allows_warnings_and_raises_on_errors(spark, feeds):
    clean_source = feeds(**nine_orders.TABLES)
    invalid_source = feeds(raw_orders=[order(1, amount=None)])
    status_counts = quality.require_no_errors(
        quality.quality_report(spark, clean_source, ["stg_orders"])
    )
    assert status_counts == {"pass": 5, "warn": 1, "error": 0}
    with pytest.raises(quality.ChecksFailed, match="error=1"):
        quality.require_no_errors(
            quality.quality_report(spark, invalid_source, ["stg_orders"])
        )


@pytest.mark.parametrize(
    ("gap", "violations"), [("0.01", 0), ("-0.01", 0), ("0.02", 1), ("-0.02", 1)]
)
def test_bridge_balance_check_has_one_cent_tolerance(spark, gap, violations):
    amount = F.when(F.col("id") == 7, 6 + Decimal(gap)).otherwise(1)
    bridge = spark.range(1, 11).select(
        F.col("id").alias("step"), amount.alias("amount")
    )
    assert checks.check_bridge_balances(bridge).count() == violations


def test_clock_skew_counts_hour_boundaries(spark, feeds):
    source = feeds(
        raw_orders=[
            order(1, created="2024-02-10 10:01", updated="2024-02-10 09:59"),
            order(2, created="2024-02-10 10:59", updated="2024-02-10 10:01"),
            order(3, created="2024-02-10 10:00", updated="2024-02-10 10:00"),
        ]
    )
    violations = quality.check_timestamp_order(spark, source)
    assert sorted(rows(violations, "order_id", "hours_difference")) == [(1, -1), (2, 0)]


@pytest.mark.parametrize(
    ("hours", "micros", "status"),
    [
        (-1, 0, "pass"),
        (36, 0, "pass"),
        (36, 1, "warn"),
        (48, 0, "warn"),
        (48, 1, "error"),
    ],
)
def test_freshness_uses_exclusive_thresholds_and_skips_unconfigured_feeds(
    spark, feeds, hours, micros, status
):
    last_updated_at = datetime(2024, 3, 9)
    report = quality.source_freshness(
        spark,
        feeds(raw_orders=[order(1, updated=last_updated_at)]),
        as_of=last_updated_at + timedelta(hours=hours, microseconds=micros),
        limits={"raw_orders": FRESHNESS_THRESHOLDS["raw_orders"], "raw_refunds": None},
    )
    assert rows(report, "source", "status") == [("raw_orders", status)]
