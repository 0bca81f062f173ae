"""Test that approximate aggregations match exact results within their documented error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tallyward.plans import diagnostics, findings
from tests.compare import get_reference_rows, run_sql


@pytest.fixture(params=["messy", "sample"])
def source(request, messy, data_dir):
    return messy if request.param == "messy" else str(data_dir / "sf0.1")


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2) if exact_count else 0


def test_affected_customers(spark, source):
    customer_ids = defaultdict(list)
    for row in get_reference_rows(source, "order_revenue"):
        for period in (
            "all",
            f"{row['ordered_at']:%Y-%m}" if row["ordered_at"] else "unknown",
        ):
            customer_ids[row["revenue_category"], period].append(row["customer_id"])
    actual = {
        row[:2]: row[2:]
        for row in findings.approx_affected_customers(spark, source).collect()
    }
    assert actual == {
        key: (len(ids), approx_count(len(set(ids) - {None})))
        for key, ids in customer_ids.items()
    }


def test_refund_lag(spark, source):
    paid_orders = {
        row["order_id"]: row
        for row in get_reference_rows(source, "order_cash")
        if row["paid_at"]
    }
    lags = defaultdict(list)
    for row in get_reference_rows(source, "completed_refunds"):
        if row["refunded_at"] and (sale := paid_orders.get(row["order_id"])):
            lags[sale["order_status"]].append(
                (row["refunded_at"] - sale["paid_at"]) // timedelta(seconds=1)
            )
    actual = findings.approx_refund_lag(spark, source).collect()
    assert {row.order_status: row.refunds for row in actual} == {
        status: len(values) for status, values in lags.items()
    }
    for status, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in lags[status]
            assert (
                sum(lag < estimate for lag in lags[status])
                <= (quantile + 0.005) * count
            )
            assert (
                sum(lag <= estimate for lag in lags[status])
                >= (quantile - 0.005) * count
            )


def test_retry_storms(spark, source):
    query = "SELECT date_trunc('month', attempted_at)::DATE, order_id FROM raw_payments"
    attempts = [row for row in run_sql(source, query).fetchall() if None not in row]
    attempts_per_order = Counter(attempts)
    attempts_per_month = Counter(month for month, _ in attempts)
    actual = {
        row[:2]: row for row in diagnostics.approx_retry_storms(spark, source).collect()
    }
    assert {
        key
        for key, count in attempts_per_order.items()
        if count >= 0.01 * attempts_per_month[key[0]]
    } <= actual.keys()
    for key, row in actual.items():
        assert row.month_attempts == attempts_per_month[row.month]
        assert attempts_per_order[key] >= 0.005 * row.month_attempts
        assert abs(row.attempts - attempts_per_order[key]) <= 0.005 * row.month_attempts


def test_feed_profile(spark, source):
    actual = diagnostics.approx_feed_profile(spark, source).collect()
    assert len({row[:2] for row in actual}) == len(actual) == 32
    for feed, column, *metrics in actual:
        query = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {feed}"
        row_count, null_count, distinct_count = run_sql(source, query).fetchone()
        assert metrics == [row_count, null_count, approx_count(distinct_count)]
