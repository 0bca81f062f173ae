"""Test the fixed-point iteration jobs against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyward.estimators.outlook import compute_absorption_probabilities
from tallyward.functions.frames import explode_records
from tallyward.plans import estimates
from tests.compare import assert_same_rows, get_reference_rows, rows
from tests.feeds import failed_payment, order, payment


def test_long_reorder_chain_resolves_to_final_order(spark, feeds, hot_keys):
    weeks = [datetime(2024, 1, 1) + timedelta(hours=168 * n) for n in range(38)]
    orders = [order(n, created=created) for n, created in enumerate(weeks)]
    outside_window = [
        order(50, customer=2),
        order(51, customer=2, created="2024-01-17 00:00:01"),
    ]
    attempts = [
        *(failed_payment(n, n) for n in [*range(37), 50]),
        payment(37, 37),
        payment(51, 51),
    ]
    assert_same_rows(
        estimates.reorder_chains(
            spark, feeds(raw_orders=orders + outside_window, raw_payments=attempts)
        ),
        [
            *((n, 37, 37 - n, "first_time_success", True) for n in range(37)),
            (50, 50, 0, "all_attempts_failed", False),
        ],
    )


def reference_order_outlook(source):
    periods = sorted(
        get_reference_rows(source, "order_status_history"),
        key=lambda row: (row["order_id"], row["valid_from"]),
    )
    transitions = defaultdict(Counter)
    for earlier, later in pairwise(periods):
        if earlier["order_id"] == later["order_id"] and earlier["order_status"] not in (
            "completed",
            "cancelled",
        ):
            transitions[earlier["order_status"]][later["order_status"]] += 1

    def solve_absorption(terminal_status):
        p = defaultdict(float, {terminal_status: 1.0})
        for _ in range(2000):
            p.update(
                {
                    src: sum(n * p[dst] for dst, n in out.items()) / out.total()
                    for src, out in transitions.items()
                }
            )
        return p

    amounts_by_status = defaultdict(list)
    for row in get_reference_rows(source, "merge_order_changes"):
        amounts_by_status[row["order_status"]].append(row["order_amount"] or 0)
    completed = solve_absorption("completed")
    cancelled = solve_absorption("cancelled")
    return [
        (
            status,
            len(values),
            sum(values),
            completed[status],
            cancelled[status],
            float(sum(values)) * completed[status],
        )
        for status, values in amounts_by_status.items()
        if status not in (None, "completed", "cancelled")
    ]


def test_outlook_matches_reference(spark, messy, data_dir):
    for source in (messy, str(data_dir / "sf0.01")):
        assert_same_rows(
            estimates.open_order_outlook(spark, source), reference_order_outlook(source)
        )


def test_absorption_probabilities_with_cycles_dead_ends_and_null_status(spark):
    transitions = [
        ("placed", "completed", 500),
        ("placed", None, 1),
        ("placed", "ping", 249),
        ("placed", "dead end", 250),
        (None, "placed", 1),
        (None, "cancelled", 1),
        ("ping", "pong", 1),
        ("pong", "ping", 1),
    ]
    records = (
        {
            "order_status": F.lit(src).cast("string"),
            "next_status": F.lit(dst).cast("string"),
            "moves": n,
        }
        for src, dst, n in transitions
    )
    actual = {
        row[0]: row[1:]
        for row in rows(
            compute_absorption_probabilities(
                spark.range(1).select(explode_records(records))
            )
        )
    }
    assert actual["placed"] == pytest.approx((0.5 / 0.9995, 0.0005 / 0.9995), abs=1e-10)
    assert actual.get("ping", (0, 0)) == actual.get("pong", (0, 0)) == (0, 0)


def test_absorption_probabilities_with_slowly_converging_cycles_and_many_transitions(
    spark,
):
    transitions = [
        ("even", "odd", 999),
        ("odd", "even", 1000),
        ("even", "completed", 1),
    ]
    transitions += [(f"ring {n}", f"ring {(n + 1) % 2000}", 10**9) for n in range(2000)]
    transitions += [("ring 0", "completed", 1), ("ring 0", "cancelled", 3)]
    table = pa.table(
        dict(zip(("order_status", "next_status", "moves"), zip(*transitions)))
    )
    actual = {
        row[0]: row[1:]
        for row in rows(compute_absorption_probabilities(spark.createDataFrame(table)))
    }
    assert actual.pop("even") == actual.pop("odd") == (1, 0)
    assert list(actual.values()) == [pytest.approx((0.25, 0.75), abs=1e-12)] * 2000


def reference_control_chart(source):
    success_counts = Counter(
        row["order_id"] for row in get_reference_rows(source, "succeeded_payments")
    )
    charts = defaultdict(lambda: defaultdict(list))
    for row in get_reference_rows(source, "order_cash"):
        if row["ordered_at"] and row["payment_amount"] is not None:
            has_leakage = (
                row["order_status"] in ("cancelled", "placed")
                or success_counts[row["order_id"]] > 1
            )
            charts[row["currency"]][row["ordered_at"].date()].append(has_leakage)
    for currency, chart in charts.items():
        daily_counts, excluded = {
            day: (len(flags), sum(flags)) for day, flags in chart.items()
        }, {}
        for iteration in count(1):
            included = {
                day: counts
                for day, counts in daily_counts.items()
                if day not in excluded
            }
            p = Fraction(
                sum(x for _, x in included.values()),
                sum(n for n, _ in included.values()),
            )
            outliers = [
                day
                for day, (n, x) in included.items()
                if x > n * p and (x - n * p) ** 2 > 9 * n * p * (1 - p)
            ]
            if not outliers:
                break
            excluded |= dict.fromkeys(outliers, iteration)
        yield from (
            (currency, day, n, x, float(p), excluded.get(day))
            for day, (n, x) in daily_counts.items()
        )


def test_control_limits_match_reference(spark, messy, data_dir):
    for source in (messy, str(data_dir / "sf0.01")):
        assert_same_rows(
            estimates.leakage_control_limits(spark, source),
            reference_control_chart(source),
        )


@pytest.mark.parametrize(
    ("days", "excluded"),
    [
        ([(9, 9), (9, 0)], [None, None]),
        ([(40, 40), (20, 7), (100, 2), (100, 2)], [1, 2, None, None]),
    ],
    ids=["exactly on the limit", "hidden behind a worse day"],
)
def test_days_above_control_limit_are_excluded_iteratively(
    spark, feeds, days, excluded
):
    order_ids = count()
    orders = [
        order(
            next(order_ids),
            "cancelled" if n < leakage_count else "completed",
            created=str(date(2024, 1, day)),
        )
        for day, (charged_count, leakage_count) in enumerate(days, 1)
        for n in range(charged_count)
    ]
    source = feeds(
        raw_orders=orders, raw_payments=[payment(n, n) for n in range(len(orders))]
    )
    chart = sorted(
        rows(
            estimates.leakage_control_limits(spark, source),
            "order_date",
            "excluded_round",
        )
    )
    assert [excluded_round for _, excluded_round in chart] == excluded


def assert_optimal_fit(spark, source):
    """Assert that each fee schedule fit is within tolerance of the minimum mean absolute error.

    At least one optimal line passes through two data points, so checking all pairs finds the minimum.
    """
    groups = defaultdict(list)
    for row in get_reference_rows(source, "payments_deduplicated"):
        if row["payment_amount"] is not None and row["gateway_fee"] is not None:
            point = float(row["payment_amount"]), float(row["gateway_fee"])
            groups[row["payment_method"], row["currency"]].append(point)
    fits = {row[:2]: row for row in estimates.fee_schedule_fit(spark, source).collect()}
    assert fits.keys() == {
        key
        for key, points in groups.items()
        if len({amount for amount, _ in points}) > 1
    }
    for key, fit in fits.items():
        amount, fee = np.array(groups[key]).T
        min_error = min(
            np.abs(fee - y0 - (y1 - y0) / (x1 - x0) * (amount - x0)).mean()
            for (x0, y0), (x1, y1) in combinations(set(groups[key]), 2)
            if x0 != x1
        )
        assert fit.payments == len(amount)
        assert fit.mean_abs_error == pytest.approx(
            np.abs(fee - fit.fee_rate * amount - fit.fixed_fee).mean(), abs=1e-6
        )
        assert fit.mean_abs_error <= 1.005 * min_error + 0.001
    return fits


def test_fee_schedule_on_messy_feeds(spark, messy):
    assert_optimal_fit(spark, messy)


def test_fee_schedule_is_robust_to_outliers(spark, feeds):
    rng, payment_ids = random.Random(4), count()
    fee_schedules = {
        "other tariff": lambda amount: (
            0.014 * amount + 1.10 if rng.random() < 0.7 else rng.choice([0, 500])
        ),
        "capped": lambda amount: min(0.02 * amount, 4),
        "flat": lambda amount: 0.25,
        "noise": lambda amount: rng.uniform(-50, 50),
    }
    payments = [
        payment(
            n := next(payment_ids),
            n,
            amount=f"{amount:.2f}",
            fee=f"{compute_fee(amount):.2f}",
            method=method,
        )
        for method, compute_fee in fee_schedules.items()
        for amount in (rng.lognormvariate(4, 0.8) for _ in range(200))
    ]
    fit = assert_optimal_fit(spark, feeds(raw_payments=payments))["other tariff", "USD"]
    assert (fit.fee_rate, fit.fixed_fee) == pytest.approx((0.014, 1.10), rel=0.01)
