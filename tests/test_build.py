"""Tests for model publishing and the end-to-end revenue review run."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from tallyward.plans import models, quality, review
from tallyward.plans.books import MODELS, SharedBooks
from tallyward.sources.sinks import read_table
from tests import nine_orders
from tests.compare import (
    parse_amounts,
    assert_matches_reference,
    assert_same_rows,
    rows,
)
from tests.feeds import failed_payment, order, payment, make_simple_sales
from tests.stops import run_with_injected_failure
from tests.traffic import ids_per_task, orders_per_task, sorted_payments_per_task


@pytest.fixture(scope="module")
def source(feeds):
    return feeds(**nine_orders.TABLES)


def test_rerun_completes_interrupted_build(spark, source, target):
    run_with_injected_failure(
        lambda: models.build_revenue_models(spark, source, target), "revenue_by_month"
    )
    models.build_revenue_models(spark, source, target)
    for name, model in MODELS.items():
        published_df = (
            read_table(spark, target, name) if model.is_table else spark.table(name)
        )
        assert_matches_reference(published_df, source, name)
        assert all(
            (target if model.is_table else source) in file
            for file in published_df.inputFiles()
        )
    assert {folder.name for folder in Path(target).iterdir()} == {
        name for name in MODELS if MODELS[name].is_table
    }
    assert ("error",) not in rows(
        quality.quality_report(spark, source, built_in=target), "status"
    )


def test_rebuilding_one_model_leaves_others_unchanged(spark, source, feeds, target):
    models.revenue_bridge(spark, source, target)
    models.payment_attempts(spark, source, target)
    result_df = models.build_revenue_models(
        spark, feeds(raw_orders=[order(1)]), target, model="payment_attempts"
    )
    assert rows(result_df) == [("payment_attempts", "marts", "table", 1)]
    assert read_table(spark, target, "payment_attempts").count() == 1
    assert_matches_reference(
        read_table(spark, target, "revenue_bridge"), source, "revenue_bridge"
    )


def test_build_rejects_unknown_model(spark, source):
    with pytest.raises(ValueError, match="Unknown model"):
        models.build_revenue_models(spark, source, model="revenue")


def test_models_can_be_published_as_views_or_tables(spark, source, target):
    models.publish_as_view(spark, source, "revenue_by_month")
    assert_matches_reference(
        spark.table("revenue_by_month"), source, "revenue_by_month"
    )
    models.publish_as_table(spark, source, target, "order_revenue")
    assert_matches_reference(
        read_table(spark, target, "order_revenue"), source, "order_revenue"
    )


def test_rerun_completes_interrupted_review(spark, source, target):
    def run_review():
        return review.revenue_review_run(
            spark, source, target, as_of=datetime(2024, 2, 12)
        )

    run_with_injected_failure(run_review, "revenue_bridge_by_currency")
    assert rows(run_review()) == [
        (*parse_amounts("835 305 530 293.37"), 40, 1, 0, 0, "warn")
    ]
    assert read_table(spark, target, "quality_report").count() == 41
    assert read_table(spark, target, "raw/raw_payments").count() == 13


def test_review_limits_ids_counted_per_task(spark, feeds, target):
    with ids_per_task(spark, 100) as task_sizes:
        summary_df = review.revenue_review_run(
            spark, feeds(**make_simple_sales(300)), target
        )
    assert max(task_sizes) < 150
    assert rows(summary_df, "checks_passed", "checks_failed") == [(41, 0)]


def test_review_limits_orders_per_task_when_building_models(spark, feeds, target):
    source = feeds(**make_simple_sales(400))
    with orders_per_task(spark, 100) as max_task_sizes:
        summary_df = review.revenue_review_run(spark, source, target)
    assert set(max_task_sizes) == {"settlements", "ledger", "attempts", "sales"}
    assert {step: size for step, size in max_task_sizes.items() if size >= 150} == {}
    assert_matches_reference(summary_df, source, "revenue_review_run")


def test_review_does_not_sort_hot_key_payments_in_one_task(spark, feeds, target):
    tables = make_simple_sales(20)
    tables["raw_payments"] += [payment(1000 + n, 1) for n in range(600)]
    source = feeds(**tables)
    with sorted_payments_per_task(spark, 100) as task_sizes:
        summary_df = review.revenue_review_run(spark, source, target)
    assert max(task_sizes) <= 100
    assert_matches_reference(summary_df, source, "revenue_review_run")


def test_hot_key_deduplication_keeps_earliest_success_with_ties_duplicates_and_nulls(
    spark, feeds
):
    early_date = "2024-01-02"
    attempts = [
        *(payment(1000 + n, 1) for n in range(200)),
        failed_payment(10, 1, at="2024-01-01"),
        payment(11, 1, at=None),
        payment(1501, 1, at=early_date),
        payment(1500, 1, at=early_date),
        *(payment(2200 - n, 2, at=None) for n in range(200)),
        *[payment(3000, 3)] * 200,
        *(payment(4000 + n, 4) for n in range(200)),
        payment(None, 4),
        payment(5000, 5),
        *(failed_payment(6000 + n, 6) for n in range(200)),
        *(payment(7000 + n, None) for n in range(200)),
    ]
    with sorted_payments_per_task(spark, 100) as task_sizes:
        settled_df = SharedBooks(spark, feeds(raw_payments=attempts)).settled
    expected = [(1, 1500), (2, 2001), (3, 3000), (4, None), (5, 5000), (None, 7000)]
    assert_same_rows(rows(settled_df, "order_id", "payment_id"), expected)
    assert max(task_sizes) <= 100
