"""Tests for physical plan properties that affect cluster performance but are not visible in query results."""

from __future__ import annotations

import re

import pytest

from tallyward import Books
from tallyward.operators import findings, periods, policy, treasury, webhooks
from tallyward.session import session_settings
from tests.compare import assert_matches_reference


@pytest.fixture
def books(spark, messy):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield Books(spark, messy)


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_deduplication_keeps_one_row_per_order_before_shuffle(books, plan):
    assert re.search(
        r"Exchange hashpartitioning\(order_id.*\n.*WindowGroupLimit.*Partial",
        plan(books.settled),
    )


def test_ledger_shuffles_each_feed_once_by_order_id(books, plan):
    assert (
        re.findall(r"Exchange (\w+\(\w+)", plan(books.revenue))
        == ["hashpartitioning(order_id"] * 4
    )


def test_feeds_are_not_broadcast_even_when_small(spark, messy, plan):
    assert "Broadcast" not in plan(Books(spark, messy).monthly)


def test_feeds_bucketed_by_order_need_no_shuffle(spark, books, messy, plan):
    spark.sql("CREATE DATABASE IF NOT EXISTS bucketed")
    for name, feed_df in books.stored_feeds().items():
        feed_df.write.bucketBy(4, "order_id").saveAsTable(f"bucketed.{name}")
    revenue_df = Books(spark, "catalog:bucketed").revenue
    assert "Exchange" not in plan(revenue_df)
    assert_matches_reference(revenue_df, messy, "order_revenue")


def test_bridge_prunes_unused_columns(books, plan):
    read_schemas = " ".join(
        re.findall(r"ReadSchema: (.*)", plan(books.bridge, "formatted"))
    )
    assert not re.search(
        "customer_id|currency|payment_method|attempted_at|refund_reason|carrier",
        read_schemas,
    )


REPORTS = {
    "bridge": lambda books: books.bridge,
    "bridge by currency": lambda books: books.bridge_by_currency,
    "monthly growth": lambda books: periods.monthly_growth_distortion(books.monthly),
    "cohorts": lambda books: periods.refund_cohort_matrix(books.revenue, books.refunds),
    "scenarios": lambda books: policy.policy_scenarios(
        books.ledger, books.feed("recognition_rules")
    ),
    "restatement": lambda books: treasury.revenue_restated_usd(
        books.revenue, books.feed("fx_rates")
    ),
}


@pytest.mark.parametrize("report", REPORTS.values(), ids=REPORTS)
def test_reports_evaluate_ledger_once_without_cross_joins_or_python_udfs(
    books, plan, report
):
    plan_text = plan(report(books), "formatted")
    assert len(re.findall(r"ReadSchema: .*order_status", plan_text)) == 1
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python", plan_text)


def test_percent_of_total_avoids_global_window_and_ledger_recomputation(books, plan):
    for report_df in (
        findings.currency_exposure(books.bridge_by_currency),
        findings.status_rates(books.revenue),
    ):
        assert not re.search(
            "Window|Cartesian|NestedLoop|Broadcast|Python|raw_",
            plan(report_df, "formatted"),
        )


def test_bridge_shuffles_each_feed_once(books, plan):
    for bridge_df in (books.bridge, books.bridge_by_currency):
        assert plan(bridge_df).count("Exchange hashpartitioning(order_id") == 4


def test_webhook_body_is_parsed_and_validated_once(books, plan):
    plan_text = plan(
        webhooks.get_accepted_deliveries(
            webhooks.validate_deliveries(books.feed("payment_webhooks"))
        )
    )
    assert (plan_text.count("from_json"), plan_text.count("RLIKE")) == (1, 4)
