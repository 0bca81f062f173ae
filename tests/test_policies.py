"""Test that recognition policy changes propagate to order revenue, reports, quality checks and the catalog."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tallyward import STANDARD, Books, Rule
from tallyward.operators import periods
from tallyward.operators.policy import STRICT
from tallyward.plans import models, policies, quality, upserts
from tallyward.plans.books import MODELS
from tallyward.plans.loading import load_raw
from tallyward.sources.catalog import to_sql_literal
from tallyward.sources.schemas import STORED_FEEDS
from tallyward.sources.sinks import read_table, sink_table
from tests import nine_orders
from tests.compare import (
    parse_amounts,
    assert_matches_reference,
    assert_same_rows,
    get_reference_rows,
    rows,
)
from tests.feeds import (
    change_event,
    order,
    payment,
    make_simple_sales,
    refund,
    policy_rule_rows,
    settlement_body,
    shipment,
    webhook,
)
from tests.stops import run_with_injected_failure
from tests.traffic import gathered_rows, ids_per_task, count_rows_read

DEFER_CONFIRMED = [*STANDARD, Rule("deferred", "status_is", "confirmed")]
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def test_bridge_includes_deferred_revenue_and_balances(spark, feeds):
    source = feeds(**nine_orders.TABLES)
    bridge = models.revenue_bridge(spark, source, policy=DEFER_CONFIRMED)
    assert_same_rows(
        bridge.filter("step IN (5, 7)"),
        [
            (5, "Less: charged, no shipping evidence", -60),
            (5, "Less: deferred", -80),
            (7, "Defensible revenue (mixed currency)", 225),
        ],
    )
    by_currency = models.revenue_bridge_by_currency(
        spark, source, policy=DEFER_CONFIRMED
    )
    assert rows(by_currency.filter("currency = 'GBP'"), "further_deductions") == [
        ({"deferred": -80},)
    ]
    assert ("error",) not in rows(
        quality.quality_report(spark, source, policy=DEFER_CONFIRMED), "status"
    )


def test_review_has_one_row_per_withheld_category(spark, feeds, target):
    # Without a rule for unpaid orders, order 7 is recognisable, but its refund must not enter the bridge.
    rule_rows = policy_rule_rows(
        "confirmed_deferred", DEFER_CONFIRMED
    ) + policy_rule_rows("Take/all", [Rule("never used", "no_such_test")])
    source = feeds(
        **nine_orders.with_extra_rows(
            recognition_rules=rule_rows, raw_refunds=[refund(9, 7)]
        )
    )
    review = policies.policy_review_run(spark, source, target)
    # Order 7 also has a null sale month, which fails the monthly report's quality check.
    outcomes = set(rows(review, "policy_name", "unexplained", "checks_failed"))
    assert outcomes == {("confirmed_deferred", 0, 0), ("Take/all", 0, 1)}
    assert rows(
        review.filter("policy_name = 'confirmed_deferred' AND step = 3"),
        "revenue_category",
        "amount",
    ) == [
        ("cancelled_but_charged", -50),
        ("charged_not_shipped", -60),
        ("deferred", -80),
        ("never_charged", 0),
        ("placed_but_charged", -40),
    ]
    take_all_review = review.filter("policy_name = 'Take/all'")
    assert rows(take_all_review, "amount") == list(
        zip(parse_amounts("835 -235 0 -175 425 -16.88 408.12 0"))
    )
    assert (
        read_table(spark, target, "policies/confirmed_deferred/quality_report").count()
        == 41
    )
    assert_same_rows(
        policies.policy_review_run(spark, source, target, policy_name="Take/all"),
        take_all_review,
    )


def test_review_of_dirty_feeds_matches_reference_scenarios_and_imbalance(spark, messy):
    review = policies.policy_review_run(spark, messy).collect()
    (imbalance,) = get_reference_rows(messy, "check_bridge_balances")
    assert {row.unexplained for row in review} == {
        imbalance["sum_of_steps"] - imbalance["stated_total"]
    }
    scenarios = get_reference_rows(messy, "policy_scenarios")
    for row in review:
        policy_rows = [
            scenario
            for scenario in scenarios
            if scenario["policy_name"] == row.policy_name
        ]
        withheld = sum(
            scenario["cash_collected"]
            for scenario in policy_rows
            if scenario["revenue_category"] == row.revenue_category
        )
        assert row.amount == {
            3: -withheld,
            7: sum(scenario["recognised"] for scenario in policy_rows),
        }.get(row.step, row.amount)
        assert row.checks_failed > 0


def test_additional_policy_adds_reads_only_to_write_and_validate_its_results(
    spark, feeds
):
    num_orders = 2000
    strict_rules = policy_rule_rows("strict", STRICT)
    one_policy_reads, two_policy_reads = (
        count_rows_read(
            spark,
            policies.policy_review_run,
            feeds(**make_simple_sales(num_orders), recognition_rules=rule_rows),
        )
        for rule_rows in (
            strict_rules,
            strict_rules + policy_rule_rows("deferring", DEFER_CONFIRMED),
        )
    )
    assert num_orders <= two_policy_reads - one_policy_reads < 2.5 * num_orders


EDGE_CASE_TABLES = nine_orders.with_extra_rows(
    raw_orders=[
        order(20, None, currency=None),
        *[order(21, "confirmed")] * 2,
        order(22),
        order(23),
        order(None),
    ],
    raw_payments=[
        payment(200, 20),
        *[payment(210, 21)] * 2,
        payment(220, 22, amount=None),
        payment(240, None),
    ],
    raw_refunds=[
        refund(20, 21, at="2024-06-01"),
        refund(21, 21, None, None),
        refund(22, 22),
        refund(23, 23),
    ],
    raw_shipping=[
        shipment(20, 20),
        shipment(21, 21),
        shipment(22, 21, None),
        shipment(23, 21, None, None),
    ],
)


@pytest.mark.parametrize("tables", [EDGE_CASE_TABLES, {}], ids=["odd", "empty"])
def test_multi_policy_review_matches_single_policy_outputs(
    spark, feeds, target, tables
):
    policies_by_name = {
        "strict": STRICT,
        "deferring": DEFER_CONFIRMED,
        "lenient": [Rule("held", "status_is", "placed")],
    }
    source = feeds(
        **tables
        | {
            "recognition_rules": [
                row
                for item in policies_by_name.items()
                for row in policy_rule_rows(*item)
            ]
        }
    )
    policies.policy_review_run(spark, source, target)
    for name, policy in policies_by_name.items():
        books = Books(spark, source, policy)
        policy_dir = f"{target}/policies/{name}"
        for table in ("revenue_by_month", "revenue_bridge_by_currency"):
            assert (
                read_table(spark, policy_dir, table).dtypes == books.model(table).dtypes
            )
            assert_same_rows(read_table(spark, policy_dir, table), books.model(table))
    # Unlike the standard bridge, the review bridge returns 0 instead of null for empty sums.
    passing_check = ("revenue_bridge", "amount", "not_null", "error", 0, "pass")
    baseline_checks = rows(
        quality.quality_report(spark, source, policy=DEFER_CONFIRMED)
    )
    expected = [
        passing_check if check[:3] == passing_check[:3] else check
        for check in baseline_checks
    ]
    assert_same_rows(
        read_table(spark, target, "policies/deferring/quality_report"), expected
    )


def test_adoption_separates_policy_and_late_data_effects_across_failures_and_reruns(
    spark, feeds, target, caplog
):
    tables = nine_orders.with_extra_rows(
        recognition_rules=policy_rule_rows("confirmed_deferred", DEFER_CONFIRMED)
    )
    source = feeds(**tables, raw_shipping_changes=[change_event(1, shipment(4, 4))])
    upserts.refresh_order_revenue(spark, feeds(**tables), target)
    run_with_injected_failure(
        lambda: policies.adopt_recognition_policy(spark, source, target),
        "current_order_revenue",
        committed=True,
    )
    expected = [
        ("EUR", FEBRUARY, 0, 0, 60, 60, 0),
        ("GBP", FEBRUARY, 80, -80, 0, 0, 120),
        ("USD", JANUARY, 225, 0, 0, 225, 0),
        ("USD", FEBRUARY, 0, 0, 0, 0, 50),
    ]
    assert rows(policies.adopt_recognition_policy(spark, source, target)) == expected
    assert (
        rows(policies.adopt_recognition_policy(spark, source, target, "misspelt"))
        == expected
    )
    assert "no rules for misspelt" in caplog.text
    changes = read_table(spark, target, "policy_changes")
    assert rows(changes, "order_id", "category_before", "category_after") == [
        (3, "recognisable", "deferred")
    ]


def test_adoption_does_not_reshuffle_order_revenue_or_rebuild_ledger(
    spark, feeds, target
):
    source = feeds(
        **nine_orders.with_extra_rows(
            recognition_rules=policy_rule_rows("confirmed_deferred", DEFER_CONFIRMED)
        )
    )
    restatement_patch = patch.object(
        periods, "policy_restatement", wraps=periods.policy_restatement
    )
    with gathered_rows() as shuffled_row_counts, restatement_patch as restatement_spy:
        restatement = policies.adopt_recognition_policy(spark, source, target)
    assert shuffled_row_counts["current_order_revenue"] == 9
    assert all(
        "/current_order_revenue/" in file
        for file in restatement_spy.call_args.args[0].inputFiles()
    )
    assert rows(restatement, "net_before", "policy_effect") == [
        (0, 0),
        (80, -80),
        (225, 0),
        (0, 0),
    ]


def test_adoption_does_not_rescan_tables_on_write(spark, feeds, target):
    num_orders = 2000
    source = feeds(
        **make_simple_sales(num_orders),
        recognition_rules=policy_rule_rows("confirmed_deferred", DEFER_CONFIRMED),
        raw_order_changes=[
            change_event(1, order(1, "confirmed", updated="2025-01-05"))
        ],
        payment_webhooks=[
            webhook(1, 2, 2, settlement_body("80.00", at="2024-01-11T10:00:00"))
        ],
        raw_shipping_changes=[change_event(1, shipment(3, 3, None, "2025-01-02"))],
    )
    # Expected scans: six of order revenue, five each of payments and shipments, three of orders, one of each index.
    assert (
        count_rows_read(spark, policies.adopt_recognition_policy, source, target)
        < 21.5 * num_orders
    )
    restatement = read_table(spark, target, "policy_restatement")
    assert rows(restatement, "net_before", "late_data_effect", "withheld_after") == [
        (100 * num_orders, -120, 100)
    ]


def test_review_distributes_ids_across_tasks_for_each_policy(spark, feeds):
    source = feeds(
        **make_simple_sales(300),
        recognition_rules=policy_rule_rows("confirmed_deferred", DEFER_CONFIRMED),
    )
    with ids_per_task(spark, 100) as task_sizes:
        review = policies.policy_review_run(spark, source)
    assert max(task_sizes) < 150
    assert rows(
        review.filter("step = 7"), "amount", "unexplained", "checks_failed"
    ) == [(30_000, 0, 0)]


def test_published_catalog_is_queryable_from_another_session(spark, messy, feeds):
    spark.sql("CREATE DATABASE published")
    spark.range(3).write.saveAsTable("published.other")
    run_with_injected_failure(
        lambda: models.publish_model_catalog(spark, messy, "published"),
        "revenue_by_month",
        committed=True,
    )
    profile = (
        models.publish_model_catalog(spark, messy, "published")
        .filter("relation = 'stg_payments'")
        .collect()
    )
    payments = get_reference_rows(messy, "stg_payments")
    null_count = sum(row["payment_amount"] is None for row in payments)
    assert profile[3] == (
        "stg_payments",
        "payment_amount",
        "view",
        4,
        "decimal(18,2)",
        len(payments),
        null_count,
    )

    reader_session = spark.newSession()
    books = Books(spark, messy)
    for name, model in MODELS.items():
        published = reader_session.sql(f"SELECT * FROM published.{name}")
        assert published.dtypes == books.model(name).dtypes
        assert_matches_reference(published, messy, name)
        if model.is_table:
            ((_, location, _),) = rows(
                reader_session.sql(f"DESCRIBE EXTENDED published.{name}").filter(
                    "col_name = 'Location'"
                )
            )
            assert_same_rows(
                reader_session.read.option("recursiveFileLookup", True).parquet(
                    location
                ),
                published,
            )
    assert {table.name for table in reader_session.catalog.listTables("published")} == {
        "other",
        *STORED_FEEDS,
        *MODELS,
    }

    load_raw(spark, feeds(raw_orders=[order(-1)]), "catalog:published")
    assert rows(
        spark.table("published.order_revenue"), "order_id", "recognised_revenue"
    ) == [(-1, Decimal(0))]
    assert_matches_reference(
        spark.table("published.revenue_bridge"), messy, "revenue_bridge"
    )
    with pytest.raises(ValueError, match="would delete its files"):
        sink_table(
            spark.range(1).select(F.lit("x").alias("text")),
            "other",
            "catalog:published",
        )


def test_sql_literal_round_trips_special_characters_and_null(spark):
    text = "it's \\n ${spark.app.name} %_"
    assert rows(
        spark.sql(f"SELECT {to_sql_literal(text)}, {to_sql_literal(None)}")
    ) == [(text, None)]


def test_incremental_jobs_reject_catalog_target(spark, messy):
    with pytest.raises(ValueError, match="need a folder"):
        upserts.merge_order_changes(spark, messy, "catalog:published")
