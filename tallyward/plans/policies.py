"""Jobs that review and adopt the revenue recognition policies defined in Finance's rule table."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.frames import union_by_name
from tallyward.functions.money import cast_to_total_type, total
from tallyward.operators import bridge, periods, quality
from tallyward.operators.ledger import LEDGER_COLUMNS
from tallyward.operators.policy import (
    PROFILE_COLUMNS,
    RECOGNISABLE,
    STANDARD,
    Policy,
    adapt_policy_to_profiles,
    order_revenue,
    load_policies,
    classify_revenue,
    add_profile_columns,
    get_withheld_categories,
)
from tallyward.plans.books import MODELS, Books, SharedBooks
from tallyward.plans.upserts import VerdictTable
from tallyward.session import run_concurrently
from tallyward.sources.sinks import sink_table, resolve_incremental_folder
from tallyward.sources.tables import Table
from tallyward.sources.workspace import materialise, resolve_target_folder

log = logging.getLogger(__name__)

_REVIEW_SCHEMA = (
    "policy_name string, step int, revenue_category string, amount decimal(28,2), unexplained decimal(28,2), "
    "checks_failed bigint"
)


class _SharedReviewInputs(NamedTuple):
    """Inputs materialised once and shared by all policy reviews."""

    ledger: DataFrame
    checked: DataFrame
    totals_by_policy: DataFrame
    months_by_profile: DataFrame


def policy_review_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rules_source: str | None = None,
    policy_name: str | None = None,
) -> DataFrame:
    """Build and validate the revenue models under each policy, and report the revenue it withholds.

    `recognition_rules` is read from `rules_source`, which defaults to `source`; `policy_name` selects a single policy.
    Each policy's order classifications, reports and check results are written to `policies/<name>`, even if checks
    fail. Return every policy's revenue bridge, where step 3 has one line per withheld category.
    """
    policies = load_policies(
        Books(spark, rules_source or source).feed("recognition_rules"), policy_name
    )
    if not policies:
        log.warning("There are no rules for %s", policy_name or "any policy")
        return spark.createDataFrame([], _REVIEW_SCHEMA)

    books = SharedBooks(spark, source)
    folder = resolve_target_folder(spark, target)
    ledger_df = materialise(books.ledger)
    shared = _SharedReviewInputs(
        ledger_df,
        materialise(_run_policy_independent_checks(books, ledger_df)),
        materialise(_aggregate_totals_by_policy(books, ledger_df, policies)),
        materialise(_aggregate_monthly_by_profile(books, ledger_df, policies)),
    )
    tasks = {
        name: partial(_review_policy, name, policies[name], shared, folder)
        for name in policies
    }
    return union_by_name(run_concurrently(spark, tasks).values()).orderBy(
        "policy_name", "step", "revenue_category"
    )


def _is_policy_independent(check: quality.Check) -> bool:
    """Return whether the check is independent of revenue classification, and so the same under every policy."""
    is_ledger_check = (
        check.relation == "order_revenue" and check.column in LEDGER_COLUMNS
    )
    return is_ledger_check or not MODELS[check.relation].reads_ledger


def _run_policy_independent_checks(books: Books, ledger_df: DataFrame) -> DataFrame:
    models = books.models(
        name for name, model in MODELS.items() if not model.reads_ledger
    )
    return quality.quality_report(
        models | {"order_revenue": ledger_df},
        list(filter(_is_policy_independent, quality.SUITE)),
    )


def _aggregate_totals_by_policy(
    books: Books, ledger_df: DataFrame, policies: Mapping[str, Policy]
) -> DataFrame:
    """Compute bridge totals by policy and currency, pre-aggregating the three inputs before applying any policy."""

    def sum_and_explode_by_policy(df: DataFrame, *group_columns: str) -> DataFrame:
        totals_df = df.groupBy(*group_columns).agg(
            F.sum("payment_amount").alias("payment_amount")
        )
        return totals_df.withColumn("policy_name", F.explode(F.lit(list(policies))))

    sum_exprs = [
        total(name).alias(name)
        for name in ("payment_amount", "gateway_fee", "refund_amount")
    ]
    profiles_df = materialise(
        add_profile_columns(ledger_df)
        .groupBy("currency", *PROFILE_COLUMNS)
        .agg(*sum_exprs)
    )
    revenue_df = union_by_name(
        order_revenue(profiles_df, adapt_policy_to_profiles(policy)).withColumn(
            "policy_name", F.lit(name)
        )
        for name, policy in policies.items()
    )
    payments_df = sum_and_explode_by_policy(
        books.payments, "currency", "payment_status"
    )
    settled_df = sum_and_explode_by_policy(books.settled, "currency")
    withheld_categories = get_withheld_categories(
        [rule for policy in policies.values() for rule in policy]
    )
    return bridge.compute_bridge_totals(
        revenue_df,
        payments_df,
        settled_df,
        withheld_categories,
        "policy_name",
        "currency",
    )


def _aggregate_monthly_by_profile(
    books: Books, ledger_df: DataFrame, policies: Mapping[str, Policy]
) -> DataFrame:
    """Compute monthly revenue for each profile recognised by any policy, so sales are joined to refunds only once."""
    is_sale = reduce(
        or_, (classify_revenue(policy) == RECOGNISABLE for policy in policies.values())
    )
    sales_df = add_profile_columns(ledger_df).withColumn(
        "revenue_category", F.when(is_sale, RECOGNISABLE)
    )
    return periods.revenue_by_month(
        sales_df, books.refunds, stored=True, by=PROFILE_COLUMNS
    )


def _review_policy(
    name: str, policy: Policy, shared: _SharedReviewInputs, target: str
) -> DataFrame:
    folder_name = (
        re.sub(r"[^a-z0-9_]|_(?=x)|^_", lambda match: f"_x{ord(match[0]):06x}", name)
        or "_x"
    )

    def write_table(table_name: str, df: DataFrame) -> DataFrame:
        return sink_table(df, f"policies/{folder_name}/{table_name}", target)

    withheld_categories = get_withheld_categories(policy)
    revenue_df = write_table("order_revenue", order_revenue(shared.ledger, policy))
    totals_df = shared.totals_by_policy.filter(F.col("policy_name") == name).drop(
        "policy_name"
    )
    monthly_df = shared.months_by_profile.filter(
        classify_revenue(adapt_policy_to_profiles(policy)) == RECOGNISABLE
    )
    models = {
        "order_revenue": revenue_df,
        "revenue_bridge": write_table(
            "revenue_bridge",
            bridge.build_category_lines(
                bridge.sum_across_currencies(totals_df), withheld_categories
            ),
        ),
        "revenue_bridge_by_currency": write_table(
            "revenue_bridge_by_currency", bridge.build_currency_lines(totals_df, policy)
        ),
        "revenue_by_month": write_table(
            "revenue_by_month",
            periods.roll_up_monthly_totals(monthly_df, PROFILE_COLUMNS),
        ),
    }
    suite = [
        check
        for check in quality.build_policy_suite(policy, by_category=True)
        if not _is_policy_independent(check)
    ]
    checks_df = write_table(
        "quality_report",
        shared.checked.unionByName(quality.quality_report(models, suite)),
    )

    bridge_df = models["revenue_bridge"]
    step = F.col("step")
    unexplained_amount = total(
        "amount", where=step < bridge.DEFENSIBLE_STEP
    ) - bridge.step_amount(bridge.DEFENSIBLE_STEP)
    return bridge_df.select(
        F.lit(name).alias("policy_name"),
        "step",
        "revenue_category",
        "amount",
        cast_to_total_type(bridge_df.agg(unexplained_amount).scalar()).alias(
            "unexplained"
        ),
        checks_df.agg(F.count_if(F.col("status") == quality.ERROR))
        .scalar()
        .alias("checks_failed"),
    )


def adopt_recognition_policy(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    policy_name: str = "confirmed_deferred",
) -> DataFrame:
    """Reclassify stored orders under a policy, apply the live messages, and report the two effects separately.

    The rules are persisted with the classifications, so later refreshes use them. If `policy_name` has no rules, log a
    warning and keep the current policy. Rows reclassified by the policy change are written to `policy_changes`, and
    the returned restatement, by currency and payment month, is written to `policy_restatement`.
    """
    books = Books(spark, source)
    folder = resolve_incremental_folder(spark, target)
    verdict_table = VerdictTable(books, folder)
    current_policy = verdict_table.policy()
    policy = load_policies(books.feed("recognition_rules"), policy_name).get(
        policy_name
    )
    if policy is None:
        log.warning(
            "There are no rules for %s, so the policy in force stays", policy_name
        )
        policy = current_policy

    # Write the changes first, because adopting the policy overwrites the previous classifications.
    changes_table = Table(spark, f"{folder}/policy_changes")
    if policy != current_policy or not changes_table.exists():
        old_category = F.col("revenue_category")
        new_category = classify_revenue(policy)
        changed_df = verdict_table.read().filter(old_category != new_category)
        changes_table.replace(
            changed_df.select(
                *LEDGER_COLUMNS,
                old_category.alias("category_before"),
                new_category.alias("category_after"),
            )
        )
    verdict_table.adopt(policy)
    # A table created in this run has no messages applied yet, so it can be reused as the reported ledger.
    reported_df = verdict_table.read() if verdict_table.is_new else books.ledger
    verdict_table.refresh()
    restatement_df = periods.policy_restatement(
        reported_df, STANDARD, policy, verdict_table.read()
    )
    return sink_table(restatement_df, "policy_restatement", folder).orderBy(
        "currency", "month"
    )
