"""Data quality jobs for the models and feeds, and the quality gate that fails a run on errors."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.frames import union_by_name
from tallyward.operators import checks, findings, freshness, quality
from tallyward.operators.freshness import FRESHNESS_THRESHOLDS, FreshnessThresholds
from tallyward.operators.policy import STANDARD, Policy
from tallyward.operators.quality import ERROR, PASS, SUITE, WARN, Check
from tallyward.plans.books import MODELS, Books, SharedBooks
from tallyward.plans.calendar import AS_OF
from tallyward.sources.sinks import read_table

log = logging.getLogger(__name__)


class ChecksFailed(Exception):
    """Raised when at least one check or feed has the status `error`."""


def require_no_errors(report: DataFrame, status: str = "status") -> dict[str, int]:
    """Log and return the pass, warn and error counts. Raise `ChecksFailed` on errors, but not on warnings."""
    counts = report.agg(
        *(F.count_if(F.col(status) == name).alias(name) for name in (PASS, WARN, ERROR))
    ).first()
    summary = ", ".join(f"{name}={count}" for name, count in counts.asDict().items())
    log.info("Totals: %s", summary)
    if counts[ERROR]:
        raise ChecksFailed(summary)
    return counts.asDict()


def quality_report(
    spark: SparkSession,
    source: str,
    select: Sequence[str] = (),
    built_in: str | None = None,
    policy: Policy = STANDARD,
) -> DataFrame:
    """Run all 41 checks, or those selected by name, model or type, and return the status of each.

    If `built_in` is set, report tables are read from that build target instead of being recomputed.
    """
    suite = quality.select_checks(select, quality.build_policy_suite(policy))
    required_names = [
        name
        for name in MODELS
        if any(name in (check.relation, check.parent) for check in suite)
    ]
    stored_tables = {
        name: read_table(spark, built_in, name)
        for name in required_names
        if built_in and MODELS[name].is_table
    }
    names_to_compute = [name for name in required_names if name not in stored_tables]
    return quality.quality_report(
        SharedBooks(spark, source, policy).models(names_to_compute) | stored_tables,
        suite,
    )


def source_freshness(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    limits: Mapping[str, FreshnessThresholds | None] = FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Report whether each feed with freshness thresholds is current, late or stale at `as_of`."""
    return freshness.source_freshness(
        _get_monitored_feeds(Books(spark, source), limits), as_of, limits
    )


def feed_silence_gaps(
    spark: SparkSession,
    source: str,
    limits: Mapping[str, FreshnessThresholds | None] = FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Find all historical gaps between a feed's records that exceed its freshness threshold."""
    return freshness.feed_silence_gaps(
        _get_monitored_feeds(Books(spark, source), limits), limits
    )


def _get_monitored_feeds(
    books: Books, limits: Mapping[str, FreshnessThresholds | None]
) -> dict[str, DataFrame]:
    return {
        name: books.feed(name)
        for name, thresholds in limits.items()
        if thresholds is not None
    }


def _get_row_level_checks(check_type: str) -> list[Check]:
    """Return the checks of one type on staging and intermediate models, where failures identify individual records."""
    return [
        check
        for check in SUITE
        if check.check_type == check_type and not MODELS[check.relation].is_table
    ]


def _find_violations(
    books: Books, check_type: str, run_check: Callable[[DataFrame, Check], DataFrame]
) -> DataFrame:
    return union_by_name(
        run_check(books.model(check.relation), check).select(
            F.lit(check.relation).alias("relation"),
            F.lit(check.column).alias("column_name"),
            "*",
        )
        for check in _get_row_level_checks(check_type)
    )


def _row_id(rows: DataFrame) -> Column:
    return F.col(rows.columns[0]).alias("row_id")


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate keys in the staging and intermediate models."""
    return _find_violations(
        Books(spark, source),
        "unique",
        lambda rows, check: checks.check_unique(rows, check.column),
    )


def check_accepted_values(spark: SparkSession, source: str) -> DataFrame:
    """List statuses, currencies and revenue categories outside the recognition policy's accepted values."""

    def find_invalid_values(rows: DataFrame, check: Check) -> DataFrame:
        return checks.check_accepted_values(rows, check.column, check.accepted)

    return _find_violations(
        Books(spark, source), "accepted_values", find_invalid_values
    )


def check_relationships(spark: SparkSession, source: str) -> DataFrame:
    """List payments and refunds that reference a nonexistent order."""
    books = Books(spark, source)

    def find_orphans(rows: DataFrame, check: Check) -> DataFrame:
        orphans_df = checks.check_relationships(
            rows, check.column, books.model(check.parent), check.column
        )
        return orphans_df.select(_row_id(rows), check.column)

    return _find_violations(books, "relationships", find_orphans).drop("column_name")


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """List rows with nulls in required columns of the staging and intermediate models."""
    required_columns: dict[str, list[str]] = {}
    for check in _get_row_level_checks("not_null"):
        required_columns.setdefault(check.relation, []).append(check.column)
    return union_by_name(
        checks.check_not_null(df, *required_columns[name]).select(
            F.lit(name).alias("relation"), "column_name", _row_id(df)
        )
        for name, df in Books(spark, source).models(required_columns).items()
    )


def check_bridge_balances(
    spark: SparkSession, source: str, tolerance: Decimal = checks.BALANCE_TOLERANCE
) -> DataFrame:
    """Return a row if the bridge's adjustments do not reconcile to defensible revenue within `tolerance`."""
    return checks.check_bridge_balances(Books(spark, source).bridge, tolerance)


def check_timestamp_order(spark: SparkSession, source: str) -> DataFrame:
    """List the orders that were updated before they were created."""
    return checks.check_timestamp_order(Books(spark, source).orders)


def cross_report_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Run five reconciliation checks across the reports and diagnostics."""
    books = Books(spark, source).shared_by(MODELS)
    return findings.cross_report_reconciliation(
        books.payments,
        books.settled,
        books.revenue,
        books.bridge,
        books.bridge_by_currency,
        books.monthly,
        books.attempt_report,
    )
