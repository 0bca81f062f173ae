"""End-to-end revenue review job: load feeds, build models, check quality and freshness, and summarise the results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.frames import union_by_name
from tallyward.operators import findings, freshness, quality
from tallyward.operators.policy import STANDARD, Policy
from tallyward.operators.quality import ERROR, PASS, WARN
from tallyward.plans.books import MODELS, Books
from tallyward.plans.calendar import AS_OF
from tallyward.plans.loading import load_raw_feeds
from tallyward.plans.models import publish_models
from tallyward.sources.catalog import parse_database_name
from tallyward.sources.sinks import sink_table
from tallyward.sources.workspace import resolve_target_folder


def revenue_review_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
    policy: Policy = STANDARD,
) -> DataFrame:
    """Run the review pipeline on the source feeds and return a one-row summary of leakage and data quality.

    Reports are written even if checks fail. Each step overwrites its tables atomically, so an interrupted run is
    safe to restart.
    """
    folder = resolve_target_folder(spark, target)
    raw_target = folder if parse_database_name(folder) else f"{folder}/raw"
    load_raw_feeds(spark, source, raw_target)

    books = Books(spark, raw_target, policy)
    shared = books.shared_by(MODELS)
    published_models = publish_models(books, shared, list(MODELS), folder)

    # Reuse the intermediate results computed for the reports instead of re-evaluating their views.
    built_models = published_models | shared.models(
        name for name, model in MODELS.items() if model.layer == "intermediate"
    )
    checks_df = sink_table(
        quality.quality_report(built_models, quality.build_policy_suite(policy)),
        "quality_report",
        folder,
    )
    freshness_df = sink_table(
        freshness.source_freshness(books.stored_feeds(), as_of),
        "source_freshness",
        folder,
    )
    return sink_table(
        _summary(published_models["revenue_bridge"], checks_df, freshness_df),
        "revenue_review_run",
        folder,
    )


def _summary(bridge: DataFrame, checks_df: DataFrame, feeds: DataFrame) -> DataFrame:
    leakage_df = findings.leakage_summary(bridge).drop("overstatement_pct")
    combined_df = union_by_name(
        [
            leakage_df,
            checks_df.select(F.col("status").alias("check")),
            feeds.select(F.col("status").alias("feed")),
        ]
    )
    check_status = F.col("check")
    feed_status = F.col("feed")
    status = F.coalesce(check_status, feed_status)
    worst_status = (
        F.when(F.bool_or(status == ERROR), ERROR)
        .when(F.bool_or(status == WARN), WARN)
        .otherwise(PASS)
    )
    return combined_df.agg(
        *(F.max(name).alias(name) for name in leakage_df.columns),
        F.count_if(check_status == PASS).alias("checks_passed"),
        F.count_if(check_status == WARN).alias("checks_warned"),
        F.count_if(check_status == ERROR).alias("checks_failed"),
        F.count_if(feed_status == ERROR).alias("stale_feeds"),
        worst_status.alias("run_status"),
    )
