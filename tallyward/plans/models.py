"""Jobs that publish the models: staging and intermediate views, and the four report tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.frames import explode_records, alias_columns, union_by_name
from tallyward.operators import ledger
from tallyward.operators.policy import STANDARD, STRICT, Policy
from tallyward.plans.books import MODELS, Books
from tallyward.plans.loading import load_raw_feeds
from tallyward.plans.views import build_view_sql
from tallyward.session import run_concurrently
from tallyward.sources.catalog import (
    CATALOG_PREFIX,
    ensure_database_folder,
    parse_database_name,
    qualify_name,
    register_view,
)
from tallyward.sources.schemas import STORED_FEEDS
from tallyward.sources.sinks import read_table, sink_table, sink_view
from tallyward.sources.workspace import resolve_target_folder

log = logging.getLogger(__name__)


def stg_orders(spark: SparkSession, source: str) -> DataFrame:
    """Publish the order feed as a view, with case-normalised codes and descriptive column names."""
    return sink_view(Books(spark, source).orders, "stg_orders")


def stg_payments(spark: SparkSession, source: str) -> DataFrame:
    """Publish all payment attempts as a view, including failures, retries and duplicates."""
    return sink_view(Books(spark, source).payments, "stg_payments")


def stg_refunds(spark: SparkSession, source: str) -> DataFrame:
    """Publish all refunds as a view, regardless of status."""
    return sink_view(Books(spark, source).refunds, "stg_refunds")


def stg_shipping(spark: SparkSession, source: str) -> DataFrame:
    """Publish the carrier feed as a view, including shipments with missing timestamps."""
    return sink_view(Books(spark, source).shipping, "stg_shipping")


def payments_deduplicated(spark: SparkSession, source: str) -> DataFrame:
    """Publish each order's earliest successful payment as a view."""
    return sink_view(Books(spark, source).settled, "payments_deduplicated")


def refunds_per_order(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate completed refunds by order."""
    return ledger.aggregate_refunds_by_order(Books(spark, source).refunds)


def order_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Join each order to its settlement, refund total and shipping data."""
    return Books(spark, source).ledger


def order_revenue(
    spark: SparkSession, source: str, policy: Policy = STANDARD
) -> DataFrame:
    """Publish each order's revenue category and recognised amount as a view."""
    return sink_view(Books(spark, source, policy).revenue, "order_revenue")


def order_revenue_strict(spark: SparkSession, source: str) -> DataFrame:
    """Classify orders under the strict policy, which writes off orders with no ship date."""
    return Books(spark, source, STRICT).revenue


def order_attempts(spark: SparkSession, source: str) -> DataFrame:
    """Count each order's payment attempts and label their outcome."""
    return Books(spark, source).attempts


def revenue_bridge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    policy: Policy = STANDARD,
) -> DataFrame:
    """Write the ten-line revenue bridge from the gateway total to defensible revenue and fees."""
    return sink_table(
        Books(spark, source, policy).bridge, "revenue_bridge", target
    ).orderBy("step")


def revenue_bridge_by_currency(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    policy: Policy = STANDARD,
) -> DataFrame:
    """Write the revenue bridge per currency to avoid summing amounts in different currencies."""
    report_df = sink_table(
        Books(spark, source, policy).bridge_by_currency,
        "revenue_bridge_by_currency",
        target,
    )
    return report_df.orderBy(F.desc("defensible_revenue"), "currency")


def revenue_by_month(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    policy: Policy = STANDARD,
) -> DataFrame:
    """Write monthly revenue, with refunds attributed both by booking month and by month of sale."""
    report_df = sink_table(
        Books(spark, source, policy).monthly, "revenue_by_month", target
    )
    return report_df.orderBy(F.asc_nulls_last("month"))


def payment_attempts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write retry metrics and uncollected demand by payment attempt outcome."""
    report_df = sink_table(
        Books(spark, source).attempt_report, "payment_attempts", target
    )
    return report_df.orderBy(F.desc("orders"), "attempt_outcome")


def publish_as_view(
    spark: SparkSession, source: str, model: str = "revenue_bridge"
) -> DataFrame:
    """Publish any model as a view, e.g. a report that should reflect the latest feed data."""
    return sink_view(Books(spark, source).model(model), model)


def publish_as_table(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model: str = "order_revenue",
) -> DataFrame:
    """Snapshot any model as a table, e.g. the order classifications for a closed period."""
    return sink_table(Books(spark, source).model(model), model, target)


def _publish_model(name: str, books: Books, rows: DataFrame, target: str) -> DataFrame:
    try:
        if MODELS[name].is_table:
            published_df = sink_table(rows, name, target)
        elif database := parse_database_name(target):
            view_sql = build_view_sql(
                name, parse_database_name(books.source), books.policy
            )
            register_view(books.spark, qualify_name(database, name), view_sql)
            published_df = read_table(books.spark, target, name)
        else:
            published_df = sink_view(rows, name)
    except Exception:
        log.error("%s failed and is left as it was", name)
        raise
    log.info("%s is published", name)
    return published_df


def publish_models(
    books: Books, shared: Books, names: Sequence[str], target: str
) -> dict[str, DataFrame]:
    """Publish views over `books`, so they are not materialised, and write tables from `shared`.

    A catalog target requires the feeds of `books` to be in the catalog too.
    """
    table_names = {name for name, model in MODELS.items() if model.is_table}
    tasks = {
        name: partial(
            _publish_model,
            name,
            books,
            (shared if name in table_names else books).model(name),
            target,
        )
        for name in names
    }
    return run_concurrently(books.spark, tasks)


def _build_models(
    spark: SparkSession, source: str, target: str, names: Sequence[str], policy: Policy
) -> dict[str, DataFrame]:
    """Publish the models and return them by name, reusing computed intermediate results in place of their views."""
    if database := parse_database_name(target):
        ensure_database_folder(spark, database)
        if not parse_database_name(source):
            load_raw_feeds(spark, source, target)
            source = target
    books = Books(spark, source, policy)
    shared = books.shared_by(names)
    published_models = publish_models(books, shared, names, target)
    return published_models | shared.models(
        name for name in names if MODELS[name].layer == "intermediate"
    )


def build_revenue_models(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model: str | None = None,
    policy: Policy = STANDARD,
) -> DataFrame:
    """Build all ten models, or only `model` if given, and return the row count of each published model.

    Catalog views can only read tables, so for a `catalog:` target the source feeds are loaded into it first.
    """
    built_models = _build_models(
        spark,
        source,
        resolve_target_folder(spark, target),
        list(MODELS) if model is None else [model],
        policy,
    )
    return union_by_name(
        df.agg(
            *alias_columns(
                {
                    "model": name,
                    "layer": MODELS[name].layer,
                    "materialisation": _get_materialisation(name),
                }
            ),
            F.count("*").alias("row_count"),
        )
        for name, df in built_models.items()
    )


def publish_model_catalog(
    spark: SparkSession,
    source: str,
    database: str = "revenue_books",
    policy: Policy = STANDARD,
) -> DataFrame:
    """Publish the four feeds and ten models to a catalog database, then read them back and profile each column.

    Views reflect changes to the published feeds, while report tables stay unchanged until the next run.
    """
    target = f"{CATALOG_PREFIX}{database}"
    load_raw_feeds(spark, source, target)
    _build_models(spark, target, target, list(MODELS), policy)
    return union_by_name(
        _profile_columns(name, read_table(spark, target, name))
        for name in (*STORED_FEEDS, *MODELS)
    )


def _get_materialisation(name: str) -> str:
    return "view" if name in MODELS and not MODELS[name].is_table else "table"


def _profile_columns(relation: str, rows: DataFrame) -> DataFrame:
    counts_df = rows.agg(
        F.count("*").alias("row_count"),
        *(F.count(name).alias(name) for name in rows.columns),
    )
    return counts_df.select(
        explode_records(
            {
                "relation": relation,
                "column_name": name,
                "materialisation": _get_materialisation(relation),
                "position": position,
                "data_type": data_type,
                "row_count": F.col("row_count"),
                "null_count": F.col("row_count") - F.col(name),
            }
            for position, (name, data_type) in enumerate(rows.dtypes, start=1)
        )
    )
