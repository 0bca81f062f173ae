"""Jobs that ingest source data and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.frames import union_by_name
from tallyward.operators import backfill, diagnostics, quarantine, webhooks
from tallyward.plans.books import Books
from tallyward.session import run_concurrently
from tallyward.sources.feeds import load_feed, read_feed, require_declared_columns
from tallyward.sources.partitioned import RangeTable
from tallyward.sources.schemas import SCHEMAS, STORED_FEEDS
from tallyward.sources.sinks import sink_table, resolve_incremental_folder
from tallyward.sources.workspace import materialise, resolve_target_folder

# Event time column used to verify each load. Its range reveals a wrong timestamp unit even when row counts match.
_EVENT_TIMES = {
    "raw_orders": "created_at",
    "raw_payments": "attempted_at",
    "raw_refunds": "requested_at",
    "raw_shipping": "shipped_at",
}


def _format_feed_label(feed: str) -> str:
    return feed.removeprefix("raw_").upper()


def source_scan(
    spark: SparkSession, source: str, feed: str = "raw_payments"
) -> DataFrame:
    """Read a raw feed with its declared schema."""
    return read_feed(spark, source, feed)


def source_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows of the four stored feeds."""
    feeds = Books(spark, source).stored_feeds()
    return diagnostics.source_row_counts(
        {_format_feed_label(name): df for name, df in feeds.items()}
    )


def load_raw(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feed: str = "raw_orders",
) -> DataFrame:
    """Overwrite one feed in the raw layer and return the written table."""
    require_declared_columns(spark, source, feed)
    return load_feed(
        read_feed(spark, source, feed), feed, resolve_target_folder(spark, target)
    )


def load_raw_feeds(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the four feeds in the raw layer and report the loaded row counts and event time ranges.

    Nothing is overwritten unless all four feeds have their declared columns.
    """
    run_concurrently(
        spark,
        {
            feed: partial(require_declared_columns, spark, source, feed)
            for feed in STORED_FEEDS
        },
    )
    raw_target = resolve_target_folder(spark, target)
    feeds = Books(spark, source).stored_feeds()
    loaded_feeds = run_concurrently(
        spark,
        {feed: partial(load_feed, df, feed, raw_target) for feed, df in feeds.items()},
    )
    return union_by_name(
        df.agg(
            F.lit(_format_feed_label(feed)).alias("tbl"),
            F.count("*").alias("row_count"),
            F.min(_EVENT_TIMES[feed]).alias("first_at"),
            F.max(_EVENT_TIMES[feed]).alias("last_at"),
        )
        for feed, df in loaded_feeds.items()
    )


def _write_split(
    relation: str, split: Callable[[], quarantine.QuarantineSplit], target: str
) -> DataFrame:
    split_result = split()
    clean_df = sink_table(split_result.clean, f"clean/{relation}", target)
    quarantined_df = sink_table(
        split_result.quarantined, f"quarantine/{relation}", target
    )
    dispositions_df = clean_df.select(
        F.lit(quarantine.CLEAN).alias("disposition")
    ).union(quarantined_df.select("disposition"))
    return dispositions_df.withColumn("relation", F.lit(relation))


def quarantine_bad_rows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Split each staged feed into a clean table and a quarantine table with reasons, and count rows by disposition."""
    books = Books(spark, source)
    folder = resolve_target_folder(spark, target)
    splits = {
        "stg_orders": partial(quarantine.split_orders, books.orders),
        "stg_payments": partial(
            quarantine.split_payments, books.payments, books.orders
        ),
        "stg_refunds": partial(quarantine.split_refunds, books.refunds, books.orders),
        "stg_shipping": partial(quarantine.split_shipping, books.shipping),
    }
    results = run_concurrently(
        spark,
        {
            name: partial(_write_split, name, split, folder)
            for name, split in splits.items()
        },
    )
    return (
        union_by_name(results.values())
        .groupBy("relation", "disposition")
        .agg(F.count("*").alias("row_count"))
    )


def repair_timestamp_units(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the order backfill with corrected timestamp units, and quarantine rows that cannot be repaired."""
    backfill_df = read_feed(spark, source, "raw_order_backfill")
    folder = resolve_target_folder(spark, target)
    repaired_df = materialise(backfill.repair_timestamp_units(backfill_df))
    is_quarantined = F.col("quarantined")
    sink_table(
        repaired_df.filter(~is_quarantined).select(*SCHEMAS["raw_orders"].names),
        "backfilled_orders",
        folder,
    )
    sink_table(
        repaired_df.filter(is_quarantined).select(*backfill_df.columns),
        "quarantine/raw_order_backfill",
        folder,
    )
    return repaired_df.select(
        "order_id",
        "created_at",
        "created_unit",
        "updated_at",
        "updated_unit",
        is_quarantined,
    )


def ingest_payment_webhooks(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append valid webhooks to a staged payments table and quarantine the rest, idempotently by `delivery_id`.

    Return the validation result for every delivery ingested so far.
    """
    validated_df = webhooks.validate_deliveries(
        read_feed(spark, source, "payment_webhooks")
    )
    # Materialise so payloads are parsed once, keeping the raw body only for rows that will be quarantined.
    validated_df = materialise(
        validated_df.withColumn("body", F.when(~webhooks.accepted(), F.col("body")))
    )
    folder = resolve_incremental_folder(spark, target)

    def append_deliveries(name: str, deliveries_df: DataFrame) -> DataFrame:
        table = RangeTable(spark, f"{folder}/{name}", ["delivery_id"])
        table.append_new(deliveries_df)
        return table.read()

    accepted_df = append_deliveries(
        "webhook_payments", webhooks.get_accepted_deliveries(validated_df)
    )
    rejected_df = append_deliveries(
        "quarantine/payment_webhooks", webhooks.get_rejected_deliveries(validated_df)
    )
    payload_columns = accepted_df.drop("delivery_id", "received_at").columns
    ingested_df = union_by_name(
        [accepted_df.withColumn("verdict", F.lit(webhooks.ACCEPTED)), rejected_df]
    )
    return ingested_df.select("delivery_id", "verdict", *payload_columns)
