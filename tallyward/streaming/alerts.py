"""Streaming jobs that detect incorrect charges as data arrives."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.frames import empty_like, union_by_name
from tallyward.functions.joins import skew_join_lookup
from tallyward.operators.ledger import is_charged
from tallyward.operators.payments import succeeded
from tallyward.operators.staging import stg_orders, stg_payments
from tallyward.operators.webhooks import validate_deliveries
from tallyward.operators.wrong_charges import PLACED_LIMIT_HOURS
from tallyward.sources.workspace import cached
from tallyward.streaming.runner import StreamJob


def stream_cancelled_charges(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Record each successful charge on a cancelled order exactly once, regardless of arrival order.

    Both sides are buffered in stored tables. An unbounded stream-stream join would hold every payment in the
    state store, with all payments for an order in a single task.
    """
    job = StreamJob(
        "stream_cancelled_charges", spark, source, target, files_per_batch, interval
    )
    cancellations = (
        stg_orders(job.feed("raw_orders"))
        .filter(F.col("order_status") == "cancelled")
        .select(
            "order_id", "customer_id", F.col("status_updated_at").alias("cancelled_at")
        )
    )
    charges = (
        stg_payments(job.feed("raw_payments"))
        .filter(succeeded() & F.col("order_id").isNotNull())
        .select(
            "payment_id",
            "order_id",
            "payment_amount",
            "currency",
            F.col("processed_at").alias("paid_at"),
        )
    )
    cancellations_table = job.range_table(
        "cancellations", ["order_id"], like=cancellations
    )
    charges_table = job.range_table("charges", ["order_id"], like=charges, skewed=True)
    matches_table = job.range_table(
        "matches",
        ["payment_id"],
        like=_format_matches(charges.join(cancellations, "order_id")),
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # A replayed batch may append duplicates to either side; the matches are deduplicated below.
        new_cancellations = cancellations_table.append(
            batch_df.filter(F.isnull("payment_id")).select(*cancellations.columns)
        )
        buffered_charges = charges_table.lookup(new_cancellations)
        new_charges = charges_table.append(
            batch_df.filter(F.isnotnull("payment_id")).select(*charges.columns)
        )
        joined_df = skew_join_lookup(
            buffered_charges, new_cancellations, "order_id", "inner"
        ).unionByName(
            skew_join_lookup(
                new_charges,
                cancellations_table.lookup(new_charges),
                "order_id",
                "inner",
            )
        )
        with cached(_format_matches(joined_df).distinct()) as distinct_matches:
            matches_table.append_new(distinct_matches)

    job.run(
        matches=union_by_name([cancellations, charges]).writeStream.foreachBatch(
            process_batch
        )
    )
    return matches_table.read()


def _format_matches(joined_df: DataFrame) -> DataFrame:
    return joined_df.select(
        "payment_id",
        "order_id",
        "customer_id",
        "payment_amount",
        "currency",
        "paid_at",
        "cancelled_at",
        (F.col("paid_at") > F.col("cancelled_at")).alias("charged_after_cancel"),
    )


def stream_stuck_placed_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    limit_hours: float = PLACED_LIMIT_HOURS,
) -> DataFrame:
    """Maintain an alert, with its resolution time, for each charged order stuck in `placed` beyond `limit_hours`.

    Deadlines are compared with the latest status update time across all orders, so an alert fires even if its order
    has no new events. Every status change is retained, because a late one can retract or reinstate an alert. A
    micro-batch evaluates only the orders it contains and those whose deadline has not yet passed.
    """
    job = StreamJob(
        "stream_stuck_placed_alerts", spark, source, target, files_per_batch, interval
    )
    updated_at = F.col("status_updated_at")
    is_placed = F.col("order_status") == "placed"
    status_changes = (
        stg_orders(job.feed("raw_order_changes"))
        .dropna(subset=["order_id", "order_status", "status_updated_at"])
        .select(
            "order_id",
            F.when(~is_placed, updated_at).alias("moved_at"),
            F.when(is_placed, updated_at).alias("placed_at"),
            updated_at.alias("clock"),
        )
    )
    payments = (
        validate_deliveries(job.feed("payment_webhooks"))
        .filter(succeeded() & is_charged() & F.col("order_id").isNotNull())
        .select("order_id", F.col("processed_at").alias("paid_at"))
    )
    events = union_by_name([status_changes, payments])

    events_table = job.range_table("events", ["order_id"], like=events, skewed=True)
    event_time_table = job.table("clock", empty_like(events.select("clock")))
    empty_alerts = empty_like(
        _find_stuck_placed_candidates(empty_like(events), limit_hours)
    )
    pending_table = job.table("waiting", empty_alerts)
    alerts_table = job.range_table("alerts", ["order_id"], like=empty_alerts)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Replays are idempotent: events are only aggregated with min and max, and an order is removed from the
        # pending table only after its alert is committed.
        new_events = events_table.append(batch_df)
        max_event_time = event_time_table.replace(
            event_time_table.read()
            .union(new_events.select("clock"))
            .agg(F.max("clock").alias("clock"))
        )
        updated_ids = new_events.select("order_id").distinct()
        unchanged_df = pending_table.read().join(updated_ids, "order_id", "left_anti")
        is_overdue = F.col("deadline") < max_event_time.scalar()
        with cached(
            unchanged_df.unionByName(
                _find_stuck_placed_candidates(
                    events_table.lookup(updated_ids), limit_hours
                )
            )
        ) as candidates:
            alerts_table.upsert(
                candidates.filter(is_overdue), delete=alerts_table.lookup(updated_ids)
            )
            pending_table.replace(candidates.filter(~is_overdue))

    job.run(alerts=events.writeStream.foreachBatch(process_batch))
    return alerts_table.read()


def _find_stuck_placed_candidates(events: DataFrame, limit_hours: float) -> DataFrame:
    """Return paid orders not known to have left `placed` by their deadline, whether or not it has passed."""
    start_times = events.groupBy("order_id").agg(
        *(F.min(name).alias(name) for name in ("placed_at", "paid_at"))
    )
    moved_at = F.col("moved_at")
    placed_at = F.col("placed_at")
    resolved_at = F.col("resolved_at")
    deadline = placed_at + F.lit(timedelta(hours=limit_hours))
    return (
        skew_join_lookup(
            events.select("order_id", "moved_at"),
            start_times.dropna(),
            "order_id",
            "inner",
        )
        .groupBy(*start_times.columns)
        .agg(F.min(F.when(moved_at >= placed_at, moved_at)).alias("resolved_at"))
        .filter(resolved_at.isNull() | (resolved_at > deadline))
        .select(
            "order_id", placed_at, deadline.alias("deadline"), "paid_at", resolved_at
        )
    )
