"""Merge change events into stored records.

Each feed has a `*_versions` function that converts events to its table schema, and a `merge_*` function that
reduces any mix of stored rows and events to one row per key. Merged rows retain their source sequence numbers,
so merging is idempotent and independent of event batching and order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.frames import first_per_key
from tallyward.operators.sequences import OrderedGroups
from tallyward.operators.staging import stg_orders, stg_payments, stg_shipping
from tallyward.operators.webhooks import get_accepted_deliveries, validate_deliveries

_SHIPMENT_COLUMNS = (
    "order_id",
    "carrier",
    "shipping_cost",
    "shipment_status",
    "shipped_at",
    "delivered_at",
)


def _with_sequence_number(raw: DataFrame, sequence_col: str) -> DataFrame:
    """Add a null sequence column if missing, so stored rows rank below all change events by sequence number."""
    return (
        raw
        if sequence_col in raw.columns
        else raw.withColumn(sequence_col, F.lit(None).cast("bigint"))
    )


def order_versions(raw: DataFrame) -> DataFrame:
    """Stage raw orders or order change events, retaining `change_id`."""
    return stg_orders(_with_sequence_number(raw, "change_id"), "change_id")


def merge_orders(versions: DataFrame) -> DataFrame:
    """Keep each order's most recently updated version, so a replayed event never overwrites newer data."""
    newest_first = [
        F.desc_nulls_last("status_updated_at"),
        F.desc_nulls_last("change_id"),
    ]
    return first_per_key(
        versions.filter(F.col("order_id").isNotNull()), ["order_id"], newest_first
    )


def payment_versions(raw_payments: DataFrame) -> DataFrame:
    """Stage raw payment attempts with a null `delivery_id`."""
    return stg_payments(
        _with_sequence_number(raw_payments, "delivery_id"), "delivery_id"
    )


def webhook_versions(deliveries: DataFrame) -> DataFrame:
    """Convert accepted webhooks to the `payment_versions` schema, retaining `delivery_id`."""
    return get_accepted_deliveries(validate_deliveries(deliveries)).drop(
        "issuer_region", "received_at"
    )


def merge_payments(versions: DataFrame) -> DataFrame:
    """Keep the most recently delivered version of each payment attempt."""
    return first_per_key(versions, ["payment_id"], [F.desc_nulls_last("delivery_id")])


def shipment_versions(raw: DataFrame) -> DataFrame:
    """Stage raw shipments or carrier events, recording the sequence number for each non-null field."""
    staged = stg_shipping(_with_sequence_number(raw, "change_id"), "change_id")
    sequence_cols = {
        f"{column}_change_id": F.when(F.col(column).isNotNull(), F.col("change_id"))
        for column in _SHIPMENT_COLUMNS
    }
    return staged.withColumns(sequence_cols).drop("change_id")


def merge_shipments(versions: DataFrame) -> DataFrame:
    """Keep the latest value of each shipment field. Null means "not reported" and never overwrites a value."""
    latest = (
        versions.filter(F.col("shipment_id").isNotNull())
        .groupBy("shipment_id")
        .agg(
            *(
                F.max(F.struct(f"{column}_change_id", column)).alias(column)
                for column in _SHIPMENT_COLUMNS
            )
        )
    )
    return latest.select(
        "shipment_id", *(f"{column}.*" for column in _SHIPMENT_COLUMNS)
    ).select(*versions.columns)


def drop_sequence_numbers(merged: DataFrame) -> DataFrame:
    """Drop the per-field sequence numbers from merged shipments."""
    return merged.select("shipment_id", *_SHIPMENT_COLUMNS)


def build_status_periods(versions: DataFrame) -> DataFrame:
    """Build the validity periods of each order's statuses, including the next status.

    When versions share an update time, the highest `change_id` takes precedence. Consecutive versions with the
    same status are merged into one period. `valid_to` is null for the current period.
    """
    status_events = versions.select(
        "order_id",
        "order_status",
        F.col("status_updated_at").alias("valid_from"),
        "change_id",
    ).dropna(subset=["order_id", "valid_from"])
    ordered_groups = OrderedGroups(["order_id"], ["valid_from"], like=status_events)
    deduplicated = first_per_key(
        status_events, ["order_id", "valid_from"], [F.desc_nulls_last("change_id")]
    ).drop("change_id")

    # Wrap in a struct to distinguish a null status from a missing previous version.
    status = F.struct("order_status")
    period_starts = ordered_groups.with_previous(deduplicated, status, "before").filter(
        ~status.eqNullSafe(F.col("before"))
    )
    return ordered_groups.with_next(
        period_starts.drop("before"), F.struct("valid_from", "order_status"), "after"
    ).select(
        "order_id",
        "order_status",
        "valid_from",
        F.col("after.valid_from").alias("valid_to"),
        F.col("after.order_status").alias("next_status"),
    )


def order_status_history(versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 status history, one row per order and period. The order feed only holds current state."""
    return build_status_periods(versions).drop("next_status")
