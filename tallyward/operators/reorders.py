"""Trace orders with failed payments through the customer's subsequent reorders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.frames import union_by_name
from tallyward.operators.payments import (
    ALL_FAILED,
    FIRST_TIME,
    RECOVERED,
    with_attempts,
)
from tallyward.operators.sequences import OrderedGroups
from tallyward.sources.workspace import interim_tables, materialise

REORDER_WINDOW_HOURS = 168

_REORDER_MATCH_KEYS = ("customer_id", "currency", "order_amount")


def _build_successor_links(
    orders: DataFrame, payments: DataFrame, window_hours: float
) -> DataFrame:
    """Link each all-failed order to its successor, or to itself if it has none. `onward` marks unresolved chains."""
    outcomes = with_attempts(orders, payments).select(
        "order_id", "ordered_at", "attempt_outcome", *_REORDER_MATCH_KEYS
    )
    reorder_groups = OrderedGroups(
        _REORDER_MATCH_KEYS, ["ordered_at", "order_id"], like=orders
    )
    with_next_order = reorder_groups.with_next(
        outcomes, F.struct("order_id", "ordered_at", "attempt_outcome"), "next"
    )

    is_reorder = F.col("next.ordered_at") <= F.col("ordered_at") + F.lit(
        timedelta(hours=window_hours)
    )
    for key in _REORDER_MATCH_KEYS:
        is_reorder &= F.col(key).isNotNull()
    successor = F.when(is_reorder, F.col("next"))
    return with_next_order.filter(F.col("attempt_outcome") == ALL_FAILED).select(
        "order_id",
        F.coalesce(successor["order_id"], "order_id").alias("final_order_id"),
        successor.isNotNull().cast("bigint").alias("hops"),
        F.coalesce(successor["attempt_outcome"], "attempt_outcome").alias(
            "final_outcome"
        ),
        successor["attempt_outcome"].eqNullSafe(ALL_FAILED).alias("onward"),
    )


def reorder_chains(
    orders: DataFrame, payments: DataFrame, window_hours: float = REORDER_WINDOW_HOURS
) -> DataFrame:
    """For each all-failed order, return the last order in its reorder chain and whether that order was paid.

    An order's successor is the customer's next order of the same amount and currency within the window. Chains
    of any length are resolved by pointer doubling: each iteration replaces an order's target with that target's
    own target, so a chain of n orders takes log n iterations. No two unresolved orders share a target, so the
    joins are never skewed.
    """
    with interim_tables(orders.sparkSession) as checkpoint:
        links = checkpoint(_build_successor_links(orders, payments, window_hours))
        resolved = [links.filter(~F.col("onward"))]
        while not (unresolved := links.filter("onward")).isEmpty():
            targets = union_by_name([*resolved, unresolved]).withColumnRenamed(
                "order_id", "via"
            )
            sources = unresolved.select(
                "order_id",
                F.col("final_order_id").alias("via"),
                F.col("hops").alias("so_far"),
            )
            extended_links = sources.join(targets, "via").withColumn(
                "hops", F.col("so_far") + F.col("hops")
            )
            links = checkpoint(extended_links.select(*links.columns))
            resolved.append(links.filter(~F.col("onward")))
        chains = materialise(union_by_name(resolved).drop("onward"))
    return chains.withColumn(
        "recovered", F.col("final_outcome").isin(FIRST_TIME, RECOVERED)
    )
