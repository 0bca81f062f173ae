"""Predict the outcomes of open orders by modelling status transitions as an absorbing Markov chain."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.money import or_zero, total_or_zero
from tallyward.operators.changes import merge_orders, build_status_periods
from tallyward.sources.workspace import interim_tables, materialise

FINAL_STATUSES = ("completed", "cancelled")


def _eliminate_states(transitions: DataFrame, seed: int) -> DataFrame:
    """Eliminate a subset of states by redistributing their incoming weight across their outgoing transitions.

    The selected states form an independent set (no two are adjacent), so none has incoming transitions afterwards.
    """

    def hash_priority(state_col: str) -> Column:
        return F.struct(
            F.xxhash64(state_col, F.lit(seed)).alias("draw"),
            F.col(state_col).alias("status"),
        )

    candidate_edges = transitions.join(
        transitions.select(F.col("to").alias("at")), "at", "left_semi"
    )
    internal_edges = candidate_edges.join(
        transitions.select(F.col("at").alias("to")), "to", "left_semi"
    )
    deferred_states = internal_edges.select(
        F.greatest(hash_priority("at"), hash_priority("to"))["status"].alias("at")
    )
    outgoing_edges = candidate_edges.join(deferred_states, "at", "left_anti")
    outgoing_edges = outgoing_edges.join(
        outgoing_edges.groupBy("at").agg(F.sum("weight").alias("total")), "at"
    ).select(
        F.col("at").alias("to"),
        F.col("to").alias("beyond"),
        (F.col("weight") / F.col("total")).alias("share"),
    )
    return (
        transitions.join(outgoing_edges, "to", "left")
        .groupBy("at", F.coalesce("beyond", "to").alias("to"))
        .agg(F.sum(F.col("weight") * F.coalesce("share", F.lit(1.0))).alias("weight"))
    )


def compute_absorption_probabilities(transitions: DataFrame) -> DataFrame:
    """Compute each status's probability of eventually reaching each final status, from transition counts.

    States are eliminated in batches until every transition leads directly to an absorbing state. Self-loops only delay
    absorption and are dropped. The result is therefore exact, and the number of iterations depends on the graph
    structure, not on the chain's convergence rate. Statuses with no path to an absorbing state are omitted.
    """
    # Wrap the status in a struct to make the join key null-safe.
    from_state, to_state = (
        F.struct(F.col(name).alias("name")) for name in ("order_status", "next_status")
    )
    transitions = transitions.select(
        from_state.alias("at"),
        to_state.alias("to"),
        F.col("moves").cast("double").alias("weight"),
    )
    with interim_tables(transitions.sparkSession) as checkpoint:
        for seed in count():
            transitions = checkpoint(
                transitions.filter((F.col("at") != F.col("to")) & (F.col("weight") > 0))
            )
            if transitions.join(
                transitions.select(F.col("at").alias("to")), "to", "left_semi"
            ).isEmpty():
                break
            transitions = _eliminate_states(transitions, seed)
        probabilities = (
            (
                or_zero(F.sum(F.when(F.col("to.name") == status, F.col("weight"))))
                / F.sum("weight")
            ).alias(f"p_{status}")
            for status in FINAL_STATUSES
        )
        return materialise(
            transitions.groupBy(F.col("at.name").alias("order_status")).agg(
                *probabilities
            )
        )


def open_order_outlook(order_versions: DataFrame) -> DataFrame:
    """Return the order count, order value, and completion and cancellation probabilities for each open status."""
    status = F.col("order_status")
    is_open = ~status.isin(*FINAL_STATUSES)
    transitions = (
        build_status_periods(order_versions)
        .filter(F.col("valid_to").isNotNull() & (status.isNull() | is_open))
        .groupBy("order_status", "next_status")
        .agg(F.count("*").alias("moves"))
    )
    open_totals = (
        merge_orders(order_versions)
        .filter(is_open)
        .groupBy("order_status")
        .agg(
            F.count("*").alias("open_orders"),
            total_or_zero("order_amount").alias("open_value"),
        )
    )
    # Clamp the two probabilities so that floating-point error cannot push their sum above 1.
    p_completed = F.least(or_zero("p_completed"), F.lit(1.0))
    return open_totals.join(
        compute_absorption_probabilities(transitions), "order_status", "left"
    ).select(
        *open_totals.columns,
        p_completed.alias("p_completed"),
        F.least(or_zero("p_cancelled"), 1 - p_completed).alias("p_cancelled"),
        (F.col("open_value").cast("double") * p_completed).alias(
            "expected_completed_value"
        ),
    )
