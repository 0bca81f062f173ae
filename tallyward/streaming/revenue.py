"""Streaming jobs that incrementally update revenue figures."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.frames import empty_like, alias_columns, union_by_name
from tallyward.functions.joins import skew_join_lookup
from tallyward.functions.money import cast_to_total_type, or_zero, total, total_or_zero
from tallyward.functions.times import EPOCH, timestamp_ntz_lit, month_of
from tallyward.operators.bridge import (
    build_bridge_lines,
    further_deductions,
    category_amounts,
)
from tallyward.operators.ledger import is_charged, is_refund_completed
from tallyward.operators.payments import settlement_sort_keys, succeeded
from tallyward.operators.policy import (
    STANDARD,
    Policy,
    Rule,
    require_named_rules,
    order_revenue,
)
from tallyward.operators.staging import (
    stg_orders,
    stg_payments,
    stg_refunds,
    stg_shipping,
)
from tallyward.plans.books import Books
from tallyward.sources.partitioned import RangeTable
from tallyward.sources.workspace import cached, create_scratch_folder
from tallyward.streaming.rollup import maintain_rollup
from tallyward.streaming.runner import StreamJob

# Revenue classification needs only two flags per shipment: whether it has a ship date and a delivery date.
_EVIDENCE_COMBINATIONS = tuple(product((False, True), repeat=2))


def stream_refund_matching(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Post each refund to a journal exactly once, with its sale month from a snapshot taken at job start."""
    job = StreamJob(
        "stream_refund_matching", spark, source, target, files_per_batch, interval
    )
    sale_months = Books(spark, source).sales.select(
        "order_id", month_of("paid_at").alias("sale_month")
    )
    sales_table = RangeTable(
        spark, f"{create_scratch_folder(spark)}/sales", ["order_id"]
    )
    sales_table.replace(sale_months.distinct().withColumn("recognised", F.lit(True)))
    refunds = (
        stg_refunds(job.feed("raw_refunds"))
        .filter(is_refund_completed())
        .select(
            "refund_id",
            "order_id",
            "currency",
            "refund_amount",
            month_of("refunded_at").alias("booked_month"),
        )
    )
    journal_table = job.range_table(
        "journal",
        ["refund_id"],
        like=_build_refund_postings(empty_like(refunds), sales_table.read()),
    )

    def post_refunds(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df.distinct()) as new_refunds:
            journal_table.append_new(
                _build_refund_postings(new_refunds, sales_table.lookup(new_refunds))
            )

    job.run(journal=refunds.writeStream.foreachBatch(post_refunds))
    return journal_table.read()


def _build_refund_postings(refunds: DataFrame, sales: DataFrame) -> DataFrame:
    is_same_month = F.col("booked_month") == F.col("sale_month")
    posting_type = (
        F.when(F.col("recognised").isNull(), "not_recognised")
        .when(is_same_month, "same_month")
        .when(~is_same_month, "other_month")
        .otherwise("undated")
    )
    return skew_join_lookup(refunds, sales, "order_id").select(
        *refunds.columns, "sale_month", posting_type.alias("posting")
    )


def stream_revenue_bridge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    policy: Policy = STANDARD,
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally maintain the revenue bridge from all four feeds, regardless of arrival order.

    The state tracks only whether shipment dates are present, so policies with custom conditions are rejected. The
    policy must also match the one that `target` was initialised with.
    """
    job = StreamJob(
        "stream_revenue_bridge",
        spark,
        source,
        target,
        files_per_batch,
        interval,
        state_partitions,
    )
    rules = require_named_rules(policy)
    policy_table = job.table("policy", spark.range(0))
    if not policy_table.exists():
        policy_table.replace(policy_table.read(), note=rules)
    elif rules != [Rule(*rule) for rule in policy_table.note()]:
        raise ValueError(
            f"{job.folder} was started under another policy; use a new target."
        )

    def build_report(totals: DataFrame) -> DataFrame:
        # Retracting the last settled amount leaves 0, but a sum over no amounts should be null.
        settled_total = F.when(F.col("settled_amounts") > 0, F.col("settled_total"))
        return build_bridge_lines(
            totals.withColumn("settled_total", settled_total), policy
        )

    contributions = _compute_bridge_contributions(_aggregate_order_states(job), policy)
    return maintain_rollup(
        job, contributions, key=["order_id"], by=[], present=build_report
    ).orderBy("step")


def _aggregate_order_states(job: StreamJob) -> DataFrame:
    """Build one fixed-size state row per order id. The feeds are unioned and aggregated, so none blocks another."""
    settlement = F.struct(
        F.struct(*settlement_sort_keys()), "payment_amount", "gateway_fee"
    ).alias("settlement")
    events = union_by_name(
        [
            stg_orders(job.feed("raw_orders")).select(
                "order_id", "order_status", F.lit(True).alias("is_order")
            ),
            stg_payments(job.feed("raw_payments"))
            .filter(succeeded())
            .select("order_id", settlement),
            stg_refunds(job.feed("raw_refunds"))
            .filter(is_refund_completed())
            .select("order_id", "refund_amount"),
            stg_shipping(job.feed("raw_shipping")).select(
                "order_id",
                F.col("shipped_at").isNotNull().alias("shipped"),
                F.col("delivered_at").isNotNull().alias("delivered"),
            ),
        ]
    )
    shipped = F.col("shipped")
    delivered = F.col("delivered")
    shipment_counts = (
        F.count_if((shipped == is_shipped) & (delivered == is_delivered))
        for is_shipped, is_delivered in _EVIDENCE_COMBINATIONS
    )
    return events.groupBy("order_id").agg(
        F.count("is_order").alias("orders"),
        F.max("order_status").alias("order_status"),
        total("settlement.payment_amount").alias("gateway_total"),
        F.min("settlement").alias("settlement"),
        total_or_zero("refund_amount").alias("refund_amount"),
        F.array(*shipment_counts).alias("shipments"),
    )


def _compute_bridge_contributions(order_states: DataFrame, policy: Policy) -> DataFrame:
    """Compute each order's bridge contribution: one row per shipment kind, weighted by its ledger row count."""
    counts = [F.col("shipments")[index] for index in range(len(_EVIDENCE_COMBINATIONS))]
    # An order without shipments is treated like one with a single shipment that has no dates.
    counts[0] = F.when(sum(counts) == 0, 1).otherwise(counts[0])
    # Rules only check timestamps for null, so the epoch works as a placeholder for any non-null value.
    shipment_kinds = (
        F.struct(
            (count * F.col("orders")).alias("weight"),
            F.when(F.lit(is_shipped), timestamp_ntz_lit(EPOCH)).alias("shipped_at"),
            F.when(F.lit(is_delivered), timestamp_ntz_lit(EPOCH)).alias("delivered_at"),
        )
        for count, (is_shipped, is_delivered) in zip(
            counts, _EVIDENCE_COMBINATIONS, strict=True
        )
    )
    nonempty_kinds = F.filter(F.array(*shipment_kinds), lambda kind: kind["weight"] > 0)
    ledger = order_states.select(
        "*", F.posexplode_outer(nonempty_kinds).alias("nth_kind", "kind")
    ).select("*", "kind.*", "settlement.payment_amount", "settlement.gateway_fee")
    is_first_row = or_zero("nth_kind") == 0
    weight = F.col("weight")
    amounts = {
        name: cast_to_total_type(amount * weight)
        for name, amount in category_amounts(further_deductions(policy)).items()
    }
    amounts |= {
        "ledger_rows": weight,
        "gateway_total": F.when(is_first_row, F.col("gateway_total")),
        "settled_total": cast_to_total_type(
            F.when(is_first_row, F.col("payment_amount"))
        ),
        "settled_amounts": (is_first_row & is_charged()).cast("bigint"),
    }
    return order_revenue(ledger, policy).select("order_id", *alias_columns(amounts))
