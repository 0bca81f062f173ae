"""Revenue bridge that reconciles the gateway total to defensible revenue.

The first two steps are computed from payments and the rest from orders. Defensible revenue is aggregated
independently rather than derived from the preceding steps, so an unbalanced bridge indicates a defect.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.frames import explode_records, alias_columns, union_by_name
from tallyward.functions.joins import join_orders
from tallyward.functions.money import cast_to_total_type, or_zero, total, total_or_zero
from tallyward.operators.ledger import is_charged
from tallyward.operators.payments import first_settlement_value, succeeded
from tallyward.operators.policy import (
    CANCELLED_BUT_CHARGED,
    CHARGED_NOT_SHIPPED,
    PLACED_BUT_CHARGED,
    Policy,
    is_recognisable,
    get_withheld_categories,
)

# Steps referenced by other reports.
GATEWAY_STEP = 1
DEFENSIBLE_STEP = 7
NET_OF_FEES_STEP = 9

# Line item labels, keyed by step.
LINE_ITEMS = {
    1: "Gateway total: all successful payments",
    2: "Less: duplicate payment webhooks",
    3: "Less: cancelled orders that were charged",
    4: "Less: placed orders that were charged",
    5: "Less: charged, no shipping evidence",
    6: "Less: refunds on recognised orders",
    7: "Defensible revenue (mixed currency)",
    8: "Less: payment processing fees on recognised revenue",
    9: "Revenue net of payment processing costs",
    10: "Memo: fees paid on revenue that was not recognised (sunk)",
}

# Revenue categories for steps 3 to 5, mapped to their total column names.
_STANDARD_DEDUCTIONS = {
    CANCELLED_BUT_CHARGED: "cancelled_but_charged",
    PLACED_BUT_CHARGED: "placed_but_charged",
    CHARGED_NOT_SHIPPED: "no_shipping_evidence",
}


def _total_column_name(category: str) -> str:
    return _STANDARD_DEDUCTIONS.get(category, f"withheld_{category.encode().hex()}")


def further_deductions(policy: Policy) -> list[str]:
    """Return the categories under which the policy can withhold revenue, excluding the three standard ones."""
    paid_rules = [
        rule
        for rule in policy
        if isinstance(rule.test, Column) or rule.test != "no_payment"
    ]
    return [
        category
        for category in get_withheld_categories(paid_rules)
        if category not in _STANDARD_DEDUCTIONS
    ]


def category_amounts(withheld_categories: Sequence[str]) -> dict[str, Column]:
    """Return expressions for a revenue category's contribution to each bridge total, null where not applicable."""
    category = F.col("revenue_category")
    payment_amount = F.col("payment_amount")
    fee = F.col("gateway_fee")
    return {
        **{
            _total_column_name(name): F.when(category == name, payment_amount)
            for name in (*_STANDARD_DEDUCTIONS, *withheld_categories)
        },
        "refunds": F.when(is_recognisable() & is_charged(), F.col("refund_amount")),
        "defensible_revenue": F.col("recognised_revenue"),
        "fees_recognised": F.when(is_recognisable(), fee),
        "fees_sunk": F.when(~is_recognisable(), fee),
    }


def _sum_columns(names: Iterable[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _aggregate_by_category(revenue: DataFrame, *group_cols: str) -> DataFrame:
    return revenue.groupBy(*group_cols, "revenue_category").agg(
        F.count("*").alias("rows"),
        F.sum(F.when(is_charged(), F.col("refund_amount"))).alias("refund_amount"),
        *_sum_columns(["payment_amount", "gateway_fee", "recognised_revenue"]),
    )


def _with_gateway_total(
    partial_totals: Iterable[DataFrame], payments: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    gateway_totals = (
        payments.filter(succeeded())
        .groupBy(*group_cols)
        .agg(F.sum("payment_amount").alias("gateway_total"))
    )
    combined = union_by_name([gateway_totals, *partial_totals])
    return combined.groupBy(*group_cols).agg(
        *_sum_columns(name for name in combined.columns if name not in group_cols)
    )


def compute_bridge_totals(
    revenue: DataFrame,
    payments: DataFrame,
    settled: DataFrame,
    withheld_categories: Sequence[str],
    *group_cols: str,
) -> DataFrame:
    """Compute bridge totals from materialised models by aggregating each separately and unioning the results."""
    settlement_totals = settled.groupBy(*group_cols).agg(
        F.sum("payment_amount").alias("settled_total"),
        F.count("*").alias("settlements"),
    )
    amounts = alias_columns(
        {"ledger_rows": F.col("rows")} | category_amounts(withheld_categories)
    )
    return _with_gateway_total(
        [
            settlement_totals,
            _aggregate_by_category(revenue, *group_cols).select(*group_cols, *amounts),
        ],
        payments,
        group_cols,
    )


def compute_single_pass_totals(
    classified: DataFrame,
    payments: DataFrame,
    withheld_categories: Sequence[str],
    by_currency: bool,
) -> DataFrame:
    """Compute bridge totals from classified `build_ledger_with_orphans` rows, deduplicating payments only once."""
    group_cols = ["currency"] if by_currency else []
    category_totals = _aggregate_by_category(
        classified,
        "in_ledger",
        "is_settlement",
        *group_cols,
        *(f"payment_{name}" for name in group_cols),
    )
    ledger_metrics = {"ledger_rows": F.col("rows")} | category_amounts(
        withheld_categories
    )
    settlement_metrics = {
        "settled_total": F.col("payment_amount"),
        "settlements": F.col("rows"),
    }
    # Count each group once per side it belongs to (ledger or settlement), using that side's currency.
    is_ledger_side = F.col("ledger_side")
    side_totals = category_totals.withColumn(
        "ledger_side", F.explode(F.lit([True, False]))
    )
    side_totals = side_totals.filter(
        F.when(is_ledger_side, F.col("in_ledger")).otherwise(F.col("is_settlement"))
    ).select(
        *(
            F.when(is_ledger_side, F.col(name))
            .otherwise(F.col(f"payment_{name}"))
            .alias(name)
            for name in group_cols
        ),
        *(
            F.when(is_ledger_side, metric).alias(name)
            for name, metric in ledger_metrics.items()
        ),
        *(
            F.when(~is_ledger_side, metric).alias(name)
            for name, metric in settlement_metrics.items()
        ),
    )
    return _with_gateway_total([side_totals], payments, group_cols)


def sum_across_currencies(totals: DataFrame) -> DataFrame:
    """Sum per-currency totals without currency conversion."""
    return totals.agg(*_sum_columns(totals.drop("currency").columns))


def _duplicate_adjustment() -> Column:
    return F.col("settled_total") - F.col("gateway_total")


def _closing_steps(get_total: Callable[[str], Column]) -> dict[int, Column]:
    defensible_revenue = get_total("defensible_revenue")
    fees = get_total("fees_recognised")
    return {
        6: -get_total("refunds"),
        7: defensible_revenue,
        8: -fees,
        9: defensible_revenue - fees,
        10: -get_total("fees_sunk"),
    }


def build_bridge_lines(totals: DataFrame, policy: Policy) -> DataFrame:
    """Unpivot one row of totals into ten line items, plus a step 5 line per category from `further_deductions`.

    Currencies are summed without conversion; see `build_currency_lines` for per-currency amounts.
    """

    def get_ledger_total(name: str) -> Column:
        return F.when(F.col("ledger_rows") > 0, or_zero(cast_to_total_type(name)))

    deductions = {
        step: -get_ledger_total(name)
        for step, name in enumerate(_STANDARD_DEDUCTIONS.values(), start=3)
    }
    steps = (
        {1: F.col("gateway_total"), 2: _duplicate_adjustment()}
        | deductions
        | _closing_steps(get_ledger_total)
    )
    lines = [(step, LINE_ITEMS[step], amount) for step, amount in steps.items()]
    lines[5:5] = [
        (5, f"Less: {name}", -get_ledger_total(_total_column_name(name)))
        for name in further_deductions(policy)
    ]
    return totals.select(
        explode_records(
            {"step": step, "line_item": label, "amount": cast_to_total_type(amount)}
            for step, label, amount in lines
        )
    )


def build_category_lines(
    totals: DataFrame, withheld_categories: Sequence[str]
) -> DataFrame:
    """Build the bridge with one step 3 line per withheld category instead of steps 3 to 5. Null amounts become 0."""

    def get_total(name: str) -> Column:
        return or_zero(cast_to_total_type(name))

    steps = {
        1: get_total("gateway_total"),
        2: get_total("settled_total") - get_total("gateway_total"),
    } | _closing_steps(get_total)
    lines = [
        (step, LINE_ITEMS[step], F.lit(None).cast("string"), amount)
        for step, amount in steps.items()
    ]
    lines[2:2] = [
        (3, f"Less: {name}", name, -get_total(_total_column_name(name)))
        for name in withheld_categories
    ]
    return totals.select(
        explode_records(
            {
                "step": step,
                "line_item": label,
                "revenue_category": category,
                "amount": cast_to_total_type(amount),
            }
            for step, label, category, amount in lines
        )
    )


def step_amount(step: int) -> Column:
    """Return an aggregate expression for the total amount of one bridge step."""
    return total("amount", where=F.col("step") == step)


def build_currency_lines(totals: DataFrame, policy: Policy) -> DataFrame:
    """Build the bridge up to defensible revenue, with one row per currency that has both settlements and orders.

    The gateway total and duplicates use the payment currency; all other amounts use the order currency. If the
    policy has extra deductions, a final `further_deductions` column maps each category to its amount.
    """
    amounts = {
        "gateway_total": F.col("gateway_total"),
        "duplicate_webhooks": _duplicate_adjustment(),
        **{
            name: -or_zero(name) for name in (*_STANDARD_DEDUCTIONS.values(), "refunds")
        },
        "defensible_revenue": F.col("defensible_revenue"),
        "overstatement": F.col("gateway_total")
        - cast_to_total_type("defensible_revenue"),
    }
    columns = [
        cast_to_total_type(amount).alias(name) for name, amount in amounts.items()
    ]
    if extra_deductions := further_deductions(policy):
        withheld_amounts = F.array(
            *(
                cast_to_total_type(-or_zero(_total_column_name(name)))
                for name in extra_deductions
            )
        )
        columns.append(
            F.map_from_arrays(F.lit(extra_deductions), withheld_amounts).alias(
                "further_deductions"
            )
        )
    has_settlements_and_orders = (
        F.col("currency").isNotNull()
        & (F.col("settlements") > 0)
        & (F.col("ledger_rows") > 0)
    )
    return totals.filter(has_settlements_and_orders).select("currency", *columns)


def bridge_by_order(revenue: DataFrame, payments: DataFrame) -> DataFrame:
    """Build the bridge for each settled order, including any unreconciled amount and its cause."""
    payment_totals = (
        payments.filter(succeeded())
        .groupBy("order_id")
        .agg(
            total_or_zero("payment_amount").alias("gateway_total"),
            or_zero(first_settlement_value("payment_amount")).alias("settled_total"),
        )
    )
    ledger_totals = revenue.groupBy("order_id").agg(
        F.count("*").alias("ledger_rows"),
        total("payment_amount", where=~is_recognisable()).alias("written_off"),
        total("refund_amount", where=is_recognisable()).alias("refunded"),
        total("recognised_revenue").alias("recognised"),
    )
    written_off, refunded, recognised = map(
        or_zero, ("written_off", "refunded", "recognised")
    )
    ledger_rows = F.col("ledger_rows")
    return join_orders(payment_totals, ledger_totals).select(
        "order_id",
        "gateway_total",
        cast_to_total_type(_duplicate_adjustment()).alias("duplicate_webhooks"),
        (-written_off).alias("not_recognised"),
        (-refunded).alias("refunds"),
        recognised.alias("defensible_revenue"),
        cast_to_total_type(
            F.col("settled_total") - written_off - refunded - recognised
        ).alias("unexplained"),
        F.when(ledger_rows.isNull(), "no_order")
        .when(ledger_rows > 1, "several_shipments")
        .alias("cause"),
    )
