"""Measure how the lag between a sale and its refunds affects monthly revenue."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.frames import explode_records, alias_columns, union_by_name
from tallyward.functions.groups import in_bounded_tasks
from tallyward.functions.joins import join_orders
from tallyward.functions.money import (
    cast_to_total_type,
    or_zero,
    percent,
    ratio,
    total,
    total_or_zero,
)
from tallyward.functions.times import day_of, month_of, months_apart
from tallyward.operators.ledger import (
    is_charged,
    is_refund_completed,
    net_charged_amount,
)
from tallyward.operators.policy import (
    CHARGED_NOT_SHIPPED,
    RECOGNISABLE,
    Policy,
    is_recognisable,
    classify_revenue,
)


def _aggregate_daily_refunds(refunds: DataFrame) -> DataFrame:
    return (
        refunds.filter(is_refund_completed())
        .groupBy("order_id", day_of("refunded_at").alias("booked_on"))
        .agg(F.count("*").alias("refunds"), total("refund_amount").alias("refunded"))
        .withColumn(
            "nth_day",
            F.row_number().over(Window.partitionBy("order_id").orderBy("booked_on")),
        )
    )


def _sales_with_refunds(
    revenue: DataFrame, refunds: DataFrame, *by: str, stored: bool = False
) -> DataFrame:
    """Return one row per recognisable order and refund date, or a single row for an order with no refunds.

    `gross` is populated on only one row per order. `refunds` and `refunded` count each refund once per ledger
    row of the order, consistent with the ledger. Both sides are pre-aggregated by order to avoid join fan-out
    when an order has many shipments and many refunds.
    """

    def join_sales_to_refunds(
        classified: DataFrame, daily_refunds: DataFrame
    ) -> DataFrame:
        sales = (
            classified.filter(is_recognisable())
            .groupBy("order_id", month_of("paid_at").alias("sale_month"), *by)
            .agg(
                F.count("*").alias("sale_rows"), total("payment_amount").alias("gross")
            )
        )
        return join_orders(sales, daily_refunds).select(
            *by,
            "sale_month",
            "booked_on",
            F.when(or_zero("nth_day") <= 1, F.col("gross")).alias("gross"),
            or_zero(F.col("refunds") * F.col("sale_rows")).alias("refunds"),
            cast_to_total_type(F.col("refunded") * F.col("sale_rows")).alias(
                "refunded"
            ),
        )

    if stored:
        daily_refunds = in_bounded_tasks(_aggregate_daily_refunds, "order_id", refunds)
        # Extra grouping keys make each sales row wider, so assign fewer rows to each task.
        return in_bounded_tasks(
            join_sales_to_refunds,
            "order_id",
            revenue,
            daily_refunds,
            weight=2 if by else 1,
        )
    return join_sales_to_refunds(revenue, _aggregate_daily_refunds(refunds))


def revenue_by_month(
    revenue: DataFrame, refunds: DataFrame, stored: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate monthly revenue, with refunds attributed both by booking month and by sale month.

    A positive distortion means that the month was understated. Undated sales or refunds produce one row of zeros
    with a null month, which fails the quality check on that column.

    Set `stored` if both inputs are materialised, and therefore cheap to count, to run the join in tasks of bounded
    size. `by` adds grouping columns from `revenue`; use `roll_up_monthly_totals` to recover the monthly totals.
    """
    refunded = F.col("refunded")
    null_amount = cast_to_total_type(F.lit(None))
    has_refunds = F.col("refunds") > 0
    sale_entry = dict(
        month=F.col("sale_month"),
        gross=F.col("gross"),
        booked=null_amount,
        matched=refunded,
        keep=True,
    )
    refund_entry = dict(
        month=month_of("booked_on"),
        gross=null_amount,
        booked=refunded,
        matched=null_amount,
        keep=has_refunds,
    )
    entries = _sales_with_refunds(revenue, refunds, *by, stored=stored).select(
        *by, explode_records([sale_entry, refund_entry])
    )
    has_month = F.col("month").isNotNull()
    gross, booked, matched = (
        total_or_zero(name, where=has_month) for name in ("gross", "booked", "matched")
    )
    amounts = {
        "gross_revenue": gross,
        "refunds_as_booked": booked,
        "refunds_matched_to_sale": matched,
        "net_as_reported": cast_to_total_type(gross - booked),
        "net_matched": cast_to_total_type(gross - matched),
        "distortion": cast_to_total_type(booked - matched),
    }
    return entries.filter("keep").groupBy(*by, "month").agg(*alias_columns(amounts))


def roll_up_monthly_totals(subtotals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up a monthly report grouped by the `by` columns to one row per month."""
    return subtotals.groupBy("month").agg(
        *(
            total_or_zero(name).alias(name)
            for name in subtotals.drop("month", *by).columns
        )
    )


def refund_period_spill(
    revenue: DataFrame, refunds: DataFrame, period_end: date
) -> DataFrame:
    """For sales up to `period_end`, count cross-month refunds and sum the refunds booked after the period."""
    sales_refunds = _sales_with_refunds(
        revenue.filter(day_of("paid_at") <= period_end), refunds
    )
    is_cross_month = month_of("booked_on") != F.col("sale_month")
    refund_count = or_zero(F.sum("refunds"))
    cross_month_count = or_zero(F.sum(F.when(is_cross_month, F.col("refunds"))))
    return sales_refunds.filter(F.col("refunds") > 0).agg(
        refund_count.alias("refunds"),
        cross_month_count.alias("cross_month_refunds"),
        percent(cross_month_count, refund_count).alias("cross_month_pct"),
        total_or_zero("refunded", where=F.col("booked_on") > period_end).alias(
            "amount_after_period"
        ),
    )


def monthly_growth_distortion(monthly_revenue: DataFrame) -> DataFrame:
    """Compare reported and matched month-on-month growth, flagging months where they have opposite signs."""
    metrics = F.struct("net_as_reported", "net_matched", "distortion").alias("figures")
    # Emit each row for its own month and the next calendar month, so growth is null after a missing month.
    exploded = monthly_revenue.filter(F.col("month").isNotNull()).select(
        metrics,
        F.posexplode(F.array("month", F.add_months("month", 1))).alias(
            "months_later", "month"
        ),
    )
    month_pairs = exploded.groupBy("month").agg(
        F.max(F.when(F.col("months_later") == 0, F.col("figures"))).alias("now"),
        F.max(F.when(F.col("months_later") == 1, F.col("figures"))).alias("before"),
    )

    def compute_growth(name: str) -> Column:
        return ratio(
            F.col(f"now.{name}") - F.col(f"before.{name}"), F.abs(f"before.{name}")
        )

    reported_growth = compute_growth("net_as_reported")
    matched_growth = compute_growth("net_matched")
    ytd_window = Window.partitionBy(F.year("month")).orderBy("month")
    return (
        month_pairs.filter(F.col("now").isNotNull())
        .select(
            "month",
            reported_growth.alias("reported_growth"),
            matched_growth.alias("matched_growth"),
            (F.signum(reported_growth) * F.signum(matched_growth) < 0).alias(
                "direction_differs"
            ),
            cast_to_total_type(F.sum("now.distortion").over(ytd_window)).alias(
                "distortion_ytd"
            ),
        )
        .orderBy("month")
    )


def monthly_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of the monthly report and compute the change in matched net revenue."""
    combined_reports = union_by_name(
        report.withColumnsRenamed(
            {"gross_revenue": f"gross_{suffix}", "net_matched": f"net_{suffix}"}
        )
        for suffix, report in (("before", before), ("after", after))
    )
    metric_columns = ("gross_before", "gross_after", "net_before", "net_after")
    return (
        combined_reports.filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(*(total_or_zero(name).alias(name) for name in metric_columns))
        .withColumn(
            "restatement", cast_to_total_type(F.col("net_after") - F.col("net_before"))
        )
        .orderBy("month")
    )


def policy_restatement(
    ledger: DataFrame, old: Policy, new: Policy, current: DataFrame
) -> DataFrame:
    """Split the change in net revenue into policy and late-arriving data effects, by currency and payment month.

    `ledger` is the snapshot reported under the `old` policy; `current` is the latest ledger classified under `new`.
    """
    group_keys = ["currency", month_of("paid_at").alias("month")]
    before, restated = (
        F.when(classify_revenue(policy) == RECOGNISABLE, net_charged_amount())
        for policy in (old, new)
    )
    after = F.when(is_recognisable(), net_charged_amount())
    withheld = F.when(~is_recognisable(), F.col("payment_amount"))
    snapshots = union_by_name(
        [
            ledger.filter(is_charged()).select(
                *group_keys, before.alias("before"), restated.alias("adopted")
            ),
            current.filter(is_charged()).select(
                *group_keys, after.alias("after"), withheld.alias("withheld")
            ),
        ]
    )
    before, restated, after = map(total_or_zero, ("before", "adopted", "after"))
    return snapshots.groupBy("currency", "month").agg(
        before.alias("net_before"),
        cast_to_total_type(restated - before).alias("policy_effect"),
        cast_to_total_type(after - restated).alias("late_data_effect"),
        after.alias("net_after"),
        total_or_zero("withheld").alias("withheld_after"),
    )


def deferred_revenue_rollforward(revenue: DataFrame) -> DataFrame:
    """Roll forward the balance of paid but undelivered orders for every month in each currency's active range.

    This is the amount that would be deferred if revenue were recognised on delivery; `closing_unshipped` is the
    portion with no carrier dates. Cancelled and stalled orders are excluded because they are refundable, not
    deferred. Each order counts once, at its first delivery. Shipped, completed orders with no delivery timestamp
    fall back to `status_updated_at`.
    """
    completed_at = F.when(
        (F.col("order_status") == "completed") & is_recognisable(),
        F.col("status_updated_at"),
    )
    per_order = (
        revenue.filter(
            F.col("paid_at").isNotNull()
            & F.col("revenue_category").isin(RECOGNISABLE, CHARGED_NOT_SHIPPED)
        )
        .groupBy("order_id", "currency", "payment_amount", "paid_at")
        .agg(
            F.coalesce(F.min("delivered_at"), F.min(completed_at)).alias(
                "fulfilled_at"
            ),
            F.bool_or(is_recognisable()).alias("shipped"),
        )
    )
    released_at = F.when(
        F.col("fulfilled_at").isNotNull(), F.greatest("paid_at", "fulfilled_at")
    )
    entries = explode_records(
        [
            {"month": month_of("paid_at"), "is_in": True},
            {"month": month_of(released_at), "is_in": False},
        ]
    )
    monthly_totals = (
        per_order.select("currency", "payment_amount", "shipped", entries)
        .filter(F.col("month").isNotNull())
        .groupBy("currency", "month")
        .agg(
            total_or_zero("payment_amount", where=F.col("is_in")).alias("paid"),
            total_or_zero("payment_amount", where=~F.col("is_in")).alias("delivered"),
            total_or_zero("payment_amount", where=~F.col("shipped")).alias("unshipped"),
        )
    )
    running_window = Window.partitionBy("currency").orderBy("month")
    balances = monthly_totals.withColumns(
        {
            "closing": cast_to_total_type(
                F.sum(F.col("paid") - F.col("delivered")).over(running_window)
            ),
            "closing_unshipped": cast_to_total_type(
                F.sum("unshipped").over(running_window)
            ),
            "quiet_months": or_zero(
                months_apart("month", F.lead("month").over(running_window)) - 1
            ),
        }
    ).withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.col("quiet_months").cast("int")))
    )
    paid, delivered = (
        or_zero(F.when(F.col("later") == 0, F.col(name)))
        for name in ("paid", "delivered")
    )
    return balances.select(
        "currency",
        F.add_months("month", "later").alias("month"),
        cast_to_total_type(F.col("closing") - paid + delivered).alias("opening"),
        paid.alias("paid"),
        delivered.alias("delivered"),
        "closing",
        "closing_unshipped",
    )


def _aggregate_refund_cohorts(revenue: DataFrame, refunds: DataFrame) -> DataFrame:
    """Aggregate sales and refunds by currency, sale month and lag. Sales without a dated refund have a null lag."""
    sales_refunds = _sales_with_refunds(
        revenue.filter(F.col("paid_at").isNotNull()), refunds, "currency"
    )
    return sales_refunds.groupBy(
        "currency",
        "sale_month",
        months_apart("sale_month", "booked_on").alias("lag_months"),
    ).agg(
        F.sum("refunds").alias("refunds"),
        total_or_zero("refunded").alias("refunded"),
        total_or_zero("gross").alias("gross"),
    )


def refund_cohort_matrix(revenue: DataFrame, refunds: DataFrame) -> DataFrame:
    """Compute cumulative refunds by months since sale for each currency and sale-month cohort."""
    cohort_window = Window.partitionBy("currency", "sale_month")
    return (
        _aggregate_refund_cohorts(revenue, refunds)
        .withColumn(
            "gross_revenue", cast_to_total_type(F.sum("gross").over(cohort_window))
        )
        .filter(F.col("lag_months").isNotNull())
        .select(
            "currency",
            "sale_month",
            "lag_months",
            "refunds",
            "refunded",
            cast_to_total_type(
                F.sum("refunded").over(cohort_window.orderBy("lag_months"))
            ).alias("cumulative_refunded"),
            "gross_revenue",
        )
        .withColumn("cumulative_rate", ratio("cumulative_refunded", "gross_revenue"))
    )


def refund_reserve(
    revenue: DataFrame, refunds: DataFrame, closing_month: date
) -> DataFrame:
    """Estimate future refunds on each month's sales using the additive loss-development method.

    The rate for lag k is refunds at that lag divided by sales, across the cohorts old enough to have reached it.
    A cohort's reserve is its sales times the sum of the rates for its remaining lags. `refunded_later` reports
    actual refunds after the close and is never used in the estimate.
    """
    cutoff_month = F.lit(closing_month)
    cohorts = _aggregate_refund_cohorts(
        revenue.filter(month_of("paid_at") <= cutoff_month), refunds
    )
    age = months_apart("sale_month", cutoff_month)
    lag = F.col("lag_months")
    refunded = F.col("refunded")

    # Age and lag share the `months` grouping key: cohort totals are keyed by age, and observed refunds by lag.
    exploded = cohorts.select(
        "*",
        age.alias("age"),
        explode_records([{"months": age, "own": True}, {"months": lag, "own": False}]),
    ).filter(F.col("own") | lag.between(1, F.col("age")))
    is_cohort_row = F.col("own")
    development_totals = exploded.groupBy("currency", "months").agg(
        F.max(F.when(is_cohort_row, F.col("sale_month"))).alias("sale_month"),
        total_or_zero("gross", where=is_cohort_row).alias("gross_revenue"),
        total_or_zero(refunded, where=is_cohort_row & (lag <= F.col("age"))).alias(
            "refunded_to_date"
        ),
        total_or_zero(refunded, where=is_cohort_row & (lag > F.col("age"))).alias(
            "refunded_later"
        ),
        total_or_zero(refunded, where=~is_cohort_row).alias("refunded_at_lag"),
    )

    age_desc_window = Window.partitionBy("currency").orderBy(F.desc("months"))
    rate = or_zero(
        ratio("refunded_at_lag", F.sum("gross_revenue").over(age_desc_window))
    )
    remaining_rate = or_zero(
        F.sum("rate").over(age_desc_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    return (
        development_totals.withColumn("rate", rate)
        .withColumn("reserve", F.col("gross_revenue").cast("double") * remaining_rate)
        .filter(F.col("sale_month").isNotNull())
        .select(
            "currency",
            "sale_month",
            "gross_revenue",
            "refunded_to_date",
            "reserve",
            "refunded_later",
        )
    )
