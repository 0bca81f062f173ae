"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.joins import skew_join_lookup
from tallyward.functions.money import total_or_zero
from tallyward.functions.times import hour_of, whole_hours_between
from tallyward.operators.bridge import DEFENSIBLE_STEP, step_amount

BALANCE_TOLERANCE = Decimal("0.01")


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n_records"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate values with their row counts. Nulls are ignored."""
    return _value_counts(df.filter(F.col(column).isNotNull()), column).filter(
        F.col("n_records") > 1
    )


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return each row once per null value in `columns`, with the failing column in `column_name`."""
    null_columns = F.array_compact(
        F.array(*(F.when(F.col(name).isNull(), name) for name in columns))
    )
    invalid_rows = df.filter(reduce(or_, (F.col(name).isNull() for name in columns)))
    return invalid_rows.withColumn("column_name", F.explode(null_columns))


def is_unexpected_value(column: str, accepted_values: Sequence[str]) -> Column:
    """Return a predicate that is true for values outside `accepted_values` and null for null input."""
    return ~F.col(column).isin(*accepted_values)


def check_accepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return values outside `accepted_values` with their row counts. Nulls are ignored."""
    return _value_counts(
        df.filter(is_unexpected_value(column, accepted_values)), column
    )


def check_relationships(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return rows whose foreign key `column` has no match in `parent_column`. Nulls are ignored."""
    parent_keys = parent_df.select(F.col(parent_column).alias(column)).distinct()
    return skew_join_lookup(
        df.filter(F.col(column).isNotNull()), parent_keys, column, "left_anti"
    )


def check_bridge_balances(
    bridge: DataFrame, tolerance: Decimal = BALANCE_TOLERANCE
) -> DataFrame:
    """Return one row if defensible revenue differs from the sum of the preceding steps by more than `tolerance`."""
    totals = bridge.agg(
        total_or_zero("amount", where=F.col("step") < DEFENSIBLE_STEP).alias(
            "sum_of_steps"
        ),
        step_amount(DEFENSIBLE_STEP).alias("stated_total"),
    )
    return totals.filter(
        F.abs(F.col("sum_of_steps") - F.col("stated_total"))
        > F.lit(Decimal(str(tolerance)))
    )


def updated_before_created() -> Column:
    """Flag updates strictly earlier than order creation, which indicate clock drift or a replayed record."""
    return F.col("status_updated_at") < F.col("ordered_at")


def check_timestamp_order(orders: DataFrame) -> DataFrame:
    """Return orders updated before creation, with the number of hour boundaries between the two timestamps."""
    hours_difference = whole_hours_between(
        hour_of("ordered_at"), hour_of("status_updated_at")
    )
    return orders.filter(updated_before_created()).select(
        "order_id",
        "order_status",
        "ordered_at",
        "status_updated_at",
        hours_difference.alias("hours_difference"),
    )
