"""Skew-tolerant ordered window functions.

A standard window sorts each group in a single task. Here, groups with hot keys are instead range-partitioned
by their sort order. The window is evaluated per range, and one summary row per range propagates values across
range boundaries. The result is identical to that of a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyward.functions.joins import find_hot_keys
from tallyward.functions.money import or_zero
from tallyward.sources.workspace import materialise


class OrderedGroups:
    """Windows partitioned by `keys` and sorted ascending by `order_by`, which must be unique within each group.

    Hot keys are detected once, from `like`: either the input itself or a cheaper DataFrame with the same keys.
    """

    def __init__(
        self, keys: Sequence[str], order_by: Sequence[Column | str], like: DataFrame
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        self._hot = find_hot_keys(like, F.xxhash64(*keys))

    def with_next(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the next row's `value`, or null for the last row of a group."""
        return self._with_neighbour(df, value, output_col, F.lead, F.min_by)

    def with_previous(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the previous row's `value`, or null for the first row of a group."""
        return self._with_neighbour(df, value, output_col, F.lag, F.max_by)

    def with_running_total(
        self, df: DataFrame, amount: Column, output_col: str
    ) -> DataFrame:
        """Add the cumulative sum of `amount` through the current row, treating nulls as 0."""

        def cumulative_sum(value: Column, window: WindowSpec, frame_end: int) -> Column:
            return or_zero(
                F.sum(value).over(
                    window.rowsBetween(Window.unboundedPreceding, frame_end)
                )
            )

        return self._apply(
            df,
            output_col,
            within=lambda window: cumulative_sum(amount, window, Window.currentRow),
            summary=F.sum(amount),
            carry=lambda summary, window: cumulative_sum(summary, window, -1),
            complete=lambda local_value, carry_value, window: local_value + carry_value,
        )

    def _with_neighbour(
        self,
        df: DataFrame,
        value: Column,
        output_col: str,
        offset_fn: Callable,
        boundary_agg: Callable,
    ) -> DataFrame:
        def fill_boundary(
            local_value: Column, carry_value: Column, window: WindowSpec
        ) -> Column:
            is_boundary = offset_fn(F.lit(True)).over(window).isNull()
            return F.when(is_boundary, carry_value).otherwise(local_value)

        return self._apply(
            df,
            output_col,
            within=lambda window: offset_fn(value).over(window),
            summary=boundary_agg(value, F.struct(*self._order)),
            carry=lambda summary, window: offset_fn(summary).over(window),
            complete=fill_boundary,
        )

    def _apply(
        self,
        df: DataFrame,
        output_col: str,
        within: Callable[[WindowSpec], Column],
        summary: Column,
        carry: Callable[[Column, WindowSpec], Column],
        complete: Callable[[Column, Column, WindowSpec], Column],
    ) -> DataFrame:
        """Apply the window function `within`. For hot keys, `summary` aggregates each range, `carry` computes the
        value a range needs from the other ranges, and `complete` combines that value with the range's local result.
        """
        group_window = Window.partitionBy(*self._keys).orderBy(*self._order)
        if self._hot is None:
            return df.withColumn(output_col, within(group_window))

        # Range bounds are resampled on every evaluation, so materialise the partitioned rows before reading them twice.
        partitioned = df.filter(self._hot).repartitionByRange(*self._keys, *self._order)
        range_id = F.struct(
            F.struct(*self._keys).alias("group"), F.spark_partition_id().alias("number")
        )
        partitioned = materialise(partitioned.withColumn("_range", range_id))

        # Summaries have at most one row per shuffle partition plus one per hot key, regardless of group size.
        summary_window = Window.partitionBy("_range.group").orderBy("_range.number")
        summaries = partitioned.groupBy("_range").agg(summary.alias("_summary"))
        carry_values = summaries.select(
            "_range", carry(F.col("_summary"), summary_window).alias("_carried")
        )

        range_window = Window.partitionBy("_range").orderBy(*self._order)
        hot_result = partitioned.join(F.broadcast(carry_values), "_range").select(
            *df.columns,
            complete(within(range_window), F.col("_carried"), range_window).alias(
                output_col
            ),
        )
        return (
            df.filter(~self._hot)
            .withColumn(output_col, within(group_window))
            .unionByName(hot_result)
        )
