"""Source freshness checks. A stalled feed causes no model failures, so reports would otherwise go stale unnoticed."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.frames import union_by_name
from tallyward.functions.times import EPOCH, hours_between, timestamp_ntz_lit
from tallyward.operators.quality import ERROR, PASS, WARN


class FreshnessThresholds(NamedTuple):
    """Warning and error thresholds, in hours, for the age of the latest timestamp in a feed's `column`."""

    column: str
    warn_hours: float
    error_hours: float

    def status(self, gap_duration: Column) -> Column:
        """Return the freshness status for an interval without new data. A null interval is an error."""
        return (
            F.when(
                gap_duration.isNull()
                | (gap_duration > F.lit(timedelta(hours=self.error_hours))),
                ERROR,
            )
            .when(gap_duration > F.lit(timedelta(hours=self.warn_hours)), WARN)
            .otherwise(PASS)
        )


# Timestamp column and thresholds per feed. Shipping has higher thresholds, as carrier API outages drop timestamps.
FRESHNESS_THRESHOLDS: Mapping[str, FreshnessThresholds] = {
    "raw_orders": FreshnessThresholds("updated_at", 36, 48),
    "raw_payments": FreshnessThresholds("attempted_at", 36, 48),
    "raw_refunds": FreshnessThresholds("processed_at", 36, 48),
    "raw_shipping": FreshnessThresholds("shipped_at", 72, 96),
}


def _get_monitored_feeds(
    feeds: Mapping[str, DataFrame], limits: Mapping[str, FreshnessThresholds | None]
) -> list[tuple[str, DataFrame, FreshnessThresholds]]:
    monitored_feeds = [
        (name, feed, thresholds)
        for name, feed in feeds.items()
        if (thresholds := limits.get(name)) is not None
    ]
    if not monitored_feeds:
        raise ValueError(f"None of the feeds {list(feeds)} has freshness limits")
    return monitored_feeds


def source_freshness(
    feeds: Mapping[str, DataFrame],
    as_of: datetime,
    limits: Mapping[str, FreshnessThresholds | None] = FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Return the age and status of each raw feed's latest row at `as_of`. Feeds without thresholds are skipped."""
    as_of_ts = timestamp_ntz_lit(as_of)
    max_loaded_at = F.col("max_loaded_at")
    return union_by_name(
        feed.agg(F.max(thresholds.column).alias("max_loaded_at")).select(
            F.lit(name).alias("source"),
            max_loaded_at,
            hours_between(max_loaded_at, as_of_ts).alias("age_hours"),
            thresholds.status(as_of_ts - max_loaded_at).alias("status"),
        )
        for name, feed, thresholds in _get_monitored_feeds(feeds, limits)
    )


def feed_silence_gaps(
    feeds: Mapping[str, DataFrame],
    limits: Mapping[str, FreshnessThresholds | None] = FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Find all historical gaps in each raw feed that exceed its warning threshold.

    Timestamps are grouped into buckets as wide as the threshold, so no such gap fits within one bucket. Only each
    bucket's min and max can bound a gap, so the sort scales with the time range rather than the row count.
    """
    monitored_feeds = _get_monitored_feeds(feeds, limits)
    timestamps = union_by_name(
        feed.select(
            F.lit(name).alias("source"),
            F.col(thresholds.column).alias("at"),
            F.lit(
                max(timedelta(hours=thresholds.warn_hours), timedelta.resolution)
            ).alias("slot_length"),
        )
        for name, feed, thresholds in monitored_feeds
    )
    # Integer division truncates towards zero, so the bucket key also needs a pre-epoch flag.
    since_epoch = F.col("at") - timestamp_ntz_lit(EPOCH)
    bucket_key = [
        F.call_function("div", since_epoch, F.col("slot_length")),
        F.col("at") < timestamp_ntz_lit(EPOCH),
    ]
    buckets = (
        timestamps.filter(F.col("at").isNotNull())
        .groupBy("source", *bucket_key)
        .agg(F.min("at").alias("gap_end"), F.max("at").alias("last_at"))
    )
    gaps = buckets.withColumn(
        "gap_start",
        F.lag("last_at").over(Window.partitionBy("source").orderBy("gap_end")),
    )
    gap_duration = F.col("gap_end") - F.col("gap_start")
    status = F.coalesce(
        *(
            F.when(F.col("source") == name, thresholds.status(gap_duration))
            for name, _, thresholds in monitored_feeds
        )
    )
    return gaps.filter(F.col("gap_start").isNotNull() & (status != PASS)).select(
        "source",
        "gap_start",
        "gap_end",
        hours_between("gap_start", "gap_end").alias("gap_hours"),
        status.alias("status"),
    )
