"""Date and time arithmetic on timestamps without a time zone (`timestamp_ntz`).

`date_trunc`, `timestamp_diff` and `unix_timestamp` convert these values through the session time zone, which shifts
them around daylight-saving transitions. These helpers avoid that conversion, so results are time zone independent.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.functions.frames import column

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_HOUR = 3600


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal. Timezone-aware values are converted to UTC to match the feeds."""
    naive_utc = value.replace(tzinfo=None) - (value.utcoffset() or timedelta())
    return F.lit(naive_utc.isoformat()).cast("timestamp_ntz")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to `timestamp_ntz`."""
    return timestamp_ntz_lit(EPOCH) + F.lit(timedelta(microseconds=1)) * micros


def day_of(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return column(timestamp).cast("date")


def week_of(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(day_of(timestamp), "week")


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM`, or return `unknown` for null."""
    label = F.format_string("%04d-%02d", F.year(timestamp), F.month(timestamp))
    return F.when(column(timestamp).isNull(), "unknown").otherwise(label)


def hour_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(timestamp).cast("timestamp_ntz") + F.lit(timedelta(hours=1)) * F.hour(
        timestamp
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact elapsed seconds as a decimal, negative if `end` is before `start`."""
    return (column(end) - column(start)).cast("decimal(20,6)")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed hours as an unrounded double."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_HOUR


def whole_hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed hours, truncating any partial hour."""
    return (column(end) - column(start)).cast("interval hour").cast("bigint")


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
