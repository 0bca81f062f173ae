from __future__ import annotations

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction
from math import floor

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyward.functions import times
from tallyward.functions.money import percent
from tallyward.session import session_settings, run_concurrently
from tests.compare import rows

CENTS = st.one_of(st.integers(-2000, 2000), st.integers(-(10**20), 10**20))


def exact_percent(part, whole):
    if whole == 0:
        return None
    tenths = Fraction(1000 * part, whole)
    return Decimal(
        floor(abs(tenths) + Fraction(1, 2)) * (-1 if tenths < 0 else 1)
    ).scaleb(-1)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(CENTS, CENTS), min_size=1, max_size=60))
@example([(1, 2000), (-1, 2000), (1, -2000), (10**15 - 1, 2 * 10**18), (5, 0), (0, 5)])
def test_percent_rounds_half_away_from_zero_without_double_rounding(spark, pairs):
    records = [
        {"part": Decimal(part).scaleb(-2), "whole": Decimal(whole).scaleb(-2)}
        for part, whole in pairs
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(records))
    assert rows(df.select(percent("part", "whole"))) == [
        (exact_percent(*pair),) for pair in pairs
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_functions_ignore_session_time_zone(spark, zone):
    # The start timestamp falls in New York's daylight-saving gap.
    start = times.timestamp_ntz_lit(datetime(2024, 3, 10, 2, 30))
    end = times.timestamp_ntz_lit(datetime(2024, 3, 10, 4, 29, 59, 500_000))
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        (actual,) = rows(
            spark.range(1).select(
                times.hour_of(start),
                times.week_of(start),
                times.month_label(start),
                times.seconds_between(start, end),
                times.whole_hours_between(start, end),
                times.from_epoch_micros(F.lit(1_710_037_800_000_001)),
            )
        )
    assert actual == (
        datetime(2024, 3, 10, 2),
        date(2024, 3, 4),
        "2024-03",
        Decimal("7199.5"),
        1,
        datetime(2024, 3, 10, 2, 30, 0, 1),
    )


def test_timezone_aware_datetime_is_converted_to_utc(spark):
    noon = datetime(2024, 6, 1, 12, tzinfo=UTC).astimezone(timezone(timedelta(hours=2)))
    assert rows(spark.range(1).select(times.timestamp_ntz_lit(noon))) == [
        (datetime(2024, 6, 1, 12),)
    ]


def test_settings_are_restored(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "17", "spark.tallyward.example": "set"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "17"
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
    assert spark.conf.get("spark.tallyward.example", None) is None


def test_failing_action_does_not_cancel_concurrent_actions(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            {
                "fails": lambda: 1 / 0,
                "works": lambda: counts.append(spark.range(5).count()),
            },
        )
    assert counts == [5]
