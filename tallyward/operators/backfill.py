"""Restore timestamps from an export that wrote Unix epoch values without their units."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.times import EPOCH, from_epoch_micros

TICKS_PER_SECOND = {"s": 1, "ms": 10**3, "us": 10**6, "ns": 10**9}

# Valid range for restored timestamps. Its bounds differ by far less than a factor of 1,000, so at most one unit fits.
PLAUSIBLE_FROM = datetime(2000, 1, 1)
PLAUSIBLE_UNTIL = datetime(2100, 1, 1)


def _restore_timestamp(epoch_value: Column) -> tuple[Column, Column]:
    """Return an epoch value's timestamp and inferred unit. The range is checked before scaling to avoid overflow."""
    start, end = (
        (bound - EPOCH) // timedelta(seconds=1)
        for bound in (PLAUSIBLE_FROM, PLAUSIBLE_UNTIL)
    )
    micros_per_second = TICKS_PER_SECOND["us"]
    units, micros = [], []
    for unit, ticks in TICKS_PER_SECOND.items():
        in_range = (epoch_value >= start * ticks) & (epoch_value < end * ticks)
        if ticks <= micros_per_second:
            scaled = epoch_value * (micros_per_second // ticks)
        else:
            scaled = F.call_function(
                "div", epoch_value, F.lit(ticks // micros_per_second)
            )
        units.append(F.when(in_range, unit))
        micros.append(F.when(in_range, scaled))
    return from_epoch_micros(F.coalesce(*micros)), F.coalesce(*units)


def repair_timestamp_units(export: DataFrame) -> DataFrame:
    """Drop duplicate rows from the order export and add restored timestamps, their units and a `quarantined` flag.

    The two epoch columns are handled independently because their units can differ within a row. A row is quarantined
    only if a non-null epoch value matches no unit.
    """
    created_at, created_unit = _restore_timestamp(F.col("created_epoch"))
    updated_at, updated_unit = _restore_timestamp(F.col("updated_epoch"))
    created_invalid = F.col("created_epoch").isNotNull() & created_unit.isNull()
    updated_invalid = F.col("updated_epoch").isNotNull() & updated_unit.isNull()
    return export.distinct().withColumns(
        {
            "created_at": created_at,
            "created_unit": created_unit,
            "updated_at": updated_at,
            "updated_unit": updated_unit,
            "quarantined": created_invalid | updated_invalid,
        }
    )
