"""Reshaping helpers that are not specific to any feed."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Alias each value with its key. Values that are not Columns are treated as literals."""
    return [F.lit(value).alias(name) for name, value in columns.items()]


def band_label(number: Column, edges: Sequence[int]) -> Column:
    """Bucket a number into a band such as `30 to 90`. Lower bounds are inclusive; null maps to `unknown`."""
    band = F.when(number.isNull(), "unknown").when(
        number < edges[0], f"under {edges[0]}"
    )
    for low, high in pairwise(edges):
        band = band.when(number < high, f"{low} to {high}")
    return band.otherwise(f"{edges[-1]} or more")


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that explodes each row into one row per record without rescanning the input."""
    return F.inline(F.array(*(F.struct(*alias_columns(record)) for record in records)))


def with_columns_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns via a generator so Spark does not inline them into downstream filters and projections."""
    return rows.select("*", explode_records([columns]))


def empty_like(rows: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the same columns as `rows`, even if `rows` is streaming."""
    columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in rows.schema
    )
    return rows.sparkSession.range(0).select(*columns).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order. Null is treated as a regular key value.

    Spark plans a rank filter as a window group limit before and after the shuffle, so each input partition emits
    at most one row per key and hot keys do not cause task skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )
