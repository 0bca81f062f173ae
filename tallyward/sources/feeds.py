"""Locating, reading and loading the input feeds.

A source is one of:

* a landing folder of Parquet files or folders named `<feed>.parquet`;
* a raw area written by `load_feed`;
* `catalog:<database>`, for feeds that are tables in the session catalog.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from tallyward.functions.frames import union_by_name
from tallyward.functions.times import from_epoch_micros
from tallyward.sources.catalog import parse_database_name, qualify_name
from tallyward.sources.files import Location
from tallyward.sources.schemas import AMOUNT, ID, SCHEMAS, TIME
from tallyward.sources.sinks import sink_table
from tallyward.sources.tables import Table

# Sentinel values unlikely to occur in a feed. The default casts to strings, dates, timestamps and other numeric types.
_SENTINELS_BY_TYPE = {ID: "-9000000000000000009", AMOUNT: "-9000000000000009"}
_DEFAULT_SENTINEL = "1601"


class FeedError(ValueError):
    """Raised when an input feed is missing or fails validation."""


def _get_feed_path(source: str, feed: str) -> str:
    return f"{source}/{feed}.parquet"


def _read_stored_feed(spark: SparkSession, source: str, feed: str) -> DataFrame | None:
    """Read the feed's table if the source is a catalog database or a raw area; otherwise return None."""
    if database := parse_database_name(source):
        return spark.table(qualify_name(database, feed))
    table = Table(spark, f"{source}/{feed}")
    return table.read() if table.exists() else None


def _cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the declared columns. Timestamps become TIMESTAMP_NTZ in UTC, whatever the session time zone."""
    if rows.schema == schema:
        return rows
    timestamp_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, TimestampType)
    ]
    rows = rows.withColumns(
        {name: from_epoch_micros(F.unix_micros(name)) for name in timestamp_cols}
    )
    return rows.select(
        *(F.col(field.name).cast(field.dataType).alias(field.name) for field in schema)
    )


def read_feed(spark: SparkSession, source: str, feed: str) -> DataFrame:
    """Read the feed with its declared schema, without filtering or cleaning any rows."""
    stored_df = _read_stored_feed(spark, source, feed)
    if stored_df is not None:
        return _cast_to_schema(stored_df, SCHEMAS[feed])
    return spark.read.schema(SCHEMAS[feed]).parquet(_get_feed_path(source, feed))


def stream_feed(
    spark: SparkSession, source: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the feed as a file stream that processes each new file once."""
    path = _get_feed_path(source, feed)
    location = Location(spark, path)
    if not location.exists():
        raise FeedError(f"There is nothing to stream at {path}")
    if not location.is_folder():
        # The file stream source accepts a folder or a glob pattern, but not the path of a single file.
        path = f"{source}/{{{feed}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[feed])
    # By default Spark skips files over a week older than the newest one, but late-arriving files must be processed.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _find_missing_columns(
    spark: SparkSession, path: str, schema: StructType
) -> list[str]:
    """Return the columns missing from at least one non-empty file. The check runs on the executors.

    Spark fills a missing column with its default value and preserves real nulls. A column is therefore missing if
    its sentinel occurs more often when set as the default than when no default is set.
    """
    sentinels = {
        field.name: f"CAST('{_SENTINELS_BY_TYPE.get(field.dataType, _DEFAULT_SENTINEL)}' AS {field.dataType.simpleString()})"
        for field in schema
    }
    is_sentinel = {
        name: F.col(name) == F.expr(sentinel) for name, sentinel in sentinels.items()
    }

    def count_sentinels(read_schema: StructType) -> dict[str, int]:
        matched_df = (
            spark.read.schema(read_schema)
            .parquet(path)
            .filter(reduce(or_, is_sentinel.values()))
        )
        return (
            matched_df.agg(
                *(F.count_if(cond).alias(name) for name, cond in is_sentinel.items())
            )
            .first()
            .asDict()
        )

    default_fields = [
        StructField(name, schema[name].dataType, True, {"EXISTS_DEFAULT": expr})
        for name, expr in sentinels.items()
    ]
    counts_with_defaults = count_sentinels(StructType(default_fields))
    baseline_counts = (
        count_sentinels(schema)
        if any(counts_with_defaults.values())
        else counts_with_defaults
    )
    return [
        name
        for name in schema.names
        if counts_with_defaults[name] > baseline_counts[name]
    ]


def require_declared_columns(spark: SparkSession, source: str, feed: str) -> None:
    """Raise FeedError if any of the feed's files lacks a column, or if timestamps are stored as numbers or strings.

    Reading with the declared schema would fill a missing column with nulls, and an epoch value with no unit can be
    off by a factor of 1,000 while all row counts still match.
    """
    stored_df = _read_stored_feed(spark, source, feed)
    path = _get_feed_path(source, feed)
    source_df = (
        spark.read.option("mergeSchema", True).parquet(path)
        if stored_df is None
        else stored_df
    )
    actual_types = {field.name.lower(): field.dataType for field in source_df.schema}
    missing_cols = [name for name in SCHEMAS[feed].names if name not in actual_types]
    if missing_cols:
        raise FeedError(f"{feed} lacks the columns {', '.join(missing_cols)}")
    invalid_timestamp_cols = [
        field.name
        for field in SCHEMAS[feed]
        if field.dataType == TIME
        and not isinstance(actual_types[field.name], (TimestampNTZType, TimestampType))
    ]
    if invalid_timestamp_cols:
        raise FeedError(
            f"{feed} has times without a unit in {', '.join(invalid_timestamp_cols)}"
        )
    if stored_df is None and (
        missing_cols := _find_missing_columns(spark, path, SCHEMAS[feed])
    ):
        raise FeedError(
            f"Some files of {feed} lack the columns {', '.join(missing_cols)}"
        )


def load_feed(rows: DataFrame, feed: str, raw_area: str) -> DataFrame:
    """Overwrite the feed in the raw area and return the stored copy.

    The previous version is replaced only if the written row count matches the source row count.
    """

    def verify_row_count(stored_df: DataFrame) -> None:
        combined_df = union_by_name(
            [
                rows.select(F.lit(1).alias("sent")),
                stored_df.select(F.lit(1).alias("stored")),
            ]
        )
        source_count, stored_count = combined_df.agg(
            F.count("sent"), F.count("stored")
        ).first()
        if source_count != stored_count:
            raise FeedError(
                f"{feed}: {source_count} rows were sent but {stored_count} were stored"
            )

    return sink_table(
        _cast_to_schema(rows, SCHEMAS[feed]), feed, raw_area, verify_row_count
    )
