"""Sinks that publish a result as a view or a table. A target is a folder path or `catalog:<database>`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyward.sources.catalog import (
    ensure_database_folder,
    parse_database_name,
    qualify_name,
    register_table,
)
from tallyward.sources.tables import Table
from tallyward.sources.workspace import resolve_target_folder


def sink_view(df: DataFrame, name: str) -> DataFrame:
    """Register the DataFrame as a temporary view. It is not materialized and is recomputed on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def sink_table(
    df: DataFrame,
    name: str,
    target: str | None = None,
    verify: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Overwrite the table `name` in `target` and return it. Its contents do not change until the next write.

    `verify` runs on the written rows before they are visible to readers. If it raises, the table is left unchanged.
    """
    spark = df.sparkSession
    database = parse_database_name(target)
    table = Table(
        spark,
        f"{ensure_database_folder(spark, database) if database else resolve_target_folder(spark, target)}/{name}",
    )
    stored_df = table.replace(df, verify)
    if database:
        register_table(
            spark, qualify_name(database, name), stored_df.schema, *table.folders()
        )
    return stored_df


def read_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read the current version of any table that a job wrote to `target`."""
    database = parse_database_name(target)
    return (
        spark.table(qualify_name(database, name))
        if database
        else Table(spark, f"{target}/{name}").read()
    )


def resolve_incremental_folder(spark: SparkSession, target: str | None) -> str:
    """Resolve an incremental job's output folder. Rejects catalog targets, which cannot track incremental writes."""
    if parse_database_name(target):
        raise ValueError(
            "Incremental and streaming jobs need a folder as their target."
        )
    return resolve_target_folder(spark, target)
