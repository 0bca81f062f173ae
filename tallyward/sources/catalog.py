"""Helpers for registering tables and views in the session catalog, so that they can be queried by name."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

CATALOG_PREFIX = "catalog:"


def parse_database_name(location: str | None) -> str | None:
    """Return the database name from a source or target such as `catalog:books`, or None for a folder path."""
    return (
        str(location).removeprefix(CATALOG_PREFIX)
        if str(location).startswith(CATALOG_PREFIX)
        else None
    )


def qualify_name(database: str, name: str = "") -> str:
    """Return the quoted identifier of the database, or of a relation in it. Slashes in `name` become underscores."""
    parts = [*database.split("."), name.replace("/", "_")]
    return ".".join("`{}`".format(part.replace("`", "``")) for part in parts if part)


def ensure_database_folder(spark: SparkSession, database: str) -> str:
    """Create the database if it does not exist, and return the storage location for its published tables."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {qualify_name(database)}")
    return f"{spark.catalog.getDatabase(qualify_name(database)).locationUri}/published-tables"


def register_table(
    spark: SparkSession, relation: str, schema: StructType, folder: str
) -> None:
    """Register the folder's Parquet files as a table. A compatible existing table is repointed atomically."""
    if (
        _get_table_type(spark, relation) in ("EXTERNAL", "MANAGED")
        and spark.table(relation).schema.simpleString() == schema.simpleString()
        and re.search(
            r"(?is)USING parquet(?!.*(PARTITIONED|CLUSTERED) BY)",
            _get_table_ddl(spark, relation),
        )
    ):
        spark.sql(f"ALTER TABLE {relation} SET LOCATION {to_sql_literal(folder)}")
    else:
        _drop_relation(spark, relation)
        spark.sql(
            f"CREATE TABLE {relation} ({schema.toDDL()}) USING parquet LOCATION {to_sql_literal(folder)}"
        )


def register_view(spark: SparkSession, relation: str, query: str) -> None:
    """Create or replace a persistent view, visible to every session that shares the catalog."""
    if _get_table_type(spark, relation) != "VIEW":
        _drop_relation(spark, relation)
    spark.sql(f"CREATE OR REPLACE VIEW {relation} AS {query}")


def to_sql_literal(value: str | None) -> str:
    """Return the value as an escaped Spark SQL literal."""
    return (
        "NULL" if value is None else "'{}'".format(re.sub(r"['\\{]", r"\\\g<0>", value))
    )


def _get_table_type(spark: SparkSession, relation: str) -> str | None:
    return (
        spark.catalog.getTable(relation).tableType
        if spark.catalog.tableExists(relation)
        else None
    )


def _get_table_ddl(spark: SparkSession, relation: str) -> str:
    return spark.sql(f"SHOW CREATE TABLE {relation}").first()[0]


def _drop_relation(spark: SparkSession, relation: str) -> None:
    table_type = _get_table_type(spark, relation)
    if table_type == "MANAGED":
        raise ValueError(
            f"{relation} is in the way, and dropping it would delete its files. Drop or rename it first."
        )
    if table_type is not None:
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {relation}")
