"""Scratch storage for intermediate results, in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyward.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder on shared storage that is deleted when the application exits."""
    path = f"{_get_shared_folder(spark)}/tallyward-{uuid4().hex}"
    Location(spark, path).create_temporary_folder()
    return path


def resolve_target_folder(spark: SparkSession, target: str | None) -> str:
    """Return a job's output folder: `target` if given, otherwise a scratch folder for a trial run."""
    return target or create_scratch_folder(spark)


def materialise(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives later joins accurate size statistics.
    """
    return _materialise_to_parquet(
        rows, f"{create_scratch_folder(rows.sparkSession)}/rows"
    )


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialise` whose intermediate tables are deleted when the context exits."""
    folder = create_scratch_folder(spark)
    try:
        yield lambda rows: _materialise_to_parquet(rows, f"{folder}/{uuid4().hex}")
    finally:
        Location(spark, folder).remove()


def _materialise_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed.

    The cache is populated eagerly so that joins are planned with its actual size.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
