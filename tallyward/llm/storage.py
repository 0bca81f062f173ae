"""Materialise intermediate results of the corpus operators on shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyward.session import session_settings
from tallyward.sources.workspace import interim_tables, materialise

Store = Callable[[DataFrame], DataFrame]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Clean up shuffle files once a step is materialised: they are never read again and can be as large as the corpus.
_STEP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a size. Results are unaffected.

    Several copies of each batch are held outside the executor's heap. The setting is left on the session because
    Spark reads it when the DataFrame is evaluated, which happens after the operator has returned.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "2m")


def store(rows: DataFrame) -> DataFrame:
    """Materialise the DataFrame and retain it until the application ends."""
    with session_settings(rows.sparkSession, _STEP_SETTINGS):
        return materialise(rows)


@contextmanager
def interim(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `store` whose tables are deleted when the context exits."""
    with session_settings(spark, _STEP_SETTINGS), interim_tables(spark) as checkpoint:
        yield checkpoint
