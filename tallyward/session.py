"""SparkSession setup for the CLI, and helpers for running jobs on any session."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
T = TypeVar("T")

# Performance tuning only; none of these settings affects results.
RECOMMENDED_SETTINGS = {
    # Recording the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The reports share most of their generated code, but it far exceeds the default cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Scheduled jobs run unattended and do not need the Spark UI; the event log has the same metrics.
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "tallyward",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the one set at submission."""
    builder = SparkSession.builder.appName(name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder if master is None else builder.master(master)).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Mapping[K, Callable[[], T]]
) -> dict[K, T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    All actions run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
