"""Shared storage layout, sources and query execution for streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyward.session import session_settings
from tallyward.sources.feeds import stream_feed
from tallyward.sources.partitioned import RangeTable
from tallyward.sources.sinks import resolve_incremental_folder
from tallyward.sources.tables import Table
from tallyward.sources.workspace import is_local_mode

_PARTITIONS = "spark.sql.shuffle.partitions"
_POLL_SECONDS = 1


class StreamJob:
    """A streaming job that stores its tables and checkpoints under `<target>/<name>`."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        source: str,
        target: str | None,
        files_per_batch: int | None,
        interval: str | None,
        state_partitions: int | None = None,
    ):
        self.spark = spark
        self.folder = f"{resolve_incremental_folder(spark, target)}/{name}"
        self._source = source
        self._state_partitions = state_partitions
        self._files_per_batch = files_per_batch
        self._trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )

    def feed(self, name: str) -> DataFrame:
        """Read a raw feed as a streaming DataFrame."""
        return stream_feed(self.spark, self._source, name, self._files_per_batch)

    def table(self, name: str, initial: DataFrame) -> Table:
        """Return a table for each batch to overwrite. Reads return `initial` until the first write."""
        return Table(self.spark, f"{self.folder}/{name}", initial)

    def range_table(
        self, name: str, key: Sequence[str], like: DataFrame, skewed: bool = False
    ) -> RangeTable:
        """Return a range-partitioned table for appends and upserts, initially empty, with the schema of `like`."""
        return RangeTable(self.spark, f"{self.folder}/{name}", key, like, skewed)

    def run(self, **writers: DataStreamWriter) -> None:
        """Run the named queries until all have terminated. If one fails, the others are stopped."""
        with ExitStack() as stack:
            queries = []
            # A query copies the session config on start, so the caller's settings can be restored immediately.
            with session_settings(self.spark, self._state_settings()):
                for name, writer in writers.items():
                    checkpoint = f"{self.folder}/_checkpoints/{name}"
                    queries.append(
                        writer.trigger(**self._trigger).start(
                            checkpointLocation=checkpoint
                        )
                    )
                    stack.callback(queries[-1].stop)
            while queries:
                queries = [
                    query
                    for query in queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]

    def _state_settings(self) -> dict[str, str]:
        """Return state store defaults for unset session configs. The state partition count is fixed at first start."""
        defaults = {
            "spark.sql.streaming.stateStore.providerClass": (
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
            ),
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        }
        # A cluster may start with very few executors, so default parallelism is only reliable in local mode.
        if is_local_mode(self.spark):
            defaults[_PARTITIONS] = str(self.spark.sparkContext.defaultParallelism)
        settings = {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }
        return settings | (
            {_PARTITIONS: str(self._state_partitions)} if self._state_partitions else {}
        )
