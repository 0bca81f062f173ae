"""Parquet tables with atomic writes.

Spark's overwrite mode deletes the old data before the new data is written, so a job that fails in between loses
it. Here each write goes to a new folder and is committed by a versioned manifest that lists the table's folders.
Those folders contain exactly the current rows, as plain Parquet.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from itertools import chain
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyward.sources.files import Location

PartitionFolders = dict[str, list[str]]


class Version(NamedTuple):
    """The manifest of one table version: its folders by partition and any metadata supplied by the writer."""

    number: int = 0
    schema: dict | None = None
    folders: PartitionFolders = {}
    note: Any = None
    ids_per_range: int | None = None


class Table:
    """A table that is fully overwritten on each write. Reads return `initial`, if given, until the first write."""

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ):
        self.spark = spark
        self.path = path
        self._initial = initial
        self._own: set[str] = set()

    def exists(self) -> bool:
        return self._latest().number > 0

    def note(self) -> Any:
        """Return the JSON metadata committed with the last overwrite."""
        return self._latest().note

    def folders(self) -> list[str]:
        """Return the current version's data folders, usable by any Parquet reader. All others are superseded."""
        return [
            f"{self.path}/{folder}"
            for folder in chain(*self._latest().folders.values())
        ]

    def read(self) -> DataFrame:
        """Return a snapshot of the current version; later writes do not affect it."""
        version = self._latest()
        return self._scan(version, version.folders)

    def replace(
        self,
        df: DataFrame,
        verify: Callable[[DataFrame], None] | None = None,
        note: Any = None,
    ) -> DataFrame:
        """Atomically overwrite the table with `df` and return the stored rows.

        `verify` is called on the staged data before the commit. If it raises, the table is left unchanged.
        """
        previous = self._latest()
        version = self._stage(df, previous)._replace(note=note)
        staged_df = self._scan(version, version.folders)
        if verify is not None:
            verify(staged_df)
        self._commit(version, previous)
        return staged_df

    def _latest(self) -> Version:
        versions = [
            name
            for name in Location(self.spark, f"{self.path}/_versions").names()
            if name.isdigit()
        ]
        if not versions:
            return Version()
        return Version(
            **json.loads(
                Location(
                    self.spark, f"{self.path}/_versions/{max(versions)}/table.json"
                ).read()
            )
        )

    def _scan(self, version: Version, partitions: Iterable[str]) -> DataFrame:
        if version.schema is not None:
            folders = [
                f"{self.path}/{folder}"
                for name in partitions
                for folder in version.folders.get(name, [])
            ]
            return self.spark.read.schema(StructType.fromJson(version.schema)).parquet(
                *folders
            )
        if self._initial is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return self._initial

    def _stage(self, df: DataFrame, previous: Version) -> Version:
        """Write `df` and return an uncommitted next version that contains only its rows."""
        version = previous._replace(
            number=previous.number + 1, schema=df.schema.jsonValue()
        )
        return self._write(df, f"{version.number:010d}-{uuid4().hex[:8]}", version)

    def _write(self, df: DataFrame, folder: str, version: Version) -> Version:
        df.write.parquet(f"{self.path}/{folder}")
        self._own.add(folder)
        return version._replace(folders={"": [folder]})

    def _commit(self, version: Version, previous: Version) -> None:
        """Commit with optimistic concurrency control: the first writer to claim the next version number wins."""
        Location(self.spark, f"{self.path}/{_get_marker_path(version)}").claim(
            "table.json", json.dumps(version._asdict())
        )
        self._own.add(_get_marker_path(version))
        if self._latest().number != version.number:
            raise FileExistsError(f"Another job wrote to {self.path} at the same time.")
        # A long-running writer cleans up only its own files, retaining the previous version for in-flight readers.
        for folder in (
            self._own - _get_referenced_paths(version) - _get_referenced_paths(previous)
        ):
            Location(self.spark, f"{self.path}/{folder}").remove()
            self._own.remove(folder)


def _get_marker_path(version: Version) -> str:
    return f"_versions/{version.number:010d}"


def _get_referenced_paths(version: Version) -> set[str]:
    folders = set(chain(*version.folders.values()))
    return {
        _get_marker_path(version),
        *folders,
        *(folder.partition("/")[0] for folder in folders),
    }
