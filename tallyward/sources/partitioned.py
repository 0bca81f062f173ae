"""Tables partitioned by id range, so that a batch reads and writes only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.frames import empty_like
from tallyward.functions.joins import match, split_by_bitmap_filter
from tallyward.sources.files import Location
from tallyward.sources.tables import Table, Version
from tallyward.sources.workspace import cached

# Number of consecutive ids per range. The value is fixed for a table when it is first written.
IDS_PER_RANGE_SETTING = "spark.tallyward.idsPerRange"
DEFAULT_IDS_PER_RANGE = 100_000

# Ranges map to partitions modulo this value, which bounds the number of folders however sparse the ids are.
MAX_PARTITIONS = 10_000

# Compact a partition after this many appends, so that read performance does not degrade.
APPENDS_PER_REWRITE = 32

# An upsert adds a file to each affected partition, and compacts them once they average this many files.
FILES_PER_GATHERING = 8


class RangeTable(Table):
    """A table keyed by `key` and range-partitioned by the first key column, an integer id.

    Before its first write, the table is either empty with the schema of `like`, or holds the rows of `seed`, which
    the first append or upsert writes along with its own. `skewed` indicates that an id may have any number of rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        like: DataFrame | None = None,
        skewed: bool = False,
        seed: DataFrame | None = None,
    ):
        super().__init__(spark, path, seed if like is None else empty_like(like))
        self.key = list(key)
        self._skewed = skewed
        self._has_seed = seed is not None

    def candidates(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose id may be in `keys`, using a single scan of the affected partitions.

        Cache the result and pass it as `among` to avoid another search in a lookup, append or upsert. It is valid for
        these keys or any subset of them, until the next write to the table.
        """
        version = self._latest()
        candidates_df, _ = split_by_bitmap_filter(
            self._scan(version, self._touched(keys, version)), keys, self.key[0]
        )
        return candidates_df

    def lookup(self, keys: DataFrame, among: DataFrame | None = None) -> DataFrame:
        """Semi-join the table to `keys` on the id and any other key columns present in `keys`."""
        keys = keys.select(*(name for name in self.key if name in keys.columns))
        return match(
            self.candidates(keys) if among is None else among,
            keys,
            "left_semi",
            self._skewed,
        )

    def append(self, df: DataFrame) -> DataFrame:
        """Append the rows as new files in their partitions, and read back only the appended rows."""
        previous = self._latest()
        if self._awaits_seed(previous):
            previous = self._rewrite(set(), self._initial, previous)
        if to_compact := {
            name
            for name, folders in previous.folders.items()
            if len(folders) >= APPENDS_PER_REWRITE
        }:
            previous = self._rewrite(
                to_compact, self._scan(previous, to_compact), previous
            )
        staged = self._stage(df, previous)
        updated_folders = {
            name: previous.folders.get(name, []) + folders
            for name, folders in staged.folders.items()
        }
        self._commit(
            staged._replace(folders=previous.folders | updated_folders), previous
        )
        return self._scan(staged, staged.folders)

    def append_new(self, df: DataFrame, among: DataFrame | None = None) -> None:
        """Append only the rows whose key is not already in the table, which makes the call idempotent."""
        if self._has_seed or self.exists():
            df = match(df, self.lookup(df, among).select(*self.key), "left_anti", False)
        self.append(df)

    def upsert(
        self,
        df: DataFrame,
        delete: DataFrame | None = None,
        among: DataFrame | None = None,
    ) -> None:
        """Upsert `df` by key, and delete the keys that are in `delete` but not in `df`.

        Unaffected rows in the affected partitions are copied by the tasks that read them, without a shuffle.
        """
        previous = self._latest()
        needs_seed = self._awaits_seed(previous)
        if not (previous.folders or needs_seed):
            self._rewrite(set(), df, previous)
            return
        with cached(df):
            keys = (
                df.select(*self.key)
                if delete is None
                else df.select(*self.key).union(delete.select(*self.key))
            )
            affected_partitions = self._touched(keys, previous)
            if not (affected_partitions or needs_seed):
                # An empty batch writes no rows but still commits a new version.
                self._commit(previous._replace(number=previous.number + 1), previous)
                return
            existing_df = self._scan(previous, affected_partitions)
            candidates_df, unaffected_df = split_by_bitmap_filter(
                existing_df, keys, self.key[0]
            )
            if among is not None:
                # `among` may include rows from partitions that are not being rewritten; those must not be written.
                pruned_df = (
                    among
                    if needs_seed
                    else among.filter(
                        self._partition(previous).isin(affected_partitions)
                    )
                )
                candidates_df, _ = split_by_bitmap_filter(pruned_df, keys, self.key[0])
            merged_df = match(
                candidates_df, keys, "left_anti", self._skewed
            ).unionByName(df)
            if needs_seed or len(existing_df.inputFiles()) >= FILES_PER_GATHERING * len(
                affected_partitions
            ):
                self._rewrite(
                    affected_partitions, unaffected_df.unionByName(merged_df), previous
                )
            else:
                self._rewrite(
                    affected_partitions, merged_df, previous, in_place=unaffected_df
                )

    def recompute(
        self, transform: Callable[[DataFrame], DataFrame], note: Any = None
    ) -> None:
        """Rewrite the table with a row-wise transformation. It must preserve ids, so that no shuffle is needed."""
        previous = self._latest()
        if not previous.folders:
            self.replace(transform(self.read()), note=note)
            return
        staged = super()._stage(
            transform(self._scan(previous, previous.folders)), previous
        )
        self._commit(staged._replace(note=note), previous)

    def _awaits_seed(self, version: Version) -> bool:
        return self._has_seed and version.number == 0

    def _rewrite(
        self,
        partitions: set[str],
        df: DataFrame,
        previous: Version,
        in_place: DataFrame | None = None,
    ) -> Version:
        staged = self._stage(df, previous, in_place)
        unchanged_folders = {
            name: folders
            for name, folders in previous.folders.items()
            if name not in partitions
        }
        version = staged._replace(folders=unchanged_folders | staged.folders)
        self._commit(version, previous)
        return version

    def _range(self, version: Version) -> Column:
        range_index = F.call_function(
            "div", F.coalesce(self.key[0], F.lit(0)), F.lit(version.ids_per_range)
        )
        return F.pmod(range_index, F.lit(MAX_PARTITIONS))

    def _partition(self, version: Version) -> Column:
        return F.concat(F.lit("id_range="), self._range(version).cast("string"))

    def _touched(self, keys: DataFrame, version: Version) -> set[str]:
        if not version.folders:
            return set()
        return {
            f"id_range={range_index}"
            for (range_index,) in keys.select(self._range(version)).distinct().collect()
        }

    def _stage(
        self, df: DataFrame, previous: Version, in_place: DataFrame | None = None
    ) -> Version:
        """Rebalance `df` by partition and write it. `in_place` rows come from existing files and skip the shuffle."""
        configured_size = int(
            self.spark.conf.get(IDS_PER_RANGE_SETTING, str(DEFAULT_IDS_PER_RANGE))
        )
        previous = previous._replace(
            ids_per_range=previous.ids_per_range or configured_size
        )
        # Rebalancing produces one file per partition, or splits a large partition across several tasks and files.
        rebalanced_df = (
            df.withColumn("id_range", self._range(previous))
            .hint("rebalance", "id_range")
            .drop("id_range")
        )
        return super()._stage(
            rebalanced_df if in_place is None else in_place.unionByName(rebalanced_df),
            previous,
        )

    def _write(self, df: DataFrame, folder: str, version: Version) -> Version:
        output_df = df.withColumn("id_range", self._range(version))
        output_df.write.partitionBy("id_range").parquet(
            f"{self.path}/{folder}", compression="zstd"
        )
        partitions = [
            name
            for name in Location(self.spark, f"{self.path}/{folder}").names()
            if name.startswith("id_range=")
        ]
        self._own.update([folder, *(f"{folder}/{name}" for name in partitions)])
        return version._replace(
            folders={name: [f"{folder}/{name}"] for name in partitions}
        )
