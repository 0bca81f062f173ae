"""Assign ordered groups to contiguous shards, minimising the largest shard without splitting any group.

Binary search finds the smallest capacity at which greedy packing fits in the requested number of shards, and that
packing determines the cut points. The search avoids collecting all groups: it tracks the cumulative size at a sample
of group boundaries, treats the intervals between them optimistically, and queries Spark for more boundaries only
where a cut falls inside such an interval. Once every cut is at a known boundary, the optimistic capacity is exact.

Greedy packing leaves all spare capacity in the last shard, so a final pass rebalances the cuts within that capacity.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.frames import column, alias_columns
from tallyward.llm.storage import Store, interim, store


class Boundary(NamedTuple):
    """Cumulative group count, size and row count at a group boundary."""

    groups: int
    size: int
    rows: int


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column | str,
    group_by: Column | str,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add a zero-based `shard` and a consecutive zero-based `slot` within it, ordered by `group_by` and `order_by`.

    Rows with the same `group_by` value share a shard, and shards are contiguous ranges of groups chosen to minimise
    the largest shard. An oversized group gets its own shard, and the capacity is then minimised over the remaining
    groups. Some shards stay empty if the groups are too few or too coarse to fill them.

    Null is treated as a regular group and sorts first; a null or negative size counts as 0. Rows that tie on
    `order_by`, including duplicates, get adjacent slots. Empty input returns an empty DataFrame. All columns are
    preserved except existing `shard` or `slot` columns. They go through two sorts, so leave wide columns out and
    let `write_shards` join them.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    keys = {"group": column(group_by)} | {
        f"order_{i}": column(key) for i, key in enumerate(order_by)
    }
    row_size = F.greatest(column(size).cast("long"), F.lit(0))
    with interim(df.sparkSession) as checkpoint:
        keyed = checkpoint(
            df.select(
                F.struct("*").alias("row"), row_size.alias("size"), *alias_columns(keys)
            )
        )
        groups = keyed.groupBy("group").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
        measures = {"groups": F.lit(1), "size": F.col("size"), "rows": F.col("rows")}
        boundaries, offsets = _add_running_totals(
            groups, ["group"], measures, checkpoint
        )
        lookup = _make_boundary_lookup(checkpoint(boundaries.select(*Boundary._fields)))
        end = Boundary(*(offsets[name][-1] for name in Boundary._fields))
        cuts = rebalance_cuts(
            find_minimax_cuts(end, num_shards, lookup), end, num_shards, lookup
        )
        numbered, offsets = _add_running_totals(
            keyed, list(keys), {"position": F.lit(1)}, store
        )

    # Give each range partition only the start offsets of the shards that overlap it.
    shard_starts = [0, *(cut.rows for cut in cuts)]
    first_shards = [
        bisect_right(shard_starts, offset) - 1 for offset in offsets["position"]
    ]
    ranges = {
        "range": pa.array(range(len(first_shards) - 1), pa.int32()),
        "first_shard": pa.array(first_shards[:-1], pa.int32()),
        "firsts": pa.array(
            [shard_starts[low : high + 1] for low, high in pairwise(first_shards)],
            pa.list_(pa.int64()),
        ),
    }
    preceding_starts = F.filter("firsts", lambda start: start < F.col("position"))
    return numbered.join(
        F.broadcast(df.sparkSession.createDataFrame(pa.table(ranges))), "range"
    ).select(
        *(
            F.col("row")[name].alias(name)
            for name in df.columns
            if name.lower() not in ("shard", "slot")
        ),
        (F.col("first_shard") + F.size(preceding_starts) - 1).alias("shard"),
        (F.col("position") - F.array_max(preceding_starts) - 1).alias("slot"),
    )


def write_shards(
    docs: DataFrame, assignment: DataFrame, path: str, id_column: str = "doc_id"
) -> None:
    """Write documents as Parquet to a new directory, partitioned by shard and sorted by slot within each file.

    IDs must be unique. Documents missing from `assignment` are dropped. Large shards are written by multiple
    tasks.
    """
    assigned = docs.drop("shard", "slot").join(
        assignment.select(id_column, "shard", "slot"), id_column
    )
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def find_minimax_cuts(
    end: Boundary,
    num_shards: int,
    lookup: Callable[[list[int]], list[Boundary]],
    fanout: int = 512,
) -> list[Boundary]:
    """Return the start boundaries of shards 1, 2, ..., using `lookup` to fetch boundaries by cumulative group count.

    Each lookup requests at most `3 * fanout` boundaries per shard and narrows an interval by a factor of `fanout`.
    """
    known = sorted({Boundary(0, 0, 0), end})
    while True:
        sizes = [boundary.size for boundary in known]
        capacity = bisect_left(
            range(end.size),
            True,
            key=lambda c: _fill_shards_greedily(known, sizes, c, num_shards)
            is not None,
        )
        cuts, unresolved = _fill_shards_greedily(known, sizes, capacity, num_shards)
        if not unresolved:
            return cuts
        to_fetch = set()
        for low, high in unresolved:
            step = -(-(high - low) // fanout)
            # Cuts shift slightly as the capacity converges, so also fetch nearby boundaries at the finest step.
            margin = fanout if step == 1 else 0
            to_fetch.update(
                range(max(low - margin, 0), min(high + margin, end.groups), step)
            )
        known = sorted({*known, *lookup(sorted(to_fetch))})


def rebalance_cuts(
    cuts: list[Boundary],
    end: Boundary,
    num_shards: int,
    lookup: Callable[[list[int]], list[Boundary]],
    max_shift: int = 512,
) -> list[Boundary]:
    """Distribute spare capacity by moving greedy cuts back by up to `max_shift` groups, starting with the last cut.

    No shard grows beyond the largest multi-group shard. The data before a cut only shrinks, so it still fits.
    """
    edges = [Boundary(0, 0, 0), *cuts, *[end] * (num_shards - len(cuts))]
    capacity = max(
        (
            high.size - low.size
            for low, high in pairwise(edges)
            if high.groups - low.groups > 1
        ),
        default=0,
    )
    to_fetch = {
        count
        for edge in edges
        for count in range(max(edge.groups - max_shift, 1), edge.groups)
    }
    known = sorted({*edges, *lookup(sorted(to_fetch))})
    for shard in reversed(range(1, num_shards)):
        # Rebalance only across the shards after the nearest preceding oversized group.
        first_shard = next(
            (
                i
                for i in range(shard, 0, -1)
                if edges[i].size - edges[i - 1].size > capacity
            ),
            0,
        )
        stop = edges[shard + 1].size
        max_cut = min(edges[shard : shard + 2])
        target = stop - (stop - edges[first_shard].size) / (shard + 1 - first_shard)
        candidates = known[
            bisect_left(
                known, stop - capacity, key=lambda edge: edge.size
            ) : bisect_left(known, max_cut)
        ]
        edges[shard] = min(
            [max_cut, *candidates], key=lambda candidate: abs(candidate.size - target)
        )
    return edges[1:-1]


def _fill_shards_greedily(
    boundaries: list[Boundary], sizes: list[int], capacity: int, num_shards: int
) -> tuple[list[Boundary], set[tuple[int, int]]] | None:
    """Return the greedy cuts and the unresolved intervals they depend on, or None if more shards are needed."""
    packed_size, cuts, unresolved = 0, [], set()
    for _ in range(num_shards):
        limit = packed_size + capacity
        if limit >= sizes[-1]:
            return cuts, unresolved
        index = bisect_right(sizes, limit)
        lower = boundaries[index - 1]
        upper = boundaries[index]
        is_unresolved = upper.groups - lower.groups > 1
        if is_unresolved:
            unresolved.add((lower.groups, upper.groups))
        is_oversized = lower.size <= packed_size
        if is_oversized and upper.size == sizes[-1]:
            return cuts, unresolved
        cuts.append(upper if is_oversized else lower)
        packed_size = max(cuts[-1].size, limit) if is_unresolved else cuts[-1].size
    return None


def _make_boundary_lookup(
    boundaries: DataFrame,
) -> Callable[[list[int]], list[Boundary]]:
    def fetch_boundaries(group_counts: list[int]) -> list[Boundary]:
        requested = boundaries.sparkSession.createDataFrame(
            pa.table({"groups": pa.array(group_counts, pa.int64())})
        )
        return [
            Boundary(*row)
            for row in boundaries.join(
                F.broadcast(requested), "groups", "left_semi"
            ).collect()
        ]

    return fetch_boundaries


def _add_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    measures: Mapping[str, Column],
    checkpoint: Store,
) -> tuple[DataFrame, dict[str, list[int]]]:
    """Add an inclusive running total for each measure and a `range` column holding the range partition ID.

    Also returns each measure's offsets: its cumulative total before each partition and after the last. Only one
    total per measure and shuffle partition is collected to the driver. A skewed key can span several partitions
    if a later sort key distinguishes its rows.
    """
    # Range bounds are resampled on every evaluation, so materialise the partitioning before reading it twice.
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    sums = (
        partitioned.groupBy("range")
        .agg(*(F.sum(expr).alias(name) for name, expr in measures.items()))
        .collect()
    )
    sums_by_range = {row["range"]: row for row in sums}
    range_ids = range(max(sums_by_range, default=0) + 1)
    offsets = {
        name: list(
            accumulate(
                (
                    sums_by_range[i][name] if i in sums_by_range else 0
                    for i in range_ids
                ),
                initial=0,
            )
        )
        for name in measures
    }
    offset_table = pa.table(
        {"range": pa.array(range_ids, pa.int32())}
        | {f"{n}_before": offsets[n][:-1] for n in measures}
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.col(f"{name}_before") + F.sum(expr).over(window)
        for name, expr in measures.items()
    }
    return (
        partitioned.join(
            F.broadcast(df.sparkSession.createDataFrame(offset_table)), "range"
        ).withColumns(totals),
        offsets,
    )
