from __future__ import annotations

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyward.llm.sharding import (
    Boundary,
    assign_shards,
    rebalance_cuts,
    find_minimax_cuts,
    write_shards,
)
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import documents, generate_text, with_edge_case_rows


def optimal_max_shard_size(sizes, num_shards):
    prefix_sums = [0, *accumulate(sizes)]

    @cache
    def minimax_size(start, remaining_shards):
        if remaining_shards == 1:
            return prefix_sums[-1] - prefix_sums[start]
        return min(
            max(
                prefix_sums[cut] - prefix_sums[start],
                minimax_size(cut, remaining_shards - 1),
            )
            for cut in range(start, len(prefix_sums))
        )

    return minimax_size(0, num_shards)


def compute_shard_sizes(sizes, num_shards, resolution, lookup_sizes=None, ease=False):
    boundaries = [
        Boundary(group_count, size, group_count)
        for group_count, size in enumerate([0, *accumulate(sizes)])
    ]

    def fetch_boundaries(indices):
        if lookup_sizes is not None:
            lookup_sizes.append(len(indices))
        return [boundaries[index] for index in indices]

    cuts = find_minimax_cuts(boundaries[-1], num_shards, fetch_boundaries, resolution)
    cuts = (
        rebalance_cuts(cuts, boundaries[-1], num_shards, fetch_boundaries, resolution)
        if ease
        else cuts
    )
    return [
        end.size - start.size
        for start, end in pairwise([boundaries[0], *cuts, boundaries[-1]])
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 300), max_size=40),
    st.integers(1, 7),
    st.integers(2, 5),
)
def test_cuts_are_optimal_at_any_lookup_resolution(sizes, num_shards, resolution):
    greedy_sizes = compute_shard_sizes(sizes, num_shards, resolution)
    assert greedy_sizes == compute_shard_sizes(sizes, num_shards, 1000)
    for shard_sizes in (
        greedy_sizes,
        compute_shard_sizes(sizes, num_shards, resolution, ease=True),
    ):
        assert len(shard_sizes) <= num_shards and min(shard_sizes) >= 0
        assert max(shard_sizes) == optimal_max_shard_size(sizes, num_shards)


def test_rebalancing_evens_out_shard_sizes():
    assert compute_shard_sizes([1] * 13, 6, 512) == [3, 3, 3, 3, 1]
    assert sorted(compute_shard_sizes([1] * 13, 6, 512, ease=True)) == [
        2,
        2,
        2,
        2,
        2,
        3,
    ]


def test_cut_search_limits_boundary_lookups_on_large_input():
    rng, lookup_sizes = random.Random(1), []
    compute_shard_sizes(
        [int(rng.lognormvariate(7, 1)) for _ in range(1_000_000)], 16, 512, lookup_sizes
    )
    assert len(lookup_sizes) <= 6 and sum(lookup_sizes) < 50_000


def test_skewed_group_leaves_other_shards_balanced():
    assert compute_shard_sizes([1] * 6 + [100] + [1] * 6, 5, 512, ease=True) == [
        3,
        3,
        100,
        3,
        3,
    ]


def test_groups_are_not_split_and_slots_are_contiguous(spark, hot_keys):
    rng = random.Random(2)
    input_rows = with_edge_case_rows(
        [
            *(generate_text(rng, rng.randrange(99)) for _ in range(90)),
            *["copy"] * 60,
            "x" * 3000,
        ]
    )
    docs_df = documents(spark, input_rows).withColumn("slot", F.lit("old"))
    result_df = assign_shards(docs_df, 5, F.octet_length("text"), "text", ["doc_id"])
    assert result_df.columns == [*docs_df.drop("slot").columns, "shard", "slot"]
    assignments = sorted(rows(result_df, "shard", "slot", "doc_id", "text"))
    assert_same_rows([row[2:] for row in assignments], input_rows)

    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    shard_sizes = Counter()
    group_sizes = Counter()
    for shard, slot, _, text in assignments:
        slots_by_shard[shard].append(slot)
        shards_by_text[text].add(shard)
        shard_sizes[shard] += len((text or "").encode())
        group_sizes[text] += len((text or "").encode())
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert list(group_sizes) == sorted(
        group_sizes, key=lambda text: (text is not None, (text or "").encode())
    )
    assert max(shard_sizes.values()) == optimal_max_shard_size(group_sizes.values(), 5)


def test_empty_table_yields_no_shards(spark):
    assert rows(assign_shards(documents(spark, []), 3, F.lit(1), "text", [])) == []


def test_writes_output_partitioned_by_shard(spark, target):
    docs_df = documents(spark, enumerate("abcd"))
    write_shards(
        docs_df,
        assign_shards(docs_df.select("doc_id"), 2, F.lit(1), "doc_id", []),
        target,
    )
    written_df = spark.read.parquet(target).select("shard", "slot", "text")
    assert_same_rows(written_df, [(0, 0, "a"), (0, 1, "b"), (1, 0, "c"), (1, 1, "d")])
