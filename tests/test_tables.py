from __future__ import annotations

import random
import tempfile
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tallyward.functions.joins import (
    DEFAULT_HOT_KEY_ROWS,
    BITMAP_FILTER_BITS,
    find_hot_keys,
    match,
)
from tallyward.sources.partitioned import RangeTable
from tallyward.sources.tables import Table
from tallyward.sources.workspace import (
    CHECKPOINT_SETTING,
    cached,
    interim_tables,
    materialise,
    create_scratch_folder,
)
from tests.compare import assert_same_rows
from tests.stops import run_with_injected_failure
from tests.traffic import gathered_rows


def pairs(spark, values):
    structs = [
        F.struct(F.lit(key).cast("bigint").alias("key"), F.lit(value).alias("value"))
        for key, value in values
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def versions(path):
    return {folder.name for folder in Path(path).iterdir() if folder.name[0].isdigit()}


def test_replace_overwrites_table_and_preserves_reader_snapshot(spark, target):
    snapshot_df = Table(spark, target).replace(spark.range(5))
    Table(spark, target).replace(spark.range(2))
    assert (snapshot_df.count(), Table(spark, target).read().count()) == (5, 2)


def test_reading_missing_table_raises(spark, target):
    assert not Table(spark, target).exists()
    with pytest.raises(FileNotFoundError):
        Table(spark, target).read()


def test_uncommitted_write_is_not_visible(spark, target):
    Table(spark, target).replace(spark.range(5))
    run_with_injected_failure(
        lambda: Table(spark, target).replace(spark.range(2)), target
    )
    assert Table(spark, target).read().count() == 5
    Table(spark, target).replace(spark.range(3))
    assert Table(spark, target).read().count() == 3
    assert spark.read.parquet(*Table(spark, target).folders()).count() == 3


def test_failed_verification_preserves_existing_rows(spark, target):
    def fail_verification(staged_df):
        raise ValueError(f"{staged_df.count()} rows are too few")

    Table(spark, target).replace(spark.range(5))
    with pytest.raises(ValueError, match="2 rows"):
        Table(spark, target).replace(spark.range(2), verify=fail_verification)
    assert Table(spark, target).read().count() == 5


def test_stale_writer_fails_on_commit_conflict(spark, target):
    with pytest.raises(FileExistsError, match="at the same time"):
        Table(spark, target).replace(
            spark.range(2),
            verify=lambda _: Table(spark, target).replace(spark.range(7)),
        )
    assert Table(spark, target).read().count() == 7


def test_exactly_one_concurrent_commit_succeeds(spark, target):
    barrier = Barrier(4)

    def write(size):
        return Table(spark, target).replace(
            spark.range(size), verify=lambda _: barrier.wait(120)
        )

    with ThreadPoolExecutor(4) as pool:
        futures = [pool.submit(write, size) for size in range(4)]
    (committed_size,) = [
        size
        for size, future in enumerate(futures)
        if not isinstance(future.exception(), FileExistsError)
    ]
    assert (
        Table(spark, target).read().count()
        == futures[committed_size].result().count()
        == committed_size
    )


def test_writer_cleans_up_only_its_own_old_versions(spark, target):
    Table(spark, target).replace(spark.range(1))
    initial_versions = versions(target)
    writer = Table(spark, target)
    for size in range(2, 7):
        writer.replace(spark.range(size))
    assert initial_versions < versions(target)
    assert len(versions(target) - initial_versions) == 2


def test_append_new_is_idempotent_and_compacts_small_files(spark, target, monkeypatch):
    monkeypatch.setattr("tallyward.sources.partitioned.APPENDS_PER_REWRITE", 2)
    table = RangeTable(spark, target, ["id"])
    for size in (2, 3, 4, 4):
        table.append_new(spark.range(size))
    assert_same_rows(table.read(), [(0,), (1,), (2,), (3,)])
    assert len(table.folders()) == 1


def test_upserts_and_deletes_match_dict_semantics(spark, target, small_ranges):
    rng = random.Random(3)
    keys = [None, -(2**63), 1, 2, 3, 400, 2**63 - 1]
    expected = {1: [-1], 2: [-2, -3]}
    table = RangeTable(spark, target, ["key"])
    table.replace(pairs(spark, [(1, -1), (2, -2), (2, -3)]))
    for step in range(10):
        updates = {key: [step] * rng.randint(1, 2) for key in rng.sample(keys, 2)}
        deleted_keys = rng.sample(keys, 2)
        table.upsert(
            pairs(
                spark,
                [(key, value) for key, values in updates.items() for value in values],
            ),
            delete=pairs(spark, [(key, 0) for key in deleted_keys]),
        )
        expected = {
            key: values for key, values in expected.items() if key not in deleted_keys
        } | updates
        assert_same_rows(
            table.read(),
            [(key, value) for key, values in expected.items() for value in values],
        )
    lookup_keys_df = pairs(spark, [(None, 0), (3, 0), (3, 0)])
    assert_same_rows(
        table.lookup(lookup_keys_df),
        [(key, value) for key in (None, 3) for value in expected.get(key, [])],
    )


def test_batch_with_old_key_reads_and_writes_only_affected_partitions(
    spark, target, small_ranges
):
    table = RangeTable(spark, target, ["key"])
    table.replace(
        spark.range(1000).select(F.col("id").alias("key"), F.lit(0).alias("value"))
    )
    initial_folders = set(table.folders())
    # Corrupt every partition except the first so that any attempt to read them fails.
    for file in Path(target).glob("*/id_range=[1-9]/*.parquet"):
        file.write_text("not Parquet")

    batch_df = pairs(spark, [(3, 1), (1000, 1), (1001, 1)])
    table.upsert(batch_df)
    assert_same_rows(table.lookup(batch_df), batch_df)
    assert {Path(folder).name for folder in initial_folders - set(table.folders())} == {
        "id_range=0"
    }
    assert spark.read.parquet(*set(table.folders()) - initial_folders).count() == 102


def test_batch_spanning_partitions_joins_and_shuffles_only_affected_rows(
    spark, target, small_ranges
):
    table = RangeTable(spark, target, ["key"])
    table.replace(
        spark.range(500).select(F.col("id").alias("key"), F.lit(0).alias("value"))
    )
    batch_df = pairs(spark, [(key, 1) for key in range(63, 500, 100)])
    with gathered_rows() as shuffled_row_counts, patch(
        "tallyward.sources.partitioned.match", wraps=match
    ) as match_spy:
        table.upsert(batch_df)
        assert_same_rows(table.lookup(batch_df), batch_df)
    assert [call.args[0].count() for call in match_spy.call_args_list] == [5, 5]
    assert shuffled_row_counts.total() == 5
    assert_same_rows(table.read(), [(key, int(key % 100 == 63)) for key in range(500)])


def test_lookup_and_upsert_handle_bitmap_filter_collisions(spark, target):
    other_rows = [
        (key, 0)
        for key in (None, -BITMAP_FILTER_BITS, BITMAP_FILTER_BITS, BITMAP_FILTER_BITS)
    ]
    table = RangeTable(spark, target, ["key"], seed=pairs(spark, [(0, 0), *other_rows]))
    batch_df = pairs(spark, [(0, 1)])
    assert_same_rows(table.lookup(batch_df), [(0, 0)])
    table.upsert(batch_df)
    assert_same_rows(Table(spark, target).read(), [(0, 1), *other_rows])


@pytest.mark.parametrize("written", [True, False], ids=["stored", "seed"])
def test_upsert_reuses_candidates_for_subset_of_keys(
    spark, target, small_ranges, written
):
    # Null and BITMAP_FILTER_BITS map to the same bit as 0. BITMAP_FILTER_BITS is in a partition the upsert skips.
    other_rows = [
        (key, 0) for key in (None, 1, 1, 2, BITMAP_FILTER_BITS, BITMAP_FILTER_BITS + 5)
    ]
    seed_df = pairs(spark, [(0, 0), (0, 0), *other_rows])
    table = RangeTable(spark, target, ["key"], seed=seed_df)
    if written:
        table.replace(seed_df)
    batch_df = pairs(spark, [(0, 1), (3, 1)])
    with cached(
        table.candidates(
            pairs(spark, [(key, 0) for key in (0, 1, 3, BITMAP_FILTER_BITS)])
        )
    ) as candidates_df:
        assert_same_rows(table.lookup(batch_df, candidates_df), [(0, 0), (0, 0)])
        table.upsert(batch_df, among=candidates_df)
    assert_same_rows(table.read(), [(0, 1), (3, 1), *other_rows])


def test_detects_hot_key_when_all_candidates_are_duplicates(spark, target):
    duplicates_df = spark.range(3 * DEFAULT_HOT_KEY_ROWS).select(
        F.lit(7).cast("bigint").alias("key"), F.lit(0).alias("value")
    )
    table = RangeTable(
        spark, target, ["key"], skewed=True, seed=materialise(duplicates_df)
    )
    with cached(table.candidates(pairs(spark, [(7, 1)]))) as candidates_df:
        assert find_hot_keys(candidates_df, F.col("key")) is not None


def test_first_append_also_writes_seed_rows(spark, target):
    RangeTable(spark, target, ["id"], seed=spark.range(2)).append_new(spark.range(1, 3))
    assert_same_rows(Table(spark, target).read(), [(0,), (1,), (2,)])


def test_files_added_by_upserts_are_compacted(spark, target, monkeypatch):
    monkeypatch.setattr("tallyward.sources.partitioned.FILES_PER_GATHERING", 2)
    table = RangeTable(spark, target, ["id"])
    for key in range(3):
        table.upsert(spark.range(key, key + 1))
    assert_same_rows(table.read(), [(0,), (1,), (2,)])
    assert len(table.read().inputFiles()) == 1


def test_interim_tables_are_deleted_on_context_exit(spark):
    with interim_tables(spark) as write_interim:
        files = [
            Path(file.removeprefix("file://"))
            for file in write_interim(spark.range(3)).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert files and not any(file.exists() for file in files)


def test_materialise_writes_to_shared_checkpoint_folder(spark):
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or tempfile.gettempdir()
    materialised_df = materialise(spark.range(3))
    assert materialised_df.count() == 3
    assert all(
        f"{folder.rstrip('/')}/tallyward-" in file
        for file in materialised_df.inputFiles()
    )


def test_cluster_without_shared_checkpoint_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(cluster_session)
