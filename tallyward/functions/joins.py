"""Skew-aware joins between the feeds.

Most joins follow a per-order aggregation and cannot be skewed; they use `join_orders`. The others must preserve
every row of a feed. Adaptive query execution (AQE) does not fix their skew: it cannot split the nullable side of an
outer join, or a join that reuses an aggregation's partitioning.

Hot keys are detected by sampling. The sample only determines the join strategy for each key; every row is
processed either way, and the result is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Approximate row count at which a key is considered hot: too large to share a task with other keys.
HOT_KEY_SETTING = "spark.tallyward.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Limits the data collected and broadcast. Any key outside the top 1,000 accounts for under 0.1% of the rows.
MAX_HOT_KEYS = 1_000

# Caps the `split_by_bitmap_filter` broadcast at about 2M 64-bit words. Prime, so evenly spaced IDs use all bits.
BITMAP_FILTER_BITS = 134_217_689

_SAMPLED_ROWS_PER_HOT_KEY = 50
_BYTES_PER_ROW = 32


def join_orders(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join two DataFrames that are already aggregated by order.

    Both sides grow with the order count, so neither is broadcast, even if its compressed size looks small enough.
    A sort-merge join can spill to disk and reuses the aggregation's partitioning.
    """
    return left.join(right.hint("merge"), "order_id", how)


def find_hot_keys(rows: DataFrame, key: Column) -> Column | None:
    """Return a predicate matching rows with a hot key (which may be null), or None if there are no hot keys.

    Triggers one Spark job over just the key column, unless the input is too small for skew to matter.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    if _estimated_bytes(rows) < threshold * _BYTES_PER_ROW:
        return None
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    counts_df = (
        rows.select(key.alias("key")).sample(fraction, seed=0).groupBy("key").count()
    )
    top_keys_df = (
        counts_df.filter(F.col("count") >= threshold * fraction)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = [row.key for row in top_keys_df.collect()]
    if not hot_keys:
        return None
    is_non_null_hot = key.isNotNull() & key.isin(
        [value for value in hot_keys if value is not None]
    )
    return is_non_null_hot | key.isNull() if None in hot_keys else is_non_null_hot


def _estimated_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def skew_join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Perform a many-to-one join of `rows` to `lookup`, which must have at most one row per key.

    Lookup rows for hot keys are broadcast to avoid shuffling the skewed side.
    """
    is_hot = find_hot_keys(rows, F.col(key))
    if is_hot is None:
        return rows.join(lookup, key, how)
    non_hot_df = rows.filter(~is_hot).join(lookup, key, how)
    return non_hot_df.unionByName(
        rows.filter(is_hot).join(F.broadcast(lookup.filter(is_hot)), key, how)
    )


def skew_join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Perform a one-to-many left join of `parents` (one row per key) to `children`.

    Hot keys are known to have children, so they can use an inner join with the parent rows broadcast.
    """
    children = children.filter(F.col(key).isNotNull())
    is_hot = find_hot_keys(children, F.col(key))
    if is_hot is None:
        return parents.join(children.hint("merge"), key, "left")
    non_hot_df = parents.filter(~is_hot).join(
        children.filter(~is_hot).hint("merge"), key, "left"
    )
    return non_hot_df.unionByName(
        children.filter(is_hot).join(F.broadcast(parents.filter(is_hot)), key)
    )


def split_by_bitmap_filter(
    rows: DataFrame, ids: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into those whose integer `key` may be in `ids` and definite non-matches.

    The IDs are broadcast as a bitmap whose size is bounded regardless of their count. Collisions can cause false
    positives, so the first DataFrame still needs an exact join.
    """
    bit_index = F.pmod(
        F.coalesce(F.col(key).cast("bigint"), F.lit(0)), F.lit(BITMAP_FILTER_BITS)
    )
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    bitmap = F.broadcast(
        ids.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    is_bit_set = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return rows.join(bitmap, is_bit_set, "left_semi"), rows.join(
        bitmap, is_bit_set, "left_anti"
    )


def match(rows: DataFrame, values: DataFrame, how: str, skewed: bool) -> DataFrame:
    """Perform a null-safe semi or anti join on all columns of `values`.

    Set `skewed` if any number of rows may share a join key; hot key detection is skipped otherwise.
    """
    join_keys = values.columns
    keys_df = values.select(
        *(F.col(name).cast(rows.schema[name].dataType) for name in join_keys)
    ).distinct()

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        renamed_df = right.toDF(*(f"_wanted_{name}" for name in join_keys))
        return left.join(
            renamed_df,
            [F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in join_keys],
            how,
        )

    is_hot = find_hot_keys(rows, F.xxhash64(*join_keys)) if skewed else None
    if is_hot is None:
        return join(rows, keys_df)
    return join(rows.filter(~is_hot), keys_df).unionByName(
        join(rows.filter(is_hot), F.broadcast(keys_df.filter(is_hot)))
    )
