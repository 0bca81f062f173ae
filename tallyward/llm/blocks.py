"""Look up corpus-wide word or shingle statistics for each document without exploding to one row per token.

A table with one row per token is many times the size of the text, and the corpus-wide totals are too large to
broadcast. Instead, documents are hash-partitioned into blocks of bounded size, and the 64-bit key space is split into
the same number of ranges. Each block pre-aggregates by key and sends each range its entries as arrays. Each range
aggregates those entries and responds to each block in request order, so responses do not need to include the keys.

A key has one entry per block regardless of its frequency, so even the most common word or passage adds at most one
entry per block to its range. Blocks and ranges are ordinary Spark groups and are recomputed on failure.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.storage import use_small_batches
from tallyward.llm.text import release_memory

# Bytes of text per block. A task needs about 30 times this much memory. The setting does not affect results.
BLOCK_BYTES_SETTING = "spark.tallyward.blockBytes"
DEFAULT_BLOCK_BYTES = 4 << 20

_SMALLEST_BLOCK_BYTES = 1 << 18

Arrays = dict[str, np.ndarray]


class Step(NamedTuple):
    """A function and its output schema as a DDL string."""

    function: Callable
    schema: str


def run_corpus_lookup(
    docs: DataFrame, mapper: Step, reducer: Step, finaliser: Step
) -> DataFrame:
    """Run the map, reduce and finalise steps on documents with `id` and `text` columns, and return the final output.

    * `mapper(block)` returns unsigned 64-bit keys in ascending order, and arrays with one entry per key.
    * `reducer(arrays)` receives all entries in a key range. It returns a mask of the entries it responds to, and
      arrays with one response per selected entry.
    * `finaliser(block, arrays)` receives the responses in the block's key order and returns a table.
    """
    use_small_batches(docs.sparkSession)
    num_blocks = _block_count(docs)
    bucketed_docs = docs.withColumn(
        "block", F.pmod(F.xxhash64("id", "text"), F.lit(num_blocks))
    )

    def map_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        release_memory()
        keys, entries = mapper.function(block)
        return _pack_messages(
            entries, ((keys >> 32) * num_blocks >> 32).astype(np.int64), key[0].as_py()
        )

    def reduce_range(key: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
        entries, senders = _unpack_messages(messages)
        response_mask, responses = reducer.function(entries)
        return _pack_messages(responses, senders[response_mask], key[0].as_py())

    def finalise_block(block: pa.Table, messages: pa.Table) -> pa.Table:
        return finaliser.function(block, _unpack_messages(messages)[0])

    requests = bucketed_docs.groupBy("block").applyInArrow(
        map_block, f"receiver long, sender long, {mapper.schema}"
    )
    responses = requests.groupBy("receiver").applyInArrow(
        reduce_range, f"receiver long, sender long, {reducer.schema}"
    )
    blocks = bucketed_docs.select("*").groupBy("block")
    return blocks.cogroup(responses.groupBy("receiver")).applyInArrow(
        finalise_block, finaliser.schema
    )


def _block_count(docs: DataFrame) -> int:
    """Return a block count that bounds block size and fills the shuffle partitions unless the corpus is tiny."""
    conf = docs.sparkSession.conf
    total_bytes = (
        docs.agg(F.sum(F.octet_length("text").cast("long") + 16)).first()[0] or 0
    )
    min_blocks = ceil(
        total_bytes / int(conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))
    )
    return max(
        1,
        min_blocks,
        min(
            int(conf.get("spark.sql.shuffle.partitions")),
            total_bytes // _SMALLEST_BLOCK_BYTES,
        ),
    )


def _pack_messages(arrays: Arrays, receivers: np.ndarray, sender: int) -> pa.Table:
    """Pack consecutive entries with the same receiver into one message row."""
    starts = np.flatnonzero(np.diff(receivers, prepend=-1))
    offsets = pa.array(np.append(starts, len(receivers)), pa.int32())
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, pa.array(values))
        for name, values in arrays.items()
    }
    return pa.table(
        {
            "receiver": receivers[starts],
            "sender": np.full(len(starts), sender, np.int64),
        }
        | list_columns
    )


def _unpack_messages(messages: pa.Table) -> tuple[Arrays, np.ndarray]:
    """Flatten messages in sender order, and return the entries and the sender of each entry."""
    release_memory()
    messages = messages.sort_by("sender")
    payload_cols = messages.column_names[2:]
    senders = np.repeat(
        messages["sender"].to_numpy(),
        pc.list_value_length(messages[payload_cols[0]]).to_numpy(),
    )
    return {
        name: pc.list_flatten(messages[name]).to_numpy() for name in payload_cols
    }, senders
