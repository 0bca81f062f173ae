"""Executor-side helpers for tokenisation, hashing and memory-bounded batching of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.functions.frames import column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text that a task processes at once. Its working arrays use about twenty times as much memory.
SLICE_BYTES = 4 << 20


def text_or_empty(text: Column | str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(text).cast("string")), F.lit(""))


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text `i` is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Tokenise the texts on ASCII whitespace, which is equivalent to matching `WORD_PATTERN`."""
    trimmed = pc.ascii_trim_whitespace(to_contiguous_array(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(pc.binary_length(trimmed), 0), None, trimmed)
    )
    words = word_lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return Words(
        words.dictionary, words.indices.to_numpy(), lengths_to_offsets(lengths)
    )


def to_contiguous_array(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the values as a single contiguous array."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert list lengths to Arrow-style offsets: the start of each list, followed by the end of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across machines."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise each list of values delimited by `offsets` into one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    serialised: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise the output of `to_binary` into values and offsets. The input must not contain nulls."""
    serialised = to_contiguous_array(serialised).cast(pa.large_binary())
    _, offsets, data = serialised.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        serialised.offset : serialised.offset + len(serialised) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def concatenate(
    dictionary: pa.Array, codes: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Decode each list of codes with `dictionary` and concatenate the resulting binary values."""
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), dictionary.take(codes)),
        b"",
    )


def release_memory() -> None:
    """Return unused memory to the OS, since workers are reused and their memory counts towards the executor's limit.

    Arrow's default allocator releases only part of it, so this also switches the process to the system allocator.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def iter_slices(
    values: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices that each cover about `max_bytes` of a string or binary array, without splitting any value."""
    byte_offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[
        :-1
    ]
    slice_starts = np.flatnonzero(np.diff(byte_offsets // max_bytes, prepend=-1))
    yield from (
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(values)])
    )
    release_memory()


def rebatch(
    batches: Iterable[pa.RecordBatch], column_name: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Table]:
    """Split large batches by the size of `column_name` and merge small ones into tables of about `max_bytes`."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in iter_slices(batch[column_name], max(1, max_bytes // 4)):
            buffered.append(batch[row_slice])
            buffered_bytes += buffered[-1].nbytes
            if buffered_bytes >= max_bytes:
                yield pa.Table.from_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)
    release_memory()
