"""Vectorised byte-level BPE that applies merges to a whole batch of text rather than word by word.

Each task buffers a batch of documents, splits them with the tokenizer's pattern, and stores the distinct words as
one linked list of bytes. An inverted index maps each mergeable pair to the positions where it occurs. Merges are
then applied in rank order, each to all of its positions in one array operation, and only the pairs adjacent to
those positions are reindexed. No shuffle is needed, and a word's encoding does not depend on the other words in
its batch.

Token IDs are packed into binary values as little-endian uint32, the format that training jobs memory-map.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tallyward.functions.frames import column
from tallyward.llm.storage import use_small_batches
from tallyward.llm.text import (
    concatenate,
    from_binary,
    lengths_to_offsets,
    rebatch,
    to_contiguous_array,
    iter_slices,
    text_or_empty,
    to_binary,
)

# Pre-tokenization pattern used by the GPT-2 family of tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NONE = -1


class Vocabulary:
    """A trained BPE vocabulary indexed by rank. Every byte is a token, and merged tokens rank after their parts."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"A byte-level vocabulary needs a token for every byte, but {len(missing)} have none."
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            ((ranks[token[:split_index]] << 32) + ranks[token[split_index:]], rank)
            for token, rank in ranks.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (np.iinfo(np.int64).max, _NONE)], np.int64
        ).T.copy()

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Read a rank file with one base64 token and its rank per line. The file is only needed on the driver."""
        lines = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token ID for each pair, or `_NONE` if the pair cannot be merged."""
        pairs = (left.astype(np.int64) << 32) + right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NONE)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    id_column: str = "doc_id",
    text_column: str = "text",
    replay_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize each document and return its ID and token `ids`. Each pattern match is encoded independently.

    `replay_bytes` is the batch size in bytes of text; it trades memory for speed and does not affect results.
    Special-token strings are encoded as ordinary text. When identical pairs overlap, the leftmost merges first.
    Letter and digit classes follow the Unicode version of the installed `regex` package.

    Null or empty text produces no tokens, and texts and words are never truncated. Each input row produces one output
    row, even with a null or duplicate ID, so empty input gives empty output. Other columns are ignored.
    """
    use_small_batches(docs.sparkSession)
    input_df = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern).findall
        for batch in rebatch(batches, "text", replay_bytes):
            word_index = defaultdict(count().__next__)
            codes = [
                np.fromiter(map(word_index.__getitem__, split(text.as_py())), np.int32)
                for text in batch["text"]
            ]
            words = pa.array(list(word_index), pa.binary())
            word_index.clear()
            word_tokens = encode_words(words, vocabulary)
            for chunk in iter_slices(batch["text"]):
                ids = concatenate(
                    word_tokens,
                    np.concatenate(codes[chunk]),
                    lengths_to_offsets([len(c) for c in codes[chunk]]),
                )
                yield pa.record_batch(
                    {"id": to_contiguous_array(batch["id"][chunk]), "ids": ids}
                )

    schema = StructType([input_df.schema["id"], StructField("ids", BinaryType())])
    return input_df.mapInArrow(encode_partition, schema).withColumnRenamed(
        "id", id_column
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token IDs to bytes. The output may not be valid UTF-8, since a token sequence can end mid-character.

    Return null if the input is null, its length is not a multiple of four bytes, or it contains an unknown ID.
    """
    tokens = pa.concat_arrays([vocabulary.tokens, pa.nulls(1, pa.binary())])

    def decode_batch(values: pa.Array) -> pa.Array:
        chunks = (from_binary(values[chunk], "<u4") for chunk in iter_slices(values))
        decoded = [
            concatenate(tokens, np.minimum(codes, len(tokens) - 1), offsets)
            for codes, offsets in chunks
        ]
        return pa.chunked_array(decoded, pa.binary()).combine_chunks()

    unknown_id = F.lit(b"\xff" * 4)
    return F.arrow_udf(decode_batch, "binary")(
        F.when(F.length(ids) % 4 == 0, column(ids)).otherwise(unknown_id)
    )


def encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return the token IDs of each word. A word in the vocabulary maps to its token even if no merges produce it."""
    data, offsets = from_binary(words, "u1")
    tokens = _MergeState(vocabulary.byte_ranks[data], offsets, vocabulary).run()
    token_positions = np.flatnonzero(tokens != _NONE)
    merged_ids = to_binary(
        tokens[token_positions].astype("<u4"), token_positions.searchsorted(offsets)
    )
    vocab_size = len(vocabulary.tokens)
    single_token_ids = to_binary(
        np.arange(vocab_size, dtype="<u4"), np.arange(vocab_size + 1)
    )
    return pc.coalesce(
        single_token_ids.take(pc.index_in(words, vocabulary.tokens)), merged_ids
    )


class _MergeState:
    """Words stored as linked lists over one token array, with an extra last slot as a shared end-of-word sentinel."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        sentinel_index = len(tokens)
        self._tokens = np.append(tokens, np.int32(_NONE))
        self._next = np.arange(1, sentinel_index + 2, dtype=np.int32)
        self._next[offsets - 1] = sentinel_index
        self._previous = np.arange(-1, sentinel_index, dtype=np.int32)
        self._previous[offsets] = sentinel_index

        # The inverted index is keyed by merge rank. `_due` tracks each position's current rank to detect stale entries.
        self._index: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []
        self._due = np.full(sentinel_index + 1, _NONE, np.int32)
        for positions in np.array_split(
            np.arange(sentinel_index, dtype=np.int32), 1 + (sentinel_index >> 19)
        ):
            self._index_pairs(positions)

    def run(self) -> np.ndarray:
        """Apply all merges and return an array with each token at its first byte's position and `_NONE` elsewhere."""
        while self._ranks:
            rank = heapq.heappop(self._ranks)
            positions = np.concatenate(self._index.pop(rank))
            positions = positions[self._due[positions] == rank]
            if len(positions):
                self._merge(np.sort(positions), rank)
        return self._tokens[:-1]

    def _merge(self, left: np.ndarray, rank: int) -> None:
        right = self._next[left]
        overlaps = right[:-1] == left[1:]
        if overlaps.any():
            indices = np.arange(len(left))
            run_starts = np.maximum.accumulate(
                np.where(np.append(False, overlaps), 0, indices)
            )
            merge_mask = (indices - run_starts) % 2 == 0
            left, right = left[merge_mask], right[merge_mask]
        prev_positions = self._previous[left]
        next_positions = self._next[right]
        self._tokens[left] = rank
        self._tokens[right] = self._due[right] = _NONE
        self._next[left] = next_positions
        self._previous[next_positions] = left
        self._index_pairs(np.concatenate((prev_positions, left)))

    def _index_pairs(self, positions: np.ndarray) -> None:
        ranks = self._vocabulary.merged(
            self._tokens[positions], self._tokens[self._next[positions]]
        )
        self._due[positions] = ranks
        sort_order = ranks.argsort()
        ranks = ranks[sort_order]
        positions = positions[sort_order]
        starts = (ranks != np.concatenate(([_NONE], ranks[:-1]))).nonzero()[0].tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._index:
                self._index[rank] = []
                heapq.heappush(self._ranks, rank)
            self._index[rank].append(positions[start:end])
