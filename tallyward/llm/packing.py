"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which under a per-document attention mask
is the sum of the squared lengths. Document chunks (pieces) are placed longest first. Among the sequences with
enough of all three capacities, each chunk is assigned to the one with the best weighted residual-capacity score.

Chunks are hash-partitioned into pools that are packed independently. Every pool gets the same length distribution,
so the overhead compared with packing the whole corpus at once is about one partially filled sequence per pool.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from math import ceil, isqrt
from pathlib import Path
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

from tallyward.llm.storage import store, use_small_batches
from tallyward.llm.text import (
    Words,
    concatenate,
    from_binary,
    lengths_to_offsets,
    rebatch,
    release_memory,
    to_contiguous_array,
    split_words,
    text_or_empty,
    to_binary,
)

ID_BYTES = 4

# Bytes of text to buffer before tokenizing the batch's distinct words.
_BATCH_BYTES = 48 << 20

# Number of partitions for a batch's word lookup; a single hash table of all words would be larger than the text.
_WORD_PARTITIONS = 16

Rule = Literal["residual_norm", "dot_product"]


@dataclass(frozen=True)
class Capacity:
    """Per-sequence capacity limits, and the weight of each residual capacity when selecting a sequence.

    If `attention` is not set, the limit is the cost of one full-length document.
    """

    tokens: int = 4096
    documents: int = 128
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self) -> None:
        if min(self.limits) < 1:
            raise ValueError("Every capacity must be at least 1.")

    @property
    def limits(self) -> tuple[int, int, int]:
        return (
            self.tokens,
            self.documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        """The maximum chunk length that fits into an empty sequence."""
        return min(self.tokens, isqrt(self.limits[2]))


def tokenize(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id and its token `ids`, with `end_id` appended, as little-endian uint32 values.

    `tokenizer_file` is in the `tokenizers` library format and is only needed on the driver. Null or empty text
    yields just `end_id`, and text is never truncated. Each input row produces one output row, even if its id is
    null or duplicated. Other columns are ignored.
    """
    use_small_batches(docs.sparkSession)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    text_df = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = rebatch(batches, "text")
        first = next(tables, None)
        if first is not None:
            for keys, ids in _Encoder(tokenizer_json).encode(chain([first], tables)):
                yield pa.record_batch(
                    {
                        "id": keys,
                        "ids": pc.binary_join_element_wise(ids, end_bytes, b""),
                    }
                )
        release_memory()

    schema = StructType([text_df.schema["id"], StructField("ids", BinaryType())])
    return text_df.mapInArrow(tokenize_batches, schema).withColumnRenamed(
        "id", id_column
    )


def chunk_documents(
    tokenized: DataFrame, capacity: Capacity = Capacity(), id_column: str = "doc_id"
) -> DataFrame:
    """Split documents that exceed the sequence capacity into maximum-length chunks and a remainder.

    Returns the id, `piece` (0-based), `start` (token offset), `length` and `ids`. Null or empty `ids` yield no chunks.
    """
    max_length = capacity.longest_piece
    num_tokens = (F.length("ids") / ID_BYTES).cast("long")
    starts = F.when(
        num_tokens > 0,
        F.sequence(F.lit(0).cast("long"), num_tokens - 1, F.lit(max_length)),
    )
    ids = F.substring(
        "ids", (F.col("start") * ID_BYTES + 1).cast("int"), max_length * ID_BYTES
    )
    return tokenized.select(
        id_column, "ids", F.posexplode(starts).alias("piece", "start")
    ).select(
        id_column,
        "piece",
        "start",
        F.least(num_tokens - F.col("start"), F.lit(max_length)).alias("length"),
        ids.alias("ids"),
    )


def pack(
    chunks: DataFrame,
    capacity: Capacity = Capacity(),
    rule: Rule = "residual_norm",
    keys: Sequence[str] = ("doc_id", "piece"),
    pool_pieces: int = 8192,
) -> DataFrame:
    """Assign each chunk (a row with a `length`) a `sequence_id` and an `offset` within it, contiguous from 0.

    `residual_norm` selects the sequence with the least weighted capacity left after placement, and `dot_product` the
    one whose remaining capacity best aligns with the chunk. `pool_pieces` bounds each task's memory and run time.

    Ties between chunks are broken by `keys` and ties between sequences by creation order, so the result does not
    depend on partitioning. Duplicate rows and null keys are packed normally, a null length is treated as 0, and a
    chunk longer than `capacity.longest_piece` gets its own sequence. Empty input produces empty output.
    All columns are preserved, except that existing `sequence_id` and `offset` columns are replaced.
    """
    if rule not in ("residual_norm", "dot_product"):
        raise ValueError(f"Unknown rule {rule!r}; choose residual_norm or dot_product.")
    use_small_batches(chunks.sparkSession)
    chunks = store(chunks.drop("sequence_id", "offset"))
    num_pools = max(1, ceil(chunks.count() / pool_pieces))

    def pack_pool(pool_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        release_memory()
        order = pc.sort_indices(
            table, [("length", "descending"), *((key, "ascending") for key in keys)]
        ).to_numpy()
        sequence_ids, offsets = best_fit(
            table["length"].fill_null(0).to_numpy()[order], capacity, rule
        )
        # Keep the rows in input order to avoid copying their token ids.
        ranks = order.argsort()
        table = table.append_column(
            "sequence_id",
            pa.array(sequence_ids[ranks] * num_pools + pool_key[0].as_py()),
        )
        return table.append_column("offset", pa.array(offsets[ranks]))

    schema = StructType(
        [
            *chunks.schema,
            StructField("sequence_id", LongType()),
            StructField("offset", LongType()),
        ]
    )
    return chunks.groupBy(
        F.pmod(F.xxhash64(*keys, "length"), F.lit(num_pools))
    ).applyInArrow(pack_pool, schema)


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its `ids`, plus ordered `documents` and `lengths` for the attention mask."""
    chunk = F.struct("offset", F.col(id_column).alias("document"), "length", "ids")
    chunks = F.sort_array(F.collect_list(chunk))
    ids = F.aggregate(chunks["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x))
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"),
        chunks["document"].alias("documents"),
        chunks["length"].alias("lengths"),
    )


def best_fit(
    lengths: np.ndarray, capacity: Capacity, rule: Rule
) -> tuple[np.ndarray, np.ndarray]:
    """Pack one pool's chunks in the given order and return each chunk's sequence id and offset."""
    limits = np.array(capacity.limits, np.int64)
    weights = (np.array(capacity.weights) / limits.astype(float) ** 2)[:, None]
    lengths = lengths.astype(np.int64)
    demands = np.column_stack((lengths, np.ones_like(lengths), lengths**2))
    residuals = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    num_sequences = 0
    for i, demand in enumerate(demands):
        candidates = (residuals[0, :num_sequences] >= demand[0]).nonzero()[0]
        candidates = candidates[
            (residuals[1, candidates] >= demand[1])
            & (residuals[2, candidates] >= demand[2])
        ]
        available = residuals.take(candidates, axis=1)
        if not len(candidates):
            selected = num_sequences
            num_sequences = num_sequences + 1
        elif rule == "dot_product":
            selected = candidates[
                (weights * demand[:, None] * available).sum(axis=0).argmax()
            ]
        else:
            selected = candidates[
                (weights * np.square(available - demand[:, None], dtype=float))
                .sum(axis=0)
                .argmin()
            ]
        sequence_ids[i], offsets[i] = selected, limits[0] - residuals[0, selected]
        residuals[:, selected] -= demand
    return sequence_ids, offsets


class _PendingTexts(NamedTuple):
    """Texts buffered until their batch is full: their words, and token ids for those that need full-text encoding."""

    keys: pa.Array
    words: Words
    is_delicate: pa.Array
    delicate_ids: pa.Array


class _Encoder:
    """A tokenizer that encodes each distinct word once per batch, when doing so cannot change the token ids.

    This requires a tokenizer that folds case, drops whitespace and splits before punctuation, which is checked with
    a probe string. Other tokenizers fall back to full-text encoding. So do texts where early case folding could
    matter (`is_delicate`): those that appear to contain a special token, or have a letter that Unicode normalisation
    might compose with a combining mark.
    """

    _PROBE = " The  quick\tBROWN fox's den,\r\nÉtang. No.42: costs 3,50€... été!? well-known; dogs' a_\x0b(end).\x0c"
    _WORDS_PER_CALL = 200

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special_patterns = (
            rf"\Q{token}\E"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._delicate = "|".join([r"[a-z]\pM", *special_patterns])
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        self._word_ends = [
            token_id
            for token, token_id in self._tokenizer.get_vocab().items()
            if token.endswith(suffix)
        ]
        probe = pa.array([self._PROBE])
        self._wordwise = next(
            self._by_word([split_words(pc.ascii_lower(probe))])
        ).equals(self._whole(probe))

    def encode(self, tables: Iterable[pa.Table]) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Yield the document ids and token ids for each table of `id` and `text`."""
        batch, batch_bytes = [], 0
        for table in tables:
            keys = to_contiguous_array(table["id"])
            texts = to_contiguous_array(table["text"])
            if not self._wordwise:
                yield keys, self._whole(texts)
                continue
            needs_fallback = pc.match_substring_regex(
                texts, self._delicate, ignore_case=True
            )
            words = split_words(pc.ascii_lower(texts))
            batch.append(
                _PendingTexts(
                    keys,
                    words,
                    needs_fallback,
                    self._whole(texts.filter(needs_fallback)),
                )
            )
            batch_bytes += table.nbytes
            if batch_bytes >= _BATCH_BYTES:
                yield from self._finished(batch)
                batch, batch_bytes = [], 0
        if batch:
            yield from self._finished(batch)

    def _finished(
        self, batch: Sequence[_PendingTexts]
    ) -> Iterator[tuple[pa.Array, pa.Array]]:
        for pending, ids in zip(
            batch, self._by_word([pending.words for pending in batch]), strict=True
        ):
            yield pending.keys, pc.replace_with_mask(
                ids, pending.is_delicate, pending.delicate_ids
            )

    def _whole(self, texts: pa.Array) -> pa.Array:
        # Encode one text at a time; a larger batch would make a single task use every core on the machine.
        lengths, ids = [], array("I")
        for text in texts.to_numpy(zero_copy_only=False):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            lengths.append(len(encoding))
            ids.fromlist(encoding.ids)
        return to_binary(np.array(ids, "<u4"), lengths_to_offsets(lengths))

    def _by_word(self, batches: Sequence[Words]) -> Iterator[pa.Array]:
        ids, word_indices = self._written_words(
            pa.concat_arrays([words.vocabulary for words in batches])
        )
        for words, start in zip(
            batches, lengths_to_offsets([len(words.vocabulary) for words in batches])
        ):
            release_memory()
            yield concatenate(ids, word_indices[start:][words.codes], words.offsets)

    def _written_words(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the token ids of the distinct words, including punctuation, and each input word's index into them."""
        # Partitioning by prefix keeps a word in the same partition as its punctuated forms.
        partition_ids = (
            pc.utf8_slice_codeunits(words, 0, 2).dictionary_encode().indices.to_numpy()
            % _WORD_PARTITIONS
        )
        token_arrays = [pa.array([], pa.binary())]
        word_indices = np.empty(len(words), np.int32)
        for partition_id in np.unique(partition_ids):
            rows = np.flatnonzero(partition_ids == partition_id)
            encoded = words.take(rows).dictionary_encode()
            spaced = pc.replace_substring_regex(
                encoded.dictionary, r"([a-zß-öø-ÿ])([[:punct:]]+)$", r"\1 \2"
            )
            pretokens = split_words(spaced)
            word_indices[rows] = encoded.indices.to_numpy() + sum(
                map(len, token_arrays)
            )
            token_arrays.append(
                concatenate(
                    self._each_word(pretokens.vocabulary),
                    pretokens.codes,
                    pretokens.offsets,
                )
            )
            release_memory()
        return pa.concat_arrays(token_arrays), word_indices

    def _each_word(self, words: pa.Array) -> pa.Array:
        """Encode each word, batching alphabetic words to reduce call overhead if their tokens mark word boundaries."""
        is_alpha = pc.utf8_is_alpha(words)
        alpha_words = words.filter(is_alpha)
        is_non_alpha = pc.invert(is_alpha)
        offsets = pa.array(
            [*range(0, len(alpha_words), self._WORDS_PER_CALL), len(alpha_words)],
            pa.int32(),
        )
        ids, _ = from_binary(
            self._whole(
                pc.binary_join(pa.ListArray.from_arrays(offsets, alpha_words), " ")
            ),
            "<u4",
        )
        ends = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
        if len(ends) != len(alpha_words):
            return self._whole(words)
        encoded = pc.replace_with_mask(
            pa.nulls(len(words), pa.binary()),
            is_alpha,
            to_binary(ids, np.append(0, ends)),
        )
        return pc.replace_with_mask(
            encoded, is_non_alpha, self._whole(words.filter(is_non_alpha))
        )
