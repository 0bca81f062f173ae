from __future__ import annotations

import random
import struct
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyward.llm import packing
from tallyward.llm.packing import (
    Capacity,
    assemble_sequences,
    best_fit,
    chunk_documents,
    pack,
    tokenize,
)
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_text,
    get_tokenizer_path,
    with_edge_case_rows,
)


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_bin_packing(lengths, capacity, rule):
    residual_capacities, assignments = [], []
    for length in lengths:
        demand = (length, 1, length**2)

        def compute_placement_cost(bin_index):
            terms = zip(
                capacity.weights,
                capacity.limits,
                residual_capacities[bin_index],
                demand,
            )
            if rule == "dot_product":
                return -sum(
                    weight / limit**2 * required * residual
                    for weight, limit, residual, required in terms
                )
            return sum(
                weight / limit**2 * (residual - required) ** 2
                for weight, limit, residual, required in terms
            )

        feasible_bins = [
            bin_index
            for bin_index, residual in enumerate(residual_capacities)
            if all(r >= d for r, d in zip(residual, demand))
        ]
        if not feasible_bins:
            residual_capacities.append(capacity.limits)
        assignments.append(
            min(
                feasible_bins,
                key=compute_placement_cost,
                default=len(residual_capacities) - 1,
            )
        )
        residual_capacities[assignments[-1]] = [
            residual - required
            for residual, required in zip(residual_capacities[assignments[-1]], demand)
        ]
    return assignments


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.integers(1, 22), max_size=50),
    st.sampled_from(["residual_norm", "dot_product"]),
)
def test_best_fit_matches_brute_force_under_all_three_limits(lengths, rule):
    capacity = Capacity(tokens=32, documents=4, attention=512, weights=(1, 0.5, 0.25))
    assert best_fit(np.array(lengths), capacity, rule)[
        0
    ].tolist() == reference_bin_packing(lengths, capacity, rule)


def test_best_fit_uses_near_optimal_bin_count():
    lengths = -np.sort(
        -np.random.default_rng(1).lognormal(6.4, 1, 8192).clip(1, 4096).astype(int)
    )
    assert (
        best_fit(lengths, Capacity(), "residual_norm")[0].max() + 1
        <= 1.002 * lengths.sum() / 4096
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunk_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    random_texts = [
        "".join(rng.choices("aAJHTsSl'.,!9 \n ̱́̌Σé", k=30)) for _ in range(500)
    ]
    random_texts += [
        "".join(rng.choices("aATsSl'.,!?;9  \nΣéİ漢ǅ", k=30)) for _ in range(500)
    ]
    input_rows = with_edge_case_rows([generate_text(rng, 20_000), *random_texts])
    chunks_df = chunk_documents(
        tokenize(documents(spark, input_rows), get_tokenizer_path(name), end_id=1)
    )
    expected = []
    for doc_id, text in input_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        chunks = [
            (start, ids[start : start + 4096]) for start in range(0, len(ids), 4096)
        ]
        expected += [
            (doc_id, chunk_index, start, len(chunk), pack_token_ids(chunk))
            for chunk_index, (start, chunk) in enumerate(chunks)
        ]
    assert_same_rows(chunks_df, expected)


@pytest.mark.parametrize("batch_bytes", [1, 3000, 1 << 20])
def test_token_ids_are_independent_of_batching(monkeypatch, batch_bytes):
    monkeypatch.setattr(packing, "_BATCH_BYTES", batch_bytes)
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("word_bpe_49k.json")))
    texts = [*(f"{generate_text(rng, 200)}." for _ in range(9)), *EDGE_CASE_TEXTS[1:]]
    tables = [
        pa.table({"id": [doc_id, -doc_id], "text": [text, text.upper()]})
        for doc_id, text in enumerate(texts)
    ]
    for table, (doc_ids, token_ids) in zip(
        tables, packing._Encoder(tokenizer.to_str()).encode(tables), strict=True
    ):
        expected = tokenizer.encode_batch(
            table["text"].to_pylist(), add_special_tokens=False
        )
        assert doc_ids.to_pylist() == table["id"].to_pylist()
        assert token_ids.to_pylist() == [
            pack_token_ids(encoding.ids) for encoding in expected
        ]


def test_sequences_respect_capacity_and_preserve_all_chunks(spark):
    rng = random.Random(2)
    capacity = Capacity(tokens=64, documents=5, attention=40**2)
    input_rows = [
        (doc_id, pack_token_ids([doc_id or 0] * rng.randint(1, 90)))
        for doc_id in [*range(300), None]
    ]
    tokenized_df = make_df(
        spark,
        [*input_rows, input_rows[0], (999, None), (998, b"")],
        "doc_id long, ids binary",
    )
    chunks_df = chunk_documents(tokenized_df, capacity)
    packed_df = pack(
        chunks_df.withColumn("offset", F.lit("old")), capacity, pool_pieces=100
    )
    assert_same_rows(packed_df.drop("sequence_id", "offset"), chunks_df)
    assert_same_rows(
        packed_df, pack(chunks_df.repartition(5), capacity, pool_pieces=100)
    )

    chunks_by_sequence = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        chunks_by_sequence[row.sequence_id].append(row)
    for sequence in assemble_sequences(packed_df).collect():
        chunks, lengths = chunks_by_sequence.pop(sequence.sequence_id), sequence.lengths
        assert [row.offset for row in chunks] == [0, *accumulate(lengths)][:-1]
        assert (
            sum(lengths) <= 64
            and len(lengths) <= 5
            and sum(length**2 for length in lengths) <= 40**2
        )
        assert (sequence.ids, sequence.documents) == (
            b"".join(row.ids for row in chunks),
            [row.doc_id for row in chunks],
        )
    assert not chunks_by_sequence


def test_handles_oversized_chunks_null_lengths_and_empty_tables(spark):
    schema = "doc_id long, piece int, length long"
    packed_df = pack(
        make_df(spark, [(1, 0, 11), (2, 0, None), (3, 0, 4)], schema),
        Capacity(tokens=10),
    )
    assert_same_rows(
        packed_df.select("doc_id", "sequence_id", "offset"),
        [(1, 0, 0), (3, 1, 0), (2, 1, 4)],
    )
    assert (
        rows(
            pack(
                chunk_documents(
                    tokenize(
                        documents(spark, []), get_tokenizer_path("word_bpe_49k.json"), 1
                    )
                )
            )
        )
        == []
    )
