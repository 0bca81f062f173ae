from __future__ import annotations

import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm.bpe import SPLIT_PATTERN, Vocabulary, decode, encode, encode_words
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    documents,
    make_df,
    generate_text,
    get_tokenizer_path,
    with_edge_case_rows,
)


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def coders(request):
    vocabulary = Vocabulary.from_file(get_tokenizer_path(request.param))
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return vocabulary, tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_token_ids_match_tiktoken_and_round_trip(spark, coders):
    vocabulary, reference_encoder = coders
    rng = random.Random(1)
    alphabet = "".join(
        map(
            chr,
            [
                *range(0x250),
                *range(0x391, 0x3A1),
                *range(0x2000, 0x2060),
                *range(0x3000, 0x3090),
            ],
        )
    )
    random_texts = [
        "".join(rng.choices(alphabet + " \n'" * 99, k=200)) for _ in range(100)
    ]
    input_rows = with_edge_case_rows(
        [
            *random_texts,
            generate_text(rng, 100_000),
            "a" * 20_001,
            "ab" * 5000,
            " " * 3000 + "=" * 3000,
        ]
    )
    encoded_df = encode(documents(spark, input_rows), vocabulary, replay_bytes=20_000)
    expected = [
        (
            doc_id,
            pack_token_ids(reference_encoder.encode_ordinary(text or "")),
            (text or "").encode(),
        )
        for doc_id, text in input_rows
    ]
    assert_same_rows(encoded_df.select("*", decode("ids", vocabulary)), expected)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text("aelnst", min_size=1, max_size=40), max_size=40))
def test_overlapping_pair_merges_match_tiktoken(coders, words):
    vocabulary, reference_encoder = coders
    actual = encode_words(pa.array(words, pa.binary()), vocabulary).to_pylist()
    assert actual == [
        pack_token_ids(reference_encoder.encode_ordinary(word)) for word in words
    ]


def test_merges_lowest_rank_first_with_leftmost_tiebreak():
    vocabulary = Vocabulary(
        {bytes([byte]): byte for byte in range(256)}
        | {b"bc": 256, b"ab": 257, b"aa": 258}
    )
    actual = encode_words(
        pa.array([b"abc", b"aaa", b"a", b"b"]), vocabulary
    ).to_pylist()
    assert actual == [
        pack_token_ids([97, 256]),
        pack_token_ids([258, 97]),
        pack_token_ids([97]),
        pack_token_ids([98]),
    ]


def test_decodes_invalid_ids_to_null_and_handles_empty_input(spark):
    vocabulary = Vocabulary({bytes([byte]): byte for byte in range(256)})
    ids_df = make_df(
        spark,
        [
            (None,),
            (b"abc",),
            (pack_token_ids([97, 999]),),
            (pack_token_ids([195]),),
            (b"",),
        ],
        "ids binary",
    )
    assert rows(ids_df.select(decode("ids", vocabulary))) == [
        (None,),
        (None,),
        (None,),
        (b"\xc3",),
        (b"",),
    ]
    assert rows(encode(documents(spark, []), vocabulary)) == []
    assert rows(encode(documents(spark, [(1, None)]), vocabulary)) == [(1, b"")]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})
