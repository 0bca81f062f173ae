from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tallyward.llm import jaccard_join
from tallyward.llm.blocks import BLOCK_BYTES_SETTING
from tallyward.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tallyward.session import session_settings
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    documents,
    tokenize_lowercase,
    generate_text,
    with_edge_case_rows,
    words,
)


def brute_force_clusters(input_rows, similarity):
    shingle_sets = []
    for doc_id, text in input_rows:
        tokens = tokenize_lowercase(text)
        starts = range(max(len(tokens) - similarity.words + 1, 1) if tokens else 0)
        shingle_sets.append(
            (
                doc_id,
                {tuple(tokens[start : start + similarity.words]) for start in starts},
            )
        )
    component_by_id = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        [entry for entry in shingle_sets if entry[0] is not None], 2
    ):
        overlap = len(left_shingles & right_shingles)
        if overlap and overlap >= Fraction(str(similarity.threshold)) * (
            len(left_shingles) + len(right_shingles) - overlap
        ):
            min_label, max_label = sorted(
                (component_by_id[left_id], component_by_id[right_id])
            )
            component_by_id = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component_by_id.items()
            }
    return [
        (doc_id, len(shingles), component_by_id[doc_id])
        for doc_id, shingles in shingle_sets
    ]


def mutate_text(rng, text, vocab_size):
    tokens = words(text)
    position = rng.randrange(len(tokens))
    tokens[position : position + rng.randrange(2)] = words(
        generate_text(rng, rng.randrange(3), vocab_size)
    )
    return " ".join(tokens)


@pytest.mark.parametrize(
    ("similarity", "vocabulary", "length"),
    [(Similarity(), 50, 45), (Similarity(words=1, threshold=0.7, orders=5), 30, 9)],
)
def test_clusters_match_brute_force(spark, similarity, vocabulary, length):
    rng = random.Random(1)
    # Sampling from chains of edits produces many pairs just above and just below the similarity threshold.
    texts = [generate_text(rng, length, vocabulary) for _ in range(8)]
    while len(texts) < 900:
        texts.append(mutate_text(rng, rng.choice(texts[-60:]) or "a", vocabulary))
    long_text = generate_text(rng, 30_000)
    exactly_at_threshold = ["a b c d e f g", "A b c d e f g H"]
    input_rows = with_edge_case_rows(
        [
            *rng.sample(texts, 400),
            long_text,
            f"{long_text} more",
            *exactly_at_threshold,
            "ONE",
            "",
            None,
        ]
    )
    input_rows += [
        (7, "an id that has a second text"),
        (9999, "an id that has a second text"),
    ]
    with session_settings(spark, {BLOCK_BYTES_SETTING: "50000"}):
        actual_df = near_duplicate_classes(documents(spark, input_rows), similarity)
    expected = brute_force_clusters(input_rows, similarity)
    assert 30 < len({component for *_, component in expected}) < 350
    assert_same_rows(actual_df, expected)


@pytest.fixture
def candidates(monkeypatch):
    """Record the number of candidate pairs in each batch sent for filtering and verification."""
    counts, original_links = [], jaccard_join._links

    def links_spy(pairs_df, *args):
        counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    return counts


def test_large_cluster_avoids_pair_explosion_when_hubs_are_excerpts(spark, candidates):
    original = [f"w{i}" for i in range(100)]
    excerpts = [" ".join(original[start : start + 5]) for start in range(96)]
    near_duplicates = [
        " ".join([*original, *[f"n{i}"] * (1 + i % 4)]) for i in range(1000)
    ]
    clusters_df = near_duplicate_classes(
        documents(spark, enumerate([*excerpts, *near_duplicates]))
    )
    assert dict(rows(clusters_df, "doc_id", "component_id")) == {
        doc_id: min(doc_id, 96) for doc_id in range(1096)
    }
    assert candidates[0] == 0 and sum(candidates) < 5000


def test_large_clusters_and_shared_passages_avoid_pair_explosion(
    spark, hot_keys, candidates
):
    rng = random.Random(2)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 84)
    near_duplicates = [mutate_text(rng, original, 5000) for _ in range(1000)]
    shared_passage_texts = [
        f"{passage} n{i} {generate_text(rng, 19)}" for i in range(1000)
    ]
    clusters_df = near_duplicate_classes(
        documents(
            spark,
            enumerate([*near_duplicates, *[original] * 1000, *shared_passage_texts]),
        )
    )
    assert dict(rows(clusters_df, "doc_id", "component_id")) == {
        doc_id: doc_id if doc_id >= 2000 else 0 for doc_id in range(3000)
    }
    assert sum(candidates) < 10_000


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    text = generate_text(random.Random(3), 80)
    input_rows = [
        (5, text),
        (2, f"{text} too"),
        (2, f"{text} too"),
        (3, "other"),
        (4, None),
        (6, None),
        (None, text),
    ]
    docs_df = documents(spark, input_rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), input_rows[2:])


@pytest.mark.parametrize("given", [[], [(1, None), (2, " ")]])
def test_handles_empty_tables_and_blank_texts(spark, given):
    assert_same_rows(
        near_duplicate_classes(documents(spark, given)),
        [(doc_id, 0, doc_id) for doc_id, _ in given],
    )
