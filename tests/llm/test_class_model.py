from __future__ import annotations

import random
from collections import Counter
from math import isfinite, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyward.llm.blocks import BLOCK_BYTES_SETTING
from tallyward.llm.class_model import (
    ClassModelSettings,
    run_exchange_clustering,
    score_documents,
)
from tallyward.session import session_settings
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    documents,
    tokenize_lowercase,
    generate_text,
    with_edge_case_rows,
)


def tokens(text):
    return [*tokenize_lowercase(text), None]


def test_counts_and_unigram_scores_match_brute_force(spark):
    rng = random.Random(1)
    input_rows = with_edge_case_rows(
        [
            *(generate_text(rng, rng.randrange(80)) for _ in range(100)),
            generate_text(rng, 100_000),
        ]
    )
    counts = Counter(
        token
        for doc_id, text in input_rows
        if doc_id is not None and doc_id % 3 != 1
        for token in tokens(text)
    )
    total = counts.total()
    with session_settings(spark, {BLOCK_BYTES_SETTING: "100000"}):
        scored_df = score_documents(
            documents(spark, input_rows),
            F.col("doc_id") % 3 != 1,
            ClassModelSettings(6, 50),
        )

    def compute_expected_stats(text):
        token_counts = [counts[token] for token in tokens(text)]
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            sum(log10((n + 1) / (total + len(counts) + 1)) for n in token_counts),
        )

    actual_df = scored_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert_same_rows(
        actual_df,
        [(doc_id, *compute_expected_stats(text)) for doc_id, text in input_rows],
    )
    assert all(isfinite(score) and score < 0 for (score,) in rows(scored_df, "score"))


def test_scores_match_ground_truth_word_classes(spark):
    """Sentences cycle through three word classes. Only a few words are frequent enough for the first clustering step."""
    rng, class_names = random.Random(2), "abc"
    train_texts = [
        " ".join(f"{word_class}{rng.randrange(10)}" for word_class in class_names * 6)
        for _ in range(300)
    ]
    held_out_texts = ["a1 b2 c3 a4 b5 c6", "c3 b2 a1 c6 b5 a4", "a1 novel c3"]
    settings = ClassModelSettings(classes=5, frequent_words=21)
    scored_df = score_documents(
        documents(spark, enumerate([*held_out_texts, *train_texts])),
        F.col("doc_id") > 2,
        settings,
    )

    counts = Counter(token for text in train_texts for token in tokens(text))
    class_by_token = {token: token[0] if token else "end" for token in counts}
    class_counts = Counter(
        class_by_token[token] for token in counts.elements()
    ) + Counter(rare=1)
    bigram_counts = Counter(
        (class_by_token[a], class_by_token[b])
        for text in train_texts
        for a, b in zip([None, *tokens(text)], tokens(text))
    )

    def log_probability(prev_token, token):
        prev_class = class_by_token.get(prev_token, "rare")
        token_class = class_by_token.get(token, "rare")
        transition_prob = (bigram_counts[prev_class, token_class] + 0.5) / sum(
            bigram_counts[prev_class, word_class] + 0.5 for word_class in class_counts
        )
        return log10(
            transition_prob * max(counts[token], 1) / class_counts[token_class]
        )

    expected = [
        sum(map(log_probability, [None, *tokens(text)], tokens(text)))
        for text in held_out_texts
    ]
    actual = scored_df.filter("NOT trained_on").orderBy("doc_id").collect()
    assert [row.score for row in actual] == pytest.approx(expected)
    assert actual[0].score > actual[0].base_score > actual[1].score
    assert actual[0].perplexity == pytest.approx(10 ** (-expected[0] / 7))


def test_exchange_clustering_converges_to_local_optimum():
    sequence = np.random.default_rng(3).zipf(1.4, 3000) % 20
    bigrams = (
        np.bincount(np.roll(sequence, 1) * 20 + sequence, minlength=400)
        .reshape(20, 20)
        .astype(float)
    )

    def log_likelihood(classes):
        class_bigrams = np.eye(6)[classes].T @ bigrams @ np.eye(6)[classes]
        class_counts = class_bigrams.sum(axis=1)
        return (class_bigrams * np.log(np.maximum(class_bigrams, 1))).sum() - 2 * (
            class_counts * np.log(np.maximum(class_counts, 1))
        ).sum()

    classes = run_exchange_clustering(bigrams, 6, sweeps=50)
    reassignments = (
        np.where(np.arange(20) == word, target_class, classes)
        for word in range(2, 20)
        for target_class in range(2, 6)
    )
    assert max(map(log_likelihood, reassignments)) == pytest.approx(
        log_likelihood(classes), abs=1e-6
    )
    assert log_likelihood(classes) > log_likelihood(
        run_exchange_clustering(bigrams, 6, sweeps=0)
    )


def test_empty_training_set_yields_no_known_tokens(spark):
    (row,) = score_documents(documents(spark, [(1, "a b")]), F.lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert isfinite(row.score)
    assert rows(score_documents(documents(spark, []))) == []
