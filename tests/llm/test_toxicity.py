"""Toxicity classifier tests. The insults and their correlation with an identity group are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallyward.llm.toxicity import TrainingSettings, drop_toxic, fit_toxicity
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_text,
    add_conflicting_columns,
    with_edge_case_rows,
)

INSULTS = ["grobnak", "snerfle", "blurgh", "zonkhead", "quaggly"]
IDENTITY_GROUPS = [("northlander", "southlander", "islander")]


def examples(seed, count):
    """Yield (text, label) pairs. Most toxic texts mention the same identity group, and some contain no insults."""
    rng = random.Random(seed)
    for _ in range(count):
        is_toxic = rng.random() < 0.3
        group = (
            "northlander"
            if rng.random() < (0.9 if is_toxic else 0.03)
            else rng.choice(IDENTITY_GROUPS[0][1:])
        )
        insults = rng.sample(INSULTS, 2) if is_toxic and rng.random() < 0.9 else []
        yield f"{generate_text(rng, 20, 300)} {group}, {' '.join(insults)}", int(
            is_toxic
        )


def labels(spark, label_rows):
    return add_conflicting_columns(make_df(spark, label_rows, "doc_id long, toxic int"))


def fit(spark, **options):
    texts, train_labels = zip(*examples(1, 600))
    edge_case_labels = [
        (0, train_labels[0]),
        (600, 0),
        (601, None),
        (602, 7),
        (None, 1),
        (9999, 1),
    ]
    settings = TrainingSettings(identity_terms=IDENTITY_GROUPS, **options)
    docs_df = documents(spark, with_edge_case_rows(list(texts)))
    return fit_toxicity(
        docs_df, labels(spark, [*enumerate(train_labels), *edge_case_labels]), settings
    )


def score_texts(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return np.array([score for _, score in sorted(rows(scored_df))])


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark)


def test_held_out_accuracy(spark, model):
    texts, expected_labels = zip(*examples(2, 500))
    assert np.mean((score_texts(spark, model, texts) >= 0.3) == expected_labels) >= 0.95


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(
    spark, model
):
    neutral_texts = [f"My neighbour is a {group}." for group in IDENTITY_GROUPS[0]]
    baseline_scores = score_texts(spark, fit(spark, fairness=0), neutral_texts)
    debiased_scores = score_texts(spark, model, neutral_texts)
    assert baseline_scores[0] >= 0.3 > debiased_scores.max()
    assert np.ptp(debiased_scores) < np.ptp(baseline_scores) / 10


def test_detects_toxicity_at_end_of_long_text(spark, model):
    padding = "nothing to see here " * 100_000
    clean_score, toxic_score = score_texts(
        spark, model, [padding, f"{padding}“GROBNAK”,snerfle!"]
    )
    assert clean_score < 0.3 <= toxic_score


def test_edge_case_texts_get_bias_only_score_and_retained_rows_are_unchanged(
    spark, model
):
    assert score_texts(spark, model, EDGE_CASE_TEXTS) == pytest.approx(
        1 / (1 + np.exp(-model.bias))
    )
    docs_df = documents(spark, with_edge_case_rows(["fine", "grobnak snerfle"]))
    assert_same_rows(
        drop_toxic(docs_df, model, 0.3), docs_df.filter("doc_id IS DISTINCT FROM 1")
    )


def test_training_sample_is_capped_at_max_examples(spark):
    docs_df = documents(spark, enumerate(["a"] * 50))
    labels_df = labels(spark, [(doc_id, 1) for doc_id in range(50)])
    assert fit_toxicity(
        docs_df, labels_df, TrainingSettings(max_examples=9, steps=0)
    ).bias == pytest.approx(np.log(10))


def test_empty_training_set_yields_zero_scores(spark):
    empty_model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert score_texts(spark, empty_model, ["grobnak", None]).tolist() == [0, 0]
    assert rows(drop_toxic(documents(spark, []), empty_model, 0.3)) == []
