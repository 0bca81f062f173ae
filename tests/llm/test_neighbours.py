from __future__ import annotations

import numpy as np
import pytest

from tallyward.llm.neighbours import Quantiser, build_index
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import make_df, add_conflicting_columns


def table(spark, input_rows):
    return add_conflicting_columns(
        make_df(spark, input_rows, "vec_id long, embedding array<double>")
    )


def make_unit_vectors(count, dimensions, mean_offset):
    vectors = (
        np.random.default_rng(1).standard_normal((count, dimensions)) + mean_offset
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("lean", [0, 2])
def test_estimates_are_unbiased_with_valid_bounds_that_prune_candidates(lean):
    vectors = make_unit_vectors(5000, 64, lean)
    quantiser = Quantiser.around(vectors.mean(axis=0), 256, seed=0)
    ((_, estimates, errors),) = quantiser.estimates(
        vectors[:100], quantiser.encode(vectors[100:])
    )
    exact_scores = vectors[:100] @ vectors[100:].T
    z_scores = (estimates - exact_scores) / errors
    assert abs(z_scores.mean()) < 0.02 and np.mean(np.abs(z_scores) > 3) < 0.005
    assert np.mean(estimates + 3 * errors >= np.sort(exact_scores)[:, [-5]]) < 0.1


def test_recall_against_brute_force_over_several_blocks(spark):
    vectors = make_unit_vectors(3000, 48, 0.2)
    embeddings_df = table(
        spark, enumerate((vectors * np.arange(1, 3001)[:, None]).tolist())
    )
    actual = (
        build_index(embeddings_df)
        .search(embeddings_df.filter("vec_id % 4 = 0"), 5, block_bytes=1_000_000)
        .collect()
    )
    cosines = vectors @ vectors.T - 3 * np.eye(3000)
    expected_pairs = {
        (query_id, neighbour_id)
        for query_id in range(0, 3000, 4)
        for neighbour_id in np.argsort(-cosines[query_id])[:5]
    }
    assert len(actual) == len(expected_pairs)
    assert len(
        expected_pairs & {(row.query_id, row.neighbour_id) for row in actual}
    ) >= 0.99 * len(expected_pairs)
    assert all(
        abs(row.score - cosines[row.query_id, row.neighbour_id]) < 1e-12
        for row in actual
    )


def test_breaks_ties_by_smallest_id_among_many_duplicates(spark):
    vectors = make_unit_vectors(400, 16, 0).tolist()
    embeddings_df = table(spark, enumerate([*vectors, *[vectors[0]] * 200]))
    actual_df = build_index(embeddings_df).search(
        embeddings_df.filter("vec_id IN (0, 401)"), 3, block_bytes=300_000
    )
    expected = [
        (0, 1, 400),
        (0, 2, 401),
        (0, 3, 402),
        (401, 1, 0),
        (401, 2, 400),
        (401, 3, 402),
    ]
    assert_same_rows(actual_df.drop("score"), expected)


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [3e300, 4e300]),
        (3, [-1e-300, 0.0]),
    ]
    embeddings_df = table(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    actual_df = build_index(embeddings_df).search(
        embeddings_df.filter("vec_id IS DISTINCT FROM 3"), 5
    )
    assert_same_rows(
        actual_df, [(1, 1, 2, 0.6), (1, 2, 3, -1.0), (2, 1, 1, 0.6), (2, 2, 3, -0.6)]
    )


@pytest.mark.parametrize("given", [[], [(1, [2.0])]])
def test_search_without_candidates_returns_no_rows(spark, given):
    assert rows(build_index(table(spark, given)).search(table(spark, given), 5)) == []
