from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tallyward.llm.quality_rules import Threshold, assess_quality, filter_by_quality
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    documents,
    capture_query_plan,
    generate_text,
    with_edge_case_rows,
    words,
)


def reference_text_stats(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b\n", "a\n", "\n \n", "#* ", "é\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    passage = generate_text(rng, 30)
    input_rows = with_edge_case_rows(
        [
            *texts,
            "a " * 8,
            "a " * 9,
            f"{passage} {generate_text(rng, 200_000)} {passage}",
        ]
    )
    stat_names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    actual_df = assess_quality(documents(spark, input_rows)).select(
        "doc_id", *(f"quality.{name}" for name in stat_names)
    )
    assert_same_rows(
        actual_df,
        [(doc_id, *reference_text_stats(text)) for doc_id, text in input_rows],
    )


def test_each_low_quality_text_fails_only_the_expected_rule(spark):
    clean_words = words(generate_text(random.Random(2), 60))
    text_by_failed_rule = {
        None: " ".join(clean_words),
        "n_words": " ".join(clean_words[:19]),
        "mean_word_length": " ".join(
            word if word == "the" else word * 6 for word in clean_words
        ),
        "symbols_per_word": "# ".join(clean_words).replace("the#", "the"),
        "stop_word_ratio": " ".join(word for word in clean_words if word != "the"),
        "stutter_ratio": " ".join(f"{word} {word}" for word in clean_words),
        "repeat_word_ratio": " ".join(clean_words * 2),
        "capital_ratio": " ".join(clean_words).upper(),
        "non_letter_ratio": " 20240101 ".join(clean_words),
        "dup_line_ratio": "\nhome\nback\n".join(clean_words),
        "bullet_line_ratio": "- " + " ".join(clean_words),
        "ellipsis_line_ratio": " ".join(clean_words) + "... ",
    }
    failed_rules = dict(
        rows(
            assess_quality(documents(spark, enumerate(text_by_failed_rule.values()))),
            "doc_id",
            "quality.failed",
        )
    )
    assert [failed_rules[doc_id] for doc_id in range(len(text_by_failed_rule))] == [
        [name] if name else [] for name in text_by_failed_rule
    ]


def test_threshold_bounds_are_inclusive(spark):
    docs_df = documents(spark, enumerate(["a", "a b", "a b c", "a b c d"]))
    assert sorted(
        rows(filter_by_quality(docs_df, [Threshold("n_words", 2, 3)]), "doc_id")
    ) == [(1,), (2,)]
    assert filter_by_quality(docs_df, [], stop_words=[]).count() == 4


def test_filter_leaves_passing_rows_unchanged(spark):
    docs_df = documents(
        spark, with_edge_case_rows([generate_text(random.Random(3), 50)])
    ).withColumnRenamed("label", "quality")
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df, docs_df.filter("doc_id = 0 OR doc_id IS NULL"))
    assert filter_by_quality(documents(spark, [])).count() == 0


def test_rejects_unknown_signals():
    with pytest.raises(ValueError, match="Unknown signal"):
        Threshold("charm", minimum=1)


def test_plan_has_single_generate_and_no_python_udf_or_shuffle(spark, capsys):
    plan = capture_query_plan(filter_by_quality(documents(spark, [(1, "a")])), capsys)
    assert plan.count("Generate") == 1
    assert not re.search("Python|Arrow|Exchange", plan)
