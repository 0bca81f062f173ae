"""Heuristic quality filtering: a table of thresholds, compiled into one projection of built-in functions.

No Python runs on the executors and nothing is shuffled. Processing a text of `n` words takes `O(n log n)` time.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.frames import alias_columns
from tallyward.llm.text import WORD_PATTERN, text_or_empty

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it of on or that the this to was with
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au dans de des du en est et la le les par pour que qui sur un une
    al con de del el en la las los no para por que se su un una y
    """.split())

# Maps each ratio to its (numerator, denominator) counts. A zero denominator gives a ratio of zero.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "stutter_ratio": ("n_stutters", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "non_letter_ratio": ("n_non_letters", "word_chars"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNTS = tuple(
    dict.fromkeys(count for pair in RATIOS.values() for count in reversed(pair))
)


@dataclass(frozen=True)
class Threshold:
    """Bounds for a signal in `COUNTS` or `RATIOS`. A text fails if its value is below `minimum` or above `maximum`."""

    signal: str
    minimum: float | None = None
    maximum: float | None = None

    def __post_init__(self) -> None:
        if self.signal not in (*COUNTS, *RATIOS):
            raise ValueError(
                f"Unknown signal {self.signal!r}; choose from {', '.join((*COUNTS, *RATIOS))}."
            )

    def violated_by(self, value: Column) -> Column:
        below_minimum = F.lit(False) if self.minimum is None else value < self.minimum
        return (
            below_minimum
            if self.maximum is None
            else below_minimum | (value > self.maximum)
        )


WEB_PROSE_THRESHOLDS = (
    Threshold("n_words", minimum=20),
    Threshold("mean_word_length", minimum=2, maximum=15),
    Threshold("symbols_per_word", maximum=0.1),
    Threshold("stop_word_ratio", minimum=0.02),
    Threshold("stutter_ratio", maximum=0.4),
    Threshold("repeat_word_ratio", maximum=0.3),
    Threshold("capital_ratio", maximum=0.4),
    Threshold("non_letter_ratio", maximum=0.5),
    Threshold("dup_line_ratio", maximum=0.5),
    Threshold("bullet_line_ratio", maximum=0.9),
    Threshold("ellipsis_line_ratio", maximum=0.5),
)


def assess_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = WEB_PROSE_THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
    text_column: str = "text",
    result_column: str = "quality",
) -> DataFrame:
    """Add a struct of all `COUNTS` and `RATIOS`, `failed` (out-of-bounds signals, in `thresholds` order) and `kept`.

    Lines are split on line feeds and counted only if they contain a word; `n_dup_lines` counts duplicates of earlier
    lines. `n_repeat_words` counts words covered by any 8-gram that occurs more than once in the text, and
    `n_stutters` counts words equal to the previous word. Stop words match in lowercase, capitalised or uppercase form.

    All signals are zero for null or empty text, and text is never truncated. Bounds are inclusive. Rows are
    evaluated independently, so duplicates are retained and empty input produces empty output. All columns are
    preserved, except that an existing `result_column` is replaced.
    """

    def apply_thresholds(counts: Column) -> Column:
        signals = {name: counts[name] for name in COUNTS}
        for name, (numerator, denominator) in RATIOS.items():
            signals[name] = F.coalesce(
                F.try_divide(counts[numerator], counts[denominator]), F.lit(0.0)
            )
        failures = [
            F.when(rule.violated_by(signals[rule.signal]), rule.signal)
            for rule in thresholds
        ]
        failed = F.array_compact(F.array(*failures).cast("array<string>"))
        return F.struct(
            *alias_columns(signals | {"failed": failed, "kept": F.size(failed) == 0})
        )

    counts = _let(
        text_or_empty(text_column), lambda text: _compute_counts(text, stop_words)
    )
    # A single-row generator stops Spark from inlining the expression into every filter and column that uses its fields.
    return docs.withColumn(
        result_column, F.explode(F.transform(F.array(counts), apply_thresholds))
    )


def filter_by_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = WEB_PROSE_THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass `assess_quality`, preserving the input schema."""
    wrapped_df = docs.select(
        F.struct("*").alias("row"), F.col(text_column).alias("text")
    )
    return (
        assess_quality(wrapped_df, thresholds, stop_words)
        .filter("quality.kept")
        .select("row.*")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise recompute it per element inside a lambda."""
    return F.transform(F.array(value), body)[0]


def _compute_counts(text: Column, stop_words: Collection[str]) -> Column:
    stop_word_forms = sorted(
        {
            form
            for word in stop_words
            for form in (word.lower(), word.capitalize(), word.upper())
        }
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matches(SYMBOL),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_WINDOW,
                _let(_sliding_windows(words), _count_repeated_words),
            ).otherwise(0),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_non_letters": count_matches(r"[^\p{L}\p{M}\x20\x09-\x0D]"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•]\s"))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
        }
        return F.struct(*(counts[name].cast("long").alias(name) for name in COUNTS))

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return _let(
        all_words,
        lambda words: _let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _sliding_windows(words: Column) -> Column:
    # Avoid `slice`: inside a lambda, it copies the whole array on every call.
    def build_window(start: Column) -> Column:
        return F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )

    return F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), build_window
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_windows, i - 1)["window"],
                F.get(sorted_windows, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)

    indexed = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_duplicates,
        _let(_let(F.sort_array(indexed), find_duplicate_starts), count_covered),
    ).otherwise(0)
