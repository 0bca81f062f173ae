"""Score documents with a class-based bigram model (Brown et al., 1992) trained on the corpus itself.

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

Classes are assigned by exchange clustering (Kneser and Ney, 1993) in two stages. First, frequent words are moved
between classes until no move improves the likelihood, using a fixed-size bigram count matrix. All other words start
in the rare class and get a single exchange step on the executors, based on the classes of their neighbours across
the corpus. Transitions and emissions are then counted with the final class assignments.

All counts cover the full training set. The vocabulary is unbounded and is never collected or broadcast. Words are
identified by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import log, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm.blocks import Arrays, Step, run_corpus_lookup
from tallyward.llm.storage import interim, store, use_small_batches
from tallyward.llm.text import (
    from_binary,
    hash_strings,
    rebatch,
    iter_slices,
    split_words,
    text_or_empty,
    to_binary,
)

# Reserved classes: END for the end token (which also precedes a text's first word), RARE for rare and unseen words.
END, RARE = 0, 1
_RESERVED = 2
_END_HASH = np.uint64(0)

# Bytes of text over which a task pre-aggregates word counts before emitting them.
_COUNTING_BYTES = 12 << 20


@dataclass(frozen=True)
class ClassModelSettings:
    """Model size and clustering parameters.

    The top `frequent_words` words are clustered in up to `sweeps` exchange passes. Their bigram counts (at most
    `frequent_words` squared) and the class transitions are the only counts collected to the driver. `smoothing` is
    added to every transition count.
    """

    classes: int = 32
    frequent_words: int = 768
    sweeps: int = 10
    smoothing: float = 0.5

    def __post_init__(self) -> None:
        if (
            not _RESERVED < self.classes <= 256
            or self.frequent_words < 1
            or self.smoothing <= 0
        ):
            raise ValueError(
                "There must be 3 to 256 classes, at least one frequent word, and some smoothing."
            )


def score_documents(
    docs: DataFrame,
    training: Column | None = None,
    settings: ClassModelSettings = ClassModelSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on the rows where `training` is true (all rows by default) and score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Returns the id,
    `trained_on`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and two log10 probabilities of the
    text: `base_score` under an add-one unigram model, and `score` under the class model, with its `perplexity`.
    Out-of-vocabulary words are treated as one extra word in the rare class with a count of one.

    Null or empty text yields only the end token, and long text is never truncated. The output has one row per input
    row, including null and duplicate ids, and duplicate rows each count towards training. With no training rows,
    all tokens are unknown but scores remain finite. Empty input gives empty output. A word keeps its current class
    on a tie. Other columns are ignored.
    """
    use_small_batches(docs.sparkSession)
    trained_on = F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    input_df = docs.select(
        F.col(id_column).alias("id"),
        text_or_empty(text_column).alias("text"),
        trained_on.alias("trained_on"),
    )
    train_texts = input_df.filter("trained_on").select("text")
    frequent, train_tokens, distinct_tokens = _find_frequent_words(
        train_texts, settings.frequent_words
    )
    bigrams = _count_bigrams(
        train_texts,
        "text",
        partial(_texts_to_word_indices, frequent),
        _RESERVED + len(frequent),
    )
    classes = run_exchange_clustering(bigrams, settings.classes, settings.sweeps)
    membership = np.eye(settings.classes)[classes]
    clustering = _Clustering(frequent, classes, membership.T @ bigrams @ membership)

    stats_schema = (
        f"id {input_df.schema['id'].dataType.simpleString()}, trained_on boolean, n_tokens long, n_known long, "
        "log_counts_plus_one double, log_counts double, classes binary"
    )
    doc_stats = store(
        run_corpus_lookup(
            input_df,
            Step(
                clustering.block_contexts,
                "word array<long>, context array<short>, count array<int>",
            ),
            Step(
                clustering.classify_words, "count array<long>, word_class array<short>"
            ),
            Step(_compute_document_stats, stats_schema),
        )
    )
    sequences = doc_stats.filter("trained_on").select("classes")
    transitions = _count_bigrams(
        sequences,
        "classes",
        lambda values: from_binary(values, "u1")[0],
        settings.classes,
    )
    score = F.col("log_counts") + _class_log_probability(
        transitions, settings.smoothing
    )("classes")
    base_score = F.col("log_counts_plus_one") - F.col("n_tokens") * log10(
        train_tokens + distinct_tokens + 1
    )
    return doc_stats.select(
        F.col("id").alias(id_column),
        "trained_on",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
    ).withColumn("perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens")))


def run_exchange_clustering(
    bigrams: np.ndarray, num_classes: int, sweeps: int
) -> np.ndarray:
    """Assign a class to each word from the bigram counts. `END` and `RARE` keep their reserved classes.

    Each word in turn is removed from its class and reassigned to maximise the class bigram model's likelihood.
    """
    words = np.arange(len(bigrams))
    classes = np.where(
        words < _RESERVED,
        words,
        _RESERVED + (words - _RESERVED) % (num_classes - _RESERVED),
    )
    membership = np.eye(num_classes)[classes]
    class_bigrams = membership.T @ bigrams @ membership
    for _ in range(sweeps):
        previous_classes = classes.copy()
        for word in words[_RESERVED:]:
            current_class = classes[word]
            self_loops = bigrams[word, word]
            outgoing = np.bincount(classes, bigrams[word], num_classes)
            incoming = np.bincount(classes, bigrams[:, word], num_classes)
            outgoing[current_class] -= self_loops
            incoming[current_class] -= self_loops
            _update_class_counts(
                class_bigrams, current_class, -incoming, -outgoing, -self_loops
            )
            gains = _log_likelihood_gains(class_bigrams, incoming, outgoing, self_loops)
            best_class = _RESERVED + gains[_RESERVED:].argmax()
            classes[word] = (
                current_class
                if np.isclose(gains[best_class], gains[current_class], rtol=1e-9)
                else best_class
            )
            _update_class_counts(
                class_bigrams, classes[word], incoming, outgoing, self_loops
            )
        if np.array_equal(classes, previous_classes):
            break
    return classes


def _update_class_counts(
    class_bigrams: np.ndarray,
    word_class: int,
    incoming: np.ndarray,
    outgoing: np.ndarray,
    self_loops: float,
) -> None:
    class_bigrams[:, word_class] += incoming
    class_bigrams[word_class] += outgoing
    class_bigrams[word_class, word_class] += self_loops


def _log_likelihood_gains(
    class_bigrams: np.ndarray,
    incoming: np.ndarray,
    outgoing: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the log-likelihood change from adding a word with these transition counts to each class."""

    def xlogx_delta(counts: np.ndarray, added: np.ndarray | float) -> np.ndarray:
        return (counts + added) * np.log(
            np.maximum(counts + added, 1)
        ) - counts * np.log(np.maximum(counts, 1))

    cross_class = xlogx_delta(class_bigrams, outgoing) + xlogx_delta(
        class_bigrams.T, incoming
    )
    np.fill_diagonal(cross_class, 0)
    same_class = xlogx_delta(class_bigrams.diagonal(), incoming + outgoing + self_loops)
    return (
        cross_class.sum(axis=1)
        + same_class
        - 2
        * xlogx_delta(class_bigrams.sum(axis=1) + incoming, outgoing.sum() + self_loops)
    )


class _Tokens(NamedTuple):
    """Tokenized texts, each followed by an end token. `codes` index into `words`, the sorted distinct hashes."""

    words: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def _tokens(texts: pa.ChunkedArray) -> _Tokens:
    tokenized = split_words(pc.ascii_lower(texts))
    words, word_indices = np.unique(
        np.append(hash_strings(tokenized.vocabulary), _END_HASH), return_inverse=True
    )
    codes = np.insert(
        word_indices[tokenized.codes], tokenized.offsets[1:], word_indices[-1]
    )
    return _Tokens(words, codes, tokenized.offsets + np.arange(len(tokenized.offsets)))


def _find_frequent_words(texts: DataFrame, limit: int) -> tuple[np.ndarray, int, int]:
    """Return the top word hashes by descending frequency, the total token count and the distinct token count."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "text", _COUNTING_BYTES):
            tokens = _tokens(batch["text"])
            yield pa.record_batch(
                {
                    "word": tokens.words.view(np.int64),
                    "count": np.bincount(tokens.codes),
                }
            )

    with interim(texts.sparkSession) as persist:
        counts = persist(
            texts.mapInArrow(count_words, "word long, count long")
            .groupBy("word")
            .agg(F.sum("count").alias("n"))
        )
        total_tokens, distinct_tokens = counts.agg(F.sum("n"), F.count("*")).first()
        top_words = (
            counts.filter(F.col("word") != int(_END_HASH))
            .orderBy(F.desc("n"), "word")
            .limit(limit)
            .collect()
        )
    return (
        np.array([row.word for row in top_words], np.int64).view(np.uint64),
        total_tokens or 0,
        distinct_tokens,
    )


def _lookup_word_indices(frequent: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Map each word to its bigram matrix row: `END`, `RARE`, or a dedicated row for a frequent word."""
    indices = (
        pc.index_in(pa.array(words), pa.array(frequent))
        .fill_null(RARE - _RESERVED)
        .to_numpy()
        + _RESERVED
    )
    return np.where(words == _END_HASH, END, indices)


def _texts_to_word_indices(frequent: np.ndarray, texts: pa.ChunkedArray) -> np.ndarray:
    tokens = _tokens(texts)
    return _lookup_word_indices(frequent, tokens.words)[tokens.codes]


def _count_bigrams(
    df: DataFrame,
    column: str,
    encode: Callable[[pa.ChunkedArray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Return the bigram count matrix for `size` symbols. Every text ends in `END`, so texts can be concatenated."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size * size, np.int64)
        for batch in rebatch(batches, column):
            sequence = encode(batch[column]).astype(np.int64)
            counts += np.bincount(
                np.roll(sequence, 1) * size + sequence, minlength=len(counts)
            )
        pair_indices = np.flatnonzero(counts)
        yield pa.record_batch({"pair": pair_indices, "count": counts[pair_indices]})

    totals = (
        df.mapInArrow(count_partition, "pair long, count long")
        .groupBy("pair")
        .agg(F.sum("count").alias("n"))
        .toArrow()
    )
    return (
        np.bincount(totals["pair"].to_numpy(), totals["n"].to_numpy(), size * size)
        .reshape(size, size)
        .astype(float)
    )


class _Clustering(NamedTuple):
    """Class assignments for the frequent words, and class bigram counts with all other words in `RARE`."""

    frequent: np.ndarray
    classes: np.ndarray
    pairs: np.ndarray

    def block_contexts(self, block: pa.Table) -> tuple[np.ndarray, Arrays]:
        """Count each word's training contexts: 0 is its total, then the preceding classes, then the following ones."""
        tokens = _tokens(block["text"])
        num_classes = len(self.pairs)
        num_contexts = 1 + 2 * num_classes
        codes = tokens.codes[
            np.repeat(block["trained_on"].to_numpy(), np.diff(tokens.offsets))
        ]
        classes = self.classes[_lookup_word_indices(self.frequent, tokens.words)][codes]
        is_rare = classes == RARE
        neighbours = [
            1 + np.roll(classes, 1)[is_rare],
            1 + num_classes + np.roll(classes, -1)[is_rare],
        ]
        keys = [
            np.arange(len(tokens.words)) * num_contexts,
            *(
                codes[is_rare] * num_contexts + context_ids
                for context_ids in neighbours
            ),
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        words = tokens.words[keys // num_contexts]
        contexts = (keys % num_contexts).astype(np.int16)
        counts[contexts == 0] = np.bincount(codes, minlength=len(tokens.words))
        return words, {
            "word": words.view(np.int64),
            "context": contexts,
            "count": counts.astype(np.int32),
        }

    def classify_words(self, entries: Arrays) -> tuple[np.ndarray, Arrays]:
        """Sum each word's counts and reassign rare words whose log-likelihood gain exceeds log(number of classes).

        Without this penalty, a word seen once would overfit to its single context.
        """
        words, word_indices = np.unique(
            entries["word"].view(np.uint64), return_inverse=True
        )
        is_total = entries["context"] == 0
        counts = np.bincount(
            word_indices[is_total], entries["count"][is_total], len(words)
        ).astype(np.int64)

        # To first order, a word's gain in a class is the log probability of its neighbours given that class.
        num_classes = len(self.pairs)
        class_sizes = self.pairs.sum(axis=1)
        prior = np.tile((class_sizes + 1) / (class_sizes + 1).sum(), 2)
        log_probs = np.log(
            (np.hstack((self.pairs.T, self.pairs)) + num_classes * prior)
            / (class_sizes + num_classes)[:, None]
        )
        rare_indices = word_indices[~is_total]
        contexts = entries["context"][~is_total].astype(np.intp) - 1
        context_counts = entries["count"][~is_total]
        classes = self.classes[_lookup_word_indices(self.frequent, words)]
        best_gain = np.full(len(words), log(num_classes))
        for candidate in _RESERVED + np.flatnonzero(class_sizes[_RESERVED:]):
            gain = np.bincount(
                rare_indices,
                context_counts * (log_probs[candidate] - log_probs[RARE])[contexts],
                len(words),
            )
            classes[gain > best_gain] = candidate
            best_gain = np.maximum(best_gain, gain)
        return is_total, {
            "count": counts[word_indices[is_total]],
            "word_class": classes[word_indices[is_total]].astype(np.int16),
        }


def _compute_document_stats(block: pa.Table, answers: Arrays) -> pa.Table:
    """Compute each document's class sequence, token counts and sums of log word counts."""
    tokens = _tokens(block["text"])
    counts = answers["count"]

    def sum_per_document(word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[tokens.codes], tokens.offsets[:-1])

    return pa.table(
        {
            "id": block["id"],
            "trained_on": block["trained_on"],
            "n_tokens": np.diff(tokens.offsets),
            "n_known": sum_per_document((counts > 0).astype(np.int64)),
            "log_counts_plus_one": sum_per_document(np.log10(counts + 1)),
            "log_counts": sum_per_document(np.log10(np.maximum(counts, 1))),
            "classes": to_binary(
                answers["word_class"].astype(np.uint8)[tokens.codes], tokens.offsets
            ),
        }
    )


def _class_log_probability(
    transitions: np.ndarray, smoothing: float
) -> Callable[[str], Column]:
    """Build a UDF that sums log10(transition probability / target class size) over a class sequence."""
    class_sizes = transitions.sum(axis=0)
    class_sizes[RARE] += 1
    class_sizes[END] = max(class_sizes[END], 1)
    smoothed = transitions + smoothing
    log_probs = np.log10(
        smoothed
        / smoothed[:, class_sizes > 0].sum(axis=1, keepdims=True)
        / np.maximum(class_sizes, 1)
    )

    def score_sequences(sequences: pa.Array) -> pa.Array:
        scores = np.empty(len(sequences))
        for batch_slice in iter_slices(sequences):
            classes, offsets = from_binary(sequences[batch_slice], "u1")
            scores[batch_slice] = np.add.reduceat(
                log_probs[np.roll(classes, 1), classes], offsets[:-1]
            )
        return pa.array(scores)

    return F.arrow_udf(score_sequences, "double")
