"""A toxicity classifier regularised against identity-term bias.

Abusive text often names its target, so an unconstrained classifier learns to treat identity terms as toxic and
filters out neutral text about those groups. To counter this, each labelled text that mentions an identity is paired
with copies in which the term is swapped or removed, and the squared difference of their logits is added to the loss
(counterfactual logit pairing; Garg et al., 2019).

The model is a sparse logistic regression on hashed words and word stems. Its weights are non-negative, so padding
abuse with harmless text cannot lower the score. Feature extraction and selection run on the executors, training
uses the selected features of a bounded sample, and scoring is a single map over the scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.frames import first_per_key
from tallyward.llm.storage import interim, use_small_batches
from tallyward.llm.text import (
    hash_strings,
    lengths_to_offsets,
    offsets_to_parent_indices,
    rebatch,
    to_contiguous_array,
    iter_slices,
    split_words,
    text_or_empty,
)

# Identity terms by category. Terms in the same tuple are grammatically interchangeable.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    (
        "americans",
        "chinese",
        "germans",
        "immigrants",
        "indians",
        "mexicans",
        "nigerians",
        "refugees",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

FEATURE_BITS = 24
STEM_LETTERS = 4

_STEPS_PER_SCREENING = 100
_INITIAL_FEATURE_COUNT = 100

# Rows with a null label hold counterfactual pair differences. The key makes the summation order deterministic.
_EXAMPLE_SCHEMA = "key long, label double, columns array<int>, values array<float>"


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training the classifier.

    Training uses at most `max_examples` labelled rows, sampled by ID hash; their IDs are broadcast and their selected
    features are collected to the driver. Each example that mentions an identity gets `swaps` counterfactuals with
    other identity terms and one with the terms removed. `fairness` weights the pairing penalty (0 disables it), and
    `sparsity` weights the L1 penalty.
    """

    max_examples: int = 20_000
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    swaps: int = 2
    fairness: float = 1.0
    sparsity: float = 0.3
    steps: int = 1200


class ToxicityModel(NamedTuple):
    """A fitted model: the hashed toxic features in ascending order, their weights and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic. Text is never truncated; null or empty text scores lowest."""
        features, weights, bias = self

        def score_batch(texts: pa.Array) -> pa.Array:
            logits = np.full(len(texts), bias)
            for row_slice in iter_slices(texts):
                matrix = _extract_features(_normalise_text(texts[row_slice]), features)
                contributions = (
                    matrix.values * weights[features.searchsorted(matrix.columns)]
                )
                logits[row_slice] += np.bincount(
                    matrix.rows, contributions, matrix.height
                )
            return pa.array(_sigmoid(logits))

        return F.arrow_udf(score_batch, "double")(text_or_empty(text))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in `labels`, using only text features.

    Labels with a null or invalid value, a null ID or no matching document are ignored. Examples are deduplicated by
    ID, keeping the first text in sort order, and are toxic if any of their labels is 1. With no toxic examples,
    including on empty input, the model scores every text as non-toxic. Other columns are ignored.
    """
    use_small_batches(docs.sparkSession)
    label = F.col(label_column).cast("double")
    valid_labels = labels.filter(F.col(id_column).isNotNull() & label.isin(0.0, 1.0))
    sample = valid_labels.groupBy(F.col(id_column).alias("id")).agg(
        F.max(label).alias("label")
    )
    sample = sample.orderBy(F.xxhash64("id"), "id").limit(settings.max_examples)
    texts = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    examples = first_per_key(
        texts.join(F.broadcast(sample), "id"), ["id"], [F.col("text")]
    )

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "text"):
            normalised = _normalise_text(to_contiguous_array(batch["text"]))
            keys = batch["key"].to_numpy()
            yield _extract_features(normalised).to_batch(
                keys, to_contiguous_array(batch["label"])
            )
            for indices, differences in _counterfactual_differences(
                normalised, settings
            ):
                yield differences.to_batch(
                    keys[indices], pa.nulls(len(indices), pa.float64())
                )

    keyed = examples.select(F.xxhash64("id").alias("key"), "label", "text")
    with interim(docs.sparkSession) as checkpoint:
        featurised = checkpoint(keyed.mapInArrow(featurise, _EXAMPLE_SCHEMA))
        features, evidence = _select_toxic_features(
            featurised.filter(F.col("label").isNotNull())
        )
        table = (
            _project_features(featurised, features)
            .toArrow()
            .sort_by([("label", "ascending"), ("key", "ascending")])
        )
    targets = table["label"].drop_null().to_numpy()
    if not targets.any():
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf)
    labelled = _SparseMatrix.from_table(table[: len(targets)])
    pairs = _SparseMatrix.from_table(table[len(targets) :])
    return _fit(_Loss(labelled, targets, pairs, evidence, settings), features)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text_column: str = "text"
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving duplicates and the input schema."""
    use_small_batches(docs.sparkSession)
    return docs.filter(model.score(text_column) < threshold)


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    @classmethod
    def from_table(cls, table: pa.Table | pa.RecordBatch) -> _SparseMatrix:
        rows = np.repeat(
            np.arange(len(table), dtype=np.int32),
            pc.list_value_length(table["columns"]).to_numpy(),
        )
        return cls(
            rows,
            *(
                pc.list_flatten(table[name]).to_numpy()
                for name in ("columns", "values")
            ),
            len(table),
        )

    def to_batch(self, keys: np.ndarray, labels: pa.Array) -> pa.RecordBatch:
        offsets = pa.array(
            lengths_to_offsets(np.bincount(self.rows, minlength=self.height)),
            pa.int32(),
        )
        columns = pa.ListArray.from_arrays(offsets, self.columns.astype(np.int32))
        values = pa.ListArray.from_arrays(offsets, self.values.astype(np.float32))
        return pa.record_batch(
            {"key": keys, "label": labels, "columns": columns, "values": values}
        )

    def restricted_to(self, features: np.ndarray) -> _SparseMatrix:
        """Select the given feature columns and reindex them from 0."""
        mask = np.isin(self.columns, features, kind="table")
        return _SparseMatrix(
            self.rows[mask],
            features.searchsorted(self.columns[mask]),
            self.values[mask],
            self.height,
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.height)

    def transposed_times(self, vector: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], num_columns)


def _normalise_text(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace non-word characters with spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")


def _extract_features(
    texts: pa.Array, selected_features: np.ndarray | None = None
) -> _SparseMatrix:
    """Return log(1 + count) of each normalised text's hashed words and stems, limited to `selected_features` if set."""
    words = split_words(texts)
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words.vocabulary, 0, STEM_LETTERS), "-", ""
    )
    text_indices = offsets_to_parent_indices(words.offsets)
    flat_indices = []
    for tokens in (words.vocabulary, stems):
        features = (hash_strings(tokens) >> (64 - FEATURE_BITS)).astype(np.int64)
        mask = (
            slice(None)
            if selected_features is None
            else np.isin(features, selected_features, kind="table")[words.codes]
        )
        flat_indices.append(
            text_indices[mask] << FEATURE_BITS | features[words.codes[mask]]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return _SparseMatrix(
        *np.divmod(flat_indices, 1 << FEATURE_BITS), np.log1p(counts), len(texts)
    )


def _counterfactual_differences(
    texts: pa.Array, settings: TrainingSettings
) -> Iterator[tuple[np.ndarray, _SparseMatrix]]:
    """For each counterfactual variant, yield the indices of texts with identity terms and their feature deltas."""
    replacements = {
        term.lower(): [other.lower() for other in group if other != term] or [""]
        for group in settings.identity_terms
        for term in group
    }
    if not replacements:
        return
    terms = "|".join(map(re.escape, sorted(replacements, key=len, reverse=True)))
    text_indices = np.flatnonzero(
        pc.match_substring_regex(texts, f"(^| )({terms})( |$)").to_numpy(
            zero_copy_only=False
        )
    )
    originals = texts.take(text_indices)
    pattern = re.compile(f"(?<![^ ])({terms})(?![^ ])")
    before = _extract_features(originals)

    def swap_terms(text: str, variant: int) -> str:
        choice = xxhash.xxh3_64_intdigest(text.encode()) + variant
        return pattern.sub(
            lambda m: (
                replacements[m[0]][choice % len(replacements[m[0]])] if variant else ""
            ),
            text,
        )

    for variant in range(settings.swaps + 1):
        after = _extract_features(
            pa.array(
                [swap_terms(text, variant) for text in originals.to_pylist()],
                pa.string(),
            )
        )
        flat_indices = np.concatenate(
            [matrix.rows << FEATURE_BITS | matrix.columns for matrix in (before, after)]
        )
        flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
        delta = np.bincount(inverse, np.concatenate((-before.values, after.values)))
        yield text_indices, _SparseMatrix(
            *np.divmod(flat_indices[delta != 0], 1 << FEATURE_BITS),
            delta[delta != 0],
            len(text_indices),
        )


def _select_toxic_features(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features that are significantly more frequent in toxic texts, with log-ratio lower bounds."""
    counts = F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(
        F.col("label") == 0
    ).alias("clean")
    totals = labelled.agg(*counts).first()
    toxic = F.col("toxic") + 0.5
    clean = F.col("clean") + 0.5
    bound = (
        F.log(toxic / (totals.toxic + 1))
        - F.log(clean / (totals.clean + 1))
        - 2 * F.sqrt(1 / toxic + 1 / clean)
    )
    feature_counts = (
        labelled.select("label", F.explode("columns").alias("feature"))
        .groupBy("feature")
        .agg(*counts)
    )
    selected = feature_counts.filter((F.col("toxic") > 0) & (bound > 0)).select(
        "feature", bound.alias("bound")
    )
    features, bounds = selected.toArrow().sort_by("feature").columns
    return features.to_numpy(), bounds.to_numpy()


def _project_features(examples: DataFrame, features: np.ndarray) -> DataFrame:
    """Project the examples onto the given features, reindexed from 0."""

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _SparseMatrix.from_table(batch).restricted_to(features).to_batch(
                batch["key"], batch["label"]
            )

    return examples.mapInArrow(project_batches, _EXAMPLE_SCHEMA)


def _fit(loss: _Loss, features: np.ndarray) -> ToxicityModel:
    """Minimise log loss plus the pairing and L1 penalties, periodically reselecting the active set of features.

    A feature's L1 penalty decreases as its evidence grows, so a real insult is preferred to a word that merely
    co-occurs with it in a few texts.
    """
    labels, settings = loss.labels, loss.training
    weights = np.append(
        np.zeros(len(features)), np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    )
    for start_step in range(0, settings.steps, _STEPS_PER_SCREENING):
        gradient = loss.slope(weights)[:-1]
        # Activate the features with the steepest gradient relative to their penalty first; few others are then needed.
        candidates = np.argsort(gradient / loss.penalty)[
            : _INITIAL_FEATURE_COUNT + 2 * np.count_nonzero(weights)
        ]
        active_set = np.union1d(
            np.flatnonzero(weights[:-1]), candidates[gradient[candidates] < 0]
        )
        active_with_bias = np.append(active_set, -1)
        num_steps = min(_STEPS_PER_SCREENING, settings.steps - start_step)
        weights[active_with_bias] = loss.restricted_to(active_set).descend(
            weights[active_with_bias], num_steps
        )
    nonzero = weights[:-1] > 0
    return ToxicityModel(
        features[nonzero].astype(np.int64), weights[:-1][nonzero], float(weights[-1])
    )


class _Loss(NamedTuple):
    """The training objective. Its parameter vector holds the feature weights followed by the bias."""

    examples: _SparseMatrix
    labels: np.ndarray
    pairs: _SparseMatrix
    evidence: np.ndarray
    training: TrainingSettings

    @property
    def penalty(self) -> np.ndarray:
        return (
            self.training.sparsity
            * np.sqrt(len(self.labels))
            / (1 + self.evidence) ** 3
        )

    def restricted_to(self, features: np.ndarray) -> _Loss:
        examples = self.examples.restricted_to(features)
        pairs = self.pairs.restricted_to(features)
        return self._replace(
            examples=examples, pairs=pairs, evidence=self.evidence[features]
        )

    def slope(self, weights: np.ndarray) -> np.ndarray:
        residuals = _sigmoid(self.examples.times(weights) + weights[-1]) - self.labels
        log_loss_gradient = self.examples.transposed_times(
            residuals, len(self.evidence)
        )
        return np.append(
            log_loss_gradient + self._pairing_slope(self.pairs, weights) + self.penalty,
            residuals.sum(),
        )

    def descend(self, weights: np.ndarray, num_steps: int) -> np.ndarray:
        """Run accelerated projected gradient descent, with step sizes from a Cauchy-Schwarz bound on the curvature."""
        scale = self.evidence**2 + 1e-3
        curvature = (self.examples.times(scale) + 1) / 4
        pair_curvature = self._pairing_slope(
            self.pairs._replace(values=np.abs(self.pairs.values)), scale
        )
        step_sizes = np.append(
            scale
            / (self.examples.transposed_times(curvature, len(scale)) + pair_curvature),
            1 / curvature.sum(),
        )
        lookahead = weights
        for step in range(num_steps):
            updated = lookahead - step_sizes * self.slope(lookahead)
            updated[:-1] = np.maximum(updated[:-1], 0)
            weights, lookahead = updated, updated + step / (step + 3) * (
                updated - weights
            )
        return weights

    def _pairing_slope(self, pairs: _SparseMatrix, weights: np.ndarray) -> np.ndarray:
        strength = 2 * self.training.fairness / (self.training.swaps + 1)
        return strength * pairs.transposed_times(
            pairs.times(weights), len(self.evidence)
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
