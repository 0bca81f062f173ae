"""Exact near-duplicate clustering using a Jaccard self-join on word shingles with multiple prefix filters.

If two sets share at least `k` tokens, their prefixes (all but the last `k - 1` tokens) overlap under any global
ordering. The first ordering, by ascending document frequency, generates candidate pairs. These must also share a
prefix token under several pseudo-random orderings, and only pairs that pass every filter are verified
(Rong et al., 2013).

Three optimizations keep the work linear even when the number of similar pairs is not:

* Shingles unique to one document sort first in every ordering and cannot match. Documents whose prefix contains
  only unique shingles, the majority in any corpus, need no further work once shingles are counted.
* Identical sets are deduplicated and joined through one representative.
* Documents that share a prefix token are first compared with a single hub and then, while many candidates remain,
  with their best candidate. Only pairs that still span two components are checked exhaustively, so a large cluster
  of near-duplicates is never expanded into all of its pairs.

Shingles are compared as 64-bit hashes. Nothing else is approximate, and no candidate is dropped to save work.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.frames import first_per_key
from tallyward.functions.joins import skew_join_lookup
from tallyward.llm.blocks import Arrays, Step, run_corpus_lookup
from tallyward.llm.components import connected_components, with_component
from tallyward.llm.storage import Store, interim, store
from tallyward.llm.text import (
    hash_strings,
    lengths_to_offsets,
    splitmix64_mix,
    split_words,
    text_or_empty,
)

# Verifying this many pairs costs about as much as scheduling another pass to prune them.
_PAIRS_PER_PASS = 200_000


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their sets of `words`-word shingles have a Jaccard similarity of at least `threshold`.

    `orders` is the number of global orderings used for prefix filtering. It does not affect the result.
    """

    words: int = 5
    threshold: float = 0.75
    orders: int = 3

    def __post_init__(self) -> None:
        if self.words < 1 or self.orders < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Words and orders must be at least 1, and the threshold above 0 and at most 1."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a fraction, so that comparisons are exact."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def least_overlaps(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap a set of each size needs to match any other set."""
        numerator, denominator = self.ratio
        return np.maximum(-(-numerator * sizes // denominator), 1)

    def overlap_needed(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap two sets of these sizes need to match."""
        numerator, denominator = self.ratio
        return F.call_function(
            "div",
            numerator * (size + other_size) + numerator + denominator - 1,
            F.lit(numerator + denominator),
        )


def near_duplicate_classes(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, `n_shingles` and `component_id`, the smallest id in its near-duplicate cluster.

    Text is split on ASCII whitespace and A-Z is lowercased. Text shorter than the shingle size yields one shingle.
    Null or blank text yields none and never matches. Long text is never truncated, and the threshold is inclusive.

    The output has one row per input row, so empty input gives empty output. Rows with the same id are treated as one
    document that can match on any of its texts. Rows with a null id never match and get a null component. Other
    columns are ignored.
    """
    input_df = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    with interim(docs.sparkSession) as persist:
        profiles = persist(_build_shingle_profiles(input_df, similarity))
        candidate_docs = profiles.filter(
            F.col("id").isNotNull() & (F.col("prefix_length") > 0)
        )
        sets = persist(first_per_key(candidate_docs, ["digest"], [F.col("id")]))
        exact_matches = skew_join_lookup(
            candidate_docs.select("digest", "id"),
            sets.select("digest", F.col("id").alias("first")),
            "digest",
        )

        postings = sets.select(
            "id", "size", "shared", F.posexplode(F.slice("tokens", 1, "prefix_length"))
        )
        suffix_length = F.col("shared") - F.col("pos")
        postings = postings.select(
            F.col("col").alias("token"), "id", "size", suffix_length.alias("rest")
        )
        postings = persist(
            skew_join_lookup(
                postings, persist(_select_hubs(postings, similarity)), "token", "inner"
            )
        )

        hub_components = connected_components(
            _links(
                persist(_generate_hub_pairs(postings, similarity)), sets, similarity
            ),
            persist,
        )
        edges = _add_cross_component_edges(
            hub_components, postings, sets, similarity, persist
        )
        components = connected_components(
            edges.union(exact_matches.select("id", "first")), persist
        )
        clusters = store(
            with_component(profiles.select("id", "size"), components, "id")
        )
    return clusters.toDF(id_column, "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `near_duplicate_classes` cluster, preserving all columns.

    Ties on id are broken by text order. Rows with a null id belong to no cluster and are always kept.
    """
    clusters = near_duplicate_classes(docs, similarity, id_column, text_column).toDF(
        "id", "size", "component"
    )
    duplicate_ids = clusters.filter(F.col("id") != F.col("component")).select("id")
    keyed_docs = docs.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.struct("*").alias("row")
    )
    deduplicated = first_per_key(keyed_docs, ["id"], [F.col("row")[text_column]]).join(
        duplicate_ids, "id", "left_anti"
    )
    return deduplicated.select("row.*").union(docs.filter(F.col(id_column).isNull()))


def _build_shingle_sets(texts: pa.ChunkedArray, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that windows never cross into the next text and short texts still yield one shingle.
    hashes = np.insert(
        hash_strings(words.vocabulary)[words.codes],
        np.repeat(words.offsets[1:], shingle_size),
        0,
    )
    windows = np.zeros(len(hashes) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        windows = splitmix64_mix(windows + hashes[offset : offset + len(windows)])
    counts = np.where(lengths > 0, np.maximum(lengths - shingle_size + 1, 1), 0)
    sorted_shingles = (
        np.sort(windows[start : start + count])
        for start, count in zip(lengths_to_offsets(lengths + shingle_size), counts)
    )
    return [
        np.concatenate((shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]))
        for shingles in sorted_shingles
    ]


def _build_shingle_profiles(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each shingle's document frequency, then build each document's set statistics and prefixes."""
    schema = (
        f"id {docs.schema['id'].dataType.simpleString()}, size long, shared long, prefix_length int, digest binary, "
        "tokens array<long>, prefixes array<array<int>>"
    )
    return run_corpus_lookup(
        docs,
        Step(
            partial(_block_frequencies, similarity),
            "fingerprint array<int>, documents array<int>",
        ),
        Step(_corpus_frequencies, "documents array<int>"),
        Step(partial(_build_prefixes, similarity), schema),
    )


def _block_frequencies(
    similarity: Similarity, block: pa.Table
) -> tuple[np.ndarray, Arrays]:
    shingles, doc_counts = np.unique(
        np.concatenate(_build_shingle_sets(block["text"], similarity.words)),
        return_counts=True,
    )
    # 32 bits suffice within a hash range: a collision only inflates a shingle's frequency, equally for all documents.
    return shingles, {
        "fingerprint": shingles.astype(np.int32),
        "documents": doc_counts.astype(np.int32),
    }


def _corpus_frequencies(entries: Arrays) -> tuple[np.ndarray, Arrays]:
    _, shingle_indices = np.unique(entries["fingerprint"], return_inverse=True)
    totals = np.minimum(
        np.bincount(shingle_indices, entries["documents"]), np.iinfo(np.int32).max
    ).astype(np.int32)
    return np.ones(len(shingle_indices), bool), {"documents": totals[shingle_indices]}


def _build_prefixes(
    similarity: Similarity, block: pa.Table, answers: Arrays
) -> pa.Table:
    """Build each set's `tokens` (shared shingles, rarest first) and its `prefixes` under the other orderings.

    Both are empty if the set has too few shared shingles to match any other.
    """
    sets = _build_shingle_sets(block["text"], similarity.words)
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    _, shingle_indices = np.unique(np.concatenate(sets), return_inverse=True)
    frequencies = np.split(answers["documents"][shingle_indices], np.cumsum(sizes)[:-1])
    seeds = splitmix64_mix(np.arange(1, similarity.orders, dtype=np.uint64))
    shared_counts = []
    prefix_lengths = []
    digests = []
    tokens = []
    prefixes = []
    for shingles, doc_counts, min_overlap in zip(
        sets, frequencies, similarity.least_overlaps(sizes).tolist()
    ):
        shared_shingles, doc_counts = (
            shingles[doc_counts > 1],
            doc_counts[doc_counts > 1],
        )
        prefix_length = max(len(shared_shingles) - min_overlap + 1, 0)
        shared_counts.append(len(shared_shingles))
        prefix_lengths.append(prefix_length)
        digests.append(xxhash.xxh3_128_digest(shingles) if prefix_length else None)
        tokens.append(
            shared_shingles[doc_counts.argsort(kind="stable")].view(np.int64)
            if prefix_length
            else []
        )
        prefixes.append(
            [
                np.sort(splitmix64_mix(shared_shingles ^ seed))[:prefix_length].astype(
                    np.int32
                )
                for seed in seeds
                if prefix_length
            ]
        )
    return pa.table(
        {
            "id": block["id"],
            "size": sizes,
            "shared": pa.array(shared_counts, pa.int64()),
            "prefix_length": pa.array(prefix_lengths, pa.int32()),
            "digest": pa.array(digests, pa.binary()),
            "tokens": pa.array(tokens, pa.list_(pa.int64())),
            "prefixes": pa.array(prefixes, pa.list_(pa.list_(pa.int32()))),
        }
    )


def _overlap_slack(left: Column, right: Column, similarity: Similarity) -> Column:
    return F.least(left["rest"], right["rest"]) - similarity.overlap_needed(
        left["size"], right["size"]
    )


def _passes_positional_filter(
    left: Column, right: Column, similarity: Similarity
) -> Column:
    """Check whether two postings have enough shingles from their shared token onward to reach the required overlap.

    Every matching pair passes this filter at its first shared token.
    """
    return _overlap_slack(left, right, similarity) >= 0


def _select_hubs(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Select a `hub` for each token that could yield a match: the posting with the highest `rest / size` ratio.

    The smaller set of a matching pair also passes the positional filter against itself, so if the hub fails that
    check, no pair for the token can pass.
    """
    posting = F.struct(
        (-F.col("rest") / F.col("size")).alias("rank"), "id", "size", "rest"
    )
    hubs = postings.groupBy("token").agg(
        F.min(posting).alias("hub"), F.count("*").alias("postings")
    )
    hub = F.col("hub")
    return hubs.filter(
        (F.col("postings") > 1) & _passes_positional_filter(hub, hub, similarity)
    ).select("token", "hub")


def _generate_hub_pairs(postings: DataFrame, similarity: Similarity) -> DataFrame:
    is_candidate = (F.col("id") != F.col("hub.id")) & _passes_positional_filter(
        F.struct("size", "rest"), F.col("hub"), similarity
    )
    return (
        postings.filter(is_candidate)
        .select(F.col("hub.id").alias("one"), F.col("id").alias("other"))
        .distinct()
    )


def _add_cross_component_edges(
    components: DataFrame,
    postings: DataFrame,
    sets: DataFrame,
    similarity: Similarity,
    keep: Store,
) -> DataFrame:
    """Return edges connecting all matching sets: the existing components plus the matches between them."""
    max_pairs = postings.count() + _PAIRS_PER_PASS
    previous_pair_count = None
    while True:
        probes, unresolved_postings = _build_probes(
            postings, components, similarity, keep
        )
        pair_count = probes.agg(F.sum("postings")).first()[0] or 0
        if pair_count <= max_pairs or pair_count == previous_pair_count:
            return components.union(
                _links(
                    keep(_generate_all_candidate_pairs(probes, unresolved_postings)),
                    sets,
                    similarity,
                )
            )
        new_edges = _links(
            keep(_select_best_candidate_pairs(probes, similarity)), sets, similarity
        )
        components = connected_components(components.union(new_edges), keep)
        previous_pair_count = pair_count


def _build_probes(
    postings: DataFrame, components: DataFrame, similarity: Similarity, keep: Store
) -> tuple[DataFrame, DataFrame]:
    """Return unmatched postings joined to their candidate groups, and all postings of tokens with an unmatched one.

    A posting is unmatched (`is_stray`) if it is outside its hub's component; every cross-component pair includes one.
    Postings are grouped by `token`, `size` and `rest`, which limits join fan-out when thousands of documents share
    a passage.
    """
    hub_labelled = with_component(
        postings.withColumn("hub", F.col("hub.id")), components, "hub"
    )
    labelled = with_component(
        hub_labelled.withColumnRenamed("component", "hub_component"), components, "id"
    )
    is_unmatched = (F.col("component") != F.col("hub_component")).alias("is_stray")
    labelled = keep(
        labelled.select("token", "size", "rest", "id", "component", is_unmatched)
    )
    unmatched = labelled.filter("is_stray").select(
        "token", F.struct("id", "component", "size", "rest").alias("stray")
    )

    unresolved_postings = keep(
        skew_join_lookup(
            labelled, keep(unmatched.select("token").distinct()), "token", "inner"
        )
    )
    member = F.struct("component", "id")
    posting_groups = unresolved_postings.groupBy("token", "size", "rest").agg(
        F.count("*").alias("postings"),
        F.min(member).alias("first"),
        F.max(member).alias("last"),
    )
    probe_component = F.col("stray.component")
    partner_id = F.coalesce(
        *(
            F.when(F.col(f"{bound}.component") != probe_component, F.col(f"{bound}.id"))
            for bound in ("first", "last")
        )
    )
    probes = (
        unmatched.join(posting_groups, "token")
        .withColumn("partner", partner_id)
        .drop("first", "last")
    )
    is_candidate = F.col("partner").isNotNull() & _passes_positional_filter(
        F.col("stray"), F.struct("size", "rest"), similarity
    )
    return probes.filter(is_candidate), unresolved_postings


def _select_best_candidate_pairs(
    probes: DataFrame, similarity: Similarity
) -> DataFrame:
    slack = _overlap_slack(F.col("stray"), F.struct("size", "rest"), similarity)
    best_candidate = F.min(F.struct(-slack, "partner"))["partner"].alias("other")
    return (
        probes.groupBy(F.col("stray.id").alias("one"), "token")
        .agg(best_candidate)
        .drop("token")
        .distinct()
    )


def _generate_all_candidate_pairs(
    probes: DataFrame, unresolved_postings: DataFrame
) -> DataFrame:
    # Two unmatched postings join in both directions, so keep only one of the two pairs.
    is_canonical_pair = ~F.col("is_stray") | (
        F.col("stray.component") < F.col("component")
    )
    pairs = probes.join(unresolved_postings, ["token", "size", "rest"]).filter(
        is_canonical_pair
    )
    return pairs.select(
        F.col("stray.id").alias("one"), F.col("id").alias("other")
    ).distinct()


def _links(candidates: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the candidate pairs (`one`, `other`) that pass the remaining prefix filters and exact verification."""
    set_lookup = sets.select("id", F.struct("size", "shared", "tokens", "prefixes"))
    pairs = skew_join_lookup(
        candidates, set_lookup.toDF("one", "one_set"), "one", "inner"
    )
    pairs = pairs.join(set_lookup.toDF("other", "other_set"), "other")
    left, right = F.col("one_set"), F.col("other_set")
    min_overlap = similarity.overlap_needed(left["size"], right["size"])

    def get_prefix(profile: Column, order: int) -> Column:
        return F.slice(
            profile["prefixes"][order],
            1,
            F.greatest(profile["shared"] - min_overlap + 1, F.lit(0)).cast("int"),
        )

    filters = [
        F.arrays_overlap(get_prefix(left, order), get_prefix(right, order))
        for order in range(similarity.orders - 1)
    ]
    meets_threshold = (
        F.size(F.array_intersect(left["tokens"], right["tokens"])) >= min_overlap
    )
    return pairs.filter(
        F.when(reduce(operator.and_, filters, F.lit(True)), meets_threshold)
    ).select("one", "other")
