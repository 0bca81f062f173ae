"""Cosine nearest-neighbour search using randomly rotated one-bit codes (RaBitQ; Gao and Long, 2024).

Each unit vector's residual from the corpus centroid is randomly rotated and quantised to its sign bits.
Those bits and three scalars give an unbiased estimate of its cosine similarity to any query, and an error bound.
Only vectors whose upper bound reaches the query's current k-th best similarity are reranked exactly.

The index and queries are partitioned into blocks of bounded size. Each task scans one index block for one query
block and returns k neighbours per query. Neither side is collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyward.llm.storage import store, use_small_batches
from tallyward.llm.text import from_binary, to_binary

# Maximum number of elements in a matrix of similarity estimates.
_WORKING_CELLS = 1 << 21
_SMALLEST_BLOCK_ROWS = 2048


class Codes(NamedTuple):
    """Packed sign bits and the per-vector scalars used to compute a similarity estimate and its error."""

    bits: np.ndarray
    scale: np.ndarray
    shift: np.ndarray
    spread: np.ndarray


class Quantiser(NamedTuple):
    """The centroid of the unit vectors and a matrix with orthonormal rows that rotates a zero-padded vector."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, min_bits: int, seed: int) -> Quantiser:
        num_bits = 64 * ceil(max(min_bits, len(centre), 1) / 64)
        return cls(
            centre,
            np.linalg.qr(
                np.random.default_rng(seed).standard_normal((num_bits, len(centre)))
            )[0].T,
        )

    @property
    def bits(self) -> int:
        return self.rotation.shape[1]

    def encode(self, vectors: np.ndarray) -> Codes:
        residuals = _l2_normalise(vectors) - self.centre
        rotated = residuals @ self.rotation
        squared_norm = np.square(residuals).sum(axis=1)
        l1_norm = np.abs(rotated).sum(axis=1)
        scale = np.divide(
            squared_norm, l1_norm, out=np.zeros_like(l1_norm), where=l1_norm > 0
        )
        spread = np.sqrt(
            np.maximum(self.bits * scale**2 - squared_norm, 0) / (self.bits - 1)
        )
        scalars = (
            values.astype(np.float32)
            for values in (scale, residuals @ self.centre, spread)
        )
        return Codes(np.packbits(rotated > 0, axis=1), *scalars)

    def estimates(
        self, queries: np.ndarray, codes: Codes
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each query batch's slice, estimated cosine similarities to all encoded vectors, and standard errors."""
        signs = np.where(
            np.unpackbits(codes.bits, axis=1), np.float32(1), np.float32(-1)
        ).T
        batch_size = max(1, _WORKING_CELLS // len(codes.bits))
        for batch_slice in (
            slice(start, start + batch_size)
            for start in range(0, len(queries), batch_size)
        ):
            unit_vectors = _l2_normalise(queries[batch_slice])
            residuals = unit_vectors - self.centre
            cosines = (
                (residuals @ self.rotation).astype(np.float32) @ signs
            ) * codes.scale + codes.shift
            cosines += (unit_vectors @ self.centre).astype(np.float32)[:, None]
            yield batch_slice, cosines, np.outer(
                np.linalg.norm(residuals, axis=1).astype(np.float32), codes.spread
            )


class OneBitIndex(NamedTuple):
    """A materialised table of `size` rows (id, code and original vector) and the quantiser that encoded them."""

    rows: DataFrame
    size: int
    quantiser: Quantiser

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        skip_own_id: bool = True,
        confidence: float = 3.0,
        block_bytes: int = 64 << 20,
    ) -> DataFrame:
        """Return up to `k` approximate nearest neighbours per query as `query_id`, `rank`, `neighbour_id` and `score`.

        The score is the double-precision cosine similarity of the original vectors, with ties broken by smaller id.
        A neighbour is missed only if its estimate is more than `confidence` standard errors too low, about once in
        a thousand at 3. Each query or index block uses at most about `block_bytes` of task memory.

        Queries that `build_index` would reject have no neighbours, and the result is empty if either input is empty.
        Rows that share an id are deduplicated by highest similarity. Other columns are ignored.
        """
        quantiser = self.quantiser
        dimensions = len(self.quantiser.centre)
        queries = _filter_valid_vectors(queries, id_column, vector_column).filter(
            F.size("vector") == dimensions
        )
        rows_per_block = max(1, block_bytes // (12 * dimensions + 5 * quantiser.bits))
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_index_blocks = max(
            1,
            ceil(self.size / rows_per_block),
            min(parallelism, self.size // _SMALLEST_BLOCK_ROWS),
        )
        num_query_blocks = max(1, ceil(queries.count() / rows_per_block))

        def group_by_blocks(
            df: DataFrame, key: str, num_blocks: int, other_key: str, num_other: int
        ) -> GroupedData:
            bucketed_df = df.withColumn(
                key, F.pmod(F.xxhash64("id", "vector"), F.lit(num_blocks)).cast("int")
            )
            replicated_df = bucketed_df.withColumn(
                other_key, F.explode(F.sequence(F.lit(0), F.lit(num_other - 1)))
            )
            return replicated_df.groupBy("query_block", "index_block")

        def scan_block_pair(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
            return _scan(
                query_block, index_block, quantiser, k, skip_own_id, confidence
            )

        id_types = (
            df.schema["id"].dataType.simpleString() for df in (queries, self.rows)
        )
        matches = (
            group_by_blocks(
                queries,
                "query_block",
                num_query_blocks,
                "index_block",
                num_index_blocks,
            )
            .cogroup(
                group_by_blocks(
                    self.rows,
                    "index_block",
                    num_index_blocks,
                    "query_block",
                    num_query_blocks,
                )
            )
            .applyInArrow(
                scan_block_pair,
                "query_id {}, neighbour_id {}, score double".format(*id_types),
            )
        )
        deduped = (
            matches.repartition("query_id")
            .groupBy("query_id", "neighbour_id")
            .agg(F.max("score").alias("score"))
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "neighbour_id")
        )
        return deduped.select(
            "query_id", rank.alias("rank"), "neighbour_id", "score"
        ).filter(F.col("rank") <= k)


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    min_bits: int = 256,
    seed: int = 0,
) -> OneBitIndex:
    """Encode each vector with one bit per dimension, padded to `min_bits` because the error scales as 1/sqrt(bits).

    A vector is excluded if its id is null, if it is null, empty or zero, if it has a null or non-finite component,
    or if its dimension is not the most frequent one (the smallest, in a tie). Other columns are ignored.
    """
    use_small_batches(vectors.sparkSession)
    valid_df = _filter_valid_vectors(vectors, id_column, vector_column)
    length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    dimensions, num_vectors = length_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (0, 0)
    valid_df = valid_df.filter(F.size("vector") == dimensions)

    def sum_unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (
                _l2_normalise(_to_scaled_matrix(batch["vector"])).sum(axis=0)
                for batch in batches
            ),
            np.zeros(dimensions),
        )
        yield pa.record_batch({"place": np.arange(dimensions), "total": total})

    totals = (
        valid_df.select("vector")
        .mapInArrow(sum_unit_vectors, "place long, total double")
        .groupBy("place")
        .sum("total")
    )
    # Any centre gives unbiased estimates. Rounding makes it independent of floating-point summation order.
    centre = np.array(
        [total / num_vectors for _, total in sorted(totals.collect())]
    ).round(6)
    quantiser = Quantiser.around(centre, min_bits, seed)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = quantiser.encode(_to_scaled_matrix(batch["vector"]))
            bits = to_binary(
                codes.bits.ravel(), np.arange(len(batch) + 1) * codes.bits.shape[1]
            )
            yield pa.record_batch(
                {"id": batch["id"], "vector": batch["vector"]}
                | codes._asdict()
                | {"bits": bits}
            )

    schema = f"{valid_df.schema.toDDL()}, bits binary, scale float, shift float, spread float"
    return OneBitIndex(
        store(valid_df.mapInArrow(encode_batches, schema)), num_vectors, quantiser
    )


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )
    is_finite = F.forall(
        "vector", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return df.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two, which is exact and keeps squares in range."""
    values = (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _scan(
    query_block: pa.Table,
    index_block: pa.Table,
    quantiser: Quantiser,
    k: int,
    skip_own_id: bool,
    confidence: float,
) -> pa.Table:
    """Return the top `k` neighbours in one index block for each query in one query block."""
    query_rows, neighbour_rows, scores = [], [], []
    if len(query_block) and len(index_block):
        index_block = index_block.sort_by("id")
        ids = pc.unique(index_block["id"])
        id_indices = pc.index_in(index_block["id"], ids).to_numpy()
        query_id_indices = (
            pc.index_in(query_block["id"], ids).fill_null(-1).to_numpy()
            if skip_own_id
            else np.full(len(query_block), -1)
        )
        queries = _to_scaled_matrix(query_block["vector"])
        vectors = _to_scaled_matrix(index_block["vector"])
        bits = from_binary(index_block["bits"], "u1")[0].reshape(len(index_block), -1)
        codes = Codes(
            bits, *(index_block[name].to_numpy() for name in Codes._fields[1:])
        )
        for batch_slice, cosines, std_errors in quantiser.estimates(queries, codes):
            # The epsilon allows for float32 rounding error.
            for i, upper_bounds in enumerate(
                cosines + confidence * std_errors + 1e-5, batch_slice.start
            ):
                candidates = np.flatnonzero(id_indices != query_id_indices[i])
                rows, exact_scores = _rerank(
                    queries[i],
                    vectors,
                    id_indices,
                    candidates,
                    upper_bounds[candidates],
                    k,
                )
                query_rows += [i] * len(rows)
                neighbour_rows += rows.tolist()
                scores += exact_scores.tolist()
    return pa.table(
        {
            "query_id": query_block["id"].take(pa.array(query_rows, pa.int64())),
            "neighbour_id": index_block["id"].take(
                pa.array(neighbour_rows, pa.int64())
            ),
            "score": pa.array(scores, pa.float64()),
        }
    )


def _rerank(
    query: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Score the top candidates exactly to set a threshold, then rerank every row whose upper bound reaches it."""

    def exact_top_k(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        selected = vectors[rows]
        # Unlike a matrix product, row sums give identical vectors identical scores regardless of row position.
        cosines = (selected * query).sum(axis=1) / (
            np.linalg.norm(selected, axis=1) * sqrt(np.square(query).sum())
        )
        order = np.lexsort((rows, -cosines))
        order = order[np.sort(np.unique(ids[rows[order]], return_index=True)[1])][:k]
        return rows[order], cosines[order]

    if len(candidates) > 4 * k:
        _, cosines = exact_top_k(
            candidates[np.argpartition(-upper_bounds, 4 * k)[: 4 * k]]
        )
        candidates = (
            candidates[upper_bounds >= cosines[-1]]
            if len(cosines) == k > 0
            else candidates
        )
    return exact_top_k(candidates)
