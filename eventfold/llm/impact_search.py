"""Exact top-k inner-product search with an impact-ordered, score-at-a-time index.

Vectors are hash-partitioned into shards. Each task builds the index for one shard once and streams all
queries through it. The index has one posting list per dimension, split into segments of equal quantised
impact. Segments are processed in descending order of impact magnitude. After each level, a vector's residual
norm bounds how much its score can still change. The search terminates early once those bounds leave only
a few top-k candidates, which are then rescored exactly. Spark merges the per-shard results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from eventfold.llm.arrays import (
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
)

_NUM_IMPACT_LEVELS = 63
_QUERY_BATCH_SIZE = 128
_RESCORE_BATCH_SIZE = 1 << 20
# With at most this many candidates per requested result, rescoring is cheaper than further pruning.
_RESCORED_PER_RESULT = 8
# Represents any score that is too low to fit a 64-bit integer.
_UNDERFLOW_SENTINEL = -(2**63)
_OVERFLOW_MESSAGE = "A score among the best does not fit a 64-bit integer"


def quantise_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """Return (`vec_id`, `vector`), quantising each component x of `embedding` to floor(scale * x) as a double.

    Drops rows with a null id, a null vector, or a null or non-finite component. All other rows
    are kept, regardless of vector length.
    """
    components = col("embedding").cast("array<double>")
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & forall(components, lambda x: F.abs(x) < math.inf)
    )
    scaled = transform(components, lambda x: x * scale)
    # Larger doubles are already integers, and `floor` would clamp them to the range of a long.
    floored = transform(scaled, lambda x: when(F.abs(x) < 2**53, floor(x)).otherwise(x))
    return valid_df.select(col("vec_id").cast("long"), floored.alias("vector"))


class ImpactIndex:
    """Inverted index of integer-valued vectors, with segments grouped into levels by descending impact magnitude.

    Impacts and bounds are measured in quantisation steps, so they stay small for vectors of any magnitude.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        residuals = vectors / max(
            1, np.ceil(np.abs(vectors).max(initial=0) / _NUM_IMPACT_LEVELS)
        )
        impacts = np.rint(residuals).astype(np.int64)
        self.norms = np.linalg.norm(residuals, axis=1)
        self.levels = []
        for magnitude in np.unique(np.abs(impacts[impacts != 0]))[::-1].tolist():
            segments = []
            for impact in (magnitude, -magnitude):
                dimensions, rows = np.nonzero(impacts.T == impact)
                residuals[rows, dimensions] -= impact
                run_starts = np.flatnonzero(run_start_mask(dimensions))
                postings = zip(dimensions[run_starts], np.split(rows, run_starts[1:]))
                segments += [
                    (impact, dimension, segment_rows)
                    for dimension, segment_rows in postings
                ]
            self.levels.append((segments, np.linalg.norm(residuals, axis=1)))

    def possible_members(
        self, queries: np.ndarray, k: int, excluded_pairs: tuple[np.ndarray, np.ndarray]
    ):
        """Return candidate (row, query) pairs guaranteed to contain each query's top `k` rows, including ties.

        The (row, query) pairs in `excluded_pairs` are ignored.
        """
        queries = queries / np.abs(queries).max(axis=1, keepdims=True, initial=1)
        weights = queries.T.astype(np.float32)
        query_norms = np.linalg.norm(queries, axis=1).astype(np.float32)
        scores = np.zeros((len(self.vectors), len(queries)), np.float32)
        scores[excluded_pairs] = -np.inf
        is_candidate = scores == 0
        # Upper bound on the float32 error from accumulated rounding and underflow.
        rounding_error = self.norms * (self.vectors.shape[1] + 8) * 2.0**-21 + 2.0**-100
        for level, (segments, residual_norms) in enumerate(self.levels):
            for impact, dimension, rows in segments:
                scores[rows] += np.float32(impact) * weights[dimension]
            # Bounds wider than the typical score spread prune nothing, so skip computing them.
            bounds_are_tight = (
                residual_norms.sum() * math.sqrt(self.vectors.shape[1])
                < 0.8 * self.norms.sum()
            )
            if len(scores) > k and (bounds_are_tight or level == len(self.levels) - 1):
                error_bounds = np.outer(
                    (residual_norms + rounding_error).astype(np.float32), query_norms
                )
                thresholds = np.partition(
                    np.ascontiguousarray((scores - error_bounds).T), -k, axis=1
                )[:, -k]
                is_candidate &= scores + error_bounds >= thresholds
                if np.count_nonzero(is_candidate) <= _RESCORED_PER_RESULT * k * len(
                    queries
                ):
                    break
        return np.nonzero(is_candidate)

    def exact_scores(
        self, queries: np.ndarray, rows: np.ndarray, query_indices: np.ndarray
    ) -> np.ndarray:
        batch_size = max(1, _RESCORE_BATCH_SIZE // max(1, queries.shape[1]))
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(rows) + 1, batch_size)
        )
        return np.concatenate(
            [
                _inner_products(
                    self.vectors[rows[batch]], queries[query_indices[batch]]
                )
                for batch in batches
            ]
        )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact row-wise inner products, falling back to Python integers where int64 could overflow."""
    fits_int64 = (
        np.einsum("ij,ij->i", np.abs(left) + 1.0, np.abs(right) + 1.0) < 2.0**62
    )
    scores = np.zeros(len(left), np.int64)
    scores[fits_int64] = np.einsum(
        "ij,ij->i",
        left[fits_int64].astype(np.int64),
        right[fits_int64].astype(np.int64),
    )
    for row in np.flatnonzero(~fits_int64):
        score = sum(int(x) * int(y) for x, y in zip(left[row], right[row]))
        if score >= 2**63:
            raise OverflowError(_OVERFLOW_MESSAGE)
        scores[row] = max(score, _UNDERFLOW_SENTINEL)
    return scores


def top_k_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 20, shard_size: int = 8192
) -> DataFrame:
    """Return up to `k` highest inner products per query as (`query_id`, `rank`, `vec_id`, `score`).

    Both inputs must be in the format returned by `quantise_vectors`. Ties are broken by ascending vec_id,
    and a query never matches a row with its own id. Duplicate candidate rows are ranked separately; queries
    are deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded. If either input
    is empty, so is the result. The job fails if a score that would be returned does not fit a long.
    `shard_size` bounds memory use per task.
    """
    if k < 1:
        raise ValueError("k must be positive")
    num_shards = max(1, math.ceil(vectors.count() / shard_size))
    # Collapse duplicate rows into a count, capped at k because further copies cannot affect the result.
    deduplicated_df = vectors.groupBy("vec_id", "vector").agg(
        least(count("*"), lit(k)).alias("copies")
    )
    sharded_df = deduplicated_df.withColumn(
        "shard", pmod(xxhash64("vec_id", "vector"), lit(num_shards)).cast("int")
    )
    queries_df = queries.groupBy("vec_id").agg(
        F.min("vector").alias("vector"), lit(0).alias("copies")
    )
    queries_df = queries_df.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )

    partitioned_df = (
        sharded_df.unionByName(queries_df)
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions(col("copies") == 0)
    )
    shard_results_df = partitioned_df.mapInArrow(
        lambda batches: search_shard(batches, k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_k_df = shard_results_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
    return top_k_df.withColumn(
        "score",
        when(top_k_df.score > _UNDERFLOW_SENTINEL, top_k_df.score).otherwise(
            raise_error(_OVERFLOW_MESSAGE)
        ),
    )


def search_shard(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Yield each query's top rows in one shard. The shard's rows must precede the queries, whose `copies` is 0."""
    shard_batches, index = [], None
    for batch in batches:
        num_vectors = np.count_nonzero(batch["copies"].to_numpy())
        shard_batches += [batch[:num_vectors]] if num_vectors else []
        for start in (
            range(num_vectors, len(batch), _QUERY_BATCH_SIZE) if shard_batches else ()
        ):
            if index is None:
                (shard,) = (
                    pa.Table.from_batches(shard_batches).combine_chunks().to_batches()
                )
                index = ImpactIndex(_to_matrix(shard["vector"]))
            yield _search_top_k(
                index, shard, batch[start : start + _QUERY_BATCH_SIZE], k
            )


def _to_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to `width` (by default, the longest vector's length)."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)))
    matrix[
        lengths_to_parent_indices(lengths),
        concat_ranges(np.zeros_like(lengths), lengths),
    ] = vectors.flatten().to_numpy()
    if np.isinf(matrix).any():
        raise OverflowError("A quantised component does not fit a double")
    return matrix[:, :width]


def _search_top_k(
    index: ImpactIndex, shard: pa.RecordBatch, query_batch: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    vec_ids = shard["vec_id"].to_numpy()
    query_ids = query_batch["vec_id"].to_numpy()
    copies = shard["copies"].to_numpy()
    queries = _to_matrix(query_batch["vector"], index.vectors.shape[1])
    rows, query_indices = index.possible_members(
        queries, k, np.nonzero(vec_ids[:, None] == query_ids)
    )
    scores = index.exact_scores(queries, rows, query_indices)
    order = np.lexsort((vec_ids[rows], ~scores, query_indices))
    top_k = order[
        np.arange(len(order))
        - np.searchsorted(query_indices[order], query_indices[order])
        < k
    ]
    top_k = np.repeat(top_k, copies[rows[top_k]])
    return pa.record_batch(
        {
            "query_id": query_ids[query_indices[top_k]],
            "vec_id": vec_ids[rows[top_k]],
            "score": scores[top_k],
        }
    )
