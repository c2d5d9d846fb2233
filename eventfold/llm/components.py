"""Distributed connected components for graphs that need not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from eventfold.llm.arrays import mix
from eventfold.llm.batches import stored

_EDGE_BATCH_SIZE = 1 << 20


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over the edges. `roots` and the result both map each node to the smallest node in its set."""
    while True:
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        if not is_unmerged.any():
            return roots
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def connected_components(
    edges_df: DataFrame, checkpoint_dir: str, links_at_once: int = _EDGE_BATCH_SIZE
) -> DataFrame:
    """Return (`node`, `label`) for each endpoint of the edges (`left`, `right`). Connected nodes share a label.

    The graph is contracted until no edges remain. Each task runs union-find on its own edges, every
    node is assigned the proposed leader with the lowest priority value, and the edges are rewritten to
    connect leaders. Priorities are rehashed on each iteration, so even a long chain converges in a
    logarithmic number of iterations. High-degree nodes do not become hot keys: edges are partitioned by
    both endpoints, and proposals are partially aggregated before the shuffle. Intermediate results are
    written under `checkpoint_dir`, which the returned DataFrame reads from.
    """
    leader_dfs = []
    for iteration in count():
        proposals_df = stored(
            _contract_partitions(edges_df, iteration, links_at_once),
            f"{checkpoint_dir}/proposals-{iteration}",
        )
        leaders_df = proposals_df.groupBy("node").agg(
            min_by("leader", "priority").alias("label")
        )
        leader_dfs.append(
            leaders_df := stored(leaders_df, f"{checkpoint_dir}/leaders-{iteration}")
        )
        left_relabeled_df = proposals_df.join(leaders_df, "node").select(
            col("label").alias("left"), col("leader").alias("node")
        )
        relabeled_df = (
            left_relabeled_df.distinct()
            .join(leaders_df, "node")
            .filter("left <> label")
        )
        leader_edges_df = relabeled_df.select(
            least("left", "label").alias("left"),
            greatest("left", "label").alias("right"),
        )
        edges_df = stored(
            leader_edges_df.distinct(), f"{checkpoint_dir}/links-{iteration}"
        )
        if edges_df.isEmpty():
            break

    labels_df = leader_dfs.pop()
    while leader_dfs:
        joined_df = leader_dfs.pop().join(
            labels_df.toDF("label", "final"), "label", "left"
        )
        resolved_df = joined_df.select(
            "node", coalesce("final", "label").alias("label")
        )
        labels_df = stored(resolved_df, f"{checkpoint_dir}/labels-{len(leader_dfs)}")
    return labels_df


def _contract_partitions(
    edges_df: DataFrame, seed: int, links_at_once: int
) -> DataFrame:
    def find_leaders(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[side].to_numpy() for side in ("left", "right") for batch in batches]
        )
        priorities = mix(endpoints.view(np.uint64) ^ mix(np.array([seed]))).view(
            np.int64
        )
        priorities, first_indices, inverse_indices = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        roots = union_sets(np.arange(len(first_indices)), *np.split(inverse_indices, 2))
        return pa.record_batch(
            {
                "node": endpoints[first_indices],
                "leader": endpoints[first_indices][roots],
                "priority": priorities[roots],
            }
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), links_at_once):
                buffer.append(batch[start : start + links_at_once])
                if sum(map(len, buffer)) >= links_at_once:
                    yield find_leaders(buffer)
                    buffer = []
        if buffer:
            yield find_leaders(buffer)

    return (
        edges_df.select("left", "right")
        .distinct()
        .mapInArrow(contract_partition, "node long, leader long, priority long")
    )
