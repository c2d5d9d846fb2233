from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from eventfold.llm.impact_search import (
    ImpactIndex,
    quantise_vectors,
    search_shard,
    top_k_inner_products,
)
from tests.llm.corpus import with_conflicting_columns
from tests.rows import make_df, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, k: int) -> list[tuple]:
    vectors = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in rows
    ]
    result = []
    for query_id, query in dict(vectors).items():
        if query_id % 5 == 0:
            scores = sorted(
                (-sum(a * b for a, b in zip(query, candidate)), vec_id)
                for vec_id, candidate in vectors
                if vec_id != query_id
            )
            result += [
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(scores[:k], 1)
            ]
    return sorted(result)


def search(spark, rows, k: int, **kwargs) -> list[tuple]:
    vectors_df = quantise_vectors(
        with_conflicting_columns(
            make_df(spark, VECTOR_SCHEMA, rows), "vector", "score", "shard"
        )
    )
    return collect_sorted_rows(
        top_k_inner_products(
            vectors_df.filter("vec_id % 5 = 0"), vectors_df, k, **kwargs
        )
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_size": 70}])
def test_results_match_brute_force(spark, sizes):
    embeddings = np.random.default_rng(0).normal(0, 0.15, (300, 12)).tolist()
    rows = list(enumerate(embeddings)) + [
        (vec_id, embeddings[0]) for vec_id in range(300, 400)
    ]
    rows += [
        (400, [0.0] * 12),
        (405, []),
        (410, [0.5, -0.5]),
        (411, [3e6] * 12),
        (10, embeddings[10]),
    ]
    rows += [(415, embeddings[20])] * 9
    invalid_rows = [
        (500, None),
        (505, [1.0, None]),
        (510, [math.nan]),
        (515, [-math.inf]),
        (None, [1.0]),
    ]
    assert search(spark, rows + invalid_rows, 7, **sizes) == brute_force_top_k(rows, 7)


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(0, [1.0]), (1, [-1.0]), (2, [0.0])]
    assert search(spark, rows, 20) == [(0, 1, 2, 0), (0, 2, 1, -4096)]
    assert (
        search(spark, rows[:1], 20)
        == search(spark, rows[1:], 20)
        == search(spark, [], 20)
        == []
    )


def test_supports_large_norm_vectors_unless_returned_score_overflows(spark):
    small_norm_rows = [
        (i, [i % 7 - 3.0, i % 3, i % 3]) for i in range(11, 200) if i % 5
    ]
    rows = [
        (0, [1.0, 1.0, 1.0]),
        (1, [5e7, 0.0]),
        (2, [-3e38]),
        (3, [9.0, 1e200, -1e200]),
        *small_norm_rows,
    ]
    assert search(spark, rows, 5) == brute_force_top_k(rows, 5)
    assert [vec_id for _, _, vec_id, _ in brute_force_top_k(rows, 2)] == [1, 3]
    for overflow_value in (1e30, -1e30):
        with pytest.raises(Exception, match="does not fit a 64-bit integer"):
            search(spark, [(0, [1.0]), (1, [overflow_value])], 5)


def test_shard_index_is_built_once_for_all_queries(monkeypatch):
    init_calls = []
    original_init = ImpactIndex.__init__
    monkeypatch.setattr(
        ImpactIndex,
        "__init__",
        lambda index, vectors: init_calls.append(original_init(index, vectors)),
    )
    table = pa.table(
        {
            "vec_id": range(1000),
            "vector": [[1.0]] * 1000,
            "copies": [1] * 150 + [0] * 850,
        }
    )
    assert (
        sum(map(len, search_shard(table.to_batches(100), 2))) == 2 * 850
        and len(init_calls) == 1
    )


def test_score_bounds_prune_most_vectors_and_retain_top_k():
    vectors = np.floor(np.random.default_rng(1).normal(0, 8, (4000, 64))).astype(
        np.int64
    )
    empty = np.empty(0, int)
    candidate_ids, query_ids = ImpactIndex(vectors).possible_members(
        vectors[:50], 10, (empty, empty)
    )
    assert len(candidate_ids) < 0.03 * 50 * len(vectors)
    for query_id, scores in enumerate(vectors[:50] @ vectors.T):
        assert set(np.flatnonzero(scores >= np.sort(scores)[-10])) <= set(
            candidate_ids[query_ids == query_id]
        )
