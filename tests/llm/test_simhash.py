from __future__ import annotations

import random
import string
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import spark_partition_id

from eventfold.llm.components import connected_components
from eventfold.llm.simhash import (
    drop_near_duplicates,
    band_masks,
    connected_components_in_tiles,
    find_near_duplicate_groups,
)
from eventfold.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.rows import make_df, sort_nulls_first, collect_rows, collect_sorted_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text: str | None) -> int:
    words = (text or "").translate(ASCII_LOWERCASE_TABLE).encode().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints: list[int], radius: int) -> list[int]:
    """Label each fingerprint with the lowest index in its connected component, comparing all pairs."""
    roots = [None] * len(fingerprints)
    for start in range(len(fingerprints)):
        stack = [start]
        while stack:
            if roots[node := stack.pop()] is None:
                roots[node] = start
                stack += [
                    neighbour
                    for neighbour, value in enumerate(fingerprints)
                    if (value ^ fingerprints[node]).bit_count() <= radius
                ]
    return roots


def generate_near_duplicate_chains() -> list[tuple[int, str]]:
    rng = random.Random(5)
    texts = ["One", "ONE two", "one  TWO"]
    for _ in range(6):
        words = random_text(rng, 400).split()
        for _ in range(25):
            words[rng.randrange(len(words))] = random_text(rng, 1)
            texts += [" ".join(words)] * rng.choice((1, 1, 3))
    return list(zip(rng.sample(range(5000), len(texts)), texts))


@pytest.mark.parametrize("tile_size", [4096, 4])
def test_near_duplicate_groups_match_brute_force(spark, tile_size):
    rows = generate_near_duplicate_chains() + EDGE_CASE_ROWS
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = brute_force_components(fingerprints, 2)
    ids_by_root = defaultdict(list)
    for root, (doc_id, _) in zip(roots, rows):
        ids_by_root[root] += [] if doc_id is None else [doc_id]
    expected = [
        (row[0], value, min(ids_by_root[root], default=None))
        for row, value, root in zip(rows, fingerprints, roots)
    ]
    source_df = with_conflicting_columns(
        make_documents(spark, rows), "fingerprint", "component_id"
    )
    actual = collect_rows(find_near_duplicate_groups(source_df, tile_size=tile_size))
    assert sort_nulls_first(
        (doc_id, value % 2**64, group) for doc_id, value, group in actual
    ) == sort_nulls_first(expected)
    assert len(set(roots)) < len(set(fingerprints)) - 20


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(random.Random(1), 50)
    rows = [
        (7, text),
        (3, text.upper()),
        (3, text.upper()),
        (None, text),
        *EDGE_CASE_ROWS,
    ]
    source_df = with_conflicting_columns(make_documents(spark, rows), "fingerprint")
    deduplicated_df = drop_near_duplicates(source_df)
    assert deduplicated_df.columns == source_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (3,),
        (9001,),
        (9004,),
        (9005,),
        (9006,),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5, 8])
def test_tile_components_match_brute_force_for_hamming_radius(radius):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    for _ in range(200):
        flipped_bits = rng.sample(range(64), rng.randrange(radius + 3))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    roots = connected_components_in_tiles(
        np.array(fingerprints, np.uint64).view(np.int64),
        np.array([len(fingerprints)]),
        radius,
    )
    assert roots.tolist() == brute_force_components(fingerprints, radius)


def test_any_two_bit_flips_preserve_at_least_one_band_key():
    masks = band_masks(2)
    assert all(
        any(not mask & (1 << i | 1 << j) for mask in masks)
        for i in range(64)
        for j in range(64)
    )


def test_connected_components_finds_chain_and_star_with_few_edges_per_task(
    spark, folder
):
    edges = [(node, node + 1) for node in range(200)] + [
        (-1, node) for node in range(1000, 1200)
    ]
    labels_df = connected_components(
        make_df(spark, "left long, right long", edges), folder, links_at_once=40
    )
    components = defaultdict(set)
    for node, label in collect_rows(labels_df):
        components[label].add(node)
    assert sorted(components.values(), key=min) == [
        {-1, *range(1000, 1200)},
        set(range(201)),
    ]


def test_many_empty_texts_cause_no_partition_skew_or_broadcast(spark):
    source_df = spark.range(9000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, '', string(id)) AS text"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        groups_df = find_near_duplicate_groups(source_df)
        partition_sizes = [
            row["count"]
            for row in groups_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert (
            "Broadcast" not in groups_df._jdf.queryExecution().executedPlan().toString()
        )
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 2000
