"""Test the source divergence audit against dense reference implementations. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql.functions import col, size, sort_array, spark_partition_id

from eventfold.llm import queries, queries_sql
from eventfold.llm.source_divergence import (
    deduplicate_texts,
    build_source_profiles,
    scaled_share,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, with_conflicting_columns
from tests.rows import make_df, collect_rows, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def reference_audit(
    rows: list[tuple], min_documents: int, smoothing: int, top: int
) -> tuple[list, list]:
    """Return ranked divergences and typical terms by tokenising every row and comparing sources on all retained terms."""
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_frequencies = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = [
            term.decode()
            for term in re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        ]
        term_counts[lang or ""][source or ""].update(terms)
        doc_frequencies[lang or ""].update(set(terms))

    def compute_shares(counts: Counter, vocabulary: list[str]) -> dict[str, int]:
        total = sum(counts[term] + smoothing for term in vocabulary)
        return {
            term: 1 + 10**9 * (counts[term] + smoothing) // total for term in vocabulary
        }

    def rank_by_score(group_key: tuple, scores: dict[str, int]) -> list[tuple]:
        order = sorted(scores, key=lambda item: (-scores[item], item.encode()))
        return [
            (*group_key, item, scores[item], rank) for rank, item in enumerate(order, 1)
        ]

    divergences, typical_terms = [], []
    for lang, source_counts in term_counts.items():
        vocabulary = [
            term
            for term, doc_frequency in doc_frequencies[lang].items()
            if doc_frequency >= min_documents
        ]
        q = compute_shares(sum(source_counts.values(), Counter()), vocabulary)
        source_shares = {
            source: compute_shares(counts, vocabulary)
            for source, counts in source_counts.items()
        }
        for source, p in source_shares.items():
            other_shares = {
                other: shares
                for other, shares in source_shares.items()
                if other != source
            }
            chi_squared = {
                name: sum(
                    (p[term] - shares[term]) ** 2 // shares[term] for term in vocabulary
                )
                for name, shares in other_shares.items()
            }
            overrepresented = [
                term
                for term in vocabulary
                if source_counts[source][term] and p[term] > q[term]
            ]
            divergences += rank_by_score((lang, source), chi_squared)
            typical_terms += rank_by_score(
                (lang, source),
                {term: (p[term] - q[term]) ** 2 // q[term] for term in overrepresented},
            )[:top]
    return sorted(divergences), sorted(typical_terms)


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(0)
    words = [
        "The",
        "the",
        "Été",
        "été",
        "￮",
        "😀",
        "x_y",
        "a1b",
        "no\u00a0break",
        *"cdefghij",
    ]
    texts = [
        " ".join(rng.choices(rng.sample(words, 3), k=rng.randrange(9)))
        for _ in range(40)
    ]
    languages = ["en", "de", "", None]
    sources = ["a", "b", "B", "￮", "😀", "", None]
    rows = [
        (doc_id, *map(rng.choice, (texts, languages, sources))) for doc_id in range(150)
    ]
    rows += [(*row, "en", "odd") for row in EDGE_CASE_ROWS] + [
        (1, "flood of copies", "en", "a")
    ] * 300
    rows += [
        (2, None, "en", "silent"),
        (3, "123", "en", "mute"),
        (4, "once", "xx", "a"),
        (5, "", "xx", "b"),
    ]
    return rows + [(6, "alone", "yy", "only")] * 3


@pytest.mark.parametrize("min_documents, smoothing, top", [(3, 1, 200), (1, 5, 2)])
def test_sparse_audit_matches_dense_reference(spark, min_documents, smoothing, top):
    rows = make_edge_case_corpus()
    documents_df = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3),
        "term",
        "count",
        "digest",
        "copies",
    )
    profiles = build_source_profiles(documents_df, min_documents, smoothing)
    expected_divergences, expected_terms = reference_audit(
        rows, min_documents, smoothing, top
    )
    assert collect_sorted_rows(profiles.divergences()) == expected_divergences
    assert collect_sorted_rows(profiles.typical_terms(top)) == expected_terms


@pytest.mark.parametrize("block_sources", [1, 7])
def test_term_shared_by_all_sources_is_partitioned_into_bounded_tiles(
    spark, block_sources
):
    rng = random.Random(1)
    texts = (
        " ".join(["the", *rng.choices("abcdefgh", k=rng.randrange(6))])
        for _ in range(120)
    )
    rows = [
        (doc_id, text, "en", f"site {doc_id % 40}") for doc_id, text in enumerate(texts)
    ] + make_edge_case_corpus()[:60]
    profiles = build_source_profiles(
        make_df(spark, DOCUMENT_SCHEMA, rows), block_sources=block_sources
    )
    assert (
        collect_sorted_rows(profiles.divergences())
        == reference_audit(rows, 3, 1, 200)[0]
    )
    tiles_df = profiles.shared_terms().select(
        "term", size("users").alias("users"), spark_partition_id().alias("task")
    )
    tile_sizes, partition_ids = zip(
        *collect_rows(tiles_df.filter("term = 'the'"), "users", "task")
    )
    assert max(tile_sizes) == 2 * block_sources and len(set(partition_ids)) >= 6


def test_deduplicates_texts_per_language(spark):
    rows = [(1, "same", "en", "a")] * 500 + [
        (2, "same", "en", None),
        (3, "same", "de", "a"),
        (4, None, "de", "a"),
    ]
    deduplicated_df = deduplicate_texts(
        make_df(spark, DOCUMENT_SCHEMA, rows)
    ).withColumn("copies", sort_array("copies"))
    assert collect_sorted_rows(
        deduplicated_df, "lang", "bytes", "copies.source", "copies.count"
    ) == [
        ("de", b"", ["a"], [1]),
        ("de", b"same", ["a"], [1]),
        ("en", b"same", ["", "a"], [1, 500]),
    ]


def test_scaled_share_is_exact_for_small_and_large_counts(spark):
    rows = [
        (1, 3),
        (9_223_372_035, 10**13 + 7),
        (9_223_372_037, 10**13 + 7),
        (2**62, 2**62 + 1),
        (2**62, 2**62),
    ]
    shares_df = make_df(spark, "weight long, mass long", rows).select(
        scaled_share(col("weight"), col("mass"))
    )
    assert collect_rows(shares_df) == [
        (1 + 10**9 * weight // mass,) for weight, mass in rows
    ]


def test_empty_corpus_returns_empty_audit(spark):
    profiles = build_source_profiles(make_df(spark, DOCUMENT_SCHEMA, []))
    assert (
        collect_rows(profiles.divergences())
        == collect_rows(profiles.typical_terms())
        == []
    )


def test_source_divergence_query_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    audit_df = queries.source_divergence(spark, data_dir)
    assert_same_rows(
        audit_df, connection.sql(queries_sql.SOURCE_DIVERGENCE).to_arrow_table()
    )
    plan = audit_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Cartesian" not in plan
        and "Broadcast" not in plan
        and "WindowGroupLimit" in plan
    )
