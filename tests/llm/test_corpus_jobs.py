"""Tests for the predefined corpus jobs and the corpus pipeline."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from eventfold.llm import queries, queries_sql
from eventfold.llm.batches import stored, temporary_steps
from eventfold.llm.secret_scan import redact_secrets
from eventfold.sources import files
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_classifiers import INSULTS, LABEL_SCHEMA, generate_sentences
from tests.llm.test_decontamination import BENCHMARK_SCHEMA, brute_force_contamination
from tests.llm.test_secret_scan import reference_search
from tests.llm.test_simhash import reference_simhash, brute_force_components
from tests.llm.test_tokens import encode_unchunked
from tests.rows import make_df, collect_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def texts(spark, data_dir) -> list[tuple[int, str]]:
    return collect_sorted_rows(queries.read(spark, data_dir), "doc_id", "text")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.passages_removed, queries_sql.PASSAGES_REMOVED),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
    ],
    ids=["passages", "vectors"],
)
def test_jobs_match_reference_sql(spark, data_dir, job, sql):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    assert_same_rows(job(spark, data_dir), connection.sql(sql).to_arrow_table())


def test_secret_findings_match_reference(spark, data_dir, texts):
    expected = []
    for doc_id, text in texts:
        findings = reference_search(text)
        kind_counts = Counter(kind for kind, _, _ in findings)
        serialised = ",".join("%s:%d:%d" % finding for finding in findings)
        expected.append(
            (
                doc_id,
                kind_counts["assign"],
                kind_counts["access"],
                kind_counts["hex"],
                sha256(serialised),
            )
        )
    assert (
        collect_sorted_rows(queries.secret_findings(spark, data_dir).drop("spans"))
        == expected
    )


def test_substring_deduplication_matches_brute_force(spark, data_dir, texts):
    seen, expected = set(), []
    for doc_id, text in texts:
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - 99):
            if data[start : start + 100] in seen:
                duplicate_mask[start : start + 100] = b"\1" * 100
            seen.add(data[start : start + 100])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        n_spans = (b"\0" + duplicate_mask).count(b"\0\1")
        expected.append(
            (
                doc_id,
                len(data),
                sum(duplicate_mask),
                n_spans,
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert (
        collect_sorted_rows(queries.repeated_bytes_removed(spark, data_dir)) == expected
    )


def test_benchmark_overlap_matches_brute_force(spark, data_dir, texts):
    reference_rows = brute_force_contamination(
        texts,
        collect_rows(queries.read(spark, data_dir, "benchmark"), "item_id", "text"),
    )
    expected = [
        (*row[:3], len(row[3]), sha256(",".join(row[3])), row[4])
        for row in reference_rows
    ]
    assert collect_sorted_rows(queries.benchmark_overlap(spark, data_dir)) == expected


def test_near_duplicates_returns_hex_fingerprints_and_connected_components(
    spark, data_dir, texts
):
    fingerprints = [reference_simhash(text) for _, text in texts]
    assignments = zip(texts, fingerprints, brute_force_components(fingerprints, 2))
    expected = [
        (doc_id, f"{fingerprint:016x}", texts[root][0])
        for (doc_id, _), fingerprint, root in assignments
    ]
    assert collect_sorted_rows(queries.near_duplicates(spark, data_dir)) == expected


def test_packed_piece_checksums_match_reference(spark, data_dir, texts):
    token_ids = {
        doc_id: np.array(
            [*encode_unchunked(queries.PACKING_VOCABULARY, text), 1], "<u4"
        )
        for doc_id, text in texts
    }
    packed_counts = Counter()
    for doc_id, start, length, checksum, n_tokens, _, _ in collect_sorted_rows(
        queries.packed_pieces(spark, data_dir)
    ):
        assert (start, checksum, n_tokens) == (
            packed_counts[doc_id],
            zlib.crc32(token_ids[doc_id][start:][:length]),
            len(token_ids[doc_id]),
        )
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}


def test_token_counts_before_and_after_redaction(spark, data_dir, texts):
    actual = collect_sorted_rows(queries.tokens_after_redaction(spark, data_dir))
    assert [row[1] for row in actual] == [
        len(encode_unchunked(queries.COUNTING_VOCABULARY, text)) for _, text in texts
    ]
    redacted = collect_sorted_rows(
        redact_secrets(queries.read(spark, data_dir)), "doc_id", "text"
    )
    assert [row[2] for row in actual] == [
        len(encode_unchunked(queries.COUNTING_VOCABULARY, text)) for _, text in redacted
    ]
    assert all(row[1] == row[2] for row in actual if not row[3]) and any(
        row[1] > row[2] for row in actual
    )


def test_toxicity_on_held_out_labels(spark, larger_data_dir):
    labels_df = queries.read(spark, larger_data_dir, "labels")
    scored_df = queries.toxicity_scores(spark, larger_data_dir).join(
        labels_df, "doc_id"
    )
    rows = collect_rows(scored_df, "doc_id", "held_out", "toxic", "predicted")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in rows
    )
    confusion = Counter(
        (toxic, predicted) for _, held_out, toxic, predicted in rows if held_out
    )
    assert (
        confusion[1, 1] >= 0.85 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] <= 0.01 * confusion[0, 0]
    )


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    predictions_df = queries.predicted_languages(spark, data_dir).join(
        queries.read(spark, data_dir), "doc_id"
    )
    correct = [
        predicted == lang
        for predicted, lang in collect_rows(
            predictions_df.filter("held_out"), "lang_pred", "lang"
        )
    ]
    assert sum(correct) >= 0.97 * len(correct)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, folder):
    # The insults and the password are synthetic test data.
    rng = random.Random(4)
    toxic_ids = range(0, 300, 5)
    rows = [
        (
            doc_id,
            generate_sentences(rng, 6, insults=INSULTS[: 2 * (doc_id in toxic_ids)]),
        )
        for doc_id in range(300)
    ]
    benchmark_text = random_text(rng, 30)
    clean_prefix = generate_sentences(rng, 4)
    rows += [
        (400, rows[1][1].upper()),
        (401, f"{generate_sentences(rng, 3)} {benchmark_text}"),
    ]
    rows += [(402, f"{clean_prefix} password=madeupmadeup1")]
    source_df = make_df(
        spark, "doc_id long, text string", rows + EDGE_CASE_ROWS
    ).selectExpr("*", "length(text) AS n_chars")
    source_df = with_conflicting_columns(
        source_df, "score", "predicted", "contaminated", "n_secrets", "document"
    )
    source_df.write.parquet(f"{folder}/documents.parquet")
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(250)]
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(spark, "item_id long, text string", [(1, benchmark_text)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )

    docs_df, dropped = queries.read(spark, folder), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs_df.limit(0), folder).count() == 0
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        previous_df = docs_df
        docs_df = spark.read.parquet(f"{folder}/{name}")
        assert docs_df.schema == previous_df.schema
        dropped[name] = sorted(
            (
                Counter(collect_rows(previous_df, "doc_id"))
                - Counter(collect_rows(docs_df, "doc_id"))
            ).elements()
        )
    assert dropped == {
        "toxicity": [(doc_id,) for doc_id in toxic_ids],
        "near_duplicates": [(400,), (9002,), (9003,), (9004,)],
        "decontamination": [(401,)],
        "secrets": [],
    }
    redacted = f"{clean_prefix} [REDACTED]"
    assert collect_rows(docs_df.filter("doc_id = 402"), "text", "n_chars", "score") == [
        (redacted, len(redacted), "extra")
    ]

    remaining_rows = collect_rows(docs_df, "doc_id", "text")
    token_counts = [
        (doc_id, len(encode_unchunked(queries.PACKING_VOCABULARY, text)) + 1)
        for doc_id, text in remaining_rows
    ]
    pieces_df = corpus_pipeline.run(spark, folder)
    assert Counter(
        collect_rows(pieces_df.filter("start = 0"), "doc_id", "doc_tokens")
    ) == Counter(token_counts)


def test_pipeline_handles_empty_tables(spark, folder):
    for table, schema in {
        "documents": DOCUMENT_SCHEMA,
        "labels": LABEL_SCHEMA,
        "benchmark": BENCHMARK_SCHEMA,
    }.items():
        make_df(spark, schema, []).write.parquet(f"{folder}/{table}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_pipeline_cleans_up_intermediate_outputs(spark, data_dir, folder, monkeypatch):
    monkeypatch.setattr(files, "shared_folder", lambda spark: folder)
    pieces_df = corpus_pipeline.run(spark, data_dir)
    assert {path.parent.name for path in Path(folder).rglob("*.parquet")} == {
        "packing"
    } and pieces_df.count() > 0


def test_failure_cleans_up_only_temporary_outputs(spark, folder, monkeypatch):
    monkeypatch.setattr(files, "shared_folder", lambda spark: folder)
    before_df = stored(spark.range(2))
    with pytest.raises(ZeroDivisionError), temporary_steps(spark):
        named_df = stored(stored(spark.range(3)), f"{folder}/named")
        raise ZeroDivisionError
    after_df = stored(spark.range(4))
    assert [df.count() for df in (before_df, named_df, after_df)] == [2, 3, 4]
    assert len(list(Path(folder).rglob("_SUCCESS"))) == 3
