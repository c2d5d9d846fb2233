"""Test word-level and byte-level substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random
from itertools import groupby

import numpy as np
import pytest

from eventfold.llm.minimisers import compute_minimiser_runs
from eventfold.llm.substring_dedup import remove_repeated_passages
from eventfold.llm.suffix_dedup import prefix_lengths, remove_repeated_bytes
from eventfold.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_overlapping_texts,
    random_text,
    with_conflicting_columns,
)
from tests.rows import sort_nulls_first, collect_rows, collect_sorted_rows

# Use several partitions and small Arrow batches so that groups span both partition and batch boundaries.
SMALL_BATCH_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
}


def mark_duplicate_symbols(
    rows, to_symbols, window: int, within_document: bool
) -> dict:
    """Map each distinct row to its symbols and a mask marking those covered by a previously seen window."""
    seen_windows, result = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        symbols = to_symbols((row[1] or "").encode())
        doc_windows = set()
        removed_mask = [False] * len(symbols)
        for start in range(len(symbols) - window + 1):
            content = tuple(symbols[start : start + window])
            if content in seen_windows or within_document and content in doc_windows:
                removed_mask[start : start + window] = [True] * window
            doc_windows.add(content)
        seen_windows |= doc_windows
        result[row] = symbols, removed_mask
    return result


def drop_removed_symbols(symbols, removed_mask) -> list:
    return [
        symbol for symbol, is_removed in zip(symbols, removed_mask) if not is_removed
    ]


@pytest.mark.parametrize(
    ("window", "minimiser", "block_bytes"), [(50, 16, 1 << 20), (6, 2, 300)]
)
def test_passage_dedup_matches_brute_force(spark, window, minimiser, block_bytes):
    rows = generate_overlapping_texts(window, 150, window) + EDGE_CASE_ROWS
    reference = mark_duplicate_symbols(rows, bytes.split, window, within_document=False)
    source_df = with_conflicting_columns(
        make_documents(spark, rows), "n_words", "KEPT_TEXT", "removed_spans"
    )
    with session_settings(spark, SMALL_BATCH_CONF):
        result_df = remove_repeated_passages(source_df, window, minimiser, block_bytes)
        actual = collect_sorted_rows(
            result_df, "doc_id", "n_words", "n_removed", "kept_text", "doc"
        )
    expected = [
        (
            row[0],
            len(reference[row][0]),
            sum(reference[row][1]),
            b" ".join(drop_removed_symbols(*reference[row])).decode(),
            "extra",
        )
        for row in rows
    ]
    assert actual == sort_nulls_first(expected)
    assert sum(row[2] for row in actual) > 1000


@pytest.mark.parametrize(
    ("length", "minimiser", "first_prefix"), [(100, 56, 25), (21, 6, 3)]
)
def test_byte_dedup_matches_brute_force(spark, length, minimiser, first_prefix):
    rows = (
        generate_overlapping_texts(length, 120, length // 4)
        + [(7000, "=" * 400), (7001, "ab" * 130)]
        + EDGE_CASE_ROWS
    )
    reference = mark_duplicate_symbols(rows, bytes, length, within_document=True)
    source_df = with_conflicting_columns(
        make_documents(spark, rows), "n_bytes", "kept_bytes"
    )
    with session_settings(spark, SMALL_BATCH_CONF):
        result_df = remove_repeated_bytes(source_df, length, minimiser, first_prefix)
        actual = collect_sorted_rows(
            result_df.selectExpr(
                "doc_id", "n_bytes", "n_removed", "size(removed_spans)", "kept_bytes"
            )
        )
    expected = []
    for row in rows:
        symbols, removed_mask = reference[row]
        span_count = sum(is_removed for is_removed, _ in groupby(removed_mask))
        expected.append(
            (
                row[0],
                len(symbols),
                sum(removed_mask),
                span_count,
                bytes(drop_removed_symbols(symbols, removed_mask)),
            )
        )
    assert actual == sort_nulls_first(expected)


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(make_documents(spark, [])).count() == 0


def test_passage_dedup_keeps_one_copy_when_documents_share_an_id(spark):
    passage = random_text(random.Random(1), 60)
    result_df = remove_repeated_passages(
        make_documents(spark, [(1, f"one {passage}"), (1, f"other {passage}")])
    )
    assert sorted(collect_rows(result_df, "n_removed")) == [(0,), (60,)]


def test_byte_dedup_keeps_one_copy_when_documents_share_an_id(spark):
    passage = random_text(random.Random(1), 60)
    result_df = remove_repeated_bytes(
        make_documents(spark, [(1, f"a{passage}"), (1, f"b{passage}")])
    )
    assert sorted(collect_rows(result_df, "n_removed")) == [(0,), (len(passage),)]


def test_runs_cover_every_window_once_and_equal_windows_share_a_minimiser():
    symbols = np.random.default_rng(0).integers(0, 3, 100_000).astype(np.uint8)
    offsets = np.array([0, 0, 5, 17, 40_000, 100_000])
    runs = compute_minimiser_runs(symbols, offsets, window=12, gram=5)
    minimisers, starts = {}, []
    for text_index, start, count, minimiser in zip(*runs.values()):
        for position in range(
            offsets[text_index] + start, offsets[text_index] + start + count
        ):
            assert (
                minimisers.setdefault(
                    symbols[position : position + 12].tobytes(), minimiser
                )
                == minimiser
            )
            starts.append(position)
    assert starts == [
        position
        for low, high in zip(offsets, offsets[1:])
        for position in range(low, high - 11)
    ]


def test_prefix_lengths_double_up_to_threshold():
    assert prefix_lengths(100, 25) == [25, 50, 100]
    assert prefix_lengths(21, 3) == [3, 6, 11, 21]
    assert prefix_lengths(8, 25) == [8]
