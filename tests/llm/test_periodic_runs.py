"""Tests for periodic run detection against a brute-force reference. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import time
from collections import Counter

import numpy as np
import pytest

from eventfold.llm.periodic_runs import (
    collapse_periodic_runs,
    scan_lags,
    split_at_rare_words,
)
from eventfold.llm.queries import build_periodic_run_report
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_conflicting_columns
from tests.rows import sort_nulls_first, collect_rows, collect_sorted_rows


def brute_force_runs(
    words: list, min_repeats: int = 4, min_length: int = 6
) -> list[tuple[int, int, int]]:
    """Find periodic runs by comparing all words at every lag, keeping the smallest period for each span."""
    word_to_id = {word: i for i, word in enumerate(words)}
    ids = np.array([word_to_id[word] for word in words])
    periods = {}
    for lag in range(1, len(words) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(ids[:-lag] == ids[lag:], prepend=False, append=False)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + lag
        long_enough = lengths >= max(min_length, min_repeats * lag)
        for span in zip(starts[long_enough].tolist(), lengths[long_enough].tolist()):
            periods.setdefault(span, lag)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def brute_force_report(doc_id: int | None, words: list[bytes]) -> tuple:
    runs = brute_force_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    serialised = "".join("%d,%d,%d\n" % run for run in runs).encode()
    collapsed_text = b" ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    return (
        doc_id,
        len(runs),
        *stats,
        hashlib.sha256(serialised).hexdigest(),
        hashlib.sha256(collapsed_text).hexdigest(),
    )


def generate_nested_repeats(rng: random.Random, depth: int = 3) -> list[int]:
    """Generate nested, randomly truncated repeats from a small vocabulary."""
    if depth == 0:
        return [rng.randrange(rng.choice((2, 3, 30))) for _ in range(rng.randint(1, 3))]
    words = []
    for _ in range(rng.randint(1, 3)):
        unit = generate_nested_repeats(rng, rng.randrange(depth))
        words += (unit * 7)[: rng.randint(1, 7 * len(unit))]
    return words


def _scan_runs(
    words: list[int], min_repeats: int = 4, min_length: int = 6
) -> list[tuple]:
    ids = np.array(words, np.int32)
    segments = split_at_rare_words(
        ids, np.array([0]), np.array([len(ids)]), min_repeats, min_length
    )
    return list(
        zip(
            *(
                column.tolist()
                for column in scan_lags(ids, *segments, min_repeats, min_length)
            )
        )
    )


def _generate_sliding_windows(count: int) -> list[int]:
    """Concatenate sliding windows of four word IDs, so that removing a word makes only its neighbours rare."""
    return [100 + start + offset for start in range(count) for offset in range(4)]


@pytest.mark.parametrize("min_repeats, min_length", [(4, 6), (3, 1), (5, 12)])
def test_runs_match_brute_force(min_repeats, min_length):
    rng = random.Random(min_repeats)
    for _ in range(700):
        words = generate_nested_repeats(rng)
        assert _scan_runs(words, min_repeats, min_length) == brute_force_runs(
            words, min_repeats, min_length
        )


def test_hash_collisions_do_not_affect_results(monkeypatch):
    monkeypatch.setattr(
        "eventfold.llm.periodic_runs.mix", lambda ids: np.zeros(len(ids), np.uint64)
    )
    rng = random.Random(0)
    for _ in range(300):
        words = generate_nested_repeats(rng)
        assert _scan_runs(words) == brute_force_runs(words)


def test_splitting_recurses_until_every_word_is_frequent_in_its_segment():
    def reference_split(
        words: list[int], start: int, end: int
    ) -> list[tuple[int, int]]:
        counts = Counter(words[start:end])
        rare_pos = next(
            (pos for pos in range(start, end) if counts[words[pos]] < 4), None
        )
        if rare_pos is None:
            return [(start, end)] * (end - start >= 6)
        return reference_split(words, start, rare_pos) + reference_split(
            words, rare_pos + 1, end
        )

    rng = random.Random(1)
    for _ in range(200):
        words = (
            generate_nested_repeats(rng, 2)
            + _generate_sliding_windows(rng.randrange(60))
            + generate_nested_repeats(rng, 2)
        )
        starts, ends = split_at_rare_words(
            np.array(words), np.array([0]), np.array([len(words)]), 4, 6
        )
        assert list(zip(starts, ends)) == reference_split(words, 0, len(words))


@pytest.mark.parametrize(
    "make, runs",
    [
        (lambda: [7] * 1_000_000, [(0, 1_000_000, 1)]),
        (lambda: list(range(200_000)) * 5, [(0, 1_000_000, 200_000)]),
        (lambda: [i.bit_count() % 2 for i in range(500_000)], []),
        (lambda: _generate_sliding_windows(100_000) + [1, 2] * 4, [(400_000, 8, 2)]),
    ],
    ids=["one word", "long period", "two words without a cube", "fraying"],
)
def test_scans_long_texts_in_subquadratic_time(make, runs):
    words, start_time = make(), time.process_time()
    assert _scan_runs(words) == runs
    assert time.process_time() - start_time < 15


def test_report_handles_edge_cases_and_respects_document_boundaries(spark):
    rng = random.Random(2)
    rows = [
        (
            doc_id,
            rng.choice(" \t\n").join(
                f"é{word}" for word in generate_nested_repeats(rng)
            ),
        )
        for doc_id in range(200)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        *[(300, "a a a a a")] * 9,
        (301, "b b b b b b c a a a a a a"),
        (302, "a A a A a a a a"),
    ]
    source_df = with_conflicting_columns(
        make_documents(spark, rows), "collapsed_text", "length", "period"
    )
    expected = [
        brute_force_report(doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        build_periodic_run_report(source_df)
    ) == sort_nulls_first(expected)
    assert collect_rows(build_periodic_run_report(source_df.limit(0))) == []


def test_collapses_run_to_first_period(spark):
    source_df = make_documents(
        spark, [(1, "so  I said I said\nI said I said I no"), (2, None)]
    )
    assert collect_sorted_rows(collapse_periodic_runs(source_df).drop("text")) == [
        (1, [{"start": 1, "length": 9, "period": 2}], 11, 7, "so I said no"),
        (2, [], 0, 0, ""),
    ]
    with pytest.raises(ValueError, match="three times"):
        collapse_periodic_runs(source_df, min_repeats=2)
