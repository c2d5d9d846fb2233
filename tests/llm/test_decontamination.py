from __future__ import annotations

import random
import re

import pytest

from eventfold.llm import passes
from eventfold.llm.decontamination import WuManber, find_contamination
from eventfold.llm.words import SPLIT_ON_PUNCTUATION_LOWER, TokenizedTexts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.rows import make_df, sort_nulls_first, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    result = []
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + 13, len(words)) + 1):
                if ids := ngram_index.get(tuple(words[start:end])):
                    matched_positions.update(range(start, end))
                    matched_ids |= ids
        contaminated = len(matched_positions) > 0 and 20 * len(
            matched_positions
        ) >= len(words)
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
                contaminated,
            )
        )
    return sort_nulls_first(result)


@pytest.mark.parametrize("max_bytes_per_pass", [1 << 20, 2500])
def test_contamination_matches_brute_force(spark, max_bytes_per_pass):
    rng = random.Random(3)
    items = [(i, random_text(rng, i % 20 * (1 + i // 20), 300)) for i in range(40)]
    items += [
        (100, items[30][1]),
        (30, items[31][1]),
        (None, "Without an ID"),
        (101, None),
        (102, "?!"),
    ]
    # These two words share their length and first and last eight bytes, so only a full comparison distinguishes them.
    items.append((103, "abcdefghXstuvwxyz"))
    rows = [
        (500, "abcdefghYstuvwxyz"),
        (501, "abcdefghxstuvwxyz"),
        (502, "without an"),
        (503, "id"),
        *EDGE_CASE_ROWS,
    ]
    for doc_id in range(200):
        excerpt = rng.choice(items[:40])[1].split()[rng.choice((0, 0, 1, 5)) :]
        parts = [
            random_text(rng, rng.choice((0, 3, 400)), 300),
            rng.choice((" ", ", ", "\n-")).join(excerpt).upper(),
        ]
        rows.append((doc_id, " ".join(rng.sample(parts, 2))))
    source_df = with_conflicting_columns(
        make_documents(spark, rows), "n_hit", "item_ids", "contaminated"
    )
    result_df = find_contamination(
        source_df,
        make_df(spark, BENCHMARK_SCHEMA, items),
        max_bytes_per_pass=max_bytes_per_pass,
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_contamination(
        rows, items
    )


def test_contamination_threshold_is_five_percent_of_words(spark):
    rows = [(1, "hit" + " other" * 19), (2, "hit" + " other" * 20)]
    result_df = find_contamination(
        make_documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, [(1, "hit")])
    )
    assert collect_sorted_rows(result_df, "doc_id", "contaminated") == [
        (1, True),
        (2, False),
    ]


def test_handles_empty_benchmark_or_corpus(spark):
    result_df = find_contamination(
        make_documents(spark, EDGE_CASE_ROWS), make_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_contamination(
        EDGE_CASE_ROWS, []
    )
    assert (
        find_contamination(
            make_documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, [(1, "hit")])
        ).count()
        == 0
    )


def test_deduplicates_identical_ngram_patterns():
    prompt = random_text(random.Random(0), 60).encode()
    matcher = WuManber(
        [b"0 " * 500, *(prompt + b" answer%d" % i for i in range(2000))], 13
    )
    [(match_starts, _, set_ids)] = matcher.search(
        TokenizedTexts([b"0 " * 200_000, prompt], SPLIT_ON_PUNCTUATION_LOWER)
    )
    assert len(match_starts) == (200_000 - 12) + (60 - 12)
    assert sorted(matcher.item_sets[set_id] for set_id in set(set_ids.tolist())) == [
        (0,),
        tuple(range(1, 2001)),
    ]


def test_text_is_not_persisted_between_passes(spark, monkeypatch):
    columns, original_stored = set(), passes.stored
    monkeypatch.setattr(
        passes,
        "stored",
        lambda df, *args: columns.update(df.columns) or original_stored(df, *args),
    )
    rows = [(1, "a b c d")] * 50 + [(2, None)]
    items = [(1, "a b"), (2, "b c")]
    result_df = find_contamination(
        make_documents(spark, rows),
        make_df(spark, BENCHMARK_SCHEMA, items),
        max_bytes_per_pass=1,
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_contamination(
        rows, items
    )
    assert columns == {"digest", "copies", "n_words", "n_hit", "hit_spans", "item_ids"}
