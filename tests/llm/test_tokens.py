"""Test sequence packing and incremental token counting against full-text tokenization."""

from __future__ import annotations

import random
import time
from collections import Counter
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from eventfold.llm.packing import (
    assemble_sequences,
    compute_document_curve_keys,
    hilbert_keys,
    pack_documents,
)
from eventfold.llm.queries import COUNTING_VOCABULARY, PACKING_VOCABULARY
from eventfold.llm.token_trees import (
    EDITS_SCHEMA,
    TokenTree,
    count_tokens,
    compute_leaf_counts,
)
from eventfold.llm.tokens import Encoder, resolve_tokenizer_path
from eventfold.session import session_settings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.rows import make_df, sort_nulls_first, collect_rows, collect_sorted_rows

FRAGMENTS = [
    "the",
    "It",
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    "\t",
    ".",
    ",",
    "!",
    "12",
    "é",
    "é",
    "́",
    " ",
]
FRAGMENTS += [
    " ",
    "\x85",
    "\x1c",
    "×",
    "Σ",
    "日本",
    "😀",
    "<|endoftext|>",
    " word",
    " more words, and more.",
]
FRAGMENTS += [" Über", "ß", "÷", "ÿ", "µ"]
texts = st.lists(st.sampled_from(FRAGMENTS), max_size=80).map("".join)


@cache
def loaded(vocabulary: str) -> tuple[Tokenizer, Encoder]:
    path = resolve_tokenizer_path(vocabulary)
    return Tokenizer.from_file(path), Encoder(Path(path).read_text())


def encode_unchunked(vocabulary: str, text: str | None) -> list[int]:
    return loaded(vocabulary)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("vocabulary", [PACKING_VOCABULARY, COUNTING_VOCABULARY])
@settings(max_examples=300, deadline=None)
@given(chunk=st.lists(texts, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(vocabulary, chunk):
    token_ids, offsets = loaded(vocabulary)[1].encode([text.encode() for text in chunk])
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == [
        encode_unchunked(vocabulary, text) for text in chunk
    ]


@settings(max_examples=300, deadline=None)
@given(
    texts, st.lists(st.tuples(st.floats(0, 1), st.integers(0, 200), texts), max_size=6)
)
def test_token_tree_count_matches_full_encoding_after_each_edit(text, edits):
    encoder = loaded(COUNTING_VOCABULARY)[1]
    tree = TokenTree.over(compute_leaf_counts(encoder, [text.encode()])[0])
    for relative_position, removed_length, replacement in edits:
        start = int(relative_position * len(text))
        expected = text[:start] + replacement + text[start + removed_length :]
        text, _ = tree.edit(
            encoder,
            text,
            [(start, min(start + removed_length, len(text)), replacement)],
        )
        assert (text, tree.tokens) == (
            expected,
            len(encode_unchunked(COUNTING_VOCABULARY, expected)),
        )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(texts, texts, texts), max_size=6), texts)
def test_token_tree_count_matches_full_encoding_after_batch_edit_and_undo(
    segments, suffix
):
    encoder = loaded(COUNTING_VOCABULARY)[1]
    before = ""
    after = ""
    forward_edits = []
    undo_edits = []
    for unchanged, old, new in segments:
        before = before + 3 * unchanged + old
        after = after + 3 * unchanged + new
        forward_edits.append((len(before) - len(old), len(before), new))
        undo_edits.append((len(after) - len(new), len(after), old))
    tree = TokenTree.over(compute_leaf_counts(encoder, [(before + suffix).encode()])[0])
    for text, edits, expected in (
        (before + suffix, forward_edits, after + suffix),
        (after + suffix, undo_edits, before + suffix),
    ):
        assert tree.edit(encoder, text, edits)[0] == expected
        assert tree.nodes[1].tolist() == [
            len(expected),
            len(encode_unchunked(COUNTING_VOCABULARY, expected)),
        ]


def test_batch_edit_time_on_long_text_is_comparable_to_encoding_time():
    encoder = loaded(COUNTING_VOCABULARY)[1]
    line = " word" * 200
    insertion = " more" * 40
    text = line * 20_000
    build_start = time.process_time()
    tree = TokenTree.over(compute_leaf_counts(encoder, [text.encode()])[0])
    build_end = time.process_time()
    edited_text, _ = tree.edit(
        encoder,
        text,
        [(start, start, insertion) for start in range(0, len(text), len(line))],
    )
    assert time.process_time() - build_end < 20 * (build_end - build_start)
    assert edited_text == (insertion + line) * 20_000 and tree.tokens == 20_000 * len(
        encode_unchunked(COUNTING_VOCABULARY, insertion + line)
    )


def test_count_tokens_updates_incrementally_from_stored_tree(spark):
    path = resolve_tokenizer_path(COUNTING_VOCABULARY)
    long_text = EDGE_CASE_ROWS[-1][1]
    edge_case_edits = [
        None,
        (None, 3, "x"),
        (4, 7, "2"),
        (5, 9, "lost"),
        (-5, None, "é "),
        (12, 99, None),
    ]
    rows = [
        (1, "one two three four", edge_case_edits),
        (2, long_text, [(1000, 1004, "new words")]),
    ]
    rows += [(3, None, [(0, 5, "a b")]), *((*row, None) for row in EDGE_CASE_ROWS)]
    expected_texts = [
        "é one 2hre",
        long_text[:1000] + "new words" + long_text[1004:],
        "a b",
    ]
    expected_texts += [row[1] or "" for row in EDGE_CASE_ROWS]
    source_df = with_conflicting_columns(
        make_df(spark, f"{DOCUMENT_SCHEMA}, edits {EDITS_SCHEMA}", rows),
        "n_tokens",
        "token_tree",
    )
    edited_df = count_tokens(
        count_tokens(source_df, path), path, col("edits"), col("token_tree")
    )
    expected = [
        (
            row[0],
            text,
            len(encode_unchunked(COUNTING_VOCABULARY, row[1])),
            len(encode_unchunked(COUNTING_VOCABULARY, text)),
        )
        for row, text in zip(rows, expected_texts)
    ]
    assert collect_sorted_rows(
        edited_df, "doc_id", "text", "n_tokens_before", "n_tokens"
    ) == sort_nulls_first(expected)
    assert (
        0
        < collect_rows(edited_df.filter("doc_id = 2"), "n_chars_reencoded")[0][0]
        < 400
    )
    assert count_tokens(make_documents(spark, []), path).count() == 0


def test_packing_round_trips_and_fills_every_sequence_but_the_last(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, random_text(rng, rng.randrange(150))) for doc_id in range(150)
    ] + EDGE_CASE_ROWS
    rows += [(doc_id, rows[0][1]) for doc_id in range(200, 280)]
    source_df = with_conflicting_columns(make_documents(spark, rows), "ids", "offset")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        segments_df = pack_documents(
            source_df, resolve_tokenizer_path(PACKING_VOCABULARY), sequence_length=128
        )
    position = 0
    rebuilt_docs = []
    curve_keys = []
    token_stream = b""
    for segment in segments_df.orderBy("sequence_id", "offset").collect():
        assert (segment.sequence_id, segment.offset) == divmod(
            position, 128
        ) and segment.offset + segment.length <= 128
        if segment.start == 0:
            rebuilt_docs.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.doc_id, segment.start) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][2]),
        )
        rebuilt_docs[-1][2].extend(np.frombuffer(segment.ids, "<u4").tolist())
        position = position + segment.length
        token_stream = token_stream + segment.ids
        curve_keys.append(segment.curve_key)
    expected = [
        (doc_id, (*encode_unchunked(PACKING_VOCABULARY, text), 1))
        for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, tuple(token_ids)) for doc_id, _, token_ids in rebuilt_docs
    ) == Counter(expected)
    assert all(
        size == len(token_ids) for _, size, token_ids in rebuilt_docs
    ) and curve_keys == sorted(curve_keys)
    assert (
        b"".join(
            token_ids
            for _, token_ids in collect_sorted_rows(
                assemble_sequences(segments_df), "sequence_id", "ids"
            )
        )
        == token_stream
    )


def test_packing_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            make_documents(spark, []), resolve_tokenizer_path(PACKING_VOCABULARY)
        ).count()
        == 0
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_curve_keys_cluster_documents_by_topic():
    rng = np.random.default_rng(0)
    topics = rng.integers(0, 8, 400)
    token_ids = (topics[:, None] * 40 + rng.integers(0, 40, (400, 300))).astype(
        np.uint32
    )
    ordered_topics = topics[
        np.argsort(
            compute_document_curve_keys(token_ids.ravel(), np.arange(401) * 300, 4)
        )
    ]
    assert (ordered_topics[1:] == ordered_topics[:-1]).mean() > 0.8
