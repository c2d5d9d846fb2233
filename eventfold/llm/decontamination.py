"""Detect benchmark contamination in documents with word-level Wu-Manber multi-pattern search.

The patterns are the benchmark's distinct word windows. A shift table maps the block of words at the cursor
to how far the cursor can advance without skipping the end of any pattern. When the shift is zero, the suffix
hash at that position selects a bucket of candidate patterns, which are verified by exact text comparison.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
)

from eventfold.llm.arrays import (
    lengths_to_offsets,
    combine,
    flatten_struct_lists,
    merge_spans,
    mix,
    lengths_to_parent_indices,
    concat_ranges,
    build_struct_lists,
    sums,
)
from eventfold.llm.batches import add_computed_columns, text_bytes
from eventfold.llm.minimisers import SPANS_SCHEMA
from eventfold.llm.passes import apply_passes
from eventfold.llm.words import SPLIT_ON_PUNCTUATION_LOWER, TokenizedTexts

_WORDS_PER_CURSOR = 128
_HITS_SCHEMA = f"n_hit long, hit_spans {SPANS_SCHEMA}"


def _hash_suffixes(signatures: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` words preceding each end position."""
    hashes = signatures[ends - length]
    for offset in range(length - 1, 0, -1):
        hashes = combine(hashes, signatures[ends - offset])
    return mix(hashes)


class _WuManberTables:
    """Shift table and suffix hash buckets for patterns of similar length."""

    def __init__(
        self,
        signatures: np.ndarray,
        patterns: np.ndarray,
        ends: np.ndarray,
        min_length: int,
    ):
        self.shortest = min_length
        self.block = min(3, (min_length + 1) // 2)
        self._slots = np.uint64(
            (1 << min(26, max(16, (32 * len(patterns)).bit_length()))) - 1
        )
        max_shift = min(255, min_length - self.block + 1)
        self._shifts = np.full(int(self._slots) + 1, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[
                _hash_suffixes(signatures, ends - shift, self.block) & self._slots
            ] = shift
        suffix_hashes = _hash_suffixes(signatures, ends, min_length)
        order = np.argsort(suffix_hashes)
        self._suffixes = suffix_hashes[order]
        self._patterns = patterns[order]

    def candidates(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and pattern ids of candidate matches.

        The scan is vectorised over many cursors, each covering its own range of words.
        """
        cursors = np.arange(self.shortest, len(signatures) + 1, _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, len(signatures) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                _hash_suffixes(signatures, cursors, self.block) & self._slots
            ]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        ends = np.concatenate(candidate_ends)
        suffix_hashes = _hash_suffixes(signatures, ends, self.shortest)
        low, high = (
            np.searchsorted(self._suffixes, suffix_hashes, side)
            for side in ("left", "right")
        )
        return (
            np.repeat(ends, high - low),
            self._patterns[concat_ranges(low, high - low)],
        )


class WuManber:
    """Multi-pattern matcher over the distinct word windows of a batch of benchmark items.

    Windows are deduplicated within and across items, so each becomes a single pattern. `item_sets` lists
    the distinct sets of item indices in which a window occurs.
    """

    def __init__(self, items: Sequence[bytes], window: int):
        self._words = TokenizedTexts(items, SPLIT_ON_PUNCTUATION_LOWER)
        word_counts = self._words.counts
        window_counts = np.maximum(word_counts - window + 1, np.minimum(word_counts, 1))
        item_indices = lengths_to_parent_indices(window_counts)
        starts = concat_ranges(self._words.bounds[:-1], window_counts)
        lengths = np.minimum(word_counts, window)[item_indices]
        unique_indices, pattern_ids = _deduplicate_sequences(
            self._words.encoded().indices.to_numpy(), starts, lengths
        )
        self._lengths = lengths[unique_indices].astype(np.int32)
        self._ends = (starts + lengths)[unique_indices].astype(np.int32)

        # A window unique to one item uses the item's index as its set id; other sets get ids in first-seen order.
        set_to_id = {(i,): i for i in range(len(items))}
        self._sets = item_indices[unique_indices].astype(np.int32)
        pairs = np.unique(pattern_ids << 32 | item_indices)
        offsets = lengths_to_offsets(np.bincount(pairs >> 32))
        members = pairs & 0xFFFFFFFF
        for pattern_id in np.flatnonzero(np.diff(offsets) > 1):
            item_set = tuple(
                members[offsets[pattern_id] : offsets[pattern_id + 1]].tolist()
            )
            self._sets[pattern_id] = set_to_id.setdefault(item_set, len(set_to_id))
        self.item_sets = list(set_to_id)

        signatures = self._words.signatures()
        # The shortest pattern caps every shift, so short items get separate tables.
        length_classes = np.log2(self._lengths).astype(int)
        self._tables = [
            _WuManberTables(
                signatures,
                patterns,
                self._ends[patterns],
                int(self._lengths[patterns].min()),
            )
            for patterns in (
                np.flatnonzero(length_classes == c).astype(np.int32)
                for c in np.unique(length_classes)
            )
        ]

    def search(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all matches as arrays of start positions, end positions and indices into `item_sets`."""
        signatures = words.signatures()
        for tables in self._tables:
            ends, patterns = tables.candidates(signatures)
            starts = ends - self._lengths[patterns]
            in_one_text = (
                starts >= words.bounds[np.searchsorted(words.bounds, ends) - 1]
            )
            starts = starts[in_one_text]
            ends = ends[in_one_text]
            patterns = patterns[in_one_text]
            expected = self._words.phrases(
                self._ends[patterns] - self._lengths[patterns], self._ends[patterns]
            )
            is_match = np.fromiter(
                map(bytes.__eq__, words.phrases(starts, ends), expected),
                bool,
                len(ends),
            )
            yield starts[is_match], ends[is_match], self._sets[patterns[is_match]]


def _deduplicate_sequences(
    ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group identical word id sequences, returning one index per group and the group id of every sequence."""
    _, unique_indices, group_ids = np.unique(
        lengths, return_index=True, return_inverse=True
    )
    for position in range(lengths.max(initial=0)):
        word_ids = ids[starts + np.minimum(position, lengths - 1)]
        _, unique_indices, group_ids = np.unique(
            group_ids << 32 | word_ids, return_index=True, return_inverse=True
        )
    return unique_indices, group_ids


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    one_word_in: int = 20,
    max_bytes_per_pass: int = 8 << 20,
) -> DataFrame:
    """Flag the words in each document that match a benchmark window.

    `benchmark` must have `item_id` and `text` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. A window is `window` consecutive words of an item, or the whole item
    if it is shorter. Each pass broadcasts search tables for at most `max_bytes_per_pass` of benchmark text,
    or for a single oversized item, and documents are not shuffled. A larger benchmark gives the same result
    in multiple passes, which output only their hits; these are joined back to the documents once.

    Adds `n_words`, `n_hit`, `hit_spans` (word offsets, end exclusive), `item_ids` (distinct, sorted
    strings) and `contaminated`, which is true if there are hits and they cover at least 1 / `one_word_in`
    of the words. Null and empty texts have no words, in either input. Items with a null id produce hits but
    are omitted from `item_ids`. Rows are evaluated independently, so duplicate rows get identical results,
    and empty input gives empty output. Time and memory are linear in text length, even for repetitive text.
    """
    batches = _iter_benchmark_batches(benchmark, max_bytes_per_pass)
    passes = (
        partial(_search_benchmark_batch, ids=ids, items=items, window=window)
        for ids, items in batches
    )
    first_pass, *lookahead = islice(passes, 2)
    hits_df = (
        apply_passes(documents, chain([first_pass], lookahead, passes), _merge_findings)
        if lookahead
        else first_pass(documents)
    )
    return hits_df.withColumn(
        "contaminated",
        (col("n_hit") > 0) & (one_word_in * col("n_hit") >= col("n_words")),
    )


def _iter_benchmark_batches(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[tuple[list[str | None], list[bytes]]]:
    """Yield size-bounded (ids, items) batches; an empty benchmark yields one empty batch."""
    ids, items, batch_bytes = [], [], 0
    for item_id, text in benchmark.select(
        col("item_id").cast("string"), text_bytes()
    ).toLocalIterator():
        if items and batch_bytes + len(text) > max_bytes:
            yield ids, items
            ids, items, batch_bytes = [], [], 0
        ids.append(item_id)
        items.append(bytes(text))
        batch_bytes += len(text) + 64
    yield ids, items


def _search_benchmark_batch(
    documents: DataFrame, ids: list[str | None], items: list[bytes], window: int
) -> DataFrame:
    """Search the documents for one batch of benchmark items and add the match columns."""
    # Serialise the code along with the data, since executors may not have this package installed.
    matcher_broadcast = documents.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps((ids, WuManber(items, window)))
    )

    def search_chunk(task_state: tuple[list[str | None], WuManber], chunk: list[bytes]):
        (item_ids, matcher), words = task_state, TokenizedTexts(
            chunk, SPLIT_ON_PUNCTUATION_LOWER
        )
        starts, ends, set_ids = np.concatenate(
            [np.empty((3, 0), np.int64), *matcher.search(words)], axis=1
        )
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        ids_per_text = [set() for _ in chunk]
        for pair in np.unique(text_indices << 32 | set_ids).tolist():
            ids_per_text[pair >> 32].update(
                item_ids[i] for i in matcher.item_sets[pair & 0xFFFFFFFF]
            )
        hits = _build_hit_columns(
            len(chunk),
            text_indices,
            starts - words.bounds[text_indices],
            ends - words.bounds[text_indices],
        )
        return hits | {
            "n_words": words.counts,
            "item_ids": [sorted(matched_ids - {None}) for matched_ids in ids_per_text],
        }

    def load_matcher() -> tuple[list[str | None], WuManber]:
        return cloudpickle.loads(matcher_broadcast.value)

    schema = f"n_words long, {_HITS_SCHEMA}, item_ids array<string>"
    return add_computed_columns(
        documents,
        schema,
        search_chunk,
        text_bytes(),
        per_task=load_matcher,
        chunk_bytes=2 << 20,
    )


def _build_hit_columns(
    num_texts: int, text: np.ndarray, start: np.ndarray, end: np.ndarray
) -> dict[str, object]:
    """Build the `_HITS_SCHEMA` columns from possibly overlapping word spans; `text` is each span's text index."""
    starts, ends = merge_spans(text << 32 | start, text << 32 | end)
    offsets = lengths_to_offsets(np.bincount(starts >> 32, minlength=num_texts))
    spans = build_struct_lists(
        offsets, start=starts & 0xFFFFFFFF, end=ends & 0xFFFFFFFF
    )
    return {"n_hit": sums(ends - starts, offsets), "hit_spans": spans}


def _merge_findings(findings: GroupedData) -> DataFrame:
    """Merge each text's matches across benchmark batches."""

    def merge_hit_spans(chunk: list[bytes], spans: pa.ListArray):
        lengths, span_fields = flatten_struct_lists(spans)
        return _build_hit_columns(
            len(chunk), lengths_to_parent_indices(lengths), **span_fields
        )

    item_ids = sort_array(array_distinct(flatten(collect_list("item_ids")))).alias(
        "item_ids"
    )
    spans = flatten(collect_list("hit_spans")).alias("hit_spans")
    aggregated_df = findings.agg(F.max("n_words").alias("n_words"), spans, item_ids)
    return add_computed_columns(
        aggregated_df, _HITS_SCHEMA, merge_hit_spans, lit(b""), col("hit_spans")
    )
