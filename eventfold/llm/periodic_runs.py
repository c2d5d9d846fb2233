"""Find periodic runs (consecutive exact repeats of a word sequence) and collapse each to one period.

If a run repeats its period four times, each of its words occurs at least four times in that run. A word
that is rarer within its segment therefore belongs to no run and splits the segment, which can make other
words rare in turn. Splitting repeats until it reaches a fixed point, which prunes most ordinary prose.
The remaining segments are compared with themselves at every lag.

Words are indexed across a whole chunk of texts, and a segment is a half-open range of those indices.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from eventfold.llm.arrays import (
    lengths_to_offsets,
    merge_spans,
    mix,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    build_struct_lists,
    sums,
)
from eventfold.llm.batches import add_computed_columns, text_bytes
from eventfold.llm.words import SPLIT_ON_WHITESPACE, TokenizedTexts

RUNS_SCHEMA = "array<struct<start: long, length: long, period: long>>"

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# Vectorised splitting is only worthwhile while each pass resolves at least this fraction of the remaining words.
_MIN_PROGRESS_RATIO = 1 / 8


def collapse_periodic_runs(
    documents: DataFrame, min_repeats: int = 4, min_length: int = 6
) -> DataFrame:
    """Add the periodic `runs`, `n_words`, `n_dropped` and `collapsed_text` columns, computed over each full text.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal span of at least
    `min_length` words that repeats its smallest `period` at least `min_repeats` times. Runs may overlap
    and are sorted by `start` (a word index), then by period. A word is dropped if it falls after the
    first period of any run. The remaining words are joined with spaces.

    A null or empty text has no runs and collapses to an empty string, and empty input gives empty output.
    Rows are processed independently with no shuffle, so duplicate rows get identical results and other
    columns may be null. A text of n words takes roughly O(n log n) time and O(n) memory.
    """
    if min_repeats < 3:
        raise ValueError("A run must hold its period at least three times")

    def collapse_chunk(chunk: list[bytes]):
        words = TokenizedTexts(chunk, SPLIT_ON_WHITESPACE)
        ids = words.encoded().indices.to_numpy()
        segments = split_at_rare_words(
            ids, words.bounds[:-1], words.bounds[1:], min_repeats, min_length
        )
        starts, lengths, periods = scan_lags(ids, *segments, min_repeats, min_length)
        run_offsets = np.searchsorted(starts, words.bounds)
        relative_starts = starts - np.repeat(words.bounds[:-1], np.diff(run_offsets))
        drop_starts, drop_ends = merge_spans(starts + periods, starts + lengths)
        return {
            "runs": build_struct_lists(
                run_offsets, start=relative_starts, length=lengths, period=periods
            ),
            "n_words": words.counts,
            "n_dropped": sums(
                drop_ends - drop_starts, np.searchsorted(drop_starts, words.bounds)
            ),
            "collapsed_text": _remove_word_spans(words, drop_starts, drop_ends),
        }

    schema = f"runs {RUNS_SCHEMA}, n_words long, n_dropped long, collapsed_text string"
    return add_computed_columns(documents, schema, collapse_chunk, text_bytes())


def split_at_rare_words(
    ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    min_count: int,
    min_length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal subsegments of at least `min_length` words in which every word occurs at least `min_count` times."""
    final_segments = [np.empty((2, 0), np.int64)]
    while len(starts):
        positions = concat_ranges(starts, ends - starts)
        segment_indices = lengths_to_parent_indices(ends - starts)
        _, inverse, counts = np.unique(
            segment_indices << 32 | ids[positions],
            return_inverse=True,
            return_counts=True,
        )
        is_rare = counts[inverse] < min_count
        is_split = np.bincount(segment_indices[is_rare], minlength=len(starts)) > 0
        final_segments.append(
            np.stack([starts, ends])[:, ~is_split & (ends - starts >= min_length)]
        )
        starts, ends = np.sort(
            np.r_[starts[is_split], positions[is_rare] + 1]
        ), np.sort(np.r_[ends[is_split], positions[is_rare]])
        starts, ends = (
            endpoints[ends - starts >= max(min_length, min_count)]
            for endpoints in (starts, ends)
        )
        if (ends - starts).sum() > (1 - _MIN_PROGRESS_RATIO) * len(positions):
            break
    for start, end in zip(starts.tolist(), ends.tolist()):
        subsegments = list(
            _split_from_both_ends(ids[start:end].tolist(), min_count, min_length)
        )
        final_segments.append(start + np.array(subsegments, np.int64).reshape(-1, 2).T)
    return tuple(np.sort(np.concatenate(final_segments, axis=1)))


def _split_from_both_ends(
    ids: list[int], min_count: int, min_length: int
) -> Iterator[tuple[int, int]]:
    """Finish splitting a segment that would shrink by only a few words per vectorised pass.

    Searching for a rare word from both ends at once bounds the cost of a split by its shorter side.
    """
    positions_by_word = defaultdict(list)
    for position, word_id in enumerate(ids):
        positions_by_word[word_id].append(position)
    stack = [(0, len(ids))]
    while stack:
        start, end = stack.pop()
        if end - start < max(min_length, min_count):
            continue
        for step in range(end - start):
            position = end - 1 - step // 2 if step % 2 else start + step // 2
            occurrences = positions_by_word[ids[position]]
            if (
                bisect_left(occurrences, end) - bisect_left(occurrences, start)
                < min_count
            ):
                stack += [(start, position), (position + 1, end)]
                break
        else:
            yield start, end


def scan_lags(
    ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    min_repeats: int,
    min_length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and period of every run in the given sorted segments, ordered by start, then period.

    Lags are scanned in power-of-two bands, so a run is found with its smallest period before
    any multiple of that period is tried.
    """
    positions = concat_ranges(starts, ends - starts)
    offsets = lengths_to_offsets(ends - starts)
    scanner = _LagScanner(ids[positions], offsets, min_repeats, min_length)
    runs_by_band = [np.empty((3, 0), np.int64)]
    for band in range(
        (int(np.diff(offsets).max(initial=0)) // min_repeats).bit_length()
    ):
        runs_by_band.append(scanner.runs(1 << band, 2 << band))
    run_starts, lengths, periods = np.concatenate(runs_by_band, axis=1)
    order = np.lexsort((periods, run_starts))
    return positions[run_starts[order]], lengths[order], periods[order]


class _LagScanner:
    """Finds runs by comparing concatenated segments with themselves at increasing lags.

    When split into lag-sized blocks, a segment has at least `min_repeats - 1` consecutive identical blocks
    wherever it has a run of that period. Prefix hashes find these blocks with one probe each, and only the
    surrounding words are compared. A hash collision costs an extra comparison but never changes the result.
    """

    def __init__(
        self, ids: np.ndarray, offsets: np.ndarray, min_repeats: int, min_length: int
    ):
        self._ids = ids
        self._bounds = offsets
        self._repeats = min_repeats
        self._min_length = min_length
        self._powers = np.cumprod(np.r_[np.uint64(1), np.full(len(ids), _HASH_BASE)])
        self._hashes = np.cumsum(np.r_[np.uint64(0), mix(ids) * self._powers[:-1]])
        # For each word, the maximum end of the runs found so far that start at or before it.
        self._reach = np.zeros(len(ids), np.int64)

    def runs(self, lag_start: int, lag_stop: int) -> np.ndarray:
        """Return the start, length and period of runs with a period in [lag_start, lag_stop), where lag_stop <= 2 * lag_start."""
        anchors, lags = self._equal_blocks(lag_start, lag_stop)
        if not len(anchors):
            return np.empty((3, 0), np.int64)
        is_group_start = np.r_[
            True, (np.diff(anchors) != lags[1:]) | (np.diff(lags) != 0)
        ]
        first_anchors = anchors[is_group_start]
        last_anchors = anchors[np.roll(is_group_start, -1)]
        lags = lags[is_group_start]
        segment_indices = np.searchsorted(self._bounds, first_anchors, "right") - 1
        window_starts = np.maximum(
            first_anchors - lags + 1, self._bounds[segment_indices]
        )
        window_sizes = (
            np.minimum(
                last_anchors + (self._repeats - 1) * lags - 1,
                self._bounds[segment_indices + 1] - lags,
            )
            - window_starts
        )

        positions = concat_ranges(window_starts, window_sizes)
        window_indices = lengths_to_parent_indices(window_sizes)
        is_match = self._ids[positions] == self._ids[positions + lags[window_indices]]
        candidate_starts = np.flatnonzero(
            run_start_mask(is_match) | run_start_mask(window_indices)
        )
        periods = lags[window_indices[candidate_starts]]
        lengths = np.diff(candidate_starts, append=len(positions)) + periods
        is_run = is_match[candidate_starts] & (
            lengths >= np.maximum(self._min_length, self._repeats * periods)
        )
        runs = np.stack([positions[candidate_starts], lengths, periods])[:, is_run]
        np.maximum.at(self._reach, runs[0], runs[0] + runs[1])
        np.maximum.accumulate(self._reach, out=self._reach)
        return runs

    def _equal_blocks(
        self, lag_start: int, lag_stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and lags where enough consecutive blocks match by hash, ordered by segment, lag and position."""
        segment_sizes = np.diff(self._bounds)
        lag_counts = (
            np.clip(segment_sizes // self._repeats + 1, lag_start, lag_stop) - lag_start
        )
        segment_indices = lengths_to_parent_indices(lag_counts)
        lags = concat_ranges(np.full(len(segment_sizes), lag_start), lag_counts)
        probe_counts = segment_sizes[segment_indices] // lags - (self._repeats - 2)
        lags = np.repeat(lags, probe_counts)
        anchors = (
            np.repeat(self._bounds[segment_indices], probe_counts)
            + concat_ranges(np.zeros_like(probe_counts), probe_counts) * lags
        )
        # Skip identical blocks inside a run of a smaller period: they only repeat that period (Fine and Wilf, 1965).
        is_candidate = (self._ids[anchors] == self._ids[anchors + lags]) & (
            self._reach[anchors] < anchors + 2 * lags
        )
        anchors = anchors[is_candidate]
        lags = lags[is_candidate]
        ends = anchors + (self._repeats - 2) * lags
        hashes = self._hashes
        is_match = (hashes[ends] - hashes[anchors]) * self._powers[lags] == hashes[
            ends + lags
        ] - hashes[anchors + lags]
        return anchors[is_match], lags[is_match]


def _remove_word_spans(
    words: TokenizedTexts, drop_starts: np.ndarray, drop_ends: np.ndarray
) -> list[str]:
    """Return each text with the given word spans removed. No span may start at the first word of a text."""
    byte_starts = words.starts[np.sort(np.r_[words.bounds[:-1], drop_ends])].tolist()
    byte_ends = words.starts[np.sort(np.r_[words.bounds[1:], drop_starts])].tolist()
    pieces = [words.data[start:end] for start, end in zip(byte_starts, byte_ends)]
    piece_offsets = (
        np.searchsorted(drop_starts, words.bounds) + np.arange(len(words.bounds))
    ).tolist()
    return [
        b"".join(pieces[start:end])[:-1].decode(errors="replace")
        for start, end in zip(piece_offsets, piece_offsets[1:])
    ]
