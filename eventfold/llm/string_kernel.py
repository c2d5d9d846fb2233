"""A gap-weighted subsequence kernel between words (Lodhi et al., 2002), evaluated against landmarks.

Each word is wrapped in boundary markers and represented as a bag of three-character subsequences. A
subsequence's weight decays with each skipped character, so a word with inserted characters still shares
most of its features with the original. The kernel is the squared cosine similarity between two bags.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from eventfold.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
)

_DECAY = 0.75
# Offsets of a subsequence's second and third characters from its first; at most two characters are skipped.
_SUBSEQUENCE_OFFSETS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
# Lower similarities are treated as zero, which keeps the kernel matrix sparse for unrelated words.
_MIN_COSINE_SIMILARITY = 0.3

# The word index, subsequence hash and gap length must together fit in a 32-bit sort key.
_WORD_BATCH_SIZE = 512
_FEATURE_BITS = 21
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def subsequence_features(
    words: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (word index, subsequence hash, weight) arrays for up to 512 words, L2-normalised per word."""
    delimited = (
        (b"\x02" + b"\x03\x02".join(words) + b"\x03").decode(errors="replace").lower()
    )
    code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32)
    word_ids = np.cumsum(code_points == 2, dtype=np.uint32) - np.uint32(1)
    keys = []
    for second, third in _SUBSEQUENCE_OFFSETS:
        size = max(len(code_points) - third, 0)
        hashes = (
            code_points[:size] * _HASH_MULTIPLIER ^ code_points[second : second + size]
        ) * _HASH_MULTIPLIER
        hashes = (hashes ^ hashes >> 15 ^ code_points[third:]) * _HASH_MULTIPLIER >> (
            32 - _FEATURE_BITS
        )
        keys.append(
            ((word_ids[:size] << _FEATURE_BITS | hashes) << 2 | third - 2)[
                word_ids[:size] == word_ids[third:]
            ]
        )
    keys = np.sort(np.concatenate(keys))
    is_run_start = run_start_mask(keys >> 2)
    weights = np.bincount(
        np.cumsum(is_run_start) - 1, (_DECAY ** np.arange(3))[keys & 3]
    )
    word_ids = (keys[is_run_start] >> _FEATURE_BITS + 2).astype(np.intp)
    features = keys[is_run_start] >> 2 & (1 << _FEATURE_BITS) - 1
    return (
        word_ids,
        features,
        weights / np.sqrt(np.bincount(word_ids, weights * weights))[word_ids],
    )


class LandmarkIndex:
    """Inverted index from subsequences to landmark words, used for similarity lookups."""

    def __init__(self, words: Sequence[bytes]):
        self.size = len(words)
        empty = (np.empty(0, np.intp), np.empty(0, np.uint32), np.empty(0))
        batches = [
            (start + word_ids, features, weights)
            for start, (word_ids, features, weights) in _iter_feature_batches(words)
        ]
        landmark_ids, features, weights = map(np.concatenate, zip(empty, *batches))
        order = np.argsort(features, kind="stable")
        self._landmark = landmark_ids[order]
        self._weight = weights[order]
        unique_features, counts = np.unique(features, return_counts=True)
        self._list_of = np.zeros(1 << _FEATURE_BITS, np.int32)
        self._list_of[unique_features] = np.arange(1, len(unique_features) + 1)
        self._lengths = np.r_[0, counts]
        self._starts = lengths_to_offsets(self._lengths)

    def kernel(
        self, words: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the non-zero kernel entries as (word index, landmark index, value) arrays, ordered by word index."""
        results = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
        for start, (word_ids, features, weights) in _iter_feature_batches(words):
            posting_list_ids = self._list_of[features]
            lengths = self._lengths[posting_list_ids]
            postings = concat_ranges(self._starts[posting_list_ids], lengths)
            feature_indices = lengths_to_parent_indices(lengths)
            pair_keys = (word_ids * self.size)[feature_indices] + self._landmark[
                postings
            ]
            cosines = np.bincount(
                pair_keys, weights[feature_indices] * self._weight[postings]
            )
            matches = np.flatnonzero(cosines >= _MIN_COSINE_SIMILARITY)
            results.append(
                (
                    start + matches // max(self.size, 1),
                    matches % max(self.size, 1),
                    cosines[matches] ** 2,
                )
            )
        return tuple(map(np.concatenate, zip(*results)))


def _iter_feature_batches(words: Sequence[bytes]) -> Iterator[tuple[int, tuple]]:
    for start in range(0, len(words), _WORD_BATCH_SIZE):
        yield start, subsequence_features(words[start : start + _WORD_BATCH_SIZE])
