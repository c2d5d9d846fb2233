"""Vectorized tokenization of text batches that avoids creating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa

from eventfold.llm.arrays import lengths_to_offsets, combine

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def make_separator_table(separators: str, lower: bool) -> bytes:
    """Build a byte translation table that maps ASCII `separators` to spaces and optionally lowercases A-Z."""
    uppercase = string.ascii_uppercase if lower else ""
    return bytes.maketrans(
        (separators + uppercase).encode(),
        (" " * len(separators) + uppercase.lower()).encode(),
    )


SPLIT_ON_WHITESPACE = make_separator_table(string.whitespace, lower=False)
SPLIT_ON_WHITESPACE_LOWER = make_separator_table(string.whitespace, lower=True)
SPLIT_ON_PUNCTUATION_LOWER = make_separator_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()), lower=True
)


class TokenizedTexts:
    """The words of a batch of UTF-8 texts, indexed consecutively across the batch.

    `data` stores every word followed by one space, so any word range is a contiguous slice. Word `i`
    begins at byte offset `starts[i]`, and text `t` spans the word indices `[bounds[t], bounds[t + 1])`.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        raw = np.frombuffer(
            b" ".join([*texts, b""]).translate(translation_table), np.uint8
        )
        is_word_byte = raw != _SPACE
        is_word_end = np.zeros_like(is_word_byte)
        np.greater(is_word_byte[:-1], is_word_byte[1:], out=is_word_end[1:])
        normalized = raw[is_word_byte | is_word_end]
        self.data = normalized.tobytes()
        self.starts = np.r_[0, np.flatnonzero(normalized == _SPACE) + 1]
        self.bounds = np.searchsorted(
            np.flatnonzero(is_word_end),
            lengths_to_offsets([len(text) + 1 for text in texts]),
        )

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def phrases(self, start_indices: np.ndarray, end_indices: np.ndarray):
        """Return the space-joined words of each `[start, end)` index range. Ranges must not be empty."""
        return map(
            self.data.__getitem__,
            map(
                slice,
                self.starts[start_indices].tolist(),
                (self.starts[end_indices] - 1).tolist(),
            ),
        )

    def encoded(self) -> pa.DictionaryArray:
        """Dictionary-encode the words. Each dictionary entry includes its trailing space."""
        return _dictionary_encode_slices(self.data, self.starts)

    def signatures(self) -> np.ndarray:
        """Hash each word from its length and first and last 8 bytes. Hashes can collide, so use them only to prefilter."""
        padded = self.data + bytes(8)
        byte_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        starts = self.starts[:-1]
        lengths = np.diff(self.starts) - 1
        mask = _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        head = byte_windows[starts] & mask
        tail = byte_windows[starts + np.maximum(lengths - 8, 0)] & mask
        return combine(combine(head, tail), lengths.astype(np.uint64))


def distinct_slices(data: bytes, offsets: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Split `data` at `offsets` and return the distinct slices and each slice's index into them."""
    encoded = _dictionary_encode_slices(data, offsets)
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
    )


def _dictionary_encode_slices(data: bytes, offsets: np.ndarray) -> pa.DictionaryArray:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()


class WordCache:
    """Memoize an expensive function per word. The cache is cleared once it exceeds its capacity."""

    def __init__(
        self, compute: Callable[[list[bytes]], Iterable], capacity: int = 400_000
    ):
        self._compute = compute
        self._capacity = capacity
        self._known = {}

    def lookup(self, distinct_words: list[bytes]) -> list:
        if len(self._known) > self._capacity:
            self._known.clear()
        cache = self._known
        missing = [word for word in distinct_words if word not in cache]
        cache.update(zip(missing, self._compute(missing)))
        return list(map(cache.__getitem__, distinct_words))
