"""Tokenise texts in bulk, encoding each distinct word only once.

A BPE tokenizer first splits a text into pre-tokens and never merges across them. Texts are split at
offsets guaranteed to be pre-token boundaries, and the token ids of the resulting pieces are cached.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from eventfold.llm.arrays import lengths_to_offsets, concat_ranges, sums
from eventfold.llm.words import WordCache, distinct_slices

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PROBE_TEXT = "It's 12 o'clock,  naïve one.\n\n Go on to Übersee...  now!"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def pre_token_boundaries(
    texts: Sequence[bytes],
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the concatenated texts, the byte offsets that split them into pieces, and each text's piece bounds.

    A boundary is placed before a space or line feed that follows a visible character, and before a comma
    or full stop that follows a Latin-1 letter. It depends only on those two adjacent characters.
    """
    data = b"".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    raw = np.frombuffer(data, np.uint8)
    before, after = raw[:-1], raw[1:]
    is_visible = before - np.uint8(0x21) < 0x5E
    # No two-byte UTF-8 sequence with a lead byte of C3 or above is whitespace.
    is_visible[1:] |= before[:-1] - np.uint8(0xC3) < 0x1D
    is_letter = (before | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_letter[1:] |= (before[:-1] == 0xC3) & (before[1:] | np.uint8(0x20) != 0xB7)
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[1 : len(raw)] = is_visible & (
        (after == 0x20) | (after == 0x0A)
    ) | is_letter & ((after == 0x2C) | (after == 0x2E))
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return data, piece_offsets, np.searchsorted(piece_offsets, text_offsets)


class Encoder:
    """Wrapper around a `tokenizers` tokenizer that encodes whole texts without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._plain_word, self._spelling = self._plain_words()
        self._memo = WordCache(self._encode_pieces)
        self.size = self._tokenizer.get_vocab_size()
        if self.encode([_PROBE_TEXT.encode()])[0].tobytes() != self._encode_whole(
            _PROBE_TEXT
        ):
            raise ValueError(
                "This tokenizer joins text across words, so it cannot be applied word by word"
            )

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        data, piece_offsets, text_bounds = pre_token_boundaries(texts)
        ids, id_bounds, inverse = self._distinct_ids(data, piece_offsets)
        counts = np.diff(id_bounds)[inverse]
        return ids[concat_ranges(id_bounds[inverse], counts)], lengths_to_offsets(
            sums(counts, text_bounds)
        )

    def counts(self, data: bytes, piece_offsets: np.ndarray) -> np.ndarray:
        """Return the token count of each piece produced by `pre_token_boundaries`."""
        _, id_bounds, inverse = self._distinct_ids(data, piece_offsets)
        return np.diff(id_bounds)[inverse]

    def _distinct_ids(self, data: bytes, piece_offsets: np.ndarray):
        distinct_pieces, inverse = distinct_slices(data, piece_offsets)
        packed_ids = self._memo.lookup(distinct_pieces)
        _, offsets, ids = pa.array(packed_ids, pa.large_binary()).buffers()
        id_bounds = np.frombuffer(offsets, np.int64, len(packed_ids) + 1) // 4
        return np.frombuffer(ids, np.uint32, id_bounds[-1]), id_bounds, inverse

    def _encode_pieces(self, pieces: list[bytes]) -> Iterator[bytes]:
        """Yield each piece's packed token ids. A plain word is one pre-token and is passed directly to the BPE model."""
        tokenize = self._tokenizer.model.tokenize
        is_plain = self._plain_word.fullmatch
        translation_table = self._spelling
        for piece in pieces:
            text = piece.decode(errors="replace")
            if is_plain(text):
                yield array(
                    "I",
                    [token.id for token in tokenize(text.translate(translation_table))],
                ).tobytes()
            else:
                yield self._encode_whole(text)

    def _encode_whole(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _plain_words(self) -> tuple[re.Pattern, list[str]]:
        """Return a regex matching plain words and a `str.translate` table mapping them to the BPE model's alphabet."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            token.content.strip().isalpha() for token in added_tokens
        ):
            return re.compile("(?!)"), []

        def pre_tokenize(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [
                pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized)
            ]

        translation_table = ["".join(pre_tokenize(chr(code))) for code in range(256)]
        prefixes = [prefix for prefix in " \n" if len(pre_tokenize(f"{prefix}a")) == 1]
        for prefix in prefixes:
            translation_table[ord(prefix)] = pre_tokenize(f"{prefix}a")[0].removesuffix(
                translation_table[ord("a")]
            )
        return re.compile(f"(?:{'|'.join(prefixes)})[{_LETTERS}]+"), translation_table


def make_encoder_factory(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Return a per-task encoder factory. The driver reads and broadcasts the file, so executors need no local copy."""
    tokenizer_json = spark.sparkContext.broadcast(
        Path(path).read_text(encoding="utf-8")
    )
    return lambda: Encoder(tokenizer_json.value)
