"""Update token counts incrementally after edits, without re-encoding the whole text.

Each document has a segment tree. A leaf covers a short run of whole pre-tokens, and every node stores the
character and token counts of its subtree, so the root holds the document totals. An edit finds the affected
leaves by character offset, including one character of context on each side, re-encodes only that region, and
propagates the new sums to the root. All edits to a text are applied as one batch, so the text is copied once
regardless of the number of edits. The tree is an ordinary column and can be stored alongside its text.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from eventfold.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask, sums
from eventfold.llm.batches import add_computed_columns, text_bytes
from eventfold.llm.tokens import Encoder, pre_token_boundaries, make_encoder_factory

EDITS_SCHEMA = "array<struct<start: long, end: long, replacement: string>>"

# (start, end, replacement), with offsets in characters.
TextEdit = tuple[int, int, str]

_PRE_TOKENS_PER_LEAF = 16
_CHARS, _TOKENS = 0, 1


def compute_leaf_counts(encoder: Encoder, texts: list[bytes]) -> list[np.ndarray]:
    """Return the character and token count of every leaf, as one array per text."""
    data, piece_offsets, text_bounds = pre_token_boundaries(texts)
    leaves_per_text = -(-np.diff(text_bounds) // _PRE_TOKENS_PER_LEAF)
    leaf_starts = (
        np.repeat(text_bounds[:-1], leaves_per_text)
        + concat_ranges(np.zeros_like(leaves_per_text), leaves_per_text)
        * _PRE_TOKENS_PER_LEAF
    )
    leaf_bounds = np.r_[leaf_starts, text_bounds[-1]]
    is_char_start = np.frombuffer(data, np.uint8) & 0xC0 != 0x80
    leaves = [
        sums(is_char_start, piece_offsets[leaf_bounds], np.int32),
        sums(encoder.counts(data, piece_offsets), leaf_bounds, np.int32),
    ]
    return np.split(np.stack(leaves, axis=1), lengths_to_offsets(leaves_per_text)[1:-1])


class TokenTree:
    """Segment tree of character and token counts in heap order: node 1 is the root, the second half are leaves."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def over(cls, leaves: np.ndarray) -> TokenTree:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * width, 2), np.int32)
        nodes[width : width + len(leaves)] = leaves
        while width := width // 2:
            nodes[width : 2 * width] = (
                nodes[2 * width : 4 * width : 2] + nodes[2 * width + 1 : 4 * width : 2]
            )
        return cls(nodes)

    @property
    def tokens(self) -> int:
        return int(self.nodes[1, _TOKENS])

    def edit(
        self, encoder: Encoder, text: str, edits: Sequence[TextEdit]
    ) -> tuple[str, int]:
        """Apply sorted, non-overlapping edits. Return the new text and the number of re-encoded characters."""
        if not edits:
            return text, 0
        starts, ends = np.array([edit[:2] for edit in edits]).T
        first_leaves, char_starts = self._leaves_at(np.maximum(starts - 1, 0))
        last_leaves, char_ends = self._leaves_at(
            np.minimum(ends, max(len(text) - 1, 0))
        )
        char_ends += self.nodes[len(self.nodes) // 2 + last_leaves, _CHARS]

        # Merge edits that share a leaf into one region, so that no region modifies another's context.
        region_bounds = np.flatnonzero(
            np.r_[True, first_leaves[1:] > last_leaves[:-1], True]
        )
        first_edits = region_bounds[:-1]
        last_edits = region_bounds[1:] - 1
        regions = [
            (start, end, _apply_edits(text, edits[low:high], start, end))
            for start, end, (low, high) in zip(
                char_starts[first_edits].tolist(),
                char_ends[last_edits].tolist(),
                pairwise(region_bounds),
            )
        ]
        self._replace(
            first_leaves[first_edits],
            last_leaves[last_edits] + 1,
            compute_leaf_counts(
                encoder, [new_text.encode() for _, _, new_text in regions]
            ),
        )
        return _apply_edits(text, regions, 0, len(text)), sum(
            len(new_text) for _, _, new_text in regions
        )

    def _leaves_at(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and start offset of the leaf containing each character position."""
        width = len(self.nodes) // 2
        char_counts = self.nodes[:, _CHARS]
        node_ids = np.ones_like(positions)
        starts = np.zeros_like(positions)
        for _ in range(width.bit_length() - 1):
            right_starts = starts + char_counts[2 * node_ids]
            is_right = positions >= right_starts
            node_ids = 2 * node_ids + is_right
            starts = np.where(is_right, right_starts, starts)
        return node_ids - width, starts

    def _replace(
        self, starts: np.ndarray, ends: np.ndarray, new_leaves: list[np.ndarray]
    ) -> None:
        """Overwrite ranges of leaves, zero any unused slots, and update the ancestors' sums."""
        nodes, width = self.nodes, len(self.nodes) // 2
        counts = np.array([len(leaves) for leaves in new_leaves])
        dirty_ids = width + concat_ranges(starts, ends - starts)
        nodes[dirty_ids] = 0
        if (counts > ends - starts).any():
            # A region no longer fits its slots, so rebuild the tree. Other leaves shift but keep their counts.
            spliced = np.insert(
                nodes[width:],
                np.repeat(starts, counts),
                np.concatenate(new_leaves),
                axis=0,
            )
            self.nodes = TokenTree.over(spliced[spliced[:, _CHARS] > 0]).nodes
            return
        nodes[width + concat_ranges(starts, counts)] = np.concatenate(new_leaves)
        while dirty_ids[0] > 1:
            dirty_ids = dirty_ids[run_start_mask(dirty_ids // 2)] // 2
            nodes[dirty_ids] = nodes[2 * dirty_ids] + nodes[2 * dirty_ids + 1]


def _apply_edits(text: str, edits: Sequence[TextEdit], low: int, high: int) -> str:
    """Return `text[low:high]` with the edits applied. All edits must lie within that range."""
    parts = []
    for start, end, replacement in edits:
        parts += [text[low:start], replacement]
        low = end
    return "".join([*parts, text[low:high]])


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    edits: Column | None = None,
    tree: Column | None = None,
) -> DataFrame:
    """Apply `edits` to each `text` and count its tokens before and after.

    `edits` is a list of (start, end, replacement), with offsets in code points of the input text.
    Ranges are clipped to the text, and an edit that starts inside another only extends its range. A null
    list, edit or start is a no-op, a null end inserts, and a null replacement deletes. `tree` is the
    `token_tree` from a previous call with the same text and vocabulary; if it is null or omitted,
    the text is encoded once to build it.

    Replaces `text` (null is treated as empty) and adds `n_tokens_before`, `n_tokens`, `n_edits`,
    `n_chars_reencoded` and `token_tree`, overwriting existing columns with those names. Rows are processed
    independently without a shuffle, so duplicate rows get identical results and empty input produces empty
    output. Time and memory per text are linear in its length plus its edits.
    """

    def count_chunk_tokens(
        encoder: Encoder,
        chunk: list[bytes],
        edit_lists: pa.ListArray,
        cached_trees: pa.BinaryArray,
    ):
        texts, cached_trees = [
            text.decode(errors="replace") for text in chunk
        ], cached_trees.to_pylist()
        new_leaves = iter(
            compute_leaf_counts(
                encoder,
                [
                    text.encode()
                    for text, tree_bytes in zip(texts, cached_trees)
                    if not tree_bytes
                ],
            )
        )
        rows = []
        for text, tree_bytes, raw_edits in zip(
            texts, cached_trees, edit_lists.to_pylist()
        ):
            token_tree = (
                TokenTree(np.frombuffer(tree_bytes, "<i4").reshape(-1, 2).copy())
                if tree_bytes
                else None
            )
            token_tree = token_tree or TokenTree.over(next(new_leaves))
            if token_tree.nodes[1, _CHARS] != len(text):
                raise ValueError("A token tree does not belong to its text")
            n_tokens_before = token_tree.tokens
            text_edits = _normalize_edits(raw_edits or [], len(text))
            text, n_reencoded = token_tree.edit(encoder, text, text_edits)
            rows.append(
                (
                    text,
                    n_tokens_before,
                    token_tree.tokens,
                    len(text_edits),
                    n_reencoded,
                    token_tree.nodes.tobytes(),
                )
            )
        return {
            field.split()[0]: column
            for field, column in zip(output_schema.split(","), zip(*rows))
        }

    output_schema = "text string, n_tokens_before long, n_tokens long, n_edits long, n_chars_reencoded long, token_tree binary"
    edits, tree = (lit(None) if column is None else column for column in (edits, tree))
    encoder_factory = make_encoder_factory(documents.sparkSession, tokenizer_path)
    return add_computed_columns(
        documents,
        output_schema,
        count_chunk_tokens,
        text_bytes(),
        edits.cast(EDITS_SCHEMA),
        tree.cast("binary"),
        per_task=encoder_factory,
    )


def _normalize_edits(edits: list[dict | None], text_length: int) -> list[TextEdit]:
    """Sort the edits, clip them to the text, and merge any that overlap."""
    normalized = []
    for edit in sorted(
        (edit for edit in edits if edit and edit["start"] is not None),
        key=lambda edit: edit["start"],
    ):
        start = min(max(edit["start"], 0), text_length)
        end = min(max(edit["end"] or 0, start), text_length)
        if normalized and start < normalized[-1][1]:
            normalized[-1] = (
                normalized[-1][0],
                max(normalized[-1][1], end),
                normalized[-1][2],
            )
        else:
            normalized.append((start, end, edit["replacement"] or ""))
    return normalized
