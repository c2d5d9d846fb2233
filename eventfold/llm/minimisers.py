"""Find candidate regions for duplicate windows, shared by both substring deduplication methods.

A window's minimiser is its n-gram with the smallest hash. Identical windows have the same minimiser,
so a window whose minimiser occurs only once in the corpus cannot be a duplicate. Consecutive windows
with the same minimiser form a run, and only runs, not windows, are counted across the cluster.

Documents are keyed by `doc` (the doc_id, with null mapped to the largest value) and `variant` (a hash of
the text, which orders different texts that share an id). Rows with the same key are treated as one document.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    size,
    struct,
)

from eventfold.llm.arrays import (
    lengths_to_offsets,
    combine,
    flatten_struct_lists,
    merge_spans,
    mix,
    run_start_mask,
    build_struct_lists,
)
from eventfold.llm.batches import (
    add_computed_columns,
    hint_shuffle_hash,
    stored,
    text_bytes,
)

DOCUMENT_KEY_COLUMNS = ["doc", "variant"]
SPANS_SCHEMA = "array<struct<start: long, end: long>>"

# Encodes texts as a flat symbol array plus the offsets of each text in it.
SymbolEncoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

_TILE_SIZE = 1 << 15
_POSITION_BITS = np.uint64(32)


def document_key(documents: DataFrame) -> list[Column]:
    doc_id = coalesce(documents["doc_id"].cast("long"), lit(2**63 - 1))
    return [doc_id.alias("doc"), F.hash(documents["text"]).alias("variant")]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(*document_key(documents), text_bytes().alias("bytes"))


def compute_minimiser_runs(
    symbols: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> dict[str, np.ndarray]:
    """Return each run's `text` index, first window `start` within that text, window `count` and `minimiser`.

    Hash ties are broken by the leftmost n-gram, so no two windows in a run are identical.
    """
    tile_run_starts = [np.empty(0, np.int64)]
    min_positions = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    for tile_start in range(0, len(symbols) - window + 1, _TILE_SIZE):
        gram_hashes = sliding_hashes(
            symbols[tile_start : tile_start + _TILE_SIZE + window - 1], gram
        )
        gram_hashes = combine(gram_hashes, gram_hashes)
        sort_keys = (gram_hashes >> _POSITION_BITS << _POSITION_BITS) | np.arange(
            len(gram_hashes), dtype=np.uint64
        )
        window_minima = _sliding_reduce(sort_keys, window - gram + 1, np.minimum)
        change_points = np.flatnonzero(run_start_mask(window_minima))
        min_indices = window_minima[change_points].astype(np.uint32).astype(np.int64)
        tile_run_starts.append(change_points + tile_start)
        min_positions.append(min_indices + tile_start)
        hashes.append(gram_hashes[min_indices])
    is_new_run = run_start_mask(np.concatenate(min_positions))
    change_points = np.concatenate(tile_run_starts)[is_new_run]
    hashes = np.concatenate(hashes)[is_new_run]

    # Split runs at text boundaries and drop windows that extend into the next text.
    starts = np.union1d(change_points, offsets[:-1][np.diff(offsets) >= window])
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    counts = (
        np.minimum(
            np.r_[starts[1:], len(symbols)], offsets[text_indices + 1] - window + 1
        )
        - starts
    )
    starts = starts[counts > 0]
    text_indices = text_indices[counts > 0]
    counts = counts[counts > 0]
    minimisers = hashes[np.searchsorted(change_points, starts, "right") - 1].view(
        np.int64
    )
    return {
        "text": text_indices,
        "start": starts - offsets[text_indices],
        "count": counts,
        "minimiser": minimisers,
    }


def sliding_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` symbols."""
    return _sliding_reduce(symbols.astype(np.uint64), width, combine)


def _sliding_reduce(values: np.ndarray, width: int, reduce_fn) -> np.ndarray:
    """Reduce every sliding window of `width` values in about log2(width) passes; merged ranges may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reduce_fn(values[:-step], values[step:])
        current_width += step
    return values


def find_shared_runs(
    texts_df: DataFrame, encode_symbols: SymbolEncoder, window: int, gram: int
) -> DataFrame:
    """Return each document's `runs` whose minimiser occurs more than once in the corpus. The result is materialised."""
    if not 1 <= gram <= window:
        raise ValueError(
            "The minimiser must be at least 1 long and no longer than the window"
        )

    def find_runs(chunk: list[bytes]):
        runs = compute_minimiser_runs(*encode_symbols(chunk), window, gram)
        _, first_indices, inverse, counts = np.unique(
            runs["minimiser"], True, True, True
        )
        # When a minimiser repeats within the chunk, only one representative run goes to its bucket. The
        # others are already known to be shared and are salted, so a common passage does not cause skew.
        buckets = combine(
            runs["minimiser"].view(np.uint64), mix(np.arange(len(inverse)))
        ).view(np.int64)
        buckets[first_indices] = runs["minimiser"][first_indices]
        offsets = np.searchsorted(runs["text"], np.arange(len(chunk) + 1))
        run_lists = build_struct_lists(
            offsets,
            bucket=buckets,
            start=runs["start"],
            count=runs["count"],
            known=counts[inverse] > 1,
        )
        return {"runs": run_lists}

    schema = "runs array<struct<bucket: long, start: int, count: int, known: boolean>>"
    runs_df = add_computed_columns(
        texts_df, schema, find_runs, col("bytes"), chunk_bytes=4 << 20
    ).select(*DOCUMENT_KEY_COLUMNS, inline("runs"))
    shared_runs_df = runs_df.withColumn(
        "times", count("*").over(Window.partitionBy("bucket"))
    ).filter("known OR times > 1")
    return stored(
        shared_runs_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            collect_set(struct("start", "count")).alias("runs")
        )
    )


def select_chunk_runs(
    runs: pa.ListArray, symbols: np.ndarray, offsets: np.ndarray, window: int, gram: int
):
    """Return the output of `compute_minimiser_runs` for a chunk, filtered to the runs listed in `runs`."""
    lengths, requested_runs = flatten_struct_lists(runs)
    all_runs = compute_minimiser_runs(symbols, offsets, window, gram)
    is_requested = np.isin(
        offsets[all_runs["text"]] + all_runs["start"],
        np.repeat(offsets[:-1], lengths) + requested_runs["start"],
    )
    return {name: values[is_requested] for name, values in all_runs.items()}


def compute_covered_spans(
    shared_runs_df: DataFrame, corrections_df: DataFrame, window: int
) -> DataFrame:
    """Return each document's merged symbol `spans` covered by duplicate windows. The result is materialised.

    Every window in a shared run starts with a weight of 1, and each row of `corrections_df` adds its `sign`
    to `count` windows from `start`. A window is a duplicate if its total weight is positive.
    """

    def merge_intervals(_, interval_lists: pa.ListArray):
        lengths, intervals = flatten_struct_lists(interval_lists)
        # Offset each document into its own coordinate range so that a single sweep-line pass handles them all.
        starts = (np.repeat(np.arange(len(lengths)), lengths) << 32) + intervals[
            "start"
        ]
        endpoints, inverse = np.unique(
            np.r_[starts, starts + intervals["count"]], return_inverse=True
        )
        duplicate_indices = np.flatnonzero(
            np.cumsum(
                np.bincount(inverse, np.r_[intervals["sign"], -intervals["sign"]])
            )
            > 0
        )
        starts, ends = merge_spans(
            endpoints[duplicate_indices], endpoints[duplicate_indices + 1] + window - 1
        )
        offsets = lengths_to_offsets(np.bincount(starts >> 32, minlength=len(lengths)))
        return {
            "spans": build_struct_lists(
                offsets, start=starts & 0xFFFFFFFF, end=ends & 0xFFFFFFFF
            )
        }

    intervals_df = shared_runs_df.select(
        *DOCUMENT_KEY_COLUMNS, inline("runs"), lit(1).alias("sign")
    ).unionByName(corrections_df)
    grouped_df = intervals_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        collect_list(struct("start", "count", "sign")).alias("marks")
    )
    spans_df = add_computed_columns(
        grouped_df, f"spans {SPANS_SCHEMA}", merge_intervals, lit(b""), col("marks")
    )
    return stored(
        spans_df.filter(size("spans") > 0).select(*DOCUMENT_KEY_COLUMNS, "spans")
    )


def with_spans(documents: DataFrame, spans_df: DataFrame, output_col: str) -> DataFrame:
    """Left-join spans onto the documents as `output_col`; documents without spans get an empty array."""
    documents = documents.drop(output_col)
    spans_df = hint_shuffle_hash(spans_df)
    doc_id, variant = document_key(documents)
    joined_df = documents.join(
        spans_df, (doc_id == spans_df["doc"]) & (variant == spans_df["variant"]), "left"
    )
    return joined_df.select(
        documents["*"],
        coalesce(spans_df["spans"], array().cast(SPANS_SCHEMA)).alias(output_col),
    )


def remove_spans(text: bytes, starts: list[int], ends: list[int]) -> bytes:
    """Remove byte spans from a text. The spans must be sorted and non-overlapping."""
    return b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
