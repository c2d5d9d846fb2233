"""Remove passages that already occur in an earlier document, using super-k-mer partitioning.

1. Runs of windows whose minimiser is unique in the corpus are filtered out (see `minimisers`).
2. Each remaining run is packed into one string, its super-k-mer. Identical strings are deduplicated
   before and after the shuffle, keeping the earliest, so any number of copies costs one row.
3. The strings are bucketed by minimiser. Each bucket's windows are sorted word by word, which
   identifies exactly the first document that contains each window.
4. Only first occurrences are emitted; all other windows in a document's shared runs are duplicates.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, inline, lit, struct, when

from eventfold.llm.arrays import (
    lengths_to_offsets,
    flatten_struct_lists,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    sums,
)
from eventfold.llm.batches import (
    add_computed_columns,
    iter_chunk_slices,
    hint_shuffle_hash,
    text_bytes,
)
from eventfold.llm.minimisers import (
    DOCUMENT_KEY_COLUMNS,
    compute_covered_spans,
    select_keyed_texts,
    select_chunk_runs,
    find_shared_runs,
    with_spans,
    remove_spans,
)
from eventfold.llm.words import SPLIT_ON_WHITESPACE, TokenizedTexts, distinct_slices

_FIRST_OCCURRENCES_SCHEMA = (
    "doc long, variant int, starts array<int>, offset int, count int, digest binary"
)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    minimiser: int = 16,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove every span of `window` consecutive words that also occurs in a document with a smaller doc_id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched against
    the original input, and passages repeated only within one document are kept. `minimiser` (length in
    words) and `block_bytes` (how much of a bucket is sorted at once) affect performance only.

    Adds `n_words`, `n_removed`, `removed_spans` (word indices, end exclusive) and `kept_text`,
    the remaining words joined by single spaces. A null or empty text has no words. Duplicate rows
    all get the same result. A null doc_id sorts last, and different texts with the same doc_id are
    ordered by their hash. Empty input yields empty output. A task holds each text in full, using
    memory linear in its length.
    """
    texts = select_keyed_texts(documents)
    minimiser = min(minimiser, window)
    shared_runs = find_shared_runs(
        texts,
        lambda chunk: _encode_words(TokenizedTexts(chunk, SPLIT_ON_WHITESPACE)),
        window,
        minimiser,
    )
    super_kmers = _super_kmers(
        texts.join(hint_shuffle_hash(shared_runs), DOCUMENT_KEY_COLUMNS),
        window,
        minimiser,
    )
    first_occurrences = _find_first_occurrences(super_kmers, window, block_bytes)
    annotated = with_spans(
        documents,
        compute_covered_spans(shared_runs, first_occurrences, window),
        "removed_spans",
    )
    schema = "n_words long, n_removed long, kept_text string"
    return add_computed_columns(
        annotated, schema, _remove_word_spans, text_bytes(), col("removed_spans")
    )


def _encode_words(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    return words.signatures(), words.bounds


def _super_kmers(texts: DataFrame, window: int, minimiser_length: int) -> DataFrame:
    """Return the distinct super-k-mers, each with its earliest document and all its `starts` in that document."""

    def pack_runs(chunk: list[bytes], run_lists: pa.ListArray):
        words = TokenizedTexts(chunk, SPLIT_ON_WHITESPACE)
        runs = select_chunk_runs(
            run_lists, *_encode_words(words), window, minimiser_length
        )
        run_starts = words.bounds[runs["text"]] + runs["start"]
        packed = words.phrases(run_starts, run_starts + runs["count"] + window - 1)
        starts_per_text = [defaultdict(list) for _ in chunk]
        for text_idx, start, key in zip(
            runs["text"],
            runs["start"].tolist(),
            zip(runs["minimiser"].tolist(), packed),
        ):
            starts_per_text[text_idx][key].append(start)
        return {
            "strings": [
                [(*key, starts) for key, starts in starts_by_key.items()]
                for starts_by_key in starts_per_text
            ]
        }

    schema = (
        "strings array<struct<minimiser: long, packed: binary, starts: array<int>>>"
    )
    super_kmers = add_computed_columns(
        texts, schema, pack_runs, col("bytes"), col("runs")
    ).select(*DOCUMENT_KEY_COLUMNS, inline("strings"))
    earliest = F.min(struct(*DOCUMENT_KEY_COLUMNS, "starts")).alias("earliest")
    return (
        super_kmers.groupBy("minimiser", "packed")
        .agg(earliest)
        .select("minimiser", "packed", "earliest.*")
    )


def _find_first_occurrences(
    super_kmers: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return the windows that occur in no earlier document, as corrections for `compute_covered_spans`."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in iter_chunk_slices(batch["packed"], block_bytes):
                yield _first_occurrences_in_block(batch[block_slice], window)

    # Range-partition by minimiser and document key so that skewed buckets are split evenly.
    buckets = super_kmers.repartitionByRange(
        "minimiser", *DOCUMENT_KEY_COLUMNS
    ).sortWithinPartitions("minimiser", *DOCUMENT_KEY_COLUMNS)
    doc_key = struct(*DOCUMENT_KEY_COLUMNS)
    digest_window = Window.partitionBy("digest", when(col("digest").isNull(), doc_key))
    candidates = buckets.mapInArrow(
        process_batches, _FIRST_OCCURRENCES_SCHEMA
    ).withColumn("first", F.min(doc_key).over(digest_window))
    first_occurrences = candidates.filter(doc_key == col("first")).withColumn(
        "start", explode("starts")
    )
    return first_occurrences.select(
        *DOCUMENT_KEY_COLUMNS,
        expr("start + offset").alias("start"),
        "count",
        lit(-1).alias("sign"),
    )


def _first_occurrences_in_block(block: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Sort the windows in a block of super-k-mers and keep each only in the first document that contains it.

    The block's first and last buckets may span other blocks, so their windows are emitted individually
    with a SHA-256 `digest` for deduplication across blocks. All other windows are emitted as ranges.
    """
    words = TokenizedTexts(block["packed"].to_pylist(), SPLIT_ON_WHITESPACE)
    _, word_ids = distinct_slices(words.data, words.starts)
    counts = words.counts - window + 1
    row_ids, window_starts = lengths_to_parent_indices(counts), concat_ranges(
        words.bounds[:-1], counts
    )
    windows = np.ndarray(
        len(word_ids) - window + 1, f"V{4 * window}", word_ids, strides=4
    )[window_starts]

    # Identical windows share a bucket, whose rows are in document order; a stable sort preserves that order.
    order = np.argsort(windows, kind="stable")
    is_run_start = run_start_mask(windows[order])
    first_row_ids = np.empty_like(row_ids)
    first_row_ids[order] = row_ids[order[is_run_start]][np.cumsum(is_run_start) - 1]
    doc, variant, bucket = (
        block[name].to_numpy() for name in (*DOCUMENT_KEY_COLUMNS, "minimiser")
    )
    is_first = (doc[first_row_ids] == doc[row_ids]) & (
        variant[first_row_ids] == variant[row_ids]
    )
    row_ids, window_starts = row_ids[is_first], window_starts[is_first]

    is_boundary = np.isin(bucket, bucket[[0, -1]])[row_ids]
    range_starts = np.flatnonzero(
        is_boundary
        | run_start_mask(row_ids)
        | run_start_mask(window_starts - np.arange(len(window_starts)))
    )
    counts = np.diff(np.r_[range_starts, len(window_starts)])
    row_ids, window_starts, is_boundary = (
        row_ids[range_starts],
        window_starts[range_starts],
        is_boundary[range_starts],
    )
    digests = np.full(len(range_starts), None)
    digests[is_boundary] = [
        hashlib.sha256(phrase).digest()
        for phrase in words.phrases(
            window_starts[is_boundary], window_starts[is_boundary] + window
        )
    ]
    result = block.select([*DOCUMENT_KEY_COLUMNS, "starts"]).take(row_ids)
    result = result.append_column(
        "offset", pa.array(window_starts - words.bounds[row_ids], pa.int32())
    )
    result = result.append_column("count", pa.array(counts, pa.int32()))
    return result.append_column("digest", pa.array(digests.tolist(), pa.binary()))


def _remove_word_spans(chunk: list[bytes], spans: pa.ListArray):
    words = TokenizedTexts(chunk, SPLIT_ON_WHITESPACE)
    span_counts, flat_spans = flatten_struct_lists(spans)
    text_offsets = words.starts[words.bounds]
    span_offsets = lengths_to_offsets(span_counts)
    word_base = np.repeat(words.bounds[:-1], span_counts)
    byte_base = np.repeat(text_offsets[:-1], span_counts)
    starts, ends = (
        (words.starts[word_base + flat_spans[field]] - byte_base).tolist()
        for field in ("start", "end")
    )
    kept_texts = [
        remove_spans(
            words.data[text_offsets[text_idx] : text_offsets[text_idx + 1]],
            starts[low:high],
            ends[low:high],
        )[:-1]
        for text_idx, (low, high) in enumerate(zip(span_offsets, span_offsets[1:]))
    ]
    return {
        "n_words": words.counts,
        "n_removed": sums(flat_spans["end"] - flat_spans["start"], span_offsets),
        "kept_text": pa.array(kept_texts, pa.binary()).view(pa.string()),
    }
