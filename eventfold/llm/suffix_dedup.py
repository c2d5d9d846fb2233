"""Remove duplicate byte strings using distributed prefix doubling.

Spark sorts and ranks suffixes by their leading bytes, then repeatedly sorts and re-ranks the pairs (rank at
a position, rank at a later position), roughly doubling the ranked prefix length in each round. A suffix is
dropped as soon as it is unique, and the last round compares `min_length` bytes. A rank is the position of
the earliest suffix with that prefix, so a suffix is a duplicate if its final rank is not its own position.

Sorting one row per byte would shuffle about fifty times the corpus size, so two lossless reductions run
first. Suffixes that cannot be duplicates are filtered out: those with a unique minimiser (see
`minimisers`), then those with a unique hash among the suffixes of their minimiser. Byte-identical
segments are also deduplicated and only the earliest is sorted, which prevents copies from creating hot
keys. Hashes are only used to rule out duplicates; matches are confirmed by comparing bytes and ranks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftright,
    struct,
    substring,
    when,
)

from eventfold.llm.arrays import (
    lengths_to_offsets,
    flatten_struct_lists,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    build_struct_lists,
    sums,
)
from eventfold.llm.batches import (
    add_computed_columns,
    iter_chunk_slices,
    hint_shuffle_hash,
    stored,
    text_bytes,
)
from eventfold.llm.minimisers import (
    DOCUMENT_KEY_COLUMNS,
    compute_covered_spans,
    select_keyed_texts,
    select_chunk_runs,
    find_shared_runs,
    sliding_hashes,
    with_spans,
    remove_spans,
)
from eventfold.sources.files import scratch_folder

# A position (the `place` column) packs the segment id above this many offset bits, so it sorts in corpus order.
_OFFSET_BITS = 12
_OFFSET_MASK = (1 << _OFFSET_BITS) - 1
_BLOCK_BYTES = 2 << 20


def remove_repeated_bytes(
    documents: DataFrame,
    min_length: int = 100,
    minimiser: int = 56,
    first_prefix: int = 25,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also occurs earlier.

    Earlier means in a document with a smaller doc_id, or at a smaller offset in the same document.
    Occurrences may overlap but never cross documents, and are matched against the original input.
    `minimiser` and `first_prefix` (the maximum bytes compared by the first sort) only affect performance.

    Adds `n_bytes`, `n_removed`, `removed_spans` (maximal ranges of UTF-8 bytes, end exclusive) and
    `kept_bytes`, which is binary because a span may split a character. Null text is treated as empty.
    Duplicate rows count as one document and get the same result. A null doc_id sorts last, and
    different texts with the same doc_id are ordered by hash. Empty input produces empty output. Each
    text is processed within a single task, using memory linear in its length.
    """
    if not 1 <= min_length <= _OFFSET_MASK // 2 or first_prefix < 1:
        raise ValueError(
            f"min_length must be between 1 and {_OFFSET_MASK // 2}, and first_prefix positive"
        )
    texts = select_keyed_texts(documents)
    minimiser = min(minimiser, min_length)
    shared_runs = find_shared_runs(texts, _encode_bytes, min_length, minimiser)
    with scratch_folder(documents.sparkSession, "doubling") as scratch_dir:
        texts_with_runs = texts.join(
            hint_shuffle_hash(shared_runs), DOCUMENT_KEY_COLUMNS
        )
        segments = stored(
            _extract_segments(texts_with_runs, min_length, minimiser),
            f"{scratch_dir}/segments",
        )
        deduped_segments = stored(
            _deduplicate_segments(segments), f"{scratch_dir}/first-segments"
        )
        trimmed = stored(
            _trim_segments(deduped_segments, min_length), f"{scratch_dir}/trimmed"
        )
        deduped_trimmed = stored(
            _deduplicate_segments(trimmed), f"{scratch_dir}/first-trimmed"
        )
        corrections = _find_duplicate_suffixes(
            _find_candidate_segments(deduped_trimmed, scratch_dir),
            min_length,
            first_prefix,
            scratch_dir,
        )
        # Both deduplication stages count every segment as a duplicate except the earliest, which the next stage checks.
        for stage_df, sign in (
            (deduped_segments, -1),
            (trimmed, 1),
            (deduped_trimmed, -1),
        ):
            corrections = corrections.unionByName(
                stage_df.select(
                    *DOCUMENT_KEY_COLUMNS, "start", "count", lit(sign).alias("sign")
                )
            )
        spans = compute_covered_spans(shared_runs, corrections, min_length)
    documents_with_spans = with_spans(documents, spans, "removed_spans")
    output_schema = "n_bytes long, n_removed long, kept_bytes binary"
    return add_computed_columns(
        documents_with_spans,
        output_schema,
        _remove_byte_spans,
        text_bytes(),
        col("removed_spans"),
    )


def _encode_bytes(chunk: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(chunk), np.uint8), lengths_to_offsets(
        [len(text) for text in chunk]
    )


def _extract_segments(texts: DataFrame, window: int, gram_length: int) -> DataFrame:
    """Return one segment per shared run, with its `content`, `start` offset and `count` of suffixes to check."""

    def extract_from_chunk(chunk: list[bytes], run_lists: pa.ListArray):
        runs = select_chunk_runs(run_lists, *_encode_bytes(chunk), window, gram_length)
        byte_ranges = zip(
            runs["text"].tolist(),
            runs["start"].tolist(),
            (runs["count"] + window - 1).tolist(),
        )
        contents = pa.array(
            [
                chunk[text_idx][start : start + size]
                for text_idx, start, size in byte_ranges
            ],
            pa.binary(),
        )
        bounds = np.searchsorted(runs["text"], np.arange(len(chunk) + 1))
        return {
            "found": build_struct_lists(
                bounds,
                minimiser=runs["minimiser"],
                content=contents,
                start=runs["start"],
            )
        }

    output_schema = "found array<struct<minimiser: long, content: binary, start: int>>"
    segments = add_computed_columns(
        texts, output_schema, extract_from_chunk, col("bytes"), col("runs")
    ).select(*DOCUMENT_KEY_COLUMNS, inline("found"))
    return segments.withColumn("count", length("content") - window + 1)


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    earliest = F.min(struct(*DOCUMENT_KEY_COLUMNS, "start", "count")).alias("earliest")
    return (
        segments.groupBy("minimiser", "content")
        .agg(earliest)
        .select("minimiser", "content", "earliest.*")
    )


def _trim_segments(segments: DataFrame, window: int) -> DataFrame:
    """Trim segments to the suffixes that may have a duplicate, processing minimisers in bounded-size blocks."""

    def trim_block(block: pa.RecordBatch) -> pa.RecordBatch:
        contents = block["content"].to_pylist()
        symbols, bounds = _encode_bytes(contents)
        counts = block["count"].to_numpy()
        minimisers = block["minimiser"].to_numpy()
        segment_ids, positions = lengths_to_parent_indices(counts), concat_ranges(
            bounds[:-1], counts
        )
        hashes = sliding_hashes(symbols, window)[positions]
        _, inverse, hash_counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        # The first and last minimiser may continue in other blocks, so their segments are not trimmed.
        keep_mask = (hash_counts[inverse] > 1) | np.isin(
            minimisers, minimisers[[0, -1]]
        )[segment_ids]
        segment_ids, positions = segment_ids[keep_mask], positions[keep_mask]
        run_starts = np.flatnonzero(
            run_start_mask(segment_ids)
            | run_start_mask(positions - np.arange(len(positions)))
        )
        segment_ids, counts = segment_ids[run_starts], np.diff(
            np.r_[run_starts, len(positions)]
        )
        offsets = positions[run_starts] - bounds[segment_ids]
        byte_ranges = zip(
            segment_ids.tolist(),
            offsets.tolist(),
            (offsets + counts + window - 1).tolist(),
        )
        updated_columns = {
            "content": pa.array(
                [
                    contents[segment_id][start:end]
                    for segment_id, start, end in byte_ranges
                ],
                pa.binary(),
            ),
            "start": pa.array(
                block["start"].to_numpy()[segment_ids] + offsets, pa.int32()
            ),
            "count": pa.array(counts, pa.int32()),
        }
        return pa.record_batch(
            {name: block[name].take(segment_ids) for name in block.schema.names}
            | updated_columns
        )

    def trim_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                trim_block(batch[block_slice])
                for block_slice in iter_chunk_slices(batch["content"], _BLOCK_BYTES)
            )

    sorted_segments = segments.repartitionByRange(
        "minimiser", *DOCUMENT_KEY_COLUMNS
    ).sortWithinPartitions("minimiser")
    return sorted_segments.mapInArrow(trim_partition, segments.schema)


def _find_candidate_segments(segments: DataFrame, scratch_dir: str) -> DataFrame:
    """Return the segments that share a minimiser with another segment, adding a `segment` id in corpus order."""
    shared_minimisers = stored(
        segments.groupBy("minimiser").count().filter("count > 1"),
        f"{scratch_dir}/contested",
    )
    sorted_segments = segments.join(shared_minimisers, "minimiser", "semi").orderBy(
        *DOCUMENT_KEY_COLUMNS, "start"
    )
    return stored(
        sorted_segments.withColumn("segment", monotonically_increasing_id()),
        f"{scratch_dir}/rivals",
    )


def prefix_lengths(min_length: int, first_prefix: int) -> list[int]:
    """Return the prefix length for each round. Each is at most twice the previous one, and the last is `min_length`."""
    lengths = [min_length]
    while lengths[0] > first_prefix:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _find_duplicate_suffixes(
    candidates: DataFrame, min_length: int, first_prefix: int, scratch_dir: str
) -> DataFrame:
    """Return suffixes whose first `min_length` bytes also occur earlier, as corrections for `compute_covered_spans`."""
    lengths = prefix_lengths(min_length, first_prefix)
    steps = [longer - shorter for shorter, longer in pairwise(lengths)]

    offsets = candidates.withColumn(
        "offset", explode(sequence(lit(0), length("content") - lengths[0]))
    )
    prefixes = offsets.select(
        (shiftleft("segment", _OFFSET_BITS) + col("offset")).alias("place"),
        "count",
        substring("content", col("offset") + 1, lengths[0]).alias("prefix"),
    )
    ranks = _rank_suffixes(
        prefixes.filter(_is_needed(steps)), ["prefix"], f"{scratch_dir}/ranks-0"
    )
    for round_num, step in enumerate(steps, 1):
        ranks = _rank_suffixes(
            _pairs(ranks, step, steps[round_num:]),
            ["left", "right"],
            f"{scratch_dir}/ranks-{round_num}",
        )

    duplicates_by_segment = ranks.filter("rank <> place").groupBy(
        shiftright("place", _OFFSET_BITS).alias("segment")
    )
    duplicates = duplicates_by_segment.agg(
        collect_list(_offset().cast("int")).alias("offsets")
    ).join(candidates, "segment")
    start = (col("start") + col("offset")).alias("start")
    duplicates = duplicates.select(
        *DOCUMENT_KEY_COLUMNS, "start", explode("offsets").alias("offset")
    )
    return duplicates.select(
        *DOCUMENT_KEY_COLUMNS, start, lit(1).alias("count"), lit(1).alias("sign")
    )


def _offset() -> Column:
    return col("place").bitwiseAND(_OFFSET_MASK)


def _is_needed(steps: list[int]) -> Column:
    """Check whether a position is reachable from one of its segment's `count` suffixes via the remaining steps."""
    shifts = {0}
    for step in steps:
        shifts |= {shift + step for shift in shifts}
    return greatest(
        lit(False),
        *((_offset() - shift).between(0, col("count") - 1) for shift in sorted(shifts)),
    )


def _pairs(ranks: DataFrame, step: int, remaining_steps: list[int]) -> DataFrame:
    """Pair each position's rank with the rank `step` bytes ahead. If either was dropped as unique, so is the pair."""
    rank = col("rank")
    null_rank = lit(None).cast("long")
    as_left = struct(col("place"), rank.alias("left"), null_rank.alias("right"))
    left_position = when(_offset() >= step, col("place") - step)
    as_right = struct(
        left_position.alias("place"), null_rank.alias("left"), rank.alias("right")
    )
    partial_pairs = ranks.select("count", inline(array(as_left, as_right))).filter(
        _is_needed(remaining_steps)
    )
    pairs = partial_pairs.groupBy("place", "count").agg(
        F.max("left").alias("left"), F.max("right").alias("right")
    )
    return pairs.filter("left IS NOT NULL AND right IS NOT NULL")


def _rank_suffixes(suffixes: DataFrame, keys: list[str], output_dir: str) -> DataFrame:
    """Sort by `keys` and set the `rank` of each non-unique suffix to the earliest position with the same key.

    The position is part of the sort key, so a frequent prefix is spread across partitions. Each partition
    emits its first and last key as extra boundary rows, which are used to give such a group a single rank.
    """

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_row = None
        for batch in batches:
            positions = batch["place"].to_numpy()
            is_group_start = np.zeros(len(batch), bool)
            for key in keys:
                is_group_start[1:] |= pc.not_equal(
                    batch[key][1:], batch[key][:-1]
                ).to_numpy(zero_copy_only=False)
            is_group_start[0] = last_row is None or not last_row.select(keys).equals(
                batch[:1].select(keys)
            )
            ranks = np.r_[
                0 if is_group_start[0] else last_row["rank"][0].as_py(),
                positions[is_group_start],
            ][np.cumsum(is_group_start)]
            ranked = batch.append_column("rank", pa.array(ranks))
            is_unique = is_group_start & np.r_[is_group_start[1:], False]
            if last_row is None:
                is_unique[0] = False
                yield _nullify_columns(ranked[:1], ["place"])
            last_row = ranked[-1:]
            yield _nullify_columns(ranked.filter(~is_unique), keys)
        if last_row is not None:
            yield _nullify_columns(last_row, ["place"])

    partitioned = suffixes.select("place", "count", *keys).repartitionByRange(
        *keys, "place"
    )
    key_fields = ", ".join(
        f"`{key}` {suffixes.schema[key].dataType.simpleString()}" for key in keys
    )
    output_schema = f"place long, count int, {key_fields}, rank long"
    ranked = stored(
        partitioned.sortWithinPartitions(*keys, "place").mapInArrow(
            rank_partition, output_schema
        ),
        output_dir,
    )

    boundary_rows = ranked.filter("place IS NULL").select(*keys, "rank").collect()
    min_rank_by_key = {}
    for *key, rank in sorted(boundary_rows):
        min_rank_by_key.setdefault(repr(key), rank)
    rank_mapping = {
        rank: min_rank_by_key[repr(key)]
        for *key, rank in boundary_rows
        if min_rank_by_key[repr(key)] != rank
    }
    columns = {
        "rank": pa.array(rank_mapping, pa.int64()),
        "merged": pa.array(rank_mapping.values(), pa.int64()),
    }
    rank_mapping_df = broadcast(
        suffixes.sparkSession.createDataFrame(pa.table(columns))
    )
    ranks = ranked.filter("place IS NOT NULL").join(rank_mapping_df, "rank", "left")
    return ranks.select("place", "count", coalesce("merged", "rank").alias("rank"))


def _nullify_columns(batch: pa.RecordBatch, names: list[str]) -> pa.RecordBatch:
    """Return the batch with the named columns set to null."""
    columns = {name: batch[name] for name in batch.schema.names}
    return pa.record_batch(
        columns | {name: pa.nulls(len(batch), batch[name].type) for name in names}
    )


def _remove_byte_spans(chunk: list[bytes], spans: pa.ListArray):
    span_counts, span_fields = flatten_struct_lists(spans)
    bounds = lengths_to_offsets(span_counts)
    starts = span_fields["start"].tolist()
    ends = span_fields["end"].tolist()
    return {
        "n_bytes": [len(text) for text in chunk],
        "n_removed": sums(span_fields["end"] - span_fields["start"], bounds),
        "kept_bytes": [
            remove_spans(text, starts[low:high], ends[low:high])
            for text, (low, high) in zip(chunk, pairwise(bounds))
        ],
    }
