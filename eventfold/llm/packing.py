"""Pack documents into training sequences so that similar documents are adjacent.

Each document's tokens are feature-hashed into a vector, which is projected to a few dimensions and mapped
onto a Hilbert curve. Documents are range-sorted by curve key, concatenated and split at every multiple of
the sequence length, so only the final sequence can have padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
)

from eventfold.llm.arrays import lengths_to_offsets, mix, lengths_to_parent_indices
from eventfold.llm.batches import (
    add_computed_columns,
    hint_shuffle_hash,
    stored,
    text_bytes,
)
from eventfold.llm.tokens import Encoder, make_encoder_factory

_FEATURE_HASH_DIM = 256
_KEY_BITS = 60
_PIECE_SCHEMA = "start: long, length: long, doc_tokens: long, sequence_id: long, offset: long, ids: binary"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each grid cell, given `bits` bits per coordinate (Skilling, 2004)."""
    axes = [cells[:, axis].astype(np.int64) for axis in range(cells.shape[1])]
    # From the most significant bit down, reflect and swap the lower bits into their sub-cube's orientation.
    for level in range(bits - 1, 0, -1):
        lower_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & lower_mask * (1 - is_set)
            axes[0] ^= lower_mask * is_set | swap_mask
            axis ^= swap_mask
    # The interleaved bits are now the Gray code of the Hilbert index.
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def compute_document_curve_keys(
    ids: np.ndarray, offsets: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return each document's Hilbert curve key, given the concatenated token ids and document offsets."""
    num_documents = len(offsets) - 1
    bits = _KEY_BITS // dimensions
    buckets = ids * np.uint32(0x9E3779B1) >> np.uint32(24)
    counts = np.bincount(
        lengths_to_parent_indices(np.diff(offsets)) * _FEATURE_HASH_DIM + buckets,
        minlength=num_documents * _FEATURE_HASH_DIM,
    )
    vectors = np.sqrt(
        counts.reshape(num_documents, _FEATURE_HASH_DIM)
        / np.maximum(np.diff(offsets), 1)[:, None]
    )
    projection = (mix(np.arange(dimensions * _FEATURE_HASH_DIM)) & 1).reshape(
        dimensions, _FEATURE_HASH_DIM
    ) * 2.0 - 1
    # Projected unit vectors are roughly standard normal; the logistic function makes them roughly uniform.
    uniform_coords = 1 / (
        1 + np.exp(-1.7 * np.einsum("dh,ph->dp", vectors, projection))
    )
    return hilbert_keys(
        np.minimum((uniform_coords * 2**bits).astype(np.int64), 2**bits - 1), bits
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 2048,
    end_id: int = 1,
    dimensions: int = 4,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece with its sequence and offset.

    Each document is encoded as its token ids followed by `end_id`; a null or empty text yields only `end_id`.
    The output columns are `doc_id`, `curve_key`, `start` (token offset within the document), `length`,
    `doc_tokens`, `sequence_id`, `offset` (within the sequence) and `ids` (little-endian uint32). Every row is
    packed, including duplicates and rows with a null id. Curve key ties are broken by doc_id, which also spreads
    a large group of duplicates across tasks. Empty input gives empty output. Each text and its ids are held
    by a single task, using memory linear in the text length. Other input columns are ignored.
    """
    if sequence_length < 1 or not 2 <= dimensions <= _KEY_BITS:
        raise ValueError(
            f"Sequences need a positive length, and the curve 2 to {_KEY_BITS} dimensions"
        )

    def encode_chunk(encoder: Encoder, chunk: list[bytes]):
        ids, offsets = encoder.encode(chunk)
        # Store and shuffle token ids as uint16 when the vocabulary fits.
        terminated_ids = np.insert(ids, offsets[1:], end_id).astype(
            "<u2" if max(encoder.size, end_id + 1) <= 1 << 16 else "<u4"
        )
        return {
            "curve_key": compute_document_curve_keys(ids, offsets, dimensions),
            "size": np.diff(offsets) + 1,
            "packed": [
                terminated_ids[start:end].tobytes()
                for start, end in pairwise(offsets + np.arange(len(offsets)))
            ],
        }

    def split_chunk(chunk: list[bytes], sizes: pa.Array, token_offsets: pa.Array):
        rows = zip(chunk, sizes.to_pylist(), token_offsets.to_pylist())
        return {
            "pieces": [
                _split_into_pieces(packed_ids, size, token_offset, sequence_length)
                for packed_ids, size, token_offset in rows
            ]
        }

    texts_df = documents.select("doc_id", "text")
    encoder_factory = make_encoder_factory(documents.sparkSession, tokenizer_path)
    schema = "curve_key long, size long, packed binary"
    encoded_df = add_computed_columns(
        texts_df,
        schema,
        encode_chunk,
        text_bytes(),
        per_task=encoder_factory,
        chunk_bytes=4 << 20,
    )
    encoded_df = stored(
        encoded_df.drop("text").withColumn("row", monotonically_increasing_id())
    )
    with_offsets_df = encoded_df.join(
        hint_shuffle_hash(_compute_token_offsets(encoded_df)), "row"
    )
    pieces_df = add_computed_columns(
        with_offsets_df,
        f"pieces array<struct<{_PIECE_SCHEMA}>>",
        split_chunk,
        col("packed"),
        col("size"),
        col("place"),
    )
    return pieces_df.select("doc_id", "curve_key", inline("pieces"))


def _compute_token_offsets(encoded_df: DataFrame) -> DataFrame:
    """Return each `row` with its global token offset, `place`. Only keys and sizes are sorted."""

    def add_prefix_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            offsets = lengths_to_offsets(batch["size"].to_numpy()) + total
            total = offsets[-1]
            yield batch.append_column("before", pa.array(offsets[:-1]))

    sort_cols = ["curve_key", "doc_id", "row"]
    sorted_df = (
        encoded_df.select(*sort_cols, "size")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    partitioned_df = sorted_df.select("row", "size", spark_partition_id().alias("part"))
    prefix_sums_df = stored(
        partitioned_df.mapInArrow(
            add_prefix_sums, "row long, size long, part int, before long"
        )
    )
    # Collects only one row per range partition to the driver.
    partition_totals = (
        prefix_sums_df.groupBy("part").sum("size").toArrow().sort_by("part")
    )
    partition_offsets = pa.table(
        {
            "part": partition_totals[0],
            "origin": lengths_to_offsets(partition_totals[1].to_numpy())[:-1],
        }
    )
    joined_df = prefix_sums_df.join(
        broadcast(encoded_df.sparkSession.createDataFrame(partition_offsets)), "part"
    )
    return joined_df.select("row", (col("origin") + col("before")).alias("place"))


def _split_into_pieces(
    packed_ids: bytes, size: int, token_offset: int, sequence_length: int
) -> list[tuple]:
    ids = np.frombuffer(packed_ids, f"<u{len(packed_ids) // size}").astype("<u4")
    split_points = [
        0,
        *range(sequence_length - token_offset % sequence_length, size, sequence_length),
        size,
    ]
    return [
        (
            start,
            end - start,
            size,
            *divmod(token_offset + start, sequence_length),
            ids[start:end].tobytes(),
        )
        for start, end in pairwise(split_points)
    ]


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and each piece's start in `doc_offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("doc_offsets")
    )
