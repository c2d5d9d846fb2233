"""Group near-duplicate documents using SimHash fingerprints and bit-sliced Hamming distance.

Fingerprints are deduplicated first, so exact duplicates add no comparisons. With the 64 bits split into
`radius + 2` bands, two fingerprints within the radius match on at least two bands. Each pair of bands
therefore forms a bucket key, and only fingerprints in the same bucket are compared. Large buckets are split
into tiles of bounded size. Each tile is stored as 64 bit planes, so one word operation updates the distances
to 64 fingerprints at once. Tiles emit spanning forests instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from eventfold.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    slice_by_budget,
    sums,
)
from eventfold.llm.batches import (
    add_computed_columns,
    hint_shuffle_hash,
    columns_except,
    stored,
    text_bytes,
)
from eventfold.llm.components import connected_components, union_sets
from eventfold.llm.minimisers import document_key
from eventfold.llm.words import SPLIT_ON_WHITESPACE_LOWER, TokenizedTexts
from eventfold.operators.joins import JoinSide, lookup_join
from eventfold.operators.skew import SaltingPlan, with_row_index
from eventfold.sources.files import scratch_folder

_SEED = 42
_FINGERPRINT_BITS = 64
_ALL_BITS_MASK = np.uint64(2**64 - 1)
_BLOCK_BATCH_SIZE = 1 << 15


def with_fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint` column.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A shingle is `shingle`
    consecutive words, ASCII-lowercased and joined by spaces; repeated shingles count each time.
    A shorter text forms a single shingle, and a text with no words has fingerprint zero.
    """

    def compute_fingerprints(chunk: list[bytes]):
        words = TokenizedTexts(chunk, SPLIT_ON_WHITESPACE_LOWER)
        counts = np.maximum(words.counts - shingle + 1, np.minimum(words.counts, 1))
        starts = concat_ranges(words.bounds[:-1], counts)
        offsets = lengths_to_offsets(counts)
        shingles = words.phrases(
            starts, np.minimum(starts + shingle, np.repeat(words.bounds[1:], counts))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
        )
        # Sum eight one-byte counters per uint64, in segments of at most 255 hashes so that none overflows.
        bits = (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .view(np.uint64)
            .reshape(-1, 8)
        )
        segment_offsets = np.union1d(offsets, np.arange(0, len(hashes), 255))
        bit_counts = sums(
            sums(bits, segment_offsets).view(np.uint8),
            np.searchsorted(segment_offsets, offsets),
            np.int64,
        )
        return {
            "fingerprint": np.packbits(
                2 * bit_counts > counts[:, None], axis=1, bitorder="little"
            )
            .view("<i8")
            .ravel()
        }

    return add_computed_columns(
        documents, "fingerprint long", compute_fingerprints, text_bytes()
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle: int = 3, radius: int = 2, tile_size: int = 4096
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Fingerprints within Hamming distance `radius` are connected, and `component_id` is the smallest
    doc_id in the connected component. Null and empty texts have fingerprint zero, so they form one group.
    Duplicate rows are preserved. Rows with a null doc_id are grouped normally, but a group containing only
    such rows has a null `component_id`. `tile_size` bounds a task's unit of work and does not affect the result.
    Empty input yields empty output. A task holds each text and its shingles in memory, linear in the text length.
    """
    return _assign_components(documents, shingle, radius, tile_size).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle: int = 3, radius: int = 2, tile_size: int = 4096
) -> DataFrame:
    """Keep only the row with the smallest doc_id in each group from `find_near_duplicate_groups`.

    Null ids sort last, and rows with the same id and text are deduplicated. The schema is unchanged.
    """
    groups = _assign_components(documents, shingle, radius, tile_size)
    min_keys = (
        groups.groupBy("label")
        .agg(F.min(struct("doc", "variant")).alias("first"))
        .select("first.*")
    )
    keys_to_keep = stored(min_keys)
    doc, variant = document_key(documents)
    row = struct(*columns_except(documents, []))
    # Deduplicate first so that no join key is skewed; the join reuses this shuffle.
    deduplicated = documents.groupBy(doc, variant).agg(F.first(row).alias("row"))
    return deduplicated.join(keys_to_keep, ["doc", "variant"], "semi").select("row.*")


def _assign_components(
    documents: DataFrame, shingle: int, radius: int, tile_size: int
) -> DataFrame:
    if shingle < 1 or not 0 <= radius <= 30:
        raise ValueError(
            "A shingle has at least one word, and the radius lies between 0 and 30"
        )
    keyed = documents.select("doc_id", "text", *document_key(documents))
    fingerprints = stored(with_fingerprints(keyed, shingle).drop("text"))
    with scratch_folder(documents.sparkSession, "simhash") as scratch_dir:
        distinct = stored(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")),
            f"{scratch_dir}/distinct",
        )
        labels = connected_components(
            _near_duplicate_edges(distinct, radius, tile_size, scratch_dir), scratch_dir
        )
        labelled = distinct.join(
            labels.toDF("fingerprint", "label"), "fingerprint", "left"
        )
        labelled = stored(
            labelled.withColumn("label", coalesce("label", "fingerprint")),
            f"{scratch_dir}/labelled",
        )
        component_ids = stored(
            labelled.groupBy("label").agg(F.min("least").alias("component_id")),
            f"{scratch_dir}/names",
        )
        component_lookup = stored(
            join_per_key(labelled, component_ids, "label").drop("least")
        )
    return join_per_key(fingerprints, component_lookup, "fingerprint")


def join_per_key(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Join a materialised DataFrame to a lookup table with one row per key.

    Hot keys, such as the fingerprint of empty texts, are salted.
    """
    salting = SaltingPlan.measure(df.select(key), df.select(key).limit(0))
    return lookup_join(
        JoinSide(with_row_index(df), key),
        JoinSide(hint_shuffle_hash(lookup_df), key, prefix="its_"),
        salting,
    )


def band_masks(radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within the radius match under at least one."""
    bands = [
        sum(1 << bit for bit in range(band, 64, radius + 2))
        for band in range(radius + 2)
    ]
    return [
        (first | second) - ((first | second) >> 63 << 64)
        for first, second in combinations(bands, 2)
    ]


def _near_duplicate_edges(
    fingerprints: DataFrame, radius: int, tile_size: int, scratch_dir: str
) -> DataFrame:
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask))
        for mask in band_masks(radius)
    ]
    keyed = fingerprints.select(
        "fingerprint", explode(array(*bucket_keys)).alias("key")
    )
    bucket_sizes = keyed.groupBy("key").count().filter("count > 1")
    num_groups = ceil(col("count") / max(1, tile_size // 2)).cast("int")
    candidate_buckets = stored(
        bucket_sizes.select("key", num_groups.alias("groups")), f"{scratch_dir}/keys"
    )

    # Hash-partition each bucket into groups and build one tile per pair of groups.
    group_id = pmod(xxhash64("fingerprint"), col("groups"))
    replicated = keyed.join(candidate_buckets, "key").withColumn(
        "other", explode(sequence(lit(0), col("groups") - 1))
    )
    tile_members = replicated.filter((group_id != col("other")) | (col("groups") == 1))
    tile_key = struct(
        "key", least(group_id, "other"), greatest(group_id, "other")
    ).alias("tile")
    tiles = (
        tile_members.groupBy(tile_key)
        .agg(collect_list("fingerprint").alias("members"))
        .select("members")
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_sizes = batch["members"].value_lengths().to_numpy()
            for tile_slice in slice_by_budget(tile_sizes, 1 << 16):
                members = batch["members"][tile_slice].flatten().to_numpy()
                roots = connected_components_in_tiles(
                    members, tile_sizes[tile_slice], radius
                )
                non_roots = np.flatnonzero(roots != np.arange(len(roots)))
                yield pa.record_batch(
                    {"left": members[roots[non_roots]], "right": members[non_roots]}
                )

    return tiles.mapInArrow(find_edges, "left long, right long")


def connected_components_in_tiles(
    fingerprints: np.ndarray, tile_sizes: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component, given concatenated tiles.

    Each fingerprint is compared with the 64-element blocks that cover the rest of its tile. A block
    may overlap other tiles, which is harmless because any match found there is still a valid edge.
    """
    total = len(fingerprints)
    padded = np.r_[fingerprints, np.zeros(-total % _FINGERPRINT_BITS, np.int64)]
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    bit_planes = np.packbits(
        np.ascontiguousarray(bits.T), axis=1, bitorder="little"
    ).view(np.uint64)

    roots = np.arange(total)
    indices = np.arange(total)
    block_counts = (
        (np.repeat(np.cumsum(tile_sizes), tile_sizes) - 1) // _FINGERPRINT_BITS
        - indices // _FINGERPRINT_BITS
        + 1
    )
    for batch_slice in slice_by_budget(block_counts, _BLOCK_BATCH_SIZE):
        probes = np.repeat(indices[batch_slice], block_counts[batch_slice])
        blocks = concat_ranges(
            indices[batch_slice] // _FINGERPRINT_BITS, block_counts[batch_slice]
        )
        matched_pairs, lane_masks = _match_lanes_within_radius(
            bit_planes, blocks, fingerprints[probes], radius
        )
        row, lane = np.nonzero(
            np.unpackbits(lane_masks.view(np.uint8), bitorder="little").reshape(
                -1, _FINGERPRINT_BITS
            )
        )
        neighbours = blocks[matched_pairs[row]] * _FINGERPRINT_BITS + lane
        roots = union_sets(
            roots,
            probes[matched_pairs[row]][neighbours < total],
            neighbours[neighbours < total],
        )
    return roots


def _match_lanes_within_radius(
    bit_planes: np.ndarray, blocks: np.ndarray, probes: np.ndarray, radius: int
):
    """Return the indices of (block, probe) pairs with lanes within the radius, and each pair's lane mask.

    Each lane has a bit-sliced counter, stored as one word per binary digit and biased to overflow
    at `radius + 1` differing bits. Bit planes go through a carry-save adder two at a time, and a
    pair is pruned once all its lanes have overflowed.
    """
    counter_width = max(1, radius.bit_length())
    bias = (1 << counter_width) - radius - 1
    digits = [
        np.full(len(blocks), _ALL_BITS_MASK if bias >> digit & 1 else 0, np.uint64)
        for digit in range(counter_width)
    ]
    overflow = np.zeros(len(blocks), np.uint64)
    active_pairs = np.arange(len(blocks))
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            bit_planes[pos][blocks] ^ (probes << (63 - pos) >> 63).view(np.uint64)
            for pos in (bit, bit + 1)
        )
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (digits[0] & partial_sum)
        digits[0] ^= partial_sum
        for digit in range(1, counter_width):
            digits[digit], carry = digits[digit] ^ carry, digits[digit] & carry
        overflow |= carry
        if bit % 8 == 6:
            keep = overflow != _ALL_BITS_MASK
            active_pairs, blocks, probes, overflow = (
                active_pairs[keep],
                blocks[keep],
                probes[keep],
                overflow[keep],
            )
            digits = [digit[keep] for digit in digits]
    return active_pairs, ~overflow
