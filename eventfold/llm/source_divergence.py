"""Measure how term distributions diverge between the sources of a corpus, per language.

Texts are first deduplicated, keeping a copy count per source. Each distinct text is tokenised once,
and its document frequencies and term counts are weighted by those copy counts. Two sources are compared
term by term only on the terms they share; the contribution of all other terms is computed from each
source's histogram of shares. All arithmetic is exact integer arithmetic.

For the pairwise comparison, a language's sources are partitioned into blocks, and each pair of blocks forms
a tile. A task processes only a few tiles, so neither its per-term source lists nor its partial aggregates
grow with the number of sources.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from eventfold.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    slice_by_budget,
    build_struct_lists,
    sums,
)
from eventfold.llm.batches import hint_shuffle_hash, stored, text_bytes
from eventfold.llm.words import TokenizedTexts, make_separator_table
from eventfold.session import get_shuffle_partitions

SCALE = 1_000_000_000

_NON_LETTER_SEPARATORS = make_separator_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalpha()), lower=True
)
_TERM_COUNTS_SCHEMA = "lang string, term string, documents long, uses array<struct<source: string, count: long>>"
_GROUP_KEYS = ["lang", "source"]
_CHUNK_BYTES = 12 << 20
_SPLITS_PER_TASK = 4


@dataclass(frozen=True)
class SourceProfiles:
    """Term distribution of each source over its language's vocabulary.

    A term's share is its smoothed, fixed-point relative frequency, 1 + floor(`SCALE` * (count + s) / (N + s * V)),
    where s is the smoothing, V the vocabulary size and N the total count of vocabulary terms. The chi-square
    divergence of a share p from a share q is floor((p - q)^2 / q).

    Attributes:
        terms: One row per `lang`, `source` and `term` with a positive `count`. Holds the term's `share` in
            the source, its `lang_share` in the whole language, and the source's `unused_share` (the share
            of a zero-count term). `block` is the source's block index and `blocks` the language's block count.
        groups: One row per `lang` and `source` that has a document, with its `unused_share` and its
            number of `unused_terms`.
    """

    terms: DataFrame
    groups: DataFrame

    def divergences(self) -> DataFrame:
        """Return the divergence `value` of each source from every `other` source in its language.

        Values are summed over the vocabulary. `rank` orders by descending divergence, with ties broken by name.
        """
        contributions = self._as_if_disjoint().unionByName(
            self._shared_term_corrections()
        )
        totals = contributions.groupBy(*_GROUP_KEYS, "other").agg(
            F.sum("value").alias("value")
        )
        return _with_rank(totals, "other")

    def typical_terms(self, top: int = 200) -> DataFrame:
        """Return each source's `top` overrepresented terms relative to its language, with their divergence `value`.

        `rank` orders by descending divergence, with ties broken by term.
        """
        value = _chi_square_term("share", "lang_share").alias("value")
        overrepresented = self.terms.filter("share > lang_share").select(
            *_GROUP_KEYS, "term", value
        )
        return _with_rank(overrepresented, "term").filter(col("rank") <= top)

    def shared_terms(self) -> DataFrame:
        """Return each `term` that occurs in multiple sources (`users`), per `lang` and tile (`low`, `high`)."""
        num_partitions = get_shuffle_partitions(self.terms.sparkSession)
        num_blocks = col("blocks")
        # Shard tiles by term so that a language with few tiles still uses all partitions.
        num_shards = ceil(
            _SPLITS_PER_TASK * num_partitions / (num_blocks * (num_blocks + 1) / 2)
        )
        partition_cols = {
            "low": least("block", "partner"),
            "high": greatest("block", "partner"),
            "shard": pmod(xxhash64("term"), num_shards),
        }
        replicated = self.terms.withColumn(
            "partner", explode(sequence(lit(0), num_blocks - 1))
        ).withColumns(partition_cols)
        source_list = collect_list(
            struct("source", "share", "unused_share", "block")
        ).alias("users")
        by_term = (
            replicated.repartition(num_partitions, "lang", *partition_cols)
            .groupBy("lang", *partition_cols, "term")
            .agg(source_list)
        )
        return by_term.filter(size("users") > 1).drop("shard")

    def _as_if_disjoint(self) -> DataFrame:
        """Return the baseline divergence contributions, assuming that no two sources share a term."""
        used = self.terms.groupBy(*_GROUP_KEYS, "unused_share", "share").agg(
            count("*").alias("terms")
        )
        unused = self.groups.selectExpr(
            *_GROUP_KEYS,
            "unused_share",
            "unused_share AS share",
            "unused_terms AS terms",
        )
        others = self.groups.selectExpr(
            "lang", "source AS other", "unused_share AS other_unused"
        )
        pairs = _salted_join(
            used.unionByName(unused), others, ["lang"], xxhash64("source", "share")
        )
        forward = _chi_square_term("share", "other_unused")
        reverse = _chi_square_term("other_unused", "share") - _chi_square_term(
            "other_unused", "unused_share"
        )
        both_directions = array(
            struct("source", "other", (col("terms") * forward).alias("value")),
            struct(
                pairs.other.alias("source"),
                pairs.source.alias("other"),
                (col("terms") * reverse).alias("value"),
            ),
        )
        return pairs.filter("source <> other").select("lang", inline(both_directions))

    def _shared_term_corrections(self) -> DataFrame:
        """Return the correction to the disjoint baseline for each term that two sources share.

        These rows are aggregated map-side before the shuffle.
        """
        baseline = (
            _chi_square_term("share", "other_unused")
            + _chi_square_term("unused_share", "other_share")
            - _chi_square_term("unused_share", "other_unused")
        )
        others = inline("users").alias(
            "other", "other_share", "other_unused", "other_block"
        )
        pairs = self.shared_terms().select("*", inline("users")).select("*", others)
        pairs = pairs.filter("source <> other AND (low = high OR block <> other_block)")
        return pairs.select(
            *_GROUP_KEYS,
            "other",
            (_chi_square_term("share", "other_share") - baseline).alias("value"),
        )


def build_source_profiles(
    documents: DataFrame,
    min_documents: int = 3,
    smoothing: int = 1,
    block_sources: int = 128,
) -> SourceProfiles:
    """Count the terms in each document's full `text` by `lang` and `source`, and materialise their shares.

    Terms are runs of ASCII letters and non-ASCII characters, ASCII-lowercased. A language's vocabulary is the
    terms that occur in at least `min_documents` of its documents. `block_sources` affects performance only.

    A null text, language or source is treated as an empty string, and no other column is read. Duplicate
    rows count each time. A source with no vocabulary terms is still compared with the others; the divergence
    is zero if its language's vocabulary is empty. Empty input yields empty output. Memory use per text is
    linear in its length.
    """
    if smoothing < 1 or block_sources < 1:
        raise ValueError(
            "The smoothing and the sources of a block must be positive integers"
        )
    counts = stored(_vocabulary_counts(deduplicate_texts(documents), min_documents))
    totals = counts.groupBy(*_GROUP_KEYS).agg(
        F.sum("count").alias("uses"),
        count_if(col("count") > 0).alias("used_terms"),
        count_if(col("is_first_source") & (col("count") > 0)).alias("first_terms"),
    )
    lang_window = Window.partitionBy("lang")
    vocab_size = F.sum("first_terms").over(lang_window)
    groups = stored(
        totals.select(
            *_GROUP_KEYS,
            (col("uses") + smoothing * vocab_size).alias("mass"),
            (F.sum("uses").over(lang_window) + smoothing * vocab_size).alias(
                "lang_mass"
            ),
            (vocab_size - col("used_terms")).alias("unused_terms"),
            floor(
                (row_number().over(lang_window.orderBy("source")) - 1) / block_sources
            ).alias("block"),
            ceil(count("*").over(lang_window) / block_sources).alias("blocks"),
        ).withColumn(
            "unused_share", scaled_share(lit(smoothing), greatest("mass", lit(1)))
        )
    )
    terms = _salted_join(
        counts.filter("count > 0"), groups, _GROUP_KEYS, xxhash64("term")
    ).select(
        *_GROUP_KEYS,
        "term",
        "count",
        scaled_share(col("count") + smoothing, col("mass")).alias("share"),
        scaled_share(col("lang_count") + smoothing, col("lang_mass")).alias(
            "lang_share"
        ),
        "unused_share",
        "block",
        "blocks",
    )
    return SourceProfiles(
        stored(terms), groups.drop("mass", "lang_mass", "block", "blocks")
    )


def deduplicate_texts(documents: DataFrame) -> DataFrame:
    """Return one row per `lang` and distinct text (`bytes`), with per-source counts in `copies`.

    Texts are deduplicated by SHA-256. Map-side aggregation reduces duplicates to one row per task before
    the only shuffle of text, and `copies` has one entry per source regardless of the number of duplicates.
    """
    key_cols = (
        coalesce(col(name).cast("string"), lit("")).alias(name) for name in _GROUP_KEYS
    )
    hashed = documents.select(*key_cols, text_bytes().alias("bytes")).withColumn(
        "digest", unhex(sha2("bytes", 256))
    )
    source_counts = hashed.groupBy("lang", "digest", "source").count()
    copies = source_counts.groupBy("lang", "digest").agg(
        collect_list(struct("source", "count")).alias("copies")
    )
    texts = hashed.groupBy("lang", "digest").agg(first("bytes").alias("bytes"))
    return texts.join(copies.hint("merge"), ["lang", "digest"]).drop("digest")


def scaled_share(weight: Column, total: Column) -> Column:
    """Compute 1 + floor(`SCALE` * weight / total), using decimals where the product would overflow a long."""
    long_quotient = call_function("div", weight.cast("long") * SCALE, total)
    decimal_quotient = call_function(
        "div", weight.cast("decimal(20,0)") * SCALE, total.cast("decimal(20,0)")
    )
    return when(weight < 2**63 // SCALE, long_quotient).otherwise(decimal_quotient) + 1


def _vocabulary_counts(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return `count` and `lang_count` for each source's vocabulary terms, plus a zero-count row per source."""
    partial_counts = texts.mapInArrow(
        _count_terms_in_batches, _TERM_COUNTS_SCHEMA
    ).repartition("lang", "term")
    exploded = partial_counts.select(
        "lang", "term", "documents", posexplode("uses").alias("place", "use")
    )
    counts = exploded.groupBy("lang", "term", "use.source").agg(
        F.sum("use.count").alias("count"),
        F.sum(when(col("place") == 0, col("documents"))).alias("documents"),
    )
    term_window = Window.partitionBy("lang", "term")
    term_stats = counts.withColumns(
        {
            "documents": F.sum("documents").over(term_window),
            "lang_count": F.sum("count").over(term_window),
            "is_first_source": col("source") == F.min("source").over(term_window),
        }
    )
    return term_stats.filter(
        (col("documents") >= min_documents) | (col("count") == 0)
    ).drop("documents")


def _count_terms_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # The input is sorted by language, so each batch has only a few single-language runs.
        lang_ids = batch["lang"].dictionary_encode().indices.to_numpy()
        run_offsets = [*np.flatnonzero(run_start_mask(lang_ids)).tolist(), len(batch)]
        for texts in (
            batch[start:end] for start, end in zip(run_offsets, run_offsets[1:])
        ):
            # Terms are counted once per source, so weight each text's size by its source count when chunking.
            sizes = pc.binary_length(texts["bytes"]).to_numpy().astype(np.int64)
            for chunk_slice in slice_by_budget(
                sizes * texts["copies"].value_lengths().to_numpy(), _CHUNK_BYTES
            ):
                yield from _count_terms(texts[chunk_slice])


def _count_terms(texts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield weighted document frequencies and per-source term counts for one language's deduplicated texts."""
    words = TokenizedTexts(texts["bytes"].to_pylist(), _NON_LETTER_SEPARATORS)
    encoded = words.encoded()
    pair_keys = encoded.indices.to_numpy().astype(np.int64) * len(
        texts
    ) + lengths_to_parent_indices(words.counts)
    pair_keys, term_freqs = np.unique(pair_keys, return_counts=True)
    term_ids, text_ids = np.divmod(pair_keys, len(texts))

    sources_per_text = texts["copies"].value_lengths().to_numpy()
    flat_copies = texts["copies"].flatten()
    sources = flat_copies.field("source").dictionary_encode()
    copy_counts = flat_copies.field("count").to_numpy()
    num_sources = len(sources.dictionary)
    term_range = np.arange(len(encoded.dictionary) + 1)
    doc_freqs = sums(
        sums(copy_counts, lengths_to_offsets(sources_per_text))[text_ids],
        np.searchsorted(term_ids, term_range),
    )

    copy_indices = concat_ranges(
        lengths_to_offsets(sources_per_text)[text_ids], sources_per_text[text_ids]
    )
    pair_keys = (
        np.repeat(term_ids, sources_per_text[text_ids]) * num_sources
        + sources.indices.to_numpy()[copy_indices]
    )
    order = np.argsort(pair_keys)
    run_starts = np.flatnonzero(run_start_mask(pair_keys[order]))
    counts = sums(
        (np.repeat(term_freqs, sources_per_text[text_ids]) * copy_counts[copy_indices])[
            order
        ],
        np.r_[run_starts, len(pair_keys)],
    )
    term_ids, source_ids = np.divmod(pair_keys[order[run_starts]], num_sources)

    def build_batch(
        terms: pa.Array, doc_freqs: np.ndarray, source_counts: pa.ListArray
    ) -> pa.RecordBatch:
        lang = pa.repeat(texts["lang"][0], len(terms))
        return pa.record_batch(
            {"lang": lang, "term": terms, "documents": doc_freqs, "uses": source_counts}
        )

    terms = (
        pc.binary_slice(encoded.dictionary, 0, -1).cast(pa.binary()).view(pa.string())
    )
    source_counts = build_struct_lists(
        np.searchsorted(term_ids, term_range),
        source=sources.dictionary.take(source_ids),
        count=counts,
    )
    yield build_batch(terms, doc_freqs, source_counts)
    # Emit the empty term as a zero-count sentinel so that sources with no terms stay in the result.
    zero_counts = np.zeros(num_sources, np.int64)
    yield build_batch(
        pa.array([""]),
        zero_counts[:1],
        build_struct_lists(
            [0, num_sources], source=sources.dictionary, count=zero_counts
        ),
    )


def _chi_square_term(observed_col: str, expected_col: str) -> Column:
    diff = col(observed_col) - col(expected_col)
    return call_function("div", diff * diff, col(expected_col))


def _with_rank(df: DataFrame, tiebreak_col: str) -> DataFrame:
    return df.withColumn(
        "rank",
        row_number().over(
            Window.partitionBy(*_GROUP_KEYS).orderBy(desc("value"), tiebreak_col)
        ),
    )


def _salted_join(
    large_df: DataFrame, small_df: DataFrame, join_keys: list[str], salt_hash: Column
) -> DataFrame:
    """Join on skewed keys by salting the large side and replicating the small side for each salt value."""
    num_partitions = get_shuffle_partitions(large_df.sparkSession)
    replicated = small_df.withColumn(
        "salt", explode(sequence(lit(0), lit(num_partitions - 1)))
    )
    salted = large_df.withColumn(
        "salt", pmod(salt_hash, lit(num_partitions)).cast("int")
    )
    return salted.join(hint_shuffle_hash(replicated), [*join_keys, "salt"]).drop("salt")
