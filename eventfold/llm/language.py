"""Identify languages with multinomial naive Bayes over hashed character n-grams.

Training counts n-grams within each task and sums the partial counts in Spark. For prediction, the
log-probability matrix is broadcast for a bounded number of languages at a time. Each chunk of documents is
converted to a sparse count matrix and multiplied by it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    exp,
    lit,
    min_by,
    struct,
    try_divide,
)

from eventfold.llm.arrays import run_start_mask, sums
from eventfold.llm.batches import (
    add_computed_columns,
    iter_chunk_slices,
    stored,
    text_bytes,
)
from eventfold.llm.passes import apply_passes

UNDETERMINED = "und"

# The bucket index and the row index within a chunk are packed into one 32-bit sort key.
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_CHUNK_BYTES = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LANGUAGES_PER_TASK = 128
_PREDICTION_SCHEMA = "lang_pred string, score double"
_MAX_LOG_PROB_COLUMN = "_highest_log_probability"


def ngram_counts(
    chunk: list[bytes], longest_ngram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the hashed n-grams of each lowercased text and return a CSR matrix as (row offsets, buckets, counts)."""
    padding = " " * (longest_ngram - 1)
    texts = [padding + text.decode(errors="replace").lower() for text in chunk]
    joined_text = "".join([*texts, padding])
    if len(texts) != 1:
        return _count(joined_text, [len(text) for text in texts], longest_ngram)
    # A single-text chunk can be arbitrarily large, so count it in slices.
    totals = np.zeros(_NUM_BUCKETS, np.int64)
    for start in range(0, len(texts[0]), _CHUNK_BYTES):
        segment = joined_text[start : start + _CHUNK_BYTES + len(padding)]
        _, buckets, counts = _count(
            segment, [len(segment) - len(padding)], longest_ngram
        )
        totals[buckets] += counts
    nonzero_buckets = np.flatnonzero(totals)
    return np.array([0, len(nonzero_buckets)]), nonzero_buckets, totals[nonzero_buckets]


def _count(
    joined_text: str, lengths: list[int], longest_ngram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the n-grams starting in each consecutive segment of `joined_text`, given the segment lengths."""
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
    row_keys = np.repeat(
        np.arange(len(lengths), dtype=np.uint32) << _BUCKET_BITS, lengths
    )
    keys = np.empty((longest_ngram, len(row_keys)), np.uint32)
    hashes = np.ones(len(row_keys), np.uint32)
    for offset in range(longest_ngram):
        hashes = (
            hashes ^ (hashes >> 15) ^ code_points[offset : offset + len(row_keys)]
        ) * _HASH_MULTIPLIER
        np.bitwise_or(row_keys, hashes >> (32 - _BUCKET_BITS), out=keys[offset])
    keys = keys.ravel()
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    unique_keys = keys[run_starts]
    row_offsets = np.searchsorted(
        unique_keys, np.arange(len(lengths) + 1, dtype=np.uint32) << _BUCKET_BITS
    )
    return (
        row_offsets,
        unique_keys & (_NUM_BUCKETS - 1),
        np.diff(run_starts, append=len(keys)),
    )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model: sorted languages, their log priors, and a materialised `count` per (language, bucket) `cell`."""

    languages: list[str]
    log_priors: np.ndarray
    cells: DataFrame
    longest_ngram: int
    smoothing: float

    def log_probabilities(self, block: range) -> np.ndarray:
        """Return the log-probability matrix for a range of language indices, at 512 KiB per language."""
        first_cell = block.start * _NUM_BUCKETS
        cells = self.cells.filter(
            col("cell").between(first_cell, block.stop * _NUM_BUCKETS - 1)
        ).toArrow()
        counts = np.full((len(block), _NUM_BUCKETS), self.smoothing)
        counts.ravel()[cells["cell"].to_numpy() - first_cell] += cells[
            "count"
        ].to_numpy()
        return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)

    def predict(self, documents: DataFrame, languages_per_pass: int = 64) -> DataFrame:
        """Add `lang_pred`, the most likely language of the whole text, and `score`, its posterior probability.

        Texts that are null or contain no letters get `und` with score 0, as do all texts if the model has
        no languages. Ties go to the language that sorts first. Predictions depend only on the text, so
        duplicate rows get identical results, and empty input gives empty output. Memory use is a small
        multiple of the text size. Models with more than `languages_per_pass` languages run in multiple
        passes and give the same result.
        """
        indices = range(len(self.languages))
        if len(indices) <= languages_per_pass:
            return self._scored(documents, indices, _PREDICTION_SCHEMA)
        blocks = (
            indices[start : start + languages_per_pass]
            for start in indices[::languages_per_pass]
        )
        passes = (
            partial(
                self._scored,
                block=block,
                fields=f"{_PREDICTION_SCHEMA}, {_MAX_LOG_PROB_COLUMN} double",
            )
            for block in blocks
        )
        return apply_passes(documents, passes, _merge_predictions).drop(
            _MAX_LOG_PROB_COLUMN
        )

    def _scored(self, documents: DataFrame, block: range, fields: str) -> DataFrame:
        """Add prediction columns, considering only the languages in `block`."""
        labels = np.array(
            [*self.languages[block.start : block.stop], UNDETERMINED], object
        )
        log_priors = self.log_priors[block.start : block.stop]
        longest_ngram = self.longest_ngram
        log_probs_broadcast = documents.sparkSession.sparkContext.broadcast(
            self.log_probabilities(block)
        )

        def classify(chunk: list[bytes], has_letter: pa.BooleanArray):
            label_indices = np.full(len(chunk), -1)
            scores = np.zeros(len(chunk))
            max_log_probs = np.zeros(len(chunk))
            if len(log_priors):
                row_offsets, buckets, counts = ngram_counts(chunk, longest_ngram)
                counts, buckets = counts.astype(np.float64), buckets.astype(np.intp)
                log_joint = (
                    np.stack(
                        [
                            sums(row[buckets] * counts, row_offsets)
                            for row in log_probs_broadcast.value
                        ],
                        axis=1,
                    )
                    + log_priors
                )
                is_classifiable = has_letter.to_numpy(zero_copy_only=False)
                max_log_probs = log_joint.max(axis=1)
                label_indices[is_classifiable] = log_joint[is_classifiable].argmax(
                    axis=1
                )
                scores[is_classifiable] = (
                    1
                    / np.exp(log_joint - max_log_probs[:, None]).sum(axis=1)[
                        is_classifiable
                    ]
                )
            return {
                "lang_pred": labels[label_indices].tolist(),
                "score": scores,
                _MAX_LOG_PROB_COLUMN: max_log_probs,
            }

        has_letter = coalesce(col("text").rlike(r"\p{L}"), lit(False))
        return add_computed_columns(
            documents,
            fields,
            classify,
            text_bytes(),
            has_letter,
            chunk_bytes=_CHUNK_BYTES,
        )


def _merge_predictions(predictions: GroupedData) -> DataFrame:
    """Merge per-block predictions, selecting the most likely language and renormalising its score."""
    max_log_prob = F.max(_MAX_LOG_PROB_COLUMN)
    block_scores = collect_list(struct(_MAX_LOG_PROB_COLUMN, "score"))
    normaliser = aggregate(
        block_scores,
        lit(0.0),
        lambda acc, x: acc
        + try_divide(exp(x[_MAX_LOG_PROB_COLUMN] - max_log_prob), x.score),
    )
    return predictions.agg(
        min_by("lang_pred", struct(-col(_MAX_LOG_PROB_COLUMN), "lang_pred")).alias(
            "lang_pred"
        ),
        coalesce(1 / normaliser, lit(0.0)).alias("score"),
        max_log_prob.alias(_MAX_LOG_PROB_COLUMN),
    )


def train_language_model(
    examples: DataFrame, longest_ngram: int = 4, smoothing: float = 0.1
) -> LanguageModel:
    """Train on all rows with non-null `text` and `lang`, for any number of languages. Duplicate rows each count."""
    examples = examples.filter("lang IS NOT NULL AND text IS NOT NULL")
    examples = examples.select(col("lang").cast("string"), text_bytes().alias("bytes"))
    docs_per_language = dict(sorted(examples.groupBy("lang").count().collect()))
    language_to_index = {language: i for i, language in enumerate(docs_per_language)}

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))

        def flush_counts(language: str) -> pa.RecordBatch:
            counts = totals.pop(language)
            nonzero_buckets = np.flatnonzero(counts)
            return pa.record_batch(
                {
                    "cell": language_to_index[language] * _NUM_BUCKETS
                    + nonzero_buckets,
                    "count": counts[nonzero_buckets],
                }
            )

        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["bytes"], _CHUNK_BYTES):
                row_offsets, buckets, counts = ngram_counts(
                    batch["bytes"][chunk_slice].to_pylist(), longest_ngram
                )
                for language, start, end in zip(
                    batch["lang"][chunk_slice].to_pylist(), row_offsets, row_offsets[1:]
                ):
                    # Evict the most recently added language so that common ones, which appear early, stay in memory.
                    if language not in totals and len(totals) == _LANGUAGES_PER_TASK:
                        yield flush_counts(next(reversed(totals)))
                    np.add.at(
                        totals[language],
                        buckets[start:end].astype(np.intp),
                        counts[start:end],
                    )
        yield from map(flush_counts, list(totals))

    partial_counts_df = examples.mapInArrow(count_ngrams, "cell long, count long")
    cell_counts_df = partial_counts_df.groupBy("cell").agg(
        F.sum("count").alias("count")
    )
    doc_counts = np.array(list(docs_per_language.values()), float)
    return LanguageModel(
        list(docs_per_language),
        np.log(doc_counts / doc_counts.sum()),
        stored(cell_counts_df),
        longest_ngram,
        smoothing,
    )
