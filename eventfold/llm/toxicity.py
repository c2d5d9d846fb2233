"""Score toxicity with a sentence-level string-kernel support vector machine.

Each sentence is represented by its three highest-weighted words, and the kernel between two sentences sums the
subsequence kernel (`string_kernel`) over those words. It is approximated by Nyström's method on landmark
words, which makes the SVM linear: a margin is a sum of word weights, so each distinct word is evaluated once.

To handle obfuscation, letters separated by symbols are tokenised both as separate words and as one joined
word, and a long unbroken run of letters takes the weight of its highest-scoring sliding window.

Labels are per document, so training uses multiple-instance learning (Andrews et al., 2002). Every sentence of a
clean document is labelled clean and the top-scoring sentence of a toxic document is labelled toxic, alternating
between fitting and sentence selection. Logistic regression calibrates a document's top margins into a probability.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventfold.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    sums,
)
from eventfold.llm.batches import add_computed_columns, text_bytes
from eventfold.llm.string_kernel import LandmarkIndex
from eventfold.llm.words import (
    SPLIT_ON_WHITESPACE,
    WordCache,
    TokenizedTexts,
    distinct_slices,
)

# Characters commonly substituted for letters. All other symbols are normalised to an asterisk.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_SENTENCE_END = b"\x01"
_ALLOWED_CHARS = {*string.ascii_letters, *string.whitespace, _SENTENCE_END.decode()}
_NORMALIZATION_TABLE = "".join(
    char.lower() if char in _ALLOWED_CHARS else _LEETSPEAK_MAP.get(char, "*")
    for char in map(chr, range(128))
).encode()
_NORMALIZATION_TABLE += bytes(range(128, 256))
# Matches UTF-8 encoded Latin-1 symbols, general and CJK punctuation (including spaces), and full-width punctuation.
_UNICODE_PUNCTUATION = re.compile(
    rb"\xc2.|\xe2[\x80\x81].|\xe3\x80[\x80-\x83]|\xef\xbb\xbf|\xef\xbc[\x81-\x8f]"
)
_SYMBOL_BEFORE_LETTER = re.compile(rb"\*[^\s*]")
_OBFUSCATED_WORD = re.compile(rb"(?<![^\s*])[^\s*]++(?:\*++[^\s*]++)++")
_MAX_SUSPECT_WORDS = 3
_NEAR_TOXIC_THRESHOLD = -0.5
_MAX_WORD_LENGTH = 32
_MIN_SEED_LENGTH = 4
_WINDOW_BATCH_SIZE = 1 << 16
_MIN_SPELLED_OUT_LENGTH = 4
_ALTERNATING_ITERATIONS = 4
_SENTENCE_BATCH_SIZE = 1024
_MODEL_SCHEMA = "landmarks array<binary>, coefficients array<double>, bias double, calibration array<double>"


class TokenizedSentences:
    """Texts split into sentences of word ids. Every text has at least one sentence, each ending in `_SENTENCE_END`."""

    def __init__(self, texts: Sequence[bytes]):
        words = TokenizedTexts(
            [_normalize_text(text) for text in texts], SPLIT_ON_WHITESPACE
        )
        distinct_words, self.word_ids = distinct_slices(words.data, words.starts)
        self.vocabulary = [word[:-1] for word in distinct_words]
        first_bytes = np.frombuffer(words.data, np.uint8)[words.starts[:-1]]
        is_sentence_end = (first_bytes == _SENTENCE_END[0]) & (
            np.diff(words.starts) == 2
        )
        self._join_spelled_out(words, (np.diff(words.starts) == 2) & ~is_sentence_end)
        self.bounds = np.r_[0, np.flatnonzero(is_sentence_end) + 1]
        self.text_bounds = np.searchsorted(self.bounds, words.bounds)

    def _join_spelled_out(self, words: TokenizedTexts, is_letter: np.ndarray) -> None:
        """Replace the first token in each long run of single letters with the word that the run spells."""
        starts, ends = (
            np.flatnonzero(np.diff(is_letter, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        starts, ends = (
            indices[ends - starts >= _MIN_SPELLED_OUT_LENGTH]
            for indices in (starts, ends)
        )
        self.word_ids = self.word_ids.copy()
        self.word_ids[starts] = len(self.vocabulary) + np.arange(len(starts))
        self.vocabulary += [
            phrase.replace(b" ", b"") for phrase in words.phrases(starts, ends)
        ]

    def suspects(self, word_weights: np.ndarray) -> np.ndarray:
        """Return the ids of each sentence's distinct words with the highest positive weights, padded with -1."""
        positive_ids = np.flatnonzero(word_weights > 0)
        ids_by_rank = np.r_[
            -1, positive_ids[np.argsort(word_weights[positive_ids], kind="stable")]
        ]
        ranks = np.zeros(len(word_weights), np.int32)
        top_ranks = []
        ranks[ids_by_rank[1:]] = np.arange(1, len(ids_by_rank))
        ranks = ranks[self.word_ids]
        for _ in range(_MAX_SUSPECT_WORDS):
            top_ranks.append(np.maximum.reduceat(ranks, self.bounds[:-1]))
            ranks[ranks == np.repeat(top_ranks[-1], np.diff(self.bounds))] = 0
        return ids_by_rank[np.stack(top_ranks, axis=1)]

    def margins(self, word_weights: np.ndarray, bias: float) -> np.ndarray:
        return np.r_[word_weights, 0][self.suspects(word_weights)].sum(axis=1) + bias

    def worst(self, margins: np.ndarray) -> np.ndarray:
        """Return the index of the highest-margin sentence in each text."""
        counts = np.diff(self.text_bounds)
        max_indices = np.flatnonzero(
            margins
            == np.repeat(np.maximum.reduceat(margins, self.text_bounds[:-1]), counts)
        )
        return max_indices[
            run_start_mask(lengths_to_parent_indices(counts)[max_indices])
        ]

    def evidence(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's calibration features: its top two margins, a soft toxic fraction, and an intercept term."""
        top_sentences = self.worst(margins)
        other_margins = margins.copy()
        other_margins[top_sentences] = -1
        second_margins = np.maximum.reduceat(other_margins, self.text_bounds[:-1])
        toxic_fraction = sums(
            np.clip(margins + 1, 0, 1) ** 2, self.text_bounds
        ) / np.diff(self.text_bounds)
        columns = [
            np.clip(margins[top_sentences], -1, 1.5),
            np.clip(second_margins, -1, 1.5),
            np.sqrt(toxic_fraction),
            np.ones(len(top_sentences)),
        ]
        return np.stack(columns, axis=1)


def _normalize_text(text: bytes) -> bytes:
    for delimiter in (b". ", b"! ", b"? ", b"\n"):
        text = text.replace(delimiter, b" " + _SENTENCE_END + b" ")
    text = (text if text.isascii() else _UNICODE_PUNCTUATION.sub(b"*", text)).translate(
        _NORMALIZATION_TABLE
    )
    if _SYMBOL_BEFORE_LETTER.search(text):
        text = _OBFUSCATED_WORD.sub(_prepend_joined_word, text)
    return text.replace(b"*", b" ") + b" " + _SENTENCE_END


def _prepend_joined_word(broken: re.Match) -> bytes:
    joined = broken[0].replace(b"*", b"")
    return joined + b" " + broken[0] if len(joined) <= _MAX_WORD_LENGTH else broken[0]


class _SlidingWindowScanner:
    """Scans unbroken runs of letters for candidate windows, using half-length substrings of suspect words as seeds."""

    def __init__(self, suspect_words: Sequence[bytes]):
        self._seeds = ahocorasick.Automaton()
        for word in suspect_words:
            seed_length = max(_MIN_SEED_LENGTH, (len(word) + 1) // 2)
            for end in range(seed_length, len(word) + 1):
                seed = word[end - seed_length : end].decode("latin-1")
                suffix_length = len(word) - end
                # Cover the word's exact extent, and allow for one inserted letter on either side.
                extents = {
                    (end, suffix_length),
                    (end + 1, suffix_length),
                    (end, suffix_length + 1),
                }
                self._seeds.add_word(seed, self._seeds.get(seed, set()) | extents)
        self._seeds.make_automaton()

    def of(self, run: bytes) -> Iterator[list[bytes]]:
        """Yield the candidate windows of a run in batches, deduplicated within each batch."""
        matches = self._seeds.iter(run.decode("latin-1")) if len(self._seeds) else ()
        spans = (
            (last_idx + 1 - n_before, last_idx + 1 + n_after)
            for last_idx, extents in matches
            for n_before, n_after in extents
        )
        while batch := {
            run[max(start, 0) : end] for start, end in islice(spans, _WINDOW_BATCH_SIZE)
        }:
            yield list(batch)


@dataclass(frozen=True)
class ToxicityModel:
    """Landmark words, their coefficients, the SVM bias, and calibration weights for `TokenizedSentences.evidence`."""

    landmarks: list[bytes]
    coefficients: np.ndarray
    bias: float
    calibration: np.ndarray

    def scorer(self):
        """Return a function that maps texts to toxicity probabilities, caching word weights across calls."""
        landmark_index = LandmarkIndex(self.landmarks)

        def compute_word_weights(words: list[bytes]) -> list[float]:
            word_ids, landmark_ids, kernel_values = landmark_index.kernel(words)
            return np.bincount(
                word_ids, kernel_values * self.coefficients[landmark_ids], len(words)
            ).tolist()

        def score_texts(texts: Sequence[bytes]) -> np.ndarray:
            sentences = TokenizedSentences(texts)
            weights = np.array(
                weight_cache.lookup(
                    [word[:_MAX_WORD_LENGTH] for word in sentences.vocabulary]
                ),
                float,
            )
            for word_id, word in enumerate(sentences.vocabulary):
                for windows in scanner.of(word) if len(word) > _MAX_WORD_LENGTH else ():
                    # Any long run has a window that weakly matches a suspect word, so only count close matches.
                    if (
                        max_weight := max(weight_cache.lookup(windows))
                    ) + self.bias > _NEAR_TOXIC_THRESHOLD:
                        weights[word_id] = max(weights[word_id], max_weight)
            return _sigmoid(
                (
                    sentences.evidence(sentences.margins(weights, self.bias))
                    * self.calibration
                ).sum(axis=1)
            )

        weight_cache = WordCache(compute_word_weights)
        landmark_weights = zip(self.landmarks, compute_word_weights(self.landmarks))
        scanner = _SlidingWindowScanner(
            [
                word
                for word, weight in landmark_weights
                if weight + self.bias > _NEAR_TOXIC_THRESHOLD
            ]
        )
        return score_texts

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add `score`, the probability that the document is toxic, and `predicted` (1 if `score` >= 0.5, else 0).

        Null or empty text gets the same score as text with no suspect words. The score depends only on the
        text, so duplicate rows get identical results. Empty input produces empty output. Time and memory per
        text are linear in its length.
        """

        def classify_chunk(score_texts, chunk: list[bytes]):
            scores = score_texts(chunk)
            return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

        return add_computed_columns(
            documents,
            "score double, predicted int",
            classify_chunk,
            text_bytes(),
            per_task=self.scorer,
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents_per_class: int = 4000,
    max_bytes_per_class: int = 6 << 20,
    n_landmarks: int = 512,
    cost: float = 1.0,
) -> ToxicityModel:
    """Train on a bounded sample of the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Each class is sampled in doc_id hash order until the document or byte limit is reached, and the
    probabilities are corrected for this sampling. Null labels and ids are ignored, a document with several
    labels is toxic if any of them is 1, and identical texts are deduplicated. If either class has no
    examples, the model predicts a constant score, which is 0 when there are no toxic examples.
    """
    labelled = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    labelled = labelled.join(documents.select("doc_id").distinct(), "doc_id")
    sample_order = xxhash64("doc_id")
    candidate_rows = []
    class_counts = dict(labelled.groupBy("toxic").count().collect())
    for label in class_counts:
        candidate_rows += (
            labelled.where(col("toxic") == label)
            .orderBy(sample_order)
            .limit(max_documents_per_class)
            .collect()
        )

    def group_sampled_texts(label_rows: list) -> GroupedData:
        text = struct(
            length(text_bytes()).alias("size"), text_bytes().alias("bytes")
        ).alias("text")
        sampled_labels = broadcast(
            documents.sparkSession.createDataFrame(label_rows, labelled.schema)
        )
        return (
            documents.select("doc_id", text)
            .join(sampled_labels, "doc_id")
            .groupBy("doc_id", "toxic")
        )

    # Apply the byte limit using sizes alone, before shuffling any text. If a doc_id has several texts, use the shortest.
    selected_rows, class_bytes = [], [0, 0]
    for doc_id, label, size in (
        group_sampled_texts(candidate_rows)
        .agg(F.min("text.size"))
        .coalesce(1)
        .sortWithinPartitions(sample_order)
        .collect()
    ):
        class_bytes[label] += size if size <= max_bytes_per_class else 0
        if max(size, class_bytes[label]) <= max_bytes_per_class:
            selected_rows.append((doc_id, label))
    sample = (
        group_sampled_texts(selected_rows)
        .agg(F.min("text")["bytes"].alias("bytes"))
        .repartition(1)
    )
    prevalence = class_counts.get(1, 0) / (sum(class_counts.values()) + 1)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["bytes"].to_pylist(), batch["toxic"].to_pylist())
        )
        examples = sorted(set(rows))
        is_toxic = np.array([label == 1 for _, label in examples], bool)
        model = fit(
            [text for text, _ in examples], is_toxic, prevalence, n_landmarks, cost
        )
        yield pa.RecordBatch.from_pylist([vars(model)], arrow_schema)

    # The sample is bounded, so train on a single executor and return only the model to the driver.
    arrow_schema = to_arrow_schema(StructType.fromDDL(_MODEL_SCHEMA))
    model_row = sample.mapInArrow(fit_partition, _MODEL_SCHEMA).first()
    if model_row is None:
        return fit([], np.empty(0, bool), prevalence, n_landmarks, cost)
    landmarks = list(map(bytes, model_row.landmarks))
    return ToxicityModel(
        landmarks,
        np.array(model_row.coefficients),
        model_row.bias,
        np.array(model_row.calibration),
    )


def fit(
    texts: list[bytes],
    is_toxic: np.ndarray,
    prevalence: float,
    n_landmarks: int,
    cost: float,
) -> ToxicityModel:
    """Fit a model on labelled texts, calibrated for a population whose toxic fraction is `prevalence`."""
    if is_toxic.all() or not is_toxic.any():
        log_odds = np.log(prevalence / (1 - prevalence)) if prevalence else -np.inf
        return ToxicityModel([], np.empty(0), -1.0, np.array([0, 0, 0, log_odds]))
    sentences = TokenizedSentences(texts)
    landmark_word_ids, log_odds = _select_landmarks(sentences, is_toxic, n_landmarks)
    landmarks = [sentences.vocabulary[word_id] for word_id in landmark_word_ids]
    word_ids, landmark_ids, kernel_values = LandmarkIndex(landmarks).kernel(
        sentences.vocabulary
    )
    row_offsets = lengths_to_offsets(
        np.bincount(word_ids, minlength=len(sentences.vocabulary))
    )

    def compute_kernel_sums(
        group_word_ids: np.ndarray, group_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the summed kernel values between each group of words and each landmark."""
        row_lengths = np.diff(row_offsets)[group_word_ids]
        entries = concat_ranges(row_offsets[group_word_ids], row_lengths)
        flat_indices = (
            np.repeat(lengths_to_parent_indices(group_sizes), row_lengths)
            * len(landmarks)
            + landmark_ids[entries]
        )
        return np.bincount(
            flat_indices, kernel_values[entries], len(group_sizes) * len(landmarks)
        ).reshape(len(group_sizes), len(landmarks))

    eigenvalues, eigenvectors = np.linalg.eigh(
        compute_kernel_sums(landmark_word_ids, np.ones(len(landmark_word_ids), int))
    )
    nystroem_map = eigenvectors / np.sqrt(np.maximum(eigenvalues, 0.05))

    coefficients = np.maximum(log_odds[landmark_word_ids], 0)
    bias = 0.0
    hard_negatives = np.empty((0, 1 + _MAX_SUSPECT_WORDS), int)
    for _ in range(_ALTERNATING_ITERATIONS):
        word_weights = np.bincount(
            word_ids, kernel_values * coefficients[landmark_ids], len(row_offsets) - 1
        )
        top_sentences = sentences.worst(sentences.margins(word_weights, bias))
        examples = np.c_[top_sentences, sentences.suspects(word_weights)[top_sentences]]
        hard_negatives = np.unique(np.r_[hard_negatives, examples[~is_toxic]], axis=0)
        train_word_ids = np.r_[examples[is_toxic], hard_negatives][:, 1:]
        features = np.ones((len(train_word_ids), len(landmarks) + 1), np.float32)
        for batch_slice in _batch_slices(len(train_word_ids)):
            is_present = train_word_ids[batch_slice] >= 0
            features[batch_slice, :-1] = (
                compute_kernel_sums(
                    train_word_ids[batch_slice][is_present], is_present.sum(axis=1)
                )
                @ nystroem_map
            )
        weights, bias = _fit_linear_svm(
            features,
            np.where(np.arange(len(train_word_ids)) < is_toxic.sum(), 1.0, -1.0),
            cost,
        )
        coefficients = nystroem_map @ weights

    margins = sentences.margins(
        np.bincount(
            word_ids, kernel_values * coefficients[landmark_ids], len(row_offsets) - 1
        ),
        bias,
    )
    sample_weights = np.where(
        is_toxic, prevalence / is_toxic.mean(), (1 - prevalence) / (1 - is_toxic.mean())
    )
    return ToxicityModel(
        landmarks,
        coefficients,
        bias,
        _fit_logistic_regression(sentences.evidence(margins), is_toxic, sample_weights),
    )


def _select_landmarks(
    sentences: TokenizedSentences, is_toxic: np.ndarray, n_landmarks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return landmark word ids (the most toxic words and the clean words most similar to them) and all words' log-odds."""
    vocab_size = len(sentences.vocabulary)
    token_ids = sentences.word_ids.astype(np.int64)
    in_toxic_text = np.repeat(
        is_toxic, np.diff(sentences.bounds[sentences.text_bounds])
    )
    # Count each word once per distinct bigram it starts, so passages shared by many texts count only once.
    bigrams = token_ids * vocab_size + np.roll(token_ids, -1)
    toxic_counts, clean_counts = (
        np.bincount(np.unique(bigrams[mask]) // vocab_size, minlength=vocab_size)
        for mask in (in_toxic_text, ~in_toxic_text)
    )
    log_odds = np.log(
        (toxic_counts + 1)
        / (clean_counts * toxic_counts.sum() / clean_counts.sum() + 1)
    )
    suspect_ids = np.argsort(-log_odds, kind="stable")[: n_landmarks - n_landmarks // 4]
    suspect_index = LandmarkIndex(
        [sentences.vocabulary[word_id] for word_id in suspect_ids]
    )
    word_ids, landmark_ids, kernel_values = suspect_index.kernel(sentences.vocabulary)
    confusion_scores = (
        np.bincount(
            word_ids, kernel_values * log_odds[suspect_ids][landmark_ids], vocab_size
        )
        ** 2
        * np.log1p(clean_counts)
        * (log_odds < 1)
    )
    return (
        np.union1d(
            suspect_ids,
            np.argsort(-confusion_scores, kind="stable")[: n_landmarks // 4],
        ),
        log_odds,
    )


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the squared hinge loss, using Newton steps on the support vectors.

    The last feature column is the intercept term and must be all ones.
    """
    penalty = np.diag(np.r_[np.ones(features.shape[1] - 1), 1e-6]) / (2 * cost)
    support = np.arange(len(features))
    for _ in range(30):
        hessian = penalty.copy()
        rhs = np.zeros(len(penalty))
        for batch_slice in _batch_slices(len(support)):
            support_vectors = features[support[batch_slice]].astype(np.float64)
            hessian += support_vectors.T @ support_vectors
            rhs += support_vectors.T @ labels[support[batch_slice]]
        weights = np.linalg.solve(hessian, rhs)
        previous_support = support
        support = np.flatnonzero(labels * (features @ weights.astype(np.float32)) < 1)
        if np.array_equal(previous_support, support) or not len(support):
            break
    return weights[:-1], float(weights[-1])


def _batch_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _SENTENCE_BATCH_SIZE)
        for start in range(0, n_rows, _SENTENCE_BATCH_SIZE)
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    penalty = np.diag(np.r_[np.full(features.shape[1] - 1, 0.3), 0.01])
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probabilities = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probabilities - labels)) + penalty @ weights
        )
        weights -= np.linalg.solve(
            (features.T * sample_weights * probabilities * (1 - probabilities))
            @ features
            + penalty,
            gradient,
        )
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
