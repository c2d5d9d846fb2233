"""Tests for toxicity and language classifiers on held-out texts. All texts and insults are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pytest

from eventfold.llm.language import ngram_counts, train_language_model
from eventfold.llm.string_kernel import LandmarkIndex
from eventfold.llm.toxicity import train_toxicity_model
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_conflicting_columns
from tests.rows import make_df, collect_rows, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["dimwit", "blockhead", "numbskull", "halfbrain"]
SYLLABLES = {
    "aa": "ka lo mi ten su ra",
    "bb": "sch ung ber ö keit ra",
    "cc": "да не по ст ра ло",
}


def generate_sentences(
    rng: random.Random, count: int, language: str = "aa", insults=()
) -> str:
    syllables = SYLLABLES[language].split()
    sentences = [
        ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(8)]
        for _ in range(count)
    ]
    for insult in insults:
        rng.choice(sentences).insert(rng.randrange(8), insult)
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


@cache
def subsequences(word: str) -> Counter:
    padded, weights = f"^{word}$", Counter()
    for positions in combinations(range(len(padded)), 3):
        if (skipped := positions[2] - positions[0] - 2) <= 2:
            weights["".join(padded[pos] for pos in positions)] += 0.75**skipped
    return weights


def reference_kernel(word: str, other: str) -> float:
    def dot(left: str, right: str) -> float:
        return sum(
            weight * subsequences(right)[subseq]
            for subseq, weight in subsequences(left).items()
        )

    squared_cosine = dot(word, other) ** 2 / dot(word, word) / dot(other, other)
    return squared_cosine if squared_cosine >= 0.09 else 0


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)]
    rows = [
        (
            doc_id,
            generate_sentences(
                rng,
                rng.randint(1, 12),
                insults=rng.choices(INSULTS, k=toxic * (1 + doc_id % 3)),
            ),
        )
        for doc_id, toxic in labels
    ]
    labels += [(0, 0), (1, None), (None, 1), (9001, 0), (9004, 0), (77777, 1)]
    source_df = with_conflicting_columns(
        make_documents(spark, rows + EDGE_CASE_ROWS), "toxic"
    )
    return train_toxicity_model(source_df, make_df(spark, LABEL_SCHEMA, labels))


@pytest.mark.parametrize(
    "spelling",
    [
        str,
        str.upper,
        "*".join,
        " ".join,
        lambda word: word.replace("i", "1").replace("o", "0"),
        lambda word: word[:3] + "x" + word[3:],
        lambda word: word[:2] + word[1:],
    ],
)
def test_detects_spelling_variants_of_insults(toxicity, spelling):
    rng = random.Random(1)
    texts = [
        generate_sentences(
            rng, 6, insults=map(spelling, rng.choices(INSULTS, k=3))
        ).encode()
        for _ in range(100)
    ]
    assert (toxicity.scorer()(texts) >= 0.5).mean() >= 0.95


@pytest.mark.parametrize("separator", [",", "-", "\u00a0", "\u200b", ""])
def test_toxicity_detection_is_robust_to_word_separators(toxicity, separator):
    rng = random.Random(1)
    texts = [
        generate_sentences(rng, 6, insults=rng.choices(INSULTS, k=3 * (i < 100)))
        for i in range(300)
    ]
    flagged = (
        toxicity.scorer()([text.replace(" ", separator).encode() for text in texts])
        >= 0.5
    )
    assert flagged[:100].mean() >= 0.95 and flagged[100:].mean() <= 0.01


def test_score_is_independent_of_insult_position_in_long_sentence(toxicity):
    words = generate_sentences(random.Random(2), 20).replace(".", "").split()
    texts = [
        " ".join([*words[:pos], "dimwat", "blockheap", *words[pos:]]).encode()
        for pos in range(160)
    ]
    assert len(set(toxicity.scorer()(texts).tolist())) == 1


def test_scores_match_dense_reference(toxicity):
    @cache
    def word_weight(word: str) -> float:
        kernel = [
            reference_kernel(word, landmark.decode()) for landmark in toxicity.landmarks
        ]
        return max(float(np.dot(kernel, toxicity.coefficients)), 0)

    def reference_score(text: str) -> float:
        word_sets = [
            {*sentence.split(), "\x01"}
            for sentence in text.lower().removesuffix(".").split(". ")
        ]
        margins = sorted(
            (
                sum(sorted(map(word_weight, words))[-3:]) + toxicity.bias
                for words in word_sets
            ),
            reverse=True,
        )
        toxic_fraction = np.mean(np.clip(np.add(margins, 1), 0, 1) ** 2)
        features = [*np.clip([*margins, -1][:2], -1, 1.5), math.sqrt(toxic_fraction), 1]
        return 1 / (1 + math.exp(-np.dot(features, toxicity.calibration)))

    rng = random.Random(3)
    words = [*INSULTS, "dimwat", "blockheap", "numb"]
    texts = [
        generate_sentences(rng, 1 + i % 3, insults=rng.choices(words, k=i % 5))
        for i in range(15)
    ]
    assert toxicity.scorer()([text.encode() for text in texts]) == pytest.approx(
        list(map(reference_score, texts)), abs=1e-3
    )


def test_predict_scans_full_text_without_flagging_clean_or_edge_case_rows(
    spark, toxicity
):
    rng = random.Random(2)
    rows = [
        (doc_id, generate_sentences(rng, rng.choice((1, 10, 300))))
        for doc_id in range(100)
    ] + EDGE_CASE_ROWS
    rows += [(-2, "dim " * 500), (-3, "head " * 500)]
    rows.append(
        (
            -1,
            generate_sentences(rng, 3000)
            + " "
            + generate_sentences(rng, 2, insults=INSULTS),
        )
    )
    scored_df = toxicity.predict(
        with_conflicting_columns(make_documents(spark, rows), "score", "predicted")
    )
    actual = collect_rows(scored_df, "doc_id", "score", "predicted")
    assert len(actual) == len(rows) and all(
        0 <= score <= 1 and label == (score >= 0.5) for _, score, label in actual
    )
    assert [doc_id for doc_id, _, label in actual if label] == [-1]
    assert toxicity.predict(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize("labels", [[], [(9004, 0)]])
def test_scores_are_zero_without_toxic_training_examples(spark, labels):
    source_df = make_documents(spark, EDGE_CASE_ROWS)
    scored_df = train_toxicity_model(
        source_df, make_df(spark, LABEL_SCHEMA, labels)
    ).predict(source_df)
    assert set(collect_rows(scored_df, "score", "predicted")) == {(0.0, 0)}


def test_kernel_matches_reference():
    words = [
        "dimwit",
        "dimxwit",
        "diimwit",
        "banana",
        "bandana",
        "a",
        "größer",
        "grösser",
    ]
    word_ids, landmark_ids, values = LandmarkIndex(
        [word.encode() for word in words]
    ).kernel([word.encode() for word in words])
    kernel_matrix = {
        (row, column): reference_kernel(left, right)
        for row, left in enumerate(words)
        for column, right in enumerate(words)
    }
    expected = {pair: value for pair, value in kernel_matrix.items() if value}
    assert dict(
        zip(zip(word_ids.tolist(), landmark_ids.tolist()), values)
    ) == pytest.approx(expected)


def test_predicts_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_sentences(rng, 2, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 60)
    ]
    edge_cases = [(*row, None) for row in EDGE_CASE_ROWS] + [
        (9010, "123 ... 😀", "aa"),
        (9011, None, "dd"),
    ]
    source_df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string, lang string", rows + edge_cases),
        "score",
    )
    model = train_language_model(source_df.filter("doc_id < 90 OR doc_id > 9000"))
    assert model.languages == [*SYLLABLES]
    actual = collect_sorted_rows(
        model.predict(source_df), "doc_id", "lang_pred", "score"
    )
    assert len(actual) == len(rows + edge_cases)
    assert [row[1] for row in actual[1:181]] == [row[2] for row in rows]
    assert [row[0] for row in actual if row[1] == "und"] == [
        9001,
        9002,
        9003,
        9010,
        9011,
    ]
    assert all(
        (score == 0) if lang == "und" else 1 / 3 <= score <= 1
        for _, lang, score in actual
    )
    assert model.predict(source_df.limit(0)).count() == 0
    assert set(
        collect_rows(
            train_language_model(source_df.limit(0)).predict(source_df), "lang_pred"
        )
    ) == {("und",)}


def test_300_languages_match_naive_bayes_and_ties_resolve_to_first_language(spark):
    rng = random.Random(4)
    rows = [("".join(rng.choices("abcd", k=4)), f"l{i % 300:03}") for i in range(400)]
    rows += [("twins", "a"), ("twins", "z"), ("12", None), (None, None)]
    ngrams = {}
    for text, _ in rows:
        bounds, buckets, counts = ngram_counts([(text or "").encode(), b""], 2)
        ngrams[text] = Counter(
            dict(zip(buckets[: bounds[1]].tolist(), counts.tolist()))
        )
    doc_counts = Counter(lang for _, lang in rows if lang)
    ngrams_by_lang = {
        lang: sum((ngrams[text] for text, label in rows if label == lang), Counter())
        for lang in sorted(doc_counts)
    }

    def reference_predict(text: str) -> tuple:
        def joint_score(lang: str) -> float:
            total = ngrams_by_lang[lang].total() + 0.1 * 2**17
            return doc_counts[lang] * math.prod(
                ((ngrams_by_lang[lang][bucket] + 0.1) / total) ** n
                for bucket, n in ngrams[text].items()
            )

        joint_scores = {lang: joint_score(lang) for lang in ngrams_by_lang}
        return (
            pytest.approx(
                max(joint_scores.values()) / sum(joint_scores.values()), rel=1e-4
            ),
            joint_scores,
        )

    source_df = with_conflicting_columns(
        make_df(spark, "text string, lang string", rows),
        "score",
        "digest",
        "copies",
        "salt",
    )
    actual = collect_rows(
        train_language_model(source_df, longest_ngram=2).predict(source_df, 128),
        "text",
        "lang_pred",
        "score",
    )
    assert len(actual) == len(rows)
    assert {
        (text, lang) for text, lang, _ in actual if text in ("twins", "12", None)
    } == {
        ("twins", "a"),
        ("12", "und"),
        (None, "und"),
    }
    for text, lang, score in (row for row in actual if row[1] != "und"):
        posterior, joint_scores = reference_predict(text)
        assert (
            score == posterior
            and joint_scores[lang] / max(joint_scores.values()) > 1 - 1e-4
        )


def test_chunked_ngram_counts_match_unchunked(monkeypatch):
    text = generate_sentences(random.Random(5), 40, "bb").encode()
    bounds, buckets, counts = ngram_counts([text, b""], 4)
    monkeypatch.setattr("eventfold.llm.language._CHUNK_BYTES", 7)
    _, chunked_buckets, chunked_counts = ngram_counts([text], 4)
    assert np.array_equal(chunked_buckets, buckets[: bounds[1]]) and np.array_equal(
        chunked_counts, counts[: bounds[1]]
    )


def test_ngram_counts_are_independent_of_other_texts_in_batch():
    _, buckets, counts = ngram_counts(["Größe größe".encode()], 4)
    bounds, batch_buckets, batch_counts = ngram_counts(
        [b"before", "größe größe".encode(), b"after"], 4
    )
    assert np.array_equal(buckets, batch_buckets[bounds[1] : bounds[2]])
    assert np.array_equal(
        counts, batch_counts[bounds[1] : bounds[2]]
    ) and counts.sum() == 4 * (11 + 3)
