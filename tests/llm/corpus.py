"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from tests.rows import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Null, empty and whitespace-only texts, a null id, a duplicate row, a non-unique id, and a long text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (None, "a text without an id"),
    (9004, "a row that comes twice"),
    (9004, "a row that comes twice"),
    (9005, "naïve 日本語 😀   \x00\x01\x02\x03 ends"),
    (9006, " ".join(f"long{i * 7919 % 30011}" for i in range(30_000))),
]


def make_documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus columns whose names collide with those the operators use internally."""
    internal_names = (
        "doc",
        "variant",
        "bytes",
        "spans",
        "runs",
        "label",
        "row",
        "start",
        "size",
        "input0",
        "a.b",
    )
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in dict.fromkeys((*names, *internal_names))),
    )


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def generate_overlapping_texts(
    seed: int, num_texts: int, passage_words: int
) -> list[tuple[int, str]]:
    """Generate texts from random words, shared passage excerpts and repeating patterns, with some exact duplicates."""
    rng = random.Random(seed)
    passages = [random_text(rng, 3 * passage_words).split() for _ in range(4)] + [
        ["ha", "é"] * 2 * passage_words
    ]
    texts = []
    for _ in range(num_texts):
        parts = []
        for _ in range(rng.randrange(5)):
            passage = rng.choice(passages)
            start = rng.randrange(2 * passage_words)
            parts += [
                random_text(rng, rng.randrange(6)),
                " ".join(passage[start : start + 2 * passage_words]),
            ]
        texts.append(
            rng.choice(texts)
            if texts and rng.random() < 0.15
            else rng.choice(" \n").join(parts)
        )
    return list(zip(rng.sample(range(-20, 5 * num_texts), num_texts), texts))
