"""Turn raw documents into training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes the session, the previous stage's output and the data directory, which also contains
`labels.parquet` and `benchmark.parquet`. All stages except the last preserve the document schema.
Empty input produces empty output, and null text is treated as empty but stays null. Duplicate rows are
treated identically until the near-duplicate stage keeps one of them. Extra columns pass through regardless
of name. Texts are never read in chunks, so each one must fit in a task's memory many times over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from eventfold.llm.batches import stored, temporary_steps
from eventfold.llm.decontamination import find_contamination
from eventfold.llm.queries import (
    build_packing_layout,
    read,
    train_holdout_toxicity_model,
)
from eventfold.llm.secret_scan import redact_secrets
from eventfold.llm.simhash import drop_near_duplicates
from eventfold.sources.files import Storage, new_work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and keep those predicted to be non-toxic."""
    model = train_holdout_toxicity_model(docs, read(spark, sf_dir, "labels"))
    return (
        model.predict(_pack_row_with_text(docs))
        .filter("predicted = 0")
        .select("document.*")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle=3, radius=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with less than 5% of their words covered by 13-grams from the benchmark."""
    flagged = find_contamination(
        _pack_row_with_text(docs),
        read(spark, sf_dir, "benchmark"),
        window=13,
        one_word_in=20,
    )
    return flagged.filter("NOT contaminated").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars`, without dropping any documents."""
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("n_secrets") > 0, length("text")).otherwise(
            col("document.n_chars")
        )
        document = document.withField(
            "n_chars", n_chars.cast(docs.schema["n_chars"].dataType)
        )
    return (
        redact_secrets(_pack_row_with_text(docs))
        .select(document.alias("document"))
        .select("document.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per document segment."""
    return build_packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet.

    Each run uses a new work directory. Once a stage completes, its intermediate data and input are deleted
    from that directory, so at most two copies of the texts are stored at a time and only the final output remains.
    """
    work_dir = new_work_folder(spark, "corpus-pipeline")
    storage = Storage(spark, work_dir)
    docs = read(spark, sf_dir)
    previous_path = None
    for name, stage in STAGES:
        path = storage.claim(f"{work_dir}/{name}")
        with temporary_steps(spark):
            docs = stored(stage(spark, docs, sf_dir), path)
        if previous_path:
            storage.remove_own(previous_path)
        previous_path = path
    return docs


def _pack_row_with_text(docs: DataFrame) -> DataFrame:
    """Select `text` and nest the full row in a struct, so operator outputs cannot overwrite its columns."""
    return docs.select("text", struct("*").alias("document"))
