"""Predefined corpus jobs, each taking a SparkSession and a data directory.

The directory contains `documents.parquet` and, for the jobs that need them, `labels.parquet`,
`benchmark.parquet` and `embeddings.parquet`. The jobs report digests instead of full texts so that two
runs can be compared cheaply; the underlying operators return the texts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    call_function,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from eventfold.llm.batches import stored
from eventfold.llm.decontamination import find_contamination
from eventfold.llm.impact_search import quantise_vectors, top_k_inner_products
from eventfold.llm.language import train_language_model
from eventfold.llm.packing import pack_documents
from eventfold.llm.periodic_runs import collapse_periodic_runs
from eventfold.llm.personal_data import DETECTORS, find_personal_data
from eventfold.llm.secret_scan import GENERIC_RULES, MASK, find_secrets
from eventfold.llm.simhash import find_near_duplicate_groups
from eventfold.llm.source_divergence import build_source_profiles
from eventfold.llm.substring_dedup import remove_repeated_passages
from eventfold.llm.suffix_dedup import remove_repeated_bytes
from eventfold.llm.token_trees import count_tokens
from eventfold.llm.tokens import resolve_tokenizer_path
from eventfold.llm.toxicity import ToxicityModel, train_toxicity_model
from eventfold.sources.tables import table_path

PACKING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_50k.json"


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, with counts and a digest for the kinds that have no checksum."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    return find_secrets(read(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(_listed(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        _listed(col("secrets")).alias("spans"),
    )


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-word passages that appear in an earlier document."""
    deduplicated_df = remove_repeated_passages(read(spark, data_dir), window=50)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every twentieth embedding, ranked by quantised inner product."""
    vectors_df = quantise_vectors(read(spark, data_dir, "embeddings"), scale=64)
    return top_k_inner_products(
        vectors_df.filter(col("vec_id") % 20 == 0), vectors_df, k=20
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One fifth of the labels is held out for evaluation."""
    documents = read(spark, data_dir)
    scored_df = train_holdout_toxicity_model(
        documents, read(spark, data_dir, "labels")
    ).predict(documents)
    return scored_df.select(
        "doc_id", _is_in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def train_holdout_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> ToxicityModel:
    """Train the toxicity model on all labels except the held-out fifth."""
    return train_toxicity_model(documents, labels.filter(~_is_in_fold(0, of=5)))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups_df = find_near_duplicate_groups(read(spark, data_dir), shingle=3, radius=2)
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 100-byte substrings that also start earlier in the corpus."""
    return remove_repeated_bytes(read(spark, data_dir), min_length=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents is held out from training."""
    documents = read(spark, data_dir)
    is_held_out = _is_in_fold(1, of=3)
    predictions_df = train_language_model(documents.filter(~is_held_out)).predict(
        documents
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2048-token sequences."""
    return build_packing_layout(read(spark, data_dir))


def build_packing_layout(documents: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and return the pieces, with a checksum instead of the token ids."""
    pieces_df = pack_documents(
        documents,
        resolve_tokenizer_path(PACKING_VOCABULARY),
        sequence_length=2048,
        end_id=1,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def tokens_after_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after its secrets are masked.

    Documents are materialised with their token trees, so the edits only re-encode the text around each secret.
    """
    tokenizer_path = resolve_tokenizer_path(COUNTING_VOCABULARY)
    indexed_df = stored(
        count_tokens(read(spark, data_dir), tokenizer_path).select(
            "doc_id", "text", "token_tree"
        )
    )
    edits = transform(
        "secrets", lambda secret: struct(secret.start, secret.end, lit(MASK))
    )
    counts_df = count_tokens(
        find_secrets(indexed_df), tokenizer_path, edits, tree=col("token_tree")
    )
    return counts_df.select(
        "doc_id", "n_tokens_before", "n_tokens", "n_edits", "n_chars_reencoded"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps 13-word benchmark windows, and which items it matches."""
    contamination_df = find_contamination(
        read(spark, data_dir),
        read(spark, data_dir, "benchmark"),
        window=13,
        one_word_in=20,
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data in each document, with counts and a digest of the unobfuscated findings."""
    unobfuscated = F.filter("personal_data", lambda finding: ~finding.disguised)

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter(unobfuscated, lambda finding: finding.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read(spark, data_dir)).select(
        "doc_id",
        *(count_findings(detector.kind) for detector in DETECTORS),
        sha2(_listed(unobfuscated), 256).alias("base_sha256"),
        _listed(col("personal_data")).alias("spans"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise divergences between same-language sources, and each source's 200 most distinctive terms."""
    profiles = build_source_profiles(
        read(spark, data_dir), min_documents=3, smoothing=1
    )

    def to_report_rows(part_name: str, df: DataFrame, item_col: str) -> DataFrame:
        return df.select(
            "lang",
            "source",
            lit(part_name).alias("part"),
            col(item_col).alias("item"),
            "value",
            "rank",
        )

    return to_report_rows("pair", profiles.divergences(), "other").union(
        to_report_rows("term", profiles.typical_terms(top=200), "term")
    )


def build_periodic_run_report(documents: DataFrame) -> DataFrame:
    """Report each document's longest periodic run, with digests of all its runs and of the collapsed text."""
    runs = col("runs")
    longest_run = get(
        runs, (array_position(runs.length, array_max(runs.length)) - 1).cast("int")
    )
    run_lines = transform(
        runs,
        lambda run: concat(
            concat_ws(",", run.start, run.length, run.period), lit("\n")
        ),
    )
    return collapse_periodic_runs(documents, min_repeats=4, min_length=6).select(
        "doc_id",
        size(runs).cast("long").alias("n_runs"),
        *(longest_run[name].alias(name) for name in ("start", "length", "period")),
        call_function("div", 1000 * longest_run.length, longest_run.period).alias(
            "exponent_milli"
        ),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def _listed(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in `fold`, out of `of` deterministic folds. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
