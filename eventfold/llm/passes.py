"""Apply a model that is too large for a single broadcast in multiple passes, one bounded shard at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    lit,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from eventfold.llm.batches import columns_except, stored, text_bytes
from eventfold.session import get_shuffle_partitions
from eventfold.sources.files import scratch_folder


def apply_passes(
    documents: DataFrame,
    passes: Iterable[Callable[[DataFrame], DataFrame]],
    merge: Callable[[GroupedData], DataFrame],
) -> DataFrame:
    """Add the columns that one or more passes compute from `text`; `merge` aggregates two passes' rows into one.

    Each pass reads the texts without shuffling them. Only the results are materialised, keyed by the text's
    SHA-256, and they are joined back to the documents once, at the end.
    """
    spark, digest, results_df = (
        documents.sparkSession,
        sha2(text_bytes(), 256).alias("digest"),
        None,
    )
    with scratch_folder(spark, "passes") as scratch_dir:
        for pass_index, apply_pass in enumerate(passes):
            pass_df = apply_pass(documents.select("text", digest)).drop("text")
            result_cols = pass_df.drop("digest").columns
            pass_df = pass_df.groupBy("digest").agg(
                count("*").alias("copies"),
                *(first(name).alias(name) for name in result_cols),
            )
            merged_df = (
                pass_df
                if results_df is None
                else merge(results_df.unionByName(pass_df).groupBy("digest", "copies"))
            )
            results_df = stored(merged_df, f"{scratch_dir}/{pass_index}")
        results_df = stored(results_df)

    # Salt the hot keys: texts whose copies fill over half a partition. There are fewer than 2 * num_partitions of them.
    num_partitions = get_shuffle_partitions(spark)
    total_rows = results_df.agg(F.sum("copies")).first()[0] or 0
    hot_keys = [
        row.digest
        for row in results_df.filter(col("copies") * 2 * num_partitions > total_rows)
        .select("digest")
        .collect()
    ]
    num_salts = when(col("digest").isin(hot_keys), num_partitions).otherwise(1)
    keyed_df = documents.select(
        struct(*columns_except(documents, result_cols)).alias("row"), digest
    )
    salted_results_df = results_df.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    ).hint("merge")
    joined_df = keyed_df.withColumn("salt", spark_partition_id() % num_salts).join(
        salted_results_df, ["digest", "salt"]
    )
    return joined_df.select("row.*", *result_cols)
