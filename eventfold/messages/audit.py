"""Data quality checks for stored topics and feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    inline,
    lit,
)

from eventfold.functions.aggregates import make_struct
from eventfold.functions.columns import bitset_mask, bitset_word_index
from eventfold.operators.keyed import union_all
from eventfold.operators.skew import frequent_keys

_PARTITION_KEYS = ["source_table", "topic", "partition_no"]


def audit_offsets(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the offset range, gaps and duplicate payload count per table, topic and partition.

    A topic partition is too large to sort in one task, so offsets are aggregated into bitsets.
    A contiguous run starts at each offset whose predecessor is missing, and the number of gaps
    is the number of runs minus one.
    """
    messages = union_all(
        *(df.withColumn("source_table", lit(name)) for name, df in tables.items())
    )
    offset = col("msg_offset")
    empty_mask = lit(0).cast("bigint")
    bitset_entries = array(
        make_struct(
            word=bitset_word_index(offset),
            present=bitset_mask(offset),
            preceded=empty_mask,
        ),
        make_struct(
            word=bitset_word_index(offset + 1),
            present=empty_mask,
            preceded=bitset_mask(offset + 1),
        ),
    )
    run_starts = col("present").bitwiseAND(bitwise_not("preceded"))
    offset_stats = (
        messages.select(*_PARTITION_KEYS, inline(bitset_entries))
        .groupBy(*_PARTITION_KEYS, "word")
        .agg(bit_or("present").alias("present"), bit_or("preceded").alias("preceded"))
        .groupBy(*_PARTITION_KEYS)
        .agg(
            (F.sum(bit_count(run_starts)) - 1).alias("gaps"),
            F.sum(bit_count("present")).alias("offsets"),
        )
    )
    payload_stats = (
        messages.groupBy(*_PARTITION_KEYS, "msg_key", "msg_value")
        .agg(
            count("*").alias("copies"),
            F.min(offset).alias("first"),
            F.max(offset).alias("last"),
        )
        .groupBy(*_PARTITION_KEYS)
        .agg(
            F.sum("copies").alias("messages"),
            F.min("first").alias("first_offset"),
            (F.max("last") + 1).alias("next_offset"),
            F.sum(col("copies") - 1).alias("repeated"),
        )
    )
    missing_count = col("next_offset") - col("first_offset") - col("offsets")
    return payload_stats.join(offset_stats, _PARTITION_KEYS).select(
        *_PARTITION_KEYS,
        "messages",
        "first_offset",
        "next_offset",
        "gaps",
        missing_count.alias("missing"),
        "repeated",
    )


def find_hot_keys(feeds: Mapping[str, DataFrame], min_share: float = 0.01) -> DataFrame:
    """Find keys that would skew a join or aggregation. Each feed must be a single string column of keys.

    Every key with at least `min_share` of its feed's rows is reported; keys below half that share never are.
    """
    keys = union_all(
        *(
            df.toDF("hot_key").withColumn("feed", lit(name))
            for name, df in feeds.items()
        )
    )
    return frequent_keys(keys, ["feed"], "hot_key", 0.75 * min_share).drop("total_rows")
