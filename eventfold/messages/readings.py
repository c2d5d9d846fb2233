"""Decode and aggregate sensor readings: a sensor `id`, an integer `v` and the event time in epoch seconds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    sort_array,
    struct,
    when,
)

from eventfold.functions.aggregates import integer_statistics
from eventfold.functions.text import as_text
from eventfold.functions.times import MAX_EPOCH_SECOND, from_epoch_seconds
from eventfold.operators.decode import decode_delimited, decode_json
from eventfold.operators.fold import top_k_distinct
from eventfold.sources.versions import write_with_quarantine

READING_SCHEMA = "id string, v int, second bigint"


def delimited_readings(messages: DataFrame, separator: str = ",") -> DataFrame:
    """Parse `id,v,second` payloads into columns and add `event_time`. Invalid fields are null."""
    return _with_event_time(
        decode_delimited(messages, as_text("msg_value"), READING_SCHEMA, separator)
    )


def json_readings(messages: DataFrame) -> DataFrame:
    """Parse JSON payloads into columns and add `event_time` and `valid_json`. Invalid fields are null."""
    return _with_event_time(decode_json(messages, as_text("msg_value"), READING_SCHEMA))


def filter_valid_timestamps(readings: DataFrame) -> DataFrame:
    """Keep readings from the years 1970 to 9999, which excludes epoch milliseconds sent as seconds."""
    return readings.filter(col("second").between(0, MAX_EPOCH_SECOND))


def store_readings(messages: DataFrame, output_dir: str) -> DataFrame:
    """Write one typed row per message, quarantining rows that have a null field with their raw payload."""
    fields = ["id", "v", "second", "event_time"]
    readings = delimited_readings(messages).select(
        "partition_no", "msg_offset", *fields, "msg_value"
    )
    is_incomplete = col("id").isNull() | col("v").isNull() | col("event_time").isNull()
    return write_with_quarantine(
        readings, output_dir, is_incomplete, evidence=["msg_value"]
    ).drop("msg_value", "verdict")


def collect_ordered_lists(
    readings: DataFrame, keys: Sequence[str | Column] = ("id",)
) -> DataFrame:
    """Collect each group's non-null values into the arrays `vs` and `seconds`, both ordered by (second, v)."""
    has_value = col("second").isNotNull() | col("v").isNotNull()
    sorted_pairs = sort_array(
        collect_list(when(has_value, struct("second", "v")))
    ).alias("pairs")
    array_columns = {
        "vs": array_compact("pairs.v"),
        "seconds": array_compact("pairs.second"),
    }
    return (
        readings.groupBy(*keys)
        .agg(sorted_pairs)
        .withColumns(array_columns)
        .drop("pairs")
    )


def sensor_statistics(readings: DataFrame) -> DataFrame:
    """Compute the count, sum, min, max, mean and variance of each sensor's values."""
    statistics = integer_statistics()("v").alias("statistics")
    return (
        readings.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(statistics)
        .select("id", "statistics.*")
    )


def peak_values(readings: DataFrame, k: int = 3) -> DataFrame:
    """Return each sensor's top `k` distinct values and their occurrence counts."""
    peaks = top_k_distinct(k).per_group(
        readings.filter(col("id").isNotNull()), ["id"], "v", "peaks"
    )
    return peaks.select(
        "id",
        col("peaks.value").alias("top_values"),
        col("peaks.copies").alias("top_counts"),
    )


def _with_event_time(readings: DataFrame) -> DataFrame:
    return readings.withColumn("event_time", from_epoch_seconds("second"))
