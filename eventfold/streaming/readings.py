"""Streaming jobs over a topic of sensor readings. Each job consumes a single message stream."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    call_function,
    col,
    collect_list,
    count,
    flatten,
    lit,
    sort_array,
    struct,
)

from eventfold.functions.columns import first_matching_check_name
from eventfold.functions.times import format_watermark_delay
from eventfold.messages.readings import (
    delimited_readings,
    json_readings,
    collect_ordered_lists,
    filter_valid_timestamps,
)
from eventfold.operators.sessions import Sessionizer
from eventfold.sources.schemas import MESSAGE_SCHEMA
from eventfold.sources.tables import empty_table
from eventfold.streaming.checkpoints import get_last_commit
from eventfold.streaming.job import StreamOutput, RunOptions, StreamJob, to_batches
from eventfold.streaming.live_table import LiveTable, upsert_by_key

READING_DELAY = timedelta(seconds=10)

# Checkpoints store a collected list in Spark's binary row format: length at this byte offset, elements at the end.
_LENGTH_OFFSET = 16
_STORED_PAIR_DTYPE = np.dtype(
    [("nulls", "<u8"), ("second", "<i8"), ("v", "<i4"), ("padding", "<i4")]
)


class RunningLists(StreamJob):
    """Accumulate each sensor's values and seconds from delimited payloads into ordered lists.

    Each sensor's lists are split into chunks of `chunk_seconds` of event time, so a trigger rewrites
    only the affected chunks and a hot sensor is spread across partitions. Full lists are assembled
    only in the result. With `chunk_seconds=None`, each trigger emits the updated sensors' full lists.
    `watch` is a callback that receives each trigger's output and batch ID.

    Late rows are never dropped and state is never evicted, so state grows with the topic. The watermark
    delay is set only so that query progress reports the event-time watermark.
    """

    name = "running_lists"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        options: RunOptions = RunOptions(),
        chunk_seconds: int | None = 3600,
        watch: Callable[[DataFrame, int], None] | None = None,
    ):
        super().__init__(spark, folder, options)
        self.chunk_seconds = chunk_seconds
        self.watch = watch
        schema = "id string, chunk bigint, vs array<int>, seconds array<bigint>"
        self.table = self.live_table("lists", schema, upsert_by_key("id", "chunk"))

    def outputs(self, messages: DataFrame) -> Mapping[str, StreamOutput]:
        return {"lists": self._lists(delimited_readings(messages))}

    def result(self) -> DataFrame:
        return _concat_chunks(self.table.read())

    def state(self) -> DataFrame:
        """Read the lists from the state store, using the same schema as the result."""
        checkpoint = self.checkpoint("lists")
        if (batch_id := get_last_commit(self.spark, checkpoint)) is None:
            return _concat_chunks(empty_table(self.spark, self.table.changes.schema))
        pairs = sort_array(_decode_state_pairs("value.buf"))
        state_df = self.spark.read.load(
            checkpoint, "statestore", batchId=batch_id
        ).select("key.*", pairs.alias("pairs"))
        list_columns = {
            "vs": array_compact("pairs.v"),
            "seconds": array_compact("pairs.second"),
        }
        return _concat_chunks(
            state_df.toDF("id", "chunk", "pairs").withColumns(list_columns)
        )

    def changelog(self, since: int = 0) -> DataFrame:
        """Return the output of each `trigger` from `since` onward. Raises if any is past the configured retention."""
        latest_version = self.table.newest()
        batch_ids = range(since, 0 if latest_version is None else latest_version + 1)
        self.table.horizon.require(*batch_ids)
        return self.table.changes.read_many(batch_ids).withColumnRenamed(
            "version", "trigger"
        )

    def _lists(self, readings: DataFrame) -> StreamOutput:
        is_unchunked = self.chunk_seconds is None
        chunk = (
            lit(0)
            if is_unchunked
            else call_function("div", col("second"), lit(self.chunk_seconds))
        )
        watermarked_df = readings.withWatermark(
            "event_time", format_watermark_delay(READING_DELAY)
        )
        return to_batches(
            collect_ordered_lists(
                watermarked_df, ["id", chunk.cast("bigint").alias("chunk")]
            ),
            self._take,
            "update",
        )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.apply(batch_df, batch_id)
        if self.watch:
            self.watch(self.table.changes.read(batch_id), batch_id)


def _decode_state_pairs(buffer_col: str) -> Column:
    """Decode the (`second`, `v`) pairs from a state row's aggregation buffer."""

    # Nested so that it is pickled by value and runs on executors that do not have this package installed.
    def decode(buffers: pa.Array) -> pa.Array:
        rows = buffers.to_pylist()
        lengths = [
            int.from_bytes(row[_LENGTH_OFFSET : _LENGTH_OFFSET + 8], "little")
            for row in rows
        ]
        pair_bytes = b"".join(
            row[len(row) - length * _STORED_PAIR_DTYPE.itemsize :]
            for row, length in zip(rows, lengths)
        )
        pairs = np.frombuffer(pair_bytes, _STORED_PAIR_DTYPE)
        names = ["second", "v"]
        fields = [
            pa.array(pairs[name].copy(), mask=pairs["nulls"] >> bit & 1 == 1)
            for bit, name in enumerate(names)
        ]
        return pa.ListArray.from_arrays(
            np.cumsum([0, *lengths]), pa.StructArray.from_arrays(fields, names)
        )

    return arrow_udf(decode, "array<struct<second: bigint, v: int>>")(buffer_col)


def _concat_chunks(chunks_df: DataFrame) -> DataFrame:
    sorted_chunks = sort_array(collect_list(struct("chunk", "vs", "seconds"))).alias(
        "chunks"
    )
    list_columns = (flatten(f"chunks.{name}").alias(name) for name in ("vs", "seconds"))
    return chunks_df.groupBy("id").agg(sorted_chunks).select("id", *list_columns)


class JsonRunningLists(RunningLists):
    """Build running lists from JSON payloads, quarantining any that are not an object with a string id."""

    name = "json_running_lists"

    @cached_property
    def quarantine(self) -> LiveTable:
        return self.live_table("quarantine", f"{MESSAGE_SCHEMA}, problem string")

    def outputs(self, messages: DataFrame) -> Mapping[str, StreamOutput]:
        reject_reason = first_matching_check_name(
            bad_json=~col("valid_json"), no_id=col("id").isNull()
        )
        readings = json_readings(messages).withColumn("problem", reject_reason)
        rejected_df = readings.filter(col("problem").isNotNull()).select(
            *messages.columns, "problem"
        )
        return {
            "lists": self._lists(readings.filter(col("problem").isNull())),
            "quarantine": to_batches(rejected_df, self.quarantine.apply),
        }


class ReadingWindows(StreamJob):
    """Aggregate each sensor's values over tumbling event-time windows, including open windows.

    Once the watermark passes a window's end, its state is evicted and its late readings are dropped.
    """

    name = "reading_windows"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        options: RunOptions = RunOptions(),
        window: timedelta = timedelta(minutes=1),
        delay: timedelta = READING_DELAY,
    ):
        super().__init__(spark, folder, options)
        self.window, self.delay = window, delay
        schema = "id string, window_start timestamp, readings bigint, total bigint, low int, high int"
        self.table = self.live_table(
            "windows", schema, upsert_by_key("id", "window_start")
        )

    def outputs(self, messages: DataFrame) -> Mapping[str, StreamOutput]:
        windows = (
            filter_valid_timestamps(delimited_readings(messages))
            .filter(col("v").isNotNull())
            .withWatermark("event_time", format_watermark_delay(self.delay))
            .groupBy("id", F.window("event_time", format_watermark_delay(self.window)))
            .agg(
                count("*").alias("readings"),
                F.sum("v").alias("total"),
                F.min("v").alias("low"),
                F.max("v").alias("high"),
            )
            .withColumn("window_start", col("window.start"))
        )
        return {"windows": to_batches(windows, self.table.apply, "update")}

    def result(self) -> DataFrame:
        return self.table.read()


class ReadingSessions(StreamJob):
    """Group each sensor's readings into sessions that end after more than `gap_seconds` of inactivity.

    Late readings are never dropped and may extend or merge sessions of any age. A session window would
    have to keep every session in the state store and use one task per sensor, so the job stores mergeable
    session fragments in a table instead.
    """

    name = "reading_sessions"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        options: RunOptions = RunOptions(),
        gap_seconds: int = 10,
    ):
        super().__init__(spark, folder, options)
        self.sessions = Sessionizer(
            keys=["id"], sums=["readings", "total"], gap=gap_seconds
        )
        schema = "id string, first_second bigint, last_second bigint, readings bigint, total bigint"
        self.table = self.live_table("sessions", schema, self.sessions.merge)

    def outputs(self, messages: DataFrame) -> Mapping[str, StreamOutput]:
        events = filter_valid_timestamps(delimited_readings(messages)).select(
            "id", "second", lit(1).alias("readings"), col("v").alias("total")
        )
        return {"sessions": to_batches(events, self._take)}

    def result(self) -> DataFrame:
        return self.sessions.stitch(self.table.read())

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.apply(self.sessions.fragments(batch_df, "second"), batch_id)
