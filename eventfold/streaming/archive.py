"""Ingest raw messages from any number of topics into a single archive table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, octet_length

from eventfold.functions.columns import sum_or_zero
from eventfold.functions.times import utc_date
from eventfold.operators.keyed import union_all
from eventfold.sources.catalog import Table
from eventfold.sources.schemas import MESSAGE_SCHEMA, require_schema
from eventfold.streaming.job import StreamOutput, RunOptions, StreamJob, to_batches

_PARTITION_COLUMNS = ["topic", "broker_date"]


class TopicArchive(StreamJob):
    """Append raw messages from any number of streams exactly once, partitioned by topic and UTC date.

    Small micro-batches are compacted as they accumulate, so file and partition counts scale with topics, days
    and data volume rather than trigger count. `messages` exposes the underlying versions, which readers can pin.
    """

    name = "topic_archive"

    def __init__(self, table: Table, folder: str, options: RunOptions = RunOptions()):
        super().__init__(table.spark, folder, options)
        self.table = table
        self.messages = self.named_table(
            table, f"{MESSAGE_SCHEMA}, broker_date date", _PARTITION_COLUMNS
        )

    def outputs(self, *streams: DataFrame) -> Mapping[str, StreamOutput]:
        messages = union_all(
            *(require_schema(stream, MESSAGE_SCHEMA, "messages") for stream in streams)
        )
        return {
            "archive": to_batches(
                messages.withColumn("broker_date", utc_date("broker_ts")),
                self.messages.apply,
            )
        }

    def result(self) -> DataFrame:
        return self.table.read()


def archive_volume(archive: DataFrame) -> DataFrame:
    """Return the message count, null payload count and total payload bytes per topic and date."""
    return archive.groupBy(*_PARTITION_COLUMNS).agg(
        count("*").alias("messages"),
        count_if(col("msg_value").isNull()).alias("null_values"),
        sum_or_zero(octet_length("msg_value")).alias("value_bytes"),
    )
