"""Sink jobs that persist any streaming DataFrame as is, with a file count independent of the trigger count."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from eventfold.sources.catalog import Table
from eventfold.streaming.job import StreamOutput, RunOptions, StreamJob, to_batches
from eventfold.streaming.live_table import LiveTable


class Changelog(StreamJob):
    """Record each micro-batch's output, in any output mode, with its batch ID in the `trigger` column."""

    name = "changelog"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        options: RunOptions = RunOptions(),
        mode: str = "append",
    ):
        super().__init__(spark, folder, options)
        self.mode = mode
        self.emits_on_watermark = mode == "append"

    @property
    def log(self) -> LiveTable:
        schema = StructType.fromJson(json.loads(self.first_run("schema")))
        return self.live_table("rows", schema.add("trigger", "long"))

    def outputs(self, stream_df: DataFrame) -> Mapping[str, StreamOutput]:
        self.require_unchanged("schema", stream_df.schema.toNullable().json())
        log = self.log

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            log.apply(
                batch_df.withColumn("trigger", lit(batch_id).cast("bigint")), batch_id
            )

        return {"rows": to_batches(stream_df, write_batch, self.mode)}

    def result(self) -> DataFrame:
        return self.log.read()


class TableAppender(StreamJob):
    """Append a stream to a named table with exactly-once semantics."""

    name = "table_appender"
    emits_on_watermark = True

    def __init__(self, table: Table, folder: str, options: RunOptions = RunOptions()):
        super().__init__(table.spark, folder, options)
        self.table = table

    def outputs(self, stream_df: DataFrame) -> Mapping[str, StreamOutput]:
        return {
            "rows": to_batches(
                stream_df, self.named_table(self.table, stream_df.schema).apply
            )
        }

    def result(self) -> DataFrame:
        return self.table.read()
