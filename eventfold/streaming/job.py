"""Base classes and helpers for streaming jobs: query lifecycle, checkpoint locations and sinks."""

from __future__ import annotations

import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from eventfold.session import estimate_partitions, get_shuffle_partitions, starting_with
from eventfold.sources.catalog import Table
from eventfold.sources.expiry import Retention
from eventfold.sources.files import Storage
from eventfold.streaming.checkpoints import STATE_PROVIDER_KEY, CheckpointManager
from eventfold.streaming.live_table import (
    BUCKET_BYTES,
    COMPACTION_INTERVAL,
    LiveTable,
    MergeFunction,
)
from eventfold.streaming.named_table import NamedLiveTable

_ROCKSDB_SETTINGS = {
    STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local file system, the default checkpoint file manager spawns a process for every rename.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class RunOptions:
    """Runtime options. A state store keeps its initial provider, and its partition count until it is rescaled.

    interval:         the trigger interval of a job run with `start`.
    state_partitions: the number of partitions for keyed state; defaults to the session's shuffle partitions.
    state_on_heap:    keep state in memory instead of RocksDB; faster as long as the state fits.
    retention:        which versions of the job's tables stay readable; None keeps all.
    compact_every:    the number of batches between table compactions.
    bucket_bytes:     the bucket size, i.e. how much compacted data is read to look up one key.

    Two more options apply to jobs that manage their own watermark. Both are disabled by default.

    max_feed_lag:     how far a slow or idle feed may hold the watermark behind the fastest feed's, which
                      bounds the buffered rows. Rows that the feed delivers afterwards may be late.
    max_clock_lead:   how far in the future an event time may be and still advance the watermark. Rows
                      beyond this limit are processed normally but do not cause other rows to be late.
    """

    interval: str = "1 second"
    state_partitions: int | None = None
    state_on_heap: bool = False
    retention: Retention | None = Retention()
    compact_every: int = COMPACTION_INTERVAL
    bucket_bytes: int = BUCKET_BYTES
    max_feed_lag: timedelta | None = None
    max_clock_lead: timedelta | None = None

    def __post_init__(self) -> None:
        if any(
            limit is not None and limit < timedelta(0)
            for limit in (self.max_feed_lag, self.max_clock_lead)
        ):
            raise ValueError("A feed's lag and a clock's lead cannot be negative")

    @classmethod
    def for_backlog(cls, spark: SparkSession, backlog_bytes: int) -> RunOptions:
        """Return options for a job that processes a backlog of known size and then stops."""
        return cls(state_partitions=estimate_partitions(spark, backlog_bytes))

    def partitions(self, spark: SparkSession) -> int:
        return self.state_partitions or get_shuffle_partitions(spark)

    def table_settings(self) -> dict[str, object]:
        return {
            "retention": self.retention,
            "compact_every": self.compact_every,
            "bucket_bytes": self.bucket_bytes,
        }


@dataclass(frozen=True)
class StreamOutput:
    """A streaming DataFrame and a callback that starts its query once the trigger and checkpoint are set."""

    rows: DataFrame
    begin: Callable[[DataStreamWriter], StreamingQuery]


def to_batches(
    df: DataFrame, handler: Callable[[DataFrame, int], None], mode: str = "append"
) -> StreamOutput:
    """Pass each batch's DataFrame and ID to `handler`, which may be called more than once for the same batch."""
    return StreamOutput(
        df, lambda writer: writer.outputMode(mode).foreachBatch(handler).start()
    )


def to_format(
    df: DataFrame, sink: str, mode: str = "append", **options: str
) -> StreamOutput:
    """Write to any of Spark's sinks by name, such as 'console', 'memory', 'kafka' or 'noop'."""
    return StreamOutput(
        df, lambda writer: writer.start(format=sink, outputMode=mode, **options)
    )


class StreamJob(ABC):
    """A streaming job that stores its checkpoints and results in one folder.

    A job restarted with the same folder resumes where it stopped, without losing or
    duplicating rows. Its inputs are streaming DataFrames, so any source is supported.
    """

    name: ClassVar[str]
    # Whether a watermark advance alone can emit rows, which requires no-data micro-batches.
    emits_on_watermark = False

    def __init__(
        self, spark: SparkSession, folder: str, options: RunOptions = RunOptions()
    ):
        self.spark = spark
        self.folder = folder
        self.options = options
        self.checkpoints = CheckpointManager(spark, folder)
        self.queries: dict[str, StreamingQuery] = {}

    @abstractmethod
    def outputs(self, *streams: DataFrame) -> Mapping[str, StreamOutput]:
        """Return the job's outputs by name. Each runs as a separate query with its own checkpoint."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of its last committed batch."""

    def start(self, *streams: DataFrame) -> dict[str, StreamingQuery]:
        """Start a query per output and return them. They run at the configured trigger interval until stopped."""
        return self._launch(streams, processingTime=self.options.interval)

    def drain(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.take_available(*streams)
        return self.result()

    def take_available(self, *streams: DataFrame) -> None:
        """Process all available input in as many batches as the sources' rate limits require."""
        self._launch(streams, availableNow=True)
        self.wait()

    def rescale(self, num_partitions: int) -> None:
        """Repartition the stopped job's state so that it resumes with `num_partitions` partitions."""
        self.checkpoints.rescale(num_partitions)
        self.options = replace(self.options, state_partitions=num_partitions)

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while active := [
                query
                for query in self.queries.values()
                if not query.awaitTermination(0.001)
            ]:
                active[0].awaitTermination(1)
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()

    def query_name(self, output: str) -> str:
        return f"{self.name}_{output}_{zlib.crc32(self.folder.encode()):08x}"

    def checkpoint(self, output: str) -> str:
        return self.checkpoints.of(output)

    def live_table(
        self,
        name: str,
        schema: StructType | str,
        merge: MergeFunction | None = None,
        **kwargs: object,
    ) -> LiveTable:
        """Return a live table stored in the job's folder."""
        return LiveTable(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            merge,
            **self.options.table_settings() | kwargs,
        )

    def named_table(
        self, table: Table, schema: StructType | str, partition_by: Sequence[str] = ()
    ) -> NamedLiveTable:
        """Return the table that the job appends to, stored at its own location if set, otherwise in the job's folder."""
        path = table.location or f"{self.folder}/table"
        return NamedLiveTable(
            table,
            path,
            schema,
            partition_by=partition_by,
            **self.options.table_settings(),
        )

    def settings(self) -> dict[str, object]:
        """Return the session settings used to start the job's queries."""
        settings = {
            "spark.sql.shuffle.partitions": self.options.partitions(self.spark),
            "spark.sql.streaming.noDataMicroBatches.enabled": self.emits_on_watermark,
            # Filter late rows using the watermark from all previous batches. Spark's default,
            # designed for chained stateful operators, lags one batch behind.
            "spark.sql.streaming.statefulOperator.allowMultiple": False,
        }
        if (
            not self.options.state_on_heap
            and self.spark.conf.get(STATE_PROVIDER_KEY, None) is None
        ):
            settings |= _ROCKSDB_SETTINGS
        if Storage(self.spark, self.folder).is_local:
            settings |= _LOCAL_CHECKPOINT_SETTINGS
        return settings

    def require_unchanged(self, setting: str, value: str) -> None:
        """Raise ValueError if a setting that the stored state depends on has changed since the first run."""
        if (initial_value := self.first_run(setting, value)) != value:
            raise ValueError(
                f"{self.folder} was started with {setting} {initial_value}, not {value}"
            )

    def first_run(self, setting: str, value: str | None = None) -> str:
        """Return a setting's value from the job's first run, storing `value` if this is the first run."""
        path = f"{self.checkpoints.path}/{setting}.txt"
        storage = Storage(self.spark, path)
        if value is not None and not storage.exists(path):
            storage.write_text(path, value)
        return storage.read_text(path)

    def _launch(
        self, streams: Sequence[DataFrame], **trigger_options: object
    ) -> dict[str, StreamingQuery]:
        self.queries = {}
        try:
            with starting_with(self.spark, self.settings()):
                for name, output in self.outputs(*streams).items():
                    writer = output.rows.writeStream.queryName(
                        self.query_name(name)
                    ).trigger(**trigger_options)
                    self.queries[name] = output.begin(
                        writer.option("checkpointLocation", self.checkpoint(name))
                    )
        except BaseException:
            self.stop()
            raise
        return self.queries


class PollingJob(StreamJob):
    """A job that splits its input into batches itself. Once started, it polls at the configured interval."""

    @abstractmethod
    def catch_up(self, *streams: DataFrame) -> None:
        """Finish any incomplete work from a previous run and process all available input."""

    def outputs(self, *streams: DataFrame) -> Mapping[str, StreamOutput]:
        timer_df = self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        return {
            "clock": to_batches(
                timer_df, lambda batch_df, batch_id: self.catch_up(*streams)
            )
        }

    def take_available(self, *streams: DataFrame) -> None:
        self.catch_up(*streams)
