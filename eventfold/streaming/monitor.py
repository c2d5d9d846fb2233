"""Record streaming query progress metrics, one row per trigger."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_millis
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQueryListener

from eventfold.functions.columns import ColumnOrName
from eventfold.sources.versions import VersionedFolder
from eventfold.streaming.job import StreamJob

_ARRIVALS_OBSERVATION = "arrivals"
_TRIGGERS_PER_FILE = 60
_TIMEOUT_SECONDS = 120
_TRIGGER_METRICS_SCHEMA = (
    "trigger_id bigint, started_at timestamp, input_rows bigint, duration_ms bigint, lag_ms bigint, "
    "state_rows bigint, state_bytes bigint"
)


def observe_arrivals(stream_df: DataFrame, arrived_at: ColumnOrName) -> DataFrame:
    """Attach observed metrics for each trigger's row count and earliest arrival time (e.g. broker timestamp)."""
    return stream_df.observe(
        _ARRIVALS_OBSERVATION,
        count("*").alias("rows"),
        F.min(unix_millis(arrived_at)).alias("oldest_ms"),
    )


class TriggerLog:
    """A log of input rows, duration, lag and state size per trigger, for a query using `observe_arrivals`.

    Lag is the time from the arrival of a trigger's oldest row to the end of that trigger.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = VersionedFolder(spark, folder, _TRIGGER_METRICS_SCHEMA)

    @contextmanager
    def recording(self, job: StreamJob, output: str) -> Iterator[None]:
        """Record trigger metrics for one job output. Its query must start and stop inside the `with` block."""
        listener = _TriggerListener(job.query_name(output), self._store)
        self.spark.streams.addListener(listener)
        try:
            yield
            # Listener events arrive in order, so no progress events are pending after the termination event.
            if not listener.ended.wait(_TIMEOUT_SECONDS):
                raise TimeoutError(
                    "The query was not stopped, or its last reports are missing"
                )
        finally:
            self.spark.streams.removeListener(listener)
            listener.flush()

    def _store(self, rows: list[dict]) -> None:
        table = pa.Table.from_pylist(rows, to_arrow_schema(self._folder.schema))
        self._folder.write(
            self.spark.createDataFrame(table).coalesce(1), rows[-1]["trigger_id"]
        )

    def read(self) -> DataFrame:
        return self._folder.read_many().drop("version")


@contextmanager
def monitored(job: StreamJob, output: str, messages: DataFrame) -> Iterator[TriggerLog]:
    """Run a job on a topic until the `with` block exits, recording one output's trigger metrics and consumer lag."""
    trigger_log = TriggerLog(job.spark, f"{job.folder}/triggers")
    with trigger_log.recording(job, output):
        job.start(observe_arrivals(messages, "broker_ts"))
        try:
            yield trigger_log
        finally:
            job.stop()


class _TriggerListener(StreamingQueryListener):
    """Buffer one query's trigger metrics and flush them to `write_metrics` in batches."""

    def __init__(self, query_name: str, write_metrics: Callable[[list[dict]], None]):
        self.ended = threading.Event()
        self._query_name = query_name
        self._store = write_metrics
        self._run_id = None
        self._rows = []

    def onQueryStarted(self, event) -> None:
        if event.name == self._query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event) -> None:
        if (
            event.progress.runId == self._run_id
            and "addBatch" in event.progress.durationMs
        ):
            self._rows.append(_extract_trigger_metrics(json.loads(event.progress.json)))
            if len(self._rows) >= _TRIGGERS_PER_FILE:
                self.flush()

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run_id:
            self.ended.set()

    def flush(self) -> None:
        if self._rows:
            self._store(self._rows)
            self._rows = []


def _extract_trigger_metrics(progress: dict) -> dict:
    started_at = datetime.fromisoformat(progress["timestamp"])
    duration_ms = progress["durationMs"]["triggerExecution"]
    arrival_metrics = progress.get("observedMetrics", {}).get(_ARRIVALS_OBSERVATION, {})
    ended_ms = round(
        (started_at + timedelta(milliseconds=duration_ms)).timestamp() * 1000
    )
    oldest_ms = arrival_metrics.get("oldest_ms")
    return {
        "trigger_id": progress["batchId"],
        "started_at": started_at,
        "input_rows": arrival_metrics.get("rows", 0),
        "duration_ms": duration_ms,
        "lag_ms": None if oldest_ms is None else ended_ms - oldest_ms,
        "state_rows": sum(
            operator["numRowsTotal"] for operator in progress["stateOperators"]
        ),
        "state_bytes": sum(
            operator["memoryUsedBytes"] for operator in progress["stateOperators"]
        ),
    }
