"""Definitions and schemas of the common event kinds in a Spark event log."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, try_variant_get
from pyspark.sql.types import StructField, StructType

from eventfold.sources.schemas import to_struct_type


@dataclass(frozen=True)
class Field:
    """The data type and JSON path of an event field. Timestamps are epoch milliseconds.

    An empty path refers to the `layers` column, which holds the split parts of a deeply nested line.
    """

    data_type: str
    path: tuple[str, ...]
    logged_as_text: bool = False

    def read(self, column_name: str) -> Column:
        """Extract the field from a struct column matching `build_event_schema`; null if missing or mistyped."""
        if not self.path:
            return col("layers")
        value = reduce(lambda parent, name: parent[name], self.path, col(column_name))
        return value.try_cast(self.data_type) if self.logged_as_text else value

    def read_variant(self, column_name: str) -> Column:
        """Extract the field from a variant column; null if it is missing or cannot be cast."""
        return try_variant_get(
            column_name,
            "$" + "".join(f'["{name}"]' for name in self.path),
            self.data_type,
        )


@dataclass(frozen=True)
class EventKind:
    """An event kind: its `Event` value, table name, fields, and the ID fields that identify an event within a log."""

    name: str
    table: str
    fields: Mapping[str, Field]
    ids: tuple[str, ...] = ()

    def only(self, *field_names: str) -> EventKind:
        """Return a copy with only the ID fields and the given fields, so no others are decoded or shuffled."""
        return replace(
            self, fields={name: self.fields[name] for name in (*self.ids, *field_names)}
        )


def build_event_schema(*kinds: EventKind) -> StructType:
    """Build the nested JSON schema covering all fields of the given event kinds."""

    def build_struct_type(fields: list[tuple[tuple[str, ...], str]]) -> StructType:
        struct_fields = []
        for name in dict.fromkeys(path[0] for path, _ in fields):
            subfields = [
                (path[1:], data_type) for path, data_type in fields if path[0] == name
            ]
            subpath, data_type = subfields[0]
            struct_fields.append(
                StructField(
                    name,
                    (
                        build_struct_type(subfields)
                        if subpath
                        else to_struct_type(f"x {data_type}")[0].dataType
                    ),
                )
            )
        return StructType(struct_fields)

    fields = [field for kind in kinds for field in kind.fields.values() if field.path]
    return build_struct_type(
        [
            (field.path, "string" if field.logged_as_text else field.data_type)
            for field in fields
        ]
    )


def _string_field(*path: str) -> Field:
    return Field("string", path)


def _long_field(*path: str) -> Field:
    return Field("bigint", path)


def _int_field(*path: str) -> Field:
    return Field("int", path)


_STAGE_FIELDS = {
    "stage_id": _long_field("Stage Info", "Stage ID"),
    "stage_attempt": _int_field("Stage Info", "Stage Attempt ID"),
    "stage_name": _string_field("Stage Info", "Stage Name"),
    "planned_tasks": _long_field("Stage Info", "Number of Tasks"),
    "parent_ids": Field("array<bigint>", ("Stage Info", "Parent IDs")),
    "start_ms": _long_field("Stage Info", "Submission Time"),
}
_TASK_FIELDS = {
    "task_id": _long_field("Task Info", "Task ID"),
    "stage_id": _long_field("Stage ID"),
    "stage_attempt": _int_field("Stage Attempt ID"),
    "task_index": _long_field("Task Info", "Index"),
    "task_attempt": _int_field("Task Info", "Attempt"),
    "executor_id": _string_field("Task Info", "Executor ID"),
    "host": _string_field("Task Info", "Host"),
    "start_ms": _long_field("Task Info", "Launch Time"),
}

LOG_START = EventKind(
    "SparkListenerLogStart",
    "log_start",
    {"spark_version": _string_field("Spark Version")},
)
ENVIRONMENT = EventKind(
    "SparkListenerEnvironmentUpdate",
    "environment",
    {"spark_properties": Field("map<string,string>", ("Spark Properties",))},
)
APP_START = EventKind(
    "SparkListenerApplicationStart",
    "application_start",
    {
        "app_id": _string_field("App ID"),
        "app_name": _string_field("App Name"),
        "app_user": _string_field("User"),
        "start_ms": _long_field("Timestamp"),
    },
)
APP_END = EventKind(
    "SparkListenerApplicationEnd",
    "application_end",
    {"end_ms": _long_field("Timestamp")},
)
EXECUTOR_ADDED = EventKind(
    "SparkListenerExecutorAdded",
    "executor_added",
    {
        "executor_id": _string_field("Executor ID"),
        "host": _string_field("Executor Info", "Host"),
        "cores": _int_field("Executor Info", "Total Cores"),
        "start_ms": _long_field("Timestamp"),
    },
    ids=("executor_id",),
)
EXECUTOR_REMOVED = EventKind(
    "SparkListenerExecutorRemoved",
    "executor_removed",
    {
        "executor_id": _string_field("Executor ID"),
        "reason": _string_field("Removed Reason"),
        "end_ms": _long_field("Timestamp"),
    },
    ids=("executor_id",),
)
JOB_START = EventKind(
    "SparkListenerJobStart",
    "job_start",
    {
        "job_id": _long_field("Job ID"),
        "description": _string_field("Properties", "spark.job.description"),
        "execution_id": Field(
            "bigint", ("Properties", "spark.sql.execution.id"), logged_as_text=True
        ),
        "stage_ids": Field("array<bigint>", ("Stage IDs",)),
        "stage_infos": Field(
            "array<struct<`Stage ID`:bigint,`Parent IDs`:array<bigint>>>",
            ("Stage Infos",),
        ),
        "start_ms": _long_field("Submission Time"),
    },
    ids=("job_id",),
)
JOB_END = EventKind(
    "SparkListenerJobEnd",
    "job_end",
    {
        "job_id": _long_field("Job ID"),
        "job_result": _string_field("Job Result", "Result"),
        "error": _string_field("Job Result", "Exception", "Message"),
        "end_ms": _long_field("Completion Time"),
    },
    ids=("job_id",),
)
STAGE_SUBMITTED = EventKind(
    "SparkListenerStageSubmitted",
    "stage_submitted",
    _STAGE_FIELDS,
    ids=("stage_id", "stage_attempt"),
)
STAGE_COMPLETED = EventKind(
    "SparkListenerStageCompleted",
    "stage_completed",
    {
        **_STAGE_FIELDS,
        "end_ms": _long_field("Stage Info", "Completion Time"),
        "error": _string_field("Stage Info", "Failure Reason"),
    },
    ids=("stage_id", "stage_attempt"),
)
TASK_START = EventKind(
    "SparkListenerTaskStart", "task_start", _TASK_FIELDS, ids=("task_id",)
)
TASK_END = EventKind(
    "SparkListenerTaskEnd",
    "task_end",
    {
        **_TASK_FIELDS,
        "end_ms": _long_field("Task Info", "Finish Time"),
        "task_type": _string_field("Task Type"),
        "reason": _string_field("Task End Reason", "Reason"),
        "error_class": _string_field("Task End Reason", "Class Name"),
        "error": _string_field("Task End Reason", "Description"),
        "accumulables": Field(
            "array<struct<ID:bigint,Update:string>>", ("Task Info", "Accumulables")
        ),
        "run_ms": _long_field("Task Metrics", "Executor Run Time"),
        "gc_ms": _long_field("Task Metrics", "JVM GC Time"),
        "peak_memory": _long_field("Task Metrics", "Peak Execution Memory"),
        "spilled_bytes": _long_field("Task Metrics", "Disk Bytes Spilled"),
        "input_bytes": _long_field("Task Metrics", "Input Metrics", "Bytes Read"),
        "input_records": _long_field("Task Metrics", "Input Metrics", "Records Read"),
        "remote_bytes": _long_field(
            "Task Metrics", "Shuffle Read Metrics", "Remote Bytes Read"
        ),
        "local_bytes": _long_field(
            "Task Metrics", "Shuffle Read Metrics", "Local Bytes Read"
        ),
        "shuffle_write_bytes": _long_field(
            "Task Metrics", "Shuffle Write Metrics", "Shuffle Bytes Written"
        ),
    },
    ids=("task_id",),
)
SQL_START = EventKind(
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "sql_start",
    {
        "execution_id": _long_field("executionId"),
        "description": _string_field("description"),
        "details": _string_field("details"),
        "plan_text": _string_field("physicalPlanDescription"),
        "plan_json": _string_field("sparkPlanInfo"),
        "plan_layers": Field("array<string>", ()),
        "start_ms": _long_field("time"),
    },
    ids=("execution_id",),
)
SQL_END = EventKind(
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd",
    "sql_end",
    {
        "execution_id": _long_field("executionId"),
        "error": _string_field("errorMessage"),
        "end_ms": _long_field("time"),
    },
    ids=("execution_id",),
)
PLAN_UPDATE = EventKind(
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
    "plan_update",
    SQL_START.only("plan_text", "plan_json", "plan_layers").fields,
    ids=("execution_id",),
)
SQL_METRIC_UPDATES = EventKind(
    "org.apache.spark.sql.execution.ui.SparkListenerDriverAccumUpdates",
    "sql_metric_updates",
    {
        "execution_id": _long_field("executionId"),
        "updates": Field("array<array<bigint>>", ("accumUpdates",)),
    },
)
_BLOCK_MANAGER_FIELDS = {
    "executor_id": _string_field("Block Manager ID", "Executor ID"),
    "host": _string_field("Block Manager ID", "Host"),
    "at_ms": _long_field("Timestamp"),
}
BLOCK_MANAGER_ADDED = EventKind(
    "SparkListenerBlockManagerAdded",
    "block_manager_added",
    _BLOCK_MANAGER_FIELDS | {"memory_bytes": _long_field("Maximum Memory")},
)
BLOCK_MANAGER_REMOVED = EventKind(
    "SparkListenerBlockManagerRemoved", "block_manager_removed", _BLOCK_MANAGER_FIELDS
)
STREAM_PROGRESS = EventKind(
    "org.apache.spark.sql.streaming.StreamingQueryListener$QueryProgressEvent",
    "stream_progress",
    {
        "query_id": _string_field("progress", "id"),
        "run_id": _string_field("progress", "runId"),
        "batch_id": _long_field("progress", "batchId"),
        "query_name": _string_field("progress", "name"),
        "triggered_at": _string_field("progress", "timestamp"),
        "batch_ms": _long_field("progress", "batchDuration"),
        "sources": Field("array<struct<numInputRows:bigint>>", ("progress", "sources")),
        "operators": Field(
            "array<struct<numRowsTotal:bigint,numRowsDroppedByWatermark:bigint>>",
            ("progress", "stateOperators"),
        ),
    },
    ids=("query_id", "run_id", "batch_id"),
)

COMMON_KINDS = (
    LOG_START,
    ENVIRONMENT,
    APP_START,
    APP_END,
    EXECUTOR_ADDED,
    EXECUTOR_REMOVED,
    JOB_START,
    JOB_END,
    STAGE_SUBMITTED,
    STAGE_COMPLETED,
    TASK_START,
    TASK_END,
    SQL_START,
    SQL_END,
    PLAN_UPDATE,
    SQL_METRIC_UPDATES,
    BLOCK_MANAGER_ADDED,
    BLOCK_MANAGER_REMOVED,
    STREAM_PROGRESS,
)

# Values that Spark logs for a task's `Reason` and a job's `Result`.
TASK_SUCCESS = "Success"
JOB_SUCCEEDED = "JobSucceeded"
JOB_FAILED = "JobFailed"
