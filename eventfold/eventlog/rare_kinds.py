"""Definitions of the remaining Spark event kinds, which no report uses. Related kinds share a table.

Names and paths follow Spark's event log format. A field is null for kinds in the family that lack it.
"""

from __future__ import annotations

from collections.abc import Iterable

from eventfold.eventlog.kinds import COMMON_KINDS, EventKind, Field

_SCHEDULER_PREFIX = "org.apache.spark.scheduler.SparkListener"
_CONNECT_PREFIX = "org.apache.spark.sql.connect.service.SparkListenerConnect"
_THRIFT_PREFIX = "org.apache.spark.sql.hive.thriftserver.ui.SparkListenerThriftServer"
_CATALOG_CHANGES = {
    "Database": ("Create", "Alter", "Drop"),
    "Table": ("Create", "Alter", "Rename", "Drop"),
    "Function": ("Create", "Alter", "Rename", "Drop"),
}
_TASK_UPDATES_SCHEMA = "array<struct<`Task ID`:bigint,`Accumulator Updates`:array<struct<ID:bigint,Update:string>>>>"
_STAGE_PEAKS_SCHEMA = "array<struct<`Stage ID`:bigint,`Stage Attempt ID`:int,`Executor Metrics`:map<string,bigint>>>"


def _build_kind_family(
    table: str, event_names: Iterable[str], **fields: tuple[str, ...]
) -> list[EventKind]:
    """Build event kinds that share a table and fields. Each field is a `(data_type, *path)` tuple."""
    shared_fields = {
        name: Field(data_type, tuple(path))
        for name, (data_type, *path) in fields.items()
    }
    return [EventKind(name, table, shared_fields) for name in event_names]


RARE_KINDS = (
    *_build_kind_family(
        "task_getting_result",
        ["SparkListenerTaskGettingResult"],
        task_id=("bigint", "Task Info", "Task ID"),
        executor_id=("string", "Task Info", "Executor ID"),
        at_ms=("bigint", "Task Info", "Getting Result Time"),
    ),
    *_build_kind_family(
        "rdd_unpersisted", ["SparkListenerUnpersistRDD"], rdd_id=("bigint", "RDD ID")
    ),
    *_build_kind_family(
        "block_updated",
        ["SparkListenerBlockUpdated"],
        block_id=("string", "Block Updated Info", "Block ID"),
        executor_id=("string", "Block Updated Info", "Block Manager ID", "Executor ID"),
        replication=("int", "Block Updated Info", "Storage Level", "Replication"),
        memory_bytes=("bigint", "Block Updated Info", "Memory Size"),
        disk_bytes=("bigint", "Block Updated Info", "Disk Size"),
    ),
    *_build_kind_family(
        "executor_heartbeat",
        ["SparkListenerExecutorMetricsUpdate"],
        executor_id=("string", "Executor ID"),
        task_updates=(_TASK_UPDATES_SCHEMA, "Metrics Updated"),
        stage_peaks=(_STAGE_PEAKS_SCHEMA, "Executor Metrics Updated"),
    ),
    *_build_kind_family(
        "stage_executor_metrics",
        ["SparkListenerStageExecutorMetrics"],
        executor_id=("string", "Executor ID"),
        stage_id=("bigint", "Stage ID"),
        stage_attempt=("int", "Stage Attempt ID"),
        peaks=("map<string,bigint>", "Executor Metrics"),
    ),
    *_build_kind_family(
        "resource_profile",
        ["SparkListenerResourceProfileAdded"],
        profile_id=("int", "Resource Profile Id"),
        per_executor=(
            "map<string,struct<Amount:bigint>>",
            "Executor Resource Requests",
        ),
        per_task=("map<string,struct<Amount:double>>", "Task Resource Requests"),
    ),
    *_build_kind_family(
        "exclusion",
        (
            f"{_SCHEDULER_PREFIX}{resource}{change}"
            for resource in ("Executor", "Node")
            for action in ("Excluded", "Blacklisted")
            for change in (action, f"{action}ForStage", f"Un{action.lower()}")
        ),
        executor_id=("string", "executorId"),
        host=("string", "hostId"),
        task_failures=("int", "taskFailures"),
        executor_failures=("int", "executorFailures"),
        stage_id=("bigint", "stageId"),
        stage_attempt=("int", "stageAttemptId"),
        at_ms=("bigint", "time"),
    ),
    *_build_kind_family(
        "stage_scheduling",
        (
            _SCHEDULER_PREFIX + name
            for name in (
                "SpeculativeTaskSubmitted",
                "UnschedulableTaskSetAdded",
                "UnschedulableTaskSetRemoved",
            )
        ),
        stage_id=("bigint", "stageId"),
        stage_attempt=("int", "stageAttemptId"),
    ),
    *_build_kind_family(
        "process_added",
        [f"{_SCHEDULER_PREFIX}MiscellaneousProcessAdded"],
        process_id=("string", "processId"),
        address=("string", "info", "hostPort"),
        cores=("int", "info", "cores"),
        at_ms=("bigint", "time"),
    ),
    *_build_kind_family(
        "sql_metrics_added",
        ["org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveSQLMetricUpdates"],
        execution_id=("bigint", "executionId"),
        metrics=(
            "array<struct<name:string,accumulatorId:bigint,metricType:string>>",
            "sqlPlanMetrics",
        ),
    ),
    *_build_kind_family(
        "stream_lifecycle",
        (
            f"org.apache.spark.sql.streaming.StreamingQueryListener$Query{state}Event"
            for state in ("Started", "Idle", "Terminated")
        ),
        query_id=("string", "id"),
        run_id=("string", "runId"),
        query_name=("string", "name"),
        reported_at=("string", "timestamp"),
        error=("string", "exception"),
    ),
    *_build_kind_family(
        "catalog_change",
        (
            f"org.apache.spark.sql.catalyst.catalog.{action}{object_type}{phase}Event"
            for object_type, actions in _CATALOG_CHANGES.items()
            for action in actions
            for phase in ("Pre", "")
        ),
        database=("string", "database"),
        name=("string", "name"),
        new_name=("string", "newName"),
        altered=("string", "kind"),
    ),
    *_build_kind_family(
        "connect_service",
        (f"{_CONNECT_PREFIX}Service{state}" for state in ("Started", "End")),
        host=("string", "hostAddress"),
        port=("int", "bindingPort"),
        at_ms=("bigint", "eventTime"),
    ),
    *_build_kind_family(
        "connect_session",
        (f"{_CONNECT_PREFIX}Session{state}" for state in ("Started", "Closed")),
        session_id=("string", "sessionId"),
        user_id=("string", "userId"),
        at_ms=("bigint", "eventTime"),
    ),
    *_build_kind_family(
        "connect_operation",
        (
            f"{_CONNECT_PREFIX}Operation{state}"
            for state in (
                "Started",
                "Analyzed",
                "ReadyForExecution",
                "Canceled",
                "Failed",
                "Finished",
                "Closed",
            )
        ),
        operation_id=("string", "operationId"),
        session_id=("string", "sessionId"),
        user_id=("string", "userId"),
        user_name=("string", "userName"),
        statement=("string", "statementText"),
        produced_rows=("bigint", "producedRowCount"),
        error=("string", "errorMessage"),
        at_ms=("bigint", "eventTime"),
    ),
    *_build_kind_family(
        "thrift_session",
        (f"{_THRIFT_PREFIX}Session{state}" for state in ("Created", "Closed")),
        session_id=("string", "sessionId"),
        user_name=("string", "userName"),
        client=("string", "ip"),
        start_ms=("bigint", "startTime"),
        end_ms=("bigint", "finishTime"),
    ),
    *_build_kind_family(
        "thrift_operation",
        (
            f"{_THRIFT_PREFIX}Operation{state}"
            for state in (
                "Start",
                "Parsed",
                "Canceled",
                "Timeout",
                "Error",
                "Finish",
                "Closed",
            )
        ),
        operation_id=("string", "id"),
        session_id=("string", "sessionId"),
        statement=("string", "statement"),
        plan_text=("string", "executionPlan"),
        error=("string", "errorMsg"),
        start_ms=("bigint", "startTime"),
        end_ms=("bigint", "finishTime"),
        closed_ms=("bigint", "closeTime"),
    ),
)

SPARK_KINDS = (*COMMON_KINDS, *RARE_KINDS)
