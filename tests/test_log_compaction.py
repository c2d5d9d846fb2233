"""Tests for log compaction and stage states with unfinished and failed work, using synthetic events."""

from __future__ import annotations

import json

from pyspark.sql.functions import col, lit, spark_partition_id

from eventfold.eventlog import kinds
from eventfold.eventlog.compaction import compact_log_folders
from eventfold.eventlog.stage_states import compute_stage_states
from eventfold.eventlog.tasks import join_stage_attempts
from eventfold.session import session_settings
from eventfold.sources.log_folders import scan_log_folders
from eventfold.sources.schemas import LOG_LINE_SCHEMA
from tests.rows import make_df, collect_rows, collect_sorted_rows


def _event_json(kind: kinds.EventKind, fields: dict) -> str:
    return json.dumps({"Event": kind.name} | fields)


def _job_start_json(
    job_id: int | None, stage_ids: list, execution_id: int | None = None
) -> str:
    properties = (
        {} if execution_id is None else {"spark.sql.execution.id": str(execution_id)}
    )
    return _event_json(
        kinds.JOB_START,
        {"Job ID": job_id, "Stage IDs": stage_ids, "Properties": properties},
    )


def _end(job_id: int, result: str = "JobSucceeded") -> str:
    return _event_json(
        kinds.JOB_END, {"Job ID": job_id, "Job Result": {"Result": result}}
    )


def _stage_event_json(
    kind: kinds.EventKind,
    stage_id: int,
    attempt: int = 0,
    tasks: int | None = None,
    failure: str | None = None,
):
    info = {
        "Stage ID": stage_id,
        "Stage Attempt ID": attempt,
        "Number of Tasks": tasks,
        "Failure Reason": failure,
    }
    return _event_json(kind, {"Stage Info": info})


def _task_event_json(
    task_id: int, stage_id: int | None, index: int = 0, reason: str | None = None
) -> str:
    fields = {
        "Stage ID": stage_id,
        "Stage Attempt ID": 0,
        "Task Info": {"Task ID": task_id, "Index": index},
    }
    return _event_json(
        kinds.TASK_END if reason else kinds.TASK_START,
        fields | {"Task End Reason": {"Reason": reason}},
    )


def _sql_event_json(execution_id: int, error: str | None = None) -> str:
    kind = kinds.SQL_START if error is None else kinds.SQL_END
    return _event_json(kind, {"executionId": execution_id, "errorMessage": error})


def test_compaction_drops_completed_work_and_is_idempotent(spark, tmp_path, folder):
    dropped = [
        _sql_event_json(0),
        _job_start_json(0, [9]),
        _job_start_json(0, [0, 1, None], 0),
        _task_event_json(0, 0),
        _task_event_json(0, 0, reason="Success"),
    ]
    dropped += [
        _stage_event_json(kinds.STAGE_COMPLETED, 0, 3, failure="lost"),
        _end(0, "JobFailed"),
        _end(0),
        _sql_event_json(0, ""),
    ]
    dropped += [
        _job_start_json(3, [], 2),
        _end(3),
        _job_start_json(4, [], 3),
        _end(4),
        _end(5),
    ]
    retained = [
        _sql_event_json(1),
        _job_start_json(1, [1], 1),
        _task_event_json(1, 1),
        _end(1),
        _end(1, "JobFailed"),
        _sql_event_json(1, ""),
        _job_start_json(2, [2]),
    ]
    retained += [
        _sql_event_json(2),
        _sql_event_json(3, ""),
        _sql_event_json(3, "failed"),
        _sql_event_json(4, ""),
        _task_event_json(2, 9),
        _task_event_json(3, None),
        _job_start_json(None, [0]),
    ]
    retained += ['{"Event": "com.example.Süd", "Job ID": 0} \r'] * 2
    files = {
        "a/eventlog-1": [*dropped, "{", *retained[:5]],
        "a/eventlog": ["", *retained[5:]],
        "_b/c/eventlog": dropped,
    }
    for name, lines in files.items():
        (tmp_path / "logs" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "logs" / name).write_bytes("\n".join(lines).encode())

    first_pass = compact_log_folders(
        spark, str(tmp_path / "logs"), f"{folder}/once", folder, lines_per_file=3
    )
    assert collect_sorted_rows(first_pass.report) == [
        ("_b/c", 0, len(dropped), 0, 0),
        ("a", len(retained), len(dropped), 2, 0),
    ]
    assert collect_sorted_rows(first_pass.quarantine) == [
        ("a", "eventlog", 1, ""),
        ("a", "eventlog-1", len(dropped) + 1, "{"),
    ]
    assert all(
        (tmp_path / "logs" / name).read_bytes() == "\n".join(lines).encode()
        for name, lines in files.items()
    )

    second_pass = compact_log_folders(
        spark, f"{folder}/once", f"{folder}/twice", folder
    )
    assert collect_rows(second_pass.report) == [("a", len(retained), 0, 0, 0)]
    compacted_df = scan_log_folders(
        spark, f"{folder}/twice", f"{folder}/copy", line_end="\n"
    ).lines
    assert collect_sorted_rows(compacted_df, "seq_no", "line") == list(
        enumerate(retained, 1)
    )


def test_compute_stage_states_covers_every_state(spark):
    events = [
        _job_start_json(1, [0, 1, 1, 3]),
        _end(1),
        _job_start_json(0, [0, 2, 4]),
        _job_start_json(7, [4]),
        _end(7),
    ]
    events += [
        _stage_event_json(kinds.STAGE_SUBMITTED, 0, tasks=3),
        _stage_event_json(kinds.STAGE_COMPLETED, 0, failure="lost"),
    ]
    events += [
        _stage_event_json(kinds.STAGE_SUBMITTED, 0, 1, tasks=3),
        _stage_event_json(kinds.STAGE_COMPLETED, 0, 1, tasks=1),
    ]
    events += [
        _task_event_json(0, 2),
        _task_event_json(1, 2),
        _task_event_json(1, 2, 5, "Success"),
        _task_event_json(2, 2, 5, "Success"),
        _task_event_json(9, None),
    ]
    events += [
        _task_event_json(3, 2, 6, "Success"),
        _task_event_json(3, 2, 6, "Resubmitted"),
        _task_event_json(4, 8),
        _task_event_json(4, None, reason="Success"),
    ]
    lines = make_df(
        spark,
        LOG_LINE_SCHEMA,
        [
            ("a", "eventlog", line_no, line)
            for line_no, line in enumerate([*events, "{"], 1)
        ],
    )
    assert collect_sorted_rows(compute_stage_states(lines).drop("log_dir")) == [
        (0, 0, "failed", "lost", [0, 1], 3, 0, 0),
        (0, 1, "complete", None, [0, 1], 1, 0, 0),
        (1, 0, "skipped", None, [1], None, 0, 0),
        (2, 0, "active", None, [0], None, 1, 1),
        (3, 0, "skipped", None, [1], None, 0, 0),
        (4, 0, "pending", None, [0, 7], None, 0, 0),
        (8, 0, "active", None, [], None, 0, 0),
    ]


def test_join_stage_attempts_spreads_skewed_stage_across_partitions(spark):
    join_keys = {
        "log_dir": lit("a"),
        "stage_id": col("id") * 0,
        "stage_attempt": lit(0),
    }
    task_ends = (
        spark.range(1_000_000).withColumns(join_keys).withColumnRenamed("id", "task_id")
    )
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        joined = join_stage_attempts(task_ends, spark.range(1).withColumns(join_keys))
        partition_sizes = [
            count
            for _, count in collect_rows(joined.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 400_000
