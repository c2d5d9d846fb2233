"""Tests for scanning and replaying event log folders on disk. Log lines are synthetic."""

from __future__ import annotations

import gzip
import json
import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from eventfold.eventlog import applications, graphs, tasks
from eventfold.eventlog.kinds import BLOCK_MANAGER_ADDED, JOB_END, JOB_START, SQL_START
from eventfold.eventlog.replay import ReplayError, replay_folders, read_replayed_events
from eventfold.eventlog.screening import (
    find_malformed_lines,
    report_unknown_events,
    report_unknown_properties,
)
from eventfold.sources.log_folders import scan_log_folders
from eventfold.sources.schemas import LOG_LINE_SCHEMA, TABLE_SCHEMAS
from tests.rows import make_df, collect_rows, collect_sorted_rows

OLDER = "eventlog-2025-03-03--09-00.gz"
NEWER = "eventlog-2025-03-03--10-00"


def _write(root: Path, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        content = "".join(f"{line}\n" for line in lines).encode()
        path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
    return str(root)


def _job_end_json(job_id: int, **extra_fields) -> str:
    return json.dumps({"Event": JOB_END.name, "Job ID": job_id} | extra_fields)


@pytest.fixture
def known(spark):
    return make_df(
        spark,
        TABLE_SCHEMAS["eventlog_kinds"],
        [(JOB_END.name, ["Event", "Job ID"]), ("com.example.Known", ["Event"])],
    )


def test_scan_orders_archives_by_name_and_active_log_last(spark, tmp_path, folder):
    files = {
        "a/eventlog": ["live"],
        f"a/{NEWER}": ["", "süd"],
        f"a/{OLDER}": ["first"],
        "a/notes.txt": ["no"],
    }
    files |= {
        f"b +%/{NEWER}": ["2"],
        f"b +%/{OLDER}": ["1"],
        "c/EventLog.bak": ["no"],
        "d/eventlog": [],
    }
    root = _write(tmp_path / "my logs", files)
    os.mkdir(f"{root}/empty")
    scan = scan_log_folders(spark, root, folder)
    assert collect_sorted_rows(scan.lines) == [
        ("a", 1, OLDER, 1, "first"),
        ("a", 2, NEWER, 1, ""),
        ("a", 3, NEWER, 2, "süd"),
        ("a", 4, "eventlog", 1, "live"),
        ("b +%", 1, OLDER, 1, "1"),
        ("b +%", 2, NEWER, 1, "2"),
    ]
    assert collect_sorted_rows(scan.folders_without_logs) == [("c",), ("empty",)]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, folder):
    root = _write(
        tmp_path / "logs",
        {
            "events_10_app": [str(n) for n in range(3, 5_000)],
            "events_9_app": ["1", "2"],
        },
    )
    lines_df = scan_log_folders(
        spark, root, folder, pattern="events_*", block_bytes=2_000
    ).lines
    assert collect_sorted_rows(lines_df, "log_dir", "seq_no", "line") == [
        (".", n, str(n)) for n in range(1, 5_000)
    ]


def test_replay_parses_once_and_readers_exclude_events_after_malformed_line(
    spark, tmp_path, folder, known, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    files = {
        f"a/{OLDER}": [_job_end_json(1), "{", _job_end_json(2)],
        "a/eventlog": [_job_end_json(3)],
        "b/eventlog": [_job_end_json(4)],
    }
    replay = replay_folders(spark, _write(tmp_path / "logs", files), folder, known)
    assert sum("from_json" in plan for plan in plans) == 1
    assert collect_sorted_rows(replay.quarantine(), "fault", "line") == [
        ("after_stop", _job_end_json(2)),
        ("after_stop", _job_end_json(3)),
        ("malformed", "{"),
    ]
    for events_df in (
        replay.events(JOB_END),
        read_replayed_events(spark, folder, JOB_END),
    ):
        assert collect_sorted_rows(events_df, "log_dir", "job_id") == [
            ("a", 1),
            ("b", 4),
        ]


def test_scan_raises_when_no_log_files_are_found(spark, tmp_path, folder):
    with pytest.raises(FileNotFoundError, match="No file named"):
        scan_log_folders(spark, _write(tmp_path / "logs", {"a/stdout": ["x"]}), folder)
    with pytest.raises(FileNotFoundError, match="No such folder"):
        scan_log_folders(spark, str(tmp_path / "elsewhere"), folder)


def test_replay(spark, tmp_path, folder, known):
    unknown_event = '{"Event": "com.example.Strange"}'
    truncated_line = _job_end_json(9)[:-3]
    files = {
        f"complete/{OLDER}": [
            _job_end_json(1),
            unknown_event,
            unknown_event,
            _job_end_json(2, Zone="a"),
            '{"Event": "com.example.Known"}',
        ],
        "complete/eventlog": [_job_end_json(3), _job_end_json(3)],
        "truncated/eventlog": [_job_end_json(1), truncated_line],
        f"failed/{OLDER}": [_job_end_json(1), truncated_line],
        "failed/eventlog": [_job_end_json(2)],
        "no_logs/stdout": [_job_end_json(1)],
    }
    replay = replay_folders(spark, _write(tmp_path / "logs", files), folder, known)
    assert collect_sorted_rows(replay.summary) == [
        ("complete", "complete", 4, 2, 1, None, None),
        ("failed", "failed", 1, 0, 0, OLDER, 2),
        ("no_logs", "no_logs", 0, 0, 0, None, None),
        ("truncated", "truncated", 1, 0, 0, "eventlog", 2),
    ]
    ordered_df = (
        replay.events(JOB_END).filter("log_dir = 'complete'").orderBy("position")
    )
    assert collect_rows(ordered_df, "file_name", "line_no", "job_id") == [
        (OLDER, 1, 1),
        ("eventlog", 1, 3),
        ("eventlog", 2, 3),
    ]
    assert collect_sorted_rows(replay.quarantine(), "log_dir", "fault", "line") == [
        ("complete", "unknown_event", unknown_event),
        ("complete", "unknown_event", unknown_event),
        ("complete", "unknown_property", _job_end_json(2, Zone="a")),
        ("failed", "after_stop", _job_end_json(2)),
        ("failed", "malformed", truncated_line),
        ("truncated", "malformed", truncated_line),
    ]
    assert collect_sorted_rows(replay.unknown) == [
        ("complete", JOB_END.name, "Zone", 1),
        ("complete", "com.example.Strange", None, 2),
    ]
    with pytest.raises(ReplayError, match="2 folders"):
        replay.raise_for_errors()


def test_lines_with_unknown_events_or_properties_are_quarantined(spark, folder, known):
    json_lines = [_job_end_json(1), '{"Event": "x"}', _job_end_json(1, Zone=None)]
    lines_df = make_df(
        spark,
        LOG_LINE_SCHEMA,
        [
            ("a", "eventlog", line_no, line)
            for line_no, line in enumerate(json_lines, 1)
        ],
    )
    report_unknown_events(lines_df, known, f"{folder}/events")
    report_unknown_properties(lines_df, known, f"{folder}/properties")
    assert collect_rows(spark.read.parquet(f"{folder}/events"), "line") == [
        (json_lines[1],)
    ]
    assert collect_rows(spark.read.parquet(f"{folder}/properties"), "line") == [
        (json_lines[2],)
    ]


def _nested_plan_json(depth: int, leaf: str = '{"nodeName": "Scan ]}\\" ["}') -> str:
    node_template = '{"nodeName": "Project", "metrics": [{"name": "peak memory", "accumulatorId": %d}], "children": ['
    plan = (
        "".join(node_template % level for level in range(depth)) + leaf + "]}" * depth
    )
    return f'{{"Event": "{SQL_START.name}", "sparkPlanInfo": {plan}, "executionId": 0}}'


@pytest.mark.parametrize("depth", [300, 2_000])
def test_handles_deeply_nested_plans_and_long_stage_chains(spark, depth):
    stages = [{"Stage ID": n, "Parent IDs": [n - 1, n - 2]} for n in range(300)]
    updates = [{"ID": n, "Update": "7"} for n in range(depth)]
    task = {
        "Task Info": {"Task ID": 0, "Accumulables": updates},
        "Task End Reason": {"Reason": "Success"},
    }
    json_lines = [
        _nested_plan_json(depth),
        json.dumps({"Event": JOB_START.name, "Job ID": 0, "Stage Infos": stages}),
        json.dumps({"Event": "SparkListenerTaskEnd"} | task),
        _nested_plan_json(depth, leaf='{"nodeName" "Scan"}'),
        _nested_plan_json(depth)[:-900],
    ]
    lines_df = make_df(
        spark,
        LOG_LINE_SCHEMA,
        [
            ("a", "eventlog", line_no, line)
            for line_no, line in enumerate(json_lines, 1)
        ],
    )
    nodes = collect_sorted_rows(
        graphs.extract_plan_nodes(lines_df), "depth", "subtree_nodes"
    )
    assert nodes == [(n, depth + 1 - n) for n in range(depth + 1)]
    assert graphs.summarize_operator_memory(lines_df).count() == depth
    assert collect_sorted_rows(find_malformed_lines(lines_df), "line_no") == [
        (4,),
        (5,),
    ]
    assert collect_rows(graphs.compute_critical_paths(lines_df), "stages", "depth") == [
        (300, 300)
    ]


def test_hidden_folders_are_read_and_corrupt_archive_fails_only_its_log(
    spark, tmp_path, folder
):
    files = {
        f"{name}/{OLDER}": [_job_end_json(n) for n in range(3)]
        for name in ("_a", ".b", "cut", "junk")
    }
    root = _write(tmp_path / "logs", files | {"cut/eventlog": [_job_end_json(9)]})
    archive = Path(root, "cut", OLDER)
    archive.write_bytes(archive.read_bytes()[:-12])
    Path(root, "junk", OLDER).write_bytes(b"not an archive")
    replay = replay_folders(spark, root, folder)
    assert collect_sorted_rows(replay.summary, "log_dir", "outcome", "stop_file") == [
        (".b", "complete", None),
        ("_a", "complete", None),
        ("cut", "failed", OLDER),
        ("junk", "failed", OLDER),
    ]
    assert collect_sorted_rows(
        replay.events(JOB_END).filter("log_dir = '_a' OR job_id = 9"), "job_id"
    ) == [(0,), (1,), (2,)]


_LOGGED_APPLICATION_SCRIPT = """
import sys
from eventfold.session import build_session

spark = build_session("logged", "local[2]", {"spark.eventLog.enabled": "true", "spark.eventLog.dir": sys.argv[1]})
spark.sparkContext.setJobDescription("counting")
spark.range(0, 100, 1, 2).selectExpr("id % 2 AS parity").groupBy("parity").count().collect()
spark.stop()
"""


def test_replays_real_spark_event_log(spark, tmp_path, folder):
    root = tmp_path / "logs"
    root.mkdir()
    env = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
    subprocess.run(
        [sys.executable, "-c", _LOGGED_APPLICATION_SCRIPT, str(root)],
        check=True,
        cwd=tmp_path,
        env=env,
        timeout=300,
    )

    replay = replay_folders(spark, str(root), folder, pattern="events_*")
    assert collect_rows(replay.summary, "outcome") == [("complete",)]
    assert set(collect_rows(replay.events(JOB_START), "description")) == {("counting",)}

    lines_df = scan_log_folders(
        spark, str(root), f"{folder}/again", pattern="events_*"
    ).lines
    assert collect_rows(
        applications.applications(lines_df), "app_name", "jobs", "failed_jobs", "tasks"
    ) == [("logged", 2, 0, 3)]
    assert collect_rows(replay.events(BLOCK_MANAGER_ADDED), "executor_id") == [
        ("driver",)
    ]
    initial_nodes, adaptive_nodes = (
        collect_rows(graphs.extract_plan_nodes(lines_df, adaptive), "node_name")
        for adaptive in (False, True)
    )
    assert ("AQEShuffleRead",) in adaptive_nodes and (
        "AQEShuffleRead",
    ) not in initial_nodes
    assert collect_rows(applications.summarize_sql_executions(lines_df), "outcome") == [
        ("completed",)
    ]
    assert collect_sorted_rows(
        tasks.compute_stage_metrics(lines_df), "tasks", "succeeded"
    ) == [(1, 1), (2, 2)]
    assert ("HashAggregate", 2) in collect_rows(
        graphs.summarize_operator_memory(lines_df), "node_name", "tasks"
    )
