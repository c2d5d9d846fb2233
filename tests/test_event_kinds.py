"""Tests for decoding all event kinds, extracting final plans and detecting setting changes. Log lines are synthetic."""

from __future__ import annotations

import json
import re
import zipfile
import zlib
from functools import reduce
from pathlib import Path

import pyspark

from eventfold.eventlog import graphs, settings
from eventfold.eventlog.kinds import (
    APP_START,
    ENVIRONMENT,
    PLAN_UPDATE,
    SQL_METRIC_UPDATES,
    SQL_START,
    TASK_END,
)
from eventfold.eventlog.rare_kinds import RARE_KINDS, SPARK_KINDS
from eventfold.eventlog.sections import (
    decode_all_kinds,
    summarize_event_kinds,
    select_typed_table,
)
from eventfold.plans.eventlogs import eventlog_all_kinds
from eventfold.sources.schemas import LOG_LINE_SCHEMA
from tests.comparison import connect_duckdb
from tests.rows import make_df, collect_rows, collect_sorted_rows


def _make_log_lines(spark, **logs: list[str]):
    rows = [
        (log_dir, "eventlog", line_no, line)
        for log_dir, lines in logs.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return make_df(spark, LOG_LINE_SCHEMA, rows)


def _event_json(kind, fields: dict) -> str:
    return json.dumps({"Event": kind.name} | fields)


def test_event_kinds_cover_all_listener_events_in_installed_spark():
    class_names = {
        class_match[1]
        for jar in Path(pyspark.__file__).parent.glob("jars/spark-*.jar")
        for name in zipfile.ZipFile(jar).namelist()
        if (
            class_match := re.search(
                r"/(SparkListener[A-Z]\w+|StreamingQueryListener\$Query\w+Event)\.class$",
                name,
            )
        )
    }
    missing = class_names - {kind.name.rpartition(".")[2] for kind in SPARK_KINDS}
    assert missing == {
        "SparkListenerBus",
        "SparkListenerEvent",
        "SparkListenerInterface",
    }


def test_decodes_events_serialized_by_spark(spark, folder):
    spark_pkg = spark._jvm.org.apache.spark
    block_manager_id = spark_pkg.storage.BlockManagerId.apply(
        "7", "node", 1, spark._jvm.scala.Option.empty()
    )
    block_info = spark_pkg.storage.BlockUpdatedInfo(
        block_manager_id,
        spark_pkg.storage.RDDBlockId(3, 1),
        spark_pkg.storage.StorageLevel.NONE(),
        5,
        6,
    )
    profile = spark._jsc.sc().resourceProfileManager().defaultResourceProfile()
    events = [
        spark_pkg.scheduler.SparkListenerUnpersistRDD(3),
        spark_pkg.scheduler.SparkListenerBlockUpdated(block_info),
        spark_pkg.scheduler.SparkListenerNodeExcludedForStage(10, "node", 2, 4, 0),
        spark_pkg.scheduler.SparkListenerExecutorUnexcluded(11, "7"),
        spark_pkg.scheduler.SparkListenerUnschedulableTaskSetAdded(4, 1),
        spark_pkg.scheduler.SparkListenerResourceProfileAdded(profile),
        spark_pkg.sql.catalyst.catalog.RenameTableEvent("sales", "old", "new"),
    ]
    json_lines = [
        spark_pkg.util.JsonProtocol.sparkEventToJsonString(event) for event in events
    ]
    unrecognized_lines = [
        "{cut",
        '{"Event":"com.example.Foreign"}',
        '{"Event":"org.apache.spark.FromTheFuture"}',
    ]
    decoded_df = decode_all_kinds(
        _make_log_lines(spark, a=[*unrecognized_lines, *json_lines]), folder
    )
    assert collect_rows(
        select_typed_table(decoded_df, "rdd_unpersisted"), "rdd_id"
    ) == [(3,)]
    blocks_df = select_typed_table(decoded_df, "block_updated")
    assert collect_rows(blocks_df, "block_id", "executor_id", "disk_bytes") == [
        ("rdd_3_1", "7", 6)
    ]
    assert collect_sorted_rows(
        select_typed_table(decoded_df, "exclusion"),
        "at_ms",
        "host",
        "executor_id",
        "stage_id",
    ) == [
        (10, "node", None, 4),
        (11, None, "7", None),
    ]
    assert collect_rows(
        select_typed_table(decoded_df, "stage_scheduling"), "stage_id", "stage_attempt"
    ) == [(4, 1)]
    assert collect_rows(
        select_typed_table(decoded_df, "resource_profile"), "per_task.cpus.Amount"
    ) == [(1.0,)]
    assert collect_rows(
        select_typed_table(decoded_df, "catalog_change"), "database", "name", "new_name"
    ) == [("sales", "old", "new")]
    assert collect_sorted_rows(
        summarize_event_kinds(decoded_df).filter("section IN ('quarantine', 'other')"),
        "section",
        "event_kind",
    ) == [
        ("other", "org.apache.spark.FromTheFuture"),
        ("quarantine", None),
        ("quarantine", "com.example.Foreign"),
    ]


def _make_spark_instance(spark, class_name: str):
    """Instantiate a Spark JVM class via reflection, with a distinct dummy value for each constructor argument."""
    jvm = spark._jvm
    python_utils = jvm.org.apache.spark.api.python.PythonUtils

    def make_argument(name: str, java_type: str):
        name_hash = zlib.crc32(name.encode()) % 10_000 + 1
        raw_type, _, type_arg = java_type.removesuffix(">").partition("<")
        match raw_type.rpartition(".")[2]:
            case "int" | "long" | "Object":
                return name_hash
            case "String":
                return f"some {name}"
            case "UUID":
                return jvm.java.util.UUID(0, name_hash)
            case "Option":
                return jvm.scala.Some(make_argument(name, type_arg))
            case "Seq" | "List":
                return python_utils.toSeq([make_argument(name, type_arg)]).toList()
            case "Set":
                return python_utils.toSeq([]).toSet()
            case "Map":
                return python_utils.toScalaMap({})
        return _make_spark_instance(spark, raw_type)

    constructors = jvm.org.apache.spark.util.Utils.classForName(
        class_name, True, False
    ).getConstructors()
    parameters = max(
        constructors, key=lambda constructor: constructor.getParameterCount()
    ).getParameters()
    declarations = (
        parameter.toString().removeprefix("final ").rpartition(" ")
        for parameter in parameters
    )
    return getattr(jvm, class_name)(
        *(make_argument(name, java_type) for java_type, _, name in declarations)
    )


def _make_events_with_metrics(spark) -> list:
    spark_pkg = spark._jvm.org.apache.spark
    python_utils = spark._jvm.org.apache.spark.api.python.PythonUtils
    task_info = spark_pkg.scheduler.TaskInfo(
        5, 0, 0, 0, 100, "7", "node", spark_pkg.scheduler.TaskLocality.ANY(), False
    )
    task_info.markGettingResult(120)
    peak_metrics = spark_pkg.executor.ExecutorMetrics(
        python_utils.toScalaMap({"JVMHeapMemory": 2**33})
    )
    scala_some = spark._jvm.scala.Some
    scala_none = spark._jvm.scala.Option.empty()
    update = spark_pkg.scheduler.AccumulableInfo(
        9, scala_some("rows"), scala_some(42), scala_none, False, False, scala_none
    )
    updates = python_utils.toSeq(
        [spark._jvm.scala.Tuple4(2**32, 4, 1, python_utils.toSeq([update]))]
    )
    metrics_by_stage = python_utils.toScalaMap(
        {spark._jvm.scala.Tuple2(4, 1): peak_metrics}
    )
    return [
        spark_pkg.scheduler.SparkListenerTaskGettingResult(task_info),
        spark_pkg.scheduler.SparkListenerStageExecutorMetrics("7", 4, 1, peak_metrics),
        spark_pkg.scheduler.SparkListenerExecutorMetricsUpdate(
            "7", updates, metrics_by_stage
        ),
    ]


def test_decodes_metrics_serialized_by_spark(spark, folder):
    json_lines = map(
        spark._jvm.org.apache.spark.util.JsonProtocol.sparkEventToJsonString,
        _make_events_with_metrics(spark),
    )
    decoded_df = decode_all_kinds(_make_log_lines(spark, a=list(json_lines)), folder)
    assert collect_rows(
        select_typed_table(decoded_df, "task_getting_result"),
        "task_id",
        "executor_id",
        "at_ms",
    ) == [(5, "7", 120)]
    stages_df = select_typed_table(decoded_df, "stage_executor_metrics")
    assert collect_rows(
        stages_df, "executor_id", "stage_id", "stage_attempt", "peaks.JVMHeapMemory"
    ) == [("7", 4, 1, 2**33)]
    ((executor_id, task_updates, (stage,)),) = collect_rows(
        select_typed_table(decoded_df, "executor_heartbeat"),
        "executor_id",
        "task_updates",
        "stage_peaks",
    )
    assert (executor_id, task_updates) == (
        "7",
        [{"Task ID": 2**32, "Accumulator Updates": [{"ID": 9, "Update": "42"}]}],
    )
    assert (stage["Stage ID"], stage["Stage Attempt ID"]) == (4, 1)
    assert ("JVMHeapMemory", 2**33) in stage["Executor Metrics"]


def test_all_fields_of_fully_qualified_kinds_are_populated_from_spark_events(
    spark, folder
):
    kinds = [kind for kind in RARE_KINDS if "." in kind.name]
    serialize = spark._jvm.org.apache.spark.util.JsonProtocol.sparkEventToJsonString
    json_lines = [serialize(_make_spark_instance(spark, kind.name)) for kind in kinds]
    decoded_rows = (
        decode_all_kinds(_make_log_lines(spark, a=json_lines), folder)
        .orderBy("line_no")
        .toArrow()
        .to_pylist()
    )
    covered_fields = set()
    for kind, line, row in zip(kinds, json_lines, decoded_rows, strict=True):
        assert (row["event_kind"], row["section"]) == (kind.name, kind.table)
        for name, field in kind.fields.items():
            expected = reduce(
                lambda parent, key: parent and parent.get(key),
                field.path,
                json.loads(line),
            )
            assert row[kind.table][name] == expected, (kind.name, name)
        non_null_fields = {
            (kind.table, name)
            for name, value in row[kind.table].items()
            if value is not None
        }
        assert non_null_fields, kind.name
        covered_fields |= non_null_fields
    assert covered_fields == {
        (kind.table, name) for kind in kinds for name in kind.fields
    }


def test_each_log_line_is_assigned_to_exactly_one_section(spark, data_dir):
    summary = collect_rows(
        eventlog_all_kinds(spark, data_dir), "event_kind", "section", "lines"
    )
    table_by_kind = {kind.name: kind.table for kind in SPARK_KINDS}
    assert all(
        section == table_by_kind.get(kind, "quarantine") for kind, section, _ in summary
    )
    count_query = connect_duckdb(data_dir).sql(
        "SELECT count(*) FROM eventlog_lines WHERE starts_with(file_name, 'eventlog')"
    )
    assert [(sum(line_count for *_, line_count in summary),)] == count_query.fetchall()


def test_final_plan_sums_task_metrics_and_latest_driver_updates(spark):
    def make_plan_event(
        kind, execution_id: int, node_name: str, *accumulator_ids: int | None
    ) -> str:
        metrics = [
            {"name": f"m{accumulator_id}", "accumulatorId": accumulator_id}
            for accumulator_id in accumulator_ids
        ]
        root = {
            "nodeName": node_name,
            "metrics": metrics,
            "children": [{"nodeName": "Scan"}],
        }
        return _event_json(kind, {"executionId": execution_id, "sparkPlanInfo": root})

    def make_task_end(task_id: int, reason: str, update: str) -> str:
        task_info = {
            "Task ID": task_id,
            "Accumulables": [{"ID": 1, "Update": update}, {"ID": 2, "Update": "1"}],
        }
        return _event_json(
            TASK_END, {"Task Info": task_info, "Task End Reason": {"Reason": reason}}
        )

    def make_driver_update(execution_id: int, *accumulator_updates: list[int]) -> str:
        return _event_json(
            SQL_METRIC_UPDATES,
            {"executionId": execution_id, "accumUpdates": accumulator_updates},
        )

    plan_events = [
        make_plan_event(PLAN_UPDATE, 0, "Early"),
        make_plan_event(PLAN_UPDATE, 0, "Final", 4, 3, 2, 1, None),
    ]
    plan_events += [
        make_plan_event(SQL_START, 0, "Planned"),
        make_plan_event(SQL_START, 1, "Static", 1, 3),
    ]
    task_events = [
        make_task_end(0, "Success", "10"),
        make_task_end(1, "Success", "word"),
        make_task_end(2, "Success", "5"),
        make_task_end(2, "Resubmitted", "5"),
    ]
    driver_updates = [
        make_driver_update(0, [1, 100], [3, 9]),
        make_driver_update(0, [1, 300], [1, 200]),
    ]
    result_df = graphs.extract_final_plans(
        _make_log_lines(
            spark,
            a=[*plan_events, *task_events, *driver_updates],
            b=[make_task_end(0, "Success", "7")],
        )
    )
    assert collect_sorted_rows(
        result_df, "execution_id", "node_path", "adapted", "node_name", "metrics.total"
    ) == [
        (0, "0", True, "Final", [None, 9, 2, 210, None]),
        (0, "0.0", True, "Scan", []),
        (1, "0", False, "Static", [10, None]),
        (1, "0.0", False, "Scan", []),
    ]


def test_settings_are_compared_with_previous_run(spark):
    def make_run_events(start_ms: int, properties: dict | None) -> list[str]:
        start_event = _event_json(
            APP_START, {"App Name": "nightly", "Timestamp": start_ms}
        )
        return [start_event, _event_json(ENVIRONMENT, {"Spark Properties": properties})]

    lines_df = _make_log_lines(
        spark,
        a=make_run_events(0, {"memory": "8g", "same": "1", "unset": None}),
        b=make_run_events(0, {"memory": "8G", "same": "1", "a.`b`": ""}),
        no_environment=make_run_events(1, {})[:1],
        c=make_run_events(10**9, None),
    )
    changes_df = settings.detect_setting_changes(
        settings.extract_application_settings(lines_df)
    )
    assert collect_sorted_rows(
        changes_df, "log_dir", "setting", "previous_log_dir", "old_value", "new_value"
    ) == [
        ("b", "a.`b`", "a", None, ""),
        ("b", "memory", "a", "8g", "8G"),
        ("c", "a.`b`", "b", "", None),
        ("c", "memory", "b", "8G", None),
        ("c", "same", "b", "1", None),
    ]
