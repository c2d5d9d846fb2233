"""Tests for approximate jobs, validated against exact results, brute-force computation or held-out data."""

from __future__ import annotations

import json
import os
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, timestamp_seconds, when

from eventfold.eventlog.failures import summarize_failure_causes
from eventfold.messages.audit import find_hot_keys
from eventfold.parcels import model
from eventfold.parcels.chances import (
    compute_delivery_probabilities,
    reduce_to_absorbing_states,
)
from eventfold.parcels.entries import explode_valid_entries
from eventfold.plans import (
    eventlogs,
    eventlogs_sql,
    messages,
    messages_sql,
    parcels,
    parcels_sql,
    points,
    points_sql,
)
from eventfold.points.activity import build_daily_sketches, estimate_distinct_parcels
from eventfold.sources.schemas import LOG_LINE_SCHEMA, PARCEL_EVENT_SCHEMA
from eventfold.sources.tables import read_table
from tests.comparison import assert_same_rows, connect_duckdb
from tests.rows import parse_utc, make_df, collect_rows, collect_sorted_rows

ENTRY_SCHEMA = "code string, status string, status_time timestamp"


@pytest.fixture(params=["data_dir", "awkward_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_parcels_per_point(spark, tables):
    exact = {
        point: rest
        for point, *rest in connect_duckdb(tables)
        .sql(points_sql.EXACT_PARCELS_PER_POINT)
        .fetchall()
    }
    estimates = collect_rows(points.approx_parcels_per_mpok(spark, tables))
    assert {point: days for point, days, _ in estimates} == {
        point: days for point, (days, _) in exact.items()
    }
    assert all(
        abs(count - exact[point][1]) <= max(2, 0.05 * exact[point][1])
        for point, _, count in estimates
    )


def test_sketches_have_bounded_size_and_merge_over_a_date_range(spark):
    event_time = timestamp_seconds(col("id") % 3 * 86_400)
    events_df = (
        spark.range(600_000)
        .select(
            (col("id") % 200_000).alias("id"),
            lit(True),
            lit(1).cast("bigint"),
            event_time,
        )
        .toDF(*make_df(spark, PARCEL_EVENT_SCHEMA, []).columns)
    )
    sketches_df = build_daily_sketches(events_df)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 9_000
    [(_, days, estimate)] = collect_rows(
        estimate_distinct_parcels(sketches_df, first_day=date(1970, 1, 2))
    )
    assert (days, estimate) == (2, pytest.approx(200_000, rel=0.05))


def test_hot_keys(spark, tables):
    estimates = {
        (feed, key): count
        for feed, key, count in collect_rows(messages.approx_hot_keys(spark, tables))
    }
    for feed, key, count, total in (
        connect_duckdb(tables).sql(messages_sql.EXACT_KEY_COUNTS).fetchall()
    ):
        estimate = estimates.pop((feed, key), None)
        if estimate is None:
            assert count < 0.01 * total
        else:
            assert count >= 0.005 * total and abs(estimate - count) <= 0.005 * total
    assert not estimates


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    key = (
        when(bucket < 333, "third")
        .when(bucket < 343, "one percent")
        .when(bucket < 347, "less")
        .otherwise(col("id").cast("string"))
    )
    estimates = dict(
        collect_rows(
            find_hot_keys({"feed": spark.range(0, 1_000_000, 1, 4).select(key)}),
            "hot_key",
            "estimated_rows",
        )
    )
    assert estimates == {
        "third": pytest.approx(333_000, abs=5_000),
        "one percent": pytest.approx(10_000, abs=5_000),
    }


def test_run_time_percentiles(spark, tables):
    exact = dict(
        connect_duckdb(tables).sql(eventlogs_sql.RUN_TIMES_PER_HOST).fetchall()
    )
    estimates = collect_rows(eventlogs.approx_task_time_percentiles(spark, tables))
    assert {host: count for host, count, *_ in estimates} == {
        host: len(run_times) for host, run_times in exact.items()
    }
    for host, count, *percentiles in estimates:
        for quantile, value in zip([0.5, 0.95, 0.99], percentiles, strict=True):
            assert value in exact[host]
            assert bisect_right(exact[host], value) >= (quantile - 0.01) * count
            assert bisect_left(exact[host], value) <= (quantile + 0.01) * count


def test_delivery_probabilities_match_fixed_point_iteration(spark, tables):
    transitions = connect_duckdb(tables).sql(parcels_sql.STATUS_TRANSITIONS).fetchall()
    outgoing_counts = Counter()
    for status, next_status, count in transitions:
        outgoing_counts[status] += count if next_status is not None else 0
    probabilities = {status: float(status == "DOR") for status in outgoing_counts}
    for _ in range(2_000):
        for status in {status for status, count in outgoing_counts.items() if count} - {
            "DOR",
            "RET",
            "LST",
        }:
            weighted = [
                count * probabilities[dst]
                for src, dst, count in transitions
                if src == status and dst is not None
            ]
            probabilities[status] = sum(weighted) / outgoing_counts[status]
    result_df = parcels.parcel_delivery_chances(spark, tables)
    assert dict(collect_rows(result_df, "status", "transitions")) == outgoing_counts
    assert dict(collect_rows(result_df, "status", "chance")) == pytest.approx(
        probabilities, abs=1e-9
    )


def test_closed_cycle_has_zero_delivery_probability(spark, folder):
    histories = ["A A B DOR", "A B RET DOR", "A X Y X", "DOR A"]
    entries = [
        (str(code), status, parse_utc("2025-03-03") + timedelta(days=5 * n))
        for code, history in enumerate(histories)
        for n, status in enumerate(history.split())
    ]
    result_df = compute_delivery_probabilities(
        make_df(spark, ENTRY_SCHEMA, entries), folder
    )
    expected = {"A": 1 / 3, "B": 0.5, "DOR": 1, "RET": 0, "X": 0, "Y": 0}
    assert dict(collect_rows(result_df, "status", "chance")) == pytest.approx(expected)


def test_long_cycle_with_rare_exits_is_reduced_in_few_passes(spark, folder):
    num_states, exit_weight = 2_500, 1e-9
    transitions = [
        (f"S{n}", f"S{(n + 1) % num_states}", 1.0) for n in range(num_states)
    ] + [("S0", "DOR", exit_weight), ("S9", "RET", 3 * exit_weight)]
    reduced_df = reduce_to_absorbing_states(
        make_df(spark, "status string, next_status string, weight double", transitions),
        folder,
    )
    shares_df = reduced_df.groupBy("status").agg(
        expr("sum(if(next_status = 'DOR', weight, 0)) / sum(weight)").alias("share")
    )
    assert [share for (share,) in collect_rows(shares_df, "share")] == pytest.approx(
        [0.25] * num_states
    )
    assert len(os.listdir(f"{folder}/passes")) < 30


def test_delivery_model_beats_baseline_on_held_out_days(spark, folder, larger_data_dir):
    input_dir = larger_data_dir
    backtest = model.run_backtest(
        explode_valid_entries(read_table(spark, input_dir, "parcel_updates")), folder
    )
    expected = (
        connect_duckdb(input_dir).sql(parcels_sql.HELD_OUT_HANDOVERS).to_arrow_table()
    )
    assert_same_rows(backtest.predictions.drop("probability"), expected)

    predictions = collect_rows(backtest.predictions, "on_time", "probability")
    [(count, brier_score, baseline_score)] = collect_rows(backtest.report)
    assert all(0 <= probability <= 1 for _, probability in predictions)
    assert count == len(predictions) >= 500
    assert brier_score == pytest.approx(
        sum((on_time - probability) ** 2 for on_time, probability in predictions)
        / count
    )
    assert brier_score < 0.85 * baseline_score


def test_features_do_not_leak_post_handover_data(spark, folder):
    common_history = [("REG", "2025-03-03 08:00"), ("PDD", "2025-03-04 08:00")]
    histories = {
        "01a": [("DOR", "2025-03-05 08:00")],
        "01b": [("HLD", "2025-03-04 08:01"), ("DOR", "2025-03-05 08:01")],
    }
    histories["01c"] = [("DOR", "2025-03-04 07:00")]
    entries_df = make_df(
        spark,
        ENTRY_SCHEMA,
        [
            (code, status, parse_utc(ts))
            for code, history in histories.items()
            for status, ts in common_history + history
        ],
    )
    examples_df = model.build_training_examples(entries_df, timedelta(hours=24))
    assert collect_sorted_rows(examples_df, "code", "on_time") == [
        ("01a", True),
        ("01b", False),
        ("01c", False),
    ]
    assert examples_df.select("traits").distinct().count() == 1

    model.train_model(examples_df.filter(lit(False)), folder)
    assert [
        probability
        for (probability,) in collect_rows(
            model.score(examples_df, folder), "probability"
        )
    ] == pytest.approx([0.5] * 3)


def test_failure_causes_cover_all_failures(spark, tables):
    [(total_failures,)] = (
        connect_duckdb(tables)
        .sql(f"SELECT sum(failures) FROM ({eventlogs_sql.TASK_FAILURES})")
        .fetchall()
    )
    causes = collect_rows(
        eventlogs.eventlog_failure_causes(spark, tables), "failures", "share", "example"
    )
    assert len(causes) <= 12
    assert sum(count for count, _, _ in causes) == total_failures
    assert sum(share for _, share, _ in causes) == pytest.approx(1)
    assert all(example for _, _, example in causes)


def test_error_messages_are_grouped_by_root_cause(spark):
    # Synthetic error messages.
    errors = [
        (
            "java.io.IOException",
            "Cannot open /lake/a/part-1.parquet on node-01.example:7077",
        ),
        ("java.io.IOException", "Cannot open s3a://bucket/b on  node-22.example"),
        (
            "org.apache.spark.SparkException",
            "Task 7 failed\nCaused by: java.io.IOException: Cannot open /c on n1.example\n\tat X",
        ),
        ("java.io.IOException", "Disk full after 1.5 s"),
        ("java.lang.NumberFormatException", 'Cannot read "12x"'),
        ("java.lang.NumberFormatException", 'Cannot read "/ or n/a"'),
        (None, None),
    ]
    events = [
        {
            "Event": "SparkListenerTaskEnd",
            "Task Info": {"Task ID": task_id},
            "Task End Reason": {
                "Reason": "ExceptionFailure" if class_name else "TaskKilled",
                "Class Name": class_name,
                "Description": description,
            },
        }
        for task_id, (class_name, description) in enumerate(errors)
    ]
    lines_df = make_df(
        spark,
        LOG_LINE_SCHEMA,
        [
            ("log", "eventlog", line_no, json.dumps(event))
            for line_no, event in enumerate(events, 1)
        ],
    )
    assert collect_sorted_rows(
        summarize_failure_causes(lines_df), "cause", "failures"
    ) == [
        ("TaskKilled", 1),
        ("java.io.IOException: Cannot open <path> on <host>", 3),
        ("java.io.IOException: Disk full after <n> s", 1),
        ("java.lang.NumberFormatException: Cannot read <text>", 2),
    ]
