"""Physical plan properties that must hold at any data volume."""

from __future__ import annotations

import re

import pytest

from eventfold.parcels.state import apply_entries, select_latest_entries
from eventfold.plans import eventlogs, lookups, messages, parcels, points
from eventfold.session import session_settings
from eventfold.sources.buckets import bucketed_by
from eventfold.sources.tables import read_table


def _get_executed_plan(spark, job, input_dir: str) -> str:
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1_000,
        },
    ):
        result = job(spark, input_dir)
        result.collect()
        return (
            result._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


@pytest.mark.parametrize(
    "job",
    [
        eventlogs.eventlog_critical_path,
        eventlogs.eventlog_executors,
        eventlogs.eventlog_operator_memory,
        eventlogs.eventlog_run_regressions,
        eventlogs.eventlog_sql_costs,
        eventlogs.eventlog_stage_states,
        eventlogs.eventlog_stragglers,
        eventlogs.eventlog_stream_progress,
        eventlogs.eventlog_task_concurrency,
        eventlogs.eventlog_task_failures,
        eventlogs.eventlog_task_time_model,
        parcels.parcel_delivery_times,
        parcels.parcel_resurrections,
    ],
    ids=lambda job: job.__name__,
)
def test_branches_share_one_scan(spark, awkward_dir, job):
    assert _get_executed_plan(spark, job, awkward_dir).count("FileScan") == 1


@pytest.mark.parametrize(
    "job",
    [
        messages.custom_aggregate_fold,
        messages.topic_offset_audit,
        messages.transaction_name_at_time,
        points.mpok_event_parcel_counts,
        points.mpok_parcel_attribution,
        parcels.parcel_state_audit,
        eventlogs.eventlog_plan_nodes,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_python_udf_cross_join_broadcast_or_single_partition(
    spark, awkward_dir, job
):
    plan = _get_executed_plan(spark, job, awkward_dir)
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "job",
    [messages.custom_aggregate_struct, points.custom_aggregate_scalar],
    ids=["struct", "scalar"],
)
def test_custom_aggregates_use_partial_hash_aggregation_and_one_shuffle(
    spark, awkward_dir, job
):
    plan = _get_executed_plan(spark, job, awkward_dir)
    assert (
        plan.count(" HashAggregate"),
        plan.count("Exchange"),
        plan.count("Sort"),
    ) == (2, 1, 0)
    assert "partial_" in plan


def test_plan_pushes_down_filters_prunes_columns_and_parses_json_once(
    spark, awkward_dir
):
    plan = _get_executed_plan(spark, lookups.customer_spending, awkward_dir)
    assert "EqualTo(topic,transactions)" in plan
    assert "ReadSchema: struct<msg_key:binary,msg_value:binary,topic:string>" in plan
    assert plan.count("from_json") == 1


def test_batch_merges_into_bucketed_state_without_shuffle(spark, awkward_dir, folder):
    namespaces = spark.catalog.listDatabases()
    with bucketed_by(spark, "code", 3) as layout:
        updates_df = read_table(spark, awkward_dir, "parcel_updates")
        batch_df = layout.park(
            select_latest_entries(updates_df, per=["batch_no"]), "batch_no"
        ).where("batch_no = 2")
        first_state_df = apply_entries(
            read_table(spark, awkward_dir, "parcel_states"), batch_df
        )
        second_state_df = apply_entries(
            layout.save(first_state_df.write, folder), batch_df
        )
        assert "Exchange" not in _get_executed_plan(
            spark, lambda *_: second_state_df, awkward_dir
        )
    assert len(spark.read.parquet(folder).inputFiles()) == 3
    assert spark.catalog.listDatabases() == namespaces
