"""Compare every built-in job that has an exact result with its DuckDB reference query."""

from __future__ import annotations

import pytest

from eventfold.plans import (
    eventlogs,
    eventlogs_sql,
    lookups,
    lookups_sql,
    messages,
    messages_sql,
    parcels,
    parcels_sql,
    points,
    points_sql,
    streams,
    streams_sql,
    tables,
    tables_sql,
)
from tests.awkward import write_tables
from tests.comparison import assert_same_rows, connect_duckdb
from tests.rows import sort_nulls_first, collect_rows

JOBS = {
    parcels.parcel_status_replay: parcels_sql.STATE_FROM_EMPTY,
    parcels.parcel_status_merge: parcels_sql.STATE_AFTER_ONE_MERGE,
    parcels.parcel_status_summary: parcels_sql.STATE_SUMMARY,
    parcels.parcel_state_retention: parcels_sql.RETAINED_STATES,
    parcels.parcel_state_changes: parcels_sql.STATE_CHANGES,
    parcels.parcel_status_transitions: parcels_sql.ENTRY_PREVIEWS,
    parcels.parcel_stale_states: parcels_sql.STALE_STATES,
    parcels.parcel_update_validation: parcels_sql.UPDATE_QUALITY_CHECKS,
    parcels.parcel_status_sorted_export: parcels_sql.SORTED_ENTRIES,
    parcels.parcel_status_sets: parcels_sql.STATUS_SETS,
    parcels.parcel_status_from_history: parcels_sql.FLAGS_FROM_HISTORY,
    parcels.parcel_state_audit: parcels_sql.STATE_AUDIT,
    parcels.parcel_history_compaction: parcels_sql.COMPACT_HISTORIES,
    parcels.parcel_status_timeline: parcels_sql.STATUS_PERIODS,
    parcels.parcel_resurrections: parcels_sql.REACTIVATED_PARCELS,
    parcels.parcel_delivery_times: parcels_sql.DELIVERY_TIMES,
    parcels.parcel_daily_backlog: parcels_sql.DAILY_BACKLOG,
    points.mpok_parcel_join_backfill: points_sql.ALL_PAIRS,
    points.mpok_event_parcel_counts: points_sql.PARCELS_PER_EVENT,
    points.mpok_parcel_attribution: points_sql.ATTRIBUTED_SIGHTINGS,
    points.mpok_parcel_flows: points_sql.ROUTE_TRAFFIC,
    points.mpok_join_repair: points_sql.MISSED_PAIRS,
    points.watermark_delay_profile: points_sql.DELAY_PROFILE,
    points.custom_aggregate_scalar: points_sql.ACTIVE_HOURS,
    points.stream_state_export: points_sql.POINT_TOTALS,
    tables.table_publish: tables_sql.EVENTS_WITH_DATE,
    tables.table_replace: tables_sql.DISTINCT_POINT_EVENTS,
    tables.table_reshape: tables_sql.RESHAPED_EVENTS,
    tables.table_incremental_load: tables_sql.LOADED_EVENTS_PER_DAY,
    messages.decode_delimited_readings: messages_sql.TYPED_READINGS,
    messages.decode_keyed_transactions: messages_sql.TYPED_TRANSACTIONS,
    messages.custom_aggregate_struct: messages_sql.SENSOR_STATISTICS,
    messages.custom_aggregate_fold: messages_sql.PEAK_VALUES,
    messages.customer_spend_totals: messages_sql.SPEND_TOTALS,
    messages.transaction_name_at_time: messages_sql.CUSTOMER_NAMES_ASOF,
    messages.topic_offset_audit: messages_sql.OFFSET_AUDIT,
    messages.stream_running_lists: messages_sql.RUNNING_LISTS,
    messages.stream_json_running_lists: messages_sql.JSON_RUNNING_LISTS,
    messages.stream_reading_sessions: messages_sql.READING_SESSIONS,
    messages.stream_customer_transactions: messages_sql.CUSTOMER_PAIRS,
    messages.stream_custom_aggregate: messages_sql.SPENDING,
    messages.stream_transaction_ledger: messages_sql.DAILY_LEDGER,
    messages.stream_customer_upsert: messages_sql.CURRENT_CUSTOMERS,
    messages.stream_topic_archive: messages_sql.ARCHIVE_VOLUME,
    eventlogs.eventlog_replay: eventlogs_sql.REPLAY_OUTCOMES,
    eventlogs.eventlog_malformed_lines: eventlogs_sql.MALFORMED_LINES,
    eventlogs.eventlog_unknown_events: eventlogs_sql.UNKNOWN_EVENTS,
    eventlogs.eventlog_unknown_properties: eventlogs_sql.UNKNOWN_PROPERTIES,
    eventlogs.eventlog_applications: eventlogs_sql.APPLICATIONS,
    eventlogs.eventlog_run_regressions: eventlogs_sql.RUN_REGRESSIONS,
    eventlogs.eventlog_setting_changes: eventlogs_sql.SETTING_CHANGES,
    eventlogs.eventlog_executors: eventlogs_sql.EXECUTORS,
    eventlogs.eventlog_jobs: eventlogs_sql.JOBS,
    eventlogs.eventlog_sql_executions: eventlogs_sql.SQL_EXECUTIONS,
    eventlogs.eventlog_sql_costs: eventlogs_sql.SQL_COSTS,
    eventlogs.eventlog_stream_progress: eventlogs_sql.STREAM_PROGRESS,
    eventlogs.eventlog_tasks: eventlogs_sql.TASKS,
    eventlogs.eventlog_stage_metrics: eventlogs_sql.STAGE_METRICS,
    eventlogs.eventlog_stage_states: eventlogs_sql.STAGE_STATES,
    eventlogs.eventlog_stragglers: eventlogs_sql.STRAGGLERS,
    eventlogs.eventlog_task_concurrency: eventlogs_sql.TASK_CONCURRENCY,
    eventlogs.eventlog_task_time_model: eventlogs_sql.RUN_TIME_LINEAR_FITS,
    eventlogs.eventlog_task_failures: eventlogs_sql.TASK_FAILURES,
    eventlogs.eventlog_plan_nodes: eventlogs_sql.PLAN_NODES,
    eventlogs.eventlog_final_plans: eventlogs_sql.FINAL_PLANS,
    eventlogs.eventlog_operator_memory: eventlogs_sql.OPERATOR_MEMORY,
    eventlogs.eventlog_critical_path: eventlogs_sql.CRITICAL_PATHS,
}
SMALL_JOBS = {
    streams.subscribed_messages: streams_sql.READING_MESSAGES,
    lookups.point_events_per_hour: lookups_sql.POINT_EVENTS_PER_HOUR,
    lookups.first_state: lookups_sql.FIRST_STATE,
    lookups.states_by_name: lookups_sql.STORED_STATES,
    streams.appended_sightings: streams_sql.SIGHTINGS,
    lookups.decoding_dry_run: lookups_sql.DECODED_COUNTS,
    lookups.point_events_by_point: lookups_sql.POINT_EVENTS_BY_POINT,
    lookups.parcel_services: lookups_sql.PARCEL_SERVICES,
    lookups.last_entries: lookups_sql.LAST_ENTRIES,
    lookups.deletions: lookups_sql.DELETED_STATES,
    lookups.stored_and_sent_dates: lookups_sql.STORED_AND_SENT_DATES,
    lookups.events_inside_points: lookups_sql.EVENTS_INSIDE_POINTS,
    lookups.events_naming_a_point: lookups_sql.EVENTS_WITH_POINT_ID,
    lookups.contradictory_events: lookups_sql.CONTRADICTORY_EVENTS,
    lookups.parcel_stages: lookups_sql.PARCEL_STAGES,
    lookups.states_with_definite_flags: lookups_sql.STATES_WITH_NON_NULL_FLAGS,
    lookups.updates_with_stored_flags: lookups_sql.UPDATES_WITH_STORED_FLAGS,
    lookups.unmentioned_states: lookups_sql.STATES_WITHOUT_UPDATES,
    streams.pairs_of_a_backlog: points_sql.ALL_PAIRS,
    lookups.near_misses: lookups_sql.NEAR_MISSES,
    lookups.sightings_per_day: lookups_sql.SIGHTINGS_PER_DAY,
    lookups.hourly_sensor_lists: lookups_sql.HOURLY_SENSOR_LISTS,
    lookups.partitions_per_key: lookups_sql.PARTITIONS_PER_KEY,
    lookups.last_known_points: lookups_sql.LAST_KNOWN_POINTS,
    lookups.last_parcel_events: lookups_sql.LAST_PARCEL_EVENTS,
    lookups.parcels_ever_inside: lookups_sql.PARCELS_EVER_INSIDE,
    lookups.point_events_in_order: lookups_sql.POINT_EVENTS_IN_ORDER,
    lookups.timed_rows_of_both_feeds: lookups_sql.TIMESTAMPED_FEED_UNION,
    lookups.states_corrected_by_history: lookups_sql.STATES_CORRECTED_BY_HISTORY,
    lookups.customer_messages_as_text: lookups_sql.CUSTOMER_MESSAGES_AS_TEXT,
    lookups.reading_tokens: lookups_sql.READING_TOKENS,
    lookups.opening_statuses: lookups_sql.OPENING_STATUSES,
    lookups.spellings_of_customer_ids: lookups_sql.CUSTOMER_ID_VARIANTS,
    lookups.reading_delays: lookups_sql.READING_DELAYS,
    lookups.matching_windows: lookups_sql.MATCHING_WINDOWS,
    lookups.events_per_shard: lookups_sql.EVENTS_PER_SHARD,
    lookups.resume_positions: lookups_sql.RESUME_POSITIONS,
    lookups.updates_with_delivery: lookups_sql.UPDATES_WITH_DELIVERY,
    lookups.typed_json_readings: lookups_sql.TYPED_JSON_READINGS,
    lookups.typed_delimited_messages: lookups_sql.TYPED_DELIMITED_MESSAGES,
    lookups.distinct_entries: lookups_sql.DISTINCT_ENTRIES,
    streams.spending_on_a_clock: messages_sql.SPENDING,
    streams.drained_topic_sizes: streams_sql.TOPIC_SIZES,
    lookups.sensor_totals: lookups_sql.SENSOR_TOTALS,
    lookups.customer_spending: messages_sql.SPENDING,
    lookups.flags_by_status: lookups_sql.FLAGS_BY_STATUS,
    lookups.merged_without_deletes: lookups_sql.MERGED_WITHOUT_DELETES,
    lookups.state_after_all_batches: parcels_sql.STATE_FROM_STORED,
    lookups.summary_since_stored_state: lookups_sql.SUMMARY_SINCE_STORED_STATE,
    lookups.parcel_milestones: lookups_sql.PARCEL_MILESTONES,
    lookups.log_files_in_order: lookups_sql.LOG_FILES_IN_ORDER,
    lookups.completed_stages: lookups_sql.COMPLETED_STAGES,
    lookups.unknown_properties_per_log: lookups_sql.UNKNOWN_PROPERTIES_PER_LOG,
    lookups.log_damage: lookups_sql.LOG_CORRUPTION,
}


def _name(job) -> str:
    return job.__name__


def _assert_job_matches_sql(spark, job, input_dir: str) -> int:
    expected = connect_duckdb(input_dir).sql((JOBS | SMALL_JOBS)[job]).to_arrow_table()
    assert_same_rows(job(spark, input_dir), expected)
    return expected.num_rows


@pytest.mark.parametrize("job", JOBS, ids=_name)
def test_job_matches_sql_on_realistic_tables(spark, data_dir, job):
    assert _assert_job_matches_sql(spark, job, data_dir) > 0


@pytest.mark.parametrize("job", JOBS | SMALL_JOBS, ids=_name)
def test_job_matches_sql_on_edge_case_tables(spark, awkward_dir, job):
    assert _assert_job_matches_sql(spark, job, awkward_dir) > 0


@pytest.mark.parametrize(
    "job",
    [
        parcels.parcel_status_summary,
        parcels.parcel_state_changes,
        parcels.parcel_state_retention,
        parcels.parcel_status_sorted_export,
        points.mpok_join_repair,
        tables.table_incremental_load,
        tables.table_reshape,
        streams.pairs_of_a_backlog,
        eventlogs.eventlog_replay,
        eventlogs.eventlog_stage_states,
    ],
    ids=_name,
)
def test_job_matches_sql_on_empty_tables(spark, tmp_path, job):
    write_tables(str(tmp_path), {})
    assert _assert_job_matches_sql(spark, job, str(tmp_path)) == 0


def test_sorted_lookup_preserves_order(spark, awkward_dir):
    rows = collect_rows(
        lookups.point_events_in_order(spark, awkward_dir),
        "aggregate_id",
        "mpok_origin_timestamp",
        "id",
    )
    assert rows == sort_nulls_first(rows)
