"""Jobs on `eventlog_lines` (the contents of many applications' log directories) and `eventlog_kinds`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventfold.eventlog import (
    applications,
    failures,
    graphs,
    screening,
    sections,
    settings,
    tasks,
)
from eventfold.eventlog.events import filter_log_lines
from eventfold.eventlog.replay import replay_table
from eventfold.eventlog.stage_states import compute_stage_states
from eventfold.sources.files import new_work_folder
from eventfold.sources.tables import read_table
from eventfold.sources.versions import write_next_version


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_log_lines(read_table(spark, data_dir, "eventlog_lines"))


def _known(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eventlog_kinds")


def eventlog_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every log in order into typed events, and return the outcome for each log directory."""
    raw_lines = read_table(spark, data_dir, "eventlog_lines")
    return replay_table(
        raw_lines, new_work_folder(spark, "log-replay"), _known(spark, data_dir)
    ).summary


def eventlog_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all malformed lines, distinguishing harmless truncated final lines from corruption."""
    return screening.find_malformed_lines(_read_log_lines(spark, data_dir))


def eventlog_unknown_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each unknown event type once per log."""
    folder = new_work_folder(spark, "unknown-events")
    return screening.report_unknown_events(
        _read_log_lines(spark, data_dir), _known(spark, data_dir), folder
    )


def eventlog_unknown_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown properties of known event types to detect schema drift."""
    folder = new_work_folder(spark, "unknown-properties")
    return screening.report_unknown_properties(
        _read_log_lines(spark, data_dir), _known(spark, data_dir), folder
    )


def eventlog_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary of every application: identity, duration, jobs and task time."""
    return write_next_version(
        applications.applications(_read_log_lines(spark, data_dir)),
        new_work_folder(spark, "applications"),
    )


def eventlog_run_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's task time with the previous five runs of the same application."""
    return applications.detect_run_regressions(_read_log_lines(spark, data_dir))


def eventlog_executors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each executor's lifetime, workload and core utilization."""
    return applications.summarize_executors(_read_log_lines(spark, data_dir))


def eventlog_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the jobs of every application with their result and duration."""
    return write_next_version(
        applications.summarize_jobs(_read_log_lines(spark, data_dir)),
        new_work_folder(spark, "jobs"),
    )


def eventlog_sql_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SQL executions of every application with their outcome and duration."""
    return write_next_version(
        applications.summarize_sql_executions(_read_log_lines(spark, data_dir)),
        new_work_folder(spark, "sql-executions"),
    )


def eventlog_sql_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate task time and input, shuffle and spill bytes per SQL execution."""
    return applications.aggregate_sql_costs(_read_log_lines(spark, data_dir))


def eventlog_stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize restarts, input rows, state size and late rows for each logged streaming query."""
    return applications.summarize_stream_progress(_read_log_lines(spark, data_dir))


def eventlog_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed row for every task that ended."""
    return write_next_version(
        tasks.build_task_table(_read_log_lines(spark, data_dir)),
        new_work_folder(spark, "tasks"),
    )


def eventlog_stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the total, minimum, median and maximum of run time and peak memory per stage attempt."""
    return write_next_version(
        tasks.compute_stage_metrics(_read_log_lines(spark, data_dir)),
        new_work_folder(spark, "stages"),
    )


def eventlog_stage_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's state at the end of its log, with completed and running task counts."""
    return compute_stage_states(_read_log_lines(spark, data_dir))


def eventlog_stragglers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks whose run time exceeds twice the median of their stage attempt."""
    return tasks.find_stragglers(_read_log_lines(spark, data_dir))


def eventlog_task_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's peak task concurrency and total time with at least one task running."""
    return tasks.compute_task_concurrency(_read_log_lines(spark, data_dir))


def approx_task_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of task run time per host."""
    return tasks.compute_run_time_percentiles(_read_log_lines(spark, data_dir))


def eventlog_task_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of task run time on data read, per stage name, for capacity planning."""
    return tasks.fit_run_time_model(_read_log_lines(spark, data_dir))


def eventlog_task_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unsuccessful tasks by host and cause to identify unhealthy hosts."""
    return failures.count_failures_by_host(_read_log_lines(spark, data_dir))


def eventlog_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the error messages of unsuccessful tasks by root cause."""
    return failures.summarize_failure_causes(_read_log_lines(spark, data_dir))


def eventlog_plan_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the plan tree of every SQL execution into a table of operators."""
    return graphs.extract_plan_nodes(_read_log_lines(spark, data_dir))


def eventlog_operator_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize peak memory per plan operator, to compare sorts with hash aggregations."""
    return graphs.summarize_operator_memory(_read_log_lines(spark, data_dir))


def eventlog_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's critical path: the longest chain of dependent stages, a lower bound on its run time."""
    return graphs.compute_critical_paths(_read_log_lines(spark, data_dir))


def eventlog_all_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every Spark event type to a typed table, and list the destination of each type."""
    return sections.summarize_event_kinds(
        sections.decode_all_kinds(
            _read_log_lines(spark, data_dir), new_work_folder(spark, "events")
        )
    )


def eventlog_final_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each final SQL plan after adaptive query execution (AQE), with metric totals per operator."""
    return write_next_version(
        graphs.extract_final_plans(_read_log_lines(spark, data_dir)),
        new_work_folder(spark, "final-plans"),
    )


def eventlog_setting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every application's settings, and return those that changed since its previous run."""
    stored_settings = write_next_version(
        settings.extract_application_settings(_read_log_lines(spark, data_dir)),
        new_work_folder(spark, "settings"),
    )
    return settings.detect_setting_changes(stored_settings)
