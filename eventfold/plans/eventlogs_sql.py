"""DuckDB reference queries for `eventfold.plans.eventlogs`, run against views named after the input tables."""

LINES_CTE = """
lines AS (
    SELECT *, CASE WHEN json_type(event, '$.Event') = 'VARCHAR' THEN event ->> 'Event' END AS kind,
           row_number() OVER (PARTITION BY log_dir ORDER BY file_name = 'eventlog', file_name, line_no) AS seq_no,
           count(*) OVER (PARTITION BY log_dir) AS log_length
    FROM (
        SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS event
        FROM eventlog_lines WHERE starts_with(file_name, 'eventlog')
    )
)"""

SCREENED_CTE = f"""{LINES_CTE},
screened AS (
    SELECT lines.*, known_properties IS NOT NULL AS is_known,
           list_filter(json_keys(event), lambda name: NOT list_contains(known_properties, name)) AS unknown
    FROM lines LEFT JOIN eventlog_kinds ON kind = event_kind
)"""


def _json_text(*path: str) -> str:
    return "(event ->> '$" + "".join(f'."{name}"' for name in path) + "')"


def _json_long(*path: str) -> str:
    return f"try_cast({_json_text(*path)} AS BIGINT)"


def _event_cte(name: str, kind: str, ids: dict[str, str], **fields: str) -> str:
    """Build a CTE that selects the latest event of type `kind` for each log and `ids` key."""
    columns = ", ".join(
        f"{value} AS {column}" for column, value in (ids | fields).items()
    )
    predicate = " AND ".join(
        [f"kind = '{kind}'", *(f"{column} IS NOT NULL" for column in ids)]
    )
    return f"""
{name} AS (
    SELECT log_dir, seq_no, event, {columns} FROM lines WHERE {predicate}
    QUALIFY row_number() OVER (PARTITION BY {", ".join(["log_dir", *ids])} ORDER BY seq_no DESC) = 1
)"""


_TASKS_CTE = _event_cte(
    "tasks",
    "SparkListenerTaskEnd",
    {"task_id": _json_long("Task Info", "Task ID")},
    stage_id=_json_long("Stage ID"),
    stage_attempt=f"{_json_long('Stage Attempt ID')}::INT",
    executor_id=_json_text("Task Info", "Executor ID"),
    host=_json_text("Task Info", "Host"),
    reason=_json_text("Task End Reason", "Reason"),
    error_class=_json_text("Task End Reason", "Class Name"),
    launch=_json_long("Task Info", "Launch Time"),
    finish=_json_long("Task Info", "Finish Time"),
    run_ms=_json_long("Task Metrics", "Executor Run Time"),
    gc_ms=_json_long("Task Metrics", "JVM GC Time"),
    peak_memory=_json_long("Task Metrics", "Peak Execution Memory"),
    spilled_bytes=_json_long("Task Metrics", "Disk Bytes Spilled"),
    input_bytes=_json_long("Task Metrics", "Input Metrics", "Bytes Read"),
    shuffle_read_bytes=" + ".join(
        _json_long("Task Metrics", "Shuffle Read Metrics", name)
        for name in ("Remote Bytes Read", "Local Bytes Read")
    ),
    shuffle_write_bytes=_json_long(
        "Task Metrics", "Shuffle Write Metrics", "Shuffle Bytes Written"
    ),
)
_APP_STARTS_CTE = _event_cte(
    "app_starts",
    "SparkListenerApplicationStart",
    {},
    app_id=_json_text("App ID"),
    app_name=_json_text("App Name"),
    app_user=_json_text("User"),
    app_start=_json_long("Timestamp"),
)
_APP_ENDS_CTE = _event_cte(
    "app_ends", "SparkListenerApplicationEnd", {}, app_end=_json_long("Timestamp")
)
JOB_STARTS_CTE = _event_cte(
    "job_starts",
    "SparkListenerJobStart",
    {"job_id": _json_long("Job ID")},
    description=_json_text("Properties", "spark.job.description"),
    execution_id=_json_long("Properties", "spark.sql.execution.id"),
    stage_ids="""try_cast(event -> '$."Stage IDs"' AS BIGINT[])""",
    submitted=_json_long("Submission Time"),
)
JOB_ENDS_CTE = _event_cte(
    "job_ends",
    "SparkListenerJobEnd",
    {"job_id": _json_long("Job ID")},
    job_result=_json_text("Job Result", "Result"),
    completed=_json_long("Completion Time"),
)
STAGES_CTE = _event_cte(
    "stages",
    "SparkListenerStageCompleted",
    {
        "stage_id": _json_long("Stage Info", "Stage ID"),
        "stage_attempt": _json_long("Stage Info", "Stage Attempt ID"),
    },
    stage_name=_json_text("Stage Info", "Stage Name"),
    planned_tasks=_json_long("Stage Info", "Number of Tasks"),
    submitted=_json_long("Stage Info", "Submission Time"),
    error=_json_text("Stage Info", "Failure Reason"),
    stage_ms=f"{_json_long('Stage Info', 'Completion Time')} - {_json_long('Stage Info', 'Submission Time')}",
)
_SQL_STARTS_CTE = _event_cte(
    "sql_starts",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    {"execution_id": _json_long("executionId")},
    description=_json_text("description"),
    started=_json_long("time"),
)
SQL_ENDS_CTE = _event_cte(
    "sql_ends",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd",
    {"execution_id": _json_long("executionId")},
    error=_json_text("errorMessage"),
    ended=_json_long("time"),
)
_EXECUTORS_ADDED_CTE = _event_cte(
    "added",
    "SparkListenerExecutorAdded",
    {"executor_id": _json_text("Executor ID")},
    host=_json_text("Executor Info", "Host"),
    cores=f"{_json_long('Executor Info', 'Total Cores')}::INT",
    added_at=_json_long("Timestamp"),
)
_EXECUTORS_REMOVED_CTE = _event_cte(
    "removed",
    "SparkListenerExecutorRemoved",
    {"executor_id": _json_text("Executor ID")},
    removed_at=_json_long("Timestamp"),
)
_PROGRESS_REPORTS_CTE = _event_cte(
    "reports",
    "org.apache.spark.sql.streaming.StreamingQueryListener$QueryProgressEvent",
    {
        "query_id": _json_text("progress", "id"),
        "run_id": _json_text("progress", "runId"),
        "batch_id": _json_long("progress", "batchId"),
    },
    batch_ms=_json_long("progress", "batchDuration"),
    input_rows="list_sum((event ->> '$.progress.sources[*].numInputRows')::BIGINT[])",
    dropped_rows="list_sum((event ->> '$.progress.stateOperators[*].numRowsDroppedByWatermark')::BIGINT[])",
    state_rows="list_sum((event ->> '$.progress.stateOperators[*].numRowsTotal')::BIGINT[])",
)


def _plan_nodes_cte(plans: str) -> str:
    return f"""
nodes AS (
    SELECT log_dir, execution_id, '0' AS node_path, 0 AS depth, event -> 'sparkPlanInfo' AS node
    FROM {plans} WHERE json_type(event, '$.sparkPlanInfo') = 'OBJECT'
    UNION ALL
    SELECT log_dir, execution_id, node_path || '.' || (i - 1), depth + 1, child
    FROM (
        SELECT *, unnest(children) AS child, generate_subscripts(children, 1) AS i
        FROM (SELECT *, node -> '$.children[*]' AS children FROM nodes)
    ) WHERE json_type(child) = 'OBJECT'
)"""


_PLAN_NODES_CTE = f"{_SQL_STARTS_CTE}, {_plan_nodes_cte('sql_starts')}"

MALFORMED_LINES = f"""
WITH {LINES_CTE} SELECT log_dir, file_name, line_no, seq_no = log_length AS tolerated, line FROM lines WHERE kind IS NULL"""

UNKNOWN_EVENTS = f"""
WITH {SCREENED_CTE}
SELECT log_dir, kind AS event_kind, count(*) AS lines, arg_min(file_name, seq_no) AS first_file,
       arg_min(line_no, seq_no) AS first_line
FROM screened WHERE kind IS NOT NULL AND NOT is_known GROUP BY ALL"""

UNKNOWN_PROPERTIES = f"""
WITH {SCREENED_CTE}
SELECT kind AS event_kind, property, count(*) AS lines, count(DISTINCT log_dir) AS logs
FROM (SELECT log_dir, kind, unnest(unknown) AS property FROM screened WHERE is_known) GROUP BY ALL"""

REPLAY_OUTCOMES = f"""
WITH {SCREENED_CTE},
stops AS (
    SELECT log_dir, seq_no AS stop_at, file_name AS stop_file, line_no AS stop_line, seq_no = log_length AS at_end
    FROM lines WHERE kind IS NULL QUALIFY row_number() OVER (PARTITION BY log_dir ORDER BY seq_no) = 1
)
SELECT log_dir,
       CASE WHEN count(seq_no) = 0 THEN 'no_logs' WHEN at_end THEN 'truncated' WHEN NOT at_end THEN 'failed'
            ELSE 'complete' END AS outcome,
       count(*) FILTER (reached AND is_known AND len(unknown) = 0) AS replayed,
       count(*) FILTER (reached AND NOT is_known) AS unknown_events,
       count(*) FILTER (reached AND is_known AND len(unknown) > 0) AS unknown_properties,
       stop_file, stop_line
FROM (
    SELECT *, seq_no < coalesce(stop_at, log_length + 1) AS reached
    FROM (SELECT DISTINCT log_dir FROM eventlog_lines) LEFT JOIN screened USING (log_dir)
    LEFT JOIN stops USING (log_dir)
) GROUP BY log_dir, at_end, stop_file, stop_line"""

APPLICATIONS = f"""
WITH {LINES_CTE}, {_APP_STARTS_CTE}, {_APP_ENDS_CTE}, {JOB_STARTS_CTE}, {JOB_ENDS_CTE}, {_TASKS_CTE}
SELECT a.log_dir, app_id, app_name, app_user, epoch_ms(app_start) AS started_at, app_end - app_start AS duration_ms,
       (SELECT count(*) FROM job_starts WHERE log_dir = a.log_dir) AS jobs,
       (SELECT count(*) FROM job_ends WHERE log_dir = a.log_dir AND job_result = 'JobFailed') AS failed_jobs,
       (SELECT count(*) FROM tasks WHERE log_dir = a.log_dir) AS tasks,
       (SELECT coalesce(sum(run_ms), 0)::BIGINT FROM tasks WHERE log_dir = a.log_dir) AS run_ms
FROM app_starts a LEFT JOIN app_ends USING (log_dir)"""

RUN_REGRESSIONS = f"""
WITH {LINES_CTE}, {_APP_STARTS_CTE}, {_APP_ENDS_CTE}, {_TASKS_CTE},
runs AS (
    SELECT a.log_dir, app_name, epoch_ms(app_start) AS started_at,
           (SELECT coalesce(sum(run_ms), 0)::BIGINT FROM tasks WHERE log_dir = a.log_dir) AS run_ms
    FROM app_starts a JOIN app_ends USING (log_dir) WHERE app_name IS NOT NULL AND app_start IS NOT NULL
)
SELECT *, median(run_ms) OVER earlier AS baseline_ms, run_ms / nullif(median(run_ms) OVER earlier, 0) AS ratio
FROM runs
WINDOW earlier AS (PARTITION BY app_name ORDER BY started_at, log_dir ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"""

EXECUTORS = f"""
WITH {LINES_CTE}, {_EXECUTORS_ADDED_CTE}, {_EXECUTORS_REMOVED_CTE}, {_APP_ENDS_CTE}, {_TASKS_CTE}
SELECT *, CASE WHEN alive_ms * cores > 0 THEN busy_ms / (alive_ms * cores) END AS utilization
FROM (
    SELECT log_dir, executor_id, added.host, cores, coalesce(removed_at, app_end) - added_at AS alive_ms,
           count(task_id) AS tasks, coalesce(sum(finish - launch), 0)::BIGINT AS busy_ms
    FROM added LEFT JOIN removed USING (log_dir, executor_id) LEFT JOIN app_ends USING (log_dir)
    LEFT JOIN tasks USING (log_dir, executor_id) GROUP BY ALL
)"""

JOBS = f"""
WITH {LINES_CTE}, {JOB_STARTS_CTE}, {JOB_ENDS_CTE}
SELECT log_dir, job_id, description, execution_id, len(stage_ids)::INT AS stages, epoch_ms(submitted) AS submitted_at,
       job_result, completed - submitted AS duration_ms
FROM job_starts LEFT JOIN job_ends USING (log_dir, job_id)"""

SQL_EXECUTIONS = f"""
WITH {LINES_CTE}, {_SQL_STARTS_CTE}, {SQL_ENDS_CTE}
SELECT log_dir, execution_id, description, epoch_ms(started) AS started_at, ended - started AS duration_ms,
       CASE WHEN sql_ends.seq_no IS NULL THEN 'running' WHEN error <> '' THEN 'failed' ELSE 'completed' END AS outcome
FROM sql_starts LEFT JOIN sql_ends USING (log_dir, execution_id)"""

SQL_COSTS = f"""
WITH {LINES_CTE}, {JOB_STARTS_CTE}, {_TASKS_CTE},
owners AS (
    SELECT log_dir, stage_id, min(job_id) AS job_id
    FROM (SELECT log_dir, job_id, unnest(stage_ids) AS stage_id FROM job_starts) GROUP BY ALL
)
SELECT log_dir, execution_id, count(DISTINCT job_id) AS jobs, count(task_id) AS tasks,
       coalesce(sum(run_ms), 0)::BIGINT AS run_ms, coalesce(sum(input_bytes), 0)::BIGINT AS input_bytes,
       coalesce(sum(shuffle_write_bytes), 0)::BIGINT AS shuffle_write_bytes,
       coalesce(sum(spilled_bytes), 0)::BIGINT AS spilled_bytes
FROM job_starts LEFT JOIN owners USING (log_dir, job_id) LEFT JOIN tasks USING (log_dir, stage_id)
WHERE execution_id IS NOT NULL GROUP BY log_dir, execution_id"""

STREAM_PROGRESS = f"""
WITH {LINES_CTE}, {_PROGRESS_REPORTS_CTE}
SELECT * FROM (SELECT log_dir, query_id, count(DISTINCT run_id) AS runs FROM reports GROUP BY ALL) JOIN (
    SELECT log_dir, query_id, count(*) AS batches, coalesce(sum(input_rows), 0)::BIGINT AS input_rows,
           coalesce(sum(dropped_rows), 0)::BIGINT AS dropped_rows, coalesce(sum(batch_ms), 0)::BIGINT AS busy_ms,
           max(coalesce(state_rows, 0))::BIGINT AS peak_state_rows
    FROM (SELECT * FROM reports
        QUALIFY row_number() OVER (PARTITION BY log_dir, query_id, batch_id ORDER BY seq_no DESC) = 1)
    GROUP BY log_dir, query_id
) USING (log_dir, query_id)"""

TASKS = f"""
WITH {LINES_CTE}, {_TASKS_CTE}
SELECT log_dir, task_id, stage_id, stage_attempt, executor_id, host, reason, epoch_ms(launch) AS launched_at,
       epoch_ms(finish) AS finished_at, run_ms, gc_ms, peak_memory, spilled_bytes, input_bytes, shuffle_read_bytes
FROM tasks"""

STAGE_METRICS = f"""
WITH {LINES_CTE}, {_TASKS_CTE}
SELECT log_dir, stage_id, stage_attempt, count(*) AS tasks, count(*) FILTER (reason = 'Success') AS succeeded,
       sum(run)::BIGINT AS run_total, min(run) AS run_min, median(run) AS run_median, max(run) AS run_max,
       sum(memory)::BIGINT AS memory_total, min(memory) AS memory_min, median(memory) AS memory_median,
       max(memory) AS memory_max
FROM (
    SELECT *, CASE WHEN reason = 'Success' THEN run_ms END AS run,
           CASE WHEN reason = 'Success' THEN peak_memory END AS memory
    FROM tasks
) GROUP BY log_dir, stage_id, stage_attempt"""

STRAGGLERS = f"""
WITH {LINES_CTE}, {_TASKS_CTE}
SELECT log_dir, task_id, stage_id, stage_attempt, host, run_ms,
       median(run_ms) OVER (PARTITION BY log_dir, stage_id, stage_attempt) AS median_ms
FROM tasks WHERE reason = 'Success' AND run_ms IS NOT NULL QUALIFY run_ms > 2 * median_ms"""

TASK_CONCURRENCY = f"""
WITH {LINES_CTE}, {_TASKS_CTE},
levels AS (
    SELECT log_dir, t, sum(sum(change)) OVER in_order AS running, lead(t) OVER in_order - t AS lasts
    FROM (SELECT log_dir, unnest([launch, finish]) AS t, unnest([1, -1]) AS change FROM tasks WHERE finish > launch)
    GROUP BY log_dir, t WINDOW in_order AS (PARTITION BY log_dir ORDER BY t)
)
SELECT log_dir, max(running)::BIGINT AS peak_tasks, epoch_ms(first(t ORDER BY running DESC, t)) AS peak_at,
       (sum(lasts) FILTER (running > 0))::BIGINT AS active_ms
FROM levels GROUP BY log_dir"""

RUN_TIMES_PER_HOST = f"""
WITH {LINES_CTE}, {_TASKS_CTE}
SELECT host, list(run_ms ORDER BY run_ms) AS run_times
FROM tasks WHERE reason = 'Success' AND host IS NOT NULL AND run_ms IS NOT NULL GROUP BY host"""

RUN_TIME_LINEAR_FITS = f"""
WITH {LINES_CTE}, {_TASKS_CTE}, {STAGES_CTE}
SELECT stage_name, count(*) AS tasks,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS base_ms,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS ms_per_mib,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM (
    SELECT stage_name, (input_bytes + shuffle_read_bytes) / 1048576 AS x, run_ms AS y
    FROM tasks JOIN stages USING (log_dir, stage_id, stage_attempt) WHERE reason = 'Success'
) WHERE stage_name IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL GROUP BY stage_name"""

TASK_FAILURES = f"""
WITH {LINES_CTE}, {_TASKS_CTE}
SELECT host, reason, error_class, count(*) AS failures, count(DISTINCT log_dir) AS logs,
       coalesce(sum(finish - launch), 0)::BIGINT AS lost_ms, count(*) / any_value(on_host) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY host) AS on_host FROM tasks) WHERE reason <> 'Success'
GROUP BY host, reason, error_class"""

PLAN_NODES = f"""
WITH RECURSIVE {LINES_CTE}, {_PLAN_NODES_CTE}
SELECT a.log_dir, a.execution_id, a.node_path, a.depth, a.node ->> 'nodeName' AS node_name, count(*) AS subtree_nodes
FROM nodes a JOIN nodes b
  ON b.log_dir = a.log_dir AND b.execution_id = a.execution_id AND starts_with(b.node_path || '.', a.node_path || '.')
GROUP BY ALL"""

OPERATOR_MEMORY = f"""
WITH RECURSIVE {LINES_CTE}, {_PLAN_NODES_CTE}, {_TASKS_CTE},
owners AS (
    SELECT log_dir, execution_id, try_cast(metric ->> 'accumulatorId' AS BIGINT) AS accumulator_id,
           min(node_name) AS node_name
    FROM (SELECT log_dir, execution_id, node ->> 'nodeName' AS node_name, unnest(node -> '$.metrics[*]') AS metric
        FROM nodes)
    WHERE (metric ->> 'name') = 'peak memory' GROUP BY ALL
),
updates AS (
    SELECT log_dir, try_cast(item ->> 'ID' AS BIGINT) AS accumulator_id, try_cast(item ->> 'Update' AS BIGINT) AS memory
    FROM (SELECT log_dir, unnest(event -> '$."Task Info".Accumulables[*]') AS item FROM tasks WHERE reason = 'Success')
)
SELECT log_dir, execution_id, accumulator_id, node_name, count(*) AS tasks, sum(memory)::BIGINT AS memory_total,
       min(memory) AS memory_min, median(memory) AS memory_median, max(memory) AS memory_max
FROM owners JOIN updates USING (log_dir, accumulator_id) WHERE memory IS NOT NULL GROUP BY ALL"""

CRITICAL_PATHS = f"""
WITH RECURSIVE {LINES_CTE}, {JOB_STARTS_CTE}, {STAGES_CTE},
listed AS (
    SELECT log_dir, job_id, try_cast(info ->> 'Stage ID' AS BIGINT) AS stage_id,
           try_cast(info -> 'Parent IDs' AS BIGINT[]) AS parents
    FROM (SELECT log_dir, job_id, unnest(event -> '$."Stage Infos"[*]') AS info FROM job_starts)
    WHERE stage_id IS NOT NULL
),
timed AS (
    SELECT listed.*, coalesce(ms, 0) AS ms
    FROM listed
    LEFT JOIN (SELECT log_dir, stage_id, sum(stage_ms) AS ms FROM stages GROUP BY ALL) USING (log_dir, stage_id)
),
chains AS (
    SELECT log_dir, job_id, stage_id, 1 AS depth, ms FROM timed
    UNION
    SELECT s.log_dir, s.job_id, s.stage_id, depth + 1, c.ms + s.ms
    FROM chains c JOIN timed s
      ON s.log_dir = c.log_dir AND s.job_id = c.job_id AND c.stage_id < s.stage_id
          AND list_contains(parents, c.stage_id)
)
SELECT log_dir, job_id, count(DISTINCT stage_id)::INT AS stages, coalesce(max(depth), 0) AS depth,
       coalesce(max(ms), 0)::BIGINT AS critical_ms
FROM job_starts LEFT JOIN chains USING (log_dir, job_id) GROUP BY log_dir, job_id"""

_PLAN_UPDATES_CTE = _event_cte(
    "plan_updates",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
    {"execution_id": _json_long("executionId")},
)

FINAL_PLANS = f"""
WITH RECURSIVE {LINES_CTE}, {_SQL_STARTS_CTE}, {_PLAN_UPDATES_CTE}, {_TASKS_CTE},
plans AS (
    SELECT log_dir, execution_id, event, true AS adapted FROM plan_updates
    UNION ALL
    SELECT log_dir, execution_id, event, false FROM sql_starts ANTI JOIN plan_updates USING (log_dir, execution_id)
), {_plan_nodes_cte("plans")},
task_totals AS (
    SELECT log_dir, try_cast(item ->> 'ID' AS BIGINT) AS id, sum(try_cast(item ->> 'Update' AS BIGINT)) AS of_tasks
    FROM (SELECT log_dir, unnest(event -> '$."Task Info".Accumulables[*]') AS item FROM tasks WHERE reason = 'Success')
    GROUP BY ALL
),
reports AS (
    SELECT log_dir, execution_id, pair[1] AS id, arg_max(pair[2], [seq_no, place]) AS reported
    FROM (
        SELECT *, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS place
        FROM (
            SELECT log_dir, seq_no, {_json_long("executionId")} AS execution_id,
                   try_cast(event -> 'accumUpdates' AS BIGINT[][]) AS pairs
            FROM lines WHERE kind = 'org.apache.spark.sql.execution.ui.SparkListenerDriverAccumUpdates'
        )
    ) GROUP BY ALL
),
listed AS (
    SELECT *, metric ->> 'name' AS name, try_cast(metric ->> 'accumulatorId' AS BIGINT) AS id
    FROM (
        SELECT log_dir, execution_id, node_path, unnest(metrics) AS metric, generate_subscripts(metrics, 1) AS place
        FROM (SELECT *, node -> '$.metrics[*]' AS metrics FROM nodes)
    )
),
totals AS (
    SELECT log_dir, execution_id, node_path, list({{'name': name, 'total': total}} ORDER BY place) AS found
    FROM (
        SELECT *, coalesce(of_tasks + reported, of_tasks, reported)::BIGINT AS total
        FROM listed LEFT JOIN task_totals USING (log_dir, id) LEFT JOIN reports USING (log_dir, execution_id, id)
    ) GROUP BY ALL
)
SELECT log_dir, execution_id, node_path, adapted, node ->> 'nodeName' AS node_name, coalesce(found, []) AS metrics
FROM nodes JOIN plans USING (log_dir, execution_id) LEFT JOIN totals USING (log_dir, execution_id, node_path)"""

SETTING_CHANGES = f"""
WITH {LINES_CTE}, {_APP_STARTS_CTE},
{_event_cte("environments", "SparkListenerEnvironmentUpdate", {}, properties="event -> 'Spark Properties'")},
settings AS (
    SELECT log_dir, entry.key AS setting, entry.value
    FROM (
        SELECT log_dir, unnest(map_entries(try_cast(properties AS MAP(VARCHAR, VARCHAR)))) AS entry FROM environments
    ) WHERE entry.value IS NOT NULL
),
reruns AS (
    SELECT log_dir, app_name, epoch_ms(app_start) AS started_at,
           lag(log_dir) OVER (PARTITION BY app_name ORDER BY app_start, log_dir) AS previous_log_dir
    FROM app_starts SEMI JOIN environments USING (log_dir) WHERE app_name IS NOT NULL AND app_start IS NOT NULL
    QUALIFY previous_log_dir IS NOT NULL
)
SELECT log_dir, setting, app_name, started_at, previous_log_dir, old_value, new_value
FROM (SELECT log_dir, setting, value AS new_value FROM settings)
FULL JOIN (
    SELECT reruns.log_dir, setting, value AS old_value FROM reruns JOIN settings ON settings.log_dir = previous_log_dir
) USING (log_dir, setting)
JOIN reruns USING (log_dir) WHERE old_value IS DISTINCT FROM new_value"""

_STAGE_SUBMISSIONS_CTE = _event_cte(
    "submissions",
    "SparkListenerStageSubmitted",
    {
        "stage_id": _json_long("Stage Info", "Stage ID"),
        "stage_attempt": _json_long("Stage Info", "Stage Attempt ID"),
    },
    planned_tasks=_json_long("Stage Info", "Number of Tasks"),
)
_TASK_STARTS_CTE = _event_cte(
    "task_starts",
    "SparkListenerTaskStart",
    {"task_id": _json_long("Task Info", "Task ID")},
    stage_id=_json_long("Stage ID"),
    stage_attempt=_json_long("Stage Attempt ID"),
)
_STAGE_ATTEMPT_KEYS = "log_dir, stage_id, stage_attempt"

STAGE_STATES = f"""
WITH {LINES_CTE}, {STAGES_CTE}, {_STAGE_SUBMISSIONS_CTE}, {_TASK_STARTS_CTE}, {_TASKS_CTE}, {JOB_STARTS_CTE}, {JOB_ENDS_CTE},
named AS (
    SELECT {_STAGE_ATTEMPT_KEYS} FROM stages UNION SELECT {_STAGE_ATTEMPT_KEYS} FROM submissions
    UNION SELECT {_STAGE_ATTEMPT_KEYS} FROM task_starts UNION SELECT {_STAGE_ATTEMPT_KEYS} FROM tasks
),
done AS (
    SELECT {_STAGE_ATTEMPT_KEYS}, count(DISTINCT {_json_long("Task Info", "Index")}) AS done_tasks
    FROM tasks WHERE reason = 'Success' GROUP BY ALL
),
running AS (
    SELECT {_STAGE_ATTEMPT_KEYS}, count(*) AS running_tasks FROM task_starts ANTI JOIN tasks USING (log_dir, task_id) GROUP BY ALL
),
attempts AS (
    SELECT {_STAGE_ATTEMPT_KEYS}, error, done_tasks, running_tasks,
           CASE WHEN stages.seq_no IS NULL THEN 'active' WHEN error IS NULL THEN 'complete' ELSE 'failed' END AS state,
           coalesce(stages.planned_tasks, submissions.planned_tasks) AS planned
    FROM named LEFT JOIN stages USING ({_STAGE_ATTEMPT_KEYS}) LEFT JOIN submissions USING ({_STAGE_ATTEMPT_KEYS})
    LEFT JOIN done USING ({_STAGE_ATTEMPT_KEYS}) LEFT JOIN running USING ({_STAGE_ATTEMPT_KEYS})
    WHERE stage_id IS NOT NULL AND stage_attempt IS NOT NULL
),
listed AS (
    SELECT log_dir, stage_id, list_sort(list(DISTINCT job_id)) AS job_ids,
           bool_or(job_ends.seq_no IS NULL) AS is_awaited
    FROM (SELECT log_dir, job_id, unnest(stage_ids) AS stage_id FROM job_starts)
    LEFT JOIN job_ends USING (log_dir, job_id) WHERE stage_id IS NOT NULL GROUP BY ALL
)
SELECT log_dir, stage_id, coalesce(stage_attempt, 0)::INT AS stage_attempt,
       coalesce(state, CASE WHEN is_awaited THEN 'pending' ELSE 'skipped' END) AS stage_state,
       error AS failure_reason, coalesce(job_ids, []) AS job_ids, try_cast(planned AS INT) AS planned_tasks,
       coalesce(done_tasks, 0) AS done_tasks, coalesce(running_tasks, 0) AS running_tasks
FROM attempts FULL JOIN listed USING (log_dir, stage_id)"""
