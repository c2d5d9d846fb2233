"""DuckDB reference queries for `eventfold.plans.parcels`, run against views named after the input tables."""

ELEMENTS_CTE = """
elements AS (
    SELECT code, batch_no, (entry_no - 1)::INT AS entry_no, entry.status AS status, entry.status_date AS status_date
    FROM (
        SELECT code, batch_no, unnest(statuses) AS entry, generate_subscripts(statuses, 1) AS entry_no
        FROM parcel_updates
    )
)"""

IS_VALID_DATE = "coalesce(strftime(try_strptime(status_date, '%Y-%m-%d %H:%M'), '%Y-%m-%d %H:%M') = status_date, false)"

ENTRIES_CTE = f"""{ELEMENTS_CTE},
entries AS (
    SELECT DISTINCT code, status, status_date, try_strptime(status_date, '%Y-%m-%d %H:%M') AS t
    FROM elements
    WHERE code IS NOT NULL AND status IS NOT NULL AND {IS_VALID_DATE}
),
milestones AS (
    SELECT code, min(t) FILTER (status = 'PDD') AS first_pdd, min(t) FILTER (status = 'DOR') AS first_dor,
           max(status_date) AS status_date
    FROM entries GROUP BY code
),
history_flags AS (
    SELECT code, status_date, pdd, pdd AND first_dor IS NULL AS currently_pdd, first_dor IS NOT NULL AS dor
    FROM (SELECT *, coalesce(first_pdd <= coalesce(first_dor, first_pdd), false) AS pdd FROM milestones)
),
handovers AS (
    SELECT m.code, first_pdd, min(e.t) AS delivery
    FROM milestones m LEFT JOIN entries e ON e.code = m.code AND e.status = 'DOR' AND e.t >= first_pdd
    WHERE first_pdd IS NOT NULL GROUP BY ALL
)"""


def states(initial_filter: str, batch: str = "batch_no") -> str:
    """Build CTEs that apply batches in order, with `states` holding the full state table after each `step`."""
    return f"""
batches AS (SELECT *, row_number() OVER (ORDER BY batch) AS step
    FROM (SELECT DISTINCT {batch} AS batch FROM parcel_updates)),
deciding AS (
    SELECT code, {batch} AS batch, status, status_date FROM elements
    QUALIFY row_number() OVER (
        PARTITION BY code, batch ORDER BY status_date DESC NULLS LAST, entry_no DESC, status DESC NULLS LAST
    ) = 1
),
sent AS (
    SELECT m.code, step, d.code IS NOT NULL AS has_entry, status, status_date
    FROM (SELECT DISTINCT code, {batch} AS batch FROM parcel_updates WHERE code IS NOT NULL) m
    JOIN batches USING (batch) LEFT JOIN deciding d ON d.code = m.code AND d.batch = m.batch
),
initial AS (SELECT * FROM parcel_states WHERE {initial_filter}),
steps AS (
    SELECT code, 0::BIGINT AS step, initial.code IS NOT NULL AS present, status_date, pdd, currently_pdd, dor
    FROM (SELECT code FROM initial UNION SELECT code FROM sent) LEFT JOIN initial USING (code)
    UNION ALL
    SELECT s.code, s.step + 1, coalesce(has_entry, present),
           CASE WHEN has_entry IS NULL THEN s.status_date WHEN has_entry THEN u.status_date END,
           CASE WHEN has_entry IS NULL THEN pdd
                WHEN has_entry THEN CASE WHEN status = 'PDD' THEN true ELSE coalesce(pdd, false) END END,
           CASE WHEN has_entry IS NULL THEN currently_pdd
                WHEN has_entry THEN CASE status WHEN 'PDD' THEN true WHEN 'DOR' THEN false
                                    ELSE coalesce(currently_pdd, false) END END,
           CASE WHEN has_entry IS NULL THEN dor WHEN has_entry THEN status = 'DOR' END
    FROM steps s LEFT JOIN sent u ON u.code = s.code AND u.step = s.step + 1
    WHERE s.step < (SELECT count(*) FROM batches)
),
states AS (SELECT * EXCLUDE (present) FROM steps WHERE present),
final_state AS (SELECT * EXCLUDE (step) FROM states WHERE step = (SELECT count(*) FROM batches))"""


STATE_FROM_EMPTY = (
    f"WITH RECURSIVE {ELEMENTS_CTE}, {states('false')} SELECT * FROM final_state"
)

STATE_FROM_STORED = (
    f"WITH RECURSIVE {ELEMENTS_CTE}, {states('true')} SELECT * FROM final_state"
)

STATE_AFTER_ONE_MERGE = f"WITH RECURSIVE {ELEMENTS_CTE}, {states('true', batch='0')} SELECT * FROM final_state"

SUMMARY_OF_STATES = """
SELECT code, arg_max(pdd, step) AS pdd, arg_max(currently_pdd, step) AS currently_pdd,
       coalesce(bool_or(dor), false) AS ever_dor
FROM states GROUP BY code"""

STATE_SUMMARY = f"WITH RECURSIVE {ELEMENTS_CTE}, {states('false')} {SUMMARY_OF_STATES}"

STATE_CHANGES = f"""
WITH RECURSIVE {ELEMENTS_CTE}, {states('true')}
SELECT batch AS batch_no, a.code,
       CASE WHEN NOT b.present THEN 'insert' WHEN NOT a.present THEN 'delete' ELSE 'update' END AS change_kind,
       a.status_date, a.pdd, a.currently_pdd, a.dor
FROM steps a JOIN steps b ON b.code = a.code AND b.step = a.step - 1 JOIN batches ON batches.step = a.step
WHERE (a.present, a.status_date, a.pdd, a.currently_pdd, a.dor)
      IS DISTINCT FROM (b.present, b.status_date, b.pdd, b.currently_pdd, b.dor)"""

STATE_AUDIT = f"""
WITH RECURSIVE {ENTRIES_CTE}, {states('false')}
SELECT * FROM (
    SELECT code,
           coalesce(f.pdd, false) AS folded_pdd, coalesce(f.currently_pdd, false) AS folded_currently_pdd,
           coalesce(f.dor, false) AS folded_dor,
           coalesce(h.pdd, false) AS history_pdd, coalesce(h.currently_pdd, false) AS history_currently_pdd,
           coalesce(h.dor, false) AS history_dor
    FROM final_state f FULL JOIN history_flags h USING (code)
)
WHERE folded_pdd <> history_pdd OR folded_currently_pdd <> history_currently_pdd OR folded_dor <> history_dor"""

ENTRY_PREVIEWS = f"""
WITH {ELEMENTS_CTE}
SELECT e.code, batch_no, status, e.status_date, s.code IS NOT NULL AS known,
       CASE WHEN status = 'PDD' THEN true ELSE coalesce(pdd, false) END AS pdd,
       CASE status WHEN 'PDD' THEN true WHEN 'DOR' THEN false ELSE coalesce(currently_pdd, false) END AS currently_pdd,
       status = 'DOR' AS dor
FROM elements e LEFT JOIN parcel_states s ON s.code = e.code
WHERE e.code IS NOT NULL"""

STALE_STATES = """
SELECT * FROM parcel_states s
WHERE dor IS NOT TRUE AND NOT EXISTS (SELECT 1 FROM parcel_updates u WHERE u.code = s.code)"""

UPDATE_QUALITY_CHECKS = f"""
WITH {ELEMENTS_CTE}
SELECT batch_no, updates, updates - different AS repeated, null_codes, no_history, coalesce(entries, 0) AS entries,
       coalesce(null_statuses, 0) AS null_statuses, coalesce(bad_dates, 0) AS bad_dates
FROM (
    SELECT batch_no, count(*) AS updates, count(DISTINCT (code, statuses)) AS different,
           count(*) FILTER (code IS NULL) AS null_codes, count(*) FILTER (coalesce(len(statuses), 0) = 0) AS no_history
    FROM parcel_updates GROUP BY batch_no
) LEFT JOIN (
    SELECT batch_no, count(*) AS entries, count(*) FILTER (status IS NULL) AS null_statuses,
           count(*) FILTER (NOT {IS_VALID_DATE}) AS bad_dates
    FROM elements GROUP BY batch_no
) USING (batch_no)"""

SORTED_ENTRIES = f"""
WITH {ELEMENTS_CTE}
SELECT row_number() OVER (ORDER BY code NULLS FIRST, status_date NULLS FIRST, status NULLS FIRST) AS row_no, *
FROM (SELECT DISTINCT code, status_date, status FROM elements)"""

STATUS_SETS = f"""
WITH {ELEMENTS_CTE},
last_elements AS (
    SELECT code, status AS last_status, status_date AS last_date FROM elements
    QUALIFY row_number() OVER (
        PARTITION BY code ORDER BY batch_no DESC, status_date DESC NULLS LAST, entry_no DESC, status DESC NULLS LAST
    ) = 1
)
SELECT * FROM (
    SELECT code, list_sort(list_distinct(list(status))) AS statuses,
           coalesce(bool_or(status = 'DOR'), false) AS ever_dor
    FROM elements GROUP BY code
) JOIN last_elements USING (code)"""

FLAGS_FROM_HISTORY = f"WITH {ENTRIES_CTE} SELECT * FROM history_flags"

COMPACT_HISTORIES = f"""
WITH {ENTRIES_CTE}
SELECT code, list({{'status': status, 'status_date': status_date}} ORDER BY t, status DESC) AS statuses,
       count(*)::INT AS entries
FROM entries GROUP BY code"""

STATUS_PERIODS = f"""
WITH {ENTRIES_CTE},
starts AS (
    SELECT * FROM entries QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY code ORDER BY t, status DESC)
)
SELECT code, (row_number() OVER in_order)::INT AS period_no, status, t AS valid_from, lead(t) OVER in_order AS valid_to
FROM starts WINDOW in_order AS (PARTITION BY code ORDER BY t, status DESC)"""

REACTIVATED_PARCELS = f"""
WITH {ENTRIES_CTE}
SELECT code, first_dor AS delivered_at, min(t) AS revived_at, count(*) AS revivals
FROM entries JOIN milestones USING (code) WHERE status = 'PDD' AND t > first_dor GROUP BY ALL"""

DELIVERY_TIMES = f"""
WITH {ENTRIES_CTE}
SELECT first_pdd::DATE AS handover_date, count(*) AS parcels, count(minutes) AS delivered, avg(minutes) AS mean_minutes,
       quantile_cont(minutes, 0.5) AS p50_minutes, quantile_cont(minutes, 0.9) AS p90_minutes
FROM (SELECT *, date_diff('minute', first_pdd, delivery) AS minutes FROM handovers) GROUP BY ALL"""

DAILY_BACKLOG = f"""
WITH {ENTRIES_CTE},
stays AS (
    SELECT first_pdd::DATE AS entered_on, first_dor::DATE AS left_on FROM milestones
    WHERE first_pdd <= coalesce(first_dor, first_pdd)
),
days AS (
    SELECT unnest(generate_series(min(entered_on), max(greatest(entered_on, left_on)), INTERVAL 1 DAY))::DATE AS day
    FROM stays
)
SELECT day AS backlog_date,
       (SELECT count(*) FROM stays WHERE entered_on = day) AS entered,
       (SELECT count(*) FROM stays WHERE left_on = day) AS delivered,
       (SELECT count(*) FROM stays WHERE entered_on <= day AND coalesce(left_on > day, true)) AS waiting
FROM days"""

STATUS_TRANSITIONS = f"""
WITH {ENTRIES_CTE}
SELECT status, next_status, count(*) AS steps
FROM (SELECT status, lead(status) OVER (PARTITION BY code ORDER BY t, status DESC) AS next_status FROM entries)
GROUP BY ALL"""

HELD_OUT_HANDOVERS = f"""
WITH {ENTRIES_CTE}, clock AS (SELECT max(t) AS now FROM entries)
SELECT code, first_pdd AS handed_over_at, coalesce(delivery <= first_pdd + INTERVAL 24 HOURS, false) AS on_time
FROM handovers, clock WHERE first_pdd BETWEEN now - INTERVAL 4 DAYS AND now - INTERVAL 1 DAY"""

OVERDUE_PARCELS = f"""
WITH {ENTRIES_CTE}, clock AS (SELECT max(t) AS now FROM entries)
SELECT code, first_pdd AS handed_over_at, date_diff('minute', first_pdd, now) AS waiting_minutes
FROM milestones, clock WHERE first_dor IS NULL AND first_pdd < now - INTERVAL 48 HOURS"""

RETAINED_STATES = f"""
WITH RECURSIVE {ELEMENTS_CTE}, {states("true")}
SELECT batch AS batch_no, code, status_date, pdd, currently_pdd, dor FROM states JOIN batches USING (step)
WHERE step = 1 OR step > (SELECT max(step) - 2 FROM batches)"""
