"""DuckDB SQL equivalents of `eventfold.plans.lookups`, run against views named after the source tables."""

from eventfold.plans import eventlogs_sql as logs
from eventfold.plans import messages_sql as messages
from eventfold.plans import parcels_sql as parcels
from eventfold.plans import points_sql as points

PARCEL_SERVICES = f"""
SELECT *, code[:2] AS service,
       CASE WHEN {parcels.IS_VALID_DATE} THEN try_strptime(status_date, '%Y-%m-%d %H:%M') END AS status_time
FROM parcel_states"""

PARCEL_STAGES = """
SELECT code, CASE WHEN dor THEN 'delivered' WHEN currently_pdd THEN 'out for delivery'
                  WHEN pdd THEN 'handed over before' ELSE 'on its way' END AS stage
FROM parcel_states"""

STATES_WITH_NON_NULL_FLAGS = (
    "SELECT * REPLACE (coalesce(dor, false) AS dor) FROM parcel_states"
)

STORED_STATES = "SELECT * FROM parcel_states"

STATES_WITHOUT_UPDATES = (
    "SELECT * FROM parcel_states ANTI JOIN parcel_updates USING (code)"
)

OPENING_STATUSES = (
    "SELECT code, batch_no, statuses[1].status AS opening_status FROM parcel_updates"
)

LAST_ENTRIES = """
SELECT code, batch_no, last.status_date, last.entry_no, last.status
FROM (
    SELECT *, list_sort(
        list_transform(statuses, lambda entry, i: {
            'dated': entry.status_date IS NOT NULL, 'status_date': entry.status_date, 'entry_no': (i - 1)::INT,
            'status': entry.status
        })
    )[-1] AS last
    FROM parcel_updates
)"""

UPDATES_WITH_DELIVERY = """
SELECT * FROM parcel_updates WHERE list_contains(list_transform(statuses, lambda entry: entry.status), 'DOR')"""

DISTINCT_ENTRIES = (
    f"WITH {parcels.ENTRIES_CTE} SELECT code, status, t AS status_time FROM entries"
)

UPDATES_WITH_STORED_FLAGS = """
SELECT code, batch_no, pdd, currently_pdd, dor FROM parcel_updates LEFT JOIN parcel_states USING (code)"""

STORED_AND_SENT_DATES = f"""
WITH {parcels.ELEMENTS_CTE}
SELECT code, s.status_date AS stored_date, (SELECT max(status_date) FROM elements e WHERE e.code = s.code) AS sent_date
FROM parcel_states s SEMI JOIN parcel_updates USING (code)"""

FLAGS_BY_STATUS = f"""
SELECT status, pdd, currently_pdd, dor, count(*) AS entries FROM ({parcels.ENTRY_PREVIEWS}) GROUP BY ALL"""

FIRST_STATE = f"WITH RECURSIVE {parcels.ELEMENTS_CTE}, {parcels.states('false', batch='0')} SELECT * FROM final_state"

MERGED_WITHOUT_DELETES = f"""
WITH merged AS ({parcels.STATE_AFTER_ONE_MERGE})
SELECT * FROM merged UNION ALL SELECT * FROM parcel_states ANTI JOIN merged USING (code)"""

SUMMARY_SINCE_STORED_STATE = f"WITH RECURSIVE {parcels.ELEMENTS_CTE}, {parcels.states('true')} {parcels.SUMMARY_OF_STATES}"

PARCEL_MILESTONES = f"""
WITH {parcels.ENTRIES_CTE}
SELECT code, first_pdd AS handed_over_at, first_dor AS delivered_at,
       strptime(status_date, '%Y-%m-%d %H:%M') AS last_time
FROM milestones"""

STATES_CORRECTED_BY_HISTORY = f"""
WITH {parcels.ENTRIES_CTE}
SELECT * FROM history_flags UNION ALL SELECT * FROM parcel_states ANTI JOIN history_flags USING (code)"""

DELETED_STATES = f"""
WITH RECURSIVE {parcels.ELEMENTS_CTE}, {parcels.states('true')}
SELECT s.* EXCLUDE (step) FROM states s JOIN steps next ON next.code = s.code AND next.step = s.step + 1
WHERE NOT present"""

POINT_EVENTS_BY_POINT = "SELECT aggregate_id AS mpok_id, id AS mpok_event_id, mpok_origin_timestamp FROM mpok_events"

POINT_EVENTS_IN_ORDER = """
SELECT * FROM mpok_events ORDER BY aggregate_id, mpok_origin_timestamp NULLS FIRST, id, batch_no"""

POINT_EVENTS_PER_HOUR = """
WITH timed AS (SELECT floor(epoch(mpok_origin_timestamp) / 3600)::BIGINT AS hour FROM mpok_events)
SELECT make_timestamp(hour * 3600000000) AS hour_start, count(timed.hour) AS events
FROM (SELECT unnest(generate_series(min(hour), max(hour))) AS hour FROM timed) LEFT JOIN timed USING (hour)
GROUP BY ALL"""

MATCHING_WINDOWS = "SELECT *, mpok_origin_timestamp + INTERVAL 24 HOURS AS matches_until FROM mpok_events"

EVENTS_INSIDE_POINTS = "SELECT * FROM parcel_events WHERE was_in_mpok"

EVENTS_WITH_POINT_ID = "SELECT * FROM parcel_events WHERE mpok_id IS NOT NULL"

CONTRADICTORY_EVENTS = (
    "SELECT * FROM parcel_events WHERE was_in_mpok <> coalesce(mpok_id > 0, false)"
)

TIMESTAMPED_FEED_UNION = f"""
WITH {points.SIGHTINGS}
SELECT * FROM (
    SELECT 'mpok' AS feed, id, aggregate_id AS mpok_id, mpok_origin_timestamp AS event_time, batch_no FROM mpok_events
    UNION ALL SELECT 'parcel', id, mpok_id, parcel_origin_timestamp, batch_no FROM sightings
) WHERE event_time IS NOT NULL"""

NEAR_MISSES = f"""
SELECT {points.PAIR_COLUMNS} FROM mpok_events m JOIN parcel_events p ON was_in_mpok AND mpok_id = aggregate_id
WHERE parcel_origin_timestamp BETWEEN mpok_origin_timestamp - INTERVAL 1 HOUR
    AND mpok_origin_timestamp - INTERVAL 1 SECOND"""

SIGHTINGS_PER_DAY = f"""
WITH {points.SIGHTINGS}
SELECT mpok_id, make_timestamp(epoch_us(parcel_origin_timestamp))::DATE AS event_date, count(*) AS sightings
FROM sightings GROUP BY ALL"""

EVENTS_PER_SHARD = (
    "SELECT id % 16 AS shard, count(*) AS events FROM parcel_events GROUP BY ALL"
)

LAST_PARCEL_EVENTS = """
SELECT * FROM parcel_events QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY parcel_origin_timestamp DESC NULLS LAST, batch_no DESC, mpok_id DESC NULLS LAST,
                             was_in_mpok DESC NULLS LAST
) = 1"""

LAST_KNOWN_POINTS = f"SELECT id, mpok_id FROM ({LAST_PARCEL_EVENTS})"

PARCELS_EVER_INSIDE = "SELECT id, coalesce(bool_or(was_in_mpok), false) AS ever_in_mpok FROM parcel_events GROUP BY id"

CUSTOMER_MESSAGES_AS_TEXT = f"""
SELECT partition_no, msg_offset, {messages.text("msg_key")} AS customer_key,
       {messages.text("msg_value")} AS customer_name
FROM customer_messages WHERE topic = 'customers'"""

CUSTOMER_ID_VARIANTS = f"""
SELECT DISTINCT {messages.text("msg_key")} AS customer_key, {messages.parse_number("customer_key", "BIGINT")} AS customer_id
FROM transaction_messages WHERE topic = 'transactions'"""

PARTITIONS_PER_KEY = f"""
SELECT {messages.text("msg_key")} AS customer_key, list_sort(list(DISTINCT partition_no)) AS partitions
FROM transaction_messages WHERE topic = 'transactions' GROUP BY ALL"""

RESUME_POSITIONS = """
SELECT topic, {'partition_no': partition_no, 'msg_offset': max(msg_offset) + 1} AS position
FROM reading_messages GROUP BY topic, partition_no"""

READING_TOKENS = f"""
SELECT partition_no, msg_offset, string_split({messages.text("msg_value")}, ',') AS tokens
FROM reading_messages WHERE topic = 'readings'"""

READING_DELAYS = f"""
SELECT partition_no, msg_offset, event_time, (floor(epoch(broker_ts)) - epoch(event_time))::BIGINT AS delay_seconds
FROM ({messages.TYPED_READINGS}) JOIN reading_messages USING (partition_no, msg_offset) WHERE topic = 'readings'"""

TYPED_DELIMITED_MESSAGES = " UNION ALL ".join(
    f"SELECT '{topic}' AS topic, * FROM (WITH {messages.delimited_readings_cte(topic)} {messages.WITH_EVENT_TIME})"
    for topic in ("readings", "heartbeats")
)

TYPED_JSON_READINGS = f"""
SELECT partition_no, msg_offset, {messages.text("msg_key")} AS sensor_key, object IS NOT NULL AS valid_json,
       CASE WHEN json_type(object, '$.id') = 'VARCHAR' THEN object ->> 'id' END AS id,
       {messages.json_integer("v", "INT")} AS v, {messages.json_integer("second", "BIGINT")} AS second
FROM {messages.json_objects_subquery("reading_messages", "readings-json")}"""

HOURLY_SENSOR_LISTS = f"""
WITH {messages.READINGS_CTE}
SELECT {messages.ordered_list_columns("id, make_timestamp(second // 3600 * 3600000000) AS hour_start")}
FROM readings WHERE second BETWEEN 0 AND 253402300799 GROUP BY id, hour_start"""

SENSOR_TOTALS = f"WITH {messages.READINGS_CTE} SELECT id, coalesce(sum(v), 0)::BIGINT AS total FROM readings GROUP BY id"

DECODED_COUNTS = """
SELECT 'readings' AS topic, count(*) AS decoded FROM reading_messages WHERE topic = 'readings'
UNION ALL SELECT 'readings-json', count(*) FROM reading_messages WHERE topic = 'readings-json'
UNION ALL SELECT 'transactions', count(*) FROM transaction_messages WHERE topic = 'transactions'"""

LOG_FILES_IN_ORDER = """
SELECT log_dir, file_name,
       row_number() OVER (PARTITION BY log_dir ORDER BY file_name = 'eventlog', file_name) AS file_no
FROM (SELECT DISTINCT log_dir, file_name FROM eventlog_lines WHERE starts_with(file_name, 'eventlog'))"""

LOG_CORRUPTION = f"""
SELECT log_dir, bool_or(tolerated) AS truncated, count(*) FILTER (NOT tolerated) AS damaged_lines
FROM ({logs.MALFORMED_LINES}) GROUP BY log_dir"""

UNKNOWN_PROPERTIES_PER_LOG = f"""
WITH {logs.SCREENED_CTE}
SELECT *, count(*) AS lines
FROM (SELECT log_dir, kind AS event_kind, unnest(unknown) AS property FROM screened WHERE is_known)
GROUP BY ALL"""

COMPLETED_STAGES = f"""
WITH {logs.LINES_CTE}, {logs.STAGES_CTE}
SELECT log_dir, stage_id, stage_attempt::INT AS stage_attempt, stage_name, planned_tasks,
       epoch_ms(submitted) AS submitted_at,
       stage_ms AS duration_ms, error
FROM stages"""
