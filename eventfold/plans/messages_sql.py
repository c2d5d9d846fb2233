"""DuckDB SQL equivalents of `eventfold.plans.messages`, run against views named after the source tables."""


def text(payload: str) -> str:
    """Build SQL to decode bytes. DuckDB maps invalid bytes to '?', so malformed payloads must have no literal '?'."""
    return f"coalesce(try(decode({payload})), replace(decode({payload}, 'replace'), '?', chr(65533)))"


def parse_number(token: str, data_type: str) -> str:
    return rf"try_cast(regexp_extract({token}, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS {data_type})"


def json_integer(field: str, data_type: str) -> str:
    return (
        f"CASE WHEN json_type(object, '$.{field}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast(object ->> '{field}' AS {data_type}) END"
    )


def json_objects_subquery(table: str, topic: str) -> str:
    return f"""(
        SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text::JSON END END AS object
        FROM (SELECT *, {text("msg_value")} AS text FROM {table} WHERE topic = '{topic}')
    )"""


def ordered_list_columns(group_columns: str) -> str:
    order_by = "ORDER BY second NULLS FIRST, v NULLS FIRST"
    return f"""{group_columns},
        coalesce(list(v {order_by}) FILTER (v IS NOT NULL), []) AS vs,
        coalesce(list(second {order_by}) FILTER (second IS NOT NULL), []) AS seconds"""


def delimited_readings_cte(topic: str) -> str:
    return f"""
readings AS (
    SELECT partition_no, msg_offset, batch_no, tokens[1] AS id,
           {parse_number("tokens[2]", "INT")} AS v, {parse_number("tokens[3]", "BIGINT")} AS second
    FROM (SELECT *, string_split({text("msg_value")}, ',') AS tokens FROM reading_messages WHERE topic = '{topic}')
)"""


READINGS_CTE = delimited_readings_cte("readings")

TRANSACTIONS_CTE = f"""
transactions AS (
    SELECT partition_no, msg_offset, broker_ts, batch_no, msg_key, msg_value, {text("msg_key")} AS customer_key,
           object IS NULL AS bad_json,
           {json_integer("customer_id", "BIGINT")} AS customer_id,
           CASE WHEN json_type(object, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
                THEN try_cast(object ->> 'total' AS DECIMAL(18, 2)) END AS total
    FROM {json_objects_subquery("transaction_messages", "transactions")}
)"""

_CUSTOMERS_CTE = f"""
customers AS (
    SELECT *, {text("msg_key")} AS customer_key, {text("msg_value")} AS customer_name
    FROM customer_messages WHERE topic = 'customers' AND msg_key IS NOT NULL
),
last_customers AS (
    SELECT * FROM customers
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY broker_ts DESC, partition_no DESC, msg_offset DESC) = 1
)"""

_MESSAGES_CTE = """
messages AS (
    SELECT 'reading_messages' AS source_table, * FROM reading_messages
    UNION ALL SELECT 'customer_messages', * FROM customer_messages
    UNION ALL SELECT 'transaction_messages', * FROM transaction_messages
)"""

WITH_EVENT_TIME = """
SELECT partition_no, msg_offset, id, v, second,
       CASE WHEN second BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(second * 1000000) END AS event_time
FROM readings"""

TYPED_READINGS = f"WITH {READINGS_CTE} {WITH_EVENT_TIME}"

TYPED_TRANSACTIONS = f"""
WITH {TRANSACTIONS_CTE}
SELECT partition_no, msg_offset, customer_key, customer_id, total,
       CASE WHEN bad_json THEN 'bad_json' WHEN total IS NULL THEN 'bad_total'
            WHEN (customer_key = customer_id::VARCHAR) IS NOT TRUE THEN 'key_mismatch' END AS problem
FROM transactions"""

SENSOR_STATISTICS = f"""
WITH {READINGS_CTE}
SELECT id, count(v) AS n, coalesce(sum(v), 0)::BIGINT AS total, min(v) AS low, max(v) AS high, avg(v) AS mean,
       (count(v) * sum(v::HUGEINT * v) - sum(v) * sum(v)) / (count(v) * count(v)) AS variance
FROM readings WHERE id IS NOT NULL GROUP BY id"""

PEAK_VALUES = f"""
WITH {READINGS_CTE}
SELECT id, coalesce(list(v ORDER BY v DESC) FILTER (v IS NOT NULL), [])[:3] AS top_values,
       coalesce(list(copies ORDER BY v DESC) FILTER (v IS NOT NULL), [])[:3] AS top_counts
FROM (SELECT id, v, count(*) AS copies FROM readings WHERE id IS NOT NULL GROUP BY ALL) GROUP BY id"""

RUNNING_LISTS = (
    f"WITH {READINGS_CTE} SELECT {ordered_list_columns('id')} FROM readings GROUP BY id"
)

RUNNING_LISTS_PER_BATCH = f"""
WITH {READINGS_CTE}
SELECT {ordered_list_columns("touched.batch_no, touched.id")}
FROM (SELECT DISTINCT batch_no, id FROM readings) touched
JOIN readings r ON r.id IS NOT DISTINCT FROM touched.id AND r.batch_no <= touched.batch_no
GROUP BY touched.batch_no, touched.id"""

JSON_RUNNING_LISTS = f"""
WITH readings AS (
    SELECT object ->> 'id' AS id, {json_integer("v", "INT")} AS v, {json_integer("second", "BIGINT")} AS second
    FROM {json_objects_subquery("reading_messages", "readings-json")} WHERE json_type(object, '$.id') = 'VARCHAR'
)
SELECT {ordered_list_columns("id")} FROM readings GROUP BY id"""

READING_WINDOWS = f"""
WITH {READINGS_CTE},
kept AS (SELECT *, second // 60 * 60 AS minute FROM readings WHERE v IS NOT NULL AND second BETWEEN 0 AND 253402300799),
watermarks AS (
    SELECT batch_no, (SELECT max(second) FROM kept WHERE kept.batch_no < x.batch_no) - 10 AS watermark
    FROM (SELECT DISTINCT batch_no FROM kept) x
)
SELECT id, make_timestamp(minute * 1000000) AS window_start, count(*) AS readings, sum(v)::BIGINT AS total,
       min(v) AS low, max(v) AS high
FROM kept JOIN watermarks USING (batch_no) WHERE watermark IS NULL OR minute + 60 > watermark GROUP BY id, minute"""

READING_SESSIONS = f"""
WITH {READINGS_CTE},
marked AS (
    SELECT *, coalesce(second - lag(second) OVER (PARTITION BY id ORDER BY second) > 10, false)::INT AS opens
    FROM readings WHERE second BETWEEN 0 AND 253402300799
)
SELECT id, min(second) AS first_second, max(second) AS last_second, count(*) AS readings, sum(v)::BIGINT AS total
FROM (SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY second) AS session FROM marked) GROUP BY id, session"""

SPEND_TOTALS = f"""
WITH {TRANSACTIONS_CTE}, {_CUSTOMERS_CTE}
SELECT t.customer_key, customer_name,
       CASE WHEN c.msg_key IS NULL THEN 'unknown'
           WHEN customer_name IS NULL THEN 'removed' ELSE 'active' END AS standing,
       count(*) AS transactions, sum(total)::DECIMAL(28, 2) AS spent
FROM transactions t LEFT JOIN last_customers c ON c.msg_key = t.msg_key
WHERE t.msg_key IS NOT NULL AND total IS NOT NULL GROUP BY ALL"""

SPENDING = f"""
WITH {TRANSACTIONS_CTE}
SELECT customer_key, count(*) AS transactions, coalesce(sum(total) FILTER (total > 0), 0)::DECIMAL(28, 2) AS spent,
       coalesce(-sum(total) FILTER (total < 0), 0)::DECIMAL(28, 2) AS refunded, max(total) AS largest
FROM transactions WHERE msg_key IS NOT NULL AND total IS NOT NULL GROUP BY customer_key"""

CUSTOMER_NAMES_ASOF = f"""
WITH {TRANSACTIONS_CTE}, {_CUSTOMERS_CTE}
SELECT t.partition_no, t.msg_offset, t.customer_key, total, customer_name,
       CASE WHEN customer_name IS NOT NULL THEN c.broker_ts END AS known_since
FROM transactions t LEFT JOIN customers c ON c.msg_key = t.msg_key AND c.broker_ts <= t.broker_ts
QUALIFY row_number() OVER (
    PARTITION BY t.partition_no, t.msg_offset ORDER BY c.broker_ts DESC, c.partition_no DESC, c.msg_offset DESC
) = 1"""

CURRENT_CUSTOMERS = f"""
WITH {_CUSTOMERS_CTE}
SELECT customer_key, customer_name, broker_ts AS updated_at FROM last_customers WHERE customer_name IS NOT NULL"""

CUSTOMER_PAIRS = f"""
WITH {TRANSACTIONS_CTE}, {_CUSTOMERS_CTE}
SELECT t.partition_no AS txn_partition, t.msg_offset AS txn_offset, c.partition_no AS customer_partition,
       c.msg_offset AS customer_offset, t.customer_key, customer_name, total
FROM transactions t JOIN customers c ON c.msg_key = t.msg_key
WHERE total IS NOT NULL AND customer_name IS NOT NULL"""

CUSTOMER_PAIRS_WITHIN_A_DAY = f"""
{CUSTOMER_PAIRS} AND t.broker_ts BETWEEN c.broker_ts AND c.broker_ts + INTERVAL 24 HOURS"""

OFFSET_AUDIT = f"""
WITH {_MESSAGES_CTE}
SELECT source_table, topic, partition_no, count(*) AS messages, min(msg_offset) AS first_offset,
       max(msg_offset) + 1 AS next_offset, count(*) FILTER (step > 1) AS gaps,
       coalesce(sum(step - 1), 0)::BIGINT AS missing, count(*) - count(DISTINCT (msg_key, msg_value)) AS repeated
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER in_partition AS step
    FROM messages WINDOW in_partition AS (PARTITION BY source_table, topic, partition_no ORDER BY msg_offset)
) GROUP BY source_table, topic, partition_no"""

ARCHIVE_VOLUME = f"""
WITH {_MESSAGES_CTE}
SELECT topic, make_timestamp(epoch_us(broker_ts))::DATE AS broker_date, count(*) AS messages,
       count(*) FILTER (msg_value IS NULL) AS null_values,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM messages GROUP BY ALL"""

EXACT_KEY_COUNTS = f"""
SELECT feed, key, count(*) AS key_rows, (sum(count(*)) OVER (PARTITION BY feed))::BIGINT AS feed_rows
FROM (
    SELECT 'parcel' AS feed, mpok_id::VARCHAR AS key FROM parcel_events
    UNION ALL SELECT 'reading', {text("msg_key")} FROM reading_messages
    UNION ALL SELECT 'transaction', {text("msg_key")} FROM transaction_messages
) WHERE key IS NOT NULL GROUP BY feed, key"""

DAILY_LEDGER = f"""
WITH {TRANSACTIONS_CTE},
judged AS (
    SELECT *, coalesce(epoch_us(broker_ts) - lag(epoch_us(broker_ts)) OVER copies <= 10000000, false) AS is_retry
    FROM transactions WHERE msg_key IS NOT NULL AND total IS NOT NULL AND broker_ts IS NOT NULL
    WINDOW copies AS (PARTITION BY msg_key, msg_value ORDER BY broker_ts, partition_no, msg_offset)
)
SELECT *, (sum(amount) OVER (PARTITION BY customer_key ORDER BY ledger_date))::DECIMAL(28, 2) AS balance
FROM (
    SELECT customer_key, broker_ts::DATE AS ledger_date, count(*) FILTER (NOT is_retry) AS booked,
           count(*) FILTER (is_retry) AS retries,
           coalesce(sum(total) FILTER (NOT is_retry), 0)::DECIMAL(28, 2) AS amount
    FROM judged GROUP BY ALL
)"""
