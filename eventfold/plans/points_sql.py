"""DuckDB reference queries for `eventfold.plans.points`, run against views named after the input tables."""

_JOIN_CONDITION = """p.was_in_mpok AND p.mpok_id = m.aggregate_id
    AND p.parcel_origin_timestamp BETWEEN m.mpok_origin_timestamp AND m.mpok_origin_timestamp + INTERVAL 24 HOURS"""

PAIR_COLUMNS = """m.id AS mpok_event_id, m.mpok_origin_timestamp, m.aggregate_id,
    p.id AS parcel_id, p.was_in_mpok, p.mpok_id, p.parcel_origin_timestamp"""

SIGHTINGS = "sightings AS (SELECT * FROM parcel_events WHERE was_in_mpok AND mpok_id IS NOT NULL)"

_FEEDS_CTE = f"""{SIGHTINGS},
feeds AS (
    SELECT * FROM (
        SELECT 'mpok' AS feed, batch_no, mpok_origin_timestamp AS t FROM mpok_events
        UNION ALL SELECT 'parcel', batch_no, parcel_origin_timestamp FROM sightings
    ) WHERE t IS NOT NULL
)"""

# The sentinel batch (2147483647) adds a final row with the watermark that the next batch would use.
_LATENESS_CTE = f"""{_FEEDS_CTE},
batches AS (SELECT batch_no FROM mpok_events UNION SELECT batch_no FROM parcel_events UNION SELECT 2147483647),
watermarks AS (
    SELECT batch_no, CASE WHEN a < b THEN a WHEN a >= b THEN b END AS watermark
    FROM (
        SELECT batch_no,
            (SELECT max(t) FROM feeds f WHERE feed = 'mpok' AND f.batch_no < x.batch_no) - INTERVAL 3 MINUTES AS a,
            (SELECT max(t) FROM feeds f WHERE feed = 'parcel' AND f.batch_no < x.batch_no) - INTERVAL 24 HOURS AS b
        FROM batches x
    )
),
points AS (
    SELECT *, coalesce(mpok_origin_timestamp <= watermark, false) AS late
    FROM mpok_events JOIN watermarks USING (batch_no)
),
parcels AS (
    SELECT *, coalesce(parcel_origin_timestamp <= watermark, false) AS late
    FROM sightings JOIN watermarks USING (batch_no)
),
pairs_in_time AS (SELECT {PAIR_COLUMNS} FROM points m JOIN parcels p ON {_JOIN_CONDITION} WHERE NOT m.late AND NOT p.late)"""

ALL_PAIRS = f"SELECT {PAIR_COLUMNS} FROM mpok_events m JOIN parcel_events p ON {_JOIN_CONDITION}"

ON_TIME_PAIRS = f"WITH {_LATENESS_CTE} SELECT * FROM pairs_in_time"

MISSED_PAIRS = f"""
WITH {_LATENESS_CTE}
SELECT {PAIR_COLUMNS}, CASE WHEN m.late AND p.late THEN 'both' WHEN m.late THEN 'mpok' ELSE 'parcel' END AS late_side
FROM points m JOIN parcels p ON {_JOIN_CONDITION} WHERE m.late OR p.late"""

HOURLY_PAIRS = f"""
WITH {_LATENESS_CTE}
SELECT mpok_id, make_timestamp(floor(epoch(parcel_origin_timestamp) / 3600)::BIGINT * 3600000000) AS hour_start,
       count(*) AS pairs
FROM pairs_in_time GROUP BY ALL"""

IDLE_EVENTS = f"""
WITH {_LATENESS_CTE}
SELECT id AS mpok_event_id, aggregate_id, mpok_origin_timestamp FROM points m
WHERE NOT late
  AND mpok_origin_timestamp + INTERVAL 24 HOURS < (SELECT watermark FROM watermarks WHERE batch_no = 2147483647)
  AND NOT EXISTS (SELECT 1 FROM parcels p WHERE NOT p.late AND {_JOIN_CONDITION})"""

LATE_ROWS = f"""
WITH {_LATENESS_CTE}
SELECT batch_no, feed, watermark AS watermark_ts, count(*) AS arrived, count(*) FILTER (t <= watermark) AS dropped
FROM feeds JOIN watermarks USING (batch_no) GROUP BY ALL"""

DELAY_PROFILE = f"""
WITH {_FEEDS_CTE},
newest AS (
    SELECT feed, batch_no, (SELECT max(t) FROM feeds f WHERE f.feed = x.feed AND f.batch_no < x.batch_no) AS newest
    FROM (SELECT DISTINCT feed, batch_no FROM feeds) x
)
SELECT feed, delay_seconds, count(*) AS total_rows,
       count(*) FILTER (t <= newest - to_seconds(delay_seconds)) AS late_rows
FROM feeds JOIN newest USING (feed, batch_no), (VALUES (10), (180), (3600), (86400), (259200)) d(delay_seconds)
GROUP BY ALL"""

PARCELS_PER_EVENT = f"""
WITH points AS (SELECT DISTINCT * EXCLUDE (batch_no) FROM mpok_events),
parcels AS (SELECT DISTINCT * EXCLUDE (batch_no) FROM parcel_events)
SELECT m.id AS mpok_event_id, aggregate_id, mpok_origin_timestamp, count(p.id) AS sightings,
       count(DISTINCT p.id) AS parcels, min(parcel_origin_timestamp) AS first_seen
FROM points m LEFT JOIN parcels p ON {_JOIN_CONDITION} GROUP BY ALL"""

ATTRIBUTED_SIGHTINGS = f"""
WITH {SIGHTINGS}
SELECT p.id AS parcel_id, mpok_id, parcel_origin_timestamp, m.id AS mpok_event_id, mpok_origin_timestamp
FROM sightings p LEFT JOIN mpok_events m ON {_JOIN_CONDITION}
WHERE parcel_origin_timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY p.id, mpok_id, parcel_origin_timestamp ORDER BY mpok_origin_timestamp DESC, m.id DESC
) = 1"""

ACTIVE_HOURS = f"""
WITH {SIGHTINGS}
SELECT mpok_id, coalesce(sum(DISTINCT 1::BIGINT << hour), 0)::BIGINT AS hour_mask,
       count(DISTINCT hour)::INT AS active_hours
FROM (SELECT mpok_id, hour(make_timestamp(epoch_us(parcel_origin_timestamp))) AS hour FROM sightings)
GROUP BY mpok_id"""

EXACT_PARCELS_PER_POINT = f"""
WITH {SIGHTINGS}
SELECT mpok_id, count(DISTINCT make_timestamp(epoch_us(parcel_origin_timestamp))::DATE) AS active_days,
       count(DISTINCT id) AS parcels
FROM sightings WHERE parcel_origin_timestamp IS NOT NULL GROUP BY mpok_id"""

DISTINCT_ON_TIME_EVENTS = """
WITH watermarks AS (
    SELECT batch_no,
        (SELECT max(parcel_origin_timestamp) FROM parcel_events e WHERE e.batch_no < x.batch_no)
        - INTERVAL 24 HOURS AS watermark
    FROM (SELECT DISTINCT batch_no FROM parcel_events) x
)
SELECT id, was_in_mpok, mpok_id, parcel_origin_timestamp, min(batch_no) AS batch_no
FROM parcel_events JOIN watermarks USING (batch_no)
WHERE parcel_origin_timestamp IS NOT NULL AND (watermark IS NULL OR parcel_origin_timestamp > watermark)
GROUP BY ALL"""

POINT_TOTALS = f"""
WITH {SIGHTINGS}
SELECT mpok_id, count(*) AS sightings, max(parcel_origin_timestamp) AS last_seen FROM sightings GROUP BY mpok_id"""

ROUTE_TRAFFIC = f"""
WITH {SIGHTINGS},
steps AS (
    SELECT id, lag(mpok_id) OVER path AS from_mpok_id, mpok_id AS to_mpok_id, t - lag(t) OVER path AS micros
    FROM (SELECT DISTINCT id, mpok_id, epoch_us(parcel_origin_timestamp) AS t FROM sightings) WHERE t IS NOT NULL
    WINDOW path AS (PARTITION BY id ORDER BY t, mpok_id)
)
SELECT from_mpok_id, to_mpok_id, count(*) AS moves, count(DISTINCT id) AS parcels,
       median(micros) / 1e6 AS median_seconds, count(*) / sum(count(*)) OVER (PARTITION BY from_mpok_id) AS share
FROM steps WHERE from_mpok_id <> to_mpok_id GROUP BY from_mpok_id, to_mpok_id"""
