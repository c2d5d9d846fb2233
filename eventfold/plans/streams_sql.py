"""DuckDB reference queries for `eventfold.plans.streams`, run against views named after the input tables."""

from eventfold.plans import points_sql as points

READING_MESSAGES = (
    "SELECT * EXCLUDE (batch_no) FROM reading_messages WHERE topic = 'readings'"
)

TOPIC_SIZES = "SELECT topic, count(*) AS messages FROM reading_messages GROUP BY topic"

SIGHTINGS = f"WITH {points.SIGHTINGS} SELECT id, mpok_id, parcel_origin_timestamp FROM sightings"
