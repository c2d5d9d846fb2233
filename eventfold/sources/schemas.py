"""Input table schemas and schema validation."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

HISTORY_SCHEMA = (
    "code string, statuses array<struct<status: string, status_date: string>>"
)
PARCEL_STATE_SCHEMA = (
    "code string, status_date string, pdd boolean, currently_pdd boolean, dor boolean"
)
POINT_EVENT_SCHEMA = "id bigint, mpok_origin_timestamp timestamp, aggregate_id bigint"
PARCEL_EVENT_SCHEMA = (
    "id bigint, was_in_mpok boolean, mpok_id bigint, parcel_origin_timestamp timestamp"
)
MESSAGE_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, partition_no int, msg_offset bigint, "
    "broker_ts timestamp, timestamp_type int"
)
LOG_LINE_SCHEMA = "log_dir string, file_name string, line_no bigint, line string"

# `batch_no` identifies the input batch in which a row arrived.
TABLE_SCHEMAS = {
    "parcel_updates": f"{HISTORY_SCHEMA}, batch_no int",
    "parcel_states": PARCEL_STATE_SCHEMA,
    "mpok_events": f"{POINT_EVENT_SCHEMA}, batch_no int",
    "parcel_events": f"{PARCEL_EVENT_SCHEMA}, batch_no int",
    "reading_messages": f"{MESSAGE_SCHEMA}, batch_no int",
    "customer_messages": f"{MESSAGE_SCHEMA}, batch_no int",
    "transaction_messages": f"{MESSAGE_SCHEMA}, batch_no int",
    "eventlog_lines": LOG_LINE_SCHEMA,
    "eventlog_kinds": "event_kind string, known_properties array<string>",
}


class SchemaError(ValueError):
    """Raised when a column is missing or has an unexpected type."""


@cache
def _parse_ddl(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def to_struct_type(schema: StructType | str) -> StructType:
    return _parse_ddl(schema) if isinstance(schema, str) else schema


def require_schema(
    df: DataFrame, schema: StructType | str, dataset_name: str
) -> DataFrame:
    """Select the columns of `schema` in order. Raise `SchemaError` if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in to_struct_type(schema)
    }
    errors = [
        f"{name} should be {expected} but is {actual_types.get(name, 'missing')}"
        for name, expected in expected_types.items()
        if actual_types.get(name) != expected
    ]
    if errors:
        raise SchemaError(f"{dataset_name}: {'; '.join(errors)}")
    return df.select(*expected_types)
