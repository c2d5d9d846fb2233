"""Decode log lines into typed tables. All tables are written in one pass, partitioned by `section`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, try_parse_json, when

from eventfold.eventlog.events import is_kind, log_position
from eventfold.eventlog.kinds import COMMON_KINDS, EventKind
from eventfold.eventlog.rare_kinds import RARE_KINDS
from eventfold.eventlog.screening import validate_lines
from eventfold.functions.aggregates import make_struct
from eventfold.operators.decode import with_columns_evaluated_once
from eventfold.sources.versions import write_next_version

QUARANTINE, OTHER = "quarantine", "other"
LINE_LOCATION_COLUMNS = ["log_dir", "file_name", "line_no", "position"]


def assign_sections(
    lines: DataFrame, known_kinds: DataFrame | None = None
) -> DataFrame:
    """Assign each line a `section`, and decode its fields into a struct column named after that section.

    If `known_kinds` is None, all built-in Spark event kinds are decoded regardless of their properties.
    Otherwise, only the kinds used by reports are decoded. Lines with a `fault` go to `quarantine` and
    accepted kinds without a schema go to `other`; both keep their raw text.
    """
    validated = validate_lines(lines, known_kinds, *COMMON_KINDS)
    rare_kinds = RARE_KINDS if known_kinds is None else ()
    if rare_kinds:
        # Also accept event classes from newer Spark versions, even though they have no schema here.
        is_spark_event = is_kind(*rare_kinds) | col("event_kind").startswith(
            "org.apache.spark."
        )
        validated = validated.withColumn(
            "fault", when(is_spark_event, None).otherwise(col("fault"))
        )
        # Read rare kinds from a variant to keep the schema used to parse every line narrow.
        validated = with_columns_evaluated_once(
            validated, rare_event=when(is_kind(*rare_kinds), try_parse_json("line"))
        )

    section = when(col("fault").isNotNull(), QUARANTINE)
    struct_columns = []
    for table, kinds in _group_kinds_by_table([*COMMON_KINDS, *rare_kinds]).items():
        section = section.when(is_kind(*kinds), table)
        struct_columns.append(
            when(
                col("section") == table,
                _build_fields_struct(kinds[0], is_rare=kinds[0] in rare_kinds),
            ).alias(table)
        )
    raw_line = when(col("section").isin(QUARANTINE, OTHER), col("line")).alias("line")
    return validated.withColumns(
        {"position": log_position(), "section": section.otherwise(OTHER)}
    ).select(
        *LINE_LOCATION_COLUMNS,
        "event_kind",
        "fault",
        "unknown_properties",
        raw_line,
        *struct_columns,
        "section",
    )


def decode_all_kinds(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write every built-in Spark event to its typed table without a shuffle, and return all sections.

    Only third-party kinds and malformed lines are quarantined. Unlike replay, this continues past malformed lines.
    """
    return write_next_version(
        assign_sections(lines), output_dir, partition_by=["section"]
    )


def select_typed_table(sections: DataFrame, table: str) -> DataFrame:
    """Select one typed table from the persisted sections, reading only its partition and columns."""
    return sections.filter(col("section") == table).select(
        *LINE_LOCATION_COLUMNS, "event_kind", f"{table}.*"
    )


def summarize_event_kinds(sections: DataFrame) -> DataFrame:
    """Count lines and distinct logs per event kind and `section`. The kind is null for malformed lines."""
    return sections.groupBy("event_kind", "section").agg(
        count("*").alias("lines"), count_distinct("log_dir").alias("logs")
    )


def _group_kinds_by_table(kinds: Sequence[EventKind]) -> dict[str, list[EventKind]]:
    kinds_by_table: dict[str, list[EventKind]] = {}
    for kind in kinds:
        kinds_by_table.setdefault(kind.table, []).append(kind)
    return kinds_by_table


def _build_fields_struct(kind: EventKind, is_rare: bool) -> Column:
    if is_rare:
        return make_struct(
            **{
                name: field.read_variant("rare_event")
                for name, field in kind.fields.items()
            }
        )
    return make_struct(
        **{name: field.read("event") for name, field in kind.fields.items()}
    )
