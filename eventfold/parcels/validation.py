"""Run data quality checks on batches of updates before they are applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_size, coalesce, col, count, lit

from eventfold.functions.columns import matching_check_names
from eventfold.functions.times import parse_minute
from eventfold.sources.schemas import TABLE_SCHEMAS, require_schema
from eventfold.sources.versions import write_with_quarantine


def inspect_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate updates, adding the occurrence count (`copies`), error counts and failed checks (`reasons`)."""

    def count_entries(predicate) -> Column:
        return coalesce(array_size(F.filter("statuses", predicate)), lit(0))

    return (
        updates.groupBy("batch_no", "code", "statuses")
        .agg(count("*").alias("copies"))
        .withColumns(
            {
                "entries": coalesce(array_size("statuses"), lit(0)),
                "null_statuses": count_entries(lambda entry: entry.status.isNull()),
                "bad_dates": count_entries(
                    lambda entry: parse_minute(entry.status_date).isNull()
                ),
            }
        )
        .withColumn(
            "reasons",
            matching_check_names(
                repeated=col("copies") > 1,
                null_code=col("code").isNull(),
                no_history=col("entries") == 0,
                null_status=col("null_statuses") > 0,
                bad_date=col("bad_dates") > 0,
            ),
        )
    )


def validate_updates(updates: DataFrame, folder: str) -> DataFrame:
    """Count validation errors per batch, and quarantine invalid updates with their reasons in `folder`."""
    inspected = inspect_updates(
        require_schema(updates, TABLE_SCHEMAS["parcel_updates"], "updates")
    )
    stored = write_with_quarantine(
        inspected,
        folder,
        faulty=array_size("reasons") > 0,
        evidence=["code", "statuses"],
    )

    def sum_with_duplicates(metric: Column) -> Column:
        return F.sum(metric.cast("bigint") * col("copies"))

    return stored.groupBy("batch_no").agg(
        F.sum("copies").alias("updates"),
        F.sum(col("copies") - 1).alias("repeated"),
        sum_with_duplicates(array_contains("reasons", "null_code")).alias("null_codes"),
        sum_with_duplicates(array_contains("reasons", "no_history")).alias(
            "no_history"
        ),
        *(
            sum_with_duplicates(col(name)).alias(name)
            for name in ("entries", "null_statuses", "bad_dates")
        ),
    )
