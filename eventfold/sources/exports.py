"""Globally sorted file exports for downstream consumers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventfold.operators.skew import broadcast_if_small
from eventfold.session import get_shuffle_partitions
from eventfold.sources.versions import write_next_version

# Part file numbers are padded to five digits; beyond that, file names no longer sort in partition order.
_MAX_PARTS = 100_000


def export_sorted(
    df: DataFrame, order_by: Sequence[str], output_path: str
) -> DataFrame:
    """Write `df` so that reading the files in name order yields rows in ascending order, nulls first.

    Returns the exported data with a 1-based `row_no`. Each row number is derived from the row's index
    in its file plus the row count of all preceding files, so no task has to read more than one file.
    """
    if get_shuffle_partitions(df.sparkSession) <= _MAX_PARTS:
        sorted_df = df.orderBy(*order_by)
    else:
        sorted_df = df.repartitionByRange(_MAX_PARTS, *order_by).sortWithinPartitions(
            *order_by
        )
    exported_df = write_next_version(sorted_df, output_path).select(
        "*",
        col("_metadata.file_name").alias("_file"),
        col("_metadata.row_index").alias("_index"),
    )
    file_order_window = Window.orderBy("_file").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = (
        exported_df.groupBy("_file")
        .count()
        .select(
            "_file",
            (F.sum("count").over(file_order_window) - col("count")).alias("_offset"),
        )
    )
    return exported_df.join(broadcast_if_small(offsets), "_file").select(
        (col("_offset") + col("_index") + 1).alias("row_no"), *df.columns
    )
