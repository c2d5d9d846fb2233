"""Checksums for verifying that a set of ids is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventfold.functions.aggregates import integer_sum, sum_and_count


def sums_by_remainder(df: DataFrame, column: str = "id", divisor: int = 2) -> DataFrame:
    """Group an integer column by its remainder `gid` and return its sum and a `stats` struct of sum and count.

    For consecutive ids the expected results have a closed form, so missing or duplicate rows are detectable.
    """
    return df.groupBy((col(column) % divisor).alias("gid")).agg(
        integer_sum()(column).alias(f"{column}_sum"),
        sum_and_count()(column).alias("stats"),
    )
