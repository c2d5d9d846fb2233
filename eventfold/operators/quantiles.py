"""Exact quantiles without holding a group's values in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, shiftright, when

from eventfold.operators.slices import (
    group_sum,
    with_sliced_window_columns,
    running_sum,
)

_SLICE_BITS = 18


def ranked_histogram(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    copies: str | None = None,
    slice_bits: int = _SLICE_BITS,
) -> DataFrame:
    """Build a cumulative histogram of an integer column for `quantile`, with one row per group and distinct value.

    `occurrences` is the value's row count, `rank` is the cumulative count up to and including it,
    and `known` is the group's non-null count. Null gets its own row, so the histogram also yields
    exact counts, sums, minimums and maximums. No task processes more than 2^`slice_bits` values of
    a group. `copies` names an optional frequency weight column for pre-aggregated input.
    """
    histogram = rows.groupBy(*keys, value).agg(
        (F.sum(copies) if copies else count("*")).alias("occurrences")
    )
    weight = when(col(value).isNotNull(), col("occurrences")).otherwise(0)
    slice_by = shiftright(col(value).cast("bigint"), slice_bits)
    return with_sliced_window_columns(
        histogram,
        keys,
        slice_by,
        [value],
        rank=running_sum(weight),
        known=group_sum(weight),
    )


def quantile(value: str, fraction: float, condition: Column | None = None) -> Column:
    """Return an aggregate expression for the linearly interpolated quantile of one `ranked_histogram` group.

    `condition` selects the group when the aggregation spans several.
    """
    in_group = lit(True) if condition is None else condition
    position = (col("known") - 1) * lit(float(fraction))
    lower = F.min(when(in_group & (col("rank") > floor(position)), col(value))).cast(
        "double"
    )
    upper = F.min(when(in_group & (col("rank") > ceil(position)), col(value))).cast(
        "double"
    )
    return lower + (upper - lower) * F.max(when(in_group, position - floor(position)))


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **fractions: float
) -> DataFrame:
    """Compute the named quantiles of an integer column per group. Groups with only null values yield null."""
    quantile_columns = [
        quantile(value, fraction).alias(name) for name, fraction in fractions.items()
    ]
    return ranked_histogram(rows, keys, value).groupBy(*keys).agg(*quantile_columns)
