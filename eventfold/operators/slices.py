"""Window functions over groups that are too large for one task.

`Window.partitionBy(key)` sends all rows of a key to a single task. This module splits each group
into slices along its sort order, such as the hour of a timestamp. The window is evaluated per
slice, and values needed from other slices are joined in from a table with one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lit,
    max_by,
    min_by,
    nullif,
    struct,
    when,
    xxhash64,
)

from eventfold.functions.columns import ColumnOrName, to_column


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into the steps that `with_sliced_window_columns` evaluates.

    local:   computes the value within a slice.
    summary: aggregates a slice, given each row's sort key.
    carry:   derives the value a slice needs from the other slices' summaries; null if there is none.
    combine: computes the value over the whole group from the local value and the carry.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def with_sliced_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    slice_by: Column,
    order_by: Sequence[ColumnOrName],
    **columns: SlicedWindowFunction,
) -> DataFrame:
    """Add window columns as if partitioned by `keys` and ordered by `order_by`.

    The sort order is ascending and must have no ties, and `slice_by` must be non-decreasing in that
    order. Null is treated as a regular key. A group that fits in one slice has no carry, so the
    table that is joined back stays small.
    """
    # Structs give null-safe equality, and the leading hash lets the sorts skip most struct comparisons.
    slice_key = {
        "_hash": xxhash64(*keys),
        "_slice": struct(struct(*keys).alias("group"), slice_by.alias("number")),
    }
    sliced = rows.withColumns(slice_key)
    within_slice = Window.partitionBy(*slice_key).orderBy(*order_by)
    across_slices = Window.partitionBy("_hash", "_slice.group").orderBy("_slice.number")

    carry_names = {name: f"_carry_{name}" for name in columns}
    carries = (
        sliced.groupBy(*slice_key)
        .agg(
            *(
                func.summary(struct(*order_by)).alias(name)
                for name, func in columns.items()
            )
        )
        .select(
            *slice_key,
            *(
                func.carry(col(name), across_slices).alias(carry_names[name])
                for name, func in columns.items()
            ),
        )
        .dropna(how="all", subset=list(carry_names.values()))
    )
    return (
        sliced.withColumns(
            {name: func.local(within_slice) for name, func in columns.items()}
        )
        .join(carries, list(slice_key), "left")
        .withColumns(
            {
                name: func.combine(col(name), col(carry_names[name]))
                for name, func in columns.items()
            }
        )
        .drop(*slice_key, *carry_names.values())
    )


def running_sum(value: ColumnOrName) -> SlicedWindowFunction:
    """Sum a non-null column up to and including the current row."""
    return SlicedWindowFunction(
        local=lambda window: F.sum(value).over(_frame_up_to(window, Window.currentRow)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda slice_sums, window: F.sum(slice_sums).over(
            _frame_up_to(window, -1)
        ),
        combine=_add_carry,
    )


def row_number() -> SlicedWindowFunction:
    """Compute the 1-based row number within the group as a 64-bit integer."""
    return running_sum(lit(1))


def group_sum(value: ColumnOrName) -> SlicedWindowFunction:
    """Sum a non-null column over the whole group."""
    return SlicedWindowFunction(
        local=lambda window: F.sum(value).over(
            _frame_up_to(window, Window.unboundedFollowing)
        ),
        summary=lambda sort_key: F.sum(value),
        carry=lambda slice_sums, window: nullif(
            F.sum(slice_sums).over(_frame_up_to(window, Window.unboundedFollowing))
            - slice_sums,
            lit(0),
        ),
        combine=_add_carry,
    )


def lag(value: ColumnOrName) -> SlicedWindowFunction:
    """Get the value from the previous row, or null for the first row."""
    return _offset_window_function(value, F.lag, max_by)


def lead(value: ColumnOrName) -> SlicedWindowFunction:
    """Get the value from the next row, or null for the last row."""
    return _offset_window_function(value, F.lead, min_by)


def last_non_null(value: ColumnOrName) -> SlicedWindowFunction:
    """Forward-fill with the last non-null value up to and including the current row."""
    value = to_column(value)
    return SlicedWindowFunction(
        local=lambda window: last(value, ignorenulls=True).over(
            _frame_up_to(window, Window.currentRow)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carry=lambda last_values, window: last(last_values, ignorenulls=True).over(
            _frame_up_to(window, -1)
        ),
        combine=coalesce,
    )


def _offset_window_function(
    value: ColumnOrName,
    offset_func: Callable[..., Column],
    boundary_agg: Callable[..., Column],
) -> SlicedWindowFunction:
    # Wrap the value in a struct to distinguish a null in the adjacent row from having no adjacent row.
    wrapped = struct(to_column(value).alias("value"))
    return SlicedWindowFunction(
        local=lambda window: offset_func(wrapped).over(window),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        carry=lambda boundary_values, window: offset_func(boundary_values).over(window),
        combine=lambda local, carry: coalesce(local, carry)["value"],
    )


def _frame_up_to(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _add_carry(local: Column, carry: Column) -> Column:
    return local + coalesce(carry, lit(0))
