"""Small helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    bool_or,
    call_function,
    coalesce,
    col,
    get,
    lit,
    shiftright,
    sort_array,
    when,
)

ColumnOrName = Column | str


def to_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a group's values, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def any_true(flag: ColumnOrName) -> Column:
    """Return whether `flag` is true in any row of a group. An all-null group yields false, not null."""
    return coalesce(bool_or(flag), lit(False))


def array_sum(values: ColumnOrName) -> Column:
    """Sum an array's non-null integers, returning 0 for an empty or null array."""
    zero = lit(0).cast("bigint")
    total = aggregate(values, zero, lambda acc, x: acc + coalesce(x, zero))
    return coalesce(total, zero)


def array_median(values: ColumnOrName) -> Column:
    """Return the median of a short array without nulls, or null if the array is empty."""
    sorted_values = sort_array(values)
    size = array_size(values)
    lower = get(sorted_values, shiftright(size - 1, 1))
    upper = get(sorted_values, shiftright(size, 1))
    return (lower.cast("double") + upper) / 2


def matching_check_names(**checks: Column) -> Column:
    """Return an array of the names of the checks that are true for a row."""
    return array_compact(
        array(*(when(condition, lit(name)) for name, condition in checks.items()))
    )


def first_matching_check_name(**checks: Column) -> Column:
    """Return the name of the first check that is true for a row, or null if none is."""
    return coalesce(*(when(condition, lit(name)) for name, condition in checks.items()))


def bitset_word_index(number: ColumnOrName) -> Column:
    """Return the index of the 64-bit word that holds `number` in a bitset."""
    return shiftright(to_column(number).cast("bigint"), 6)


def bitset_mask(number: ColumnOrName) -> Column:
    """Return the bitmask for `number` within its word. Aggregating with `bit_or` gives an exact, mergeable set."""
    position = to_column(number).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), position)
