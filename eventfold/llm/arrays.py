"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start .. start + length - 1` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """Sum each sequence along the first axis. Empty sequences sum to zero."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        totals[non_empty] = np.add.reduceat(
            values[: offsets[-1]], offsets[non_empty], axis=0, dtype=totals.dtype
        )
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.r_[True, has_gap]], max_ends[np.r_[has_gap, True]]


def slice_by_budget(costs: np.ndarray, budget: int, max_items: int | None = None):
    """Yield consecutive slices with a total cost of at most `budget`. An item over budget gets its own slice."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1,
        )
        end = min(end, start + max_items) if max_items else end
        yield slice(start, end)
        start = end


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 finaliser, which is bijective and therefore collision-free."""
    values = values.astype(np.uint64) + _GOLDEN_RATIO_64
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit values."""
    hashes = left * _GOLDEN_RATIO_64
    hashes ^= hashes >> np.uint64(29)
    hashes += right
    return hashes


def build_struct_lists(offsets: np.ndarray, **fields) -> pa.ListArray:
    """Build an Arrow column with one list of structs per sequence."""
    values = pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_struct_lists(
    column: pa.ListArray,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Invert `build_struct_lists`, returning the list lengths (0 for null lists) and the flattened fields."""
    values = column.flatten()
    fields = {
        field.name: values.field(field.name).to_numpy(zero_copy_only=False)
        for field in values.type
    }
    return column.value_lengths().fill_null(0).to_numpy(), fields
