"""Ragged array helpers that store many short ranges as flat NumPy arrays to avoid Python loops in tasks."""

import numpy as np
import pyarrow as pa


def spans(
    starts: np.ndarray | int, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand and concatenate the ranges, returning the range index and the value of each element."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(lengths) + lengths)[range_ids],
    )


def build_list_array(
    list_ids: np.ndarray, n_lists: int, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Build a list array from flat values and the list index of each. ``list_ids`` must be sorted ascending."""
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(list_ids, np.arange(n_lists + 1)), pa.int32()), values
    )
