"""Small numpy and Arrow helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, and where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For every element of several consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after another."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def find_sorted_indices(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The position of each value in a sorted array, or -1."""
    if not len(ordered):
        return np.full(values.shape, -1)
    nearest = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[nearest] == values, nearest, -1)


def chunk_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most the budget. A larger element gets a slice of its own."""
    bounds, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """One list for each pair of neighbouring bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of all lists, and the length of each list. A null list has none."""
    return (
        lists.flatten().to_numpy(zero_copy_only=False),
        lists.value_lengths().fill_null(0).to_numpy(),
    )


def to_binary_array(
    data: bytes | np.ndarray, bounds: np.ndarray
) -> pa.LargeBinaryArray:
    """The bytes between each pair of neighbouring bounds, without a copy."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


class DisjointSets:
    """Union-find over the integers below `size`, for many pairs at a time."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots[left], self.roots[right]
            apart = left != right
            left, right = left[apart], right[apart]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while len(left) and not np.array_equal(
                above := self.roots[self.roots], self.roots
            ):
                self.roots = above
