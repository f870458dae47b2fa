"""Helpers for ragged arrays: variable-length lists stored as flat NumPy arrays."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_parent_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each position in the flattened array."""
    return np.searchsorted(offsets, positions, side="right") - 1


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the start index of its run of consecutive equal rows."""
    is_start = is_run_start(*columns)
    return np.maximum.accumulate(np.where(is_start, np.arange(len(is_start)), 0))


def binary_array(content: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow array of the slices of ``content`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_rows(values: pa.BinaryArray, width: int) -> np.ndarray:
    """Convert fixed-width binary values to a ``uint8`` matrix with one row per value."""
    content = b"".join(values.to_numpy(zero_copy_only=False))
    return np.frombuffer(content, np.uint8).reshape(-1, width)
