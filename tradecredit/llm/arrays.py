"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
_MIX_INCREMENT = 0x9E3779B97F4A7C15
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row along the last axis. Empty rows sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(
        (*values.shape[:-1], len(non_empty)), np.result_type(values, np.int64)
    )
    if non_empty.any():
        sums[..., non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], axis=-1)
    return sums


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.r_[True, sorted_values[1:] != sorted_values[:-1]][: len(sorted_values)]
    )


def count_unique(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and their counts."""
    sorted_keys = np.sort(keys)
    starts = run_starts(sorted_keys)
    return sorted_keys[starts], np.diff(starts, append=len(sorted_keys))


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    hashed = keys.astype(np.uint64) + _MIX_INCREMENT
    for shift, multiplier in _MIX_STEPS:
        hashed ^= hashed >> shift
        hashed *= multiplier
    return hashed ^ hashed >> 31


def splitmix64_scalar(key: int) -> int:
    """Compute ``splitmix64`` for a single integer."""
    hashed = (key + _MIX_INCREMENT) % 2**64
    for shift, multiplier in _MIX_STEPS:
        hashed = (hashed ^ hashed >> shift) * multiplier % 2**64
    return hashed ^ hashed >> 31


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary array. Nulls are empty rows."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per row, without copying the values."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
