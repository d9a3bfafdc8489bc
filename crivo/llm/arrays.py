"""Ragged array helpers: flat arrays split into runs by offsets, for vectorized processing of strings and lists."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    offsets[1:] = sizes
    return np.cumsum(offsets, out=offsets)


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all ``columns`` are constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each run. Empty runs sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def split_balanced_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return contiguous index ranges of roughly equal total size, each exceeding ``limit`` by at most one item."""
    offsets = sizes_to_offsets(sizes)
    split_points = np.linspace(0, offsets[-1], offsets[-1] // limit + 2)[:-1]
    return pairwise(
        np.unique(
            np.append(np.searchsorted(offsets, split_points), len(sizes))
        ).tolist()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective uint64 hash in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    binary_array = _to_non_null_binary(texts)
    _, offsets, data = binary_array.buffers()
    dtype = np.dtype(np.int64 if binary_array.type == pa.large_binary() else np.int32)
    offsets = np.frombuffer(
        offsets, dtype, len(binary_array) + 1, dtype.itemsize * binary_array.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_strings(texts: pa.Array) -> list[bytes]:
    """Return each value as UTF-8 bytes. Nulls are treated as empty."""
    return _to_non_null_binary(texts).to_numpy(zero_copy_only=False).tolist()


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode each value to a Python string. Nulls are treated as empty, and invalid UTF-8 is replaced with U+FFFD."""
    return [text.decode(errors="replace") for text in byte_strings(texts)]


def iter_string_chunks(texts: pa.Array, chunk_size: int = 4096) -> Iterator[list[str]]:
    """Apply ``decode_strings`` in chunks, since short strings take ten times as much memory as Python objects."""
    return (
        decode_strings(texts.slice(start, chunk_size))
        for start in range(0, len(texts), chunk_size)
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an array of non-null numeric lists."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), (offsets - offsets[0]).astype(np.int64)


def as_lists(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary array with one element per run of ``values``."""
    byte_offsets = (
        offsets if values.itemsize == 1 else offsets * np.int64(values.itemsize)
    )
    buffers = [
        None,
        pa.array(byte_offsets, pa.int32()).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _to_non_null_binary(texts: pa.Array) -> pa.Array:
    is_large = texts.type in (pa.large_string(), pa.large_binary())
    binary_array = texts.cast(pa.large_binary() if is_large else pa.binary())
    return binary_array.fill_null(b"") if binary_array.null_count else binary_array
