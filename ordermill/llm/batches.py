"""Arrow and NumPy helpers for tasks, which keep the memory of a Python worker bounded."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What a row counts as besides its text, so that a slice of empty texts is bounded too.
_ROW_BYTES = 256


def release_memory() -> None:
    """Hand back what Arrow has freed. A worker lives on, and would keep its peak to the end."""
    pa.default_memory_pool().release_unused()


def slice_bounds(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Cut texts into runs of at most ``max_bytes``; a longer text is a run of its own."""
    ends = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + np.int64(_ROW_BYTES)
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, int(np.searchsorted(ends, ends[start] + max_bytes, "right")) - 1
        )
        yield slice(start, stop)
        release_memory()
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``max_bytes`` of ``text``, or of one row."""
    for batch in batches:
        for bounds in slice_bounds(batch["text"], max_bytes):
            yield batch[bounds]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """The sum of each run, 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stable order by key, the distinct keys, and the offsets of their groups in that order."""
    distinct, sizes = np.unique(keys, return_counts=True)
    return np.argsort(keys, kind="stable"), distinct, lengths_to_offsets(sizes)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; for integers much faster than ``np.unique``."""
    ordered = np.sort(values)
    first = np.ones(len(values), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    return ordered[first]


def find_sorted(haystack: np.ndarray, needles: np.ndarray) -> np.ndarray:
    """The position of each needle in a sorted array, or -1."""
    if not len(haystack):
        return np.full(len(needles), -1)
    places = np.searchsorted(haystack, needles).clip(max=len(haystack) - 1)
    return np.where(haystack[places] == needles, places, -1)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and their offsets. A null is empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`text_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """One list per run."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The reverse of :func:`list_array`."""
    lists = lists.combine_chunks()
    return lists.flatten(), lengths_to_offsets(lists.value_lengths().to_numpy())
