"""Helpers for reading and slicing Arrow string and binary arrays in a task, without a Python object per value."""

from collections import deque
from collections.abc import Callable, Iterator
from functools import wraps
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa

BatchTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_SLICE_BYTES = 2 << 20
_PREFETCH_BATCHES = 2


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, including the final end offset."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, "<i8" if is_large else "<i4", values.offset + len(values) + 1
    )[values.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the items between consecutive offsets."""
    byte_offsets = pa.py_buffer((offsets * data.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def row_slices(offsets: np.ndarray, target_size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices of about ``target_size`` items, so working memory does not grow with batch size."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*starts.tolist(), len(offsets) - 1])
    )


def with_columns(
    rows: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Return a batch with the given columns added, replacing any with the same name."""
    return pa.record_batch(
        dict(zip(rows.column_names, rows.columns, strict=True)) | columns
    )


def prefetch_batches[Batch](batches: Iterator[Batch]) -> Iterator[Batch]:
    """Read batches ahead, because writing large results can stall while the socket is full of unread input."""
    prefetched = deque(islice(batches, _PREFETCH_BATCHES))
    while prefetched:
        prefetched.extend(islice(batches, 1))
        yield prefetched.popleft()


def release_memory() -> None:
    """Release unused memory to the OS. Arrow and NumPy use separate allocators, and each retains its peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_memory_release(task: BatchTask) -> BatchTask:
    """Wrap a task to release its memory on completion, since its Python worker is reused by later stages."""

    @wraps(task)
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return wrapper
