"""Arrow and NumPy helpers for code that runs inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which all ``keys`` are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size exceeds ``limit`` by less than their last item."""
    for start, stop in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, stop)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack numeric segments into binary values, which Spark transfers much faster than arrays."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary(
    packed: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack :func:`pack_binary` output into values and offsets without copying the values."""
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an array column from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 4 << 20
) -> Batches:
    """Split batches to about ``max_bytes`` of ``text`` each. A single text is never split."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, rows: int = 1
) -> Batches:
    """Resize batches sorted by a numeric ``key`` to about ``rows`` rows without splitting a group.

    A batch exceeds ``rows`` by less than its last group, so the default yields one group per batch.
    The caller must ensure that group sizes are bounded.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        offsets = run_offsets(keys)
        if buffered and buffered[-1][key][-1].as_py() == keys[0]:
            buffered.append(batch[: offsets[1]])
            offsets = offsets[1:]
        for group_slice in slice_by_size(np.diff(offsets), rows):
            if buffered:
                yield pa.concat_batches(buffered)
            buffered = [batch[offsets[group_slice.start] : offsets[group_slice.stop]]]
    if buffered:
        yield pa.concat_batches(buffered)
