"""Zero-copy conversions between Arrow arrays and flat NumPy buffers, for executor-side code."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(sizes) + 1, dtype=np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concatenate_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and row offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat ``values`` and row offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the row offsets into a list array's flattened values."""
    return sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def concatenate_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``bounds``."""
    return list_array(lists.flatten(), list_offsets(lists)[bounds])


def interleave(mask: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Interleave two arrays, taking from ``first`` where ``mask`` is set, else from ``second``."""
    indices = np.where(mask, mask.cumsum(), len(first) + (~mask).cumsum()) - 1
    return pa.concat_arrays([first, second]).take(indices)


def slice_by_size(column: pa.Array, max_size: int) -> Iterator[slice]:
    """Yield row slices of up to ``max_size`` bytes or list elements; a larger row gets its own."""
    offsets = (
        list_offsets(column)
        if pa.types.is_list(column.type)
        else flatten_bytes(column)[1]
    )
    start = 0
    while start < len(column):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of one column, so that memory use does not depend on row count."""
    for batch in batches:
        for row_slice in slice_by_size(batch[column], max_size):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by a numeric key, so that no key spans two batches."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous row in any column."""
    starts = np.ones(len(columns[0]), dtype=bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts
