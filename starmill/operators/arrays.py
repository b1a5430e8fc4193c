"""Helpers for operators that run NumPy inside Spark tasks."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with each task, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into row indices and values, skipping null lists."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return flatten_lists(vectors)[1].to_numpy().reshape(len(vectors), -1)


def to_list_array(values: np.ndarray) -> pa.ListArray:
    """Convert an array to an Arrow list array, with one flat list per first-axis entry."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * math.prod(values.shape[1:])
    return pa.ListArray.from_arrays(offsets, values.ravel())


def factorize(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of a non-null column and each row's index into them."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    encoded = values.dictionary_encode()
    uniques, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return uniques, inverse[encoded.indices.to_numpy()]


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer with its row indices in ascending order."""
    order = np.argsort(values, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(values[order])) + 1):
        if len(indices):
            yield int(values[indices[0]]), indices


def search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up values in a sorted, non-empty array, returning a match mask and matched indices."""
    indices = np.searchsorted(sorted_array, values).clip(max=len(sorted_array) - 1)
    found = sorted_array[indices] == values
    return found, indices[found]


def top_k_indices_per_row(rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` highest positive scores in a sparse matrix.

    Ties go to the earlier entry. A fast sort on float32 scores prunes most entries first.
    """
    sort_keys = rows << 32 | ~scores.astype(np.float32).view(np.uint32)
    lengths = np.bincount(rows)
    kth_index = np.cumsum(lengths) - np.maximum(lengths - k, 0) - 1
    candidates = np.flatnonzero(sort_keys <= np.sort(sort_keys)[kth_index][rows])

    order = candidates[np.lexsort((-scores[candidates], rows[candidates]))]
    in_top_k = np.ones(len(order), dtype=bool)
    in_top_k[k:] = rows[order[k:]] != rows[order[:-k]]
    return order[in_top_k]


register_pickle_by_value(__name__)
