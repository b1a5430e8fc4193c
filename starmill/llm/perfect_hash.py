"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui et al., 2009)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmill.llm.buffers import flatten_bytes, sizes_to_offsets
from starmill.llm.hashing import GOLDEN_RATIO_64, mix64, span_hashes

MAX_DISPLACEMENT = 2**12


class PerfectHash:
    """Maps ``n`` distinct, non-empty keys one-to-one onto ``n`` slots, with one probe per lookup.

    Keys are bucketed by hash. Each bucket stores a displacement that maps all of its keys to free
    slots. Single-key buckets store the key's slot instead.
    """

    def __init__(self, keys: pa.Array):
        hashes, self._size = _hash_keys(keys), len(keys)
        buckets = self._buckets(hashes)
        sizes = np.bincount(buckets, minlength=self._size)
        order = np.argsort(buckets)
        offsets = sizes_to_offsets(sizes)
        self._displacements = np.zeros(self._size, dtype=np.int64)
        self._numbers = np.full(self._size, -1)
        for size in range(sizes.max(), 1, -1):
            key_indices = order[offsets[:-1][sizes == size, None] + np.arange(size)]
            self._place(key_indices, hashes, buckets)

        singletons = order[offsets[:-1][sizes == 1]]
        free_slots = np.flatnonzero(self._numbers < 0)
        self._numbers[free_slots] = singletons
        self._displacements[buckets[singletons]] = ~free_slots
        self._keys = keys.take(self._numbers)

    def slots(self, values: pa.Array) -> np.ndarray:
        """Return the slot for each value. Values outside the key set map to an arbitrary slot."""
        hashes = _hash_keys(values)
        displacements = self._displacements[self._buckets(hashes)]
        return np.where(
            displacements < 0, ~displacements, self._displace(hashes, displacements)
        )

    def find(self, values: pa.Array) -> np.ndarray:
        """Return each value's index in the original keys, or -1 if it is not found."""
        slots = self.slots(values)
        is_key = pc.equal(self._keys.take(slots), values).to_numpy(zero_copy_only=False)
        return np.where(is_key, self._numbers[slots], -1)

    def _place(
        self, key_indices: np.ndarray, hashes: np.ndarray, buckets: np.ndarray
    ) -> None:
        """Assign displacements to equal-sized buckets, given as the rows of ``key_indices``."""
        for displacement in range(MAX_DISPLACEMENT):
            if not len(key_indices):
                return
            slots = self._displace(hashes[key_indices], np.array([displacement]))
            is_first = np.zeros(slots.size, dtype=bool)
            is_first[np.unique(slots, return_index=True)[1]] = True
            can_place = (
                (self._numbers[slots] < 0) & is_first.reshape(slots.shape)
            ).all(axis=1)
            self._numbers[slots[can_place]] = key_indices[can_place]
            self._displacements[buckets[key_indices[can_place, 0]]] = displacement
            key_indices = key_indices[~can_place]
        raise ValueError("The keys are not distinct")

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)).view(np.int64) * self._size >> 32

    def _displace(self, hashes: np.ndarray, displacements: np.ndarray) -> np.ndarray:
        return self._buckets(
            mix64(hashes ^ displacements.astype(np.uint64) * GOLDEN_RATIO_64)
        )


def _hash_keys(values: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(values)
    return span_hashes(data + np.uint16(1), offsets[:-1])
