"""A size-bounded cache of token IDs for text pieces, backed by Arrow arrays."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CAPACITY_BYTES = 24 * 2**20


class PieceCache:
    """Caches token IDs per distinct piece, evicting the newer half of the entries when full.

    Older entries are retained because frequent words tend to appear early.
    """

    def __init__(self, capacity_bytes: int = CAPACITY_BYTES):
        self._capacity_bytes = capacity_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(
        self, pieces: pa.Array, tokenize: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return token IDs for the distinct ``pieces``, calling ``tokenize`` on cache misses."""
        input_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            self._ids = pa.concat_arrays([self._ids, tokenize(pieces.take(misses))])
            self._pieces = pa.concat_arrays([self._pieces, pieces.take(misses)])
        token_ids = self._ids.take(cache_indices)
        while (
            len(self._ids)
            and self._pieces.nbytes + self._ids.nbytes > self._capacity_bytes
        ):
            half = len(self._ids) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        return token_ids
