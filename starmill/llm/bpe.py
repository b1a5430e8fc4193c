"""Byte-level BPE encoding and decoding with a vocabulary of ranked tokens.

Encoding has two tiers. A minimal perfect hash resolves pre-tokens that are in the vocabulary.
The rest are merged from individual bytes using a linked list and a heap of ranked pairs, which
takes O(n log n) in the pre-token length. Neither encoding nor decoding requires a shuffle.
"""

import base64
from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm import corpus
from starmill.llm.buffers import (
    binary_array,
    concatenate_lists,
    flatten_bytes,
    interleave,
    list_offsets,
    matrix_to_list_array,
)
from starmill.llm.perfect_hash import PerfectHash
from starmill.llm.piece_cache import PieceCache
from starmill.llm.pretokens import (
    STANDARD_PATTERN,
    PatternSplitter,
    StandardSplitter,
    splitter_for,
)

ENCODE_BATCH_SIZE = 3 * 2**19


class BytePairCodec:
    """Encodes and decodes Arrow arrays. A token's id is its rank; lower ranks merge first."""

    def __init__(
        self, ranks: Mapping[bytes, int], splitter: PatternSplitter | StandardSplitter
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold every single byte")
        self.size = max(ranks.values()) + 1
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(map(tokens.get, range(self.size)), pa.binary())
        self._ranks = {token: rank for token, rank in ranks.items() if token}
        self._whole_tokens = PerfectHash(pa.array(list(self._ranks), pa.binary()))
        self._whole_ids = np.array(list(self._ranks.values()), dtype=np.int32)
        self._splitter = splitter
        self._merged = PieceCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pretokens = self._splitter.split(texts)
        dict_encoded = pretokens.flatten().dictionary_encode()
        vocab_indices = self._whole_tokens.find(dict_encoded.dictionary)
        needs_merge = vocab_indices < 0
        matched_ids = matrix_to_list_array(
            self._whole_ids[vocab_indices[~needs_merge], None]
        )
        merged_ids = self._merged.ids_of(
            dict_encoded.dictionary.filter(needs_merge), self._merge_all
        )
        ids = interleave(needs_merge, merged_ids, matched_ids).take(
            dict_encoded.indices
        )
        return concatenate_lists(ids, list_offsets(pretokens))

    def decode(
        self, ids: pa.ListArray, special_tokens: Sequence[bytes] = ()
    ) -> pa.Array:
        """Decode each list of token ids to bytes. Special token ids follow the vocabulary ids."""
        vocabulary = pa.concat_arrays(
            [self._tokens, pa.array(special_tokens, pa.binary())]
        )
        tokens = vocabulary.take(ids.flatten())
        if tokens.null_count:
            raise IndexError("An id is null or not in the vocabulary")
        data, offsets = flatten_bytes(tokens)
        return binary_array(data, offsets[list_offsets(ids)])

    def _merge_all(self, pretokens: pa.Array) -> pa.ListArray:
        return pa.array(map(self._merge, pretokens.to_pylist()), pa.list_(pa.int32()))

    def _merge(self, pretoken: bytes) -> list[int]:
        """Merge adjacent pairs by lowest rank, then leftmost. Parts are indexed by start offset."""
        get_rank, size = self._ranks.get, len(pretoken)
        next_start = [*range(1, size + 2)]
        prev_start = [*range(-1, size)]
        heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(pretoken[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if next_start[start] != middle or next_start[middle] != end:
                continue
            next_start[start], next_start[middle], prev_start[end] = end, 0, start
            left_start = prev_start[start]
            right_end = next_start[end]
            if start and (rank := get_rank(pretoken[left_start:end])) is not None:
                heappush(heap, (rank, left_start, start, end))
            if end < size and (rank := get_rank(pretoken[start:right_end])) is not None:
                heappush(heap, (rank, start, end, right_end))

        ids, start = [], 0
        while start < size:
            ids.append(get_rank(pretoken[start : next_start[start]]))
            start = next_start[start]
        return ids


def load_codec(path: str, pattern: str = STANDARD_PATTERN) -> BytePairCodec:
    """Load a codec from a local file with one base64-encoded token and its rank per line."""
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    return BytePairCodec(ranks, splitter_for(pattern))


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a token ``ids`` column without special tokens. Null or empty text yields no tokens."""
    broadcast_codec = corpus.SharedBroadcast(docs.sparkSession, codec)
    return corpus.with_arrow_columns(
        corpus.repartition_if_small(docs),
        [corpus.sanitize_text()],
        "ids array<int>",
        lambda texts: [broadcast_codec.value.encode(texts)],
        ENCODE_BATCH_SIZE,
    )


def decode(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null arrays yield empty bytes; unknown ids fail."""
    broadcast_codec = corpus.SharedBroadcast(encoded.sparkSession, codec)
    return corpus.with_arrow_columns(
        encoded,
        [F.col("ids")],
        "decoded binary",
        lambda ids: [broadcast_codec.value.decode(ids)],
    )


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""
    broadcast_codec = corpus.SharedBroadcast(docs.sparkSession, codec)

    def encode_and_decode(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = broadcast_codec.value.encode(texts)
        return ids, broadcast_codec.value.decode(ids)

    return corpus.with_arrow_columns(
        corpus.repartition_if_small(docs),
        [corpus.sanitize_text()],
        "ids array<int>, decoded binary",
        encode_and_decode,
        ENCODE_BATCH_SIZE,
    )
