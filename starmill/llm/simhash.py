"""SimHash near-duplicate detection using an anchor-points similarity join (Afrati et al., 2012).

The anchors are the codewords of the Hamming code on a fingerprint's low 15 bits, which has covering
radius 1. The *index* side of the join assigns each fingerprint to the one anchor that covers it.
The *probe* side replicates it to every anchor within the covering radius plus the distance
threshold. By the triangle inequality, those anchors include the index anchor of every neighbour.

An anchor's group would grow with the corpus, so it is split into buckets (the ``cell`` column) by
the other 49 bits, divided into 7 blocks. A probe that may still differ in ``n`` bits is sent to one
bucket for each combination of ``n`` ignored blocks. At distance 2, the index side of a bucket
holds at most 2**18 distinct fingerprints.
"""

import json
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.graph.components import find_component_roots
from starmill.llm import corpus
from starmill.llm.corpus import ROW_KEY
from starmill.operators.joins import lookup_join
from starmill.operators.sizing import shuffle_partitions
from starmill.storage.scratch import release

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
SHINGLES_PER_BATCH = 2**15

PARITY_BITS = 4
CODE_BITS = 2**PARITY_BITS - 1
COVERING_RADIUS = 1
NUM_BLOCKS = 7
BLOCK_BITS = (64 - CODE_BITS) // NUM_BLOCKS


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``: the bitwise majority of all XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words``
    words is treated as a single shingle. A null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[_compute_simhash(text, shingle_words) for text in texts.to_pylist()]]

    return corpus.with_arrow_columns(
        corpus.repartition_if_small(docs),
        [corpus.text_bytes()],
        "fingerprint long",
        compute_fingerprints,
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within Hamming distance ``max_distance`` are connected. The component id is the
    smallest id in the connected component, or null if all its ids are null. Duplicate rows are kept.
    """
    grouped = _with_group_representatives(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, choosing the smallest id. Blank texts form one group."""
    grouped = _with_group_representatives(docs, shingle_words, max_distance)
    is_representative = (F.col("id") == F.col("leader.id")) & (
        F.col("digest") == F.col("leader.digest")
    )
    keyed_docs, key_cols = corpus.with_row_key(docs)
    representatives = (
        grouped.filter(is_representative).select(*ROW_KEY).toDF(*key_cols).distinct()
    )
    return (
        keyed_docs.dropDuplicates(key_cols)
        .join(representatives, key_cols, "semi")
        .drop(*key_cols)
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Given distinct fingerprints, return each pair ``a < b`` within ``max_distance`` bits once."""
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be between 0 and 4")
    index_routes = [
        (flips, num_ignored)
        for flips in range(COVERING_RADIUS + 1)
        for num_ignored in range(max_distance + 1)
    ]
    probe_routes = [
        (flips, max_distance - max(0, flips - COVERING_RADIUS))
        for flips in range(COVERING_RADIUS + max_distance + 1)
    ]
    index_side = _replicate_to_buckets(fingerprints, index_routes, "a")
    probe_side = _replicate_to_buckets(fingerprints, probe_routes, "b")

    differing_bits = F.col("a").bitwiseXOR(F.col("b"))
    differing_blocks = sum(
        F.when(
            differing_bits.bitwiseAND(_block_mask(1 << block)) != 0, 1 << block
        ).otherwise(0)
        for block in range(NUM_BLOCKS)
    )
    # A pair can share several buckets. To avoid duplicates, emit it only from the bucket where
    # the blocks that match but are ignored have the lowest indices.
    must_differ = F.col("ignored").bitwiseAND(F.col("ignored") + 1)
    return (
        probe_side.join(index_side.hint("merge"), ["cell", "ignored"])
        .filter(
            (F.col("a") < F.col("b")) & (F.bit_count(differing_bits) <= max_distance)
        )
        .filter(must_differ.bitwiseAND(differing_blocks) == must_differ)
        .select("a", "b")
    )


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with the key and id of its group's first row."""
    fingerprinted = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    keyed_docs = corpus.checkpoint_step(
        fingerprinted.select(*corpus.row_key(), "doc_id", "fingerprint")
    )
    first_row = F.min(F.struct(*ROW_KEY, "doc_id")).alias("first")
    vertices = corpus.checkpoint_step(keyed_docs.groupBy("fingerprint").agg(first_row))
    edges = corpus.checkpoint_step(find_near_duplicate_pairs(vertices, max_distance))

    roots = find_component_roots(edges).toDF("fingerprint", "root")
    connected = vertices.join(roots, "fingerprint")
    representatives = lookup_join(
        roots, connected.groupBy("root").agg(F.min("first").alias("leader")), "root"
    )
    representatives = vertices.join(representatives, "fingerprint", "left")
    representatives = corpus.checkpoint_step(
        representatives.select(
            "fingerprint", F.coalesce("leader", "first").alias("leader")
        )
    )
    release(vertices, edges)
    return lookup_join(keyed_docs, representatives, "fingerprint")


def _replicate_to_buckets(
    fingerprints: DataFrame, routes: list[tuple[int, int]], output_col: str
) -> DataFrame:
    """Replicate each fingerprint to the buckets given by ``routes``.

    A ``(flips, num_ignored)`` route targets every anchor ``flips`` bits away, with every
    combination of ``num_ignored`` ignored blocks.
    """
    flips_by_syndrome = [[] for _ in range(2**PARITY_BITS)]
    ignored_by_syndrome = [[] for _ in range(2**PARITY_BITS)]
    for flips, num_ignored in routes:
        for flip_mask in _bit_combinations(CODE_BITS, flips):
            syndrome = sum(
                (flip_mask & check).bit_count() % 2 << n
                for n, check in _parity_checks()
            )
            for ignored_blocks in _bit_combinations(NUM_BLOCKS, num_ignored):
                flips_by_syndrome[syndrome].append(flip_mask)
                ignored_by_syndrome[syndrome].append(ignored_blocks)

    fingerprint = F.col("fingerprint")
    syndrome = sum(
        F.bit_count(fingerprint.bitwiseAND(check)) % 2 * 2**n
        for n, check in _parity_checks()
    )
    targets = F.arrays_zip(
        _typed_literal(flips_by_syndrome, "array<array<long>>")[syndrome].alias(
            "flipped"
        ),
        _typed_literal(ignored_by_syndrome, "array<array<int>>")[syndrome].alias(
            "ignored"
        ),
    )
    key_masks = _typed_literal(
        [~_block_mask(blocks) for blocks in range(2**NUM_BLOCKS)], "array<long>"
    )
    bucket_key = fingerprint.bitwiseXOR(F.col("flipped")).bitwiseAND(
        key_masks[F.col("ignored")]
    )
    # Replication expands the data about 100x, so repartition to get more tasks than a scan would.
    repartitioned = fingerprints.select(fingerprint).repartition(
        shuffle_partitions(fingerprints.sparkSession), fingerprint
    )
    return repartitioned.select(fingerprint, F.inline(targets)).select(
        bucket_key.alias("cell"), "ignored", fingerprint.alias(output_col)
    )


def _typed_literal(values: list, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), data_type)


def _parity_checks() -> Iterator[tuple[int, int]]:
    """Yield the index and bitmask of each parity check of the Hamming code."""
    for check in range(PARITY_BITS):
        yield check, sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> check & 1)


def _bit_combinations(num_bits: int, num_set: int) -> list[int]:
    return [
        sum(1 << bit for bit in set_bits)
        for set_bits in combinations(range(num_bits), num_set)
    ]


def _block_mask(blocks: int) -> int:
    """Return the signed 64-bit fingerprint mask for a bitset of blocks."""
    shifts = (
        CODE_BITS + block * BLOCK_BITS
        for block in range(NUM_BLOCKS)
        if blocks >> block & 1
    )
    mask = sum((2**BLOCK_BITS - 1) << shift for shift in shifts)
    return mask - 2**64 if mask >= 2**63 else mask


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(64, dtype=np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "big", signed=True
    )
