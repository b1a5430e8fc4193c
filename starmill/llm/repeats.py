"""Exact substring deduplication using longest-previous-factor (LPF) arrays.

A *window* is the first ``min_bytes`` bytes of a suffix, and its *anchor* (minimizer) is the minimum
hash of its byte n-grams. Equal windows have equal anchors, so the corpus suffix array can be
partitioned by anchor into independent buckets. Adjacent windows usually share an anchor and are
shuffled together as one *segment* of text.

1. Count anchors. A window with a unique anchor has no duplicates, so its bytes are not shuffled.
2. Shuffle the remaining segments, deduplicating identical ones to their first occurrence.
3. Split oversized buckets using longer anchors, up to the full window length.
4. Sort each bucket's suffixes and use the LPF array to mark later occurrences as duplicates.

Hashes are only used for partitioning. Every match is verified by comparing the actual bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm import corpus
from starmill.llm.buffers import (
    binary_array,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    concatenate_ranges,
    run_start_mask,
    split_batches,
    rebatch_by_key,
)
from starmill.llm.corpus import ROW_KEY, SLICE_BYTES
from starmill.llm.hashing import ngram_hashes, sliding_window_argmin
from starmill.llm.suffix_arrays import longest_previous_factors, build_suffix_array
from starmill.operators.arrays import flatten_lists
from starmill.operators.joins import lookup_join
from starmill.storage.scratch import release

MIN_BYTES = 200
BUCKET_WINDOWS = 2**18
SORT_BATCH_SIZE = 2**13
HASH_BATCH_SIZE = 2**16
FIRST_ANCHOR_BYTES = 32

_RUN_SCHEMA = "id long, digest long, start int, windows int"
_ANCHOR_SCHEMA = f"{_RUN_SCHEMA}, anchor long, occurrences int"
_SEGMENT_SCHEMA = f"{_RUN_SCHEMA}, anchor long, bytes binary, copied boolean"


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    whole_characters: bool = False,
    bucket_windows: int = BUCKET_WINDOWS,
) -> DataFrame:
    """Add ``removed_spans`` (maximal duplicate byte ranges) and ``kept_bytes`` (the remainder).

    A byte is removed if it is part of a ``min_bytes``-long substring that also occurs earlier, in
    the same document or one with a smaller id. If ``keep_first`` is false, the first occurrence is
    removed too. Matches may overlap, never span documents, and are computed on the original input.
    If ``whole_characters`` is true, spans are trimmed to UTF-8 character boundaries.

    Nothing is removed from null, empty or short texts. Rows with the same id are ordered by text
    hash; rows with the same id and text are duplicates that tie as the first occurrence.
    ``bucket_windows`` limits the number of suffixes sorted at once and does not affect the result.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    texts = corpus.repartition_if_small(
        docs.select(*corpus.row_key(), corpus.text_bytes().alias("bytes"))
    )
    runs_col = corpus.unique_column_name(docs, "_fresh")
    runs = _find_non_duplicate_runs(texts, min_bytes, keep_first, bucket_windows).toDF(
        *ROW_KEY, runs_col
    )
    return corpus.with_arrow_columns(
        corpus.join_on_row_key(docs, runs),
        [corpus.text_bytes(), F.col(runs_col)],
        "removed_spans array<struct<start: int, end: int>>, kept_bytes binary",
        partial(
            _remove_duplicate_spans, length=min_bytes, whole_characters=whole_characters
        ),
    ).drop(runs_col)


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove duplicate substrings from ``text``, keeping first occurrences. See ``find_repeats``.

    Documents that become empty are dropped. Texts that were already null or empty are unchanged.
    """
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    packed = packed.withColumn("row", F.col("row").withField("text", F.lit("")))
    with_spans = find_repeats(packed, min_bytes, whole_characters=True)
    is_unchanged = F.size("removed_spans") == 0
    text = F.when(is_unchanged, F.col("text")).otherwise(
        F.col("kept_bytes").cast("string")
    )
    retained = with_spans.filter(is_unchanged | (F.length("kept_bytes") > 0))
    return retained.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _find_non_duplicate_runs(
    texts: DataFrame, length: int, keep_first: bool, bucket_windows: int
) -> DataFrame:
    """Return the runs of non-duplicate windows for each document."""
    first_anchor_length, *longer_anchor_lengths = _anchor_lengths(length)
    unique_runs = corpus.checkpoint_step(
        _find_unique_anchor_runs(texts, length, first_anchor_length)
    )
    segments = texts.join(unique_runs, ROW_KEY, "left").mapInArrow(
        partial(_segment_documents, length=length, anchor_length=first_anchor_length),
        _SEGMENT_SCHEMA,
    )
    checkpoints, buckets = [unique_runs], []
    for anchor_length in [*longer_anchor_lengths, None]:
        segments = corpus.checkpoint_step(_deduplicate_segments(segments))
        sizes = segments.groupBy("anchor").agg(F.sum("windows").alias("windows"))
        oversized = corpus.checkpoint_step(
            sizes.filter(F.col("windows") > bucket_windows).select("anchor")
        )
        checkpoints += [segments, oversized]
        if anchor_length is None or oversized.isEmpty():
            buckets.append(segments)
            break
        buckets.append(lookup_join(segments, oversized, "anchor", "anti"))
        segments = lookup_join(segments, oversized, "anchor", "semi").mapInArrow(
            partial(_split_segments, length=length, anchor_length=anchor_length),
            _SEGMENT_SCHEMA,
        )

    by_anchor = reduce(DataFrame.unionByName, buckets).repartition("anchor")
    unmatched_runs = by_anchor.sortWithinPartitions("anchor").mapInArrow(
        partial(_sort_buckets, length=length, keep_first=keep_first), _RUN_SCHEMA
    )
    runs_by_doc = (
        _collect_runs_by_document(unmatched_runs).union(unique_runs).groupBy(*ROW_KEY)
    )
    result = corpus.checkpoint_step(
        runs_by_doc.agg(F.flatten(F.collect_list("runs")).alias("runs"))
    )
    release(*checkpoints)
    return result


def _anchor_lengths(length: int) -> list[int]:
    """Return increasing anchor lengths, ending at the full window (one segment per bucket)."""
    shortest = min(FIRST_ANCHOR_BYTES, length // 2)
    return sorted({shortest, length - (length - shortest) // 8, length})


def _find_unique_anchor_runs(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return each document's runs of windows whose anchor occurs only once in the corpus."""
    anchors = texts.mapInArrow(
        partial(_generate_anchors, length=length, anchor_length=anchor_length),
        _ANCHOR_SCHEMA,
    )
    run_aggs = [F.max(name).alias(name) for name in (*ROW_KEY, "start", "windows")]
    anchor_counts = anchors.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences"), *run_aggs
    )
    return _collect_runs_by_document(anchor_counts.filter(F.col("occurrences") == 1))


def _collect_runs_by_document(runs: DataFrame) -> DataFrame:
    grouped = (
        runs.select(*ROW_KEY, "start", "windows")
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
    )
    return grouped.agg(F.collect_list(F.struct("start", "windows")).alias("runs"))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the first occurrence of each segment, since later ones hold only duplicate windows."""
    deduplicated = segments.groupBy("anchor", "windows", "bytes").agg(
        F.min(F.struct(*ROW_KEY, "start")).alias("first"),
        (F.bool_or("copied") | (F.count("*") > 1)).alias("copied"),
    )
    return deduplicated.select("first.*", "windows", "anchor", "bytes", "copied")


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    anchor_recurs: np.ndarray


def _iter_anchor_runs(
    texts: pa.Array, length: int, anchor_length: int
) -> Iterator[_AnchorRuns]:
    """Yield anchor runs covering every window in ``texts``, hashing one block at a time."""
    data, offsets = flatten_bytes(texts)
    width = length - anchor_length + 1
    boundaries = np.concatenate([offsets, offsets - length + 1])
    for base in range(0, len(data) - length + 1, HASH_BATCH_SIZE):
        hashes = ngram_hashes(
            data[base : base + HASH_BATCH_SIZE + length - 1], anchor_length
        )
        min_indices = sliding_window_argmin(hashes, width)
        anchors = hashes[min_indices].view(np.int64)
        is_start = run_start_mask(anchors)
        is_start[
            boundaries[(boundaries >= base) & (boundaries < base + len(min_indices))]
            - base
        ] = True
        starts = np.flatnonzero(is_start)
        # Periodic text can keep one anchor indefinitely, so split runs at the normal maximum length.
        num_chunks = -(-np.diff(starts, append=len(min_indices)) // width)
        starts = (
            np.repeat(starts, num_chunks) + concatenate_ranges(0, num_chunks) * width
        )
        ends = np.append(starts[1:], len(min_indices))
        rows = np.searchsorted(offsets, base + starts, "right") - 1
        in_bounds = base + starts + length <= offsets[rows + 1]
        rows = rows[in_bounds]
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        anchor_recurs = min_indices[starts] != min_indices[ends - 1]
        yield _AnchorRuns(
            rows,
            base + starts - offsets[rows],
            ends - starts,
            anchors[starts],
            anchor_recurs,
        )


def _build_run_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    **extra_cols,
) -> pa.RecordBatch:
    key_cols = {name: batch[name].take(rows) for name in ROW_KEY}
    run_cols = {
        "start": starts.astype(np.int32),
        "windows": window_counts.astype(np.int32),
    }
    return pa.record_batch(key_cols | run_cols | extra_cols)


def _extract_substrings(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
):
    data, offsets = flatten_bytes(texts)
    view, starts = memoryview(data), offsets[rows] + starts
    substrings = [
        view[start:end]
        for start, end in zip(starts.tolist(), (starts + sizes).tolist())
    ]
    return binary_array(
        np.frombuffer(b"".join(substrings), np.uint8), sizes_to_offsets(sizes)
    )


def _generate_anchors(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "bytes", SLICE_BYTES):
        for runs in _iter_anchor_runs(batch["bytes"], length, anchor_length):
            occurrences = runs.anchor_recurs.astype(np.int32) + 1
            yield _build_run_batch(
                batch, *runs[:3], anchor=runs.anchors, occurrences=occurrences
            )


def _segment_documents(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield segments for all windows outside each document's unique-anchor runs."""
    for batch in split_batches(batches, "bytes", SLICE_BYTES):
        rows, starts, window_counts = _complement_runs(
            batch["bytes"], batch["runs"], length
        )
        substrings = _extract_substrings(
            batch["bytes"], rows, starts, window_counts + length - 1
        )
        has_duplicate = np.zeros(len(rows), dtype=bool)
        candidates = _build_run_batch(
            batch, rows, starts, window_counts, bytes=substrings, copied=has_duplicate
        )
        yield from _split_segments([candidates], length, anchor_length)


def _split_segments(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "bytes", SLICE_BYTES):
        texts = batch["bytes"]
        segment_starts = batch["start"].to_numpy()
        for rows, starts, window_counts, anchors, _ in _iter_anchor_runs(
            texts, length, anchor_length
        ):
            yield _build_run_batch(
                batch,
                rows,
                segment_starts[rows] + starts,
                window_counts,
                anchor=anchors,
                bytes=_extract_substrings(
                    texts, rows, starts, window_counts + length - 1
                ),
                copied=batch["copied"].take(rows),
            )


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], length: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield non-duplicate runs from segments presorted by anchor, batching small buckets."""
    for batch in rebatch_by_key(batches, "anchor"):
        bucket_starts = np.flatnonzero(run_start_mask(batch["anchor"].to_numpy()))
        window_offsets = sizes_to_offsets(batch["windows"].to_numpy())[bucket_starts]
        split_points = bucket_starts[
            run_start_mask(window_offsets // SORT_BATCH_SIZE)
        ].tolist()
        for start, end in zip(split_points, [*split_points[1:], len(batch)]):
            yield _find_unmatched_runs(batch[start:end], length, keep_first)


def _find_unmatched_runs(
    segments: pa.RecordBatch, length: int, keep_first: bool
) -> pa.RecordBatch:
    segments = segments.sort_by([(name, "ascending") for name in (*ROW_KEY, "start")])
    data, offsets = flatten_bytes(segments["bytes"])
    window_counts = segments["windows"].to_numpy()
    rows = np.repeat(np.arange(len(segments)), window_counts)
    positions = concatenate_ranges(0, window_counts)

    lpf, sources = longest_previous_factors(
        *build_suffix_array(data, offsets[rows] + positions, length)
    )
    is_duplicate = lpf >= length
    if not keep_first:
        is_duplicate[sources[is_duplicate]] = True
        is_duplicate |= segments["copied"].to_numpy(zero_copy_only=False)[rows]

    run_starts = np.flatnonzero(run_start_mask(rows, is_duplicate))
    sizes = np.diff(run_starts, append=len(rows))
    run_starts, sizes = (
        run_starts[~is_duplicate[run_starts]],
        sizes[~is_duplicate[run_starts]],
    )
    doc_positions = (
        segments["start"].to_numpy()[rows[run_starts]] + positions[run_starts]
    )
    return _build_run_batch(segments, rows[run_starts], doc_positions, sizes)


def _complement_runs(
    texts: pa.Array, runs: pa.ListArray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start and size of each maximal run of windows not covered by ``runs``."""
    offsets = flatten_bytes(texts)[1]
    rows, flat_runs = flatten_lists(runs)
    starts = offsets[rows] + flat_runs.field("start").to_numpy()
    ends = starts + flat_runs.field("windows").to_numpy()
    tail_starts = np.maximum(offsets[:-1], offsets[1:] - length + 1)
    gap_ends = np.sort(np.concatenate([starts, tail_starts]))
    gap_starts = np.sort(np.concatenate([ends, offsets]))[:-1]
    is_gap = gap_starts < gap_ends
    gap_starts = gap_starts[is_gap]
    gap_ends = gap_ends[is_gap]
    rows = np.searchsorted(offsets, gap_starts, "right") - 1
    return rows, gap_starts - offsets[rows], gap_ends - gap_starts


def _remove_duplicate_spans(
    texts: pa.Array, fresh: pa.ListArray, length: int, whole_characters: bool
) -> tuple[pa.Array, pa.Array]:
    """Return the merged spans of duplicate windows (those not in ``fresh``) and the bytes kept."""
    data, offsets = flatten_bytes(texts)
    rows, starts, window_counts = _complement_runs(texts, fresh, length)
    starts = starts + offsets[rows]
    ends = starts + window_counts + length - 1
    is_span_start = run_start_mask(rows)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    rows, starts, ends = (
        rows[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts, ends = (
                starts + is_continuation[starts],
                ends - is_continuation[ends],
            )
        rows, starts, ends = (values[starts < ends] for values in (rows, starts, ends))

    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    kept_bytes = binary_array(
        data[keep_mask], offsets - sizes_to_offsets(ends - starts)[span_offsets]
    )
    spans = [
        (positions - offsets[rows]).astype(np.int32) for positions in (starts, ends)
    ]
    spans = pa.StructArray.from_arrays(spans, ["start", "end"])
    return list_array(spans, span_offsets), kept_bytes
