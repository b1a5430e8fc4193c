"""Detect benchmark text in training documents with spaced seeds (Ma, Tromp and Li, 2002).

A *seed* is a hash of the words at a mask's 1 positions, so it tolerates substitutions at the 0
positions. Document seeds are joined with benchmark seeds, and the words around each hit are
compared. The masks are validated to be lossless, so the result equals a brute-force comparison of
every document window with every benchmark window.

A size-bounded Bloom filter drops non-matching seeds before the shuffle. A benchmark too large for
the filter raises its false positive rate but does not change the result.

A common phrase would pair every item that contains it with every document that does. Such a
*skewed* seed is therefore extended, on both sides of the join, with masks that cover a whole
window except for its possible substitutions. Items that share an extended seed are equivalent
matches, so only one is kept. The number of comparisons thus grows with the sum of hits and items
rather than their product.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm import corpus
from starmill.llm.buffers import matrix_to_list_array, split_batches
from starmill.llm.corpus import ROW_KEY, SLICE_BYTES, SharedBroadcast
from starmill.llm.hashing import GOLDEN_RATIO_64, mix64
from starmill.llm.words import Words, WordSplitter, word_splitter
from starmill.operators.arrays import to_matrix
from starmill.operators.joins import lookup_join
from starmill.storage.scratch import release

MAX_FILTER_WORDS = 2**22
BLOOM_FILTER_SHIFTS = (34, 40, 46, 52, 58)
SEEDS_PER_BATCH = 2**14
CROWDED_ROWS = 256

_SEED_SCHEMA = "id long, digest long, position int, length int, mask int, seed long, context array<long>"
_OVERLAP_SCHEMA = "id long, digest long, item_id long, start int, end int"


class SeedExtensions(NamedTuple):
    """Masks over a seed's context: the window start, width and selected positions of each."""

    starts: np.ndarray
    widths: np.ndarray
    ones: np.ndarray


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria and the spaced seed masks used to detect matches.

    An overlap is ``window`` consecutive words that match a benchmark item with at most
    ``substitutions`` mismatches. A shorter item must match exactly and in full. Items with fewer
    than ``min_words`` words are ignored as too common.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self):
        if min(map(len, self.masks)) > self.min_words or self.min_words > self.window:
            raise ValueError(
                "min_words must lie between the shortest mask and the window"
            )
        if max(map(len, self.masks)) > self.window:
            raise ValueError("No mask may be longer than the window")
        placements = [
            {start + i for i, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(substituted) for positions in placements):
                raise ValueError(
                    f"The masks miss a window with substitutions at {substituted}"
                )

    @property
    def context(self) -> np.ndarray:
        """The offsets, relative to a seed, of all words in the windows that can contain it."""
        return np.arange(min(map(len, self.masks)) - self.window, self.window)

    def extensions(self, mask: str) -> SeedExtensions:
        """Return a mask for each window alignment and substitution set that preserves the seed."""
        extensions = []
        for width in range(max(self.min_words, len(mask)), self.window + 1):
            max_substitutions = self.substitutions if width == self.window else 0
            for start in range(len(mask) - width, 1):
                window = set(range(start, start + width))
                non_seed_positions = window - {
                    i for i, bit in enumerate(mask) if bit == "1"
                }
                extensions += [
                    (
                        start - self.context[0],
                        width,
                        np.isin(self.context, [*window - {*substituted}]),
                    )
                    for count in range(max_substitutions + 1)
                    for substituted in combinations(sorted(non_seed_positions), count)
                ]
        return SeedExtensions(*map(np.array, zip(*extensions)))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Annotate each document with its overlaps with the ``benchmark`` items ``(item_id, text)``.

    Adds ``contaminated``, the merged word ranges ``overlaps``, their total length
    ``overlap_words`` and ``first_item``, the smallest matching item id. Case and punctuation are
    ignored. Null and empty texts on either side never match. Duplicate rows get the same result.
    """
    joined_df = corpus.join_on_row_key(
        docs, _find_document_overlaps(docs, benchmark, rule)
    )
    overlaps = F.coalesce("overlaps", F.array())
    word_count = F.aggregate(
        overlaps, F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return joined_df.withColumns(
        {
            "overlaps": overlaps,
            "overlap_words": word_count,
            "contaminated": F.size(overlaps) > 0,
        }
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``find_overlaps`` flags as contaminated, leaving the rest unchanged."""
    keyed_df, key_cols = corpus.with_row_key(docs)
    contaminated_keys = (
        _find_document_overlaps(docs, benchmark, rule).select(*ROW_KEY).toDF(*key_cols)
    )
    return keyed_df.join(contaminated_keys, key_cols, "anti").drop(*key_cols)


def _find_document_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    spark = docs.sparkSession
    generate_seeds = partial(
        _generate_seeds, rule=rule, splitter=SharedBroadcast(spark, word_splitter())
    )
    text = corpus.sanitize_text().alias("text")
    items = benchmark.select(F.col("item_id").cast("long"), F.xxhash64("text"), text)
    item_seeds = items.toDF(*ROW_KEY, "text").mapInArrow(generate_seeds, _SEED_SCHEMA)
    width = F.least("length", F.lit(rule.window)).alias("width")
    index = corpus.checkpoint_step(
        item_seeds.filter(F.col("length") >= rule.min_words)
        .groupBy("seed", "mask", "context", width)
        .agg(F.min("id").alias("item_id"))
    )

    texts = corpus.repartition_if_small(docs.select(*corpus.row_key(), text))
    bloom_filter = SharedBroadcast(spark, _build_bloom_filter(index))
    hits = corpus.checkpoint_step(
        texts.mapInArrow(partial(generate_seeds, wanted=bloom_filter), _SEED_SCHEMA)
    )
    hits, index = _extend_skewed_seeds(hits, index, rule)
    entries = index.drop("mask").withColumnRenamed("context", "item_context")
    candidates = lookup_join(hits.drop("length", "mask"), entries, "seed", "inner")
    verified_df = candidates.mapInArrow(partial(_verify, rule=rule), _OVERLAP_SCHEMA)

    overlaps_df = verified_df.groupBy(*ROW_KEY).agg(
        F.min("item_id").alias("first_item"),
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("overlaps"),
    )
    output_ddl = "overlaps array<struct<start: int, end: int>>"
    overlaps_df = corpus.checkpoint_step(
        corpus.with_arrow_columns(
            overlaps_df, [F.col("overlaps")], output_ddl, _merge_spans
        )
    )
    release(index, hits)
    return overlaps_df


def _extend_skewed_seeds(
    hits: DataFrame, index: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, DataFrame]:
    """Rewrite both checkpointed tables so that no seed is skewed on both sides of the join."""
    frequent_hit_seeds, frequent_index_seeds = (
        df.groupBy("seed").count().filter(F.col("count") > CROWDED_ROWS)
        for df in (hits, index)
    )
    skewed_seeds = corpus.checkpoint_step(
        frequent_index_seeds.join(frequent_hit_seeds, "seed", "semi").select("seed")
    )
    if skewed_seeds.isEmpty():
        release(skewed_seeds)
        return hits, index

    def extend_skewed(
        df: DataFrame, wanted: SharedBroadcast[np.ndarray] | None = None
    ) -> DataFrame:
        skewed_df = lookup_join(df, skewed_seeds, "seed", "semi")
        return skewed_df.mapInArrow(
            partial(_extend_seeds, rule=rule, wanted=wanted), skewed_df.schema
        )

    def replace_skewed(df: DataFrame, extended_df: DataFrame) -> DataFrame:
        return corpus.checkpoint_step(
            lookup_join(df, skewed_seeds, "seed", "anti").unionByName(extended_df)
        )

    entry = F.struct(*index.drop("seed").columns)
    first_entry = F.min_by(entry, F.struct(F.isnull("item_id"), "item_id")).alias(
        "first"
    )
    deduplicated_df = (
        extend_skewed(index).groupBy("seed").agg(first_entry).select("seed", "first.*")
    )
    new_index = replace_skewed(index, deduplicated_df)
    new_hits = replace_skewed(
        hits,
        extend_skewed(
            hits, SharedBroadcast(hits.sparkSession, _build_bloom_filter(new_index))
        ),
    )
    release(hits, index, skewed_seeds)
    return new_hits, new_index


def _build_bloom_filter(index: DataFrame) -> np.ndarray:
    """Aggregate the seeds into a blocked Bloom filter of at most 32 MiB."""
    n_blocks = min(MAX_FILTER_WORDS, 2 ** (2 * index.count()).bit_length())
    bits_expr = " | ".join(
        f"shiftleft(1L, int(seed >>> {shift} & 63))" for shift in BLOOM_FILTER_SHIFTS
    )
    blocks = (
        index.groupBy(F.col("seed").bitwiseAND(n_blocks - 1))
        .agg(F.bit_or(F.expr(bits_expr)))
        .toArrow()
    )
    bloom_filter = np.zeros(n_blocks, dtype=np.int64)
    bloom_filter[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return bloom_filter


def _in_filter(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter might contain."""
    blocks = bloom_filter.take(seeds & (len(bloom_filter) - 1))
    present = np.ones_like(seeds)
    for shift in BLOOM_FILTER_SHIFTS:
        present &= blocks >> (seeds >> shift & 63)
    return np.flatnonzero(present)


def _hash_spaced_seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    count = max(0, len(hashes) - len(mask) + 1)
    seeds = np.full(count, int(mask, 2), dtype=np.uint64)
    for offset, bit in enumerate(mask):
        if bit == "1":
            seeds *= GOLDEN_RATIO_64
            seeds ^= hashes[offset : offset + count]
    return mix64(seeds).view(np.int64)


def _generate_seeds(
    batches: Iterator[pa.RecordBatch],
    rule: OverlapRule,
    splitter: SharedBroadcast[WordSplitter],
    wanted: SharedBroadcast[np.ndarray] | None = None,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", SLICE_BYTES):
        words = splitter.value.split(batch["text"].to_pylist())
        for mask_index, mask in enumerate(rule.masks):
            seeds = _hash_spaced_seeds(words.hashes, mask)
            positions = (
                _in_filter(wanted.value, seeds) if wanted else np.arange(len(seeds))
            )
            positions = positions[
                words.rows_of(positions) == words.rows_of(positions + len(mask) - 1)
            ]
            for start in range(0, len(positions), SEEDS_PER_BATCH):
                batch_positions = positions[start : start + SEEDS_PER_BATCH]
                yield _build_seed_batch(
                    batch,
                    words,
                    batch_positions,
                    mask_index,
                    seeds[batch_positions],
                    rule.context,
                )


def _build_seed_batch(
    batch: pa.RecordBatch,
    words: Words,
    positions: np.ndarray,
    mask: int,
    seeds: np.ndarray,
    context: np.ndarray,
) -> pa.RecordBatch:
    """Build a batch of seeds and context word hashes, using 0 for positions outside the text."""
    rows = words.rows_of(positions)
    start = words.offsets[rows]
    end = words.offsets[rows + 1]
    context_positions = positions[:, None] + context
    in_bounds = (context_positions >= start[:, None]) & (
        context_positions < end[:, None]
    )
    return pa.record_batch(
        {name: batch[name].take(rows) for name in ROW_KEY}
        | {
            "position": (positions - start).astype(np.int32),
            "length": (end - start).astype(np.int32),
            "mask": np.full(len(positions), mask, dtype=np.int32),
            "seed": seeds,
            "context": matrix_to_list_array(
                words.hashes.view(np.int64).take(context_positions, mode="clip")
                * in_bounds
            ),
        }
    )


def _extend_seeds(
    batches: Iterator[pa.RecordBatch],
    rule: OverlapRule,
    wanted: SharedBroadcast[np.ndarray] | None,
) -> Iterator[pa.RecordBatch]:
    """Explode each row into one row per extended seed.

    Benchmark items keep the extensions that match their width. Document hits keep those that pass
    the ``wanted`` Bloom filter.
    """
    extensions = [rule.extensions(mask) for mask in rule.masks]
    for batch in split_batches(batches, "context", SEEDS_PER_BATCH):
        masks = batch["mask"].to_numpy()
        for mask in np.unique(masks):
            rows, (starts, widths, extension_masks) = (
                batch.filter(masks == mask),
                extensions[mask],
            )
            hashes = to_matrix(rows["context"]).view(np.uint64)
            positional_hashes = mix64(
                hashes + np.arange(hashes.shape[1], dtype=np.uint64) * GOLDEN_RATIO_64
            )
            sums = positional_hashes @ extension_masks.T.astype(np.uint64) + np.arange(
                len(extension_masks), dtype=np.uint64
            )
            seeds = mix64(sums).view(np.int64) ^ rows["seed"].to_numpy()[:, None]
            in_bounds = (hashes[:, starts] != 0) & (hashes[:, starts + widths - 1] != 0)
            if wanted:
                indices = np.flatnonzero(in_bounds)[
                    _in_filter(wanted.value, seeds[in_bounds])
                ]
            else:
                indices = np.flatnonzero(
                    in_bounds & (widths == rows["width"].to_numpy()[:, None])
                )
            seed_col_index = rows.schema.get_field_index("seed")
            yield rows.take(indices // len(extension_masks)).set_column(
                seed_col_index, "seed", pa.array(seeds.flat[indices])
            )


def _verify(
    batches: Iterator[pa.RecordBatch], rule: OverlapRule
) -> Iterator[pa.RecordBatch]:
    """Verify candidate hits and yield each overlap's span from first to last matching word."""
    for batch in batches:
        doc_context = to_matrix(batch["context"])
        item_context = to_matrix(batch["item_context"])
        width = batch["width"].to_numpy()[:, None]
        max_substitutions = np.where(width == rule.window, rule.substitutions, 0)
        cost = np.where(
            (doc_context == 0) | (item_context == 0),
            rule.window,
            doc_context != item_context,
        )
        cumulative_cost = np.pad(
            cost, ((0, 0), (1, 1)), constant_values=rule.window
        ).cumsum(axis=1)
        starts = np.arange(doc_context.shape[1])
        ends = np.minimum(starts + width, doc_context.shape[1] + 1)
        is_match = (
            np.take_along_axis(cumulative_cost, ends, axis=1)
            - cumulative_cost[:, starts]
            <= max_substitutions
        )
        matched_words = (np.maximum.accumulate(ends * is_match, axis=1) > starts) & (
            cost == 0
        )

        context_start = batch["position"].to_numpy() + rule.context[0]
        spans = {
            "start": (context_start + matched_words.argmax(axis=1)).astype(np.int32),
            "end": (
                context_start + len(starts) - matched_words[:, ::-1].argmax(axis=1)
            ).astype(np.int32),
        }
        overlaps = pa.record_batch(
            {name: batch[name] for name in (*ROW_KEY, "item_id")} | spans
        )
        yield overlaps.filter(matched_words.any(axis=1))


def _merge_spans(sorted_spans: pa.ListArray) -> list[list]:
    results = []
    for spans in sorted_spans.to_pylist():
        merged = spans[:1]
        for span in spans[1:]:
            if span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        results.append(merged)
    return [results]
