"""License detection: find candidates by winnowing, then verify them with banded alignment.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum hash in each window of a
template's word trigrams, so any five consecutive template words contain a fingerprint. An inverted
index maps fingerprints to templates and positions. Every document trigram is looked up in the
index, and each hit gives a diagonal around which the template is aligned. No shuffle is required.
"""

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmill.llm import corpus
from starmill.llm.buffers import concatenate_ranges, run_start_mask
from starmill.llm.hashing import ngram_hashes, sliding_window_argmin
from starmill.llm.license_templates import get_standard_templates
from starmill.llm.words import Words, WordSplitter, word_splitter

NGRAM_WORDS = 3
WINNOW_WIDTH = 3
MIN_COVERAGE = 0.8
ALIGNMENT_BAND = 12
EXACT_MATCH_WORD_THRESHOLD = 13
ALIGNMENT_BATCH_SIZE = 2**12

# Each alignment is packed into one integer with bit fields for score, matched word count and start.
_FIELD_BITS = 20
_WORD = 1 << _FIELD_BITS
_POINT = 1 << 2 * _FIELD_BITS
_MATCH, _EDIT = 2 * _POINT + _WORD, -_POINT


class LicenseMatch(NamedTuple):
    """A template match, with its character offsets and the fraction of template words matched."""

    license: str
    coverage: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_coverage: float = MIN_COVERAGE,
    band: int = ALIGNMENT_BAND,
) -> DataFrame:
    """Add ``matches``, ordered by position, and ``licenses``, their sorted distinct names.

    ``templates`` are (license name, text) pairs, each with at least three words of text. Case,
    punctuation and comment markers are ignored. Insertions and deletions may shift the alignment by
    up to ``band`` words, capped at a quarter of the template length. One-line notices can differ by
    a single word, so all of their words must match. Overlapping matches are resolved by best
    alignment, with ties broken by license name. Null and empty texts produce empty lists.
    """
    templates = get_standard_templates() if templates is None else templates
    broadcast_index = corpus.SharedBroadcast(
        docs.sparkSession, TemplateIndex(templates, word_splitter(), min_coverage, band)
    )

    def scan_batch(texts: pa.Array) -> tuple[list, list]:
        results = broadcast_index.value.scan(texts.to_pylist())
        return [
            sorted({match.license for match in matches}) for matches in results
        ], results

    match_type = "struct<license: string, coverage: double, start: int, end: int>"
    schema = f"licenses array<string>, matches array<{match_type}>"
    return corpus.with_arrow_columns(
        corpus.repartition_if_small(docs), [corpus.sanitize_text()], schema, scan_batch
    )


class TemplateIndex:
    """Tokenized templates and an inverted index from fingerprint to template ID and position."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        splitter: WordSplitter,
        min_coverage: float = MIN_COVERAGE,
        band: int = ALIGNMENT_BAND,
    ):
        self._splitter = splitter
        self._min_coverage = min_coverage
        self._band = band
        self._names = [name for name, _ in templates]
        self._templates = [splitter.split([text]).hashes for _, text in templates]
        postings = []
        for template_id, words in enumerate(self._templates):
            if not NGRAM_WORDS <= len(words) < _WORD - 4 * band:
                raise ValueError(
                    f"A template of {self._names[template_id]} has {len(words)} words"
                )
            ngrams = ngram_hashes(words, NGRAM_WORDS)
            for pos in np.unique(
                sliding_window_argmin(ngrams, min(WINNOW_WIDTH, len(ngrams)))
            ):
                postings.append((ngrams.view(np.int64)[pos], template_id, pos))
        postings = np.array(sorted(postings), dtype=np.int64).reshape(-1, 3)
        self._fingerprints, self._numbers, self._places = postings.T.copy()
        self._low_bits_seen = np.zeros(2**16, dtype=bool)
        self._low_bits_seen[self._fingerprints.astype(np.uint16)] = True

    def scan(self, texts: Sequence[str]) -> list[list[LicenseMatch]]:
        """Return each text's non-overlapping matches, ordered by position."""
        words = self._splitter.split(texts)
        scored = defaultdict(set)
        for template_id, rows, diagonals in self._candidates(words):
            template = self._templates[template_id]
            name = self._names[template_id]
            bounds = words.offsets[rows], words.offsets[rows + 1]
            band = min(self._band, len(template) // 4)
            aligned = align(template, words.hashes, diagonals, *bounds, band)
            min_coverage = (
                self._min_coverage if len(template) >= EXACT_MATCH_WORD_THRESHOLD else 1
            )
            is_match = aligned[1] / len(template) >= min_coverage
            for row, score, matched, start, end in (
                np.array([rows, *aligned]).T[is_match].tolist()
            ):
                span = int(words.starts[start]), int(words.ends[end - 1])
                scored[row].add(
                    (score, LicenseMatch(name, matched / len(template), *span))
                )
        return [
            _drop_overlapping_matches(scored.get(row, set()))
            for row in range(len(texts))
        ]

    def _candidates(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield candidate batches as (template ID, text indices, implied start word positions)."""
        ngrams = ngram_hashes(words.hashes, NGRAM_WORDS).view(np.int64)
        pos = np.flatnonzero(self._low_bits_seen[ngrams.astype(np.uint16)])
        posting_starts = np.searchsorted(self._fingerprints, ngrams[pos])
        counts = (
            np.searchsorted(self._fingerprints, ngrams[pos], "right") - posting_starts
        )
        pos = np.repeat(pos, counts)
        postings = concatenate_ranges(posting_starts, counts)
        hits = np.array(
            [self._numbers[postings], words.rows_of(pos), pos - self._places[postings]]
        )
        template_ids, rows, diagonals = hits[:, np.lexsort(hits[::-1])]
        is_distinct = run_start_mask(template_ids, rows, diagonals)
        for template_id in np.unique(template_ids):
            hit_indices = np.flatnonzero(is_distinct & (template_ids == template_id))
            for start in range(0, len(hit_indices), ALIGNMENT_BATCH_SIZE):
                batch = hit_indices[start : start + ALIGNMENT_BATCH_SIZE]
                yield template_id, rows[batch], diagonals[batch]


def align(
    template: np.ndarray,
    words: np.ndarray,
    diagonals: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
    band: int,
) -> tuple[np.ndarray, ...]:
    """Run Smith-Waterman within ``band`` of each diagonal, restricted to its text's bounds.

    A matching word scores 2; a substitution, insertion or deletion scores -1. For each diagonal,
    returns the best alignment's score, matched word count, and start and end indices in ``words``.
    """
    offsets = np.arange(2 * band + 1)
    origins = diagonals - band
    cells = np.broadcast_to(offsets, (len(diagonals), len(offsets)))
    best = np.zeros_like(origins)
    best_end = np.zeros_like(origins)
    for step, word in enumerate(template):
        positions = origins[:, None] + step + offsets
        in_bounds = (positions >= text_starts[:, None]) & (
            positions < text_ends[:, None]
        )
        is_match = in_bounds & (words.take(positions, mode="clip") == word)
        extended = np.maximum(
            cells + np.where(is_match, _MATCH, _EDIT), step + 1 + offsets
        )
        extended[:, :-1] = np.maximum(extended[:, :-1], cells[:, 1:] + _EDIT)
        cells = (
            np.maximum.accumulate(extended - offsets * _EDIT, axis=1) + offsets * _EDIT
        )
        row_max = cells.max(axis=1)
        best_end = np.where(row_max > best, step + 1 + cells.argmax(axis=1), best_end)
        best = np.maximum(best, row_max)
    return (
        best // _POINT,
        best % _POINT // _WORD,
        origins + best % _WORD,
        origins + best_end,
    )


def _drop_overlapping_matches(
    scored: set[tuple[int, LicenseMatch]],
) -> list[LicenseMatch]:
    selected = []
    for _, match in sorted(
        scored, key=lambda pair: (-pair[0], -pair[1].coverage, pair[1])
    ):
        index = bisect(selected, match.start, key=lambda other: other.end)
        if index == len(selected) or match.end <= selected[index].start:
            selected.insert(index, match)
    return selected
