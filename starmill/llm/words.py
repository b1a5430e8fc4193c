"""Tokenize texts into word hashes, ignoring case, punctuation and whitespace."""

import sys
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import regex

from starmill.llm.buffers import sizes_to_offsets
from starmill.llm.hashing import span_hashes

CHARACTERS_PER_BATCH = 2**17
SEPARATOR, LETTER, IDEOGRAPH = range(3)


class Words(NamedTuple):
    """Flattened words of a batch of texts. Text ``n`` spans ``offsets[n]:offsets[n + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.offsets, positions, "right") - 1


def code_points(text: str) -> np.ndarray:
    """Return the text as an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def character_classes(*patterns: str) -> np.ndarray:
    """Map every code point to the 1-based index of the last matching pattern, or 0 if none."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    classes = np.zeros(len(all_chars), dtype=np.uint8)
    for class_id, pattern in enumerate(patterns, 1):
        for match in regex.finditer(f"{pattern}+", all_chars):
            classes[match.start() : match.end()] = class_id
    return classes


class WordSplitter:
    """Tokenizer: a word is a run of letters, marks and digits, or one Han or kana character."""

    def __init__(self):
        self._classes = character_classes(
            r"[\p{L}\p{M}\p{N}]", r"[\p{Han}\p{Hira}\p{Kana}]"
        )
        self._folded = np.arange(len(self._classes), dtype=np.uint32)
        for upper_code in np.flatnonzero(character_classes(r"\p{Lu}")):
            self._folded[upper_code] = ord(chr(upper_code).lower()[0])
        self._folded[self._classes == SEPARATOR] = 0

    def split(self, texts: Sequence[str]) -> Words:
        """Return each word's hash and its start and end character offsets within its text."""
        blocks = zip(*self._blocks("".join(f"{text} " for text in texts) or " "))
        hashes, starts, ends = map(np.concatenate, blocks)
        text_starts = sizes_to_offsets(
            np.array([len(text) + 1 for text in texts], dtype=np.int64)
        )
        offsets = np.searchsorted(starts, text_starts)
        base_offsets = np.repeat(text_starts[:-1], np.diff(offsets))
        return Words(hashes, offsets, starts - base_offsets, ends - base_offsets)

    def _blocks(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        base = 0
        while base < len(text):
            end = text.find(" ", base + CHARACTERS_PER_BATCH) + 1 or len(text)
            codes = code_points(text[base:end])
            classes = self._classes.take(codes)
            continues_word = np.zeros(len(codes) + 1, dtype=bool)
            continues_word[1:-1] = (classes[1:] == LETTER) & (classes[:-1] == LETTER)
            in_word = classes != SEPARATOR
            starts = np.flatnonzero(in_word & ~continues_word[:-1])
            ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
            yield span_hashes(
                self._folded.take(codes), starts
            ), base + starts, base + ends
            base = end


@cache
def word_splitter() -> WordSplitter:
    """Return a cached splitter, since its lookup tables are slow to build."""
    return WordSplitter()
