"""Pre-tokenization for byte pair encoding. Merges never cross pre-token boundaries."""

from functools import cache

import numpy as np
import pyarrow as pa
import regex

from starmill.llm.buffers import (
    binary_array,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
)
from starmill.llm.words import character_classes, code_points

# The split pattern used by GPT-2 and compatible vocabularies.
STANDARD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
WHITE_SPACE = 3


class PatternSplitter:
    """Splits text using a regex, which must not have capturing groups or produce empty matches."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's pre-tokens as bytes."""
        return pa.array(
            map(self._pattern.findall, texts.to_pylist()), pa.list_(pa.binary())
        )


class StandardSplitter:
    """Implements ``STANDARD_PATTERN`` by comparing character classes, 10x faster than the regex."""

    def __init__(self):
        self._classes = character_classes(r"\p{L}", r"\p{N}", r"\p{White_Space}")

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's pre-tokens as bytes."""
        strings = texts.to_pylist()
        codes = code_points("".join(strings))
        is_text_start = np.zeros(len(codes) + 1, dtype=bool)
        is_text_start[
            sizes_to_offsets(np.array([len(text) for text in strings], dtype=int))
        ] = True

        data, offsets = flatten_bytes(texts)
        is_boundary = np.append(data & 0xC0 != 0x80, True)
        is_boundary[is_boundary] = self._cuts(codes, is_text_start)
        boundaries = np.flatnonzero(is_boundary)
        return list_array(
            binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    def _cuts(self, codes: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that start a pre-token, plus an end-of-input sentinel."""
        classes = self._classes[codes]
        is_boundary = is_text_start.copy()
        is_boundary[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last character of a whitespace run; a plain space joins the next pre-token.
        is_space = classes == WHITE_SPACE
        is_last_space = is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]
        is_boundary[:-2] |= is_last_space
        is_boundary[1:-1] &= ~(is_last_space & (codes[:-1] == ord(" ")))

        apostrophes = np.flatnonzero((codes == ord("'")) & is_boundary[:-1])
        for suffix in CONTRACTIONS:
            positions = apostrophes
            for offset, letter in enumerate(suffix, 1):
                positions = positions[~is_text_start[positions + offset]]
                positions = positions[codes[positions + offset] == ord(letter)]
            is_boundary[positions + 1] = False
            is_boundary[positions + 1 + len(suffix)] = True
        return is_boundary


@cache
def splitter_for(pattern: str) -> PatternSplitter | StandardSplitter:
    """Return the fastest splitter that implements ``pattern``."""
    return (
        StandardSplitter() if pattern == STANDARD_PATTERN else PatternSplitter(pattern)
    )
