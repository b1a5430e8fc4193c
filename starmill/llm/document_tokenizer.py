"""Tokenize documents into serialized token ID arrays using the ``tokenizers`` library."""

import string
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starmill.llm.buffers import (
    binary_array,
    concatenate_lists,
    flatten_bytes,
    interleave,
    list_array,
    list_offsets,
    slice_by_size,
)
from starmill.llm.piece_cache import PieceCache

TOKENIZER_CALL_BYTES = 2**14

_OTHER, _LETTER, _MARK, _SPACE = range(4)
_BYTE_CLASSES = np.full(256, _OTHER, dtype=np.uint8)
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(b'.,;:!?")*#$%&')] = _MARK
_BYTE_CLASSES[list(b" \t\r\n")] = _SPACE


class DocumentTokenizer:
    """Encodes documents with a local ``tokenizers`` file, adding no special tokens except EOS.

    Set ``by_word`` if the tokenizer drops whitespace and splits words from trailing punctuation.
    Each distinct word is then tokenized once and cached, which produces the same IDs much faster.
    """

    def __init__(self, path: str, eos_token_id: int, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = eos_token_id
        self._by_word = by_word

    def __getstate__(self) -> dict:
        return {
            name: vars(self)[name] for name in ("_definition", "_end_id", "_by_word")
        }

    @cached_property
    def _words(self) -> PieceCache:
        return PieceCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def id_type(self) -> str:
        """A NumPy dtype wide enough for every token ID."""
        return (
            "<u2"
            if max(self._end_id, *self._tokenizer.get_vocab().values()) < 2**16
            else "<u4"
        )

    @cached_property
    def _plain_words_reach_model(self) -> bool:
        """Whether lowercase ASCII words pass through the tokenizer's preprocessing unchanged."""
        letters = string.ascii_lowercase
        tokenizer = self._tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if any(set(token.content) <= set(letters) for token in added_tokens):
            return False
        return self._apply_model(pa.array([letters])) == self._encode(
            pa.array([letters])
        )

    def serialize(self, texts: pa.Array) -> list[bytes]:
        """Serialize each text's token IDs, followed by the EOS ID, as an ``id_type`` array."""
        ids = self._encode_by_word(texts) if self._by_word else self._encode(texts)
        offsets = list_offsets(ids)
        values = np.insert(
            ids.flatten().to_numpy().astype(self.id_type), offsets[1:], self._end_id
        )
        offsets = (offsets + np.arange(len(offsets))) * values.itemsize
        return binary_array(values, offsets).to_pylist()

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        return pa.array(
            (encode(text).ids for text in texts.to_pylist()), pa.list_(pa.int32())
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = _split_words(texts)
        encoded = words.flatten().dictionary_encode()
        ids = self._words.ids_of(encoded.dictionary, self._encode_words).take(
            encoded.indices
        )
        return concatenate_lists(ids, list_offsets(words))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        parts = []
        for batch_slice in slice_by_size(words, TOKENIZER_CALL_BYTES):
            batch = words[batch_slice].cast(pa.string())
            is_plain = pc.match_substring_regex(batch, "^[a-z]+$").to_numpy(
                zero_copy_only=False
            )
            is_plain &= self._plain_words_reach_model
            other_ids = self._apply_all_steps(batch.filter(~is_plain))
            parts.append(
                interleave(
                    is_plain, self._apply_model(batch.filter(is_plain)), other_ids
                )
            )
        return pa.concat_arrays(parts)

    def _apply_model(self, words: pa.Array) -> pa.ListArray:
        tokenized = map(self._tokenizer.model.tokenize, words.to_pylist())
        ids = ([token.id for token in tokens] for tokens in tokenized)
        return pa.array(ids, pa.list_(pa.int32()))

    def _apply_all_steps(self, words: pa.Array) -> pa.ListArray:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        encoding = self._tokenizer.encode(words.to_pylist(), **options)
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return list_array(np.array(encoding.ids, dtype=np.int32), offsets)


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on whitespace and wherever punctuation follows a letter."""
    data, offsets = flatten_bytes(texts)
    classes = _BYTE_CLASSES[data]
    non_space = classes != _SPACE
    is_start = np.ones(len(data) + 1, dtype=bool)
    is_start[1:-1] = ~non_space[:-1] | (classes[:-1] == _LETTER) & (
        classes[1:] == _MARK
    )
    is_start[offsets] = True
    is_start = is_start[:-1] & non_space
    words = binary_array(
        data[non_space], np.flatnonzero(np.append(is_start[non_space], True))
    )
    return list_array(words, np.searchsorted(np.flatnonzero(is_start), offsets))
