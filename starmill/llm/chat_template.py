"""The ChatML template, with escaping that prevents text from injecting turn markers."""

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa

from starmill.llm.bpe import BytePairCodec
from starmill.llm.buffers import list_array, list_offsets, sizes_to_offsets

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
LOSS_ROLE = "assistant"

_TURN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


class Turn(NamedTuple):
    """The role and text of one message in a conversation."""

    role: str
    text: str


def escape(text: str) -> str:
    r"""Insert a backslash into every ``<|``, ``<\|`` and so on, so that no ``<|`` remains."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Remove the backslashes inserted by ``escape``."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def parse(formatted: str) -> list[Turn]:
    """Parse a formatted conversation into unescaped turns."""
    return [
        Turn(unquote(role), unescape(text)) for role, text in _TURN.findall(formatted)
    ]


class ChatTemplate:
    """Tokenizes turns as ``<|im_start|>role``, a newline, ``text<|im_end|>`` and a newline.

    The two special tokens get the first ids after the vocabulary. Roles are percent-encoded to
    keep them on one line. The loss mask selects the assistant's texts and, with
    ``learn_turn_end``, the end token after each.
    """

    def __init__(self, codec: BytePairCodec, learn_turn_end: bool = False):
        self.start_id = codec.size
        self.end_id = codec.size + 1
        self._codec = codec
        self._learn_turn_end = learn_turn_end

    def tokenize(self, turns: Sequence[Turn]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the token ids and loss mask of each turn. No token crosses a text boundary."""
        segments = [
            segment
            for role, text in turns
            for segment in (f"{quote(role)}\n", escape(text))
        ]
        encoded = self._codec.encode(pa.array(["\n", *segments], pa.string()))
        newline_ids, *segments = np.split(
            encoded.flatten().to_numpy(), list_offsets(encoded)[1:-1]
        )
        tokenized = []
        for turn, header, text in zip(turns, segments[::2], segments[1::2]):
            pieces = [self.start_id], header, text, [self.end_id], newline_ids
            ids = np.concatenate(pieces, dtype=np.int32)
            mask = np.zeros(len(ids), dtype=bool)
            mask[1 + len(header) :][: len(text) + self._learn_turn_end] = (
                turn.role == LOSS_ROLE
            )
            tokenized.append((ids, mask))
        return tokenized

    def render(self, sequences: Sequence[np.ndarray]) -> list[str]:
        """Decode each sequence of token ids to text, including special tokens."""
        ids = np.concatenate([np.empty(0, dtype=np.int32), *sequences])
        id_lists = list_array(
            ids, sizes_to_offsets(np.array([*map(len, sequences)], dtype=int))
        )
        special_tokens = [TURN_START.encode(), TURN_END.encode()]
        return (
            self._codec.decode(id_lists, special_tokens).cast(pa.string()).to_pylist()
        )
