"""Chat formatting as prefix trees, in which conversations share the tokens of their first turns.

Sorting conversations by the hashes of their turns puts them in depth-first order of the prefix
tree. The sort is range-partitioned to handle skew: a first turn shared by a third of all
conversations is spread over many tasks, each of which builds a series of size-bounded trees. A
conversation with a unique first turn forms its own tree and skips the sort. One that is too long
for a row is split into parts using a running sum that is also range-partitioned.

Each tree is one training sequence. A token's position id is its index within its conversations. It
attends to the earlier tokens of its own node and to the intervals in the node's ``ancestors``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmill.llm import corpus
from starmill.llm.buffers import split_batches
from starmill.llm.chat_template import ChatTemplate, Turn, parse, unescape
from starmill.llm.corpus import SharedBroadcast
from starmill.operators.joins import lookup_join
from starmill.operators.ranking import with_running_aggregates

MAX_TOKENS = 8_192
MAX_CONVERSATIONS = 1_024
PART_BYTES = 2**22
MARKER_BYTES = 32
TURNS_PER_BATCH = 2**12
TOKENS_PER_BATCH = 2**19

TREE_SCHEMA = """
    input_ids array<int>,
    position_ids array<int>,
    loss_mask array<boolean>,
    nodes array<struct<
        start: int, end: int, weight: int, ancestors: array<struct<start: int, end: int>>
    >>,
    conversations array<struct<conv_id: long, part: long, last_node: int>>
"""
CONVERSATION_SCHEMA = """
    conv_id long,
    part long,
    formatted string,
    turns array<struct<role: string, text: string>>,
    learned_texts array<string>,
    n_tokens long
"""

# A nullable join key would add a filter to some scans and prevent shuffle reuse.
_CONVERSATION_KEY = ["id", "has_id"]


def build_trees(
    turns: DataFrame,
    template: ChatTemplate,
    max_tokens: int = MAX_TOKENS,
    max_conversations: int = MAX_CONVERSATIONS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Build ``TREE_SCHEMA`` rows from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each node is one turn. Its ``weight`` is the number of conversations that share it and can be
    used to scale its loss. A full tree overflows into a new one, which repeats the shared turns.
    A conversation longer than ``max_tokens`` is kept whole.

    Only conversations larger than ``part_bytes`` (about a million tokens by default) are split,
    at turn boundaries, into parts of roughly that size. Each part is a separate sequence with an
    increasing ``part`` number, in a tree whose ``cut`` column is true. No turns are dropped.

    A null role or text is treated as empty. Duplicate rows are kept as separate turns. Ties on
    turn number are broken by role and text, and null turn numbers sort last. Rows with a null id
    form one conversation. Other columns are ignored.
    """
    schema = StructType.fromDDL(TREE_SCHEMA)
    build_batches = partial(
        _build_tree_batches,
        template=SharedBroadcast(turns.sparkSession, template),
        new_tree=partial(_Tree, max_tokens, max_conversations),
        schema=to_arrow_schema(schema),
    )

    def to_trees(conversations: DataFrame, cut: bool) -> DataFrame:
        conv_id = F.when(F.col("has_id"), F.col("id")).alias("conv_id")
        trees = conversations.select(conv_id, "part", "turns").mapInArrow(
            build_batches, schema
        )
        return trees.withColumn("cut", F.lit(cut))

    sized_turns = _with_turn_sizes(turns)
    sizes = sized_turns.groupBy(*_CONVERSATION_KEY).agg(F.sum("size").alias("size"))
    oversized_keys = corpus.checkpoint_step(
        sizes.where(F.col("size") > part_bytes).select(*_CONVERSATION_KEY)
    )
    if oversized_keys.isEmpty():
        return to_trees(_sort_by_prefix(sized_turns), cut=False)
    unsplit_df = _sort_by_prefix(
        lookup_join(sized_turns, oversized_keys, _CONVERSATION_KEY, "anti")
    )
    parts_df = _split_into_parts(
        lookup_join(sized_turns, oversized_keys, _CONVERSATION_KEY, "semi"), part_bytes
    )
    return to_trees(unsplit_df, cut=False).union(to_trees(parts_df, cut=True))


def read_conversations(trees: DataFrame, template: ChatTemplate) -> DataFrame:
    """Reconstruct each conversation or part from the tokens that its last token attends to.

    Rows follow ``CONVERSATION_SCHEMA``. ``learned_texts`` holds the unescaped text spans selected
    by the loss mask.
    """
    schema = StructType.fromDDL(CONVERSATION_SCHEMA)
    broadcast_template = SharedBroadcast(trees.sparkSession, template)
    read_batches = partial(
        _read_trees, template=broadcast_template, schema=to_arrow_schema(schema)
    )
    return trees.select(*StructType.fromDDL(TREE_SCHEMA).names).mapInArrow(
        read_batches, schema
    )


def _with_turn_sizes(turns: DataFrame) -> DataFrame:
    """Return each turn with its conversation key and its ``size`` in bytes."""
    conv_id = F.col("conv_id").cast("long")
    size = F.octet_length(F.concat_ws("", "role", "text")).cast("long") + MARKER_BYTES
    return turns.select(
        F.coalesce(conv_id, F.lit(0)).alias("id"),
        conv_id.isNotNull().alias("has_id"),
        "turn",
        *(corpus.sanitize_text(name).alias(name) for name in ("role", "text")),
        size.alias("size"),
    )


def _split_into_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Return one row per conversation part, assigning turns to parts by their start offset."""
    # The last sort key lets duplicates of one turn be spread across partitions.
    order_by = [F.asc_nulls_last("turn"), "role", "text", "source_task"]
    turns = turns.withColumns(
        {"end": F.col("size"), "source_task": F.spark_partition_id()}
    )
    offsets_df = with_running_aggregates(
        turns, _CONVERSATION_KEY, order_by, {"end": F.sum}
    )
    part = F.floor((F.col("end") - F.col("size")) / part_bytes)
    return _collect_turns(
        offsets_df.withColumn("part", part), [*_CONVERSATION_KEY, "part"]
    )


def _collect_turns(turns: DataFrame, key_cols: list[str]) -> DataFrame:
    """Collect a sorted ``turns`` array for each key."""
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", "role", "text"))
    )
    return turns.groupBy(*key_cols).agg(
        F.transform(sorted_turns, lambda turn: F.array(turn.role, turn.text)).alias(
            "turns"
        )
    )


def _sort_by_prefix(turns: DataFrame) -> DataFrame:
    """Return one row per conversation, as part 0, sorted so that shared prefixes are adjacent."""
    path = F.transform("turns", lambda turn: F.xxhash64(turn))
    conversations = _collect_turns(turns, _CONVERSATION_KEY).withColumns(
        {"path": path, "part": F.lit(0)}
    )
    singleton_keys = _find_unique_first_turns(conversations).hint("shuffle_hash")
    return (
        conversations.join(singleton_keys, _CONVERSATION_KEY, "anti")
        .repartitionByRange("path", *_CONVERSATION_KEY)
        .sortWithinPartitions("path", *_CONVERSATION_KEY)
        .union(conversations.join(singleton_keys, _CONVERSATION_KEY, "semi"))
    )


def _find_unique_first_turns(conversations: DataFrame) -> DataFrame:
    """Return the keys of conversations whose first turn is unique."""
    first_turn_counts = conversations.groupBy(F.col("path")[0]).agg(
        F.count("*").alias("uses"),
        *(F.max(name).alias(name) for name in _CONVERSATION_KEY),
    )
    return first_turn_counts.where(F.col("uses") == 1).select(*_CONVERSATION_KEY)


@dataclass
class _Node:
    turn: Turn
    number: int
    ids: np.ndarray
    mask: np.ndarray
    start: int
    ancestors: list[tuple[int, int]]
    weight: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.ids)

    def positions(self) -> np.ndarray:
        prefix_length = sum(end - start for start, end in self.ancestors)
        return np.arange(prefix_length, prefix_length + len(self.ids), dtype=np.int32)

    def visible(self) -> list[tuple[int, int]]:
        """Return the token intervals of this node and its ancestors, merging adjacent ones."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]


@dataclass
class _Tree:
    max_tokens: int
    max_conversations: int
    size: int = 0
    nodes: list[_Node] = field(default_factory=list)
    branch: list[_Node] = field(default_factory=list)
    conversations: list[tuple[int, int, int]] = field(default_factory=list)

    def add(
        self, conv_id: int, part: int, turns: list[Turn], tokens: dict[Turn, tuple]
    ) -> bool:
        """Add the next conversation in depth-first order; return False if it needs a new tree."""
        n_shared, max_shared = 0, min(len(turns), len(self.branch))
        while n_shared < max_shared and self.branch[n_shared].turn == turns[n_shared]:
            n_shared += 1
        n_new_tokens = sum(len(tokens[turn][0]) for turn in turns[n_shared:])
        exceeds_token_limit = (
            n_new_tokens and self.size + n_new_tokens > self.max_tokens
        )
        at_conversation_limit = len(self.conversations) >= self.max_conversations
        if self.nodes and (
            not n_shared or exceeds_token_limit or at_conversation_limit
        ):
            return False

        del self.branch[n_shared:]
        for turn in turns[n_shared:]:
            ancestors = self.branch[-1].visible() if self.branch else []
            node = _Node(turn, len(self.nodes), *tokens[turn], self.size, ancestors)
            self.nodes.append(node)
            self.branch.append(node)
            self.size = node.end
        for node in self.branch:
            node.weight += 1
        self.conversations.append((conv_id, part, self.branch[-1].number))
        return True

    def as_row(self) -> dict:
        return {
            "input_ids": np.concatenate([node.ids for node in self.nodes]),
            "position_ids": np.concatenate([node.positions() for node in self.nodes]),
            "loss_mask": np.concatenate([node.mask for node in self.nodes]),
            "nodes": [
                (node.start, node.end, node.weight, node.ancestors)
                for node in self.nodes
            ],
            "conversations": self.conversations,
        }


def _build_tree_batches(
    batches: Iterator[pa.RecordBatch],
    template: SharedBroadcast[ChatTemplate],
    new_tree: Callable[[], _Tree],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    tree = new_tree()
    for batch in split_batches(batches, "turns", TURNS_PER_BATCH):
        conversations = [
            [Turn(*turn) for turn in turns] for turns in batch["turns"].to_pylist()
        ]
        distinct_turns = list({turn for turns in conversations for turn in turns})
        tokens = dict(zip(distinct_turns, template.value.tokenize(distinct_turns)))
        completed_trees = []
        keys = (batch[name].to_pylist() for name in ("conv_id", "part"))
        for conv_id, part, turns in zip(*keys, conversations):
            while not tree.add(conv_id, part, turns, tokens):
                completed_trees.append(tree.as_row())
                tree = new_tree()
        yield pa.RecordBatch.from_pylist(completed_trees, schema)
    if tree.nodes:
        yield pa.RecordBatch.from_pylist([tree.as_row()], schema)


def _read_trees(
    batches: Iterator[pa.RecordBatch],
    template: SharedBroadcast[ChatTemplate],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    pending, n_tokens = [], 0
    for branch in _iter_branches(batches):
        pending.append(branch)
        n_tokens += len(branch.ids)
        if n_tokens >= TOKENS_PER_BATCH:
            yield _decode_branches(pending, template.value, schema)
            pending, n_tokens = [], 0
    if pending:
        yield _decode_branches(pending, template.value, schema)


class _Branch(NamedTuple):
    conv_id: int
    part: int
    ids: np.ndarray
    learned_runs: list[np.ndarray]


def _iter_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[_Branch]:
    """Yield one branch per conversation, gathering token ids from its attention intervals."""
    for batch in batches:
        for ids, positions, mask, nodes, conversations in zip(*batch.columns):
            ids, positions, mask = (
                np.asarray(values.values) for values in (ids, positions, mask)
            )
            nodes = nodes.as_py()
            for conversation in conversations.as_py():
                node = nodes[conversation["last_node"]]
                intervals = [*node["ancestors"], node]
                indices = np.concatenate(
                    [np.arange(span["start"], span["end"]) for span in intervals]
                )
                if not np.array_equal(positions[indices], np.arange(len(indices))):
                    raise ValueError(
                        f"The position ids of {conversation} are not consecutive"
                    )
                boundaries = np.flatnonzero(np.diff(mask[indices], prepend=False))
                loss_runs = np.split(ids[indices], boundaries)[1::2]
                yield _Branch(
                    conversation["conv_id"],
                    conversation["part"],
                    ids[indices],
                    loss_runs,
                )


def _decode_branches(
    branches: list[_Branch], template: ChatTemplate, schema: pa.Schema
) -> pa.RecordBatch:
    formatted = template.render([branch.ids for branch in branches])
    loss_texts = iter(
        template.render([run for branch in branches for run in branch.learned_runs])
    )
    columns = {
        "conv_id": [branch.conv_id for branch in branches],
        "part": [branch.part for branch in branches],
        "formatted": formatted,
        "turns": [parse(text) for text in formatted],
        "learned_texts": [
            [unescape(next(loss_texts)) for _ in branch.learned_runs]
            for branch in branches
        ],
        "n_tokens": [len(branch.ids) for branch in branches],
    }
    return pa.RecordBatch.from_pydict(columns, schema)
