"""Counts and digests of conversations reconstructed from their prefix trees."""

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starmill.llm.chat_template import ChatTemplate
from starmill.llm.chat_trees import read_conversations

_COUNT_COLUMNS = ["n_turns", "loss_chars", "formatted_chars", "n_tokens"]
_DIGEST_SOURCE_COLUMNS = {"turns_sha256": "lines", "loss_sha256": "learned"}


def digest_conversations(trees: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one row of counts and digests per conversation, regardless of how it was split.

    ``turns_sha256`` hashes each role and text followed by a newline, and ``loss_sha256`` hashes
    all text selected by the loss mask. SHA-256 is sequential, so the parts of a split
    conversation are streamed through one hasher in order as the final step.
    """
    digests = {
        name: F.sha2(source_col, 256)
        for name, source_col in _DIGEST_SOURCE_COLUMNS.items()
    }
    unsplit_df = _read_texts(trees.where(~F.col("cut")), template).withColumns(digests)
    unsplit_df = unsplit_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
        "n_tokens",
    )
    parts_df = _read_texts(trees.where("cut"), template)
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    schema = to_arrow_schema(unsplit_df.schema)
    return unsplit_df.union(
        sorted_df.mapInArrow(
            lambda batches: _merge_parts(batches, schema), unsplit_df.schema
        )
    )


def _read_texts(trees: DataFrame, template: ChatTemplate) -> DataFrame:
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    loss_text = F.array_join("learned_texts", "")
    return read_conversations(trees, template).select(
        "conv_id",
        "part",
        F.array_join(lines, "").alias("lines"),
        loss_text.alias("learned"),
        F.size("turns").cast("long").alias("n_turns"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_tokens",
    )


def _merge_parts(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        counts, hashers = Counter(), {
            name: hashlib.sha256() for name in _DIGEST_SOURCE_COLUMNS
        }
        for part in parts:
            counts.update({name: part[name] for name in _COUNT_COLUMNS})
            for name, source_col in _DIGEST_SOURCE_COLUMNS.items():
                hashers[name].update(part[source_col].encode())
        digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **counts, **digests}], schema
        )
