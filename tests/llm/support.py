"""Small test corpora and helpers. All text not read from a table is synthetic."""

import base64
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F

from starmill.llm import bpe
from starmill.llm.pretokens import STANDARD_PATTERN
from starmill.llm.tables import BPE_RANKS_FILE, get_tokenizer_path

# Synthetic edge cases for splitting, hashing and decoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 34 !!",
    "nul\x00byte \x1c and space \u0085",
    "İstanbul ΣΟΦΟΣ straße é ́x",
    "日本語のテキスト 🙂👩‍👩‍👧",
    "it's we'll  'tis ''s ?'d I'M <|endoftext|>",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id _id digest _digest row _found _fresh _computed bytes start label lot count seed root"
).split()


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df):
    """Add columns with conflicting names, a column whose name needs quoting, and a map column."""
    extra_columns = {
        name: F.lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, "a.b c")
    }
    return df.withColumns(extra_columns | {"tags": F.create_map(F.lit("k"), F.lit(1))})


def assert_conflicting_columns_preserved(rows):
    for row in rows:
        assert {row[name] for name in (*CONFLICTING_COLUMN_NAMES, "a.b c")} == {"mine"}
        assert row.tags == {"k": 1}


def generate_text(num_words, seed, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate random words. Different seeds produce texts with no overlapping passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


@cache
def codec():
    return bpe.load_codec(get_tokenizer_path(BPE_RANKS_FILE))


@cache
def library_encoding(pattern=STANDARD_PATTERN):
    lines = Path(get_tokenizer_path(BPE_RANKS_FILE)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
