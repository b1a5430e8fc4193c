"""Binary storage format for token ids, with random access to individual documents.

A dataset is a directory containing:

- ``dictionary.zstd``, a zstandard dictionary trained on serialized token id arrays;
- ``shards/*.bin``, one frame per document: its little-endian ids, compressed with the dictionary;
- ``index/``, a Parquet table of ``doc_id``, ``start``, ``n_tokens``, ``shard``, ``offset`` and
  ``length``, where ``start`` is the total token count of all preceding documents;
- ``manifest.json``, with the token id dtype and the dictionary's SHA-256. It is written last.

Each task attempt writes uniquely named shards, and only the attempt that Spark commits is indexed.
A failed or duplicate attempt can leave an orphaned file, but cannot corrupt the dataset.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm import corpus
from starmill.llm.buffers import (
    binary_array,
    list_array,
    sizes_to_offsets,
    run_start_mask,
    split_batches,
)
from starmill.llm.corpus import ROW_KEY, SharedBroadcast
from starmill.llm.document_tokenizer import DocumentTokenizer
from starmill.llm.sampling import SampleLimit, draw_balanced_sample
from starmill.operators.sizing import shuffle_partitions
from starmill.storage import files
from starmill.storage.scratch import release

DICTIONARY_BYTES = 2**16
DICTIONARY_SAMPLE_LIMIT = SampleLimit(rows=2_000, bytes=2**22)
MIN_TRAINING_ARRAYS = 16
COMPRESSION_LEVEL = 3
TOKENIZE_BATCH_SIZE = 2**21
READ_BATCH_TOKENS = 2**19

INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, shard string, offset long, length long"
)


class TokenReader:
    """Reads documents from a dataset by their index entries. Does not require a Spark session."""

    def __init__(self, root: str):
        self._files, self._root = _resolve_filesystem(root)
        manifest = json.loads(self._read("manifest.json"))
        dictionary = self._read("dictionary.zstd")
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"The dictionary of {root} is not the one it was written with"
            )
        self._id_type = manifest["id_type"]
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )

    def document(self, shard: str, offset: int, length: int) -> np.ndarray:
        """Return one document's token ids using a single range read."""
        return self.documents(shard, offset, [length])[0]

    def documents(
        self, shard: str, offset: int, lengths: list[int]
    ) -> list[np.ndarray]:
        """Return the token ids of contiguous documents using a single range read."""
        with self._files.open_input_file(f"{self._root}/shards/{shard}") as file:
            frames = pa.BufferReader(file.read_at(sum(lengths), offset))
        arrays = (
            self._decompressor.decompress(frames.read(length)) for length in lengths
        )
        return [np.frombuffer(array, self._id_type) for array in arrays]

    def _read(self, name: str) -> bytes:
        with self._files.open_input_file(f"{self._root}/{name}") as file:
            return file.read()


def write_tokens(
    docs: DataFrame,
    root: str,
    tokenizer: DocumentTokenizer,
    limit: SampleLimit = DICTIONARY_SAMPLE_LIMIT,
) -> None:
    """Tokenize all rows into a new dataset in ascending id order. Fail if ``root`` is not empty.

    The dictionary is trained on a sample bounded by ``limit``. A null or empty text is encoded as
    just the end token. Rows with the same id are ordered by text hash, and null ids sort last.
    """
    spark = docs.sparkSession
    if files.list_names(spark, f"{root}/*"):
        raise FileExistsError(f"{root} is not empty")
    broadcast_tokenizer = SharedBroadcast(spark, tokenizer)
    sample = draw_balanced_sample(
        docs, docs.select("doc_id", F.lit(0).alias("label")), limit
    )
    dictionary = _train_dictionary(tokenizer.serialize(sample.texts))
    files.write_bytes(spark, f"{root}/dictionary.zstd", dictionary)
    files.create_folder(spark, f"{root}/shards")

    # The last sort key acts as a salt, so duplicates of one row can span several partitions.
    sort_cols = [*ROW_KEY, "source_task"]
    keyed_docs = docs.select(
        *corpus.row_key(),
        F.spark_partition_id().alias("source_task"),
        F.col("doc_id").cast("long"),
        corpus.sanitize_text().alias("text"),
    )
    write_partition = partial(
        _write_shard,
        root=files.qualify_path(spark, root),
        tokenizer=broadcast_tokenizer,
        dictionary=dictionary,
    )
    sorted_docs = (
        keyed_docs.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("doc_id", "text")
    )
    entries = corpus.checkpoint_step(
        sorted_docs.mapInArrow(write_partition, INDEX_SCHEMA)
    )
    _with_global_offsets(entries).write.parquet(f"{root}/index")
    release(entries)

    digest = hashlib.sha256(dictionary).hexdigest()
    manifest = json.dumps({"id_type": tokenizer.id_type, "dictionary_sha256": digest})
    files.write_bytes(spark, f"{root}/manifest.json", manifest.encode())


def read_tokens(
    spark: SparkSession, root: str, index: DataFrame | None = None, packed: bool = False
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids`` for all documents, or only for those in ``index``.

    If ``packed`` is true, ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    index = read_index(spark, root) if index is None else index
    # Each index row expands to a full document, so use more partitions than the index size suggests.
    repartitioned = index.repartition(
        shuffle_partitions(spark), F.floor(F.col("start") / READ_BATCH_TOKENS)
    )
    read_partition = partial(
        _read_documents, root=files.qualify_path(spark, root), packed=packed
    )
    schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
    return repartitioned.sortWithinPartitions("start").mapInArrow(
        read_partition, schema
    )


def read_index(spark: SparkSession, root: str) -> DataFrame:
    """Read the dataset index, which records the location of each document."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{root}/index")


def _resolve_filesystem(root: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root.rstrip("/")))


def _train_dictionary(samples: list[bytes]) -> bytes:
    """Train a zstd dictionary, falling back to a raw-content one if there is too little data."""
    if len(samples) < MIN_TRAINING_ARRAYS or sum(map(len, samples)) < DICTIONARY_BYTES:
        return b"".join(samples)[:DICTIONARY_BYTES]
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=256, d=6, split_point=1.0, level=COMPRESSION_LEVEL
    ).as_bytes()


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    root: str,
    tokenizer: SharedBroadcast[DocumentTokenizer],
    dictionary: bytes,
) -> Iterator[pa.RecordBatch]:
    """Write a partition to one shard and yield index entries with shard-relative ``start``."""
    file_system, root_path = _resolve_filesystem(root)
    shard = f"{TaskContext.get().partitionId():09d}-{uuid.uuid4().hex}.bin"
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )
    tokens_written = 0
    with file_system.open_output_stream(f"{root_path}/shards/{shard}") as file:
        for batch in split_batches(batches, "text", TOKENIZE_BATCH_SIZE):
            arrays = tokenizer.value.serialize(batch["text"])
            frames = [compressor.compress(array) for array in arrays]
            token_counts = (
                np.array([*map(len, arrays)])
                // np.dtype(tokenizer.value.id_type).itemsize
            )
            lengths = np.array([*map(len, frames)])
            entries = {
                "doc_id": batch["doc_id"],
                "start": tokens_written + sizes_to_offsets(token_counts)[:-1],
                "n_tokens": token_counts,
                "shard": pa.repeat(shard, len(batch)),
                "offset": file.tell() + sizes_to_offsets(lengths)[:-1],
                "length": lengths,
            }
            file.write(b"".join(frames))
            tokens_written += token_counts.sum()
            yield pa.record_batch(entries)


def _with_global_offsets(entries: DataFrame) -> DataFrame:
    """Convert ``start`` to a global offset by adding the token counts of all preceding shards.

    Relies on each task writing one shard, with shard names that sort in partition order.
    """
    totals = (
        entries.groupBy("shard")
        .agg(F.sum("n_tokens").alias("ids"))
        .toArrow()
        .sort_by("shard")
    )
    totals = totals.append_column(
        "before", [sizes_to_offsets(totals["ids"].to_numpy())[:-1]]
    )
    joined = entries.join(
        F.broadcast(entries.sparkSession.createDataFrame(totals)), "shard"
    )
    return joined.withColumn("start", F.col("start") + F.col("before")).select(
        *entries.columns
    )


def _read_documents(
    batches: Iterator[pa.RecordBatch], root: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    reader = TokenReader(root)
    for batch in batches:
        token_starts, shards, offsets, lengths = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("start", "shard", "offset", "length")
        )
        gaps = offsets - sizes_to_offsets(lengths)[:-1]
        split_points = np.flatnonzero(
            run_start_mask(shards, gaps, token_starts // READ_BATCH_TOKENS)
        ).tolist()
        for start, end in zip(split_points, [*split_points[1:], len(batch)]):
            arrays = reader.documents(
                shards[start], offsets[start], lengths[start:end].tolist()
            )
            values = np.concatenate(arrays).astype("<i4")
            doc_offsets = sizes_to_offsets([*map(len, arrays)])
            ids = (
                binary_array(values, 4 * doc_offsets)
                if packed
                else list_array(values, doc_offsets)
            )
            yield batch[start:end].select(["doc_id", "start"]).append_column("ids", ids)
