"""Corpus preprocessing: language filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. Each result is checkpointed as Parquet to
shared storage, so losing an executor recomputes at most part of one stage. All stages except the
last preserve their input columns, regardless of name, and all accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm import bpe
from starmill.llm.corpus import checkpoint_step, text_bytes
from starmill.llm.decontamination import decontaminate
from starmill.llm.language import fit_language_model, filter_by_language
from starmill.llm.repeats import remove_repeats
from starmill.llm.simhash import drop_near_duplicates
from starmill.llm.tables import BPE_RANKS_FILE, read_table, get_tokenizer_path
from starmill.storage.scratch import release


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters or have no dominant language found in ``lang``.

    ``lang`` is nullable. If it is null in every row, no language model can be trained, so only
    texts without letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return filter_by_language(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id per SimHash cluster. Exact duplicates share a cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each passage's first occurrence, drop emptied documents and recompute ``n_chars``."""
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return remove_repeats(docs).withColumn("n_chars", n_chars)


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text overlaps the ``benchmark`` table. Rows with null text are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ``ids`` and check the round trip. Null text has no ids."""
    codec = bpe.load_codec(get_tokenizer_path(BPE_RANKS_FILE))
    return bpe.round_trip(docs, codec).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        (F.col("decoded") == text_bytes()).alias("round_trip_ok"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_overlaps),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = checkpoint_step(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
