"""Jobs that each apply one operator to a full table in a corpus directory, with per-row results.

Large outputs are summarized as counts and digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm import bpe, chat_trees, search, token_files
from starmill.llm.chat_reports import digest_conversations
from starmill.llm.chat_template import ChatTemplate
from starmill.llm.corpus import text_bytes
from starmill.llm.decontamination import find_overlaps
from starmill.llm.document_tokenizer import DocumentTokenizer
from starmill.llm.language import fit_language_model, identify_languages
from starmill.llm.licenses import scan_licenses
from starmill.llm.quality import fit_quality_model, score_quality
from starmill.llm.repeats import find_repeats
from starmill.llm.simhash import find_near_duplicate_groups
from starmill.llm.tables import (
    BPE_RANKS_FILE,
    WORD_TOKENIZER_FILE,
    read_table,
    get_tokenizer_path,
)
from starmill.storage.scratch import new_scratch_path

QUALITY_THRESHOLD = 0.3
END_OF_TEXT_ID = 2
VECTOR_SCALE = 64
QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20


def chat_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations as prefix trees and return a digest of each reconstructed one."""
    template = ChatTemplate(
        bpe.load_codec(get_tokenizer_path(BPE_RANKS_FILE, tokenizer_dir))
    )
    return digest_conversations(chat_trees.build_trees(turns, template), template)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, overlap word count and first benchmark match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    overlaps = find_overlaps(docs, benchmark)
    return overlaps.select("doc_id", "contaminated", "overlap_words", "first_item")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all copies of repeated passages, including the first, and summarize each document."""
    n_bytes = F.length(text_bytes()).cast("long")
    return find_repeats(
        read_table(spark, data_dir, "documents"), keep_first=False
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, folds=5)
    scored = score_quality(docs, fit_quality_model(docs, labels.filter(~held_out)))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with BPE, returning token counts and digests."""
    codec = bpe.load_codec(get_tokenizer_path(BPE_RANKS_FILE, tokenizer_dir))
    return bpe.round_trip(read_table(spark, data_dir, "documents"), codec).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest quantized embeddings for each vector whose ID is divisible by 20."""
    vector = search.quantize(F.col("embedding"), VECTOR_SCALE).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return search.search_top_k(queries, vectors, NUM_NEIGHBOURS, skip_own_row=True)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_dataset(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and summarize each document."""
    root = root or new_scratch_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    tokenizer = DocumentTokenizer(tokenizer_path, END_OF_TEXT_ID, by_word=True)
    token_files.write_tokens(read_table(spark, data_dir, "documents"), root, tokenizer)
    return token_files.read_tokens(spark, root, packed=True).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the coverage and span of every match."""
    scanned_docs = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned_docs.select("doc_id", "licenses", "matches")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` using CRC-32. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
