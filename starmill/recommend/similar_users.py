"""Find pairs of users who rated mostly the same movies, using MinHash LSH.

Two users become a candidate pair if any band of their MinHash signatures matches (Broder, 1997).
A band matches with probability ``similarity ** HASHES_PER_BAND``. Reported similarities are exact.

Hot buckets, such as those caused by a shared list of starter movies, are split by prefix filtering
on each user's rarest movies. Similar users must share one of those movies (Xiao, Wang, Lin and Yu,
2008), so the split adds no false negatives.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.values import hash_bucket, all_not_null
from starmill.operators.joins import lookup_join
from starmill.operators.ranking import with_row_number
from starmill.operators.sizing import bounded_task_count
from starmill.storage.scratch import materialize

HASHES_PER_BAND = 4
HOT_BUCKET_THRESHOLD = 64
MOVIES_PER_ROW = 4_096

_ROUNDING_TOLERANCE = 1e-6


def similar_user_pairs(
    ratings: DataFrame,
    threshold: float = 0.5,
    min_movies: int = 10,
    miss_rate: float = 0.01,
) -> DataFrame:
    """Return user pairs with at least ``min_movies`` each and Jaccard similarity >= ``threshold``.

    ``miss_rate`` is the false negative rate for pairs exactly at the threshold; more similar pairs
    are missed far less often. If it is 0, all users share one bucket and no pair is missed, at a
    cost quadratic in a movie's rater count. Identical movie lists are deduplicated before
    comparison.
    """
    interactions = ratings.filter(all_not_null("user_id", "movie_id")).select(
        "user_id", "movie_id"
    )
    user_movies = materialize(
        _repartition_by_size(interactions, "user_id", "movie_id").distinct()
    )
    members = _assign_list_ids(user_movies, min_movies)
    distinct_lists = members.filter(F.col("user_id") == F.col("list_id"))
    chunks = _chunk_movie_lists(user_movies, distinct_lists)
    buckets = _buckets(chunks, threshold, miss_rate)
    matches = materialize(generate_candidate_pairs(buckets, chunks, threshold))
    candidates = materialize(
        _repartition_by_size(matches, "list_id", "other_list").distinct()
    )

    self_pairs = distinct_lists.select(
        "list_id",
        F.col("list_id").alias("other_list"),
        F.col("size").alias("common_movies"),
        F.lit(1.0).alias("similarity"),
    )
    similar_lists = materialize(
        _compute_jaccard_similarities(candidates, chunks)
        .filter(F.col("similarity") >= threshold)
        .unionByName(self_pairs)
    )
    return _expand_to_user_pairs(similar_lists, members.select("user_id", "list_id"))


def generate_candidate_pairs(
    buckets: DataFrame, chunks: DataFrame, threshold: float
) -> DataFrame:
    """Pair lists once per shared bucket or sub-bucket, with the longer one as ``other_list``."""
    bucket_sizes = (
        _repartition_by_size(buckets.select("bucket"), "bucket")
        .groupBy("bucket")
        .count()
    )
    shared_buckets = materialize(
        lookup_join(
            buckets,
            materialize(bucket_sizes.filter(F.col("count") > 1)),
            "bucket",
            "inner",
        )
    )
    is_hot = F.col("count") > HOT_BUCKET_THRESHOLD
    small_buckets = shared_buckets.filter(~is_hot)
    hot_buckets = shared_buckets.filter(is_hot)
    matches = _join_within_buckets(small_buckets, small_buckets, threshold)
    if hot_buckets.isEmpty():
        return matches

    # Prefix filter: all other common movies sort after the first one, which bounds the overlap.
    ranked_movies = _order_movies_by_frequency(
        chunks, hot_buckets.select("list_id").distinct()
    )
    max_overlap = F.col("behind") + 1 + _ROUNDING_TOLERANCE
    prefixes = ranked_movies.filter(max_overlap >= F.col("size") * threshold)
    longer_side = materialize(
        lookup_join(
            prefixes, hot_buckets.select("list_id", "bucket"), "list_id", "inner"
        ).select(
            "list_id",
            "size",
            "behind",
            F.xxhash64("bucket", "movie_id").alias("bucket"),
        )
    )
    shorter_side = longer_side.filter(
        max_overlap >= F.col("size") * 2 * threshold / (1 + threshold)
    )
    return matches.union(_join_within_buckets(shorter_side, longer_side, threshold))


def _repartition_by_size(rows: DataFrame, *keys: str, weight: float = 1) -> DataFrame:
    """Repartition into bounded-size partitions before grouping by nearly unique ``keys``."""
    return rows.repartition(bounded_task_count(rows, weight), *keys)


def _assign_list_ids(user_movies: DataFrame, min_movies: int) -> DataFrame:
    """Return each user's movie count as ``size``, along with a ``list_id``.

    The ``list_id`` is the smallest user id whose movie list has the same 128-bit fingerprint.
    """
    fingerprint_cols = ["size", "high", "low"]
    user_fingerprints = (
        user_movies.groupBy("user_id")
        .agg(
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64(F.lit("high"), "movie_id")).alias("high"),
            F.bit_xor(F.xxhash64(F.lit("low"), "movie_id")).alias("low"),
        )
        .filter(F.col("size") >= min_movies)
    )
    list_ids = user_fingerprints.groupBy(*fingerprint_cols).agg(
        F.min("user_id").alias("list_id")
    )
    return materialize(
        lookup_join(user_fingerprints, list_ids, fingerprint_cols).select(
            "user_id", "list_id", "size"
        )
    )


def _chunk_movie_lists(user_movies: DataFrame, distinct_lists: DataFrame) -> DataFrame:
    """Collect each list into a ``movies`` array, splitting very long lists across several rows."""
    chunk_id = hash_bucket(F.ceil(F.col("size") / MOVIES_PER_ROW), "movie_id")
    return materialize(
        lookup_join(user_movies, distinct_lists, "user_id", "inner")
        .withColumn("chunk", chunk_id)
        .repartition(bounded_task_count(user_movies), "list_id", "chunk")
        .groupBy("list_id", "chunk", "size")
        .agg(F.collect_list("movie_id").alias("movies"))
        .drop("chunk")
    )


def _buckets(chunks: DataFrame, threshold: float, miss_rate: float) -> DataFrame:
    """Compute the LSH ``bucket`` for each band of each list."""
    if not miss_rate:
        return chunks.select("list_id", "size", F.lit(0).alias("bucket")).distinct()
    num_bands = math.ceil(-math.log(miss_rate) / threshold**HASHES_PER_BAND)
    min_hashes = [
        F.min(F.xxhash64("hash", F.lit(seed))) for seed in range(HASHES_PER_BAND)
    ]

    def hash_bands(list_chunks: DataFrame) -> DataFrame:
        return (
            list_chunks.withColumn(
                "band", F.explode(F.sequence(F.lit(1), F.lit(num_bands)))
            )
            .withColumn("movie_id", F.explode("movies"))
            .withColumn("hash", F.xxhash64("movie_id", "band"))
            .groupBy("list_id", "size", "band")
            .agg(F.xxhash64(*min_hashes).alias("bucket"))
            .drop("band")
        )

    # Single-chunk lists are hashed within their partition. Longer ones shuffle only partial minima.
    is_single_chunk = F.col("size") <= MOVIES_PER_ROW
    single_chunk_lists = _repartition_by_size(
        chunks.filter(is_single_chunk), "list_id", weight=num_bands
    )
    return materialize(
        hash_bands(single_chunk_lists).union(
            hash_bands(chunks.filter(~is_single_chunk))
        )
    )


def _join_within_buckets(
    shorter_side: DataFrame, longer_side: DataFrame, threshold: float
) -> DataFrame:
    shorter = shorter_side.select("bucket", "size", "list_id")
    longer = longer_side.select(*shorter.columns).toDF(
        "bucket", "other_size", "other_list"
    )
    return (
        longer.join(shorter, "bucket")
        .filter(F.struct("size", "list_id") < F.struct("other_size", "other_list"))
        .filter(F.col("size") >= F.col("other_size") * threshold - _ROUNDING_TOLERANCE)
        .select("list_id", "other_list")
    )


def _order_movies_by_frequency(chunks: DataFrame, list_ids: DataFrame) -> DataFrame:
    """Rank the movies of each given list rarest first, dropping those found in only one list.

    ``behind`` is the number of shared movies ranked after this one in its list.
    """
    list_movies = chunks.join(list_ids, "list_id").select(
        "list_id", "size", F.explode("movies").alias("movie_id")
    )
    movie_counts = materialize(
        list_movies.groupBy("movie_id").count().filter(F.col("count") > 1)
    )
    shared_movies = lookup_join(list_movies, movie_counts, "movie_id", "inner")
    ranked_desc = with_row_number(
        shared_movies, ["list_id"], [F.desc("count"), F.desc("movie_id")]
    )
    return materialize(
        ranked_desc.withColumn("behind", F.col("pos") - 1).drop("pos", "count")
    )


def _compute_jaccard_similarities(
    candidates: DataFrame, chunks: DataFrame
) -> DataFrame:
    other_chunks = chunks.toDF("other_list", "other_size", "other_movies")
    intersection_size = F.sum(F.size(F.array_intersect("movies", "other_movies")))
    similarity = intersection_size / (
        F.max(F.col("size") + F.col("other_size")) - intersection_size
    )
    candidate_chunks = lookup_join(candidates, chunks, "list_id", "inner")
    return (
        lookup_join(
            candidate_chunks, other_chunks, "other_list", "inner", keys_from=candidates
        )
        .groupBy("list_id", "other_list")
        .agg(intersection_size.alias("common_movies"), similarity.alias("similarity"))
    )


def _expand_to_user_pairs(similar_lists: DataFrame, members: DataFrame) -> DataFrame:
    user_list_pairs = lookup_join(members, similar_lists, "list_id", "inner")
    other_members = members.toDF("other_id", "other_list")
    user_pairs = lookup_join(other_members, user_list_pairs, "other_list", "inner")
    user_ids = F.col("user_id"), F.col("other_id")
    is_canonical_pair = (F.col("list_id") != F.col("other_list")) | (
        user_ids[0] < user_ids[1]
    )
    return user_pairs.filter(is_canonical_pair).select(
        F.least(*user_ids).alias("user_id"),
        F.greatest(*user_ids).alias("other_id"),
        "common_movies",
        "similarity",
    )
