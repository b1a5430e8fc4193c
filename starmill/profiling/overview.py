"""Basic dataset profiling: table shapes and rating, activity and genre distributions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.catalog import genre_tokens
from starmill.functions.ratings import has_rating, clean_rating
from starmill.functions.values import clip_upper, all_not_null
from starmill.operators.distributions import histogram
from starmill.operators.entities import aggregate_per_entity
from starmill.operators.ranking import global_top_k, with_row_number
from starmill.operators.tables import union_all
from starmill.schemas import MOVIE, USER, Entity

RATING_BINS = 10
ACTIVITY_BINS = 50
USER_ACTIVITY_CAP = 500
MOVIE_POPULARITY_CAP = 1_000


def get_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each named table."""
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.lit(len(df.columns)).cast("long").alias("n_columns"),
        )
        for name, df in tables.items()
    )


def previews(tables: Mapping[str, DataFrame], num_rows: int = 5) -> DataFrame:
    """Return the first rows of each table, sorted by all columns for deterministic output."""
    return union_all(
        global_top_k(df, [F.asc_nulls_last(c) for c in df.columns], num_rows).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    )


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Count the occurrences of each rating value, with rows numbered in rating order."""
    counts = ratings.filter(has_rating()).groupBy("rating").agg(F.count("*").alias("n"))
    return with_row_number(counts, [], ["rating"])


def build_rating_histogram(
    ratings: DataFrame, bins: int = RATING_BINS, times: Column | int = 1
) -> DataFrame:
    """Build a histogram of the ratings, weighting each input row by ``times``."""
    return histogram(ratings, F.col("rating"), bins, times)


def row_counts(ratings: DataFrame, entity: Entity) -> DataFrame:
    """Return the row count ``n`` per user or movie, including rows with a missing rating."""
    key = entity.id_column
    return ratings.filter(all_not_null(key)).groupBy(key).agg(F.count("*").alias("n"))


def build_row_count_histogram(
    counts: DataFrame, cap: int, bins: int = ACTIVITY_BINS
) -> DataFrame:
    """Build a histogram of row counts, clipping them at ``cap`` to keep the tail visible."""
    return histogram(counts, clip_upper(F.col("n"), cap), bins)


def row_count_summary(counts: DataFrame) -> DataFrame:
    """Compute the mean, exact median and maximum row count, and the number of ids with one row.

    The median holds the distinct counts in memory; N rows yield fewer than sqrt(2N) of them.
    """
    return counts.agg(
        F.avg("n").alias("mean_rows"),
        F.median("n").alias("median_rows"),
        F.max("n").alias("max_rows"),
        F.count_if(F.col("n") == 1).alias("ids_with_one_row"),
    )


def genre_token_counts(movies: DataFrame) -> DataFrame:
    """Count each raw genre token in the catalog, ranked by descending frequency."""
    tokens = movies.select(F.explode(genre_tokens()).alias("genre"))
    counts = tokens.groupBy("genre").agg(F.count("*").alias("n"))
    return with_row_number(counts, [], [F.desc("n"), "genre"])


def distinct_counts(ratings: DataFrame) -> DataFrame:
    """Compute exact distinct counts of users, movies and user-movie pairs in a single scan."""
    pairs = ratings.select("user_id", "movie_id").distinct()
    complete_pair_count = F.count_if(all_not_null("user_id", "movie_id"))
    pair_counts = aggregate_per_entity(pairs, complete_pair_count.alias("partners"))
    is_user = F.col("entity") == USER.name
    return pair_counts.agg(
        F.count_if(is_user).alias("n_users"),
        F.count_if(F.col("entity") == MOVIE.name).alias("n_movies"),
        F.coalesce(F.sum(F.when(is_user, F.col("partners"))), F.lit(0)).alias(
            "n_pairs"
        ),
    )


def filter_ratings_by_entity(
    ratings: DataFrame, entity: Entity, entity_id: int
) -> DataFrame:
    """Return all rows for one user or movie. The predicate is pushed down to the scan."""
    filtered_df = ratings.filter(F.col(entity.id_column) == entity_id).withColumn(
        "rating", clean_rating()
    )
    return filtered_df.select(F.lit(entity.name).alias("entity"), "*")
