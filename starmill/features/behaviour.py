"""Rating and tagging behaviour features that supplement the user and movie feature tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.features.catalog import aggregate_by_genre
from starmill.features.statistics import compute_rating_statistics
from starmill.functions.ratings import has_rating
from starmill.functions.values import all_not_null
from starmill.operators.joins import lookup_join
from starmill.operators.ranking import top_k
from starmill.operators.sessions import SESSION_GAP_SECONDS, sessionize
from starmill.schemas import ENTITIES
from starmill.storage.scratch import materialize


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie, breaking timestamp ties by highest rating."""
    return (
        ratings.filter(all_not_null("user_id", "movie_id") & has_rating())
        .groupBy("user_id", "movie_id")
        .agg(
            F.max(F.struct("ts", "rating")).alias("latest"),
            F.count("*").alias("times_rated"),
        )
        .select("user_id", "movie_id", "latest.rating", "latest.ts", "times_rated")
    )


def standardize_ratings(ratings: DataFrame) -> DataFrame:
    """Add the user mean, the movie mean and the corresponding z-scores to each rating."""
    valid_ratings = ratings.filter(has_rating())
    result = valid_ratings.filter(all_not_null("user_id", "movie_id"))
    for entity in ENTITIES:
        has_variance = (F.min("rating") < F.max("rating")).alias("varies")
        statistics = materialize(
            compute_rating_statistics(valid_ratings, entity, has_variance)
        )
        z_score = F.try_divide(
            F.col("rating") - F.col(entity.mean_column), "rating_std"
        )
        result = (
            lookup_join(result, statistics, entity.id_column, keys_from=valid_ratings)
            .withColumn(
                f"{entity.name}_z", F.when(F.col("varies"), z_score).otherwise(0.0)
            )
            .drop("rating_std", "total_ratings", "varies")
        )
    return result.select(
        *ratings.columns, *(e.mean_column for e in ENTITIES), "user_z", "movie_z"
    )


def build_genre_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating count, mean, share and lift over the user's mean, per user and genre."""
    totals = aggregate_by_genre(
        ratings.filter(all_not_null("user_id") & has_rating()), movies, ["user_id"]
    )
    count = F.col("n")
    mean = F.try_divide("total", "n")
    return (
        totals.select(
            "user_id", F.element_at("by_genre", -1).alias("all"), F.inline("by_genre")
        )
        .filter(all_not_null("genre") & (count > 0))
        .select(
            "user_id",
            "genre",
            count,
            mean.alias("avg_rating"),
            (count / F.col("all.n")).alias("rating_share"),
            (mean - F.col("all.total") / F.col("all.n")).alias("lift"),
        )
    )


def build_session_features(
    ratings: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Compute each user's session count, size and duration, and longest gap between sessions."""
    previous_end = F.lag("last_ts").over(
        Window.partitionBy("user_id").orderBy("first_ts")
    )
    return (
        sessionize(ratings, gap_seconds)
        .withColumn("break_seconds", F.col("first_ts") - previous_end)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_sessions"),
            F.avg("n_events").alias("avg_session_rows"),
            F.max("n_events").alias("max_session_rows"),
            F.max(F.col("last_ts") - F.col("first_ts")).alias(
                "longest_session_seconds"
            ),
            F.max("break_seconds").alias("longest_break_seconds"),
        )
    )


def get_top_tags(tags: DataFrame, k: int = 5) -> DataFrame:
    """Return each movie's top ``k`` tags by distinct user count, with TF-IDF weights."""
    tag_counts = materialize(
        tags.select("movie_id", "user_id", F.lower(F.trim("tag")).alias("tag"))
        .filter(all_not_null("user_id", "movie_id") & (F.col("tag") != ""))
        .groupBy("movie_id", "tag")
        .agg(F.count_distinct("user_id").alias("n_users"))
    )
    n_tagged_movies = tag_counts.agg(F.count_distinct("movie_id")).scalar()
    doc_frequencies = tag_counts.groupBy("tag").agg(
        F.count("*").alias("movies_with_tag")
    )
    top_tags = top_k(tag_counts, ["movie_id"], [F.desc("n_users"), "tag"], k)
    weight = F.col("n_users") * F.ln(n_tagged_movies / F.col("movies_with_tag"))
    return lookup_join(top_tags, doc_frequencies, "tag", keys_from=tag_counts).select(
        "movie_id", "pos", "tag", "n_users", weight.alias("weight")
    )
