"""Rating aggregates by genre."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.features.catalog import aggregate_by_genre
from starmill.functions.catalog import genre_labels, release_year
from starmill.functions.ratings import has_rating, is_in_rating_range
from starmill.functions.time import utc_year
from starmill.functions.values import rounded_desc, floor_div, all_not_null
from starmill.operators.ranking import top_k

ALL_GENRES = "ALL"
NO_GENRE = "NONE"
ALL_DECADES = -1


def yearly_trends(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute volume, its annual change, distinct raters and mean rating per genre and year."""
    dated_ratings = ratings.filter(all_not_null("ts") & has_rating()).withColumn(
        "rating_year", utc_year("ts")
    )
    n = F.col("n")
    totals = (
        aggregate_by_genre(dated_ratings, movies, ["rating_year", "user_id"])
        .select("rating_year", "user_id", F.inline("by_genre"))
        .filter(n > 0)
        .groupBy("genre", "rating_year")
        .agg(
            F.sum(n).alias("n"),
            F.count("user_id").alias("n_users"),
            (F.sum("total") / F.sum(n)).alias("avg_rating"),
        )
    )
    year_total = F.max(F.when(F.col("genre").isNull(), n)).over(
        Window.partitionBy("rating_year")
    )
    previous_year_window = (
        Window.partitionBy("genre").orderBy("rating_year").rangeBetween(-1, -1)
    )
    return (
        totals.withColumn("rating_share", n / year_total)
        .filter(all_not_null("genre"))
        .withColumn("n_change", n - F.max(n).over(previous_year_window))
    )


def decade_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate ratings by genre and release decade, with subtotals and a grand total.

    A cube over the genre rows would count a rating once per label in the subtotals. Each movie
    is instead exploded directly into every group it belongs to.
    """
    labels = genre_labels()
    genres = F.when(F.size(labels) > 0, labels).otherwise(F.lit([NO_GENRE]))
    decades = F.array(floor_div(release_year(), 10) * 10, F.lit(ALL_DECADES))
    return (
        _movie_totals(ratings.filter(has_rating()))
        .join(movies, "movie_id")
        .withColumn("release_decade", F.explode(decades))
        .withColumn("genre", F.explode(F.array_append(genres, ALL_GENRES)))
        .groupBy("genre", "release_decade")
        .agg(
            F.count("*").alias("n_movies"),
            F.sum("n").alias("n"),
            (F.sum("total") / F.sum("n")).alias("avg_rating"),
        )
    )


def top_movies_by_genre(
    ratings: DataFrame, movies: DataFrame, k: int = 10, prior_count: int = 10
) -> DataFrame:
    """Return each genre's top ``k`` movies by Bayesian average.

    Each movie's mean is smoothed with ``prior_count`` pseudo-ratings at the global mean.
    """
    totals = _movie_totals(ratings.filter(is_in_rating_range()))
    global_mean = totals.agg(F.sum("total") / F.sum("n")).scalar()
    score = (F.col("total") + prior_count * global_mean) / (F.col("n") + prior_count)
    scored_movies = totals.join(movies, "movie_id").select(
        F.explode(genre_labels()).alias("genre"),
        "movie_id",
        "title",
        "n",
        score.alias("score"),
    )
    return top_k(
        scored_movies, ["genre"], [rounded_desc("score"), "movie_id"], k
    ).select("genre", "pos", "movie_id", "title", "n", "score")


def _movie_totals(ratings: DataFrame) -> DataFrame:
    return (
        ratings.filter(all_not_null("movie_id"))
        .groupBy("movie_id")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    )
