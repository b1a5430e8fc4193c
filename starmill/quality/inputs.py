"""Data quality checks to run on the raw tables before building features."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.ratings import RATING_LEVELS, is_in_rating_range, clean_rating
from starmill.functions.time import epoch_day
from starmill.functions.values import hash_bucket, all_not_null
from starmill.operators.sizing import bounded_task_count
from starmill.operators.tables import union_all
from starmill.quality.checks import to_check_report

SPLITS_PER_DAY = 64


def check_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count missing values, invalid ratings, unknown movies and duplicate rows in one scan.

    Violations are aggregated per movie before joining the catalog, so the join processes only
    one row per movie.
    """

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    violations = {
        "user_present": count_rows_where(F.isnull("user_id")),
        "movie_present": count_rows_where(F.isnull("movie_id")),
        "rating_present": count_rows_where(F.isnull("rating")),
        "ts_present": count_rows_where(F.isnull("ts")),
        "rating_in_range": count_rows_where(~is_in_rating_range()),
        "rating_allowed": count_rows_where(~F.col("rating").isin(*RATING_LEVELS)),
        "no_repeats": F.sum(F.col("count") - 1),
    }
    per_movie = (
        ratings.groupBy("user_id", "movie_id", clean_rating().alias("rating"), "ts")
        .count()
        .groupBy("movie_id")
        .agg(
            F.sum("count").alias("count"),
            *(expr.alias(name) for name, expr in violations.items()),
        )
    )
    catalog = movies.select("movie_id", F.lit(True).alias("listed"))
    totals = per_movie.join(catalog, "movie_id", "left").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("rows_checked"),
        count_rows_where(all_not_null("movie_id") & F.isnull("listed")).alias(
            "movie_in_catalog"
        ),
        *(F.sum(name).alias(name) for name in violations),
    )
    return to_check_report(totals, "rows_checked")


def movie_coverage(movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return catalog membership, rating count and tag count for each movie id in any input."""
    tables = {"movies": movies, "ratings": ratings, "tags": tags}
    movie_refs = union_all(
        table.select("movie_id", F.lit(name).alias("source"))
        for name, table in tables.items()
    )
    source = F.col("source")
    return (
        movie_refs.filter(all_not_null("movie_id"))
        .groupBy("movie_id")
        .agg(
            F.bool_or(source == "movies").alias("in_catalog"),
            F.count_if(source == "ratings").alias("rating_rows"),
            F.count_if(source == "tags").alias("tag_rows"),
        )
    )


def find_bursts(
    ratings: DataFrame,
    window_days: int = 30,
    factor: int = 5,
    max_p_value: float = 1e-6,
) -> DataFrame:
    """Detect spikes in a movie's daily rater count, which may indicate a rating campaign.

    A burst has at least ``factor`` times the baseline: the daily mean over the preceding
    ``window_days``, smoothed by adding one rater so it is never zero. The movie's first rating must
    be at least that old, and the p-value under constant traffic must be below ``max_p_value``. If
    each rater were equally likely to arrive on any of these days, the day's count would be
    binomial, so the Chernoff bound on its tail is used as the p-value.

    Each user counts once per day, with their mean rating, so one account cannot cause a burst.
    ``rating_shift`` is the day's mean rating minus the mean over all earlier days.
    """
    valid_ratings = ratings.filter(
        all_not_null("user_id", "movie_id", "ts") & is_in_rating_range()
    ).select("movie_id", epoch_day("ts").alias("day"), "user_id", "rating")
    # Repartition first: the grouping keys are nearly unique, so partial aggregation saves little.
    num_partitions = bounded_task_count(valid_ratings)
    salted_keys = ["movie_id", "day", "piece"]
    daily_stats = (
        valid_ratings.withColumn("piece", hash_bucket(SPLITS_PER_DAY, "user_id"))
        .repartition(num_partitions, *salted_keys)
        .groupBy(*salted_keys, "user_id")
        .agg(F.avg("rating").alias("rating"))
        .groupBy(*salted_keys)
        .agg(F.count("*").alias("raters"), F.sum("rating").alias("total"))
        .repartition(num_partitions, "movie_id")
        .groupBy("movie_id", "day")
        .agg(F.sum("raters").alias("raters"), F.sum("total").alias("total"))
    )
    movie_window = Window.partitionBy("movie_id").orderBy("day")
    history_window = movie_window.rowsBetween(Window.unboundedPreceding, -1)
    recent_raters = (
        F.zeroifnull(F.sum("raters").over(movie_window.rangeBetween(-window_days, -1)))
        + 1
    )
    earlier_mean = F.sum("total").over(history_window) / F.sum("raters").over(
        history_window
    )
    age_days = F.col("day") - F.min("day").over(movie_window)
    raters = F.col("raters")
    prior_raters = F.col("recent_raters") - 1
    expected = (raters + prior_raters) / (window_days + 1)
    log_likelihood_ratio = raters * F.ln(raters / expected)
    log_likelihood_ratio += F.zeroifnull(
        prior_raters * F.ln(prior_raters / (window_days * expected))
    )
    return (
        daily_stats.withColumns(
            {"recent_raters": recent_raters, "earlier_mean": earlier_mean}
        )
        .withColumn("age", age_days)
        .filter(
            (F.col("age") >= window_days)
            & (raters * window_days >= factor * F.col("recent_raters"))
        )
        .filter(log_likelihood_ratio > -math.log(max_p_value))
        .select(
            "movie_id",
            F.date_from_unix_date("day").alias("rating_day"),
            raters,
            (F.col("recent_raters") / window_days).alias("usual_raters"),
            (F.col("total") / raters).alias("avg_rating"),
            (F.col("total") / raters - F.col("earlier_mean")).alias("rating_shift"),
        )
    )
