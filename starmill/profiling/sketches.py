"""Approximate aggregates using fixed-size sketches, for when exact ones need a costly shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.catalog import genre_labels
from starmill.functions.time import utc_year
from starmill.functions.values import all_not_null
from starmill.operators.entities import explode_by_entity
from starmill.operators.joins import lookup_join
from starmill.operators.tables import union_all
from starmill.profiling.overview import row_counts
from starmill.schemas import ENTITIES

ALL_YEARS = -1
PERMILLES = (250, 500, 750, 900, 990, 999)


def audience_sketches(
    ratings: DataFrame, movies: DataFrame, precision: int = 14
) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of the raters per genre and year.

    The default precision takes at most 16 KiB per sketch and has a standard error below 1%.
    """
    dated_ratings = ratings.filter(all_not_null("user_id", "ts")).select(
        "user_id", "movie_id", utc_year("ts").alias("rating_year")
    )
    movie_genres = movies.select("movie_id", genre_labels().alias("labels"))
    return (
        lookup_join(dated_ratings, movie_genres, "movie_id", "inner")
        .withColumn("genre", F.explode("labels"))
        .groupBy("genre", "rating_year")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("user_id", precision).alias("raters"),
        )
    )


def estimate_distinct_raters(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate each genre's distinct raters per year and across all years.

    A genre and year may have several sketches, such as one from each day's new ratings.
    """
    periods = F.array("rating_year", F.lit(ALL_YEARS))
    return (
        sketches.withColumn("rating_year", F.explode(periods))
        .groupBy("genre", "rating_year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("approx_users"),
        )
    )


def activity_quantiles(
    ratings: DataFrame, permilles: Sequence[int] = PERMILLES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate quantiles of rows per user and movie, with relative rank error ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "n", [permille / 1000 for permille in permilles], accuracy
    )
    summaries = union_all(
        row_counts(ratings, entity).agg(
            F.lit(entity.name).alias("entity"),
            F.count("*").alias("n_ids"),
            quantiles.alias("quantiles"),
        )
        for entity in ENTITIES
    )
    levels = F.posexplode(F.lit(list(permilles)).cast("array<long>")).alias(
        "index", "permille"
    )
    return summaries.select("*", levels).select(
        "entity", "permille", "n_ids", F.get("quantiles", "index").alias("approx_rows")
    )


def heavy_hitters(ratings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all users and movies with at least ``min_share`` of the rows, and none below half that.

    A single pass builds a frequent-items sketch per task, and only the sketches are shuffled. With
    ``m`` counters the count error is at most 3.5 / m of all rows, here under a quarter of
    ``min_share``, so a threshold of three quarters of ``min_share`` satisfies both guarantees.
    """
    num_counters = math.ceil(20 / min_share)
    max_items = math.ceil(2 / min_share)
    frequent_items = F.call_function(
        "approx_top_k", F.col("entity_id"), F.lit(max_items), F.lit(num_counters)
    )
    return (
        explode_by_entity(ratings)
        .filter(all_not_null("entity_id"))
        .groupBy("entity")
        .agg(frequent_items.alias("frequent"), F.count("*").alias("total_rows"))
        .select(
            "entity",
            F.inline("frequent").alias("entity_id", "approx_rows"),
            "total_rows",
        )
        .filter(F.col("approx_rows") >= 0.75 * min_share * F.col("total_rows"))
    )
