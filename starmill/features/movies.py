"""The per-movie feature table.

A movie missing from the catalog gets a null title, year 0 and no genre flags set. Duplicate movie
ids in the catalog produce one row per listing. Extra catalog columns are passed through.
"""

from pyspark.sql import DataFrame

from starmill.features.statistics import compute_rating_statistics
from starmill.functions.catalog import genre_flags, release_year
from starmill.operators.joins import lookup_join
from starmill.operators.tables import union_all
from starmill.schemas import MOVIE
from starmill.storage.scratch import materialize


def build_movie_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating statistics, title, release year and genre flags of every rated movie.

    The ratings are aggregated first, so the join handles one row per movie.
    """
    return with_catalog_features(compute_rating_statistics(ratings, MOVIE), movies)


def build_from_listings(ratings: DataFrame, listings: DataFrame) -> DataFrame:
    """Build movie features from a raw catalog, handling join skew from heavily duplicated ids."""
    statistics = materialize(compute_rating_statistics(ratings, MOVIE))
    catalog_ids = listings.select("movie_id").distinct()
    unmatched_ids = statistics.select("movie_id").join(
        catalog_ids, "movie_id", "left_anti"
    )
    joined = lookup_join(
        union_all([listings, unmatched_ids]), statistics, "movie_id", "inner", listings
    )
    return _encode_catalog_columns(
        joined.select(*statistics.columns, *listings.drop("movie_id").columns)
    )


def with_catalog_features(statistics: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join catalog features onto a DataFrame with one row per movie."""
    return _encode_catalog_columns(statistics.join(movies, "movie_id", "left"))


def _encode_catalog_columns(df: DataFrame) -> DataFrame:
    return df.select("*", release_year().alias("release_year"), *genre_flags()).drop(
        "genres"
    )
