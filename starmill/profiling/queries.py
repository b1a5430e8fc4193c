"""Profiling queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starmill.profiling import audience, genres, overview, sketches
from starmill.schemas import MOVIE, USER
from starmill.sources.tables import read_table, read_tables
from starmill.storage.scratch import new_scratch_path
from starmill.storage.versioned import VersionedTable


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each input table."""
    return overview.get_table_shapes(_read_inputs(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five rows of each input table in a deterministic order."""
    return overview.previews(_read_inputs(spark, data_dir)).select(
        "table_name",
        "pos",
        "user_id",
        "movie_id",
        "rating",
        "tag",
        "ts",
        "title",
        "genres",
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each rating value."""
    return overview.rating_counts(read_table(spark, data_dir, "ratings"))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the ratings with ten equal-width bins."""
    return overview.build_rating_histogram(read_table(spark, data_dir, "ratings"))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rating rows per user."""
    return overview.row_counts(read_table(spark, data_dir, "ratings"), USER)


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and maximum rows per user, and count the one-time raters."""
    return overview.row_count_summary(user_activity(spark, data_dir))


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin histogram of rows per user, capped at 500."""
    return overview.build_row_count_histogram(
        user_activity(spark, data_dir), overview.USER_ACTIVITY_CAP
    )


def movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rating rows per rated movie."""
    return overview.row_counts(read_table(spark, data_dir, "ratings"), MOVIE)


def movie_popularity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and maximum rows per movie, and count the movies rated once."""
    return overview.row_count_summary(movie_popularity(spark, data_dir))


def movie_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin histogram of rows per movie, capped at 1000."""
    return overview.build_row_count_histogram(
        movie_popularity(spark, data_dir), overview.MOVIE_POPULARITY_CAP
    )


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog's genre tokens, ranked by descending frequency."""
    return overview.genre_token_counts(read_table(spark, data_dir, "movies"))


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of users, movies and user-movie pairs in the ratings."""
    return overview.distinct_counts(read_table(spark, data_dir, "ratings"))


def filter_by_entity(
    spark: SparkSession, data_dir: str, user_id: int = 3, movie_id: int = 1
) -> DataFrame:
    """Return all ratings for one user and for one movie, to trace their features to the source."""
    ratings = read_table(spark, data_dir, "ratings")
    return overview.filter_ratings_by_entity(ratings, USER, user_id).unionByName(
        overview.filter_ratings_by_entity(ratings, MOVIE, movie_id)
    )


def genre_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly trends in each genre's rating volume, distinct raters and mean rating."""
    return genres.yearly_trends(*read_tables(spark, data_dir, "ratings", "movies"))


def genre_decade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by genre and release decade, with subtotals that count each rating once."""
    return genres.decade_totals(*read_tables(spark, data_dir, "ratings", "movies"))


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's top ten movies by Bayesian average, which discounts small samples."""
    return genres.top_movies_by_genre(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention, assigning users to cohorts by their first active month."""
    return audience.monthly_retention(read_table(spark, data_dir, "ratings"))


def popularity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of activity across user and movie deciles."""
    return audience.activity_deciles(read_table(spark, data_dir, "ratings"))


def approx_genre_audience(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Estimate each genre's distinct raters per year and overall from stored sketches."""
    yearly_sketches = sketches.audience_sketches(
        *read_tables(spark, data_dir, "ratings", "movies")
    )
    stored_df = VersionedTable(
        spark, root or new_scratch_path(spark, "audience-sketches")
    ).replace(yearly_sketches)
    return sketches.estimate_distinct_raters(stored_df)


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the row counts per user and per movie."""
    return sketches.activity_quantiles(read_table(spark, data_dir, "ratings"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and movies with at least 0.2% of all ratings and estimate their counts."""
    return sketches.heavy_hitters(read_table(spark, data_dir, "ratings"))


def _read_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, data_dir, name)
        for name in ("ratings", "movies", "tags")
    }
