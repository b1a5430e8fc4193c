"""Feature jobs that read their input tables from a data directory.

Stateful jobs store their state under ``root``, which defaults to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.features import behaviour, catalog, history
from starmill.features.incremental import (
    IncrementalMovieFeatures,
    IncrementalUserFeatures,
)
from starmill.features.movies import build_movie_features
from starmill.features.statistics import compute_rating_statistics
from starmill.features.users import build_user_features, compute_user_statistics
from starmill.schemas import MOVIE, USER
from starmill.sources.tables import read_table, read_tables
from starmill.storage.scratch import materialize, new_scratch_path
from starmill.storage.versioned import VersionedTable
from starmill.store.feature_store import FeatureStore


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating mean, standard deviation, count, recency and activity span per user."""
    return build_user_features(read_table(spark, data_dir, "ratings"))


def movie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating statistics, title, release year and genre flags of every rated movie."""
    return build_movie_features(*read_tables(spark, data_dir, "ratings", "movies"))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics and the raw first and last timestamps per user."""
    return compute_user_statistics(read_table(spark, data_dir, "ratings"))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics per movie without requiring the catalog."""
    return compute_rating_statistics(read_table(spark, data_dir, "ratings"), MOVIE)


def catalog_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release year and genre vector of every catalog movie, including unrated ones."""
    return catalog.encode_catalog(read_table(spark, data_dir, "movies"))


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalog into one row per movie and genre token."""
    return catalog.explode_genre_tokens(read_table(spark, data_dir, "movies"))


def ratings_with_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the catalog's genre string to each rating."""
    return catalog.join_genres(*read_tables(spark, data_dir, "ratings", "movies"))


def catalog_upsert(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Upsert edits into the stored catalog and return it with each movie's merge action."""
    movies, edits = read_tables(spark, data_dir, "movies", "movie_edits")
    stored_catalog = catalog.StoredCatalog(
        spark, root or new_scratch_path(spark, "catalog")
    )
    stored_catalog.initialize(movies)
    stored_catalog.merge(edits)
    action = (
        F.when(F.col("edit_id").isNull(), "kept")
        .when(F.col("was_listed"), "replaced")
        .otherwise("inserted")
    )
    return (
        stored_catalog.read()
        .join(
            movies.select("movie_id", F.lit(True).alias("was_listed")),
            "movie_id",
            "left",
        )
        .select("movie_id", "title", "genres", action.alias("action"), "edit_id")
    )


def incremental_user_features(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Apply the rating feed to the history in daily batches and return the user features.

    Also updates the offline snapshot and serving records of the feature store at ``root``.
    """
    store = FeatureStore(spark, root or new_scratch_path(spark, "store"))
    job = IncrementalUserFeatures(spark, store.state_folder(USER))
    job.initialize(read_table(spark, data_dir, "ratings"))
    job.catch_up(read_table(spark, data_dir, "rating_feed"))
    features = materialize(job.features())
    store.update(USER, features)
    return features


def incremental_movie_features(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Apply the rating feed and catalog edits, and return the upserted movie feature rows.

    Also updates the offline snapshot and serving records of the feature store at ``root``.
    """
    store = FeatureStore(spark, root or new_scratch_path(spark, "store"))
    job = IncrementalMovieFeatures(spark, store.state_folder(MOVIE))
    job.initialize(*read_tables(spark, data_dir, "ratings", "movies"))
    existing = job.features().select("movie_id", F.lit("updated").alias("action"))
    upserted = job.apply(*read_tables(spark, data_dir, "rating_feed", "movie_edits"))
    store.update(MOVIE, job.features())
    action = F.coalesce("action", F.lit("inserted"))
    return upserted.join(existing, "movie_id", "left").select(
        "movie_id", action.alias("action"), *MOVIE.features
    )


def user_features_backfill(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Backfill year-end snapshots of the user feature table, partitioned by year."""
    snapshots = history.build_yearly_user_snapshots(
        read_table(spark, data_dir, "ratings")
    )
    table = VersionedTable(spark, root or new_scratch_path(spark, "user-snapshots"))
    return table.replace(snapshots, partition_by=["snapshot_year"]).select(
        *snapshots.columns
    )


def user_features_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time user features for each request."""
    tables = read_tables(spark, data_dir, "feature_requests", "ratings", "rating_feed")
    return history.build_point_in_time_features(*tables, USER)


def movie_features_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time movie rating features for each request."""
    tables = read_tables(spark, data_dir, "feature_requests", "ratings", "rating_feed")
    return history.build_point_in_time_features(*tables, MOVIE)


def movie_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day rolling and cumulative rating count and mean per movie and day."""
    return history.compute_rolling_movie_statistics(
        read_table(spark, data_dir, "ratings")
    )


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per user and movie."""
    return behaviour.get_latest_ratings(read_table(spark, data_dir, "ratings"))


def ratings_against_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-user and per-movie z-score of each rating."""
    return behaviour.standardize_ratings(read_table(spark, data_dir, "ratings"))


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's genre preferences."""
    return behaviour.build_genre_profiles(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def user_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session counts and durations to distinguish single-session from returning users."""
    return behaviour.build_session_features(read_table(spark, data_dir, "ratings"))


def movie_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top five tags by distinct user count, with TF-IDF weights."""
    return behaviour.get_top_tags(read_table(spark, data_dir, "tags"))
