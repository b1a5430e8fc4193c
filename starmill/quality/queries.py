"""Data quality jobs for a data directory. Failed checks are reported as rows, not exceptions."""

from pyspark.sql import DataFrame, SparkSession

from starmill.concurrency import map_concurrently
from starmill.features.queries import movie_features, user_features
from starmill.quality import feature_tables, inputs, serving
from starmill.schemas import USER
from starmill.sources.tables import read_table, read_tables
from starmill.storage.scratch import materialize


def validate_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user and movie feature tables and validate every row."""
    ratings = read_table(spark, data_dir, "ratings")
    users, movies = _build_feature_tables(spark, data_dir)
    return feature_tables.validate_user_features(users, ratings).unionByName(
        feature_tables.validate_movie_features(movies, ratings)
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value and null counts, mean, stddev, range and exact median per numeric feature."""
    return feature_tables.describe_features(*_build_feature_tables(spark, data_dir))


def check_raw_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, invalid ratings, unknown movies and duplicates in the raw ratings."""
    return inputs.check_ratings(*read_tables(spark, data_dir, "ratings", "movies"))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which movies are in the catalog, rated and tagged, to find gaps between tables."""
    return inputs.movie_coverage(
        *read_tables(spark, data_dir, "movies", "ratings", "tags")
    )


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a movie's daily rater count and report the shift in its mean rating."""
    return inputs.find_bursts(read_table(spark, data_dir, "ratings"))


def check_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing fields and invalid values in the serving store's records."""
    return serving.check_records(read_table(spark, data_dir, "online_store"))


def check_against_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale means, missing keys and orphaned keys in the serving store."""
    return serving.reconcile(*read_tables(spark, data_dir, "ratings", "online_store"))


def lookup_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of stale and missing feature lookups and the mean absolute error."""
    tables = read_tables(spark, data_dir, "feature_requests", "ratings", "online_store")
    return serving.measure_lookup_staleness(*tables)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each user feature between the serving store and a fresh build."""
    entries = read_table(spark, data_dir, "online_store")
    return serving.measure_drift(user_features(spark, data_dir), entries, USER)


def _build_feature_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    tables = user_features(spark, data_dir), movie_features(spark, data_dir)
    return map_concurrently(spark, materialize, tables)
