"""Entry points that run the streaming jobs over all available data in a data directory.

If ``root`` is set, a job stores its checkpoint and outputs there, and later runs process only new
files. Otherwise it starts from the beginning in a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from starmill.sources.tables import read_table, read_tables, stream_table
from starmill.storage.scratch import new_scratch_path
from starmill.store.feature_store import FeatureStore
from starmill.store.reports import build_served_features_report
from starmill.streaming.activity import RatingSessions, TrendingMovies
from starmill.streaming.features import (
    LiveFeatureStore,
    LiveMovieFeatures,
    LiveUserFeatures,
)
from starmill.streaming.ingest import RatingIngest
from starmill.streaming.requests import RequestLookups, RequestOutcomes


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Ingest the feed and read back the deduplicated events, marked ok, late or invalid."""
    job = RatingIngest(spark, root or new_scratch_path(spark, "ingest"))
    return job.catch_up(stream_table(spark, data_dir, "rating_feed"))


def stream_user_features(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Update a serving store from the ratings stream and return its user records."""
    root = root or new_scratch_path(spark, "live-users")
    job = LiveUserFeatures(spark, root, FeatureStore(spark, root).serving)
    return job.catch_up(stream_table(spark, data_dir, "ratings"))


def stream_movie_features(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Update a serving store from the rating feed and return its movie records."""
    root = root or new_scratch_path(spark, "live-movies")
    movies = read_table(spark, data_dir, "movies")
    job = LiveMovieFeatures(spark, root, FeatureStore(spark, root).serving, movies)
    return job.catch_up(_ingest_feed(spark, data_dir, root))


def live_feature_store(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Bootstrap a serving store from historical data, then apply the feed and catalog edits."""
    job = LiveFeatureStore(spark, root or new_scratch_path(spark, "store"))
    job.store.serving.initialize(read_table(spark, data_dir, "online_store"))
    job.initialize(*read_tables(spark, data_dir, "ratings", "movies"))
    job.catch_up(
        *(
            stream_table(spark, data_dir, name)
            for name in ("rating_feed", "movie_edits")
        )
    )
    return build_served_features_report(
        job.store.serving, since=job.store.serving.dump_version()
    )


def stream_trending_movies(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Return the ten most-rated movies in each one-day sliding window of the feed."""
    job = TrendingMovies(spark, root or new_scratch_path(spark, "trending"))
    return job.catch_up(_ingest_feed(spark, data_dir, job.root))


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Sessionize the rating feed by user."""
    job = RatingSessions(spark, root or new_scratch_path(spark, "sessions"))
    return job.catch_up(_ingest_feed(spark, data_dir, job.root))


def stream_request_lookups(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Enrich each request with its stored user and movie features."""
    entries = read_table(spark, data_dir, "online_store")
    job = RequestLookups(spark, root or new_scratch_path(spark, "lookups"), entries)
    return job.catch_up(stream_table(spark, data_dir, "feature_requests"))


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Return each request with the first matching rating in the following hour, if any."""
    job = RequestOutcomes(spark, root or new_scratch_path(spark, "outcomes"))
    return job.catch_up(
        stream_table(spark, data_dir, "feature_requests"),
        stream_table(spark, data_dir, "rating_feed"),
    )


def _ingest_feed(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    ingest_job = RatingIngest(spark, f"{root}/ingest")
    ingest_job.start(stream_table(spark, data_dir, "rating_feed")).awaitTermination()
    return ingest_job.events()
