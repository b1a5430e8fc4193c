"""Streaming jobs that update the serving store from a stream of ratings.

The state is one small aggregate per user or movie. Late ratings are always counted, so there is
no watermark. Each micro-batch upserts the rows it changed, and these upserts are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starmill.concurrency import run_concurrently
from starmill.features.incremental import (
    IncrementalMovieFeatures,
    IncrementalUserFeatures,
)
from starmill.features.movies import with_catalog_features
from starmill.features.statistics import compute_rating_statistics
from starmill.features.users import activity_span_days, compute_user_statistics
from starmill.functions.payloads import has_prefix, with_payload_fields
from starmill.functions.values import all_not_null
from starmill.operators.tables import union_all
from starmill.schemas import MOVIE, TABLES, USER, Entity
from starmill.storage.scratch import materialize
from starmill.store.feature_store import FeatureStore
from starmill.store.lookups import decode_stored_records
from starmill.store.serving import ServingStore
from starmill.streaming.job import StreamJob

LIVE_USER_FIELDS = {
    **USER.fields("user_id", "avg_rating_given", "rating_std", "total_ratings"),
    "last_ts": "bigint",
    "activity_span_days": "bigint",
}


class LiveFeatureStore(StreamJob):
    """A feature store bootstrapped from historical data and updated by the feed and catalog edits.

    Each micro-batch publishes the affected users and movies. ``settle`` then updates the recency
    of inactive users and refreshes the offline snapshots; ``catch_up`` calls it as its last step.
    """

    def __init__(self, spark: SparkSession, store_root: str):
        super().__init__(spark, f"{store_root}/live")
        self.store = FeatureStore(spark, store_root)
        self._users = IncrementalUserFeatures(spark, self.store.state_folder(USER))
        self._movies = IncrementalMovieFeatures(spark, self.store.state_folder(MOVIE))

    def initialize(self, ratings: DataFrame, movies: DataFrame) -> None:
        """Aggregate historical ratings and publish the features, unless the job has already run."""
        if not self.has_run():
            run_concurrently(
                self.spark,
                lambda: self._users.initialize(ratings),
                lambda: self._movies.initialize(ratings, movies),
            )
            self.settle()

    def transform(self, feed: DataFrame, edits: DataFrame) -> DataFrame:
        return union_all([feed, edits])

    def write_batch(self, batch: DataFrame, label: str) -> None:
        feed = batch.filter(all_not_null("event_id")).to(
            StructType.fromDDL(TABLES["rating_feed"])
        )
        edits = batch.filter(all_not_null("edit_id"))

        def update_user_features() -> DataFrame:
            self._users.catch_up(feed)
            features = self._users.features(feed.select("user_id").distinct())
            return materialize(features.select(*USER.columns))

        changes = run_concurrently(
            self.spark, update_user_features, lambda: self._movies.apply(feed, edits)
        )
        for entity, changed_df in zip((USER, MOVIE), changes):
            self.store.serving.publish(
                changed_df, entity.name, entity.id_column, known_unique=True
            )

    def catch_up(self, *sources: DataFrame) -> DataFrame:
        self.start(*sources).awaitTermination()
        self.settle()
        return self.result()

    def settle(self) -> None:
        """Sync all served records and both snapshots. Call only while no micro-batch is running."""
        self.store.update(USER, self._users.features())
        self.store.update(MOVIE, self._movies.features())

    def result(self) -> DataFrame:
        return self.store.serving.entries()


class _StreamOnlyFeatureJob(StreamJob):
    """Base class for jobs that compute features only from their own stream.

    The features exclude earlier history, so each job must be the sole writer of its keys.
    """

    output_mode = "update"
    entity: Entity

    def __init__(self, spark: SparkSession, root: str, serving: ServingStore):
        super().__init__(spark, root)
        self._serving = serving

    def start(self, *sources: DataFrame, every: str | None = None) -> StreamingQuery:
        existing_entries = self._serving.entries().filter(has_prefix(self.entity.name))
        if (
            not self.has_run()
            and self._serving.version()
            and not existing_entries.isEmpty()
        ):
            raise ValueError(
                f"The store has {self.entity.name} records, whose history this job would replace;"
                " use LiveFeatureStore to go on from them"
            )
        return super().start(*sources, every=every)


class LiveUserFeatures(_StreamOnlyFeatureJob):
    """Publish user features under ``user:<id>``.

    Records store ``last_ts`` instead of recency, which would change for every inactive user on
    every micro-batch.
    """

    entity = USER

    def transform(self, ratings: DataFrame) -> DataFrame:
        features = compute_user_statistics(ratings).withColumn(
            "activity_span_days", activity_span_days()
        )
        return features.select(*LIVE_USER_FIELDS)

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self._serving.publish(
            materialize(batch), USER.name, USER.id_column, known_unique=True
        )

    def result(self) -> DataFrame:
        entries = self._serving.entries().filter(has_prefix(USER.name))
        return with_payload_fields(entries, LIVE_USER_FIELDS).select(*LIVE_USER_FIELDS)


class LiveMovieFeatures(_StreamOnlyFeatureJob):
    """Publish all movie features under ``movie:<id>``, joining only changed rows to the catalog."""

    entity = MOVIE

    def __init__(
        self, spark: SparkSession, root: str, serving: ServingStore, movies: DataFrame
    ):
        super().__init__(spark, root, serving)
        self._movies = movies

    def transform(self, ratings: DataFrame) -> DataFrame:
        return compute_rating_statistics(ratings, MOVIE)

    def write_batch(self, batch: DataFrame, label: str) -> None:
        features = materialize(with_catalog_features(batch, self._movies))
        self._serving.publish(features, MOVIE.name, MOVIE.id_column)

    def result(self) -> DataFrame:
        return decode_stored_records(self._serving.entries(), MOVIE).select(
            *MOVIE.columns
        )
