"""Streaming feature lookups and outcome attribution for feature requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.functions.ratings import has_rating
from starmill.functions.time import DAY_SECONDS, epoch_day
from starmill.functions.values import floor_div, all_not_null
from starmill.operators.entities import join_entity_tables
from starmill.operators.joins import lookup_join
from starmill.operators.ranking import with_running_aggregates
from starmill.operators.tables import union_all
from starmill.schemas import MOVIE, TABLES, USER
from starmill.storage.layouts import DailyTable
from starmill.storage.scratch import materialize
from starmill.storage.versioned import VersionedTable
from starmill.store.lookups import decode_requested_records
from starmill.streaming.job import StreamJob

OUTCOME_WINDOW_SECONDS = 3_600

_LOOKUP_SCHEMA = (
    "request_id bigint, user_found boolean, movie_found boolean, avg_rating_given double, "
    "user_ratings bigint, avg_rating_received double, movie_ratings bigint, title string"
)
_LOOKUP_COLUMN_RENAMES = {
    "user_avg_rating_given": "avg_rating_given",
    "user_total_ratings": "user_ratings",
    "movie_avg_rating_received": "avg_rating_received",
    "movie_total_ratings": "movie_ratings",
    "movie_title": "title",
}
_TIMELINE_SCHEMA = (
    f"{TABLES['feature_requests']}, event_id bigint, rating double, day bigint"
)
_OUTCOME_SCHEMA = "request_id bigint, outcome struct<wait_seconds: bigint, event_id: bigint, rating: double>"


class RequestLookups(StreamJob):
    """Appends the stored user and movie features for each request to a table, exactly once."""

    def __init__(self, spark: SparkSession, root: str, entries: DataFrame):
        super().__init__(spark, root)
        self._entries = entries
        self._answers = VersionedTable(spark, f"{root}/answers")

    def transform(self, requests: DataFrame) -> DataFrame:
        return requests.select("request_id", "user_id", "movie_id")

    def write_batch(self, batch: DataFrame, label: str) -> None:
        entries = self._entries
        users = decode_requested_records(
            batch, entries, USER, [USER.mean_column, "total_ratings"]
        )
        movie_fields = [MOVIE.mean_column, "total_ratings", "title"]
        movies = decode_requested_records(batch, entries, MOVIE, movie_fields)
        enriched_requests = (
            join_entity_tables(batch, materialize(users), materialize(movies))
            .withColumnsRenamed(_LOOKUP_COLUMN_RENAMES)
            .fillna({"user_found": False, "movie_found": False})
        )
        self._answers.add(
            enriched_requests.to(StructType.fromDDL(_LOOKUP_SCHEMA)), label
        )

    def result(self) -> DataFrame:
        return self._answers.read(or_empty=_LOOKUP_SCHEMA)


class RequestOutcomes(StreamJob):
    """Matches each request to the first rating for its user and movie within ``within_seconds``.

    A stream-stream join would need a watermark, which drops late events, and would produce every
    request-rating pair for a hot (user, movie) key. Instead, both streams are appended to one log
    partitioned by day. Each batch reads the partitions it can affect and recomputes their matches.
    The stored outcome of a request is the earliest match across all batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        within_seconds: int = OUTCOME_WINDOW_SECONDS,
    ):
        super().__init__(spark, root)
        self._within = within_seconds
        self._log = DailyTable(spark, f"{root}/log", _TIMELINE_SCHEMA)
        self._outcomes = VersionedTable(
            spark, f"{root}/outcomes", _merge_earliest_outcomes
        )

    def transform(self, requests: DataFrame, feed: DataFrame) -> DataFrame:
        return build_request_timeline(requests, feed).withColumn("day", epoch_day("ts"))

    def write_batch(self, batch: DataFrame, label: str) -> None:
        if self._log.has_label(label):
            return
        staged_part = self._log.stage(batch.distinct())
        timeline = self._log.read_parts(staged_part)
        if self._log.exists():
            timeline = timeline.unionByName(self._logged_near(timeline))
        self._outcomes.add(find_next_ratings(timeline, self._within), label)
        self._log.commit(staged_part, label)

    def result(self) -> DataFrame:
        return self._outcomes.read(or_empty=_OUTCOME_SCHEMA).select(
            "request_id", "outcome.event_id", "outcome.rating", "outcome.wait_seconds"
        )

    def _logged_near(self, batch: DataFrame) -> DataFrame:
        """Return log rows with a batch row's user and movie in the same or adjacent time bucket."""
        time_bucket = floor_div(F.col("ts"), self._within)

        def join_key(offset: int) -> Column:
            return F.xxhash64("user_id", "movie_id", time_bucket + offset)

        batch_keys = batch.select(
            F.explode(F.array(*map(join_key, (-1, 0, 1)))).alias("place")
        )
        bounds = (
            floor_div(F.col("ts") + sign * self._within, DAY_SECONDS)
            for sign in (-1, 1)
        )
        days = (
            batch.select(F.explode(F.sequence(*bounds)))
            .agg(F.collect_set("col"))
            .head()[0]
        )
        keyed_log = self._log.read_days(days).withColumn("place", join_key(0))
        return lookup_join(keyed_log, batch_keys.distinct(), "place", "left_semi").drop(
            "place"
        )


def build_request_timeline(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Union the requests with the feed events eligible for matching, in batch or streaming mode."""
    ratings = feed.filter(
        all_not_null("user_id", "movie_id", "ts") & has_rating()
    ).drop("received_ts")
    return union_all([requests, ratings])


def find_next_ratings(timeline: DataFrame, within_seconds: int) -> DataFrame:
    """Find each request's ``outcome`` using a running minimum of events in reverse time order."""
    event = F.when(all_not_null("event_id"), F.struct("ts", "event_id", "rating"))
    with_next_rating = with_running_aggregates(
        timeline.withColumn("next", event),
        ["user_id", "movie_id"],
        [F.desc("ts"), F.asc_nulls_first("request_id"), "event_id"],
        {"next": F.min},
    )
    wait_seconds = F.col("next.ts") - F.col("ts")
    outcome = F.struct(
        wait_seconds.alias("wait_seconds"), "next.event_id", "next.rating"
    )
    return with_next_rating.filter(all_not_null("request_id")).select(
        "request_id", F.when(wait_seconds <= within_seconds, outcome).alias("outcome")
    )


def _merge_earliest_outcomes(parts: Sequence[DataFrame]) -> DataFrame:
    return union_all(parts).groupBy("request_id").agg(F.min("outcome").alias("outcome"))
