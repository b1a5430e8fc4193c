"""Incremental feature table updates that avoid rescanning the rating history."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.concurrency import run_concurrently
from starmill.features.catalog import StoredCatalog
from starmill.features.movies import with_catalog_features
from starmill.features.users import with_activity_features
from starmill.functions.time import utc_date
from starmill.functions.values import all_not_null
from starmill.operators.moments import finalize_summaries, merge_summaries, summarize
from starmill.operators.tables import union_all, upsert
from starmill.schemas import MOVIE, USER
from starmill.sources.tables import deduplicate_events
from starmill.storage.versioned import VersionedTable


class EventLog(VersionedTable):
    """A deduplicated log of feed events. Each part holds the new events from one delivery."""

    def record(self, feed: DataFrame) -> None:
        """Append the events that are not already in the log."""
        base_version = self.version()
        events = deduplicate_events(feed)
        if base_version:
            # Redelivered events keep their received_ts, so older parts of the log can be skipped.
            min_received_ts = feed.agg(F.min("received_ts")).head()[0]
            logged_events = self.read().filter(F.col("received_ts") >= min_received_ts)
            events = events.join(logged_events, "event_id", "left_anti")
        self.commit(self.stage(events), "", base_version)


class IncrementalUserFeatures:
    """User features updated in daily batches, always equivalent to a full rebuild.

    The state is a mergeable summary per user and a log of processed feed events. A batch contains
    one day's new events from one delivery, so a day may span multiple batches. Each batch commits
    its users' summaries under a unique label, so it cannot be applied twice. Rows with a null user
    id are also summarized, since they can advance the reference time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._events = EventLog(spark, f"{root}/events")
        self._state = VersionedTable(spark, f"{root}/summaries", _merge_user_state)

    def initialize(self, ratings: DataFrame) -> None:
        """Build the initial state from the rating history. No-op if already initialized."""
        self._state.add(_build_user_state(ratings, None), label="history")

    def apply_batch(self, batch_date: datetime.date, events: DataFrame) -> None:
        """Apply the unprocessed feed events received on ``batch_date``."""
        self.catch_up(events.filter(utc_date("received_ts") == batch_date))

    def catch_up(self, feed: DataFrame) -> list[datetime.date]:
        """Apply all unprocessed feed events and return their batch dates.

        The daily batches are summarized in one pass, then committed individually in date order.
        """
        self._events.record(feed)
        committed_labels = [commit.label for commit in self._state.commits()]
        log_parts = self._events.live_parts()
        # Parts are processed in order, so only the last one started can be incomplete.
        started_parts = {label.partition("_")[2] for label in committed_labels}
        resume_at = max(
            (i for i, part in enumerate(log_parts) if part in started_parts), default=0
        )
        dates = set()
        for part in log_parts[resume_at:]:
            label = F.concat_ws("_", "last_batch", F.lit(part))
            state = _build_user_state(
                self._events.read_parts(part), utc_date("received_ts")
            )
            pending = state.filter(
                ~label.isin([x for x in committed_labels if x.endswith(part)])
            )
            dates |= {
                added.partition("_")[0]
                for added in self._state.add_each(pending, label)
            }
        return sorted(map(datetime.date.fromisoformat, dates))

    def features(self, users: DataFrame | None = None) -> DataFrame:
        """Return the current features and last batch date, optionally filtered to ``users``."""
        state = self._state.read()
        unmerged = self._state.read_parts(*self._state.live_parts())
        if users is not None:
            state = _merge_user_state([unmerged.join(users, "user_id", "left_semi")])
        statistics = finalize_summaries(
            state.filter(all_not_null("user_id")), USER.mean_column
        )
        reference_ts = unmerged.agg(F.max("last_ts")).scalar()
        return with_activity_features(statistics, reference_ts).select(
            *USER.columns, "last_batch"
        )


def _build_user_state(ratings: DataFrame, batch_date: Column | None) -> DataFrame:
    return summarize(
        ratings, ["user_id", F.lit(batch_date).cast("date").alias("last_batch")]
    )


def _merge_user_state(parts: Sequence[DataFrame]) -> DataFrame:
    return merge_summaries(
        union_all(parts), ["user_id"], F.max("last_batch").alias("last_batch")
    )


class IncrementalMovieFeatures:
    """Movie features that are recomputed only for movies with new ratings or catalog edits.

    The state is a mergeable summary per movie, the edited catalog and a log of processed feed
    events. Every step of ``apply`` is idempotent, so inputs may overlap and an interrupted call
    can be completed by retrying it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._catalog = StoredCatalog(spark, f"{root}/catalog")
        self._events = EventLog(spark, f"{root}/events")
        self._summaries = VersionedTable(
            spark,
            f"{root}/summaries",
            lambda parts: merge_summaries(union_all(parts), ["movie_id"]),
        )
        self._features = VersionedTable(
            spark, f"{root}/features", lambda parts: upsert(parts, ["movie_id"])
        )

    def initialize(self, ratings: DataFrame, movies: DataFrame) -> None:
        """Build the state and feature table from the history. No-op if already initialized."""
        if not self._features.exists():
            run_concurrently(
                ratings.sparkSession,
                lambda: self._summaries.replace(_summarize_movies(ratings)),
                lambda: self._catalog.initialize(movies),
            )
            self._features.replace(
                _build_movie_features(self._summaries.read(), self._catalog.read())
            )

    def apply(self, feed: DataFrame, edits: DataFrame) -> DataFrame:
        """Apply feed events and catalog edits, and return the upserted feature rows."""
        run_concurrently(
            feed.sparkSession,
            lambda: self._count_new_events(feed),
            lambda: self._catalog.merge(edits),
        )
        affected_ids = (
            feed.select("movie_id").union(edits.select("movie_id")).distinct()
        )
        part = self._features.stage(
            _build_movie_features(
                self._summaries.read().join(affected_ids, "movie_id", "left_semi"),
                self._catalog.read().join(affected_ids, "movie_id", "left_semi"),
            )
        )
        self._features.commit(part)
        return self._features.read_parts(part)

    def features(self) -> DataFrame:
        """Return the full, current feature table."""
        return self._features.read()

    def _count_new_events(self, feed: DataFrame) -> None:
        self._events.record(feed)
        processed_parts = {commit.label for commit in self._summaries.commits()}
        for commit in self._events.commits():
            if commit.part not in processed_parts:
                summaries = _summarize_movies(self._events.read_parts(commit.part))
                self._summaries.add(summaries, label=commit.part)


def _summarize_movies(ratings: DataFrame) -> DataFrame:
    return summarize(ratings.filter(all_not_null("movie_id")), ["movie_id"])


def _build_movie_features(summaries: DataFrame, catalog: DataFrame) -> DataFrame:
    statistics = finalize_summaries(summaries, MOVIE.mean_column)
    return with_catalog_features(statistics, catalog).select(*MOVIE.columns)
