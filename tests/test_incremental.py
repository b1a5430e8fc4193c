"""Tests that incremental refreshes match a full rebuild across batching, replays and failures."""

import datetime

import pytest
from pyspark.sql import functions as F

from starmill.features.catalog import StoredCatalog
from starmill.features.incremental import (
    IncrementalMovieFeatures,
    IncrementalUserFeatures,
)
from starmill.features.movies import build_movie_features
from starmill.features.users import build_user_features
from starmill.storage.versioned import VersionedTable
from tests.support import DAY, NAN, assert_rows_equal, table, collect_tuples

HISTORY = [(1, 10, 4.0, 0), (1, 10, 4.0, 0), (2, 11, 3.3, 5), (3, 12, None, None)]
FEED = [
    (1, 1, 10, 1.0, 10 * DAY, 10 * DAY),
    (1, 1, 10, 1.0, 10 * DAY, 10 * DAY),
    (2, 2, 10, 3.3, 1, 11 * DAY),
    (3, 4, 13, NAN, 11 * DAY, 11 * DAY + 1),
    (4, None, None, 2.0, 20 * DAY, 12 * DAY),
]
ALL_RATINGS = HISTORY + [event[1:5] for event in FEED[1:]]
MOVIES = [
    (10, "Ten (1990)", "War"),
    (11, "Eleven (1991)", "Drama"),
    (12, "Twelve", None),
]
EDITS = [
    (1, 11, "Newest (2001)", None, 9),
    (2, 11, "Logged late", "War", 8),
    (3, None, "", "", 9),
]
EDITED_MOVIES = [MOVIES[0], (11, "Newest (2001)", None), MOVIES[2]]


def day(days_since_epoch):
    return datetime.date(1970, 1, 1) + datetime.timedelta(days_since_epoch)


def test_user_features_resume_between_batches_and_skip_replays(spark, tmp_path):
    feed = table(spark, "rating_feed", FEED)
    first_batch = feed.filter(F.col("received_ts") < 11 * DAY)
    job = IncrementalUserFeatures(spark, str(tmp_path))
    job.initialize(table(spark, "ratings", HISTORY))
    job.apply_batch(day(10), first_batch)

    resumed = IncrementalUserFeatures(spark, str(tmp_path))
    unreadable = table(spark, "ratings", HISTORY).filter(
        F.raise_error("read again").isNull()
    )
    resumed.initialize(unreadable)
    resumed.apply_batch(day(10), first_batch)
    assert resumed.catch_up(feed) == [day(11), day(12)]
    assert resumed.catch_up(feed) == []

    features = resumed.features()
    rebuilt = build_user_features(table(spark, "ratings", ALL_RATINGS))
    assert_rows_equal(features.drop("last_batch"), rebuilt)
    last_batches = dict(collect_tuples(features.select("user_id", "last_batch")))
    assert last_batches == {1: day(10), 2: day(11), 3: None, 4: day(11)}


def test_catch_up_handles_partial_days_redelivery_and_failure(
    spark, tmp_path, monkeypatch
):
    same_day_events = [
        (8, 1, 11, 2.0, 3, 10 * DAY + 5),
        (9, 5, 11, 2.0, 4, 10 * DAY + 6),
    ]
    job = IncrementalUserFeatures(spark, str(tmp_path))
    job.initialize(table(spark, "ratings", HISTORY))
    job.catch_up(table(spark, "rating_feed", FEED[:1]))
    original_commit = VersionedTable.commit

    def fail_second_day_commit(self, part, label="", base=None):
        if label.startswith(day(11).isoformat()):
            raise OSError("storage is gone")
        original_commit(self, part, label, base)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "commit", fail_second_day_commit)
        job.catch_up(table(spark, "rating_feed", FEED + same_day_events))

    restarted = IncrementalUserFeatures(spark, str(tmp_path))
    assert restarted.catch_up(table(spark, "rating_feed", same_day_events)) == [
        day(11),
        day(12),
    ]
    all_ratings = table(
        spark, "ratings", ALL_RATINGS + [event[1:5] for event in same_day_events]
    )
    assert_rows_equal(
        restarted.features().drop("last_batch"), build_user_features(all_ratings)
    )


@pytest.fixture
def movie_job(spark, tmp_path):
    job = IncrementalMovieFeatures(spark, str(tmp_path))
    job.initialize(table(spark, "ratings", HISTORY), table(spark, "movies", MOVIES))
    return job


@pytest.fixture
def rebuilt_movies(spark):
    ratings = table(spark, "ratings", ALL_RATINGS)
    return build_movie_features(ratings, table(spark, "movies", EDITED_MOVIES))


def test_movie_features_handle_overlapping_batches(spark, movie_job, rebuilt_movies):
    movie_job.apply(
        table(spark, "rating_feed", FEED[:3]), table(spark, "movie_edits", EDITS[:1])
    )
    written = movie_job.apply(
        table(spark, "rating_feed", FEED), table(spark, "movie_edits", EDITS)
    )
    assert_rows_equal(written.select("movie_id"), [(10,), (11,), (13,)])
    assert_rows_equal(movie_job.features(), rebuilt_movies)


@pytest.mark.parametrize("failing_table", ["summaries", "features"])
def test_interrupted_movie_refresh_completes_on_retry(
    spark, tmp_path, monkeypatch, movie_job, rebuilt_movies, failing_table
):
    changes = table(spark, "rating_feed", FEED), table(spark, "movie_edits", EDITS)
    original_commit = VersionedTable.commit

    def failing_commit(self, *args):
        if self.root.endswith(failing_table):
            raise OSError("storage is gone")
        original_commit(self, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "commit", failing_commit)
        movie_job.apply(*changes)

    restarted = IncrementalMovieFeatures(spark, str(tmp_path))
    restarted.apply(*changes)
    assert_rows_equal(restarted.features(), rebuilt_movies)


def test_catalog_merge_is_order_independent_and_idempotent(spark, tmp_path):
    catalog = StoredCatalog(spark, str(tmp_path))
    catalog.initialize(table(spark, "movies", MOVIES))
    for edits in (EDITS[:1], EDITS[1:], EDITS):
        catalog.merge(table(spark, "movie_edits", edits))
        assert_rows_equal(catalog.read().drop("edit_id"), EDITED_MOVIES)
