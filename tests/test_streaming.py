"""Tests that streaming results match batch results regardless of ordering, batching or crashes."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from starmill.schemas import ENTITIES
from starmill.sources.tables import read_table, read_tables, stream_table
from starmill.store.reports import build_served_features_report
from starmill.store.serving import ServingStore
from starmill.streaming import sql
from starmill.streaming.activity import RatingSessions, TrendingMovies
from starmill.streaming.features import (
    LiveFeatureStore,
    LiveMovieFeatures,
    LiveUserFeatures,
)
from starmill.streaming.ingest import RatingIngest
from starmill.streaming.requests import RequestLookups, RequestOutcomes
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    DAY,
    make_arrow_table,
    assert_rows_equal,
    run_sql,
    write_data_dir,
)

TABLES = generate_edge_case_tables()
NUM_BATCHES = 3


class FileStreamSource:
    """A streaming source directory that receives table data one Parquet file at a time."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.root = f"{folder}/job"
        self.serving = ServingStore(spark, f"{folder}/serving")

    def deliver(self, table_name, batch_id, rows):
        table_dir = self.folder / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows), table_dir / f"{batch_id}.parquet"
        )

    def stream(self, table_name):
        return stream_table(self.spark, str(self.folder), table_name, batch_bytes=1)

    def landed_feed(self):
        ingest = RatingIngest(self.spark, f"{self.folder}/ingest")
        ingest.catch_up(self.stream("rating_feed"))
        return ingest.events()

    def run_with_crash(self, make_job, get_sources):
        """Restart the job for each batch, injecting one crash between write and checkpoint."""
        for batch_id in range(NUM_BATCHES):
            for table_name in (
                "ratings",
                "rating_feed",
                "feature_requests",
                "movie_edits",
            ):
                self.deliver(
                    table_name, batch_id, TABLES[table_name][batch_id::NUM_BATCHES]
                )
            if batch_id == 1:
                with pytest.raises(StreamingQueryException, match="lost the machine"):
                    inject_crash(make_job()).catch_up(*get_sources())
            result_df = make_job().catch_up(*get_sources())
        return result_df


def inject_crash(job):
    write_batch = job.write_batch

    def write_then_fail(batch_df, label):
        write_batch(batch_df, label)
        raise OSError("lost the machine")

    job.write_batch = write_then_fail
    return job


@pytest.fixture
def inbox(cluster, tmp_path):
    return FileStreamSource(cluster, tmp_path)


@pytest.fixture(scope="module")
def whole(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("whole"), **TABLES)


def test_ingest(cluster, inbox, whole):
    result_df = inbox.run_with_crash(
        lambda: RatingIngest(cluster, inbox.root), lambda: [inbox.stream("rating_feed")]
    )
    assert_rows_equal(result_df, run_sql(whole, sql.STREAM_INGEST_RATINGS))
    job = RatingIngest(cluster, inbox.root)
    assert_rows_equal(job.quarantined(), result_df.filter("status = 'invalid'"))
    assert_rows_equal(job.accepted(), result_df.filter("status <> 'invalid'"))
    assert all(
        "/received_day=2025-01-0" in path for path in job.accepted().inputFiles()
    )


def test_user_features(cluster, inbox, whole):
    result_df = inbox.run_with_crash(
        lambda: LiveUserFeatures(cluster, inbox.root, inbox.serving),
        lambda: [inbox.stream("ratings")],
    )
    assert_rows_equal(result_df, run_sql(whole, sql.STREAM_USER_FEATURES))


def test_movie_features(cluster, inbox, whole):
    movies_df = read_table(cluster, whole, "movies")
    result_df = inbox.run_with_crash(
        lambda: LiveMovieFeatures(cluster, inbox.root, inbox.serving, movies_df),
        lambda: [inbox.landed_feed()],
    )
    assert_rows_equal(result_df, run_sql(whole, sql.STREAM_MOVIE_FEATURES))


def test_trending_movies(cluster, inbox, whole):
    result_df = inbox.run_with_crash(
        lambda: TrendingMovies(cluster, inbox.root), lambda: [inbox.landed_feed()]
    )
    assert_rows_equal(result_df, run_sql(whole, sql.STREAM_TRENDING_MOVIES))


def test_sessions(cluster, inbox, whole):
    result_df = inbox.run_with_crash(
        lambda: RatingSessions(cluster, inbox.root), lambda: [inbox.landed_feed()]
    )
    assert_rows_equal(result_df, run_sql(whole, sql.STREAM_RATING_SESSIONS))


def test_request_lookups(cluster, inbox, whole):
    entries_df = read_table(cluster, whole, "online_store")
    result_df = inbox.run_with_crash(
        lambda: RequestLookups(cluster, inbox.root, entries_df),
        lambda: [inbox.stream("feature_requests")],
    )
    assert_rows_equal(result_df, run_sql(whole, sql.STREAM_REQUEST_LOOKUPS))


def test_request_outcomes(cluster, inbox, whole):
    result_df = inbox.run_with_crash(
        lambda: RequestOutcomes(cluster, inbox.root),
        lambda: [inbox.stream("feature_requests"), inbox.stream("rating_feed")],
    )
    assert result_df.filter("event_id IS NOT NULL").count() > 20
    assert_rows_equal(result_df, run_sql(whole, sql.STREAM_REQUEST_OUTCOMES))


def test_live_feature_store(cluster, inbox, whole):
    def make_job():
        job = LiveFeatureStore(cluster, inbox.root)
        job.store.serving.initialize(read_table(cluster, whole, "online_store"))
        job.initialize(*read_tables(cluster, whole, "ratings", "movies"))
        return job

    inbox.run_with_crash(
        make_job, lambda: map(inbox.stream, ("rating_feed", "movie_edits"))
    )
    store = make_job().store
    assert_rows_equal(
        build_served_features_report(store.serving, since=1),
        run_sql(whole, sql.LIVE_FEATURE_STORE),
    )
    assert all(store.out_of_step(entity).isEmpty() for entity in ENTITIES)


def test_job_without_initial_state_rejects_populated_store(cluster, inbox, whole):
    inbox.serving.restore(read_table(cluster, whole, "online_store"))
    movies_df = read_table(cluster, whole, "movies")
    job = LiveMovieFeatures(cluster, inbox.root, inbox.serving, movies_df)
    with pytest.raises(ValueError, match="LiveFeatureStore"):
        job.start(stream_table(cluster, whole, "rating_feed"))


@pytest.mark.parametrize("kind", [TrendingMovies, RequestOutcomes])
def test_micro_batch_reads_only_affected_day_partitions(cluster, inbox, kind):
    def run_batch(batch_id, *days):
        events = [(10 * batch_id + day, day * DAY + DAY // 2) for day in days]
        inbox.deliver(
            "rating_feed",
            batch_id,
            [(event_id, 1, 7, 4.0, ts, ts) for event_id, ts in events],
        )
        inbox.deliver(
            "feature_requests",
            batch_id,
            [(request_id, 1, 7, ts) for request_id, ts in events],
        )
        sources = (
            ["rating_feed"]
            if kind is TrendingMovies
            else ["feature_requests", "rating_feed"]
        )
        return kind(cluster, inbox.root).catch_up(*map(inbox.stream, sources))

    run_batch(0, 100, 150)
    # Corrupt the day=150 partition, which lies between the next batch's days, so reading it fails.
    [unaffected_file] = inbox.folder.glob("job/*/part-*/day=150/*.parquet")
    unaffected_file.write_bytes(b"unreadable")
    result_df = run_batch(1, 100, 200)
    if kind is TrendingMovies:
        assert sorted(row.n for row in result_df.collect()) == [1] * 8 + [2] * 4
    else:
        assert_rows_equal(
            result_df.select("request_id", "event_id").filter("request_id = 110"),
            [(110, 100)],
        )
