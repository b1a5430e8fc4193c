"""Tests for purging inactive users by migrating retained data to a new store."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starmill.cli import main
from starmill.plans.materialization import refresh_store
from starmill.schemas import ENTITIES, MOVIE, USER
from starmill.store.feature_store import FeatureStore
from starmill.store.retention import MIGRATED_VERSION, purge_inactive_users
from tests.support import DAY, assert_rows_equal, table

NOW = 100 * DAY
INACTIVE_USER_RATINGS = [
    (7, 1, 1.0, NOW - 30 * DAY),
    *[(7, 2, None, 0)] * 2,
    (7, None, 2.0, None),
]
OTHER_RATINGS = [
    (1, 1, 5.0, NOW - 30 * DAY + 1),
    (2, 3, 4.0, None),
    (None, 1, 3.0, NOW),
    (None, 3, 2.0, 0),
]
INACTIVE_USER_TAGS = [(7, 3, "slow", NOW), (7, 99, None, None)]
OTHER_TAGS = [(8, 1, "old", 0), (None, 1, "long", 0)]
MOVIES = [(1, "One (1990)", "War|Drama"), (2, "Two", None)]
EXPECTED_REPORT = [
    ("user:1", "kept", 0, 0),
    ("user:2", "kept", 0, 0),
    ("user:7", "deleted", 4, 2),
    ("movie:1", "replaced", 1, 0),
    ("movie:2", "deleted", 2, 0),
    ("movie:3", "kept", 0, 1),
]


def build_store(spark, root, ratings, tags):
    store = FeatureStore(spark, str(root))
    store.input("tags").replace(table(spark, "tags", tags))
    ratings_df = store.input("ratings").replace(table(spark, "ratings", ratings))
    refresh_store(store, ratings_df, table(spark, "movies", MOVIES))
    return store


def assert_same_contents(store, expected):
    assert_rows_equal(store.serving.entries(), expected.serving.entries())
    for entity in ENTITIES:
        assert_rows_equal(store.load_offline(entity), expected.load_offline(entity))
    for name in ("ratings", "tags"):
        assert_rows_equal(store.input(name).read(), expected.input(name).read())


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("store")
    return build_store(
        spark,
        root,
        INACTIVE_USER_RATINGS + OTHER_RATINGS,
        INACTIVE_USER_TAGS + OTHER_TAGS,
    )


@pytest.fixture(scope="module")
def rebuilt(spark, tmp_path_factory):
    return build_store(
        spark, tmp_path_factory.mktemp("rebuilt"), OTHER_RATINGS, OTHER_TAGS
    )


def test_purge_matches_rebuild_and_excludes_user_from_all_files(
    spark, store, rebuilt, tmp_path
):
    target_store = FeatureStore(spark, f"{tmp_path}/successor")
    assert_rows_equal(
        purge_inactive_users(store, target_store, retention_days=30), EXPECTED_REPORT
    )
    assert_same_contents(target_store, rebuilt)
    assert_rows_equal(
        target_store.serving.entries(MIGRATED_VERSION).select("store_key"),
        [("movie:1",)],
    )
    parquet_files = Path(target_store.root).rglob("*.parquet")
    rows = [row for path in parquet_files for row in pq.read_table(path).to_pylist()]
    assert rows and not any(
        row.get("user_id") == 7 or "user:7" in row.values() for row in rows
    )
    assert store.get(USER, 7)

    rerun_store = FeatureStore(spark, f"{tmp_path}/again")
    assert_rows_equal(
        purge_inactive_users(target_store, rerun_store, 30).select("action").distinct(),
        [("kept",)],
    )
    assert_same_contents(rerun_store, rebuilt)


def test_interrupted_purge_resumes_only_with_same_arguments(
    spark, store, rebuilt, tmp_path
):
    def failing_audit(_prefix, _written_df):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        purge_inactive_users(
            store, FeatureStore(spark, str(tmp_path), audit=failing_audit), 30
        )
    resumed_store = FeatureStore(spark, str(tmp_path))
    for target_store, retention_days in ((resumed_store, 29), (store, 30)):
        with pytest.raises(FileExistsError):
            purge_inactive_users(store, target_store, retention_days)
    assert_rows_equal(purge_inactive_users(store, resumed_store, 30), EXPECTED_REPORT)
    assert_same_contents(resumed_store, rebuilt)


def test_purge_rejects_store_with_streaming_state(spark, tmp_path):
    streaming_store = FeatureStore(spark, f"{tmp_path}/store")
    Path(streaming_store.state_folder(USER)).mkdir(parents=True)
    with pytest.raises(ValueError, match="follows a feed"):
        purge_inactive_users(
            streaming_store, FeatureStore(spark, f"{tmp_path}/successor")
        )


def test_erase_command_purges_store_built_from_csv(spark, tmp_path):
    # Synthetic CSV exports with one malformed rating.
    ratings_csv = tmp_path / "ratings.csv"
    movies_csv = tmp_path / "movies.csv"
    ratings_csv.write_text(
        f"userId,movieId,rating,timestamp\n7,1,1.0,0\n7,1,bad,0\n1,1,4.0,{NOW}\n"
    )
    movies_csv.write_text(
        "movieId,title,genres\n1,Old (1990),War\n1,New (2000),Drama\n"
    )
    store_arg = f"--store={tmp_path}/old"
    target_store = FeatureStore(spark, f"{tmp_path}/new")
    main(
        ["materialize", f"--ratings={ratings_csv}", f"--movies={movies_csv}", store_arg]
    )
    main(
        ["erase", store_arg, f"--successor={target_store.root}", "--retention-days=30"]
    )

    assert_rows_equal(target_store.input("ratings").read(), [(1, 1, 4.0, NOW)])
    offline_df = target_store.load_offline(MOVIE).select(
        "release_year", MOVIE.mean_column
    )
    assert_rows_equal(offline_df, [(1990, 4.0), (2000, 4.0)])
    served = target_store.get(MOVIE, 1)
    assert (served["title"], served["total_ratings"], target_store.get(USER, 7)) == (
        "New (2000)",
        1,
        {},
    )
