"""End-to-end tests of jobs run through the CLI."""

import json
import logging
import sys
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from starmill import registry
from starmill.cli import main
from starmill.plans.materialization import refresh_store
from starmill.schemas import MOVIE, USER
from starmill.sources.tables import read_tables
from starmill.storage.versioned import VersionedTable
from starmill.store.feature_store import FeatureStore
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    get_data_dir,
    table,
    collect_tuples,
)

# Synthetic CSV exports, including one malformed rating.
CSV_EXPORTS = {
    "ratings": "userId,movieId,rating,timestamp\n1,1,4.0,0\n1,2,2.0,90000\n2,1,five,1\n2,1,3,5\n",
    "movies": 'movieId,title,genres\n1,Old (1990),War\n2,Two,Drama\n1,"New, The (2000)",Drama\n',
    "tags": "userId,movieId,tag,timestamp\n1,1,slow,7\n",
}


@pytest.fixture
def options(spark, tmp_path):
    for name, text in CSV_EXPORTS.items():
        (tmp_path / f"{name}.csv").write_text(text)
    return lambda *names: [f"--{name}={tmp_path}/{name}.csv" for name in names]


def test_materialize_populates_both_stores_and_is_idempotent(
    spark, tmp_path, options, capsys
):
    store = FeatureStore(spark, f"{tmp_path}/store")
    command = ["materialize", *options("ratings", "movies"), "--store", store.root]
    main(command)

    samples = json.loads(capsys.readouterr().out)
    assert list(samples["user"]) == list(USER.columns)
    assert list(samples["movie"]) == list(MOVIE.columns)
    assert (samples["movie"]["title"], samples["movie"]["total_ratings"]) == (
        "New, The (2000)",
        2,
    )
    assert_rows_equal(
        store.load_offline(MOVIE).select("movie_id", "release_year"),
        [(1, 1990), (1, 2000), (2, 0)],
    )
    loaded = VersionedTable(spark, f"{store.root}/inputs/ratings").read()
    assert_rows_equal(
        loaded.filter("outcome = 'rejected'").select("rejected_text"), [("2,1,five,1",)]
    )

    def read_stores():
        return (
            store.serving.entries(),
            store.load_offline(USER),
            store.load_offline(MOVIE),
        )

    first_run = read_stores()
    main(command)
    for before, after in zip(first_run, read_stores()):
        assert_rows_equal(after, before)

    capsys.readouterr()
    main(["get", "user", "1", "--store", store.root])
    assert json.loads(capsys.readouterr().out) == samples["user"]


def test_exceeding_rejection_threshold_leaves_store_unchanged(spark, tmp_path, options):
    store = FeatureStore(spark, f"{tmp_path}/store")
    command = ["materialize", *options("ratings", "movies"), "--store", store.root]
    with pytest.raises(ValueError, match="25.0% of the ratings"):
        main([*command, "--max-rejected=0.2"])
    assert store.serving.version() == 0


def test_look_up_returns_features_for_batch_of_requests(spark, tmp_path):
    entries = table(spark, "online_store", [("user:1", '{"total_ratings": 7.0}')])
    FeatureStore(spark, f"{tmp_path}/store").serving.restore(entries)
    requests = make_arrow_table("feature_requests", [(1, 1, 9, 0), (2, 2, 9, 0)])
    pq.write_table(requests, tmp_path / "requests")
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("store", "requests", "output")
    ]
    main(["look-up", "user", *path_args])
    results = spark.read.parquet(f"{tmp_path}/output").select(
        "user_id", "found", "total_ratings"
    )
    assert_rows_equal(results, [(1, True, 7), (2, False, None)])


def test_explore_writes_all_report_tables(spark, tmp_path, options):
    main(["explore", *options(*CSV_EXPORTS), f"--report={tmp_path}/report"])
    counts = {
        p.name: spark.read.parquet(str(p)).count()
        for p in (tmp_path / "report").iterdir()
    }
    assert counts == {
        "metrics": 11,
        "previews": 7,
        "rating_distribution": 3,
        "rating_histogram": 10,
        "user_activity_histogram": 50,
        "movie_popularity_histogram": 50,
        "genre_counts": 2,
    }


def test_previews_log_row_count_and_schema(options, caplog, capsys):
    with caplog.at_level(logging.INFO, "starmill"):
        main(["preview-users", *options("ratings")])
        main(["preview-movies", *options("ratings", "movies")])
    assert "2 rows of user features with types {'user_id': 'bigint'" in caplog.text
    assert "3 rows of movie features" in caplog.text
    assert "New, The (2000)" in capsys.readouterr().out


def test_run_writes_job_output(spark, tmp_path):
    main(
        [
            "run",
            "rating_histogram",
            "--data",
            get_data_dir("sf0.001"),
            f"--output={tmp_path}/out",
        ]
    )
    assert len(collect_tuples(spark.read.parquet(f"{tmp_path}/out"))) == 10


def test_rerun_with_same_root_reads_only_new_files(spark, tmp_path):
    input_dir = tmp_path / "ratings.parquet"
    input_dir.mkdir()
    for i, rating in enumerate((4.0, 1.0)):
        pq.write_table(
            make_arrow_table("ratings", [(1, 1, rating, 0)]), input_dir / f"{i}.parquet"
        )
        main(
            [
                "run",
                "stream_user_features",
                f"--data={tmp_path}",
                f"--root={tmp_path}/live",
            ]
        )
        (input_dir / f"{i}.parquet").write_bytes(b"")
    record = FeatureStore(spark, f"{tmp_path}/live").get(USER, 1)
    assert (record["total_ratings"], record["avg_rating_given"]) == (2, 2.5)


def test_run_forwards_options_and_rejects_unsupported_ones(spark, tmp_path, capsys):
    data_arg = f"--data={get_data_dir('sf0.001')}"
    main(
        [
            "run",
            "filter_by_entity",
            data_arg,
            "--user-id=1",
            "--movie-id=0",
            f"--output={tmp_path}/o",
        ]
    )
    filtered = spark.read.parquet(f"{tmp_path}/o")
    assert_rows_equal(filtered.select("entity", "user_id").distinct(), [("user", 1)])
    with pytest.raises(SystemExit):
        main(["run", "user_features", data_arg, "--user-id=1"])
    assert "does not take --user-id" in capsys.readouterr().err


def test_export_sends_changes_since_version(spark, tmp_path, monkeypatch, capsys):
    def fake_mset(values):
        for key, payload in values.items():
            (tmp_path / key).write_text(payload)

    # Stub the Redis client; the URL is a placeholder.
    client = SimpleNamespace(mset=fake_mset, close=lambda: None)
    monkeypatch.setitem(
        sys.modules, "redis", SimpleNamespace(from_url=lambda url: client)
    )
    serving = FeatureStore(spark, f"{tmp_path}/store").serving
    serving.restore(table(spark, "online_store", [("user:1", "{}"), ("user:2", "{}")]))
    serving.publish(spark.range(2, 4), "user", "id")

    main(
        [
            "export",
            f"--store={tmp_path}/store",
            "--url=redis://nowhere.invalid",
            "--since=1",
        ]
    )
    assert json.loads(capsys.readouterr().out) == {"keys": 2, "version": 2}
    received = {path.name: path.read_text() for path in tmp_path.glob("user:*")}
    assert received == {"user:2": '{"id":2}', "user:3": '{"id":3}'}


@pytest.mark.parametrize("way", ["follow", "incremental jobs"])
def test_backfilled_store_receives_incremental_updates(spark, tmp_path, capsys, way):
    data_dir = get_data_dir("sf0.001")
    store = FeatureStore(spark, str(tmp_path))
    refresh_store(store, *read_tables(spark, data_dir, "ratings", "movies"))
    version = store.serving.version()
    assert store.get(MOVIE, 1)["total_ratings"] == 251

    if way == "follow":
        inputs = dict(
            history="ratings", catalog="movies", feed="rating_feed", edits="movie_edits"
        )
        path_args = [
            f"--{option}={data_dir}/{name}.parquet" for option, name in inputs.items()
        ]
        main(["follow", f"--store={tmp_path}", *path_args])
    else:
        for job in ("incremental_user_features", "incremental_movie_features"):
            main(["run", job, f"--data={data_dir}", f"--root={tmp_path}"])
    main(["compact", f"--store={tmp_path}"])
    assert store.get(MOVIE, 1)["total_ratings"] == 301
    assert {"user:1", "movie:1"} <= dict(
        collect_tuples(store.serving.entries(since=version))
    ).keys()

    capsys.readouterr()
    main(["snapshot", "movie", f"--store={tmp_path}"])
    snapshot = pq.read_table(
        capsys.readouterr().out.strip(), filters=[("movie_id", "=", 1)]
    )
    assert snapshot["total_ratings"].to_pylist() == [301]


def test_every_job_is_documented():
    guide = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    assert [name for name in registry.jobs() if f"`{name}`" not in guide] == []


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(registry.jobs())
