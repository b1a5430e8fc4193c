"""Tests for saving, publishing and looking up features."""

import json
import math
import uuid

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from starmill.features.sql import MOVIE_FEATURES, USER_FEATURES
from starmill.functions.payloads import with_payload_fields
from starmill.schemas import MOVIE, USER
from starmill.storage import files, layouts
from starmill.storage.versioned import ConcurrentWriteError
from starmill.store.export import export_entries
from starmill.store.feature_store import FeatureStore
from starmill.store.queries import compact_serving_store, serving_publish
from starmill.store.serving import ServingStore
from starmill.store.sql import store_after_publishing
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    BIG_ID,
    assert_rows_equal,
    get_data_dir,
    run_sql,
    table,
    collect_tuples,
    write_data_dir,
)


def make_user_features(spark, user_means):
    schema = ", ".join(f"{name} {dtype}" for name, dtype in USER.columns.items())
    return spark.createDataFrame(
        [(user_id, mean, 0.0, 1, 0, 0) for user_id, mean in user_means], schema
    )


def look_up_user_means(store, spark, *user_ids):
    requests_df = spark.createDataFrame(
        [(user_id,) for user_id in user_ids], "user_id bigint"
    )
    return store.look_up(USER, requests_df, [USER.mean_column])


@pytest.fixture
def store(spark, tmp_path):
    return FeatureStore(spark, f"{tmp_path}/not/yet/there")


def test_new_store_has_no_online_features_or_snapshot(store, spark):
    assert store.get(USER, 1) == {}
    assert_rows_equal(look_up_user_means(store, spark, 1), [(1, False, None)])
    for entity in (USER, MOVIE):
        with pytest.raises(FileNotFoundError):
            store.load_offline(entity)


def test_save_overwrites_snapshot_and_upserts_online_features(store, spark):
    store.save(USER, make_user_features(spark, [(1, 1.0), (2, 2.0)]))
    store.save(USER, make_user_features(spark, [(2, 1 / 3), (BIG_ID, None)]))

    assert_rows_equal(
        store.load_offline(USER),
        make_user_features(spark, [(2, 1 / 3), (BIG_ID, None)]),
    )
    assert_rows_equal(
        look_up_user_means(store, spark, 1, 2, BIG_ID, 9, None),
        [
            (1, True, 1.0),
            (2, True, 1 / 3),
            (BIG_ID, True, None),
            (9, False, None),
            (None, False, None),
        ],
    )
    assert store.get(USER, BIG_ID) == dict(
        zip(USER.columns, (BIG_ID, None, 0.0, 1, 0, 0))
    )
    assert store.get(USER, 9) == store.get(MOVIE, 1) == {}


def test_interrupted_publish_is_invisible_and_retry_reuses_snapshot(store, spark):
    def failing_audit(prefix, written_df):
        assert (prefix, written_df.count()) == ("user", 2)
        raise InterruptedError

    store.save(USER, make_user_features(spark, [(1, 1.0)]))
    updated_df = make_user_features(spark, [(1, 5.0), (2, 2.0)])
    with pytest.raises(InterruptedError):
        FeatureStore(spark, store.root, audit=failing_audit).save(
            USER, updated_df, run_id="night-1"
        )
    assert_rows_equal(
        look_up_user_means(store, spark, 1, 2), [(1, True, 1.0), (2, False, None)]
    )
    assert_rows_equal(store.out_of_step(USER), [("user:1",), ("user:2",)])

    FeatureStore(spark, store.root).save(
        USER, make_user_features(spark, []), run_id="night-1"
    )
    assert_rows_equal(store.load_offline(USER), updated_df)
    assert_rows_equal(
        look_up_user_means(store, spark, 1, 2), [(1, True, 5.0), (2, True, 2.0)]
    )
    assert store.out_of_step(USER).isEmpty()


@pytest.mark.parametrize(
    ("ids", "complaint"), [((1, 1), "repeats"), ((1, None), "without")]
)
def test_publish_with_duplicate_or_null_ids_fails_atomically(
    store, spark, ids, complaint
):
    with pytest.raises(SparkRuntimeException, match=complaint):
        store.serving.publish(
            make_user_features(spark, [(user_id, 3.0) for user_id in ids]),
            "user",
            "user_id",
        )
    assert store.serving.entries().isEmpty()


def test_rows_with_null_ids_can_be_quarantined(store, spark):
    features_df = make_user_features(spark, [(1, 3.0), (None, 4.0)])
    valid_df = store.serving.set_aside_unkeyed(features_df, "user", "user_id")
    assert_rows_equal(valid_df.select("user_id"), [(1,)])
    [(prefix, payload)] = collect_tuples(store.serving.unkeyed())
    assert (prefix, json.loads(payload)[USER.mean_column]) == ("user", 4.0)


def test_publish_overwrites_entire_payload(spark, tmp_path):
    serving = ServingStore(spark, str(tmp_path))
    # The truncated JSON payload is synthetic test data.
    serving.restore(
        table(spark, "online_store", [("user:1", '{"old": 1}'), ("user:2", '{"cut')])
    )
    serving.publish(
        make_user_features(spark, [(1, 3.0)]),
        "user",
        "user_id",
        fields=["total_ratings"],
    )
    assert serving.get("user", 1) == {"total_ratings": 1}
    assert serving.get("user", 2) == {}
    assert dict(collect_tuples(serving.entries()))["user:2"] == '{"cut'


def test_compaction_preserves_entry_versions(spark, tmp_path):
    serving = ServingStore(spark, str(tmp_path))
    versions = []
    for batch_id in range(18):
        versions.append(serving.version())
        df = spark.range(batch_id, batch_id + 2, numPartitions=1).withColumn(
            "n", F.lit(batch_id)
        )
        serving.publish(df, "user", "id", known_unique=True)
    assert serving.version() > 18
    changed_df = serving.entries(since=versions[15]).select("store_key")
    assert_rows_equal(changed_df, [(f"user:{user_id}",) for user_id in range(15, 19)])
    assert [serving.get("user", user_id)["n"] for user_id in (0, 16, 17, 18)] == [
        0,
        16,
        17,
        17,
    ]


def test_initialize_is_noop_for_existing_store(spark, tmp_path):
    serving = ServingStore(spark, str(tmp_path))
    for key in ("user:1", "user:2"):
        serving.initialize(table(spark, "online_store", [(key, "{}")]))
    assert_rows_equal(serving.entries(), [("user:1", "{}")])


def test_export_sends_all_entries_and_respects_batch_size(spark, tmp_path):
    class RecordingClient:
        def mset(self, values):
            (tmp_path / uuid.uuid4().hex).write_text(json.dumps(values))

        def close(self):
            pass

    entries = generate_edge_case_tables()["online_store"]
    sent_count = export_entries(
        table(spark, "online_store", entries), RecordingClient, 2, batch_size=9
    )
    batches = [json.loads(path.read_text()) for path in tmp_path.iterdir()]
    assert sent_count == len(entries) and max(map(len, batches)) == 9
    assert_rows_equal([entry for batch in batches for entry in batch.items()], entries)


def test_latest_edit_per_key_round_trips_exactly(cluster, tmp_path):
    edits = generate_edge_case_tables()["movie_edits"]
    published_df = serving_publish(cluster, write_data_dir(tmp_path, movie_edits=edits))
    latest_edits = {
        f"edit:{edit[1]}": edit for edit in sorted(edits) if edit[1] is not None
    }

    assert_rows_equal(
        published_df.drop("payload"),
        [(key, *edit) for key, edit in latest_edits.items()],
    )
    for key, payload, *_ in collect_tuples(published_df):
        assert json.loads(payload) == dict(
            zip(published_df.columns[2:], latest_edits[key])
        )


def test_numbers_are_decoded_by_json_token_type(spark):
    expected = {
        **dict.fromkeys(
            ['"Infinity"', '"-INF"', '"NaN"', '"3.5"', '"7"'], (None, None)
        ),
        **dict.fromkeys(["NaN", "true", "null", "[1]", '{"a": 1}'], (None, None)),
        "7.0": (7.0, 7),
        "7": (7.0, 7),
        "0.1": (0.1, None),
        "25e-1": (2.5, None),
    }
    payloads = [
        (token, f'{{"real": {token}, "whole": {token}, "next": 1}}')
        for token in expected
    ]
    fields = {"real": "double", "whole": "bigint", "next": "bigint"}
    decoded_df = with_payload_fields(
        table(spark, "online_store", payloads), fields
    ).drop("payload")
    assert_rows_equal(
        decoded_df, [(token, *values, 1) for token, values in expected.items()]
    )


def test_infinite_feature_is_published_as_number(store, spark):
    store.save(USER, make_user_features(spark, [(1, math.inf), (2, -math.inf)]))
    assert_rows_equal(
        look_up_user_means(store, spark, 1, 2),
        [(1, True, math.inf), (2, True, -math.inf)],
    )
    assert store.get(USER, 1)[USER.mean_column] == math.inf


def test_snapshot_folder_contains_only_current_rows(store, spark):
    with pytest.raises(FileNotFoundError):
        store.snapshot_folder(USER)
    for mean in (1.0, 2.0):
        store.save_offline(USER, make_user_features(spark, [(1, mean), (2, mean)]))
    store.snapshot(USER).stage(make_user_features(spark, [(3, 3.0)]))
    snapshot_pdf = pd.read_parquet(store.snapshot_folder(USER))
    assert list(snapshot_pdf.columns) == list(USER.columns)
    assert sorted(zip(snapshot_pdf.user_id, snapshot_pdf[USER.mean_column])) == [
        (1, 2.0),
        (2, 2.0),
    ]


def test_large_publish_is_bucketed_for_single_file_lookups(
    cluster, tmp_path, monkeypatch
):
    monkeypatch.setattr(layouts, "BUCKET_BYTES", 0)
    serving = ServingStore(cluster, str(tmp_path))
    serving.publish(cluster.range(900), "user", "id")
    assert len(serving.entries().inputFiles()) == 3
    for user_id in (0, 450, 899):
        key_df = cluster.createDataFrame([(f"user:{user_id}",)], "store_key string")
        assert len(serving.entries_for(key_df).inputFiles()) == 1
        assert serving.get("user", user_id) == {"id": user_id}


def test_compaction_preserves_values_and_enables_single_file_lookups(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    compacted_df = compact_serving_store(spark, data_dir, str(tmp_path))
    select_list = ", ".join(compacted_df.columns[:5])
    expected_sql = f"SELECT {select_list} FROM ({store_after_publishing(USER_FEATURES, MOVIE_FEATURES)})"
    assert_rows_equal(
        compacted_df.select(compacted_df.columns[:5]), run_sql(data_dir, expected_sql)
    )
    key_ranges = sorted(
        collect_tuples(compacted_df.groupBy("file_first_key", "file_last_key").count())
    )
    assert all(prev[1] < curr[0] for prev, curr in zip(key_ranges, key_ranges[1:]))
    assert max(count for *_, count in key_ranges) < compacted_df.count() / 2

    serving = FeatureStore(spark, str(tmp_path)).serving
    before_df = serving.entries()
    serving.compact()
    assert_rows_equal(serving.entries(), before_df)
    for key, expected_count in (("user:1", 1), ("zzz", 0)):
        matched_df = serving.entries_for(
            spark.createDataFrame([(key,)], "store_key string")
        )
        assert len(matched_df.inputFiles()) == matched_df.count() == expected_count


@pytest.mark.parametrize("write", ["compact", "publish"])
def test_conflicting_write_fails_without_data_loss(spark, tmp_path, monkeypatch, write):
    writer, concurrent_writer = (ServingStore(spark, str(tmp_path)) for _ in range(2))
    writer.publish(spark.range(1), "user", "id")
    claim_folder = files.claim_folder

    def claim_after_concurrent_write(*args):
        monkeypatch.undo()
        concurrent_writer.publish(spark.range(1), "movie", "id")
        return claim_folder(*args)

    monkeypatch.setattr(files, "claim_folder", claim_after_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        (
            writer.compact()
            if write == "compact"
            else writer.publish(spark.range(5), "user", "id")
        )
    for reader in (writer, ServingStore(spark, str(tmp_path))):
        assert_rows_equal(
            reader.entries().select("store_key"), [("user:0",), ("movie:0",)]
        )
