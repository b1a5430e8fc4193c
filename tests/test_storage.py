"""Tests for atomic versioned tables and scratch directories."""

import os
from types import SimpleNamespace

import pytest

from starmill.operators.tables import upsert
from starmill.storage.scratch import materialize, release, new_scratch_path
from starmill.storage.versioned import VersionedTable
from tests.support import assert_rows_equal, table


def entries(spark, **payloads):
    return table(spark, "online_store", payloads.items())


def make_upsert_table(spark, path, **options):
    return VersionedTable(
        spark, str(path), lambda parts: upsert(parts, ["store_key"]), **options
    )


def test_staged_part_is_invisible_until_committed(spark, tmp_path):
    writer = make_upsert_table(spark, tmp_path)
    reader = make_upsert_table(spark, tmp_path)
    part = writer.stage(entries(spark, a="1"))
    with pytest.raises(FileNotFoundError):
        reader.read()
    writer.commit(part)
    assert_rows_equal(reader.read(), [("a", "1")])
    writer.add(entries(spark, a="2", b="2"))
    assert_rows_equal(reader.read(), [("a", "2"), ("b", "2")])


def test_replace_preserves_snapshot_for_existing_readers(spark, tmp_path):
    versioned_table = make_upsert_table(spark, tmp_path)
    previous_df = versioned_table.replace(entries(spark, a="1"))
    assert_rows_equal(versioned_table.replace(entries(spark, b="2")), [("b", "2")])
    assert_rows_equal(previous_df, [("a", "1")])
    [superseded_path] = versioned_table.unused_paths()
    assert_rows_equal(spark.read.parquet(superseded_path), [("a", "1")])


def test_compaction_preserves_rows_and_commit_labels(spark, tmp_path):
    versioned_table = make_upsert_table(spark, tmp_path, max_parts=2)
    for batch_id in "1234":
        versioned_table.add(
            entries(spark, latest=batch_id, **{f"k{batch_id}": batch_id}),
            label=batch_id,
        )

    reopened = make_upsert_table(spark, tmp_path, max_parts=2)
    reopened.add(entries(spark, latest="replayed"), label="1")
    assert [commit.keeps for commit in reopened.commits()] == [0, 1, 2, 0, 1]
    assert_rows_equal(
        reopened.read(), [("latest", "4"), *((f"k{n}", n) for n in "1234")]
    )


def test_small_upserts_are_compacted_without_rewriting_large_part(spark, tmp_path):
    versioned_table = make_upsert_table(spark, tmp_path, max_parts=2)
    expected = {f"k{i}": str(i**3) for i in range(5_000)}
    versioned_table.replace(entries(spark, **expected))
    [large_part] = versioned_table.live_parts()
    for updates in ({"k1": "a", "k2": "a"}, {"k2": "b"}, {"new": "c"}):
        versioned_table.add(entries(spark, **updates))
        expected |= updates
    assert (
        len(versioned_table.live_parts()) == 2
        and versioned_table.live_parts()[0] == large_part
    )
    assert_rows_equal(versioned_table.read(), list(expected.items()))


def test_repeated_full_publishes_keep_part_count_bounded(spark, tmp_path):
    versioned_table = make_upsert_table(spark, tmp_path)
    for payload in "123456":
        versioned_table.add(entries(spark, a=payload, b=payload))
    assert len(versioned_table.live_parts()) <= 3
    assert_rows_equal(versioned_table.read(), [("a", "6"), ("b", "6")])


def test_rejects_label_containing_path(spark, tmp_path):
    with pytest.raises(ValueError):
        make_upsert_table(spark, tmp_path).add(
            entries(spark, a="1"), label="../elsewhere"
        )


def test_materialize_writes_under_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert not os.path.exists(new_scratch_path(spark, "unused"))


def test_release_deletes_only_intermediate_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    materialized_df = materialize(source_df)
    paths = [
        df.inputFiles()[0].removeprefix("file://")
        for df in (source_df, materialized_df)
    ]
    release(source_df, materialized_df, materialized_df)
    assert [os.path.exists(path) for path in paths] == [True, False]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="other", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")
