"""Tests comparing the shared operators with built-in Spark or NumPy equivalents."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmill.operators import joins
from starmill.operators.distributions import exact_medians, histogram
from starmill.operators.moments import finalize_summaries, merge_summaries, summarize
from starmill.operators.ranking import with_row_number, with_running_aggregates, top_k
from starmill.operators.tables import upsert
from tests.support import (
    NAN,
    assert_rows_equal,
    get_physical_plan,
    table,
    collect_tuples,
)


@pytest.fixture(scope="module")
def skewed(cluster):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 6 != 1, F.col("id") % 97)
    value = F.when(F.col("id") % 5 != 0, F.col("id") * 37 % 101)
    return cluster.range(0, 900, numPartitions=6).select(
        "id", key.alias("key"), value.alias("x")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cluster, skewed, how):
    dimension = cluster.range(0, 60).select(
        F.col("id").alias("key"), (-F.col("id")).alias("y")
    )
    joined = joins.lookup_join(skewed, dimension, "key", how)
    assert joins.SALT in get_physical_plan(joined)
    assert_rows_equal(joined, skewed.join(dimension, "key", how))


def test_salting_distributes_duplicate_rows_and_null_keys(skewed):
    duplicates = skewed.select("key")
    salted = joins.HotKeys(duplicates, ["key"]).split(duplicates)
    max_bucket_size = (
        salted.groupBy("key", joins.SALT).count().agg(F.max("count")).head()[0]
    )
    assert max_bucket_size <= 100


def test_hot_key_count_grows_with_shuffle_partitions(cluster):
    large_cluster = cluster.newSession()
    large_cluster.conf.set("spark.sql.shuffle.partitions", "400")
    dfs = (
        session.range(60_000).selectExpr("id % 2000 AS key")
        for session in (cluster, large_cluster)
    )
    assert [joins.HotKeys(df, ["key"]).count for df in dfs] == [1_000, 1_600]


def test_dimension_is_broadcast_only_within_threshold(spark):
    facts = spark.range(100_000).select((F.col("id") % 2).alias("id"))
    assert joins.SALT not in get_physical_plan(
        joins.lookup_join(facts, spark.range(100), "id")
    )
    assert joins.SALT in get_physical_plan(
        joins.lookup_join(facts, spark.range(10**9), "id")
    )


def test_join_without_hot_keys_is_neither_salted_nor_broadcast(cluster):
    plan = get_physical_plan(
        joins.lookup_join(cluster.range(100), cluster.range(100), "id")
    )
    assert joins.SALT not in plan and "Broadcast" not in plan


def test_upsert_keeps_latest_row_per_key(cluster):
    id_ranges = (0, 9), (2, 7), (5, 8)
    versions = [
        cluster.range(start, end).withColumn("v", F.lit(start))
        for start, end in id_ranges
    ]
    expected = [0, 0, 2, 2, 2, 5, 5, 5, 0]
    assert_rows_equal(upsert(versions, ["id"]), list(enumerate(expected)))


def test_running_aggregates_match_window_functions(skewed):
    df = skewed.withColumns({"low": F.col("x"), "high": F.col("x")})
    measures = {"x": F.sum, "low": F.min, "high": F.max}
    window = Window.partitionBy("key").orderBy(F.desc("id"))
    assert_rows_equal(
        with_running_aggregates(df, ["key"], [F.desc("id")], measures),
        df.withColumns(
            {name: agg_fn(name).over(window) for name, agg_fn in measures.items()}
        ),
    )


def test_global_row_numbers_are_consecutive(skewed):
    ranked = with_row_number(skewed, [], [F.desc("id")]).select("pos", "id")
    assert_rows_equal(ranked, [(900 - i, i) for i in range(900)])


def test_top_k_limits_groups_before_shuffle(skewed):
    pre_shuffle_plan = get_physical_plan(top_k(skewed, ["key"], ["id"], 3)).split(
        "Exchange"
    )[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(-1_000, 1_000).map(lambda n: n / 10), max_size=200),
    st.integers(1, 60),
)
@example([1.0, 15.0, 29.0], 50)
@example([3.0, 3.0], 10)
@example([float(n) for n in range(1, 352)], 50)
def test_histogram_matches_numpy(spark, values, bins):
    df = spark.createDataFrame(pa.table({"v": [*values, None, NAN, np.inf, -np.inf]}))
    counts, edges = np.histogram(values, bins)
    expected = [(i, edges[i], edges[i + 1], counts[i]) for i in range(bins)]
    assert sorted(collect_tuples(histogram(df, F.col("v"), bins))) == expected


def test_distributed_medians_match_spark_median(skewed):
    df = skewed.fillna({"key": -1})
    assert_rows_equal(
        exact_medians(df, ["key"], "x"), df.groupBy("key").agg(F.median("x"))
    )


def test_merged_summaries_are_numerically_stable_with_large_mean(spark):
    values = [1e9 + i / 4 for i in range(12)]
    ratings = table(
        spark, "ratings", [(1, i % 5, value, i) for i, value in enumerate(values)]
    )
    merged = merge_summaries(summarize(ratings, ["user_id", "movie_id"]), ["user_id"])
    statistics = finalize_summaries(merged, "mean").head()
    assert statistics.rating_std == pytest.approx(np.std(values, ddof=1), rel=1e-6)
    assert (statistics.total_ratings, statistics.first_ts, statistics.last_ts) == (
        12,
        0,
        11,
    )
