"""Helpers for generating synthetic ratings and measuring shuffle volume and table writes."""

import random
from collections.abc import Callable
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starmill.storage.scratch import materialize
from tests.support import BIG_ID


def generate_random_likes(
    num_users: int, num_movies: int, likes_per_user: int
) -> list[tuple]:
    """Generate skewed five-star ratings: all users like movie 0, and one extra user likes every movie."""
    rng = random.Random(0)
    movie_lists = [
        range(num_movies),
        *(
            [0, *rng.sample(range(1, num_movies), likes_per_user)]
            for _ in range(num_users)
        ),
    ]
    return [
        (BIG_ID + user, movie, 5.0, 0)
        for user, liked_movies in enumerate(movie_lists)
        for movie in liked_movies
    ]


def count_shuffle_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def create_synthetic_ratings(
    spark: SparkSession, num_rows: int, num_users: int, num_movies: int
) -> DataFrame:
    """Return a materialized table of synthetic ratings with hash-derived IDs and rating values."""
    ratings_df = spark.range(num_rows, numPartitions=2).selectExpr(
        f"pmod(xxhash64(id, 1), {num_users}) AS user_id",
        f"pmod(xxhash64(id, 2), {num_movies}) AS movie_id",
        "(1 + pmod(xxhash64(id, 3), 10)) / 2 AS rating",
        "id AS ts",
    )
    return materialize(ratings_df)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of shuffle bytes written."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


@contextmanager
def counting_writes():
    """Yield a mock whose ``call_count`` is the number of Parquet tables written."""
    original_write = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    ) as mock_write:
        yield mock_write
