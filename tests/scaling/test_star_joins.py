"""Check that star joins do not shuffle user or movie features with each fact row."""

from pyspark.sql import functions as F

from starmill.operators import joins
from starmill.operators.entities import join_entity_tables
from tests.scaling.support import create_synthetic_ratings, measure_shuffle_bytes
from tests.support import collect_tuples


def test_user_features_are_not_shuffled_with_each_fact_row(cluster, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 5_000)
    num_rows = 100_000
    ratings_df = create_synthetic_ratings(cluster, num_rows, 2_000, 2_000).drop("ts")
    feature_cols = [F.xxhash64("id", F.lit(n)).alias(f"f{n}") for n in range(6)]
    users_df, movies_df = (
        cluster.range(2_000, numPartitions=1).select(
            F.col("id").alias(join_key), *feature_cols
        )
        for join_key in ("user_id", "movie_id")
    )

    def run_join():
        join_entity_tables(ratings_df, users_df, movies_df).write.format("noop").mode(
            "append"
        ).save()

    assert measure_shuffle_bytes(cluster, run_join) < 20 * num_rows
