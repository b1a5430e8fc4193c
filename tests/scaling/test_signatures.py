"""Check that MinHash signatures are computed in partitions of bounded size."""

from starmill.recommend import similar_users
from tests.scaling.support import count_shuffle_rows


def test_lsh_bands_are_not_shuffled_for_short_lists(spark, monkeypatch):
    monkeypatch.setattr(similar_users, "materialize", lambda df: df)
    list_exprs = (
        "id AS list_id",
        "10 + id % 2 AS size",
        "sequence(id, id + 9 + id % 2) AS movies",
    )
    buckets_df = similar_users._buckets(
        spark.range(100).selectExpr(*list_exprs), 0.5, 0.01
    )
    assert count_shuffle_rows(buckets_df) == 100
    assert buckets_df.count() == 7_400
