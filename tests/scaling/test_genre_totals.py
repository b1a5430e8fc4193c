"""Check that wide per-genre aggregations run in partitions of bounded size."""

from starmill.features.catalog import aggregate_by_genre
from starmill.operators import sizing
from tests.support import get_physical_plan, table


def test_ratings_are_repartitioned_before_aggregation(cluster, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 50)
    rows = [(user_id, 1, 4.0, 0) for user_id in range(250)] + [(None, 1, 2.0, 0)] * 100
    movies_df = table(cluster, "movies", [(1, "Film", "War")])
    totals_df = aggregate_by_genre(
        table(cluster, "ratings", rows), movies_df, ["user_id"]
    )
    assert (
        "partial_sum"
        not in get_physical_plan(totals_df).rpartition("7), REPARTITION_BY_NUM")[2]
    )
    totals_by_user = {
        row.user_id: [tuple(e) for e in row.by_genre if e.n]
        for row in totals_df.collect()
    }
    assert totals_by_user.pop(None) == [("War", 100, 200.0), (None, 100, 200.0)]
    assert totals_by_user == dict.fromkeys(
        range(250), [("War", 1, 4.0), (None, 1, 4.0)]
    )
