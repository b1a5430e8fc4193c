"""Check that daily rater counts are computed in partitions of bounded size."""

from starmill.operators import sizing
from starmill.quality.inputs import find_bursts
from tests.support import DAY, get_physical_plan, table


def test_ratings_are_repartitioned_before_counting_raters(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 40)
    burst_ratings = [
        (user_id, 1, rating, 40 * DAY)
        for user_id in range(200)
        for rating in (1.0, 2.0)
    ]
    bursts_df = find_bursts(table(spark, "ratings", [(0, 1, 4.0, 0), *burst_ratings]))
    assert (
        "HashAggregate"
        not in get_physical_plan(bursts_df).rpartition("11), REPARTITION_BY_NUM")[2]
    )
    [burst] = bursts_df.collect()
    assert (burst.raters, burst.avg_rating, burst.rating_shift) == (200, 1.5, -2.5)
