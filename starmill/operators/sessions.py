"""Sessionize each user's events by inactivity gap.

A session or session fragment is a row of ``user_id``, ``first_ts``, ``last_ts`` and
additive measures such as ``n_events``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.values import floor_div, all_not_null

SESSION_GAP_SECONDS = 1_800


def sessionize(
    events: DataFrame, gap: int = SESSION_GAP_SECONDS, *extra_aggs: Column
) -> DataFrame:
    """Return one row per session, with ``n_events`` and the given additive aggregates.

    Events in the same ``gap``-second time bucket always share a session, so they are
    pre-aggregated. The subsequent window sees at most one row per bucket: 17,568 a year for
    30-minute buckets, regardless of how many events the user has.
    """
    fragments = (
        events.filter(all_not_null("user_id", "ts"))
        .groupBy("user_id", floor_div(F.col("ts"), gap).alias("slot"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("n_events"),
            *extra_aggs,
        )
        .drop("slot")
    )
    return merge_session_fragments(fragments, gap)


def merge_session_fragments(
    fragments: DataFrame, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge fragments that overlap or are at most ``gap`` seconds apart, summing their measures."""
    measures = [
        c for c in fragments.columns if c not in ("user_id", "first_ts", "last_ts")
    ]
    window = Window.partitionBy("user_id").orderBy("first_ts")
    prev_end_ts = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn("opens", F.col("first_ts") - prev_end_ts > gap)
        .withColumn("session", F.count_if("opens").over(window))
        .groupBy("user_id", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .drop("session")
    )
