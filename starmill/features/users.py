"""The per-user feature table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.features.statistics import rating_aggregates, compute_rating_statistics
from starmill.functions.time import days_between
from starmill.functions.values import all_not_null
from starmill.schemas import USER


def build_user_features(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating mean, standard deviation, count, recency and activity span.

    Recency is relative to the latest timestamp in the table rather than wall-clock time, so the
    features are deterministic. Rows with a null user id also count towards that timestamp.
    """
    # Exchange reuse lets the latest-timestamp subquery share this shuffle, so ratings are scanned
    # once. Both plans must need the same rows and columns, hence the whole-row max and ``has_id``.
    has_id = F.bool_and(all_not_null("user_id")).alias("has_id")
    statistics = ratings.groupBy("user_id").agg(
        *rating_aggregates(USER), *_time_range_aggregates(), has_id
    )
    latest_row = statistics.agg(F.max(F.struct("last_ts", F.struct("*")))).scalar()
    return with_activity_features(
        statistics.filter("has_id"), latest_row.last_ts
    ).select(*USER.columns)


def compute_user_statistics(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating statistics and first and last timestamps."""
    return compute_rating_statistics(ratings, USER, *_time_range_aggregates())


def with_activity_features(statistics: DataFrame, as_of_ts: Column) -> DataFrame:
    """Derive recency and activity span from ``first_ts`` and ``last_ts``."""
    return statistics.withColumns(
        {
            "days_since_last_rating": days_between(F.col("last_ts"), as_of_ts),
            "activity_span_days": activity_span_days(),
        }
    )


def activity_span_days() -> Column:
    """Return the number of whole days between a user's first and last timestamps."""
    return days_between(F.col("first_ts"), F.col("last_ts"))


def _time_range_aggregates() -> list[Column]:
    return [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]
