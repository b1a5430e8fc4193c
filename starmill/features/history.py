"""Point-in-time features for building training sets without data leakage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.features.users import with_activity_features
from starmill.functions.ratings import has_rating
from starmill.functions.time import epoch_day, days_between, utc_year
from starmill.functions.values import all_not_null
from starmill.operators.moments import (
    accumulate_summaries,
    finalize_summaries,
    summarize,
)
from starmill.operators.ranking import with_running_aggregates
from starmill.operators.tables import union_all
from starmill.schemas import USER, Entity
from starmill.sources.tables import deduplicate_events
from starmill.storage.scratch import materialize


def build_yearly_user_snapshots(ratings: DataFrame) -> DataFrame:
    """Build a year-end snapshot of the user feature table for every year that has ratings.

    The ratings are scanned once and summarized per user and year. A user's cumulative summary is
    carried forward until their next active year. Each snapshot uses its latest rating timestamp
    as the reference time.
    """
    yearly = materialize(
        summarize(
            ratings.filter(all_not_null("ts")),
            ["user_id", utc_year("ts").alias("year")],
        )
    )
    year_ends = (
        yearly.groupBy(F.col("year").alias("snapshot_year"))
        .agg(F.max("last_ts").alias("now"))
        .agg(F.collect_list(F.struct("snapshot_year", "now")))
        .scalar()
    )
    user_window = Window.partitionBy("user_id").orderBy("year")
    snapshot_year = F.col("snapshot_year")
    snapshots = (
        accumulate_summaries(yearly.filter(all_not_null("user_id")), user_window)
        .withColumns(
            {"next_year": F.lead("year").over(user_window), "year_ends": year_ends}
        )
        .select(*yearly.columns, "next_year", F.inline("year_ends"))
        .filter(snapshot_year >= F.col("year"))
        .filter(F.isnull("next_year") | (snapshot_year < F.col("next_year")))
    )
    features = with_activity_features(
        finalize_summaries(snapshots, USER.mean_column), F.col("now")
    )
    return features.select("snapshot_year", *USER.columns)


def build_point_in_time_features(
    requests: DataFrame, ratings: DataFrame, feed: DataFrame, entity: Entity
) -> DataFrame:
    """Compute user or movie features as of each request's timestamp.

    Features include the full rating history and the feed events received strictly before the
    request. Requests and updates are unioned into one timeline per id and resolved with running
    aggregates, which avoids a many-to-many join between requests and events.
    """
    key = entity.id_column
    history = summarize(ratings.filter(all_not_null(key)), [key])
    updates = summarize(
        deduplicate_events(feed.filter(all_not_null(key))),
        [key, F.col("received_ts").alias("moment")],
    )
    timeline = union_all(
        [
            history,
            updates,
            requests.select("request_id", key, F.col("ts").alias("moment")),
        ]
    ).select(key, "moment", "request_id", "n", "total", "last_ts")
    running_totals = with_running_aggregates(
        timeline,
        [key],
        [F.asc_nulls_first("moment"), F.asc_nulls_last("request_id")],
        {"n": F.sum, "total": F.sum, "last_ts": F.max},
    )
    return running_totals.filter(all_not_null("request_id")).select(
        "request_id",
        key,
        F.coalesce("n", F.lit(0)).alias("total_ratings"),
        F.try_divide("total", "n").alias(entity.mean_column),
        days_between(F.col("last_ts"), F.col("moment")).alias("days_since_last_rating"),
    )


def compute_rolling_movie_statistics(
    ratings: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute the rolling and cumulative rating count and mean for each day a movie was rated.

    The windows run over daily aggregates, so even the most rated movie has one row per day.
    """
    daily = (
        ratings.filter(all_not_null("movie_id", "ts") & has_rating())
        .groupBy("movie_id", epoch_day("ts").alias("day"))
        .agg(F.count("*").alias("n_day"), F.sum("rating").alias("total"))
    )
    cumulative = Window.partitionBy("movie_id").orderBy("day")
    rolling = cumulative.rangeBetween(1 - window_days, Window.currentRow)
    count, total = F.sum("n_day"), F.sum("total")
    return daily.select(
        "movie_id",
        F.date_from_unix_date("day").alias("rating_day"),
        "n_day",
        count.over(rolling).alias(f"n_{window_days}d"),
        (total.over(rolling) / count.over(rolling)).alias(f"avg_{window_days}d"),
        count.over(cumulative).alias("total_ratings"),
        (total.over(cumulative) / count.over(cumulative)).alias("avg_rating_received"),
    )
