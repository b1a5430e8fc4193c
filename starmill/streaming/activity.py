"""Trending movies and live sessions, computed from a stream of deduplicated feed events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.ratings import has_rating, clean_rating
from starmill.functions.time import DAY_SECONDS, epoch_day
from starmill.functions.values import all_not_null
from starmill.operators.ranking import top_k
from starmill.operators.sessions import (
    SESSION_GAP_SECONDS,
    sessionize,
    merge_session_fragments,
)
from starmill.operators.tables import latest_per_key, union_all
from starmill.storage.layouts import DailyTable
from starmill.storage.versioned import VersionedTable
from starmill.streaming.ingest import is_on_time
from starmill.streaming.job import StreamJob

PERIOD_STEP = DAY_SECONDS // 4

_COUNTS_SCHEMA = (
    "period_start bigint, movie_id bigint, n bigint, total double, day bigint"
)
_TOP_MOVIES_SCHEMA = (
    "period_start bigint, pos bigint, movie_id bigint, n bigint, avg_rating double"
)
_SESSION_SCHEMA = "user_id bigint, first_ts bigint, last_ts bigint, n_events bigint, n_rated bigint, total double"


class TrendingMovies(StreamJob):
    """Track the ``k`` most rated movies in one-day windows that slide every six hours.

    The streaming query is stateless. Each micro-batch adds its counts to a table organized by
    window start day and re-ranks only the affected days. As a result, late events can update any
    window, and the cost of a micro-batch does not grow with the job's history.
    """

    def __init__(self, spark: SparkSession, root: str, k: int = 10):
        super().__init__(spark, root)
        self._k = k
        self._counts = DailyTable(
            spark, f"{root}/counts", _COUNTS_SCHEMA, _merge_counts
        )
        self._leaders = VersionedTable(spark, f"{root}/leaders", self._merge_leaders)

    def transform(self, events: DataFrame) -> DataFrame:
        last_start = F.col("ts") - F.pmod("ts", F.lit(PERIOD_STEP))
        window_starts = F.sequence(
            last_start - DAY_SECONDS + PERIOD_STEP, last_start, F.lit(PERIOD_STEP)
        )
        return (
            events.filter(all_not_null("movie_id") & has_rating() & is_on_time())
            .select("movie_id", F.explode(window_starts), F.lit(1), "rating")
            .toDF("movie_id", "period_start", "n", "total")
            .withColumn("day", epoch_day("period_start"))
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self._counts.add(_merge_counts([batch]), label)
        affected_counts = self._counts.read_days(
            batch.agg(F.collect_set("day")).head()[0]
        )
        window_stats = affected_counts.withColumn(
            "avg_rating", F.col("total") / F.col("n")
        )
        self._leaders.add(self._top(window_stats), label)

    def result(self) -> DataFrame:
        return self._leaders.read(or_empty=_TOP_MOVIES_SCHEMA)

    def _merge_leaders(self, parts: Sequence[DataFrame]) -> DataFrame:
        return self._top(
            latest_per_key(union_all(parts), ["period_start", "movie_id"], ["n"])
        )

    def _top(self, counts: DataFrame) -> DataFrame:
        top_movies = top_k(counts, ["period_start"], [F.desc("n"), "movie_id"], self._k)
        return top_movies.select("period_start", "pos", "movie_id", "n", "avg_rating")


def _merge_counts(parts: Sequence[DataFrame]) -> DataFrame:
    grouped = union_all(parts).groupBy("day", "period_start", "movie_id")
    return grouped.agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


class RatingSessions(StreamJob):
    """Track each user's sessions, including open ones, regardless of event arrival order.

    Spark's ``session_window`` emits a session only after the watermark closes it, and sends all
    events for a hot key to one task. This job instead sessionizes each micro-batch separately, and
    the table merges fragments within ``gap`` of each other, so a late event can still bridge two
    stored sessions.
    """

    def __init__(self, spark: SparkSession, root: str, gap: int = SESSION_GAP_SECONDS):
        super().__init__(spark, root)
        self._gap = gap
        self._sessions = VersionedTable(
            spark,
            f"{root}/sessions",
            lambda parts: merge_session_fragments(union_all(parts), gap),
        )

    def transform(self, events: DataFrame) -> DataFrame:
        return events.filter(is_on_time())

    def write_batch(self, batch: DataFrame, label: str) -> None:
        aggregates = F.count(clean_rating()).alias("n_rated"), F.sum(
            clean_rating()
        ).alias("total")
        self._sessions.add(sessionize(batch, self._gap, *aggregates), label)

    def result(self) -> DataFrame:
        avg_rating = F.try_divide("total", "n_rated").alias("avg_rating")
        sessions = self._sessions.read(or_empty=_SESSION_SCHEMA)
        return sessions.select("user_id", "first_ts", "last_ts", "n_events", avg_rating)
