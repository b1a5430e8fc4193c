"""DuckDB reference queries used by the tests to verify the streaming jobs' final output."""

from starmill.features.sql import (
    CATALOG_UPSERT,
    FEED_EVENTS,
    HISTORY_AND_FEED,
    USER_RATING_STATS,
    movie_features_sql,
    sessions_sql,
    user_features_sql,
)
from starmill.functions.sql import CLEAN_RATING, utc_date, seconds_to_days
from starmill.store.sql import (
    LOOKUP_MOVIE_FEATURES,
    LOOKUP_USER_FEATURES,
    store_after_publishing,
)

_ON_TIME_EVENTS = f"(FROM {FEED_EVENTS} WHERE received_ts - ts BETWEEN 0 AND 86400)"

LIVE_FEATURE_STORE = store_after_publishing(
    user_features_sql(HISTORY_AND_FEED),
    movie_features_sql(HISTORY_AND_FEED, f"({CATALOG_UPSERT})"),
)

STREAM_INGEST_RATINGS = f"""
SELECT event_id, user_id, movie_id, {CLEAN_RATING} AS rating, ts,
       {utc_date("received_ts")} AS received_day,
       CASE WHEN user_id IS NULL OR movie_id IS NULL OR ts IS NULL
                 OR (rating BETWEEN 0.5 AND 5) IS NOT TRUE THEN 'invalid'
            WHEN received_ts - ts > 86400 THEN 'late' ELSE 'ok' END AS status
FROM {FEED_EVENTS}
"""

STREAM_USER_FEATURES = f"""
SELECT * EXCLUDE (first_ts), {seconds_to_days("last_ts - first_ts")} AS activity_span_days
FROM ({USER_RATING_STATS})
"""

STREAM_MOVIE_FEATURES = movie_features_sql(FEED_EVENTS, "movies")

STREAM_TRENDING_MOVIES = f"""
SELECT period_start,
       row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, movie_id) AS pos,
       movie_id, count(*) AS n, avg(rating) AS avg_rating
FROM (SELECT *, (floor(ts / 21600)::BIGINT - unnest(range(4))) * 21600 AS period_start
      FROM {_ON_TIME_EVENTS} WHERE movie_id IS NOT NULL AND NOT isnan(rating))
GROUP BY period_start, movie_id QUALIFY pos <= 10
"""

STREAM_RATING_SESSIONS = (
    f"SELECT * EXCLUDE (break_seconds) FROM ({sessions_sql(_ON_TIME_EVENTS)})"
)

STREAM_REQUEST_LOOKUPS = f"""
SELECT request_id, u.found AS user_found, m.found AS movie_found, avg_rating_given,
       u.total_ratings AS user_ratings, avg_rating_received, m.total_ratings AS movie_ratings, title
FROM ({LOOKUP_USER_FEATURES}) u JOIN ({LOOKUP_MOVIE_FEATURES}) m USING (request_id)
"""

STREAM_REQUEST_OUTCOMES = """
SELECT request_id, event_id, rating, e.ts - q.ts AS wait_seconds
FROM feature_requests q
LEFT JOIN rating_feed e ON e.user_id = q.user_id AND e.movie_id = q.movie_id
                       AND NOT isnan(rating) AND e.ts BETWEEN q.ts AND q.ts + 3600
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY e.ts, event_id) = 1
"""
