"""DuckDB reference queries that the tests compare with the Spark feature jobs."""

from starmill.functions.sql import (
    GENRE_LABELS,
    GENRE_LIST,
    RELEASE_YEAR,
    CLEAN_RATING,
    utc_date,
    seconds_to_days,
)
from starmill.schemas import GENRE_FLAGS, GENRES, MOVIE, USER, Entity

FEED_EVENTS = "(SELECT DISTINCT * FROM rating_feed)"
HISTORY_AND_FEED = f"(FROM ratings UNION ALL BY NAME FROM {FEED_EVENTS})"
_GENRE_FLAGS_SQL = ", ".join(
    f"CAST(coalesce(list_contains(string_split(genres, '|'), '{label}'), false) AS BIGINT) {flag}"
    for label, flag in zip(GENRES, GENRE_FLAGS)
)


def _rating_statistics_sql(entity: Entity) -> str:
    return (
        f"avg({CLEAN_RATING}) AS {entity.mean_column}, coalesce(stddev_samp({CLEAN_RATING}), 0) AS rating_std,"
        f" count({CLEAN_RATING}) AS total_ratings"
    )


def user_features_sql(ratings: str) -> str:
    """Build the user feature query for the given ratings relation."""
    return f"""
SELECT user_id, {_rating_statistics_sql(USER)},
       {seconds_to_days(f"(SELECT max(ts) FROM {ratings}) - max(ts)")} AS days_since_last_rating,
       {seconds_to_days("max(ts) - min(ts)")} AS activity_span_days
FROM {ratings} WHERE user_id IS NOT NULL GROUP BY user_id
"""


def movie_features_sql(ratings: str, movies: str, extra_columns: str = "") -> str:
    """Build the movie feature query for the given ratings and movies relations."""
    return f"""
SELECT s.*, title, {RELEASE_YEAR} AS release_year, {_GENRE_FLAGS_SQL}, {extra_columns}
FROM (SELECT movie_id, {_rating_statistics_sql(MOVIE)}
      FROM {ratings} WHERE movie_id IS NOT NULL GROUP BY movie_id) s
LEFT JOIN {movies} USING (movie_id)
"""


def _point_in_time_features_sql(entity: Entity) -> str:
    key = entity.id_column
    return f"""
WITH changes AS (
    SELECT {key}, received_ts, count({CLEAN_RATING}) AS n, sum({CLEAN_RATING}) AS total, max(ts) AS last_ts
    FROM {HISTORY_AND_FEED} GROUP BY ALL)
SELECT request_id, q.{key}, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_ratings,
       sum(total) / sum(n) AS {entity.mean_column},
       {seconds_to_days("q.ts - max(last_ts)")} AS days_since_last_rating
FROM feature_requests q
LEFT JOIN changes c ON c.{key} = q.{key} AND coalesce(c.received_ts, -9223372036854775807) < q.ts
GROUP BY request_id, q.{key}, q.ts
"""


USER_FEATURES = user_features_sql("ratings")
MOVIE_FEATURES = movie_features_sql("ratings", "movies")
USER_FEATURES_AT_REQUEST = _point_in_time_features_sql(USER)
MOVIE_FEATURES_AT_REQUEST = _point_in_time_features_sql(MOVIE)

USER_RATING_STATS = f"""
SELECT user_id, {_rating_statistics_sql(USER)}, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
"""

MOVIE_RATING_STATS = f"""
SELECT movie_id, {_rating_statistics_sql(MOVIE)} FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

CATALOG_FEATURES = f"""
SELECT movie_id, {RELEASE_YEAR} AS release_year,
       [CAST(list_contains(labels, g) AS BIGINT) FOR g IN {GENRE_LIST}] AS genre_vector
FROM (SELECT *, {GENRE_LABELS} AS labels FROM movies)
"""

EXPLODE_GENRES = """
SELECT movie_id, generate_subscripts(string_split(genres, '|'), 1) AS pos,
       unnest(string_split(genres, '|')) AS genre
FROM movies
UNION ALL
SELECT movie_id, 0, NULL FROM movies WHERE genres IS NULL
"""

RATINGS_WITH_GENRES = f"""
SELECT user_id, movie_id, {CLEAN_RATING} AS rating, ts, genres
FROM ratings LEFT JOIN movies USING (movie_id)
"""

CATALOG_UPSERT = """
WITH winners AS (
    FROM movie_edits WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY ts DESC, edit_id DESC) = 1)
SELECT movie_id, title, genres,
       if(movie_id IN (SELECT movie_id FROM movies), 'replaced', 'inserted') AS action, edit_id
FROM winners
UNION ALL
SELECT movie_id, title, genres, 'kept', NULL FROM movies ANTI JOIN winners USING (movie_id)
"""

INCREMENTAL_USER_FEATURES = f"""
SELECT * FROM ({user_features_sql(HISTORY_AND_FEED)})
LEFT JOIN (SELECT user_id, max({utc_date("received_ts")}) AS last_batch
           FROM rating_feed GROUP BY user_id) USING (user_id)
"""

INCREMENTAL_MOVIE_FEATURES = f"""
SELECT movie_id, if(movie_id IN (SELECT movie_id FROM ratings), 'updated', 'inserted') AS action,
       * EXCLUDE (movie_id)
FROM ({movie_features_sql(HISTORY_AND_FEED, f"({CATALOG_UPSERT})")})
WHERE movie_id IN (SELECT movie_id FROM rating_feed UNION SELECT movie_id FROM movie_edits)
"""

USER_FEATURES_BACKFILL = f"""
WITH snapshots AS (
    SELECT year({utc_date("ts")}) AS snapshot_year, max(ts) AS now
    FROM ratings WHERE ts IS NOT NULL GROUP BY 1)
SELECT snapshot_year, user_id, {_rating_statistics_sql(USER)},
       {seconds_to_days("now - max(ts)")} AS days_since_last_rating,
       {seconds_to_days("max(ts) - min(ts)")} AS activity_span_days
FROM ratings JOIN snapshots ON ts <= now
WHERE user_id IS NOT NULL GROUP BY snapshot_year, now, user_id
"""

MOVIE_ROLLING_FEATURES = f"""
SELECT DISTINCT ON (movie_id, rating_day) movie_id, rating_day,
       count(*) OVER (PARTITION BY movie_id, rating_day) AS n_day,
       count(*) OVER recent AS n_30d, avg(rating) OVER recent AS avg_30d,
       count(*) OVER so_far AS total_ratings, avg(rating) OVER so_far AS avg_rating_received
FROM (SELECT *, {utc_date("ts")} AS rating_day FROM ratings
      WHERE movie_id IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating))
WINDOW so_far AS (PARTITION BY movie_id ORDER BY rating_day),
       recent AS (PARTITION BY movie_id ORDER BY rating_day RANGE INTERVAL 29 DAYS PRECEDING)
"""

LATEST_RATINGS = """
SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS times_rated
FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND NOT isnan(rating)
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1
"""

RATINGS_AGAINST_FEATURES = """
SELECT *, avg(rating) OVER u AS avg_rating_given, avg(rating) OVER m AS avg_rating_received,
       if(min(rating) OVER u = max(rating) OVER u, 0,
          (rating - avg_rating_given) / stddev_samp(rating) OVER u) AS user_z,
       if(min(rating) OVER m = max(rating) OVER m, 0,
          (rating - avg_rating_received) / stddev_samp(rating) OVER m) AS movie_z
FROM ratings WHERE NOT isnan(rating)
WINDOW u AS (PARTITION BY user_id), m AS (PARTITION BY movie_id)
QUALIFY user_id IS NOT NULL AND movie_id IS NOT NULL
"""

USER_GENRE_PROFILE = f"""
WITH used AS (
    SELECT *, count(*) OVER u AS n_all, avg(rating) OVER u AS mean_all
    FROM ratings WHERE user_id IS NOT NULL AND NOT isnan(rating)
    WINDOW u AS (PARTITION BY user_id))
SELECT user_id, genre, count(*) AS n, avg(rating) AS avg_rating,
       count(*) / max(n_all) AS rating_share, avg(rating) - max(mean_all) AS lift
FROM used JOIN (SELECT movie_id, unnest({GENRE_LABELS}) AS genre FROM movies) USING (movie_id)
GROUP BY user_id, genre
"""


def sessions_sql(events: str) -> str:
    """Build a query that sessionizes rating events with a 30-minute inactivity gap."""
    return f"""
WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap
    FROM {events} WHERE user_id IS NOT NULL AND ts IS NOT NULL),
cut AS (
    SELECT *, sum(if(gap > 1800, 1, 0)) OVER (PARTITION BY user_id ORDER BY ts) AS session_number
    FROM gaps)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_events,
       avg({CLEAN_RATING}) AS avg_rating, max(gap) FILTER (gap > 1800) AS break_seconds
FROM cut GROUP BY user_id, session_number
"""


USER_SESSION_FEATURES = f"""
SELECT user_id, count(*) AS n_sessions, avg(n_events) AS avg_session_rows,
       max(n_events) AS max_session_rows, max(last_ts - first_ts) AS longest_session_seconds,
       max(break_seconds) AS longest_break_seconds
FROM ({sessions_sql("ratings")}) GROUP BY user_id
"""

MOVIE_TOP_TAGS = """
WITH usage AS (
    SELECT movie_id, lower(trim(tag, ' ')) AS tag, count(DISTINCT user_id) AS n_users
    FROM tags WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND trim(tag, ' ') <> ''
    GROUP BY 1, 2)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY n_users DESC, tag) AS pos,
       tag, n_users,
       n_users * ln((SELECT count(DISTINCT movie_id) FROM usage)
                    / count(*) OVER (PARTITION BY tag)) AS weight
FROM usage QUALIFY pos <= 5
"""
