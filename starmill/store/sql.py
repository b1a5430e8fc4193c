"""DuckDB reference queries that the tests compare with the Spark feature store jobs."""

from starmill.features.sql import (
    FEED_EVENTS,
    HISTORY_AND_FEED,
    MOVIE_FEATURES,
    USER_FEATURES,
    movie_features_sql,
    user_features_sql,
)
from starmill.functions.sql import payload_fields, utc_date
from starmill.schemas import GENRE_FLAGS, MOVIE, USER, Entity


def _save_sql(entity: Entity, features_sql: str) -> str:
    return f"""
WITH fresh AS (SELECT '{entity.name}:' || {entity.id_column} AS store_key, * FROM ({features_sql}))
SELECT store_key,
       CASE WHEN fresh.store_key IS NULL THEN 'kept'
            WHEN payload IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
       {", ".join(entity.columns)},
       CASE WHEN fresh.store_key IS NULL THEN payload END AS kept_payload
FROM fresh FULL JOIN online_store USING (store_key)
"""


def _lookup_sql(entity: Entity) -> str:
    return f"""
SELECT request_id, {entity.id_column}, store_key IS NOT NULL AS found, {", ".join(entity.features)}
FROM feature_requests
LEFT JOIN (SELECT store_key, {payload_fields(entity.features)} FROM online_store)
       ON store_key = '{entity.name}:' || {entity.id_column}
"""


def _union_features_sql(users_sql: str, movies_sql: str) -> str:
    return f"""
SELECT 'user' AS entity, user_id AS entity_id, avg_rating_given AS avg_rating, rating_std,
       total_ratings, days_since_last_rating, activity_span_days
FROM ({users_sql})
UNION ALL BY NAME
SELECT 'movie' AS entity, movie_id AS entity_id, avg_rating_received AS avg_rating, rating_std,
       total_ratings, title, release_year, concat({", ".join(GENRE_FLAGS)}) AS genre_flags
FROM ({movies_sql})
"""


def store_after_publishing(users_sql: str, movies_sql: str) -> str:
    """Build the query for the store dump after upserting user and movie features into it."""
    return f"""
WITH fresh AS (
    SELECT entity || ':' || entity_id AS store_key, true AS refreshed, * EXCLUDE (entity, entity_id)
    FROM ({_union_features_sql(users_sql, movies_sql)}))
FROM fresh
UNION ALL BY NAME
SELECT store_key, false AS refreshed, payload AS kept_payload
FROM online_store ANTI JOIN fresh USING (store_key)
"""


EXPORT_OFFLINE_SNAPSHOTS = _union_features_sql(
    user_features_sql(HISTORY_AND_FEED), movie_features_sql(HISTORY_AND_FEED, "movies")
)
SAVE_USER_FEATURES = _save_sql(USER, USER_FEATURES)
SAVE_MOVIE_FEATURES = _save_sql(MOVIE, MOVIE_FEATURES)
LOOKUP_USER_FEATURES = _lookup_sql(USER)
LOOKUP_MOVIE_FEATURES = _lookup_sql(MOVIE)
OFFLINE_LOAD_USERS = user_features_sql(FEED_EVENTS)
OFFLINE_LOAD_MOVIES = f"SELECT movie_id, COLUMNS('^genre_') FROM ({MOVIE_FEATURES})"

ERASE_IDLE_USERS = f"""
WITH idle AS (SELECT user_id FROM ({USER_FEATURES}) WHERE days_since_last_rating >= 1825),
remaining AS (FROM ratings ANTI JOIN idle USING (user_id)),
removed AS (
    SELECT unnest(['user:' || user_id, 'movie:' || movie_id]) AS store_key, is_rating
    FROM (SELECT user_id, movie_id, true AS is_rating FROM ratings
          UNION ALL SELECT user_id, movie_id, false FROM tags)
    SEMI JOIN idle USING (user_id)),
losses AS (
    SELECT entity, entity_id, count(*) FILTER (is_rating) AS removed_ratings,
           count(*) FILTER (NOT is_rating) AS removed_tags
    FROM ({_union_features_sql(USER_FEATURES, MOVIE_FEATURES)})
    LEFT JOIN removed ON store_key = entity || ':' || entity_id
    GROUP BY ALL),
rebuilt AS (
    {_union_features_sql(user_features_sql("remaining"), movie_features_sql("remaining", "movies"))})
SELECT entity || ':' || entity_id AS store_key,
       CASE WHEN total_ratings IS NULL THEN 'deleted'
            WHEN removed_ratings > 0 THEN 'replaced' ELSE 'kept' END AS action,
       removed_ratings, removed_tags, avg_rating, rating_std, total_ratings
FROM losses LEFT JOIN rebuilt USING (entity, entity_id)
"""

LOOKUP_HIT_RATES = f"""
SELECT {utc_date("ts")} AS request_day, entity, count(*) AS lookups, count(store_key) AS hits,
       count(*) - count(id) AS null_ids,
       count(DISTINCT id) FILTER (store_key IS NULL) AS missed_ids,
       count(store_key) / count(*) AS hit_rate
FROM (SELECT ts, 'user' AS entity, user_id AS id FROM feature_requests
      UNION ALL SELECT ts, 'movie', movie_id FROM feature_requests)
LEFT JOIN online_store ON store_key = entity || ':' || id
GROUP BY 1, 2
"""
