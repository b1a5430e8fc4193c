"""DuckDB reference queries for the end-to-end jobs, used by tests to verify the Spark results."""

from starmill.features.sql import (
    MOVIE_FEATURES,
    USER_FEATURES,
    movie_features_sql,
    user_features_sql,
)
from starmill.functions.sql import payload_field
from starmill.sources.sql import ACCEPTED_MOVIES, ACCEPTED_RATINGS, ACCEPTED_TAGS
from starmill.store.sql import store_after_publishing

_EXPORTED_USERS = user_features_sql(ACCEPTED_RATINGS)
_EXPORTED_MOVIES = movie_features_sql(ACCEPTED_RATINGS, ACCEPTED_MOVIES, "record_id")

_LATEST_MOVIE_LISTINGS = f"""
FROM ({_EXPORTED_MOVIES})
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY record_id DESC) = 1
"""

MATERIALIZE_FEATURES = store_after_publishing(_EXPORTED_USERS, _LATEST_MOVIE_LISTINGS)

MATERIALIZE_RESTART = f"""
WITH fresh AS (
    SELECT 'user:' || user_id AS store_key, true AS is_user, total_ratings FROM ({USER_FEATURES})
    UNION ALL SELECT 'movie:' || movie_id, false, total_ratings FROM ({MOVIE_FEATURES})),
earlier AS (SELECT *, {payload_field("total_ratings", "bigint")} AS old_total FROM online_store)
SELECT store_key, payload IS NOT NULL OR is_user AS found_after_stop,
       if(is_user, total_ratings, old_total) AS total_after_stop,
       coalesce(total_ratings, old_total) AS total_after_restart
FROM fresh FULL JOIN earlier USING (store_key)
"""

USER_FEATURES_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY user_id) AS pos, * FROM ({_EXPORTED_USERS}) QUALIFY pos <= 20
"""

MOVIE_FEATURES_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY movie_id, record_id) AS pos, * EXCLUDE (record_id)
FROM ({_EXPORTED_MOVIES}) QUALIFY pos <= 20
"""

EXPLORATION_REPORT = f"""
WITH accepted AS {ACCEPTED_RATINGS},
activity AS (SELECT count(*) AS n FROM accepted WHERE user_id IS NOT NULL GROUP BY user_id),
popularity AS (SELECT count(*) AS n FROM accepted WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT 'ratings_rows' AS metric, count(*)::DOUBLE AS amount FROM accepted
UNION ALL SELECT 'movies_rows', count(*) FROM {ACCEPTED_MOVIES}
UNION ALL SELECT 'tags_rows', count(*) FROM {ACCEPTED_TAGS}
UNION ALL VALUES ('ratings_columns', 4), ('movies_columns', 3), ('tags_columns', 4)
UNION ALL SELECT 'user_activity_mean', avg(n) FROM activity
UNION ALL SELECT 'user_activity_median', median(n) FROM activity
UNION ALL SELECT 'user_activity_max', max(n) FROM activity
UNION ALL SELECT 'movie_popularity_mean', avg(n) FROM popularity
UNION ALL SELECT 'movies_rated_once', count(*) FROM popularity WHERE n = 1
"""
