"""DuckDB reference queries for the exact profiles, used by tests to verify the Spark results."""

from starmill.functions.sql import GENRE_LABELS, RELEASE_YEAR, CLEAN_RATING, utc_date

MOVIE_GENRES = f"(SELECT movie_id, title, unnest({GENRE_LABELS}) AS genre FROM movies)"
ENTITY_ROW_COUNTS = """(
SELECT entity, entity_id, count(*) AS n
FROM (SELECT 'user' AS entity, user_id AS entity_id FROM ratings
      UNION ALL SELECT 'movie', movie_id FROM ratings)
WHERE entity_id IS NOT NULL GROUP BY ALL)
"""


def _histogram_sql(values_sql: str, bins: int) -> str:
    return f"""
WITH observed(x) AS ({values_sql}),
span AS (
    SELECT coalesce(min(x) - if(min(x) = max(x), 0.5, 0), 0)::DOUBLE AS lo,
           coalesce(max(x) + if(min(x) = max(x), 0.5, 0), 1)::DOUBLE AS hi,
           (hi - lo) / {bins} AS step
    FROM observed),
edges AS (
    SELECT bin, bin * step + lo AS bin_lo, if(bin = {bins - 1}, hi, (bin + 1) * step + lo) AS bin_hi
    FROM (SELECT unnest(range({bins})) AS bin, * FROM span))
SELECT bin, bin_lo, bin_hi, count(x) AS n
FROM edges LEFT JOIN observed ON x >= bin_lo AND (x < bin_hi OR bin = {bins - 1}) GROUP BY ALL
"""


def _count_summary_sql(counts_sql: str) -> str:
    return f"""
SELECT avg(n) AS mean_rows, median(n) AS median_rows, max(n) AS max_rows,
       count(*) FILTER (n = 1) AS ids_with_one_row
FROM ({counts_sql})
"""


def _preview_sql(table: str, order_by: str) -> str:
    return f"""
SELECT '{table}' AS table_name, row_number() OVER (ORDER BY {order_by}) AS pos, *
FROM {table} QUALIFY pos <= 5
"""


TABLE_SHAPE = """
SELECT 'ratings' AS table_name, count(*) AS n_rows, 4::BIGINT AS n_columns FROM ratings
UNION ALL SELECT 'movies', count(*), 3 FROM movies
UNION ALL SELECT 'tags', count(*), 4 FROM tags
"""

PREVIEW_ROWS = f"""
SELECT table_name, pos, user_id, movie_id, rating, tag, ts, title, genres
FROM ({_preview_sql("ratings", "user_id, movie_id, rating, ts")}
      UNION ALL BY NAME {_preview_sql("movies", "movie_id, title, genres")}
      UNION ALL BY NAME {_preview_sql("tags", "user_id, movie_id, tag, ts")})
"""

RATING_DISTRIBUTION = """
SELECT row_number() OVER (ORDER BY rating) AS pos, rating, count(*) AS n
FROM ratings WHERE NOT isnan(rating) GROUP BY rating
"""
RATING_HISTOGRAM = _histogram_sql(
    "SELECT rating FROM ratings WHERE isfinite(rating)", 10
)

USER_ACTIVITY = (
    "SELECT user_id, count(*) AS n FROM ratings WHERE user_id IS NOT NULL GROUP BY 1"
)
USER_ACTIVITY_SUMMARY = _count_summary_sql(USER_ACTIVITY)
USER_ACTIVITY_HISTOGRAM = _histogram_sql(
    f"SELECT least(n, 500) FROM ({USER_ACTIVITY})", 50
)

MOVIE_POPULARITY = """
SELECT movie_id, count(*) AS n FROM ratings WHERE movie_id IS NOT NULL GROUP BY 1
"""
MOVIE_POPULARITY_SUMMARY = _count_summary_sql(MOVIE_POPULARITY)
MOVIE_POPULARITY_HISTOGRAM = _histogram_sql(
    f"SELECT least(n, 1000) FROM ({MOVIE_POPULARITY})", 50
)

GENRE_COUNTS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, genre) AS pos, genre, count(*) AS n
FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM movies) GROUP BY genre
"""

DISTINCT_ENTITIES = """
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT (user_id, movie_id))
           FILTER (user_id IS NOT NULL AND movie_id IS NOT NULL) AS n_pairs
FROM ratings
"""

FILTER_BY_ENTITY = f"""
SELECT 'user' AS entity, * REPLACE ({CLEAN_RATING} AS rating) FROM ratings WHERE user_id = 3
UNION ALL SELECT 'movie', * REPLACE ({CLEAN_RATING} AS rating) FROM ratings WHERE movie_id = 1
"""

GENRE_YEAR_TRENDS = f"""
WITH used AS (
    SELECT *, year({utc_date("ts")}) AS rating_year
    FROM ratings WHERE ts IS NOT NULL AND NOT isnan(rating)),
totals AS (
    SELECT genre, rating_year, count(*) AS n, count(DISTINCT user_id) AS n_users,
           avg(rating) AS avg_rating
    FROM used JOIN {MOVIE_GENRES} USING (movie_id) GROUP BY ALL)
SELECT t.*, t.n / (SELECT count(*) FROM used WHERE rating_year = t.rating_year) AS rating_share,
       t.n - earlier.n AS n_change
FROM totals t
LEFT JOIN totals earlier ON earlier.genre = t.genre AND earlier.rating_year = t.rating_year - 1
"""

GENRE_DECADE_TOTALS = f"""
WITH used AS (
    SELECT movie_id, rating, {GENRE_LABELS} AS labels, {RELEASE_YEAR} // 10 * 10 AS decade
    FROM ratings JOIN movies USING (movie_id) WHERE NOT isnan(rating)),
listed AS (
    SELECT *, unnest(if(len(labels) = 0, ['NONE'], labels)) AS genre FROM used
    UNION ALL SELECT *, 'ALL' FROM used)
SELECT genre, coalesce(decade, -1) AS release_decade, count(DISTINCT movie_id) AS n_movies,
       count(*) AS n, avg(rating) AS avg_rating
FROM listed GROUP BY genre, ROLLUP (decade)
"""

TOP_MOVIES_PER_GENRE = f"""
WITH used AS (FROM ratings WHERE movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5),
scored AS (
    SELECT movie_id, count(*) AS n,
           (sum(rating) + 10 * (SELECT avg(rating) FROM used)) / (count(*) + 10) AS score
    FROM used GROUP BY movie_id)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id) AS pos,
       movie_id, title, n, score
FROM scored JOIN {MOVIE_GENRES} USING (movie_id) QUALIFY pos <= 10
"""

COHORT_RETENTION = f"""
WITH used AS (
    SELECT user_id, date_trunc('month', {utc_date("ts")})::DATE AS active_month
    FROM ratings WHERE user_id IS NOT NULL AND ts IS NOT NULL),
members AS (
    SELECT user_id, min(active_month) AS cohort_month,
           count(*) OVER (PARTITION BY min(active_month)) AS cohort_users
    FROM used GROUP BY user_id)
SELECT cohort_month, date_diff('month', cohort_month, active_month) AS months_later,
       count(DISTINCT user_id) AS active_users, cohort_users,
       count(DISTINCT user_id) / cohort_users AS retention
FROM used JOIN members USING (user_id) GROUP BY cohort_month, months_later, cohort_users
"""

POPULARITY_DECILES = f"""
WITH placed AS (
    SELECT *, (row_number() OVER (PARTITION BY entity ORDER BY n DESC) - 1) * 10
              // count(*) OVER (PARTITION BY entity) + 1 AS decile
    FROM {ENTITY_ROW_COUNTS})
SELECT entity, decile, count(*) AS n_ids, sum(n)::BIGINT AS n_rows, min(n) AS min_rows,
       max(n) AS max_rows,
       sum(sum(n)) OVER (PARTITION BY entity ORDER BY decile)
           / sum(sum(n)) OVER (PARTITION BY entity) AS cumulative_share
FROM placed GROUP BY entity, decile
"""
