"""DuckDB reference queries for the quality reports, used by the tests to verify the Spark jobs."""

from starmill.features.sql import MOVIE_FEATURES, USER_FEATURES
from starmill.functions.sql import CLEAN_RATING, payload_fields, utc_date
from starmill.schemas import GENRE_FLAGS, MOVIE, USER, Entity


def _check_report_sql(
    relation: str, violations: dict[str, str], leading: str = "", extra: str = ""
) -> str:
    checks_sql = " UNION ALL ".join(
        f"SELECT {leading} '{name}' AS check_name, {extra}"
        f" coalesce({count_expr}, 0)::BIGINT AS violations FROM checked"
        for name, count_expr in violations.items()
    )
    return f"(WITH checked AS ({relation}) SELECT *, violations = 0 AS passed FROM ({checks_sql}))"


def _violation_count_sql(condition: str) -> str:
    return f"count(*) FILTER (({condition}) IS NOT TRUE)"


def _missing_count_sql(entity: Entity) -> str:
    return " + ".join(
        _violation_count_sql(
            f"NOT isnan({name})" if dtype == "double" else f"{name} IS NOT NULL"
        )
        for name, dtype in entity.columns.items()
    )


def _stored_records_sql(entity: Entity) -> str:
    return f"""
SELECT store_key, {payload_fields(entity.columns)}
FROM online_store WHERE starts_with(store_key, '{entity.name}:')
"""


def _unpivot_sql(relation: str, columns) -> str:
    values = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"SELECT unnest({list(columns)}) AS feature, unnest([{values}]) AS x FROM ({relation})"


def _feature_summary_sql(entity: Entity, features_sql: str, columns: list[str]) -> str:
    return f"""
SELECT '{entity.name}' AS entity, feature, count(x) AS n_values,
       count(c.feature) - count(x) AS n_nulls, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, median(x) AS median_value, max(x) AS max_value
FROM (SELECT unnest({columns}) AS feature) LEFT JOIN ({_unpivot_sql(features_sql, columns)}) c USING (feature)
GROUP BY ALL
"""


_SINGLE_RATING_STD_VIOLATIONS = (
    "count(*) FILTER (total_ratings = 1 AND rating_std IS DISTINCT FROM 0)"
)
_GENRE_FLAG_VIOLATIONS = " + ".join(
    _violation_count_sql(f"{flag} IN (0, 1)") for flag in GENRE_FLAGS
)
_USER_RULES = {
    "no_nulls": _missing_count_sql(USER),
    "mean_in_range": _violation_count_sql("avg_rating_given BETWEEN 0.5 AND 5"),
    "single_rating_std_zero": _SINGLE_RATING_STD_VIOLATIONS,
    "recency_non_negative": _violation_count_sql("days_since_last_rating >= 0"),
}

VALIDATE_FEATURE_TABLES = (
    _check_report_sql(
        USER_FEATURES,
        {
            "row_per_entity": "abs(count(*) - (SELECT count(DISTINCT user_id) FROM ratings))",
            **_USER_RULES,
        },
        leading="'user' AS entity,",
    )
    + " UNION ALL "
    + _check_report_sql(
        f"""FROM ({MOVIE_FEATURES}) LEFT JOIN (
            SELECT movie_id, avg({CLEAN_RATING}) AS source_mean FROM ratings GROUP BY 1)
            USING (movie_id)""",
        {
            "row_per_entity": "abs(count(*) - (SELECT count(DISTINCT movie_id) FROM ratings))",
            "no_nulls": _missing_count_sql(MOVIE),
            "flags_binary": _GENRE_FLAG_VIOLATIONS,
            "year_found": _violation_count_sql("release_year <> 0"),
            "mean_matches_source": _violation_count_sql(
                "abs(avg_rating_received - source_mean) < 0.001"
            ),
        },
        leading="'movie' AS entity,",
    )
)

CHECK_STORED_FEATURES = (
    _check_report_sql(
        _stored_records_sql(USER), _USER_RULES, leading="'user' AS entity,"
    )
    + " UNION ALL "
    + _check_report_sql(
        _stored_records_sql(MOVIE),
        {
            "no_nulls": _missing_count_sql(MOVIE),
            "mean_in_range": _violation_count_sql(
                "avg_rating_received BETWEEN 0.5 AND 5"
            ),
            "single_rating_std_zero": _SINGLE_RATING_STD_VIOLATIONS,
            "flags_binary": _GENRE_FLAG_VIOLATIONS,
        },
        leading="'movie' AS entity,",
    )
)

CHECK_RAW_RATINGS = "FROM " + _check_report_sql(
    f"""SELECT user_id, r.movie_id, {CLEAN_RATING} AS rating, ts, m.movie_id IS NOT NULL AS listed
        FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id""",
    {
        "user_present": _violation_count_sql("user_id IS NOT NULL"),
        "movie_present": _violation_count_sql("movie_id IS NOT NULL"),
        "rating_present": _violation_count_sql("rating IS NOT NULL"),
        "ts_present": _violation_count_sql("ts IS NOT NULL"),
        "rating_in_range": "count(*) FILTER (rating NOT BETWEEN 0.5 AND 5)",
        "rating_allowed": "count(*) FILTER (rating * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10))",
        "movie_in_catalog": "count(movie_id) FILTER (NOT listed)",
        "no_repeats": "count(*) - count(DISTINCT (user_id, movie_id, rating, ts))",
    },
    extra="count(*) AS rows_checked,",
)

CATALOG_COVERAGE = """
SELECT movie_id, movie_id IN (SELECT movie_id FROM movies) AS in_catalog,
       (SELECT count(*) FROM ratings WHERE movie_id = ids.movie_id) AS rating_rows,
       (SELECT count(*) FROM tags WHERE movie_id = ids.movie_id) AS tag_rows
FROM (SELECT movie_id FROM movies UNION SELECT movie_id FROM ratings
      UNION SELECT movie_id FROM tags) ids
WHERE movie_id IS NOT NULL
"""

RATING_BURSTS = f"""
WITH votes AS (
    SELECT movie_id, {utc_date("ts")} AS rating_day, user_id, avg(rating) AS rating FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
      AND rating BETWEEN 0.5 AND 5
    GROUP BY ALL),
busy AS (
    SELECT movie_id, rating_day, count(*) AS raters, avg(rating) AS avg_rating
    FROM votes GROUP BY ALL HAVING raters >= 3),
compared AS (
    SELECT busy.*, 1 + count(*) FILTER (votes.rating_day >= busy.rating_day - 30) AS recent,
           avg(votes.rating) AS earlier_mean, min(votes.rating_day) AS first_day
    FROM busy
    LEFT JOIN votes ON votes.movie_id = busy.movie_id AND votes.rating_day < busy.rating_day
    GROUP BY ALL)
SELECT movie_id, rating_day, raters, recent / 30 AS usual_raters, avg_rating,
       avg_rating - earlier_mean AS rating_shift
FROM (SELECT *, recent - 1 AS others, (raters + others) / 31 AS expected FROM compared)
WHERE raters * 30 >= 5 * recent AND first_day <= rating_day - 30
  AND raters * ln(raters / expected) + others * ln(greatest(others, 1) / (30 * expected)) > ln(1e6)
"""

CHECK_AGAINST_SOURCE = f"""
WITH rated AS (
    SELECT 'user:' || user_id AS store_key, avg({CLEAN_RATING}) AS source_mean
    FROM ratings WHERE user_id IS NOT NULL GROUP BY 1
    UNION ALL
    SELECT 'movie:' || movie_id, avg({CLEAN_RATING}) FROM ratings WHERE movie_id IS NOT NULL GROUP BY 1),
served AS (
    SELECT store_key, avg_rating_given AS stored_mean FROM ({_stored_records_sql(USER)})
    UNION ALL SELECT store_key, avg_rating_received FROM ({_stored_records_sql(MOVIE)}))
SELECT store_key, source_mean, stored_mean,
       CASE WHEN served.store_key IS NULL THEN 'missing' WHEN rated.store_key IS NULL THEN 'orphan'
            WHEN abs(stored_mean - source_mean) < 0.001 THEN 'match' ELSE 'differs' END AS status
FROM rated FULL JOIN served USING (store_key)
"""

LOOKUP_STALENESS = f"""
SELECT {utc_date("ts")} AS request_day, entity, count(*) AS lookups,
       count(*) FILTER (status = 'differs') AS stale,
       count(*) FILTER (status = 'missing') AS missing,
       avg(abs(stored_mean - source_mean)) AS mean_error
FROM (SELECT ts, 'user' AS entity, 'user:' || user_id AS store_key FROM feature_requests
      UNION ALL SELECT ts, 'movie', 'movie:' || movie_id FROM feature_requests)
LEFT JOIN ({CHECK_AGAINST_SOURCE}) USING (store_key)
GROUP BY 1, 2
"""

FEATURE_SUMMARY = (
    _feature_summary_sql(USER, USER_FEATURES, list(USER.features))
    + " UNION ALL "
    + _feature_summary_sql(
        MOVIE,
        MOVIE_FEATURES,
        ["avg_rating_received", "rating_std", "total_ratings", "release_year"],
    )
)

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT *, true AS is_stored FROM ({_unpivot_sql(_stored_records_sql(USER), USER.features)}) WHERE x IS NOT NULL
    UNION ALL SELECT *, false FROM ({_unpivot_sql(USER_FEATURES, USER.features)}) WHERE x IS NOT NULL),
shares AS (
    SELECT *, sum(is_stored::INT) OVER upto / nullif(sum(is_stored::INT) OVER whole, 0)
              - sum(1 - is_stored::INT) OVER upto / nullif(sum(1 - is_stored::INT) OVER whole, 0)
              AS gap
    FROM cells
    WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY round(x, 6)))
SELECT feature, count(x) FILTER (is_stored) AS n_stored, count(x) FILTER (NOT is_stored) AS n_fresh,
       avg(x) FILTER (is_stored) AS mean_stored, avg(x) FILTER (NOT is_stored) AS mean_fresh,
       max(abs(gap)) AS ks_distance
FROM (SELECT unnest({list(USER.features)}) AS feature) LEFT JOIN shares USING (feature)
GROUP BY feature
"""
