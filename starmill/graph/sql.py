"""Unrolled DuckDB reference queries for testing the fixed-iteration graph jobs."""


def _bias_iteration_sql(i: int) -> str:
    return f"""
movies_{i} AS MATERIALIZED (
    SELECT movie_id, count(*) AS n, sum(rating - global_mean - bias) / (count(*) + 10) AS bias
    FROM used JOIN users_{i - 1} USING (user_id) GROUP BY movie_id),
users_{i} AS MATERIALIZED (
    SELECT user_id, count(*) AS n, sum(rating - global_mean - bias) / (count(*) + 15) AS bias
    FROM used JOIN movies_{i} USING (movie_id) GROUP BY user_id)
"""


def _pagerank_iteration_sql(i: int) -> str:
    return f"""
scores_{i} AS MATERIALIZED (
    SELECT neighbour AS node, count(*) AS degree,
           0.15::DOUBLE / (SELECT count(*) FROM scores_0) + 0.85 * sum(score / degree) AS score
    FROM arcs JOIN scores_{i - 1} USING (node) GROUP BY neighbour)
"""


RATING_BIASES = f"""
WITH used AS MATERIALIZED (
    SELECT *, avg(rating) OVER () AS global_mean FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5),
users_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS bias FROM used),
{",".join(_bias_iteration_sql(i) for i in range(1, 11))}
SELECT *, (SELECT avg(rating) FROM used) AS global_mean
FROM (SELECT 'user' AS entity, user_id AS entity_id, n, bias FROM users_10
      UNION ALL SELECT 'movie', * FROM movies_10)
"""

MOVIE_WALK_SCORES = f"""
WITH likes AS (
    SELECT DISTINCT 'u' || user_id AS fan, 'm' || movie_id AS movie FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 4 AND 5),
arcs AS MATERIALIZED (
    SELECT fan AS node, movie AS neighbour FROM likes UNION ALL SELECT movie, fan FROM likes),
scores_0 AS MATERIALIZED (
    SELECT node, count(*) AS degree, 1 / count(*) OVER () AS score FROM arcs GROUP BY node),
{",".join(_pagerank_iteration_sql(i) for i in range(1, 21))}
SELECT TRY_CAST(node[2:] AS BIGINT) AS movie_id, degree AS fans, score
FROM scores_20 WHERE node LIKE 'm%'
"""
