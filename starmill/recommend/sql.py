"""Brute-force DuckDB reference queries, used by the tests to verify the recommender jobs."""

from starmill.functions.sql import GENRE_LABELS

_LABELS = f"""(
SELECT movie_id, len({GENRE_LABELS}) AS n_labels, unnest({GENRE_LABELS}) AS genre FROM movies)
"""


def _interactions_sql(condition: str = "true") -> str:
    return f"""
used AS (FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND {condition}),
seen AS (SELECT DISTINCT user_id, movie_id FROM used),
likes AS (SELECT DISTINCT user_id, movie_id FROM used WHERE rating BETWEEN 4 AND 5),
audience AS (SELECT movie_id, count(*) AS fans FROM likes GROUP BY 1),
co_likes AS (
    SELECT a.movie_id, b.movie_id AS other_id, count(*) AS common_fans
    FROM likes a JOIN likes b USING (user_id) WHERE a.movie_id <> b.movie_id
    GROUP BY ALL HAVING count(*) >= 2)
"""


def _popular_unseen_sql(users: str, candidates: str) -> str:
    return f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY fans DESC, movie_id) AS pos,
       movie_id, fans
FROM (SELECT DISTINCT user_id FROM {users}) JOIN {candidates} ON true
ANTI JOIN seen USING (user_id, movie_id) QUALIFY pos <= 10
"""


SIMILAR_MOVIES_BY_AUDIENCE = f"""
WITH {_interactions_sql()},
scored AS (
    SELECT co_likes.*, common_fans / sqrt(a.fans * b.fans) AS similarity
    FROM co_likes JOIN audience a USING (movie_id) JOIN audience b ON b.movie_id = other_id)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, other_id) pos,
       other_id, common_fans, similarity
FROM scored QUALIFY pos <= 10
"""

SIMILAR_MOVIES_BY_GENRES = f"""
WITH scored AS (
    SELECT a.movie_id, b.movie_id AS other_id,
           count(*) / (max(a.n_labels + b.n_labels) - count(*)) AS similarity
    FROM {_LABELS} a JOIN {_LABELS} b USING (genre) WHERE a.movie_id <> b.movie_id GROUP BY 1, 2),
popularity AS (SELECT movie_id AS other_id, count(*) AS n FROM ratings GROUP BY 1)
SELECT movie_id,
       row_number() OVER (
           PARTITION BY movie_id ORDER BY similarity DESC, n DESC NULLS LAST, other_id) AS pos,
       other_id, similarity
FROM scored LEFT JOIN popularity USING (other_id) QUALIFY pos <= 10
"""

ALL_SIMILAR_USER_PAIRS = f"""
WITH {_interactions_sql()},
sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM seen QUALIFY n >= 10)
SELECT a.user_id, b.user_id AS other_id, count(*) AS common_movies,
       count(*) / (max(a.n + b.n) - count(*)) AS similarity
FROM sized a JOIN sized b USING (movie_id) WHERE a.user_id < b.user_id
GROUP BY 1, 2 HAVING similarity >= 0.5
"""

RECOMMEND_POPULAR_UNSEEN = f"""
WITH {_interactions_sql()}
{_popular_unseen_sql("seen", "(FROM audience SEMI JOIN movies USING (movie_id))")}
"""

RECOMMEND_BY_GENRE_TASTE = f"""
WITH {_interactions_sql()},
tastes AS (
    SELECT user_id, genre, count(*) AS weight,
           sum(count(*) * count(*)) OVER (PARTITION BY user_id) AS squared_norm
    FROM likes JOIN {_LABELS} USING (movie_id) GROUP BY 1, 2),
scored AS (
    SELECT user_id, movie_id, sum(weight) / sqrt(max(squared_norm * n_labels)) AS score
    FROM tastes JOIN {_LABELS} USING (genre) GROUP BY 1, 2)
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY round(score, 9) DESC, fans DESC NULLS LAST, movie_id) pos,
       movie_id, score
FROM scored ANTI JOIN seen USING (user_id, movie_id) LEFT JOIN audience USING (movie_id)
QUALIFY pos <= 10
"""

RECOMMEND_BY_CO_LIKES = f"""
WITH {_interactions_sql()},
neighbours AS (
    FROM co_likes
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY common_fans DESC, other_id) <= 20),
scored AS (
    SELECT user_id, other_id AS movie_id, sum(common_fans)::BIGINT AS score
    FROM likes JOIN neighbours USING (movie_id) GROUP BY 1, 2)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS pos,
       movie_id, score
FROM scored ANTI JOIN seen USING (user_id, movie_id) QUALIFY pos <= 10
"""

EVALUATE_POPULAR_RANKING = f"""
WITH {_interactions_sql("ts < 1704067200")},
relevant AS (
    SELECT DISTINCT user_id, movie_id FROM ratings ANTI JOIN seen USING (user_id, movie_id)
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
      AND ts >= 1704067200 AND rating BETWEEN 4 AND 5),
judged AS (
    SELECT user_id, pos, row_number() OVER (PARTITION BY user_id) AS ideal_pos
    FROM relevant
    LEFT JOIN ({_popular_unseen_sql("relevant", "audience")}) USING (user_id, movie_id))
SELECT user_id, count(*) AS n_relevant, count(pos) AS hits, count(pos) / count(*) AS recall,
       coalesce(sum(1 / log2(pos + 1)), 0)
           / sum(1 / log2(ideal_pos + 1)) FILTER (ideal_pos <= 10) AS ndcg
FROM judged GROUP BY user_id
"""
