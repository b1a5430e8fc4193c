"""Recommender tests on data distributions that their optimizations could mishandle."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from starmill.recommend import sql
from starmill.recommend.queries import (
    approx_similar_users,
)
from starmill.recommend.similar_users import similar_user_pairs
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    run_sql,
    table,
    collect_tuples,
    write_data_dir,
)


@pytest.mark.parametrize(("threshold", "min_movies"), [(0.5, 10), (0.25, 1), (0.8, 5)])
def test_similar_users_match_brute_force_jaccard(spark, threshold, min_movies):
    rng = random.Random(5)
    base_samples = [rng.sample(range(150), rng.randint(1, 70)) for _ in range(25)]
    movie_sets = [
        {movie for movie in base if rng.random() < keep_prob}
        | set(rng.sample(range(150), n_extra))
        for base in base_samples
        for keep_prob, n_extra in itertools.product((0.5, 0.7, 0.9, 1.0, 1.0), (0, 4))
    ]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(enumerate(movie_sets), 2)
        if min(len(x), len(y)) >= min_movies and len(x & y) / len(x | y) >= threshold
    ]
    rows = [
        (user, movie, None, None)
        for user, movies in enumerate(movie_sets)
        for movie in movies
    ]
    ratings = table(spark, "ratings", rows)
    assert_rows_equal(
        similar_user_pairs(ratings, threshold, min_movies, miss_rate=0), expected
    )

    approx_pairs = collect_tuples(similar_user_pairs(ratings, threshold, min_movies))
    assert len(set(approx_pairs)) == len(approx_pairs) >= 0.97 * len(expected)
    assert set(approx_pairs) <= set(expected)


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_approx_similar_users_has_high_recall_and_no_false_positives(
    spark, tmp_path, data
):
    data_dir = get_data_dir("sf0.001")
    if data == "odd":
        data_dir = write_data_dir(
            tmp_path, ratings=generate_edge_case_tables()["ratings"]
        )
    expected = set(collect_tuples(run_sql(data_dir, sql.ALL_SIMILAR_USER_PAIRS)))
    actual = collect_tuples(approx_similar_users(spark, data_dir))
    assert set(actual) <= expected and len(set(actual)) == len(actual) >= 0.97 * len(
        expected
    )


def test_movies_rated_by_all_users_do_not_cause_pair_explosion(spark):
    # Each user rates ten common movies and six others. Only pairs that share one of the six match.
    users = spark.range(60_000).select(F.col("id").alias("user_id"))
    user = F.col("user_id")
    unique_movies = [100_000 + 5 * user + i for i in range(5)]
    movies = F.array(*map(F.lit, range(10)), 10 + F.shiftright(user, 1), *unique_movies)
    expected = [(user_id, user_id + 1, 11, 11 / 21) for user_id in range(0, 60_000, 2)]
    ratings = users.withColumn("movie_id", F.explode(movies))
    assert_rows_equal(similar_user_pairs(ratings, miss_rate=0), expected)

    approx_pairs = set(
        collect_tuples(similar_user_pairs(ratings.filter(user < 10_000)))
    )
    assert approx_pairs <= set(expected) and len(approx_pairs) >= 0.97 * 5_000
