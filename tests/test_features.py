"""Tests comparing user and movie features with hand-computed values."""

import math

import pytest
from pyspark.sql import functions as F

from starmill.features.history import build_point_in_time_features
from starmill.features.movies import build_movie_features
from starmill.features.users import build_user_features
from starmill.functions.catalog import (
    genre_labels,
    genre_mask,
    genre_vector,
    release_year,
)
from starmill.schemas import GENRE_FLAGS, GENRES, MOVIE, USER
from tests.support import BIG_ID, DAY, NAN, assert_rows_equal, table, collect_tuples

RATINGS = [
    (1, 10, 4.0, 0),
    (1, 10, 2.0, DAY - 1),
    (2, 11, 5.0, 0),
    (2, 12, None, DAY),
    (3, 99, 0.5, 2 * DAY + 1),
    (4, 13, NAN, 2 * DAY),
    (BIG_ID, None, 10.0, None),
    (None, 10, 3.0, 3 * DAY),
]
MOVIES = [
    (10, 'Big "Night", The (1999)', "Film-Noir|Sci-Fi|IMAX"),
    (11, "Remake (1950) (2001)", "Drama|Drama"),
    (12, "Serial (2006-2007)", "(no genres listed)"),
    (13, "1984", "action|Warfare| Comedy"),
    (14, "Never Rated (2010)", "Western"),
]


def encode_genre_flags(*names):
    return tuple(int(flag.removeprefix("genre_") in names) for flag in GENRE_FLAGS)


@pytest.fixture(scope="module")
def ratings(spark):
    return table(spark, "ratings", RATINGS)


def test_user_features(ratings):
    features = build_user_features(ratings)
    assert features.dtypes == list(USER.columns.items())
    assert_rows_equal(
        features,
        [
            (1, 3.0, math.sqrt(2), 2, 2, 0),
            (2, 5.0, 0.0, 1, 2, 1),
            (3, 0.5, 0.0, 1, 0, 0),
            (4, None, 0.0, 0, 1, 0),
            (BIG_ID, 10.0, 0.0, 1, None, None),
        ],
    )


@pytest.mark.parametrize("shift", [-10 * DAY - 1, 12_345, 2**40])
def test_user_features_are_invariant_to_time_shift_and_partitioning(ratings, shift):
    shifted = ratings.withColumn("ts", F.col("ts") + shift).repartition(5)
    assert_rows_equal(build_user_features(shifted), build_user_features(ratings))


def test_movie_features(spark, ratings):
    features = build_movie_features(ratings, table(spark, "movies", MOVIES))
    assert features.dtypes == list(MOVIE.columns.items())
    assert_rows_equal(
        features,
        [
            (
                10,
                3.0,
                1.0,
                3,
                MOVIES[0][1],
                1999,
                *encode_genre_flags("film_noir", "sci_fi", "imax"),
            ),
            (11, 5.0, 0.0, 1, MOVIES[1][1], 1950, *encode_genre_flags("drama")),
            (12, None, 0.0, 0, MOVIES[2][1], 0, *encode_genre_flags()),
            (13, None, 0.0, 0, "1984", 0, *encode_genre_flags()),
            (99, 0.5, 0.0, 1, None, 0, *encode_genre_flags()),
        ],
    )


def test_movie_features_keep_duplicate_catalog_ids_and_extra_columns(spark, ratings):
    movies = table(spark, "movies", [(10, "A (2000)", "War"), (10, "B (2001)", None)])
    features = build_movie_features(
        ratings, movies.withColumn("studio", F.lit("North"))
    )
    assert_rows_equal(
        features.filter("movie_id = 10").select(
            "total_ratings", "release_year", "studio"
        ),
        [(3, 2000, "North"), (3, 2001, "North")],
    )


@pytest.mark.parametrize(
    ("title", "year"),
    [
        (None, 0),
        ("", 0),
        ("(0042)", 42),
        ("(12345)", 0),
        ("( 1999 )", 0),
        ("(١٩٩٥) (2001)", 2001),
    ],
)
def test_release_year(spark, title, year):
    assert collect_tuples(spark.range(1).select(release_year(F.lit(title)))) == [
        (year,)
    ]


def test_genre_encodings_are_consistent(spark):
    genres = F.lit("IMAX||War|Action|War|Sci|Fi")
    encodings = spark.range(1).select(
        genre_labels(genres), genre_vector(genres), genre_mask(genres)
    )
    [(labels, vector, mask)] = collect_tuples(encodings)
    assert labels == ["Action", "War", "IMAX"]
    assert vector == [int(label in labels) for label in GENRES]
    assert mask == sum(flag << bit for bit, flag in enumerate(vector))


def test_point_in_time_features_exclude_events_at_or_after_request_time(spark):
    history = table(spark, "ratings", [(1, 5, 2.0, 0)])
    feed = table(spark, "rating_feed", [(1, 1, 5, 4.0, 3 * DAY, DAY)] * 2)
    requests = [
        (1, 1, 5, DAY),
        (2, 1, 5, DAY + 1),
        (3, None, 5, DAY + 1),
        (4, 9, 5, DAY + 1),
    ]
    assert_rows_equal(
        build_point_in_time_features(
            table(spark, "feature_requests", requests), history, feed, USER
        ),
        [
            (1, 1, 1, 2.0, 1),
            (2, 1, 2, 3.0, -2),
            (3, None, 0, None, None),
            (4, 9, 0, None, None),
        ],
    )
