"""Tests that compare reports on small datasets with hand-calculated results."""

import random
from datetime import date
from math import log, sqrt

import pytest

from starmill import registry
from tests.support import DAY, NAN, assert_rows_equal, write_data_dir

JOBS = registry.jobs()
YEAR = 365 * DAY
JANUARY = date(1970, 1, 1)

SAMPLE_TABLES = {
    "ratings": [
        (1, 10, 2.0, 0),
        (1, 11, 3.0, 1_800),
        (1, 10, 4.0, 31 * DAY),
        (2, 10, 3.0, 2 * DAY),
        (2, 12, 5.0, YEAR),
        (None, 99, NAN, None),
        (None, 99, NAN, None),
    ],
    "movies": [
        (10, "Ten (1994)", "War|Drama"),
        (11, "Eleven (2001)", "War"),
        (12, "Twelve", None),
    ],
    "tags": [
        (1, 10, " Slow", 0),
        (1, 10, "slow", 1),
        (2, 10, "SLOW", 2),
        (1, 10, "b", 3),
    ]
    + [(1, 11, "b", 4), (2, 11, " ", 5), (None, 12, "c", 6)],
    "feature_requests": [(1, 1, 10, 0), (2, 1, 11, 1), (3, 7, 11, 2), (4, None, 10, 3)],
    "online_store": [
        (
            "user:1",
            '{"avg_rating_given": 3.5, "total_ratings": 3.0, "rating_std": "Infinity"}',
        ),
        ("movie:10", '{"avg_rating_received": 3.0}'),
    ],
}

# User 1 and movie 10 both have mean 3 and stddev 1. User 2 has mean 4 and stddev sqrt(2).
EXPECTED = {
    "user_features_backfill": [
        (1970, 1, 3.0, 1.0, 3, 0, 31),
        (1970, 2, 3.0, 0.0, 1, 29, 0),
        (1971, 1, 3.0, 1.0, 3, 334, 31),
        (1971, 2, 4.0, sqrt(2), 2, 0, 363),
    ],
    "movie_rolling_features": [
        (10, JANUARY, 1, 1, 2.0, 1, 2.0),
        (10, date(1970, 1, 3), 1, 2, 2.5, 2, 2.5),
        (10, date(1970, 2, 1), 1, 2, 3.5, 3, 3.0),
        (11, JANUARY, 1, 1, 3.0, 1, 3.0),
        (12, date(1971, 1, 1), 1, 1, 5.0, 1, 5.0),
    ],
    "latest_ratings": [
        (1, 10, 4.0, 31 * DAY, 2),
        (1, 11, 3.0, 1_800, 1),
        (2, 10, 3.0, 2 * DAY, 1),
        (2, 12, 5.0, YEAR, 1),
    ],
    "ratings_against_features": [
        (1, 10, 2.0, 0, 3.0, 3.0, -1.0, -1.0),
        (1, 11, 3.0, 1_800, 3.0, 3.0, 0.0, 0.0),
        (1, 10, 4.0, 31 * DAY, 3.0, 3.0, 1.0, 1.0),
        (2, 10, 3.0, 2 * DAY, 4.0, 3.0, -1 / sqrt(2), 0.0),
        (2, 12, 5.0, YEAR, 4.0, 5.0, 1 / sqrt(2), 0.0),
    ],
    "user_genre_profile": [
        (1, "War", 3, 3.0, 1.0, 0.0),
        (1, "Drama", 2, 3.0, 2 / 3, 0.0),
        (2, "War", 1, 3.0, 0.5, -1.0),
        (2, "Drama", 1, 3.0, 0.5, -1.0),
    ],
    "user_session_features": [
        (1, 2, 1.5, 2, 1_800, 31 * DAY - 1_800),
        (2, 2, 1.0, 1, 0, 363 * DAY),
    ],
    "movie_top_tags": [
        (10, 1, "slow", 2, 2 * log(2)),
        (10, 2, "b", 1, 0.0),
        (11, 1, "b", 1, 0.0),
    ],
    "genre_year_trends": [
        ("War", 1970, 4, 2, 3.0, 1.0, None),
        ("Drama", 1970, 3, 2, 3.0, 0.75, None),
    ],
    "genre_decade_totals": [
        ("War", 1990, 1, 3, 3.0),
        ("War", 2000, 1, 1, 3.0),
        ("War", -1, 2, 4, 3.0),
        ("Drama", 1990, 1, 3, 3.0),
        ("Drama", -1, 1, 3, 3.0),
        ("NONE", 0, 1, 1, 5.0),
        ("NONE", -1, 1, 1, 5.0),
        ("ALL", 0, 1, 1, 5.0),
        ("ALL", 1990, 1, 3, 3.0),
        ("ALL", 2000, 1, 1, 3.0),
        ("ALL", -1, 3, 5, 3.4),
    ],
    "top_movies_per_genre": [
        ("War", 1, 11, "Eleven (2001)", 1, (3 + 34) / 11),
        ("War", 2, 10, "Ten (1994)", 3, (9 + 34) / 13),
        ("Drama", 1, 10, "Ten (1994)", 3, (9 + 34) / 13),
    ],
    "cohort_retention": [
        (JANUARY, 0, 2, 2, 1.0),
        (JANUARY, 1, 1, 2, 0.5),
        (JANUARY, 12, 1, 2, 0.5),
    ],
    "popularity_deciles": [
        ("user", 1, 1, 3, 3, 3, 3 / 5),
        ("user", 6, 1, 2, 2, 2, 1.0),
        ("movie", 1, 1, 3, 3, 3, 3 / 7),
        ("movie", 3, 1, 2, 2, 2, 5 / 7),
        ("movie", 6, 1, 1, 1, 1, 6 / 7),
        ("movie", 8, 1, 1, 1, 1, 1.0),
    ],
    "check_raw_ratings": [
        ("user_present", 7, 2, False),
        ("movie_present", 7, 0, True),
        ("rating_present", 7, 2, False),
        ("ts_present", 7, 2, False),
        ("rating_in_range", 7, 0, True),
        ("rating_allowed", 7, 0, True),
        ("movie_in_catalog", 7, 2, False),
        ("no_repeats", 7, 1, False),
    ],
    "lookup_hit_rates": [
        (JANUARY, "user", 4, 2, 1, 1, 0.5),
        (JANUARY, "movie", 4, 2, 0, 1, 0.5),
    ],
    "lookup_staleness": [
        (JANUARY, "user", 4, 2, 0, 0.5),
        (JANUARY, "movie", 4, 0, 2, 0.0),
    ],
    "feature_drift": [
        ("avg_rating_given", 1, 2, 3.5, 3.5, 0.5),
        ("rating_std", 0, 2, None, (1 + sqrt(2)) / 2, None),
        ("total_ratings", 1, 2, 3.0, 2.5, 0.5),
        ("days_since_last_rating", 0, 2, None, 167.0, None),
        ("activity_span_days", 0, 2, None, 197.0, None),
    ],
}


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("small"), **SAMPLE_TABLES)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, rows: JOBS[job_name](
        spark, write_data_dir(tmp_path, ratings=rows)
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, small, name):
    assert_rows_equal(JOBS[name](spark, small), EXPECTED[name])


def test_rating_bursts_flags_campaign_but_not_new_release_or_single_user(run):
    baseline_ratings = [
        (day, movie_id, 3.0, day * DAY) for day in range(40) for movie_id in (1, 2)
    ]
    campaign_ratings = [
        (100 + i, movie_id, 5.0, 40 * DAY) for i in range(20) for movie_id in (1, 3)
    ]
    single_user_ratings = [(7, 2, 5.0, 40 * DAY + second) for second in range(20)]
    assert_rows_equal(
        run("rating_bursts", baseline_ratings + campaign_ratings + single_user_ratings),
        [(1, date(1970, 2, 10), 20, 31 / 30, 5.0, 2.0)],
    )


def test_steady_random_traffic_has_no_bursts(run):
    rng = random.Random(0)
    movie_ids = [movie_id for movie_id in range(100) for _ in range(10 * movie_id)]
    ratings = [
        (user_id, movie_id, 3.0, rng.randrange(3 * YEAR))
        for user_id, movie_id in enumerate(movie_ids)
    ]
    assert_rows_equal(run("rating_bursts", ratings), [])
