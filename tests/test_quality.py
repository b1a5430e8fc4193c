"""Tests that data quality checks pass on clean tables and count injected violations."""

import pytest
from pyspark.sql import functions as F

from starmill.features.movies import build_movie_features
from starmill.features.users import build_user_features
from starmill.quality import checks
from starmill.quality.feature_tables import (
    validate_movie_features,
    validate_user_features,
)
from tests.support import NAN, table, collect_tuples


def get_failed_checks(report):
    return dict(
        collect_tuples(
            report.filter(~F.col("passed")).select("check_name", "violations")
        )
    )


@pytest.fixture(scope="module")
def ratings(spark):
    return table(spark, "ratings", [(1, 10, 4.0, 0), (1, 11, 2.0, 9), (2, 10, 5.0, 4)])


@pytest.fixture(scope="module")
def movie_features(spark, ratings):
    movies = table(
        spark, "movies", [(10, "Ten (1990)", "War"), (11, "Eleven (1991)", None)]
    )
    return build_movie_features(ratings, movies)


def test_clean_tables_pass(ratings, movie_features):
    assert (
        get_failed_checks(validate_user_features(build_user_features(ratings), ratings))
        == {}
    )
    assert get_failed_checks(validate_movie_features(movie_features, ratings)) == {}


def test_user_feature_violations_are_counted(spark, ratings):
    features = build_user_features(ratings)
    invalid_df = spark.sql("SELECT 2L, double('NaN'), 0.5D, 1L, -1L, bigint(NULL)")
    assert get_failed_checks(
        validate_user_features(features.union(invalid_df), ratings)
    ) == {
        "row_per_entity": 1,
        "no_nulls": 2,
        "mean_in_range": 1,
        "single_rating_std_zero": 1,
        "recency_non_negative": 1,
    }


def test_movie_feature_violations_are_counted(ratings, movie_features):
    overrides = {
        "genre_war": 2,
        "genre_imax": -1,
        "release_year": 0,
        "avg_rating_received": 4.502,
    }
    invalid_df = movie_features.filter("movie_id = 10").withColumns(
        {name: F.lit(value) for name, value in overrides.items()}
    )
    assert get_failed_checks(validate_movie_features(invalid_df, ratings)) == {
        "row_per_entity": 1,
        "flags_binary": 2,
        "year_found": 1,
        "mean_matches_source": 1,
    }


def test_schema_mismatch_raises_error(ratings, movie_features):
    with pytest.raises(ValueError, match="last_ts"):
        validate_user_features(
            build_user_features(ratings).withColumn("last_ts", F.lit(1)), ratings
        )
    for invalid_df in (
        movie_features.drop("genre_war"),
        movie_features.withColumn("genres", F.lit("")),
    ):
        with pytest.raises(ValueError, match="one flag per genre"):
            validate_movie_features(invalid_df, ratings)


def test_missing_values_violate_every_row_check(spark):
    df = table(
        spark, "ratings", [(1, 1, value, 1) for value in (1.0, 2.0, 3.0, None, NAN)]
    )
    rules = {
        "at_least": checks.flag_out_of_range("rating", low=2),
        "at_most": checks.flag_out_of_range("rating", high=3),
        "allowed": checks.count_invalid_values(["rating", "ts"], (1, 2)),
        "constant": checks.flag_unexpected_value("rating", 3),
    }
    expected = {"at_least": 3, "at_most": 2, "allowed": 3, "constant": 4}
    assert get_failed_checks(checks.run_checks(df, rules)) == expected
