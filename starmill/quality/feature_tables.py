"""Validation and summary statistics for the user and movie feature tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.features.statistics import compute_rating_statistics
from starmill.functions.ratings import MAX_RATING, MIN_RATING
from starmill.operators.distributions import exact_medians
from starmill.operators.tables import select_by_prefix, single_row, union_all
from starmill.quality import checks
from starmill.schemas import ENTITIES, FLAG_PREFIX, GENRE_FLAGS, MOVIE, USER, Entity

MEAN_TOLERANCE = 0.001


def flag_mean_out_of_range(entity: Entity) -> Column:
    """Flag rows whose mean rating is outside the rating scale."""
    return checks.flag_out_of_range(entity.mean_column, MIN_RATING, MAX_RATING)


def flag_nonzero_single_rating_std() -> Column:
    """Flag rows with exactly one rating whose standard deviation is not zero."""
    return checks.flag_unexpected_value(
        "rating_std", 0, where=F.col("total_ratings") == 1
    )


def flag_negative_recency() -> Column:
    """Flag users whose last rating is in the future."""
    return checks.flag_out_of_range("days_since_last_rating", low=0)


def count_non_binary_flags() -> Column:
    """Count the genre flags that are neither 0 nor 1."""
    return checks.count_invalid_values(GENRE_FLAGS, (0, 1))


def means_within_tolerance(stored_col: str, source_col: str) -> Column:
    """Return whether a stored mean is within tolerance of the mean recomputed from the ratings."""
    return F.abs(F.col(stored_col) - F.col(source_col)) < MEAN_TOLERANCE


def with_entity_name(entity: Entity, report: DataFrame) -> DataFrame:
    """Prepend an ``entity`` column containing the entity's name."""
    return report.select(F.lit(entity.name).alias("entity"), "*")


def validate_user_features(features: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count violations in a user feature table. Raise ``ValueError`` on raw timestamp columns."""
    timestamp_cols = [
        c for c in features.columns if c.split("_")[-1] in ("ts", "timestamp")
    ]
    if timestamp_cols:
        raise ValueError(
            f"User features must not hold raw timestamps: {timestamp_cols}"
        )
    rules = {
        "no_nulls": checks.count_missing_values(features),
        "mean_in_range": flag_mean_out_of_range(USER),
        "single_rating_std_zero": flag_nonzero_single_rating_std(),
        "recency_non_negative": flag_negative_recency(),
    }
    reports = [
        _check_row_count(features, ratings, USER),
        checks.run_checks(features, rules),
    ]
    return with_entity_name(USER, union_all(reports))


def validate_movie_features(features: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count violations in a movie feature table. Raise ``ValueError`` on invalid genre columns."""
    flag_cols = tuple(select_by_prefix(features, FLAG_PREFIX).columns)
    if flag_cols != GENRE_FLAGS or "genres" in features.columns:
        raise ValueError(
            "Movie features must hold one flag per genre and no genre string"
        )
    source_means = compute_rating_statistics(ratings, MOVIE).select(
        "movie_id", F.col(MOVIE.mean_column).alias("source_mean")
    )
    rules = {
        "no_nulls": checks.count_missing_values(features),
        "flags_binary": count_non_binary_flags(),
        "year_found": checks.flag_violation(F.col("release_year") != 0),
        "mean_matches_source": checks.flag_violation(
            means_within_tolerance(MOVIE.mean_column, "source_mean")
        ),
    }
    reports = [
        _check_row_count(features, ratings, MOVIE),
        checks.run_checks(features.join(source_means, "movie_id", "left"), rules),
    ]
    return with_entity_name(MOVIE, union_all(reports))


def _check_row_count(
    features: DataFrame, ratings: DataFrame, entity: Entity
) -> DataFrame:
    expected_count = ratings.agg(F.count_distinct(entity.id_column)).scalar()
    count_diff = F.abs(F.col("count") - expected_count)
    return checks.to_check_report(
        features.groupBy().count().select(count_diff.alias("row_per_entity"))
    )


def list_numeric_features(spark: SparkSession, entity: Entity) -> DataFrame:
    """Return one ``(entity, feature)`` row per numeric feature, excluding genre flags."""
    feature_names = F.explode(F.lit(_numeric_feature_names(entity))).alias("feature")
    return with_entity_name(entity, single_row(spark, feature_names))


def unpivot_numeric_features(features: DataFrame, entity: Entity) -> DataFrame:
    """Unpivot the numeric features into ``(entity, feature, value)`` rows."""
    numeric_features = features.select(
        *(F.col(name).cast("double") for name in _numeric_feature_names(entity))
    )
    return with_entity_name(
        entity, numeric_features.unpivot([], None, "feature", "value")
    )


def describe_features(user_features: DataFrame, movie_features: DataFrame) -> DataFrame:
    """Compute value and null counts, mean, stddev, range and exact median per numeric feature."""
    unpivoted = unpivot_numeric_features(user_features, USER).unionByName(
        unpivot_numeric_features(movie_features, MOVIE)
    )
    group_keys = ["entity", "feature"]
    summary = unpivoted.groupBy(*group_keys).agg(
        F.count("value").alias("n_values"),
        F.count_if(F.isnull("value")).alias("n_nulls"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    *leading_cols, last_col = summary.columns
    return (
        union_all(
            list_numeric_features(unpivoted.sparkSession, entity) for entity in ENTITIES
        )
        .join(summary, group_keys, "left")
        .join(exact_medians(unpivoted, group_keys, "value"), group_keys, "left")
        .fillna({"n_values": 0, "n_nulls": 0})
        .select(*leading_cols, F.col("median").alias("median_value"), last_col)
    )


def _numeric_feature_names(entity: Entity) -> list[str]:
    return [
        n
        for n, dtype in entity.features.items()
        if dtype != "string" and n not in GENRE_FLAGS
    ]
