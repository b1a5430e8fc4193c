"""Standalone feature builds that preview the first rows without writing to the feature store."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmill.features.movies import build_from_listings
from starmill.features.users import build_user_features
from starmill.operators.ranking import global_top_k
from starmill.schemas import MOVIE, USER, Entity
from starmill.sources.csv_files import MOVIES_CSV, POSITION, RATINGS_CSV, read_accepted
from starmill.storage.scratch import materialize

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 20


def preview_users(
    spark: SparkSession,
    ratings_paths: str | Sequence[str],
    num_rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Build user features from CSV, log the row count and schema, and return the first rows."""
    features = build_user_features(read_accepted(spark, ratings_paths, RATINGS_CSV))
    return _preview(USER, features, ["user_id"], num_rows)


def preview_movies(
    spark: SparkSession,
    ratings_paths: str | Sequence[str],
    movies_paths: str | Sequence[str],
    num_rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Build movie features from CSV, log the row count and schema, and return the first rows."""
    features = build_from_listings(
        read_accepted(spark, ratings_paths, RATINGS_CSV),
        read_accepted(spark, movies_paths, MOVIES_CSV),
    )
    return _preview(MOVIE, features, ["movie_id", POSITION], num_rows)


def _preview(
    entity: Entity, features: DataFrame, order_by: list[str], num_rows: int
) -> DataFrame:
    features = materialize(features)
    dtypes = dict(features.select(*entity.columns).dtypes)
    logger.info(
        "Built %d rows of %s features with types %s",
        features.count(),
        entity.name,
        dtypes,
    )
    return global_top_k(features, order_by, num_rows).select("pos", *entity.columns)
