"""Queries that train models on the tables in a data directory.

Models, metrics and published outputs are saved under ``root``, or a scratch directory by default.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.features.queries import user_features
from starmill.functions.catalog import genre_labels
from starmill.functions.ratings import is_like, is_in_rating_range
from starmill.functions.time import START_OF_2024
from starmill.functions.values import all_not_null
from starmill.models.feature_models import (
    LikeClassifier,
    RatingRegression,
    area_under_roc,
)
from starmill.models.genre_effects import fit_genre_effects
from starmill.models.segments import segment_users
from starmill.models.tag_genres import TagGenreModel, build_movie_tags
from starmill.operators.joins import lookup_join
from starmill.plans.materialization import refresh_store
from starmill.sources.tables import (
    deduplicate_events,
    read_table,
    read_tables,
    stream_table,
)
from starmill.storage.scratch import materialize, new_scratch_path
from starmill.storage.versioned import VersionedTable
from starmill.store.feature_store import FeatureStore
from starmill.streaming.scoring import RequestScores


def genre_rating_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each genre's effect on ratings, controlling for the other genres."""
    return fit_genre_effects(*read_tables(spark, data_dir, "ratings", "movies"))


def user_segments(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Return each user's segment, out of eight, and their distance to its centroid."""
    assignments, segments = segment_users(user_features(spark, data_dir))
    VersionedTable(spark, root or new_scratch_path(spark, "segments")).replace(segments)
    return assignments
