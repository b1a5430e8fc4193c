"""Rating statistics shared by the user and movie features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.ratings import clean_rating
from starmill.functions.values import all_not_null
from starmill.schemas import Entity


def rating_aggregates(entity: Entity) -> list[Column]:
    """Return the rating mean, sample standard deviation and count, aliased for the entity.

    Null and NaN ratings are ignored. The standard deviation is 0 for fewer than two ratings.
    """
    rating = clean_rating()
    return [
        F.avg(rating).alias(entity.mean_column),
        F.coalesce(F.stddev_samp(rating), F.lit(0.0)).alias("rating_std"),
        F.count(rating).alias("total_ratings"),
    ]


def compute_rating_statistics(
    ratings: DataFrame, entity: Entity, *extra_aggs: Column
) -> DataFrame:
    """Compute the rating aggregates and any ``extra_aggs`` per non-null user or movie id.

    With map-side partial aggregation, a hot key adds only one row per task to the shuffle. The
    input may be a streaming DataFrame.
    """
    ratings_with_id = ratings.filter(all_not_null(entity.id_column))
    return ratings_with_id.groupBy(entity.id_column).agg(
        *rating_aggregates(entity), *extra_aggs
    )
