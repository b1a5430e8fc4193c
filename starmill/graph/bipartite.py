"""Node and edge helpers for the bipartite user-movie graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.values import all_not_null
from starmill.schemas import MOVIE, USER, Entity


def build_rating_edges(ratings: DataFrame) -> DataFrame:
    """Build one edge per distinct pair of non-null user and movie ids."""
    return (
        ratings.filter(all_not_null("user_id", "movie_id"))
        .select("user_id", "movie_id")
        .distinct()
    )


def opposite_side(side: Entity) -> Entity:
    """Return the entity type on the other side of the bipartite graph."""
    return MOVIE if side is USER else USER


def to_nodes(df: DataFrame, side: Entity) -> DataFrame:
    """Replace the side's id column with ``entity`` and ``entity_id``."""
    return df.select(
        F.lit(side.name).alias("entity"),
        F.col(side.id_column).alias("entity_id"),
        *df.drop(side.id_column).columns,
    )
