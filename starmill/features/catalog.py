"""Movie catalog transformations and a persisted catalog that supports upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.catalog import (
    genre_mask,
    genre_tokens,
    genre_vector,
    release_year,
)
from starmill.functions.ratings import clean_rating
from starmill.functions.values import all_not_null
from starmill.operators.joins import SALT, HotKeys, lookup_join
from starmill.operators.sizing import bounded_task_count
from starmill.operators.tables import latest_per_key, union_all
from starmill.schemas import GENRES
from starmill.storage.versioned import VersionedTable


def encode_catalog(movies: DataFrame) -> DataFrame:
    """Return the release year and multi-hot genre vector of every movie, including unrated ones."""
    return movies.select(
        "movie_id",
        release_year().alias("release_year"),
        genre_vector().alias("genre_vector"),
    )


def explode_genre_tokens(movies: DataFrame) -> DataFrame:
    """Explode raw genre tokens with 1-based positions; null genres yield one row at position 0."""
    tokens = movies.select(
        "movie_id", F.posexplode_outer(genre_tokens()).alias("index", "genre")
    )
    position = F.coalesce(F.col("index") + 1, F.lit(0)).cast("long")
    return tokens.select("movie_id", position.alias("pos"), "genre")


def join_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the movie's genre string to each rating, or null if the movie is not in the catalog."""
    joined = lookup_join(ratings, movies.select("movie_id", "genres"), "movie_id")
    return joined.withColumn("rating", clean_rating()).select(
        *ratings.columns, "genres"
    )


def aggregate_by_genre(
    ratings: DataFrame, movies: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key with the rating count ``n`` and sum ``total`` for each ``genre``.

    The aggregates are returned in the ``by_genre`` array. Its last entry has a null genre and
    covers all ratings for the key, including those without a genre. Conditional aggregation
    avoids exploding each rating into one row per genre. The aggregates are wide, so the narrow
    input is first repartitioned by key into partitions of bounded size, with hot keys salted.
    """
    projected = ratings.select(*keys, "movie_id", "rating")
    masks = movies.select("movie_id", genre_mask().alias("mask"))
    num_partitions = bounded_task_count(projected)
    hot_keys = HotKeys(projected, keys)
    joined = lookup_join(projected, masks, "movie_id")
    group_keys = list(keys)
    if hot_keys.count:
        joined = hot_keys.split(joined)
        group_keys = [*keys, SALT]

    genre_exprs = [
        f"if(getbit(mask, {bit}) = 1, rating, NULL)" for bit in range(len(GENRES))
    ]
    aggregates = {}
    for index, rating in enumerate(map(F.expr, [*genre_exprs, "rating"])):
        aggregates |= {f"n_{index}": F.count(rating), f"total_{index}": F.sum(rating)}
    totals = (
        joined.repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    if hot_keys.count:
        by_key = totals.repartition(num_partitions, *keys).groupBy(*keys)
        totals = by_key.agg(*(F.sum(name).alias(name) for name in aggregates))

    def build_genre_struct(index: int, genre: str | None) -> Column:
        fields = (F.col(f"{name}_{index}").alias(name) for name in ("n", "total"))
        return F.struct(F.lit(genre).alias("genre"), *fields)

    structs = (
        build_genre_struct(index, genre) for index, genre in enumerate([*GENRES, None])
    )
    return totals.select(*keys, F.array(*structs).alias("by_genre"))


class StoredCatalog:
    """A persisted catalog in which the latest edit of a movie overwrites its entire row.

    Each row stores the ``ts`` and ``edit_id`` of the edit that wrote it, so merges are idempotent
    and edits may arrive out of order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._table = VersionedTable(spark, root, _get_latest_edits)

    def initialize(self, movies: DataFrame) -> None:
        """Load the initial, unedited catalog. No-op if already initialized."""
        null_edit_columns = dict.fromkeys(("ts", "edit_id"), F.lit(None).cast("long"))
        initial_rows = movies.select("movie_id", "title", "genres").withColumns(
            null_edit_columns
        )
        self._table.add(initial_rows, label="catalog")

    def merge(self, edits: DataFrame) -> None:
        """Upsert edits into the catalog, ignoring those with a null movie id."""
        valid_edits = edits.filter(all_not_null("movie_id"))
        self._table.add(
            _get_latest_edits(
                [valid_edits.select("movie_id", "title", "genres", "ts", "edit_id")]
            )
        )

    def read(self) -> DataFrame:
        """Return the current catalog, with the ``edit_id`` of each movie's latest edit, if any."""
        return self._table.read().drop("ts")


def _get_latest_edits(parts: Sequence[DataFrame]) -> DataFrame:
    return latest_per_key(union_all(parts), ["movie_id"], ["ts", "edit_id"])
