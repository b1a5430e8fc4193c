"""Operators that apply the same logic to the user and movie entities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.values import all_not_null
from starmill.operators.star_joins import star_join
from starmill.schemas import ENTITIES


def explode_by_entity(df: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode each row into a user row and a movie row, identified by ``entity, entity_id``."""
    return _explode_entity_ids(df).select(*keep_cols, _entity_name(), "entity_id")


def aggregate_per_entity(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate per user and per movie in a single scan."""
    grouped = (
        _explode_entity_ids(df)
        .filter(all_not_null("entity_id"))
        .groupBy("_side", "entity_id")
    )
    return grouped.agg(*aggregates).select(_entity_name(), "*").drop("_side")


def entity_row_counts(df: DataFrame) -> DataFrame:
    """Return the row count ``n`` per user and per movie."""
    return aggregate_per_entity(df, F.count("*").alias("n"))


def join_entity_tables(df: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Join the user and movie tables, prefixing their columns with ``user_`` and ``movie_``."""
    dimensions = {}
    for entity, table in zip(ENTITIES, (users, movies)):
        renames = {
            name: f"{entity.name}_{name}"
            for name in table.columns
            if name != entity.id_column
        }
        dimensions[entity.id_column] = table.withColumnsRenamed(renames)
    return star_join(df, dimensions)


def _explode_entity_ids(df: DataFrame) -> DataFrame:
    ids = F.array(*(entity.id_column for entity in ENTITIES))
    return df.select("*", F.posexplode(ids).alias("_side", "entity_id"))


def _entity_name() -> Column:
    return F.get(F.lit([entity.name for entity in ENTITIES]), "_side").alias("entity")
