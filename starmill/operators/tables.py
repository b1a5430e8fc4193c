"""Union, upsert, deduplication and column selection helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def single_row(spark: SparkSession, *columns: Column) -> DataFrame:
    """Return a single-row DataFrame of the given expressions."""
    return spark.range(0, 1, numPartitions=1).select(*columns)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def upsert(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge tables by key, with later tables taking precedence. Keys must be unique per table.

    Uses a single anti join against the keys of the later tables. The first table is usually far
    larger than the updates that follow it, and no rows are shuffled as long as few keys change.
    """
    *earlier_dfs, latest_df = tables
    if not earlier_dfs:
        return latest_df
    existing_df = union_all(
        df.withColumn("_order", F.lit(i)) for i, df in enumerate(earlier_dfs)
    )
    later_keys = union_all(
        df.select(
            *(F.col(key).alias(f"_later_{key}") for key in keys),
            F.lit(i).alias("_later"),
        )
        for i, df in enumerate(tables[1:], start=1)
    )
    keys_match = [F.col(key) == F.col(f"_later_{key}") for key in keys]
    is_superseded = [*keys_match, F.col("_order") < F.col("_later")]
    return (
        existing_df.join(later_keys, is_superseded, "left_anti")
        .drop("_order")
        .unionByName(latest_df)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Uses an aggregate instead of a window, so partial aggregation reduces a hot key to one row per
    task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest_row.alias("_row")).select(*keys, "_row.*")


def select_by_prefix(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, followed by every column whose name starts with ``prefix``."""
    return df.select(*keep, *(name for name in df.columns if name.startswith(prefix)))
