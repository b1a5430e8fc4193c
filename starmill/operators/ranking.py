"""Top-k lists, running aggregates and row numbers for groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.storage.scratch import materialize

Order = Sequence[Column | str]
Measures = Mapping[str, Callable[[str], Column]]


def top_k(df: DataFrame, keys: Sequence[str], order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``pos``.

    Spark plans a filter on ``row_number`` as a partial group limit before the shuffle, so each
    task shuffles at most ``k`` rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("pos", row_number).filter(F.col("pos") <= k)
    return top_rows.withColumn("pos", F.col("pos").cast("long"))


def global_top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows without a full sort, with a 1-based rank in ``pos``."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(k).select(row_number.alias("pos"), *df.columns)


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: Order, measures: Measures
) -> DataFrame:
    """Replace each measure with its running sum, minimum or maximum within the group.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned
    evenly, regardless of group boundaries. A group that continues into the next partition passes
    on one carry row with its running aggregates, so each window stays within a partition.
    Rows that tie in ``order_by`` share a partition, so it should end with a unique tiebreaker.
    """
    # Range boundaries are sampled, so materialize to keep them consistent across the uses below.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    carry_rows = _compute_slice_offsets(partitioned, keys, measures)
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(F.desc_nulls_last("_carry"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, agg_fn in measures.items()
            }
        )
        .filter(F.col("_carry").isNull())
        .select(*df.columns)
    )


def with_row_number(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add a 1-based row number ``pos`` within each group, or globally if ``keys`` is empty."""
    ones = df.select(F.lit(1).cast("long").alias("pos"), *df.columns)
    return with_running_aggregates(ones, keys, order_by, {"pos": F.sum})


def _compute_slice_offsets(
    partitioned: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """For each partition that continues a group, aggregate the group's preceding partitions."""
    if keys:
        # Only a partition's first group can continue from an earlier partition. Filtering on its
        # leading key retains that group and broadcasts just one value per partition.
        leading_key = F.col(keys[0])
        first_key = F.when(F.bool_and(leading_key.isNotNull()), F.min(leading_key))
        first_keys = (
            partitioned.groupBy("_slice").agg(first_key.alias("_opener")).drop("_slice")
        )
        partitioned = partitioned.join(
            F.broadcast(first_keys), leading_key.eqNullSafe(F.col("_opener")), "semi"
        )
    partition_totals = partitioned.groupBy(*keys, "_slice").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in measures.items())
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return partition_totals.select(
        *keys,
        "_slice",
        *(
            agg_fn(name).over(preceding_window).alias(name)
            for name, agg_fn in measures.items()
        ),
        (F.count("*").over(preceding_window) > 0).alias("_carry"),
    ).filter("_carry")
