"""Mergeable summary statistics for deriving rating features without rereading the ratings.

A summary holds the count ``n``, the sum ``total``, the sum of squared deviations ``m2`` and the
timestamps ``first_ts`` and ``last_ts``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmill.functions.ratings import clean_rating


def summarize(ratings: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Aggregate ratings into one summary per key."""
    rating = clean_rating()
    return ratings.groupBy(*keys).agg(
        F.count(rating).alias("n"),
        F.coalesce(F.sum(rating), F.lit(0.0)).alias("total"),
        F.coalesce(F.var_pop(rating) * F.count(rating), F.lit(0.0)).alias("m2"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def merge_summaries(
    summaries: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge a small number of summaries per key; ``extra_aggs`` aggregates other columns.

    Each ``m2`` is first recentered on the combined mean (Chan, Golub and LeVeque, 1979), which
    avoids the catastrophic cancellation of the sum-of-squares formula.
    """
    window = Window.partitionBy(*keys)
    combined_mean = F.try_divide(F.sum("total").over(window), F.sum("n").over(window))
    delta = F.coalesce(F.try_divide("total", "n") - combined_mean, F.lit(0.0))
    return (
        summaries.withColumn("m2", F.col("m2") + F.col("n") * F.pow(delta, 2))
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
            F.sum("m2").alias("m2"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *extra_aggs,
        )
    )


def accumulate_summaries(summaries: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute cumulative summaries over an ordered window with few rows per partition."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    row_n, row_total = F.col("n"), F.col("total")
    n = F.sum(row_n).over(running_window)
    total = F.sum(row_total).over(running_window)
    delta = F.try_divide(row_total, row_n) - F.try_divide(total - row_total, n - row_n)
    m2_increment = F.col("m2") + F.coalesce(
        F.pow(delta, 2) * row_n * F.try_divide(n - row_n, n), F.lit(0.0)
    )
    running_totals = summaries.withColumns({"n": n, "total": total, "m2": m2_increment})
    return running_totals.withColumns(
        {
            "m2": F.sum("m2").over(running_window),
            "first_ts": F.min("first_ts").over(running_window),
            "last_ts": F.max("last_ts").over(running_window),
        }
    )


def finalize_summaries(summaries: DataFrame, mean_column: str) -> DataFrame:
    """Convert ``n``, ``total`` and ``m2`` to the mean, ``rating_std`` and ``total_ratings``."""
    n = F.col("n")
    statistics = {
        mean_column: F.try_divide("total", n),
        "rating_std": F.when(n > 1, F.sqrt(F.col("m2") / (n - 1))).otherwise(0.0),
        "total_ratings": n,
    }
    return summaries.withColumns(statistics).drop("n", "total", "m2")
