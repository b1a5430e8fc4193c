"""Histograms, exact medians and distances between distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import lookup_join
from starmill.operators.ranking import with_running_aggregates
from starmill.storage.scratch import materialize


def histogram(
    df: DataFrame, value: Column, bins: int, weight: Column | int = 1
) -> DataFrame:
    """Count the finite values in ``bins`` equal-width bins over their observed range.

    Bins are half-open except for the last, and empty bins are included. A single-value range is
    padded by 0.5 on each side, and an empty range defaults to [0, 1]. Each row adds ``weight``.
    """
    x = F.col("x")
    values = df.select(value.cast("double").alias("x"), F.lit(weight).alias("times"))
    values = values.filter(F.abs(x) < float("inf"))
    margin = F.when(F.min(x) == F.max(x), 0.5).otherwise(0.0)
    # Derive the bounds from the counts, which Spark computes once if both branches need ``n``.
    counts = values.groupBy(x).agg(F.sum("times").alias("n")).filter(F.col("n") > 0)
    bounds = counts.agg(
        F.struct(
            F.coalesce(F.min(x) - margin, F.lit(0.0)).alias("lo"),
            F.coalesce(F.max(x) + margin, F.lit(1.0)).alias("hi"),
        )
    ).scalar()

    lo, hi = F.col("span.lo"), F.col("span.hi")
    bin_width = (hi - lo) / bins

    def bin_edge(index: Column) -> Column:
        return F.when(index == bins, hi).otherwise(index * bin_width + lo)

    # Rounding can put a boundary value one bin off, so correct it against the reported edges.
    approx_bin = F.col("guess")
    corrected_bin = (
        F.when(x < bin_edge(approx_bin), approx_bin - 1)
        .when((approx_bin < bins - 1) & (x >= bin_edge(approx_bin + 1)), approx_bin + 1)
        .otherwise(approx_bin)
    )
    binned_counts = (
        counts.withColumn("span", bounds)
        .withColumn(
            "guess", F.least(F.floor(F.try_divide(x - lo, bin_width)), F.lit(bins - 1))
        )
        .select(corrected_bin.alias("bin"), "n")
    )
    zero_counts = df.sparkSession.range(0, bins, numPartitions=1).select(
        F.col("id").alias("bin"), F.lit(0).alias("n")
    )
    index = F.col("bin")
    return (
        binned_counts.unionByName(zero_counts)
        .groupBy(index)
        .agg(F.sum("n").alias("n"))
        .withColumn("span", bounds)
        .select(
            index,
            bin_edge(index).alias("bin_lo"),
            bin_edge(index + 1).alias("bin_hi"),
            "n",
        )
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's exact ``median`` of non-null values, averaging the middle pair.

    Spark's built-in ``median`` collects a group's distinct values in one task, which does not
    scale to continuous columns. This uses a distributed cumulative count instead.
    """
    counts = materialize(
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    sizes = counts.groupBy(*keys).agg(F.sum("count").alias("size"))
    cumulative = with_running_aggregates(
        counts.withColumn("upto", F.col("count")), keys, [value_col], {"upto": F.sum}
    )
    is_middle_value = F.col("size").between(
        2 * (F.col("upto") - F.col("count")), 2 * F.col("upto")
    )
    return (
        lookup_join(cumulative, sizes, keys, "inner", keys_from=counts)
        .filter(is_middle_value)
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )


def ks_distances(
    df: DataFrame, keys: Sequence[str], value: Column, in_first_sample: Column
) -> DataFrame:
    """Compute each group's two-sample Kolmogorov-Smirnov distance, null if a sample is empty."""
    counts = materialize(
        df.filter(value.isNotNull())
        .groupBy(*keys, value.alias("x"))
        .agg(
            F.count_if(in_first_sample).alias("a"),
            F.count_if(~in_first_sample).alias("b"),
        )
    )
    sizes = counts.groupBy(*keys).agg(
        F.sum("a").alias("a_size"), F.sum("b").alias("b_size")
    )
    cumulative = with_running_aggregates(counts, keys, ["x"], {"a": F.sum, "b": F.sum})
    cdf_diff = F.abs(F.try_divide("a", "a_size") - F.try_divide("b", "b_size"))
    return (
        lookup_join(cumulative, sizes, keys, "inner", keys_from=counts)
        .groupBy(*keys)
        .agg(F.max(cdf_diff).alias("ks_distance"))
    )
