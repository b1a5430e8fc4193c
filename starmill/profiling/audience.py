"""Cohort retention and activity concentration metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.time import utc_date
from starmill.functions.values import floor_div, all_not_null
from starmill.operators.entities import entity_row_counts


def monthly_retention(ratings: DataFrame) -> DataFrame:
    """Compute monthly retention, assigning users to cohorts by their first active month.

    Both windows hold at most one row per calendar month, regardless of activity or cohort size.
    """
    active_months = (
        ratings.filter(all_not_null("user_id", "ts"))
        .select("user_id", F.trunc(utc_date("ts"), "month").alias("month"))
        .distinct()
    )
    months_later = F.months_between("month", "cohort_month").cast("long")
    # Every user is active in their first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_month", months_later.alias("months_later"))
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def activity_deciles(ratings: DataFrame) -> DataFrame:
    """Compute the cumulative share of rows by user and movie decile, most active first.

    Avoids sorting ids by grouping those with equal counts into runs of consecutive ranks. N rows
    yield fewer than sqrt(2N) runs, and each run is split across the deciles it overlaps.
    """
    rank_runs = (
        entity_row_counts(ratings).groupBy("entity", "n").agg(F.count("*").alias("ids"))
    )
    window = Window.partitionBy("entity")

    def get_last_rank(decile: Column) -> Column:
        return floor_div(decile * F.col("all_ids") + 9, 10)

    decile = F.col("decile")
    run_end = F.col("run_end")
    overlap = F.least(run_end, get_last_rank(decile)) - F.greatest(
        run_end - F.col("ids"), get_last_rank(decile - 1)
    )
    row_total = F.sum("n_rows")
    return (
        rank_runs.withColumn("run_end", F.sum("ids").over(window.orderBy(F.desc("n"))))
        .withColumn("all_ids", F.sum("ids").over(window))
        .withColumn(
            "decile", F.explode(F.sequence(F.lit(1), F.lit(10)).cast("array<long>"))
        )
        .withColumn("overlap", overlap)
        .filter(F.col("overlap") > 0)
        .groupBy("entity", "decile")
        .agg(
            F.sum("overlap").alias("n_ids"),
            F.sum(F.col("overlap") * F.col("n")).alias("n_rows"),
            F.min("n").alias("min_rows"),
            F.max("n").alias("max_rows"),
        )
        .withColumn(
            "cumulative_share",
            row_total.over(window.orderBy("decile")) / row_total.over(window),
        )
    )
