"""Size-based heuristics for join strategies, task counts and bucket counts.

Sizes come from the optimizer's plan statistics. They are accurate for a stored table and
overestimated for one with pending aggregations or joins, which favors the plan for large data.
"""

import math

from pyspark.sql import DataFrame, SparkSession

MIN_TASK_BYTES = 2**18
FULL_TASK_BYTES = 2**24
BUCKET_BYTES = 2**22
MAX_BUCKETS = 2**30
ROWS_PER_TASK = 500_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate of the DataFrame's size in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto broadcast join threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= broadcast_limit(df.sparkSession)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_hash_join(df: DataFrame) -> bool:
    """Return whether each shuffle partition of the DataFrame is expected to fit in memory."""
    return estimate_size_bytes(df) <= shuffle_partitions(df.sparkSession) * BUCKET_BYTES


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for stages where Spark cannot adapt the parallelism itself.

    Aims to use every core and keep tasks small, capped at the session's shuffle partition count.
    """
    spark = df.sparkSession
    max_tasks = shuffle_partitions(spark)
    size_bytes = min(estimate_size_bytes(df), max_tasks * FULL_TASK_BYTES)
    cores = min(spark.sparkContext.defaultParallelism, size_bytes / MIN_TASK_BYTES)
    return min(max_tasks, math.ceil(max(1, cores, size_bytes / FULL_TASK_BYTES)))


def estimate_usable_cores(df: DataFrame) -> int:
    """Estimate how many of the cluster's cores can be used to process the DataFrame."""
    return min(estimate_task_count(df), df.sparkSession.sparkContext.defaultParallelism)


def bounded_task_count(df: DataFrame, weight: float = 1) -> int:
    """Return a task count that bounds the rows per task, regardless of session settings.

    The row count is scaled by ``weight``. This triggers a count, so ``df`` should be cheap to read.
    """
    return max(
        estimate_usable_cores(df), math.ceil(df.count() * weight / ROWS_PER_TASK)
    )


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate how many hash buckets a stored table needs for each to fit in a task's memory."""
    return max(
        estimate_task_count(df),
        min(-(-estimate_size_bytes(df) // BUCKET_BYTES), MAX_BUCKETS),
    )
