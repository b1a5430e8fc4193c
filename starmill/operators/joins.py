"""Joins from a large, possibly skewed fact table to a dimension with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.values import hash_bucket
from starmill.operators.sizing import fits_broadcast, fits_hash_join, shuffle_partitions

SALT = "_salt"
MIN_SLOTS = 1_000
SLOTS_PER_PARTITION = 4
ROWS_PER_PIECE = 5_000
SAMPLES_PER_SALT = 25


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dimension`` with a left, inner, semi or anti join.

    A dimension within the broadcast threshold is broadcast. Otherwise hot keys are salted, and
    only their dimension rows are replicated, once per salt bucket.

    Detecting hot keys takes a pass over the key columns. If ``facts`` is expensive to compute,
    pass a cheaper DataFrame with a similar key distribution as ``keys_from``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), keys, how)
    use_hash_join = fits_hash_join(dimension)
    hot_keys = HotKeys(facts if keys_from is None else keys_from, keys)
    if hot_keys.count:
        facts = hot_keys.split(facts)
        dimension = hot_keys.repeat(dimension)
        keys = [*keys, SALT]
    if use_hash_join:
        dimension = dimension.hint("shuffle_hash")
    return facts.join(dimension, keys, how).drop(SALT)


class HotKeys:
    """The most frequent keys of a DataFrame, each with its number of salt buckets.

    They are estimated once from a sample and only affect how rows are distributed across tasks.
    The number of keys and the buckets per key are each capped at four per shuffle partition or
    1,000, whichever is larger. This makes them safe to broadcast for any data, and on a cluster of
    any size a key excluded by the cap holds at most a quarter of an average partition's rows.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        limit = max(
            MIN_SLOTS, SLOTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
        )
        sample_fraction = min(1.0, SAMPLES_PER_SALT / ROWS_PER_PIECE)
        n_buckets = F.ceil(F.col("count") / (sample_fraction * ROWS_PER_PIECE))
        hot_keys = (
            df.select(*(F.col(key).alias(f"_hot_{key}") for key in keys))
            .sample(sample_fraction, seed=0)
            .groupBy(*(f"_hot_{key}" for key in keys))
            .count()
            .filter(n_buckets > 1)
            .orderBy(F.desc("count"))
            .limit(limit)
            .withColumn("_pieces", F.least(n_buckets, F.lit(limit)).cast("int"))
            .drop("count")
            .toArrow()
        )
        self.count = len(hot_keys)
        self._keys = keys
        self._pieces = df.sparkSession.createDataFrame(hot_keys)

    def split(self, facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Add a salt column. Within a key, rows with equal ``by`` values get the same salt.

        Without ``by``, the hash includes the input partition ID to spread exact duplicates too.
        The salt is deterministic, so a retried task sends every row to the same partition.
        """
        bucket = hash_bucket(
            F.col("_pieces"), *(by or [F.spark_partition_id(), *facts.columns])
        )
        salt = F.coalesce(bucket, F.lit(0))
        return self._with_pieces(facts).select(*facts.columns, salt.alias(SALT))

    def repeat(self, dimension: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        salt = F.explode(
            F.sequence(F.lit(0), F.coalesce(F.col("_pieces") - 1, F.lit(0)))
        )
        return self._with_pieces(dimension).select(*dimension.columns, salt.alias(SALT))

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in self._keys
        ]
        return df.join(F.broadcast(self._pieces), join_condition, "left")
