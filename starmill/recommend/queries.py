"""Similarity and recommendation jobs for a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starmill.functions.time import START_OF_2024
from starmill.recommend.similar_users import similar_user_pairs
from starmill.sources.tables import read_table, read_tables
from starmill.storage.scratch import materialize


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs who rated mostly the same movies: near neighbours or duplicate accounts."""
    return similar_user_pairs(read_table(spark, data_dir, "ratings"))
