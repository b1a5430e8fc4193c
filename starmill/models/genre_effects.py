"""Estimate each genre's effect on ratings, controlling for the other genres."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.catalog import genre_mask
from starmill.functions.ratings import is_in_rating_range
from starmill.schemas import GENRES

TERMS = (*GENRES, "intercept")


def fit_genre_effects(
    ratings: DataFrame, movies: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Fit an exact ridge regression of ratings on genre flags, with an unpenalized intercept.

    Spark aggregates the normal equations by movie, then by genre set, then by term pair. Only
    their 20 x 20 entries are collected to the driver.
    """
    mask_with_intercept = genre_mask() + (1 << len(GENRES))
    terms = F.filter(
        F.lit(list(range(len(TERMS)))), lambda bit: F.getbit("mask", bit) == 1
    )
    sums = F.sum("n").alias("n"), F.sum("total").alias("total")
    entries = (
        ratings.filter(is_in_rating_range())
        .groupBy("movie_id")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
        .join(movies, "movie_id")
        .groupBy(mask_with_intercept.alias("mask"))
        .agg(*sums)
        .withColumn("row", F.explode(terms))
        .withColumn("column", F.explode(terms))
        .groupBy("row", "column")
        .agg(*sums)
        .collect()
    )
    counts = np.zeros((len(TERMS), len(TERMS)), dtype=np.int64)
    totals = np.zeros(len(TERMS))
    for row, column, n, total in entries:
        counts[row, column] = n
        if row == column:
            totals[row] = total

    # With no ratings the intercept is undetermined, so penalize it to force it to zero.
    penalties = [penalty] * len(GENRES) + [0.0 if entries else 1.0]
    coefficients = np.linalg.solve(counts + np.diag(penalties), totals)
    effects = pa.table(
        {"term": TERMS, "n": counts.diagonal().copy(), "coefficient": coefficients}
    )
    return ratings.sparkSession.createDataFrame(effects)
