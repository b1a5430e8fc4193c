"""Predict a movie's genre from its user tags."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.catalog import genre_flags
from starmill.functions.values import all_not_null
from starmill.operators.joins import lookup_join
from starmill.schemas import GENRE_FLAGS, GENRES
from starmill.storage.scratch import materialize

PRIOR_MOVIES = 5


def build_movie_tags(tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Materialize one row per catalog movie and normalized tag, with ``uses`` and ``genres``."""
    counts = (
        tags.select("movie_id", F.lower(F.trim("tag")).alias("tag"))
        .filter(all_not_null("movie_id") & (F.col("tag") != ""))
        .groupBy("movie_id", "tag")
        .agg(F.count("*").alias("uses"))
    )
    return materialize(
        lookup_join(counts, movies.select("movie_id", "genres"), "movie_id", "inner")
    )


class TagGenreModel(NamedTuple):
    """One-vs-rest naive Bayes model with genre priors and per-tag log-likelihood ratios.

    ``evidence`` has one row per tag and stays distributed, so the vocabulary can be any size.
    """

    shares: dict[str, float]
    evidence: DataFrame

    @staticmethod
    def fit(movie_tags: DataFrame) -> "TagGenreModel":
        """Fit on the ``build_movie_tags`` rows of labeled movies."""
        labeled = movie_tags.select("movie_id", "tag", *genre_flags())
        smoothed_priors = (
            ((F.count_if(F.col(flag) == 1) + 1) / (F.count("*") + 2)).alias(flag)
            for flag in GENRE_FLAGS
        )
        priors = labeled.drop("tag").distinct().agg(*smoothed_priors).head().asDict()

        def log_odds_ratio(flag: str) -> Column:
            posterior = (F.sum(flag) + PRIOR_MOVIES * priors[flag]) / (
                F.count("*") + PRIOR_MOVIES
            )
            return (_log_odds(posterior) - _log_odds(F.lit(priors[flag]))).alias(flag)

        return TagGenreModel(
            priors, labeled.groupBy("tag").agg(*map(log_odds_ratio, GENRE_FLAGS))
        )

    def predict(self, movie_tags: DataFrame, *keep_cols: str) -> DataFrame:
        """Return each movie's ``predicted_genre``, the most common genre if all tags are unseen."""
        weight = F.log2(F.col("uses") + 1)

        def score_genre(label: str, flag: str) -> Column:
            tag_score = F.coalesce(F.sum(weight * F.col(flag)), F.lit(0.0))
            log_odds = _log_odds(F.lit(self.shares[flag])) + tag_score
            return F.struct(
                F.round(log_odds, 9).alias("log_odds"), F.lit(label).alias("label")
            )

        top_genre = F.greatest(*map(score_genre, GENRES, GENRE_FLAGS)).label
        return (
            lookup_join(
                movie_tags.select("movie_id", "tag", "uses", *keep_cols),
                self.evidence,
                "tag",
            )
            .groupBy("movie_id", *keep_cols)
            .agg(top_genre.alias("predicted_genre"))
        )


def _log_odds(probability: Column) -> Column:
    return -F.ln(1 / probability - 1)
