"""Linear models that predict ratings from the user and movie feature tables."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.concurrency import run_concurrently
from starmill.features.movies import build_movie_features
from starmill.features.users import build_user_features
from starmill.functions.ratings import MAX_RATING, MIN_RATING, clamp_rating, is_like
from starmill.models.linear import LinearFit, LinearModel, fit_ridge
from starmill.operators.entities import join_entity_tables
from starmill.schemas import ENTITIES, GENRE_FLAGS, MOVIE, USER
from starmill.store.feature_store import FeatureStore

PRIOR_RATINGS = 3
L2_PENALTY = 1e-4

_MIN_FRACTION = 1e-6


class FeatureModel(ABC):
    """Base class for models persisted alongside the feature tables they were trained on.

    Training takes one pass over the rows once the features are built, and scoring always uses the
    saved model. Each model needs its own directory, but several can share a feature ``store``.
    """

    output: str
    untrained: LinearModel

    def __init__(
        self, spark: SparkSession, model_dir: str, store: FeatureStore | None = None
    ):
        self._spark = spark
        self._features = store or FeatureStore(spark, f"{model_dir}/features")
        self._model_path = f"{model_dir}/model"

    def fit(self, train_df: DataFrame, movies: DataFrame) -> float | None:
        """Build the feature tables from the training set, then ``train`` on it."""
        run_concurrently(
            self._spark,
            lambda: self._features.save_offline(USER, build_user_features(train_df)),
            lambda: self._features.save_offline(
                MOVIE, build_movie_features(train_df, movies)
            ),
        )
        return self.train(train_df)

    def train(self, train_df: DataFrame) -> float | None:
        """Train on rows covered by the offline snapshots, save, and return the label mean."""
        inputs = _build_model_inputs(own_rating=F.col("rating"))
        df = _join_features(
            train_df.select("user_id", "movie_id", "rating"), self._snapshots()
        )
        fit = fit_ridge(df, inputs, self._label(), L2_PENALTY)
        model = self._finish(fit) if fit else self.untrained
        model.save(self._spark, self._model_path)
        return fit.label_mean if fit else None

    def predict(self, df: DataFrame, online: bool = False) -> DataFrame:
        """Add the prediction and a ``cold`` flag, true if the user or movie has no features.

        Features are read from the offline snapshots or, if ``online``, from the serving store.
        """
        score = LinearModel.load(self._spark, self._model_path).score(
            _build_model_inputs()
        )
        is_cold_start = F.isnull("user_total_ratings") | F.isnull("movie_total_ratings")
        online_features = (
            self._features.records_for(entity, df) for entity in ENTITIES
        )
        return _join_features(
            df, online_features if online else self._snapshots()
        ).select(
            *df.columns,
            is_cold_start.alias("cold"),
            self._estimate(score).alias(self.output),
        )

    def _snapshots(self) -> list[DataFrame]:
        return [self._features.load_offline(entity) for entity in ENTITIES]

    @abstractmethod
    def _label(self) -> Column:
        """Return the label expression."""

    @abstractmethod
    def _finish(self, fit: LinearFit) -> LinearModel:
        """Convert the least-squares fit of the label into the model to save."""

    @abstractmethod
    def _estimate(self, score: Column) -> Column:
        """Convert the saved model's raw score into a prediction."""


class RatingRegression(FeatureModel):
    """Predicts the star rating that a user will give a movie."""

    output = "prediction"
    untrained = LinearModel((MIN_RATING + MAX_RATING) / 2, {})

    def _label(self) -> Column:
        return F.col("rating")

    def _finish(self, fit: LinearFit) -> LinearModel:
        return fit.model

    def _estimate(self, score: Column) -> Column:
        return clamp_rating(score)


class LikeClassifier(FeatureModel):
    """Predicts the probability that a user will give a movie four stars or more.

    Uses linear discriminant analysis. The log odds are a rescaled least-squares fit of the 0/1
    label (Hastie, Tibshirani and Friedman, 2009), which avoids the multiple passes that logistic
    regression requires.
    """

    output = "probability"
    untrained = LinearModel(0.0, {})

    def _label(self) -> Column:
        return is_like().cast("byte")

    def _finish(self, fit: LinearFit) -> LinearModel:
        prior = min(max(fit.label_mean, _MIN_FRACTION), 1 - _MIN_FRACTION)
        midpoint = prior + fit.explained * (0.5 - prior)
        slope = 1 / (max(1 - fit.explained, _MIN_FRACTION) * prior * (1 - prior))
        return fit.model.rescaled(
            slope, math.log(prior / (1 - prior)) - slope * midpoint
        )

    def _estimate(self, score: Column) -> Column:
        return 1 / (1 + F.exp(-score))


def area_under_roc(predictions: DataFrame, decimals: int = 5) -> float | None:
    """Compute the ROC AUC of ``probability`` against the ``liked`` label.

    Probabilities are rounded first to bound the number of rows the window has to sort.
    """
    counts = predictions.groupBy(F.round("probability", decimals).alias("level")).agg(
        F.count_if("liked").cast("double").alias("likes"),
        F.count_if(~F.col("liked")).alias("others"),
    )
    negatives_below = (
        F.sum("others").over(Window.orderBy("level")) - F.col("others") / 2
    )
    concordant = counts.withColumn("wins", F.col("likes") * negatives_below)
    return concordant.agg(
        F.try_divide(F.sum("wins"), F.sum("likes") * F.sum("others"))
    ).head()[0]


def _join_features(df: DataFrame, tables: Iterable[DataFrame]) -> DataFrame:
    """Join the numeric features from the user and movie tables."""
    features = (
        table.select(*entity.columns).drop("title")
        for entity, table in zip(ENTITIES, tables)
    )
    return join_entity_tables(df, *features)


def _build_model_inputs(own_rating: Column | None = None) -> dict[str, Column]:
    """Build named, non-null model inputs from the feature columns.

    A training row's own rating is excluded from the means to prevent target leakage. Otherwise the
    mean of a movie rated once would equal the label, and the model would overfit to such means.
    Stored features may include ratings far out of range, which must not dominate the fit.
    """
    inputs = {}
    for entity in ENTITIES:
        n = F.coalesce(f"{entity.name}_total_ratings", F.lit(0))
        total = n * clamp_rating(
            F.nanvl(f"{entity.name}_{entity.mean_column}", F.lit(None))
        )
        if own_rating is not None:
            n, total = n - 1, total - own_rating
        inputs[f"{entity.name}_evidence"] = total / (n + PRIOR_RATINGS)
        inputs[f"{entity.name}_doubt"] = PRIOR_RATINGS / (n + PRIOR_RATINGS)
        inputs[f"{entity.name}_volume"] = F.log1p(n)
        rating_std = F.col(f"{entity.name}_rating_std")
        inputs[f"{entity.name}_spread"] = F.when(rating_std <= MAX_RATING, rating_std)
    year = F.col("movie_release_year")
    inputs["idle_time"] = F.log1p("user_days_since_last_rating")
    inputs["active_time"] = F.log1p("user_activity_span_days")
    inputs["years_after_2000"] = F.when(year.between(1880, 2100), year - 2000)
    inputs.update({flag: F.col(f"movie_{flag}") for flag in GENRE_FLAGS})
    return {name: F.zeroifnull(value) for name, value in inputs.items()}
