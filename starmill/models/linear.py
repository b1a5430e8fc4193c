"""Single-pass ridge regression.

Each task computes a partial Gram matrix, and only these small matrices are shuffled.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.arrays import register_pickle_by_value
from starmill.storage.versioned import VersionedTable

INTERCEPT = "intercept"

_VARIANCE_EPSILON = 1e-12


class LinearModel(NamedTuple):
    """An intercept and one weight per named input."""

    intercept: float
    weights: dict[str, float]

    def score(self, inputs: Mapping[str, Column]) -> Column:
        """Return the model's score as a column expression."""
        terms = (inputs[name] * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def rescaled(self, factor: float, shift: float) -> "LinearModel":
        """Return a model whose score is ``factor * score + shift``."""
        weights = {name: weight * factor for name, weight in self.weights.items()}
        return LinearModel(self.intercept * factor + shift, weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table of ``term`` and ``weight``."""
        terms = {INTERCEPT: self.intercept, **self.weights}
        table = pa.table({"term": list(terms), "weight": list(terms.values())})
        VersionedTable(spark, path).replace(spark.createDataFrame(table).coalesce(1))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LinearModel":
        """Read a saved model."""
        terms = dict(VersionedTable(spark, path).read().collect())
        return LinearModel(terms.pop(INTERCEPT), terms)


class LinearFit(NamedTuple):
    """A fitted model with its label mean and fraction of variance explained."""

    model: LinearModel
    label_mean: float
    explained: float


def fit_ridge(
    df: DataFrame, inputs: Mapping[str, Column], label: Column, penalty: float
) -> LinearFit | None:
    """Regress ``label`` on non-null inputs, or return ``None`` if there are no rows.

    ``penalty`` is multiplied by each input's variance, so the inputs need no standardization.
    """
    columns = [F.lit(1), *inputs.values(), label]
    gram = compute_gram_matrix(
        df.select(*(c.alias(f"x{i}") for i, c in enumerate(columns)))
    )
    if not gram[0, 0]:
        return None
    means = gram[0, 1:] / gram[0, 0]
    covariance = gram[1:, 1:] / gram[0, 0] - np.outer(means, means)
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]

    # Constant inputs get a penalty large enough to shrink their weights to zero.
    variances = cov_xx.diagonal()
    penalties = np.where(
        variances > _VARIANCE_EPSILON * (1 + means[:-1] ** 2), penalty * variances, 1.0
    )
    weights = np.linalg.solve(cov_xx + np.diag(penalties), cov_xy)
    intercept = float(means[-1] - weights @ means[:-1])
    model = LinearModel(intercept, dict(zip(inputs, weights.tolist())))
    explained_ratio = weights @ cov_xy / max(covariance[-1, -1], _VARIANCE_EPSILON)
    return LinearFit(model, float(means[-1]), float(explained_ratio))


def compute_gram_matrix(df: DataFrame) -> np.ndarray:
    """Compute the Gram matrix ``X.T @ X`` of a numeric DataFrame."""
    n_cols = len(df.columns)
    partials = df.mapInArrow(_compute_partial_gram_matrix, "cell bigint, total double")
    totals = partials.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    gram = np.zeros(n_cols * n_cols)
    gram[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    return gram.reshape(n_cols, n_cols)


def _compute_partial_gram_matrix(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    matrices = (
        np.array([c.to_numpy() for c in batch.columns], dtype=float)
        for batch in batches
    )
    gram = np.ravel(sum((matrix @ matrix.T for matrix in matrices), 0.0))
    yield pa.record_batch({"cell": np.arange(len(gram)), "total": gram})


register_pickle_by_value(__name__)
