"""Document quality classification using a byte-level CNN over overlapping chunks.

The network scores each chunk from its max-pooled filter activations. A logistic regression, fitted
on whole documents, combines the mean and minimum chunk scores into one probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm import corpus
from starmill.llm.convnet import ByteConvNet, ConvNetConfig, ByteWindows
from starmill.llm.sampling import SampleLimit, draw_balanced_sample

DEFAULT_NETWORK_CONFIG = ConvNetConfig(window_bytes=192, steps=800)
NEWTON_STEPS = 25
L2_PENALTY = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A chunk-scoring network and the logistic regression weights that combine its scores."""

    network: ByteConvNet
    combiner: np.ndarray

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return _sigmoid(
            _summarize_chunk_scores(self.network, texts) @ self.combiner
        ).round(6)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(),
    design: ConvNetConfig = DEFAULT_NETWORK_CONFIG,
) -> QualityModel:
    """Train a model on ``labels.quality`` (1 = high, 0 = low), using a sample bounded by ``limit``.

    Other label values and null IDs are ignored. A document with both labels counts once per class.
    If either class has no examples, the model always predicts the smoothed positive label rate.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    valid_labels = valid_labels.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )
    sample = draw_balanced_sample(docs, valid_labels, limit)
    network = ByteConvNet(2, design)
    prior_log_odds = np.log(
        (sample.class_sizes.get(1, 0) + 1) / (sample.class_sizes.get(0, 0) + 1)
    )
    if len(set(sample.labels)) < 2:
        return QualityModel(network, np.array([0, 0, prior_log_odds]))

    targets = np.array(sample.labels)
    network.fit(ByteWindows(sample.texts, design), targets)
    weights = _fit_logistic_regression(
        _summarize_chunk_scores(network, sample.texts), targets
    )
    # The sample overrepresents the minority class, so correct the intercept to the corpus prior.
    weights[-1] += prior_log_odds - np.log(targets.mean() / (1 - targets.mean()))
    return QualityModel(network, weights)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a document is high quality, based only on its full text.

    A null or empty text is scored as one empty chunk.
    """
    broadcast_model = corpus.SharedBroadcast(docs.sparkSession, model)
    return corpus.with_arrow_columns(
        corpus.repartition_if_small(docs),
        [corpus.text_bytes()],
        "score double",
        lambda texts: [broadcast_model.value.predict(texts)],
    )


def _summarize_chunk_scores(network: ByteConvNet, texts: pa.Array) -> np.ndarray:
    """Return features for each text: mean chunk score, minimum chunk score and an intercept."""
    chunks = ByteWindows(texts, network.design)
    chunk_scores = network.probabilities(chunks)[:, 1:]
    min_scores = np.minimum.reduceat(chunk_scores, chunks.firsts)
    return np.column_stack(
        [chunks.mean_per_text(chunk_scores), min_scores, np.ones(len(texts))]
    )


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + L2_PENALTY * weights
        hessian = features.T * (probs * (1 - probs)) @ features + L2_PENALTY * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
