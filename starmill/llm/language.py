"""Language identification using a byte-level CNN trained on labelled documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm import corpus
from starmill.llm.convnet import ByteConvNet, ConvNetConfig, ByteWindows
from starmill.llm.sampling import SampleLimit, draw_balanced_sample

UNDETERMINED = "und"
MIN_SCORE = 0.5
TRUNCATED_FRACTION = 0.4


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its class labels."""

    languages: list[str]
    network: ByteConvNet | None

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its probability averaged over windows."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        windows = ByteWindows(pc.utf8_lower(texts), self.network.design)
        probs = windows.mean_per_text(self.network.probabilities(windows)).round(6)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages)[probs.argmax(axis=1)]
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            probs.max(axis=1) * has_letter,
        )


def fit_language_model(
    docs: DataFrame,
    limit: SampleLimit = SampleLimit(),
    design: ConvNetConfig = ConvNetConfig(),
) -> LanguageModel:
    """Train a model to predict ``lang`` from text, using a sample bounded by ``limit``.

    Rows with a null ID, language or text are excluded. If no rows remain, the returned model has
    no languages.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    sample = draw_balanced_sample(docs.filter(F.col("lang").isNotNull()), labels, limit)
    if not sample.labels:
        return LanguageModel([], None)
    languages, class_ids = np.unique(sample.labels, return_inverse=True)
    network = ByteConvNet(len(languages), design)
    network.fit(
        ByteWindows(pc.utf8_lower(sample.texts), design), class_ids, TRUNCATED_FRACTION
    )
    return LanguageModel(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on each document's full text.

    For mixed-language text, the score approximates the fraction in the dominant language. Ties are
    broken by language name. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages.
    """
    broadcast_model = corpus.SharedBroadcast(docs.sparkSession, model)
    return corpus.with_arrow_columns(
        corpus.repartition_if_small(docs),
        [corpus.sanitize_text()],
        "lang_pred string, score double",
        lambda texts: broadcast_model.value.predict(texts),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Matching rows are returned unchanged.
    """
    packed = docs.select("text", F.struct("*").alias("row"))
    is_allowed = F.col("lang_pred").isin(
        model.languages if languages is None else languages
    )
    condition = (
        is_allowed
        & (F.col("lang_pred") != UNDETERMINED)
        & (F.col("score") >= min_score)
    )
    return identify_languages(packed, model).filter(condition).select("row.*")
