"""Streaming request scoring with a saved model and features from the serving store."""

from pyspark.sql import DataFrame, SparkSession

from starmill.models.feature_models import FeatureModel
from starmill.storage.versioned import VersionedTable
from starmill.streaming.job import StreamJob


class RequestScores(StreamJob):
    """Appends each request's prediction to a table, exactly once.

    Each micro-batch looks up the serving store's current features at processing time.
    """

    def __init__(self, spark: SparkSession, root: str, model: FeatureModel):
        super().__init__(spark, root)
        self._model = model
        self._scores = VersionedTable(spark, f"{root}/scores")

    def transform(self, requests: DataFrame) -> DataFrame:
        return requests.select("request_id", "user_id", "movie_id")

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self._scores.add(self._model.predict(batch, online=True), label)

    def result(self) -> DataFrame:
        id_fields = "request_id bigint, user_id bigint, movie_id bigint"
        return self._scores.read(
            or_empty=f"{id_fields}, cold boolean, {self._model.output} double"
        )
