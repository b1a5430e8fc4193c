"""Exactly-once ingestion of the rating feed, used as the source for downstream jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.ratings import is_in_rating_range, clean_rating
from starmill.functions.time import DAY_SECONDS, utc_date
from starmill.functions.values import all_not_null
from starmill.schemas import TABLES
from starmill.sources.tables import BATCH_BYTES, deduplicate_events
from starmill.storage import files
from starmill.streaming.job import StreamJob

MAX_DELAY_SECONDS = DAY_SECONDS

_INGESTED_SCHEMA = (
    f"{TABLES['rating_feed']}, status string, output string, received_day date"
)


def delivery_delay() -> Column:
    """Return the seconds from event time to arrival; negative if the sender's clock is ahead."""
    return F.col("received_ts") - F.col("ts")


def is_on_time() -> Column:
    """Return whether the delivery delay is between zero and ``MAX_DELAY_SECONDS``."""
    return delivery_delay().between(0, MAX_DELAY_SECONDS)


class RatingIngest(StreamJob):
    """Appends deduplicated events to the accepted or quarantine output, partitioned by arrival day.

    An event can be redelivered arbitrarily late, so a watermark cannot bound the deduplication
    state. However, a duplicate keeps its ``received_ts`` and maps to the same day partition as the
    original. Each batch is therefore anti-joined against only the partitions it touches. This
    requires no streaming state and makes replayed or partially written batches idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._path = f"{root}/events"
        files.create_folder(spark, self._path)

    def transform(self, feed: DataFrame) -> DataFrame:
        is_valid = (
            all_not_null("user_id", "movie_id", "rating", "ts") & is_in_rating_range()
        )
        status = (
            F.when(~is_valid, "invalid")
            .when(delivery_delay() > MAX_DELAY_SECONDS, "late")
            .otherwise("ok")
        )
        return feed.withColumns(
            {
                "rating": clean_rating(),
                "status": status,
                "output": F.when(is_valid, "accepted").otherwise("quarantine"),
                "received_day": utc_date("received_ts"),
            }
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        days = batch.agg(F.collect_set("received_day")).head()[0]
        existing_events = self._landed().filter(F.col("received_day").isin(days))
        new_events = deduplicate_events(batch).join(
            existing_events, "event_id", "left_anti"
        )
        new_events.write.partitionBy("output", "received_day").parquet(
            self._path, mode="append"
        )

    def accepted(self) -> DataFrame:
        """Return the valid events, including late arrivals."""
        return self._output("accepted")

    def quarantined(self) -> DataFrame:
        """Return the events with a null required field or an out-of-range rating."""
        return self._output("quarantine")

    def result(self) -> DataFrame:
        return self._output("accepted", "quarantine")

    def events(self) -> DataFrame:
        """Return a deduplicated stream of all ingested events, including invalid ones."""
        reader = self.spark.readStream.schema(TABLES["rating_feed"])
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
        return reader.parquet(self._path, recursiveFileLookup=True)

    def _landed(self) -> DataFrame:
        return self.spark.read.schema(_INGESTED_SCHEMA).parquet(self._path)

    def _output(self, *outputs: str) -> DataFrame:
        return (
            self._landed()
            .filter(F.col("output").isin(*outputs))
            .select(
                "event_id",
                "user_id",
                "movie_id",
                "rating",
                "ts",
                "received_day",
                "status",
            )
        )
