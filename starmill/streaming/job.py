"""Base class for Structured Streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmill.storage import files
from starmill.storage.scratch import scratch_scope


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and outputs under one root directory.

    A job restarted with the same root resumes from the checkpoint. Spark then replays the
    in-flight micro-batch, so ``write_batch`` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def transform(self, *sources: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the sources."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch of output. A replayed batch has the same label."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def has_run(self) -> bool:
        """Return whether the checkpoint's offset log shows that any batch has started."""
        return bool(
            files.list_names(self.spark, f"{self.root}/checkpoint/offsets/[0-9]*")
        )

    def start(self, *sources: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with ``every`` as the trigger interval, or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(*sources)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *sources: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(*sources).awaitTermination()
        return self.result()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.write_batch(batch, f"batch-{batch_id}")
