"""Read the Parquet tables in a data directory using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from starmill.schemas import TABLES

BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the same data directory."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a table's existing and new files, reading about ``batch_bytes`` per micro-batch."""
    return stream_path(spark, f"{data_dir}/{name}.parquet", name, batch_bytes)


def stream_path(
    spark: SparkSession, path: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a Parquet file or directory using the schema of the table ``name``."""
    # The streaming file source only accepts a single file if its path is a glob pattern.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    pattern = f"{parent}{separator}{{{basename}}}"
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(pattern)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate the rating feed. Redelivered events are identical in every column."""
    return events.distinct()
