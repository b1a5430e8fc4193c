"""Spark utilities shared by the operators: row keys, Arrow UDFs and checkpointing."""

from collections.abc import Callable, Iterator, Sequence
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starmill.llm.buffers import slice_by_size
from starmill.operators.sizing import (
    FULL_TASK_BYTES,
    estimate_size_bytes,
    estimate_task_count,
)
from starmill.storage.scratch import materialize

Value = TypeVar("Value")

ROW_KEY = ["id", "digest"]
SLICE_BYTES = 2**20
MAX_BROADCAST_BYTES = 2**26
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2**22


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def sanitize_text(column: str = "text") -> Column:
    """Replace invalid UTF-8 in a text column, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def row_key() -> list[Column]:
    """Return the ``id`` and ``digest`` key columns.

    They identify and order documents even when ids are null or duplicated.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"),
        F.xxhash64("text", F.isnull("doc_id")).alias("digest"),
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_row_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add the row key under unused column names, and return the DataFrame and those names."""
    key_cols = [unique_column_name(docs, f"_{name}") for name in ROW_KEY]
    return docs.withColumns(dict(zip(key_cols, row_key()))), key_cols


def join_on_row_key(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``results_df``, which must have at most one row per row key."""
    keyed_df, key_cols = with_row_key(docs)
    struct_col = unique_column_name(docs, "_found")
    value_cols = [name for name in results_df.columns if name not in ROW_KEY]
    joined_df = keyed_df.join(
        results_df.select(*ROW_KEY, F.struct(*value_cols)).toDF(*key_cols, struct_col),
        key_cols,
        "left",
    )
    return joined_df.withColumns(
        {name: F.col(struct_col)[name] for name in value_cols}
    ).drop(*key_cols, struct_col)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Several copies of each batch are held in JVM off-heap memory and in the Python worker.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    output_ddl: str,
    func: Callable[..., Sequence],
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying ``func`` to Arrow arrays of ``input_cols``.

    ``func`` is called on row slices sized to keep the first input within ``slice_size``.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    arrow_fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(batch.field(0), slice_size):
                results = zip(
                    func(*batch[row_slice].flatten()), arrow_fields, strict=True
                )
                columns = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    struct_col = unique_column_name(df, "_computed")
    # Mark the UDF nondeterministic so that a downstream filter does not evaluate it again.
    compute_udf = compute_columns.asNondeterministic()
    input_struct = F.struct(
        *(column.alias(f"_{i}") for i, column in enumerate(input_cols))
    )
    df = df.withColumn(struct_col, compute_udf(input_struct))
    return df.withColumns(
        {field: F.col(struct_col)[field] for field in schema.names}
    ).drop(struct_col)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input with few files across all cores. Larger ones are split on scan."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = estimate_task_count(df)
    if (
        0 < len(df.inputFiles()) < n_tasks
        and estimate_size_bytes(df) < n_cores * FULL_TASK_BYTES
    ):
        return df.repartition(n_tasks)
    return df


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Materialize a step's result to shared storage and clean up its shuffle files immediately."""
    limit_arrow_batch_size(df.sparkSession)
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


class SharedBroadcast(Generic[Value]):
    """A size-limited broadcast of a model or index, deserialized once per Python worker."""

    def __init__(self, spark: SparkSession, value: Value):
        serialized = cloudpickle.dumps(value)
        if len(serialized) > MAX_BROADCAST_BYTES:
            raise ValueError(
                f"{type(value).__name__} exceeds {MAX_BROADCAST_BYTES} bytes"
            )
        self._broadcast = spark.sparkContext.broadcast({"packed": serialized})

    @property
    def value(self) -> Value:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]
