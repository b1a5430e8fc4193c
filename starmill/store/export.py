"""Export the serving store to a key-value server for low-latency lookups without Spark."""

from collections.abc import Callable, Iterator
from contextlib import closing
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_entries(
    entries: DataFrame,
    client_factory: Callable[[], Any],
    num_connections: int = 16,
    batch_size: int = 1_000,
) -> int:
    """Write each ``store_key`` and its ``payload`` to the server and return the number of keys.

    ``client_factory`` is called on the executors and returns a client with ``mset`` and ``close``.
    Writes are idempotent, so a failed task or export can be retried. The export is not atomic:
    readers see the keys update one batch at a time.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(client_factory()) as client:
            for batch in batches:
                for offset in range(0, len(batch), batch_size):
                    keys, payloads = (
                        batch.slice(offset, batch_size).to_pydict().values()
                    )
                    client.mset(dict(zip(keys, payloads)))
                yield pa.record_batch({"sent": [len(batch)]})

    partitioned = entries.select("store_key", "payload").repartition(
        num_connections, "store_key"
    )
    return (
        partitioned.mapInArrow(write_partition, "sent bigint")
        .agg(F.sum("sent"))
        .head()[0]
        or 0
    )


def redis_connector(url: str) -> Callable[[], Any]:
    """Return a Redis client factory. The ``redis`` package must also be installed on executors."""
    try:
        import redis
    except ImportError as error:
        raise RuntimeError(
            "Exporting to Redis needs the extra: starmill[redis]"
        ) from error
    return partial(redis.from_url, url)
