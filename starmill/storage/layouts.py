"""Versioned table layouts that support partition pruning and file skipping."""

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.sizing import BUCKET_BYTES, estimate_size_bytes
from starmill.operators.tables import union_all, upsert
from starmill.storage import files
from starmill.storage.versioned import Merge, VersionedTable

FILE_BYTES = 2**27
MIN_COMPACTED_FILES = 4
KEY_RANGES = "_key_ranges.json"


class DailyTable(VersionedTable):
    """A versioned table whose parts are partitioned by the ``day`` column."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str, merge: Merge = union_all
    ):
        super().__init__(spark, root, merge)
        self._schema = schema

    def read_days(self, days: Sequence[int]) -> DataFrame:
        """Read the given days from the current snapshot."""
        return self.read(or_empty=self._schema).filter(F.col("day").isin(days))

    def read_parts(self, *parts: str) -> DataFrame:
        reader = self.spark.read.schema(self._schema)
        return union_all(reader.parquet(f"{self.root}/{part}") for part in parts)

    def stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        return super().stage(rows.hint("rebalance", "day"), ["day", *partition_by])


class KeyedTable(VersionedTable):
    """A versioned table that upserts on a string key.

    The files in each part cover disjoint key ranges, which are recorded in a sidecar file.
    """

    def __init__(self, spark: SparkSession, root: str, key: str):
        super().__init__(spark, root, lambda parts: upsert(parts, [key]))
        self._key = key
        self._ranges: dict[str, list[list[str]]] = {}

    def files_with(self, keys: Iterable[str]) -> list[str]:
        """Return live files whose range covers any of ``keys``, at most one per key per part."""
        keys = sorted(keys)
        return [
            f"{self.root}/{part}/{file_name}"
            for part in self.live_parts()
            for file_name, min_key, max_key in self.key_ranges(part)
            if bisect_left(keys, min_key) < bisect_right(keys, max_key)
        ]

    def key_ranges(self, part: str) -> list[list[str]]:
        """Return ``[file_name, min_key, max_key]`` for each file in a part."""
        if part not in self._ranges:
            ranges_json = files.read_bytes(
                self.spark, f"{self.root}/{part}/{KEY_RANGES}"
            )
            self._ranges[part] = json.loads(ranges_json)
        return self._ranges[part]

    def compact(self) -> None:
        """Compact the table into one part. Fails with no effect if another write commits first."""
        base_version = self.version()
        parts = self.live_parts()
        if parts:
            size_bytes = sum(map(self._bytes_of, parts))
            num_files = max(MIN_COMPACTED_FILES, math.ceil(size_bytes / FILE_BYTES))
            part = self._stage_ranges(
                self._merged(parts).repartitionByRange(num_files, self._key)
            )
            self.replace_by(part, "", base_version)

    def stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        # Write a small part as a single file to avoid the sampling pass of range partitioning.
        is_small = estimate_size_bytes(rows) <= BUCKET_BYTES
        partitioned_rows = (
            rows.repartition(1) if is_small else rows.repartitionByRange(self._key)
        )
        return self._stage_ranges(partitioned_rows)

    def _stage_ranges(self, partitioned_rows: DataFrame) -> str:
        part = super().stage(partitioned_rows.sortWithinPartitions(self._key))
        rows_by_file = self.read_parts(part).groupBy("_metadata.file_name")
        ranges_json = json.dumps(
            rows_by_file.agg(F.min(self._key), F.max(self._key)).collect()
        )
        files.write_bytes(
            self.spark, f"{self.root}/{part}/{KEY_RANGES}", ranges_json.encode()
        )
        return part
