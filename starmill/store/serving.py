"""The serving store: a table of ``store_key`` and JSON ``payload`` with atomic upserts."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.payloads import encode_payload, entity_key
from starmill.functions.values import all_not_null
from starmill.operators.joins import lookup_join
from starmill.operators.tables import latest_per_key
from starmill.schemas import TABLES
from starmill.storage.layouts import KeyedTable
from starmill.storage.versioned import VersionedTable

Audit = Callable[[str, DataFrame], None]

SMALL_LOOKUP_MAX_KEYS = 1_000

_DUMP_LABEL = "initial-dump"
_ENTRIES_SCHEMA = f"{TABLES['online_store']}, version int"


class ServingStore:
    """A key-value store of JSON payloads on shared storage.

    A publish is an upsert: it replaces the whole payload of each incoming key, preserves all other
    keys, and writes only the incoming rows. The optional ``audit`` callback receives the prefix
    and staged entries of each publish before the commit, and can abort it by raising.

    Every write increments the store's version and records it on the written entries, so a replica
    can be synced from ``entries(since=...)`` alone. If two writes run concurrently, the later one
    to finish raises ``ConcurrentWriteError`` and is safe to retry.
    """

    def __init__(self, spark: SparkSession, root: str, audit: Audit | None = None):
        self._audit = audit
        self._entries = KeyedTable(spark, f"{root}/entries", "store_key")
        self._unkeyed = VersionedTable(spark, f"{root}/unkeyed")

    def version(self) -> int:
        """Return the current version, which starts at 0 and increases with each committed write."""
        return self._entries.version()

    def initialize(self, entries: DataFrame) -> None:
        """Bootstrap a new store from a dump. Does nothing if the store has been written to."""
        if not self.version():
            self.restore(entries, _DUMP_LABEL)

    def dump_version(self) -> int:
        """Return the version of the dump loaded by ``initialize``, or 0 if none was loaded."""
        return int(self._entries.has_label(_DUMP_LABEL))

    def restore(self, entries: DataFrame, label: str = "") -> None:
        """Overwrite the store with a dump of unique keys and their payloads."""
        versioned_df = _with_next_version(
            entries.select("store_key", "payload"), self.version()
        )
        self._entries.replace(versioned_df, label)

    def entries(self, since: int = 0) -> DataFrame:
        """Return the current keys and payloads written after version ``since`` (default: all)."""
        return self.versioned_entries().filter(F.col("version") > since).drop("version")

    def entries_for(self, keys: DataFrame) -> DataFrame:
        """Return the current entries for the distinct ``store_key`` values in ``keys``.

        Small lookups read only the files that may contain their keys. Entries are filtered before
        deduplicating by version, so only the requested ones are shuffled.
        """
        parts = self._entries.live_parts()
        head_keys = [
            row.store_key
            for row in keys.filter(all_not_null("store_key")).head(
                SMALL_LOOKUP_MAX_KEYS + 1
            )
        ]
        full_scan = parts and len(head_keys) > SMALL_LOOKUP_MAX_KEYS
        stored_df = (
            self._entries.read_parts(*parts)
            if full_scan
            else self._read_files_with(head_keys)
        )
        requested_df = stored_df.join(keys, "store_key", "left_semi")
        return latest_per_key(requested_df, ["store_key"], ["version"]).drop("version")

    def versioned_entries(self) -> DataFrame:
        """Return all current keys and payloads, each with the ``version`` that wrote it."""
        return self._entries.read(or_empty=_ENTRIES_SCHEMA)

    def publish(
        self,
        df: DataFrame,
        prefix: str,
        id_column: str,
        *,
        order_by: str | None = None,
        fields: Sequence[str] | None = None,
        label: str = "",
        known_unique: bool = False,
    ) -> None:
        """Upsert each row's ``fields`` (default: all columns) under ``<prefix>:<id>``.

        Rows are deduplicated by id, keeping the one with the greatest ``order_by`` value. Without
        ``order_by``, a duplicate id fails the publish; set ``known_unique`` to skip that check for
        rows already grouped by id. A null id always fails the publish.

        Does nothing if ``label`` has already been committed. A large ``df`` is read twice, first
        to determine the key ranges.
        """
        if self._entries.has_label(label):
            return
        null_id_error = F.raise_error(f"Cannot publish a row without {id_column}")
        entries = (
            latest_per_key(df, [id_column], [order_by]) if order_by else df
        ).select(
            F.coalesce(entity_key(prefix, id_column), null_id_error).alias("store_key"),
            encode_payload(df, fields).alias("payload"),
        )
        base_version = self.version()
        part = self._entries.stage(_with_next_version(entries, base_version))
        staged_df = self._entries.read_parts(part).drop("version")
        if not (order_by or known_unique):
            _assert_unique_keys(
                staged_df, f"{id_column} repeats; name the column that orders its rows"
            )
        if self._audit:
            self._audit(prefix, staged_df)
        self._entries.commit(part, label, base_version)

    def compact(self) -> None:
        """Rewrite to one row per key in files of disjoint key ranges, so a point read opens one."""
        self._entries.compact()

    def key_ranges(self) -> DataFrame:
        """Return ``file_first_key`` and ``file_last_key`` for each key of a compacted store."""
        [part] = self._entries.live_parts()
        keys = self._entries.read_parts(part).select("store_key", "_metadata.file_name")
        ranges = keys.groupBy("file_name").agg(
            F.min("store_key").alias("file_first_key"),
            F.max("store_key").alias("file_last_key"),
        )
        return lookup_join(keys, ranges, "file_name").drop("file_name")

    def set_aside_unkeyed(
        self, df: DataFrame, prefix: str, id_column: str
    ) -> DataFrame:
        """Quarantine rows with a null id for inspection and return the publishable rows."""
        self._unkeyed.add(
            df.filter(~all_not_null(id_column)).select(
                F.lit(prefix).alias("prefix"), encode_payload(df).alias("payload")
            )
        )
        return df.filter(all_not_null(id_column))

    def unkeyed(self) -> DataFrame:
        """Return the ``prefix`` and ``payload`` of all rows quarantined for a null id."""
        return self._unkeyed.read(or_empty="prefix string, payload string")

    def get(self, prefix: str, entity_id: int) -> dict:
        """Return the record for one id, or an empty dict if it is missing or not a JSON object."""
        key = f"{prefix}:{int(entity_id)}"
        versions = self._read_files_with([key]).filter(F.col("store_key") == key)
        entry = versions.orderBy(F.desc("version")).head()
        try:
            record = json.loads(entry.payload) if entry else {}
        except json.JSONDecodeError:
            return {}
        return record if isinstance(record, dict) else {}

    def _read_files_with(self, keys: Sequence[str]) -> DataFrame:
        return self._entries.spark.read.schema(_ENTRIES_SCHEMA).parquet(
            *self._entries.files_with(keys)
        )


def _with_next_version(entries: DataFrame, base_version: int) -> DataFrame:
    return entries.withColumn("version", F.lit(base_version + 1))


def _assert_unique_keys(entries: DataFrame, error_message: str) -> None:
    """Raise if the staged entries have duplicate keys. Shuffles only keys, never payloads."""
    counts = entries.groupBy("store_key").count()
    counts.filter(F.col("count") > 1).select(F.raise_error(error_message)).collect()
