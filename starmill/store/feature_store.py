"""Feature store that keeps offline snapshots and the serving store under one root."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.payloads import encode_payload, entity_key, has_prefix
from starmill.schemas import Entity
from starmill.storage.scratch import materialize, release
from starmill.storage.versioned import VersionedTable
from starmill.store.lookups import look_up, get_requested_keys, decode_stored_records
from starmill.store.serving import Audit, ServingStore


class FeatureStore:
    """Feature tables for training (``<root>/offline``) and serving (``<root>/serving``).

    The directories are created on the first save.
    """

    def __init__(self, spark: SparkSession, root: str, audit: Audit | None = None):
        self.spark = spark
        self.root = root
        self.serving = ServingStore(spark, f"{root}/serving", audit)
        self._snapshots: dict[str, VersionedTable] = {}

    def save(
        self,
        entity: Entity,
        features: DataFrame,
        order_by: str | None = None,
        run_id: str = "",
        known_unique: bool = False,
    ) -> None:
        """Overwrite the entity's offline snapshot, then publish its rows to the serving store.

        ``order_by`` names a helper column that determines which row is served for a duplicate id;
        it is not written to either store. With a ``run_id``, steps already completed under that id
        are skipped, so a restarted job resumes where it stopped. ``known_unique`` skips the
        duplicate id check.
        """
        label = run_id and f"{run_id}-{entity.name}"
        fields = [name for name in features.columns if name != order_by]
        if order_by:
            publish_df = materialize(features)
            self.snapshot(entity).replace(publish_df.select(*fields), label)
        else:
            publish_df = self.snapshot(entity).replace(features, label)
        self.serving.publish(
            publish_df,
            entity.name,
            entity.id_column,
            order_by=order_by,
            fields=fields,
            label=label,
            known_unique=known_unique,
        )
        release(publish_df)

    def update(self, entity: Entity, features: DataFrame) -> None:
        """Like ``save``, but publish only new or changed rows. Expects one row per id."""
        snapshot = self.snapshot(entity).replace(features.select(*entity.columns))
        key_matches = entity_key(entity.name, entity.id_column) == F.col("store_key")
        changed_df = materialize(
            snapshot.join(self.out_of_step(entity), key_matches, "left_semi")
        )
        if not changed_df.isEmpty():
            self.serving.publish(
                changed_df, entity.name, entity.id_column, known_unique=True
            )
        release(changed_df)

    def save_offline(self, entity: Entity, features: DataFrame) -> None:
        """Overwrite the entity's offline snapshot without updating the serving store."""
        self.snapshot(entity).replace(features)

    def load_offline(self, entity: Entity) -> DataFrame:
        """Read the entity's offline snapshot. Raises ``FileNotFoundError`` if none was saved."""
        return self.snapshot(entity).read()

    def snapshot_folder(self, entity: Entity) -> str:
        """Return a directory of plain Parquet files containing only the current snapshot.

        Later saves do not modify it. Raises ``FileNotFoundError`` if no snapshot was saved.
        """
        return self.snapshot(entity).current_folder()

    def state_folder(self, entity: Entity) -> str:
        """Return the directory where incremental and streaming jobs keep aggregation state."""
        return f"{self.root}/state/{entity.name}_features"

    def get(self, entity: Entity, entity_id: int) -> dict:
        """Return the served features of one user or movie, or an empty dict on a miss."""
        return self.serving.get(entity.name, entity_id)

    def look_up(
        self, entity: Entity, requests: DataFrame, fields: Sequence[str] = ()
    ) -> DataFrame:
        """Add a ``found`` flag and the served features to every row of ``requests``."""
        entries = self.serving.entries_for(get_requested_keys(requests, entity))
        return look_up(requests, entries, entity, fields)

    def records_for(self, entity: Entity, requests: DataFrame) -> DataFrame:
        """Materialize and return the served features for the ids in ``requests``."""
        entries = self.serving.entries_for(get_requested_keys(requests, entity))
        return materialize(
            decode_stored_records(entries, entity).select(*entity.columns)
        )

    def out_of_step(self, entity: Entity) -> DataFrame:
        """Return the offline snapshot's keys whose serving entries are missing or different.

        Payloads are compared by their 64-bit hashes to avoid shuffling them.
        """
        snapshot = self.load_offline(entity)
        expected_hashes = snapshot.select(
            entity_key(entity.name, entity.id_column).alias("store_key"),
            F.xxhash64(encode_payload(snapshot)).alias("expected"),
        )
        entries = self.serving.entries().filter(has_prefix(entity.name))
        served_hashes = entries.select(
            "store_key", F.xxhash64("payload").alias("served")
        )
        return (
            expected_hashes.join(served_hashes, "store_key", "left")
            .groupBy("store_key")
            .agg(F.count_if(F.col("expected") == F.col("served")).alias("rows_served"))
            .filter(F.col("rows_served") == 0)
            .select("store_key")
        )

    def snapshot(self, entity: Entity) -> VersionedTable:
        """Return the table that holds the entity's offline snapshot."""
        path = f"{self.root}/offline/{entity.name}_features"
        return self._snapshots.setdefault(entity.name, VersionedTable(self.spark, path))

    def input(self, name: str) -> VersionedTable:
        """Return the stored copy of a source table for the features, such as ``ratings``."""
        return VersionedTable(self.spark, f"{self.root}/inputs/{name}")
