"""Batch feature lookups against the serving store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.payloads import entity_key, has_prefix, with_payload_fields
from starmill.functions.time import utc_date
from starmill.functions.values import all_not_null
from starmill.operators.entities import explode_by_entity
from starmill.operators.joins import lookup_join
from starmill.schemas import Entity


def decode_stored_records(
    entries: DataFrame, entity: Entity, fields: Sequence[str] = ()
) -> DataFrame:
    """Return the key and decoded ``fields`` (default: all) for each of the entity's entries."""
    field_types = entity.fields(*(fields or entity.columns))
    return with_payload_fields(
        entries.filter(has_prefix(entity.name)), field_types
    ).drop("payload")


def get_requested_keys(requests: DataFrame, entity: Entity) -> DataFrame:
    """Return the ``store_key`` of each distinct id in ``requests``."""
    ids = requests.select(entity.id_column).distinct()
    return ids.select(entity_key(entity.name, entity.id_column).alias("store_key"))


def decode_requested_records(
    requests: DataFrame, entries: DataFrame, entity: Entity, fields: Sequence[str]
) -> DataFrame:
    """Return the id, ``found`` (always true) and decoded ``fields`` of the requested entries.

    Only requested entries are decoded, and only once each, even if requested repeatedly.
    """
    requested_entries = entries.join(
        get_requested_keys(requests, entity), "store_key", "left_semi"
    )
    records = decode_stored_records(requested_entries, entity, fields)
    entity_id = F.substring_index("store_key", ":", -1).try_cast("long")
    return records.select(
        entity_id.alias(entity.id_column), F.lit(True).alias("found"), *fields
    )


def look_up(
    requests: DataFrame, entries: DataFrame, entity: Entity, fields: Sequence[str] = ()
) -> DataFrame:
    """Add a ``found`` flag and the stored ``fields`` (default: all features) to every request."""
    fields = list(fields or entity.features)
    records = decode_requested_records(requests, entries, entity, fields)
    return lookup_join(requests, records, entity.id_column).select(
        *requests.columns, all_not_null("found").alias("found"), *fields
    )


def daily_lookup_counts(requests: DataFrame) -> DataFrame:
    """Count lookups per day and ``store_key``. The key is null when the id is null."""
    return (
        explode_by_entity(requests, utc_date("ts").alias("request_day"))
        .groupBy("request_day", "entity", "entity_id")
        .count()
        .withColumn("store_key", entity_key(F.col("entity"), "entity_id"))
    )


def daily_hit_rates(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute the lookup hit rate and the number of distinct missed ids per day and entity."""
    stored_keys = entries.select("store_key", F.lit(True).alias("stored"))
    is_hit = all_not_null("stored")
    has_id = all_not_null("entity_id")
    return (
        daily_lookup_counts(requests)
        .join(stored_keys, "store_key", "left")
        .groupBy("request_day", "entity")
        .agg(
            F.sum("count").alias("lookups"),
            F.sum(F.when(is_hit, F.col("count")).otherwise(0)).alias("hits"),
            F.sum(F.when(~has_id, F.col("count")).otherwise(0)).alias("null_ids"),
            F.count_if(has_id & ~is_hit).alias("missed_ids"),
        )
        .withColumn("hit_rate", F.col("hits") / F.col("lookups"))
    )
