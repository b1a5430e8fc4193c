"""Validity, freshness and drift checks for the serving store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.payloads import entity_key
from starmill.functions.ratings import clean_rating
from starmill.operators.distributions import ks_distances
from starmill.operators.entities import aggregate_per_entity
from starmill.operators.tables import union_all
from starmill.quality import checks, feature_tables
from starmill.schemas import ENTITIES, MOVIE, USER, Entity
from starmill.storage.scratch import materialize
from starmill.store.lookups import daily_lookup_counts, decode_stored_records

DRIFT_DECIMALS = 6


def check_records(entries: DataFrame) -> DataFrame:
    """Count missing fields and invalid values in the stored user and movie records."""

    def check_entity(entity: Entity, **extra_rules) -> DataFrame:
        records = decode_stored_records(entries, entity).drop("store_key")
        rules = {
            "no_nulls": checks.count_missing_values(records),
            "mean_in_range": feature_tables.flag_mean_out_of_range(entity),
            "single_rating_std_zero": feature_tables.flag_nonzero_single_rating_std(),
            **extra_rules,
        }
        return feature_tables.with_entity_name(
            entity, checks.run_checks(records, rules)
        )

    return check_entity(
        USER, recency_non_negative=feature_tables.flag_negative_recency()
    ).unionByName(
        check_entity(MOVIE, flags_binary=feature_tables.count_non_binary_flags())
    )


def reconcile(ratings: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare stored means with the ratings and label each key match, differs, missing or orphan."""
    source_means = aggregate_per_entity(
        ratings, F.avg(clean_rating()).alias("source_mean")
    ).withColumns(
        {"store_key": entity_key(F.col("entity"), "entity_id"), "rated": F.lit(True)}
    )
    stored_means = union_all(
        decode_stored_records(entries, entity, [entity.mean_column]).toDF(
            "store_key", "stored_mean"
        )
        for entity in ENTITIES
    ).withColumn("stored", F.lit(True))
    status = (
        F.when(F.isnull("stored"), "missing")
        .when(F.isnull("rated"), "orphan")
        .when(
            feature_tables.means_within_tolerance("stored_mean", "source_mean"), "match"
        )
        .otherwise("differs")
    )
    return source_means.join(stored_means, "store_key", "full").select(
        "store_key", "source_mean", "stored_mean", status.alias("status")
    )


def measure_lookup_staleness(
    requests: DataFrame, ratings: DataFrame, entries: DataFrame
) -> DataFrame:
    """Count the stale and missing lookups that a store refresh would fix, per day and entity.

    Keys are weighted by lookup count, since a stale key matters only if it is read. ``stale``
    lookups returned a mean that differs from the ratings; ``missing`` lookups found no record for
    an id that has ratings. ``mean_error`` is the mean absolute error of the served means.
    """
    lookup_count = F.col("count")
    abs_error = F.abs(F.col("stored_mean") - F.col("source_mean"))

    def count_lookups_where(condition: Column) -> Column:
        return F.sum(F.when(condition, lookup_count).otherwise(0))

    return (
        daily_lookup_counts(requests)
        .join(reconcile(ratings, entries), "store_key", "left")
        .groupBy("request_day", "entity")
        .agg(
            F.sum(lookup_count).alias("lookups"),
            count_lookups_where(F.col("status") == "differs").alias("stale"),
            count_lookups_where(F.col("status") == "missing").alias("missing"),
            F.try_divide(
                F.sum(lookup_count * abs_error),
                count_lookups_where(abs_error.isNotNull()),
            ).alias("mean_error"),
        )
    )


def measure_drift(features: DataFrame, entries: DataFrame, entity: Entity) -> DataFrame:
    """Measure each numeric feature's drift (KS distance) between the store and a fresh build."""
    stored_values = feature_tables.unpivot_numeric_features(
        decode_stored_records(entries, entity), entity
    )
    fresh_values = feature_tables.unpivot_numeric_features(features, entity)
    all_values = materialize(
        stored_values.withColumn("is_stored", F.lit(True)).unionByName(
            fresh_values.withColumn("is_stored", F.lit(False))
        )
    )
    is_stored = F.col("is_stored")
    value = F.col("value")
    summary = all_values.groupBy("feature").agg(
        F.count(F.when(is_stored, value)).alias("n_stored"),
        F.count(F.when(~is_stored, value)).alias("n_fresh"),
        F.avg(F.when(is_stored, value)).alias("mean_stored"),
        F.avg(F.when(~is_stored, value)).alias("mean_fresh"),
    )
    distances = ks_distances(
        all_values, ["feature"], F.round(value, DRIFT_DECIMALS), is_stored
    )
    return (
        feature_tables.list_numeric_features(all_values.sparkSession, entity)
        .join(summary, "feature", "left")
        .join(distances, "feature", "left")
        .fillna({"n_stored": 0, "n_fresh": 0})
        .drop("entity")
    )
