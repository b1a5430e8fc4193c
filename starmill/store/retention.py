"""Purge users who have been inactive for the full retention period.

A store retains superseded files, and the library never deletes data under a caller-supplied path.
A purge therefore writes a target store under a new root, whose files have never contained the
purged users. Once readers have migrated, the owner of the old root is responsible for expiring it.
"""

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.concurrency import map_concurrently, run_concurrently
from starmill.features.statistics import compute_rating_statistics
from starmill.functions.payloads import entity_key
from starmill.operators.joins import lookup_join
from starmill.operators.tables import union_all
from starmill.schemas import ENTITIES, MOVIE, USER
from starmill.storage import files
from starmill.storage.scratch import materialize, release
from starmill.store.feature_store import FeatureStore

RETENTION_DAYS = 1_825
PERSONAL_INPUTS = ("ratings", "tags")

# Version of the entries that were copied unchanged to the target store.
MIGRATED_VERSION = 1


def purge_inactive_users(
    source: FeatureStore, target: FeatureStore, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Copy ``source`` to ``target``, excluding users inactive for at least ``retention_days``.

    Their ratings, tags and features are dropped, along with movies that only they rated. Other
    movies they rated are recomputed and republished. Rows with a null user id and users with
    unknown recency are retained. Quarantined records cannot be traced to a user, so none are
    copied.

    Call again to resume an interrupted purge, provided that ``source`` has not changed.
    Returns every key in ``source`` with its ``action`` (deleted, replaced or kept) and its
    ``removed_ratings`` and ``removed_tags`` counts.
    """
    if retention_days < 1:
        raise ValueError("The retention period must be at least one day")
    if files.list_names(source.spark, f"{source.root}/state/*"):
        raise ValueError(
            f"{source.root} follows a feed, whose ratings are not among its inputs"
        )
    users, movies = (source.load_offline(entity) for entity in (USER, MOVIE))
    names = [
        name
        for name in PERSONAL_INPUTS
        if name == "ratings" or source.input(name).exists()
    ]
    inputs = {name: _drop_quarantined(source.input(name).read()) for name in names}
    _claim_target_root(target, source, retention_days)

    # The latest rating is never purged, so the retained users' features do not change.
    is_inactive = F.coalesce(
        F.col("days_since_last_rating") >= retention_days, F.lit(False)
    )
    inactive_users = materialize(users.filter(is_inactive).select("user_id"))

    def migrate_input(name: str) -> None:
        retained_df = lookup_join(inputs[name], inactive_users, "user_id", "anti")
        target.input(name).replace(retained_df.select(*inputs[name].columns), "erased")

    removed_counts, *_ = run_concurrently(
        source.spark,
        lambda: materialize(_count_erased_rows(inputs, inactive_users)),
        lambda: map_concurrently(source.spark, migrate_input, names),
        lambda: target.snapshot(USER).replace(users.filter(~is_inactive), "erased"),
    )
    affected_keys = removed_counts.filter(F.col("removed_ratings") > 0).select(
        "store_key"
    )
    key_matches = entity_key(MOVIE.name, "movie_id") == F.col("store_key")
    statistics = compute_rating_statistics(target.input("ratings").read(), MOVIE)
    statistics = materialize(statistics.join(affected_keys, key_matches, "semi"))

    def refresh_statistics(features: DataFrame) -> DataFrame:
        catalog_df = features.drop(*statistics.drop("movie_id").columns)
        return lookup_join(catalog_df, statistics, "movie_id", "inner").select(
            *features.columns
        )

    snapshot = movies.join(affected_keys, key_matches, "anti").unionByName(
        refresh_statistics(movies)
    )
    entries = source.serving.entries()
    served_movies, *_ = run_concurrently(
        source.spark,
        lambda: source.records_for(MOVIE, statistics),
        lambda: target.snapshot(MOVIE).replace(snapshot, "erased"),
        lambda: target.serving.restore(
            entries.join(affected_keys, "store_key", "anti"), "carried"
        ),
    )
    target.serving.publish(
        refresh_statistics(served_movies),
        MOVIE.name,
        "movie_id",
        label="erased",
        known_unique=True,
    )
    report = materialize(
        _build_erasure_report(
            entries, target.serving.versioned_entries(), removed_counts
        )
    )
    release(inactive_users, removed_counts, statistics, served_movies)
    return report


def _drop_quarantined(df: DataFrame) -> DataFrame:
    """Drop the quarantined rows that a CSV load stores alongside the accepted rows."""
    if "rejected_text" not in df.columns:
        return df
    return df.filter(F.col("outcome") == "accepted").drop("outcome", "rejected_text")


def _claim_target_root(
    target: FeatureStore, source: FeatureStore, retention_days: int
) -> None:
    """Claim the target root with a marker file.

    The root must be empty or already claimed by this same purge, so it cannot hold leftover data.
    """
    tables = [*map(source.input, PERSONAL_INPUTS), *map(source.snapshot, ENTITIES)]
    signature = (
        retention_days,
        source.serving.version(),
        [table.live_parts() for table in tables],
    )
    marker = f"_erasure-{hashlib.sha256(repr(signature).encode()).hexdigest()[:16]}"
    existing_names = files.list_names(source.spark, f"{target.root}/*")
    if not existing_names:
        files.write_bytes(source.spark, f"{target.root}/{marker}", b"")
    elif marker not in existing_names:
        raise FileExistsError(
            f"{target.root} holds other files than those of this erasure"
        )


def _count_erased_rows(
    inputs: Mapping[str, DataFrame], inactive_users: DataFrame
) -> DataFrame:
    """Count the inactive users' rows in each input, per user key and movie key."""
    keys = F.array(*(entity_key(entity.name, entity.id_column) for entity in ENTITIES))
    df = union_all(
        table.select("user_id", "movie_id", F.lit(name).alias("input"))
        for name, table in inputs.items()
    )
    removed = lookup_join(df, inactive_users, "user_id", "semi").withColumn(
        "store_key", F.explode(keys)
    )
    return removed.groupBy("store_key").agg(
        *(
            F.count_if(F.col("input") == name).alias(f"removed_{name}")
            for name in PERSONAL_INPUTS
        )
    )


def _build_erasure_report(
    before: DataFrame, after: DataFrame, removed_counts: DataFrame
) -> DataFrame:
    version = F.col("version")
    action = F.when(version.isNull(), "deleted").when(
        version > MIGRATED_VERSION, "replaced"
    )
    return (
        before.select("store_key")
        .join(after.select("store_key", "version"), "store_key", "left")
        .select("store_key", action.otherwise("kept").alias("action"))
        .join(removed_counts, "store_key", "left")
        .fillna(0)
    )
