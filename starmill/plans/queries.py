"""Entry points that run the end-to-end jobs on a data directory.

Each job writes its store or report under ``root``, defaulting to its own scratch directory.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.concurrency import map_concurrently, run_concurrently
from starmill.functions.payloads import with_payload_fields
from starmill.functions.values import all_not_null
from starmill.operators.tables import union_all
from starmill.plans.exploration import explore
from starmill.plans.materialization import materialize_from_csv, refresh_store
from starmill.plans.previews import preview_movies, preview_users
from starmill.schemas import ENTITIES, MOVIE, USER
from starmill.sources.archive import restore_export
from starmill.sources.tables import read_table, read_tables
from starmill.storage.scratch import materialize, new_scratch_path
from starmill.store.feature_store import FeatureStore
from starmill.store.reports import build_served_features_report


def materialize_features(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Run the main job on the CSV exports and report the serving store's contents."""
    store, exports = run_concurrently(
        spark,
        lambda: _store_from_dump(spark, data_dir, root),
        lambda: _restore_exports(spark, data_dir, "ratings_csv", "movies_csv"),
    )
    version_before = store.serving.version()
    materialize_from_csv(spark, *exports, store.root)
    return build_served_features_report(store.serving, version_before)


def materialize_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure in the last publish and report served totals before and after restart."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    store = _store_from_dump(spark, data_dir)

    def fail_movie_publish(prefix: str, _written_df: DataFrame) -> None:
        if prefix == MOVIE.name:
            raise InterruptedError

    def read_served_totals(alias: str) -> DataFrame:
        entries = with_payload_fields(
            store.serving.entries(), USER.fields("total_ratings")
        )
        return entries.select("store_key", F.col("total_ratings").alias(alias))

    with suppress(InterruptedError):
        failing_store = FeatureStore(spark, store.root, audit=fail_movie_publish)
        refresh_store(failing_store, ratings, movies, run_id="drill")
    after_failure = materialize(read_served_totals("total_after_stop")).withColumn(
        "found", F.lit(True)
    )

    refresh_store(FeatureStore(spark, store.root), ratings, movies, run_id="drill")
    if not union_all(map(store.out_of_step, ENTITIES)).isEmpty():
        raise RuntimeError(
            "The restart left the offline and the serving store out of step"
        )
    return (
        read_served_totals("total_after_restart")
        .join(after_failure, "store_key", "left")
        .select(
            "store_key",
            all_not_null("found").alias("found_after_stop"),
            "total_after_stop",
            "total_after_restart",
        )
    )


def user_features_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the user feature table built from the CSV export."""
    return preview_users(spark, restore_export(spark, data_dir, "ratings_csv"))


def movie_features_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the movie feature table built from the CSV exports."""
    return preview_movies(
        spark, *_restore_exports(spark, data_dir, "ratings_csv", "movies_csv")
    )


def exploration_report(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Run the exploration job on the CSV exports and return its summary metrics."""
    paths = _restore_exports(spark, data_dir, "ratings_csv", "movies_csv", "tags_csv")
    return explore(spark, *paths, root or new_scratch_path(spark, "report"))["metrics"]


def _restore_exports(spark: SparkSession, data_dir: str, *names: str) -> list[str]:
    return map_concurrently(
        spark, lambda name: restore_export(spark, data_dir, name), names
    )


def _store_from_dump(
    spark: SparkSession, data_dir: str, root: str = ""
) -> FeatureStore:
    store = FeatureStore(spark, root or new_scratch_path(spark, "store"))
    store.serving.initialize(read_table(spark, data_dir, "online_store"))
    return store
