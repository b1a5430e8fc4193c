"""Feature store jobs that run on the tables in a data directory.

Jobs that write use the store under ``root`` if given, or a new store in a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from starmill.concurrency import run_concurrently
from starmill.features.movies import build_movie_features
from starmill.features.queries import movie_features, user_features
from starmill.features.users import build_user_features
from starmill.functions.payloads import with_payload_fields
from starmill.graph.bipartite import to_nodes
from starmill.operators.tables import select_by_prefix, union_all
from starmill.schemas import FLAG_PREFIX, MOVIE, USER, Entity
from starmill.sources.tables import deduplicate_events, read_table, read_tables
from starmill.storage.files import scoped_folder
from starmill.storage.scratch import new_scratch_path
from starmill.store.feature_store import FeatureStore
from starmill.store.lookups import daily_hit_rates, look_up
from starmill.store.reports import (
    build_serving_report,
    build_served_features_report,
    shared_feature_columns,
    with_actions,
)
from starmill.store.retention import purge_inactive_users


def save_user_features(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Upsert recomputed user features into a populated serving store and report its contents."""
    return _save(USER, user_features(spark, data_dir), data_dir, root)


def save_movie_features(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Upsert recomputed movie features into a populated serving store and report its contents."""
    return _save(MOVIE, movie_features(spark, data_dir), data_dir, root)


def offline_load_users(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Return the offline user snapshot after overwriting historical features with the feed's."""
    store = FeatureStore(spark, root or new_scratch_path(spark, "store"))
    store.save_offline(USER, user_features(spark, data_dir))
    feed = deduplicate_events(read_table(spark, data_dir, "rating_feed"))
    store.save_offline(USER, build_user_features(feed))
    return store.load_offline(USER)


def offline_load_movies(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Save the offline movie snapshot and read back only the id and genre flag columns."""
    store = FeatureStore(spark, root or new_scratch_path(spark, "store"))
    store.save_offline(MOVIE, movie_features(spark, data_dir))
    return select_by_prefix(store.load_offline(MOVIE), FLAG_PREFIX, keep=["movie_id"])


def serving_publish(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Publish each movie's latest edit under ``edit:<id>`` and return the decoded entries."""
    edits = read_table(spark, data_dir, "movie_edits")
    serving = FeatureStore(spark, root or new_scratch_path(spark, "store")).serving
    valid_edits = serving.set_aside_unkeyed(edits, "edit", "movie_id")
    serving.publish(valid_edits, "edit", "movie_id", order_by="edit_id")
    return with_payload_fields(serving.entries(), dict(edits.dtypes))


def compact_serving_store(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Publish both feature tables, compact, and return each key with its file's key range."""
    serving = FeatureStore(spark, root or new_scratch_path(spark, "store")).serving
    serving.initialize(read_table(spark, data_dir, "online_store"))
    version_before = serving.version()
    for entity, features in _build_feature_tables(
        *read_tables(spark, data_dir, "ratings", "movies")
    ):
        serving.publish(features, entity.name, entity.id_column, known_unique=True)
    serving.compact()
    columns = "store_key", "refreshed", "avg_rating", "total_ratings", "kept_payload"
    report = build_served_features_report(serving, version_before).select(*columns)
    return report.join(serving.key_ranges(), "store_key")


def export_offline_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a plain Parquet export of both snapshots after an update and an interrupted save."""
    store = FeatureStore(spark, new_scratch_path(spark, "store"))
    ratings, movies, feed = read_tables(
        spark, data_dir, "ratings", "movies", "rating_feed"
    )
    updates = _build_feature_tables(
        union_all([ratings, deduplicate_events(feed)]), movies
    )
    exports = []
    for (entity, original), (_, updated) in zip(
        _build_feature_tables(ratings, movies), updates
    ):
        store.save_offline(entity, original)
        previous_snapshot = store.load_offline(entity)
        store.save_offline(entity, updated)
        store.snapshot(entity).stage(previous_snapshot)
        exports.append(
            to_nodes(spark.read.parquet(store.snapshot_folder(entity)), entity)
        )
    return union_all(exports).select("entity", "entity_id", *shared_feature_columns())


def erase_idle_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate purging users inactive for five years and report the outcome for each key."""
    ratings, tags, movies = read_tables(spark, data_dir, "ratings", "tags", "movies")
    scratch_dir = new_scratch_path(spark, "stores")
    target = FeatureStore(spark, f"{scratch_dir}/successor")
    with scoped_folder(spark, scratch_dir) as source_root:
        source = FeatureStore(spark, source_root)

        def save_features() -> None:
            for entity, features in _build_feature_tables(ratings, movies):
                source.save(entity, features, known_unique=True)

        run_concurrently(
            spark,
            save_features,
            lambda: source.input("ratings").replace(ratings),
            lambda: source.input("tags").replace(tags),
        )
        report = purge_inactive_users(source, target)
    columns = "store_key", "avg_rating", "rating_std", "total_ratings"
    return report.join(
        build_served_features_report(target.serving, 0).select(*columns),
        "store_key",
        "left",
    )


def lookup_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored user features for every request, flagging misses."""
    return _look_up(spark, data_dir, USER)


def lookup_movie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored movie features for every request, flagging misses."""
    return _look_up(spark, data_dir, MOVIE)


def lookup_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving store's daily hit rates for user and movie lookups."""
    return daily_hit_rates(
        *read_tables(spark, data_dir, "feature_requests", "online_store")
    )


def _build_feature_tables(
    ratings: DataFrame, movies: DataFrame
) -> list[tuple[Entity, DataFrame]]:
    return [
        (USER, build_user_features(ratings)),
        (MOVIE, build_movie_features(ratings, movies)),
    ]


def _save(entity: Entity, features: DataFrame, data_dir: str, root: str) -> DataFrame:
    spark = features.sparkSession
    store = FeatureStore(spark, root or new_scratch_path(spark, "store"))
    store.serving.initialize(read_table(spark, data_dir, "online_store"))
    entries_before = store.serving.entries()
    version_before = store.serving.version()
    store.save(entity, features, known_unique=True)
    return with_actions(
        build_serving_report(store.serving, version_before, [entity]), entries_before
    )


def _look_up(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    requests, entries = read_tables(spark, data_dir, "feature_requests", "online_store")
    return look_up(requests.select("request_id", entity.id_column), entries, entity)
