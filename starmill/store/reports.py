"""Reports on the contents of a serving store after a save."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.payloads import with_payload_fields
from starmill.schemas import ENTITIES, GENRE_FLAGS, MOVIE, USER, Entity
from starmill.store.serving import ServingStore


def build_serving_report(
    serving: ServingStore, since: int, entities: Sequence[Entity]
) -> DataFrame:
    """Return every key in the store, flagged ``refreshed`` if written after version ``since``.

    Refreshed payloads are decoded into the entities' columns; all others are returned as raw
    text in ``kept_payload``.
    """
    fields = {
        name: dtype for entity in entities for name, dtype in entity.columns.items()
    }
    is_refreshed = F.col("version") > since
    payload = F.col("payload")
    decoded = with_payload_fields(
        serving.versioned_entries(), fields, F.when(is_refreshed, payload)
    )
    return decoded.select(
        "store_key",
        is_refreshed.alias("refreshed"),
        *fields,
        F.when(~is_refreshed, payload).alias("kept_payload"),
    )


def shared_feature_columns() -> list[Column | str]:
    """Return the columns of the shared user and movie schema, with genre flags concatenated."""
    return [
        F.coalesce(USER.mean_column, MOVIE.mean_column).alias("avg_rating"),
        "rating_std",
        "total_ratings",
        "days_since_last_rating",
        "activity_span_days",
        "title",
        "release_year",
        F.concat(*(F.col(flag).cast("string") for flag in GENRE_FLAGS)).alias(
            "genre_flags"
        ),
    ]


def build_served_features_report(serving: ServingStore, since: int) -> DataFrame:
    """Return the ``build_serving_report`` output for users and movies in their shared schema."""
    report = build_serving_report(serving, since, ENTITIES)
    return report.select(
        "store_key", "refreshed", *shared_feature_columns(), "kept_payload"
    )


def with_actions(report: DataFrame, entries_before: DataFrame) -> DataFrame:
    """Replace ``refreshed`` with an ``action`` column: inserted, replaced or kept."""
    existing_keys = entries_before.select("store_key", F.lit(True).alias("existed"))
    action = (
        F.when(~F.col("refreshed"), "kept")
        .when(F.col("existed"), "replaced")
        .otherwise("inserted")
    )
    columns = (
        action.alias("action") if name == "refreshed" else name
        for name in report.columns
    )
    return report.join(existing_keys, "store_key", "left").select(*columns)
