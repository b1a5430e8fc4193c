"""Main job that builds both feature tables from CSV, saves them offline and publishes them."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmill.concurrency import run_concurrently
from starmill.features.movies import build_from_listings, build_movie_features
from starmill.features.users import build_user_features
from starmill.schemas import ENTITIES, MOVIE, USER
from starmill.sources.csv_files import MOVIES_CSV, POSITION, RATINGS_CSV, load_csv
from starmill.store.feature_store import FeatureStore

logger = logging.getLogger(__name__)


def materialize_from_csv(
    spark: SparkSession,
    ratings_paths: str | Sequence[str],
    movies_paths: str | Sequence[str],
    store_root: str,
    run_id: str = "",
    max_reject_rate: float | None = None,
    sample_id: int = 1,
) -> dict[str, dict]:
    """Load both exports, refresh the store, and return a sample user and movie read back from it.

    Typed inputs and rejected records are stored under ``<store_root>/inputs``. An interrupted run
    is safe to retry, and reusing its ``run_id`` skips the completed steps. If an export's fraction
    of rejected records exceeds ``max_reject_rate``, the job fails before changing any features.
    """
    store = FeatureStore(spark, store_root)
    ratings, movies = run_concurrently(
        spark,
        lambda: load_csv(
            spark, ratings_paths, RATINGS_CSV, store.input("ratings").root, run_id
        ),
        lambda: load_csv(
            spark, movies_paths, MOVIES_CSV, store.input("movies").root, run_id
        ),
    )
    for name, result in (("ratings", ratings), ("movies", movies)):
        if (
            max_reject_rate is not None
            and (rate := result.rejected_share()) > max_reject_rate
        ):
            raise ValueError(
                f"{rate:.1%} of the {name} were rejected; see {store_root}/inputs"
            )

    refresh_store(store, ratings.accepted, movies.accepted, POSITION, run_id)

    samples = {entity.name: store.get(entity, sample_id) for entity in ENTITIES}
    logger.info("Read back id %d from %s: %s", sample_id, store_root, samples)
    return samples


def refresh_store(
    store: FeatureStore,
    ratings: DataFrame,
    movies: DataFrame,
    catalog_order: str | None = None,
    run_id: str = "",
) -> None:
    """Build, save and publish the user features and then the movie features.

    ``catalog_order`` names the ordering column used to deduplicate movies before serving.
    Retrying with the same ``run_id`` runs only the steps that did not complete.
    """
    store.save(USER, build_user_features(ratings), run_id=run_id, known_unique=True)
    build_features = build_from_listings if catalog_order else build_movie_features
    store.save(MOVIE, build_features(ratings, movies), catalog_order, run_id)
