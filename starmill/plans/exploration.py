"""Exploration job that reads the three CSV exports and writes summary and chart tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.concurrency import map_concurrently, run_concurrently
from starmill.operators.tables import union_all
from starmill.profiling import overview
from starmill.schemas import MOVIE, USER
from starmill.sources.csv_files import MOVIES_CSV, RATINGS_CSV, TAGS_CSV, load_csv
from starmill.storage.scratch import materialize, new_scratch_path


def explore(
    spark: SparkSession,
    ratings_paths: str | Sequence[str],
    movies_paths: str | Sequence[str],
    tags_paths: str | Sequence[str],
    report_dir: str,
) -> dict[str, DataFrame]:
    """Write each report table to ``<report_dir>/<name>`` and return the stored tables.

    An existing report is never overwritten, so each run needs its own directory.
    """
    exports = {
        "ratings": (ratings_paths, RATINGS_CSV),
        "movies": (movies_paths, MOVIES_CSV),
        "tags": (tags_paths, TAGS_CSV),
    }

    def load_export(name: str) -> DataFrame:
        paths, layout = exports[name]
        accepted = load_csv(
            spark, paths, layout, new_scratch_path(spark, name)
        ).accepted
        return accepted.select(*layout.columns)

    tables = build_report_tables(
        dict(zip(exports, map_concurrently(spark, load_export, exports)))
    )

    def write_table(name: str) -> DataFrame:
        path = f"{report_dir}/{name}"
        tables[name].write.parquet(path)
        return spark.read.schema(tables[name].schema).parquet(path)

    return dict(zip(tables, map_concurrently(spark, write_table, tables)))


def build_report_tables(inputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the report tables, keyed by name, from ``ratings``, ``movies`` and ``tags``."""
    ratings = inputs["ratings"]
    activity, popularity, distribution, genre_counts = run_concurrently(
        ratings.sparkSession,
        lambda: materialize(overview.row_counts(ratings, USER)),
        lambda: materialize(overview.row_counts(ratings, MOVIE)),
        lambda: overview.rating_counts(ratings),
        lambda: overview.genre_token_counts(inputs["movies"]),
    )
    return {
        "metrics": _compute_summary_metrics(inputs, activity, popularity),
        "previews": overview.previews(inputs),
        "rating_distribution": distribution,
        "rating_histogram": overview.build_rating_histogram(
            distribution, times=F.col("n")
        ),
        "user_activity_histogram": overview.build_row_count_histogram(
            activity, overview.USER_ACTIVITY_CAP
        ),
        "movie_popularity_histogram": overview.build_row_count_histogram(
            popularity, overview.MOVIE_POPULARITY_CAP
        ),
        "genre_counts": genre_counts,
    }


def _compute_summary_metrics(
    inputs: Mapping[str, DataFrame], activity: DataFrame, popularity: DataFrame
) -> DataFrame:
    shapes = (
        overview.get_table_shapes(inputs)
        .toDF("table_name", "rows", "columns")
        .unpivot("table_name", None, "dimension", "amount")
        .select(F.concat_ws("_", "table_name", "dimension").alias("metric"), "amount")
    )
    user_stats = overview.row_count_summary(activity).select(
        F.col("mean_rows").alias("user_activity_mean"),
        F.col("median_rows").alias("user_activity_median"),
        F.col("max_rows").alias("user_activity_max"),
    )
    movie_stats = overview.row_count_summary(popularity).select(
        F.col("mean_rows").alias("movie_popularity_mean"),
        F.col("ids_with_one_row").alias("movies_rated_once"),
    )
    return union_all(
        [
            shapes,
            *(
                df.unpivot([], None, "metric", "amount")
                for df in (user_stats, movie_stats)
            ),
        ]
    )
