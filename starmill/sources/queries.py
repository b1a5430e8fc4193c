"""Load the archived CSV exports in a data directory.

The typed table and the quarantine are written under ``root``, or to a scratch directory by default.
"""

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.tables import union_all
from starmill.sources.archive import (
    ARCHIVE_LAYOUTS,
    restore_export,
    find_unrestorable_records,
)
from starmill.sources.csv_files import load_csv
from starmill.sources.tables import read_table
from starmill.storage.scratch import new_scratch_path


def csv_ratings(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Load rating events from CSV and append the quarantined records."""
    return _load(spark, data_dir, "ratings_csv", root)


def csv_movies(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Load the movie catalog from CSV, preserving titles, and append the quarantined records."""
    return _load(spark, data_dir, "movies_csv", root)


def csv_tags(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Load free-text tags from CSV and append the quarantined records."""
    return _load(spark, data_dir, "tags_csv", root)


def _load(spark: SparkSession, data_dir: str, name: str, root: str) -> DataFrame:
    layout = ARCHIVE_LAYOUTS[name]
    csv_dir = restore_export(spark, data_dir, name)
    malformed = find_unrestorable_records(read_table(spark, data_dir, name), layout)
    result = load_csv(
        spark,
        csv_dir,
        layout,
        root or new_scratch_path(spark, "load"),
        malformed=malformed,
    )
    return union_all([result.accepted.select(*layout.columns), result.rejected])
