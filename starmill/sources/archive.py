"""Restore raw exports that were archived as a table with one CSV record per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.sources.csv_files import (
    MOVIES_CSV,
    QUOTED_FIELD,
    RATINGS_CSV,
    TAGS_CSV,
    CsvLayout,
)
from starmill.sources.csv_records import MAX_RECORD_LINES
from starmill.sources.tables import read_table
from starmill.storage.scratch import new_scratch_path

ARCHIVE_LAYOUTS = {
    "ratings_csv": RATINGS_CSV,
    "movies_csv": MOVIES_CSV,
    "tags_csv": TAGS_CSV,
}

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def restore_files(records: DataFrame, layout: CsvLayout, output_dir: str) -> None:
    """Write archived records to a new directory as CSV files, each with a header line.

    Each task writes one file, regardless of the original file sizes. Only ordered exports need a
    shuffle; reading their files in name order reproduces the original record order.
    Records reported by ``find_unrestorable_records`` are excluded.
    """
    text = F.col("raw_text")
    records = records.filter(
        (text != layout.header) & _has_valid_record_boundaries(layout)
    )
    if layout.ordered:
        records = records.repartitionByRange("record_id").sortWithinPartitions(
            "record_id"
        )
    is_first_row = F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    lines = records.select(F.concat_ws("\n", F.when(is_first_row, layout.header), text))
    lines.write.option("maxRecordsPerFile", 0).text(output_dir, lineSep="\r\n")


def find_unrestorable_records(records: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return records whose boundaries would be ambiguous in a CSV file, as ``rejected_text``."""
    return (
        records.filter(~_has_valid_record_boundaries(layout))
        .select("raw_text")
        .toDF("rejected_text")
    )


def restore_export(spark: SparkSession, data_dir: str, name: str) -> str:
    """Restore an archived export from ``data_dir`` to a scratch directory and return its path."""
    output_dir = new_scratch_path(spark, name)
    restore_files(read_table(spark, data_dir, name), ARCHIVE_LAYOUTS[name], output_dir)
    return output_dir


def _has_valid_record_boundaries(layout: CsvLayout) -> Column:
    """Check that every quoted field is closed and line breaks appear only where allowed."""
    text = F.col("raw_text")
    field_pattern = f'(?:{QUOTED_FIELD}|(?!")[^,\\n]*+)'
    is_well_formed = text.rlike(f"\\A{field_pattern}(?:,{field_pattern})*+\\z")
    is_single_line = ~text.contains("\n") & ~text.contains("\r")
    within_line_limit = F.regexp_count(text, F.lit("\n")) < MAX_RECORD_LINES
    is_unquoted_line = is_single_line & ~text.contains('"')
    return is_unquoted_line | is_well_formed & (
        within_line_limit if layout.has_text else is_single_line
    )
