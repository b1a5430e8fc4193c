"""Load CSV exports into typed tables and quarantine malformed records."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.tables import union_all
from starmill.sources.csv_records import POSITION, read_records
from starmill.storage.versioned import VersionedTable

# Tokens that represent a missing value in the exports.
MISSING_TOKENS = ("", "NA", "NaN", "null")
DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Quotes inside a quoted field are escaped by doubling; backslash is not an escape character.
QUOTED_FIELD = '"(?:[^"]++|"")*+"'
_FIELD_AND_COMMA = f'\\G({QUOTED_FIELD}|(?!")[^,]*+),'


class CsvField(NamedTuple):
    """A CSV field's header name, target column name and SQL type."""

    header: str
    column: str
    kind: str


@dataclass(frozen=True)
class CsvLayout:
    """The declared schema of an export.

    If ``ordered`` is set, each record includes a sortable ``file_position`` that gives its
    position in the input, with files ordered by name.
    """

    fields: tuple[CsvField, ...]
    ordered: bool = False

    @property
    def header(self) -> str:
        """The header line expected in every file."""
        return ",".join(field.header for field in self.fields)

    @property
    def columns(self) -> list[str]:
        """The column names of the typed table."""
        return [field.column for field in self.fields]

    @property
    def has_text(self) -> bool:
        """Whether any field is free text."""
        return any(field.kind == "string" for field in self.fields)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{field.header} {field.kind}" for field in self.fields)


_USER_ID = CsvField("userId", "user_id", "bigint")
_MOVIE_ID = CsvField("movieId", "movie_id", "bigint")
_TIMESTAMP = CsvField("timestamp", "ts", "bigint")

RATINGS_CSV = CsvLayout(
    (_USER_ID, _MOVIE_ID, CsvField("rating", "rating", "double"), _TIMESTAMP)
)
MOVIES_CSV = CsvLayout(
    (
        _MOVIE_ID,
        CsvField("title", "title", "string"),
        CsvField("genres", "genres", "string"),
    ),
    ordered=True,
)
TAGS_CSV = CsvLayout(
    (_USER_ID, _MOVIE_ID, CsvField("tag", "tag", "string"), _TIMESTAMP)
)


class CsvLoad(NamedTuple):
    """The persisted result of a load: typed rows and the ``rejected_text`` of invalid records."""

    accepted: DataFrame
    rejected: DataFrame

    def rejected_share(self) -> float:
        """Return the fraction of records that were rejected."""
        rejected_count = self.rejected.count()
        return rejected_count / max(rejected_count + self.accepted.count(), 1)


def load_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    layout: CsvLayout,
    destination: str,
    run_id: str = "",
    malformed: DataFrame | None = None,
) -> CsvLoad:
    """Parse CSV files into a typed table and a quarantine, published in one atomic commit.

    ``malformed`` holds the ``rejected_text`` of records rejected before the files were written.
    If a load with the same ``run_id`` has already committed, its result is reused.
    """
    table = VersionedTable(spark, destination)
    rejected_text = F.col("rejected_text")

    def stage_records(by_line: bool) -> str:
        records = read_csv(spark, paths, layout, by_line)
        records = records if malformed is None else union_all([records, malformed])
        outcome = F.when(rejected_text.isNull(), "accepted").otherwise("rejected")
        return table.stage(records.withColumn("outcome", outcome), ["outcome"])

    def has_unbalanced_quotes(part: str) -> bool:
        is_unbalanced = F.regexp_count(rejected_text, F.lit('"')) % 2 == 1
        return (
            not table.read_parts(part)
            .filter("outcome = 'rejected'")
            .filter(is_unbalanced)
            .isEmpty()
        )

    if not table.has_label(run_id):
        # Without free-text fields, only malformed records span multiple lines, and they can be
        # detected by an unbalanced quote on their first line.
        base_version = table.version()
        by_line = not (layout.has_text or layout.ordered)
        part = stage_records(by_line)
        if by_line and has_unbalanced_quotes(part):
            part = stage_records(by_line=False)
        table.replace_by(part, run_id, base_version)
    stored = table.read()
    return CsvLoad(
        accepted=stored.filter(F.col("outcome") == "accepted").drop(
            "outcome", "rejected_text"
        ),
        rejected=stored.filter(F.col("outcome") == "rejected").select("rejected_text"),
    )


def read_accepted(
    spark: SparkSession, paths: str | Sequence[str], layout: CsvLayout
) -> DataFrame:
    """Read only the valid records, for single-pass jobs that do not need a quarantine."""
    # Avoid a filter: predicate pushdown would repeat the parsing for each term of the predicate.
    row_or_null = F.when(F.isnull("rejected_text"), F.array(F.struct("*")))
    return (
        read_csv(spark, paths, layout)
        .select(F.inline(row_or_null))
        .drop("rejected_text")
    )


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    layout: CsvLayout,
    by_line: bool = False,
) -> DataFrame:
    """Parse CSV files into one row per record, skipping headers and empty lines.

    A record is valid if it has the declared number of fields and each is either missing or of its
    declared type. Invalid records have null values and their raw text in ``rejected_text``.
    ``by_line`` treats each line as one record, which is faster.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not by_line:
        return _parse(read_records(spark, paths, layout.header), layout)
    # Fail fast if the header does not match the declared schema.
    spark.read.csv(paths, layout.schema, header=True, enforceSchema=False).head()
    return _parse(spark.read.schema("raw_text string").text(paths), layout)


def _parse(records: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse records without Spark's CSV parser, which accepts ``4f`` and ``Inf`` as numbers."""
    raw_text = F.col("raw_text")
    is_empty_or_header = (raw_text == "") | (
        F.replace(raw_text, F.lit('"')) == layout.header
    )
    has_quote = raw_text.contains('"')
    quoted_fields = F.regexp_extract_all(
        F.concat(raw_text, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    fields = F.when(has_quote, quoted_fields).otherwise(F.split(raw_text, ","))
    is_fully_parsed = ~has_quote | (F.array_join("fields", ",") == raw_text)

    text_columns, typed_columns = {}, {}
    conditions = [F.size("fields") == len(layout.fields), is_fully_parsed]
    for index, field in enumerate(layout.fields):
        text_columns[f"text_{index}"] = _unquote(F.get("fields", index))
        text = F.col(f"text_{index}")
        if field.kind == "string":
            typed_columns[field.column] = _null_if_missing(text)
        else:
            typed_columns[field.column] = _parse_number(text, field.kind)
            conditions.append(
                F.col(field.column).isNotNull() | _null_if_missing(text).isNull()
            )

    is_accepted = F.col("accepted")
    return (
        records.filter(~is_empty_or_header)
        .withColumn("fields", fields)
        .withColumns(text_columns)
        .withColumns(typed_columns)
        .withColumn("accepted", reduce(and_, conditions))
        .select(
            *(F.when(is_accepted, F.col(name)).alias(name) for name in layout.columns),
            F.when(~is_accepted, raw_text).alias("rejected_text"),
            *([POSITION] if layout.ordered else []),
        )
    )


def _unquote(text: Column) -> Column:
    unquoted = F.replace(
        text.substr(F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(text.startswith('"'), unquoted).otherwise(text)


def _parse_number(text: Column, sql_type: str) -> Column:
    number = text.try_cast(sql_type)
    return (
        F.when(text.rlike(DECIMAL_NUMBER), number) if sql_type == "double" else number
    )


def _null_if_missing(text: Column) -> Column:
    return F.when(~text.isin(*MISSING_TOKENS), text)
