"""DuckDB reference queries for the CSV loads, used by the tests to verify the Spark jobs."""

_FIELD = '("(?:[^"]|"")*"|[^,"]*)'
_PATTERNS = {
    "BIGINT": "-?[0-9]+",
    "DOUBLE": r"-?([0-9]+\.?[0-9]*|\.[0-9]+)",
    "VARCHAR": "(?s).*",
}


def _parse_records_sql(table: str, header: str, column_types: dict[str, str]) -> str:
    record_pattern = "^" + ",".join([_FIELD] * len(column_types)) + "$"
    text_columns = ", ".join(
        f"fields[{i}] AS {name}" for i, name in enumerate(column_types, 1)
    )
    extracted_fields = ", ".join(
        f"regexp_extract(raw_text, '{record_pattern}', {i})"
        for i in range(1, len(column_types) + 1)
    )
    type_checks = " AND ".join(
        f"({name} IS NULL OR regexp_full_match({name}, '{_PATTERNS[sql_type]}')"
        f" AND TRY_CAST({name} AS {sql_type}) IS NOT NULL)"
        for name, sql_type in column_types.items()
    )
    typed_columns = ", ".join(
        f"CASE WHEN accepted THEN TRY_CAST({name} AS {sql_type}) END AS {name}"
        for name, sql_type in column_types.items()
    )
    return f"""
WITH unquoted AS (
    SELECT record_id, raw_text,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN [{extracted_fields}]] AS plain
    FROM {table} WHERE raw_text NOT IN ('', '{header}')),
split AS (
    SELECT *, [CASE WHEN f NOT IN ('', 'NA', 'NaN', 'null') THEN f END FOR f IN plain] AS fields
    FROM unquoted),
judged AS (
    SELECT *, regexp_matches(raw_text, '{record_pattern}') AND {type_checks} AS accepted
    FROM (SELECT record_id, raw_text, {text_columns} FROM split))
SELECT record_id, {typed_columns}, CASE WHEN NOT accepted THEN raw_text END AS rejected_text FROM judged
"""


def _accepted_records_sql(records_sql: str) -> str:
    return f"(SELECT * EXCLUDE (rejected_text) FROM ({records_sql}) WHERE rejected_text IS NULL)"


_RATING_RECORDS = _parse_records_sql(
    "ratings_csv",
    "userId,movieId,rating,timestamp",
    {"user_id": "BIGINT", "movie_id": "BIGINT", "rating": "DOUBLE", "ts": "BIGINT"},
)
_MOVIE_RECORDS = _parse_records_sql(
    "movies_csv",
    "movieId,title,genres",
    {"movie_id": "BIGINT", "title": "VARCHAR", "genres": "VARCHAR"},
)
_TAG_RECORDS = _parse_records_sql(
    "tags_csv",
    "userId,movieId,tag,timestamp",
    {"user_id": "BIGINT", "movie_id": "BIGINT", "tag": "VARCHAR", "ts": "BIGINT"},
)

ACCEPTED_RATINGS = _accepted_records_sql(_RATING_RECORDS)
ACCEPTED_MOVIES = _accepted_records_sql(_MOVIE_RECORDS)
ACCEPTED_TAGS = _accepted_records_sql(_TAG_RECORDS)

CSV_RATINGS = f"SELECT * EXCLUDE (record_id) FROM ({_RATING_RECORDS})"
CSV_MOVIES = f"SELECT * EXCLUDE (record_id) FROM ({_MOVIE_RECORDS})"
CSV_TAGS = f"SELECT * EXCLUDE (record_id) FROM ({_TAG_RECORDS})"
