"""DuckDB SQL equivalents of the column expressions, shared by the reference queries."""

from collections.abc import Mapping

from starmill.schemas import GENRES

CLEAN_RATING = "CASE WHEN NOT isnan(rating) THEN rating END"
GENRE_LIST = "[" + ", ".join(f"'{label}'" for label in GENRES) + "]"
GENRE_LABELS = (
    f"[g FOR g IN {GENRE_LIST} IF list_contains(string_split(genres, '|'), g)]"
)
RELEASE_YEAR = (
    r"coalesce(TRY_CAST(regexp_extract(title, '\(([0-9]{4})\)', 1) AS BIGINT), 0)"
)


def seconds_to_days(seconds: str) -> str:
    """Return SQL that converts seconds to whole days, rounding down."""
    return f"CAST(floor(({seconds}) / 86400) AS BIGINT)"


def utc_date(seconds: str) -> str:
    """Return SQL that converts epoch seconds to a UTC date."""
    return f"(DATE '1970-01-01' + CAST({seconds_to_days(seconds)} AS INTEGER))"


def payload_field(name: str, dtype: str, payload: str = "payload") -> str:
    """Return SQL that reads a JSON field as string, double or bigint, or null on type mismatch."""
    document = f"CASE WHEN json_valid({payload}) THEN {payload} END"
    json_type = f"json_type({document}, '$.{name}')"
    text = f"json_extract_string({document}, '$.{name}')"
    if dtype == "string":
        return f"CASE WHEN {json_type} = 'VARCHAR' THEN {text} END"
    number = f"TRY_CAST({text} AS DOUBLE)"
    is_valid = (
        f"NOT isnan({number})" if dtype == "double" else f"{number} = floor({number})"
    )
    return (
        f"CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND {is_valid}"
        f" THEN TRY_CAST({text} AS {dtype}) END"
    )


def payload_fields(fields: Mapping[str, str]) -> str:
    """Build a select list that extracts the given JSON fields."""
    return ", ".join(
        f"{payload_field(name, dtype)} AS {name}" for name, dtype in fields.items()
    )
