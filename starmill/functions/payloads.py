"""Key construction and JSON payload serialization for the serving store."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_DOUBLE_EXACT_INT_LIMIT = 2**53

# Spark rejects 7.0 for integer types, accepts the string "Infinity" as a double, and coerces any
# value to a string. Parse into an intermediate type that distinguishes these cases, then convert.
_JSON_PARSE_TYPES = {"string": "variant", "double": "variant", "bigint": "double"}
_CONVERSIONS = {
    "string": "if(schema_of_variant({value}) = 'STRING', cast({value} AS string), NULL)",
    "double": (
        "if(schema_of_variant({value}) IN ('STRING', 'BOOLEAN'), NULL,"
        " nanvl(try_cast({value} AS double), NULL))"
    ),
    "bigint": "if({value} % 1 = 0, nvl2(_exact, try_cast({exact} AS long), floor({value})), NULL)",
}


def entity_key(prefix: Column | str, entity_id: Column | str) -> Column:
    """Build the key ``<prefix>:<id>`` with the id in plain decimal, or null for a null id."""
    entity_id = F.col(entity_id) if isinstance(entity_id, str) else entity_id
    return F.concat(F.lit(prefix), F.lit(":"), entity_id.cast("long").cast("string"))


def has_prefix(prefix: str) -> Column:
    """Check whether ``store_key`` has the given entity prefix."""
    return F.col("store_key").startswith(f"{prefix}:")


def encode_payload(df: DataFrame, fields: Sequence[str] | None = None) -> Column:
    """Serialize ``fields`` (all columns by default) as a JSON object with explicit nulls."""
    fields = fields or df.columns
    payload = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    float_names = [
        re.escape(name) for name, dtype in df.dtypes if dtype in ("float", "double")
    ]
    if not float_names:
        return payload
    # Spark writes infinity as a string. Use a number that overflows to infinity when parsed.
    infinity_pattern = (
        f'(?<name>[{{,]"(?:{"|".join(float_names)})":)"(?<sign>-?)Infinity"'
    )
    return F.regexp_replace(payload, infinity_pattern, "${name}${sign}1e999")


def with_payload_fields(
    entries: DataFrame, fields: Mapping[str, str], payload: Column | str = "payload"
) -> DataFrame:
    """Add one typed column per JSON field; ``fields`` maps names to string, double or bigint.

    Other programs write to the store too, so parsing is strict about types but never fails. A
    field is null if it is absent, null, NaN or of another type, and all fields are null unless
    the payload is exactly one complete JSON object. Values such as ``7.0`` are valid integers.
    """
    # Spark ignores trailing content after a JSON value. To detect it, wrap the payload in a
    # single-element array followed by a sentinel field.
    envelope = F.concat(F.lit('{"records":['), payload, F.lit('],"closed":true}'))
    record_schema = ", ".join(
        f"`{name}`: {_JSON_PARSE_TYPES[dtype]}" for name, dtype in fields.items()
    )
    parsed = F.from_json(
        envelope,
        f"records array<struct<{record_schema}>>, closed boolean",
        _STRICT_JSON_OPTIONS,
    )
    is_complete = F.col("_parsed.closed") & (F.size("_parsed.records") == 1)

    aliases = {name: f"_value_{index}" for index, name in enumerate(fields)}
    raw_columns = F.inline_outer(F.when(is_complete, F.col("_parsed.records"))).alias(
        *aliases.values()
    )

    # Reparse as decimal only when a record has an integer too large for a double to hold exactly.
    magnitudes = [
        f"abs({aliases[name]})" for name, dtype in fields.items() if dtype == "bigint"
    ]
    needs_decimal = F.expr(
        f"array_max(array({', '.join(magnitudes)})) >= {_DOUBLE_EXACT_INT_LIMIT}"
    )
    decimal_schema = ", ".join(f"`{name}` decimal(38, 0)" for name in fields)

    typed_columns = {
        name: F.expr(
            _CONVERSIONS[dtype].format(value=aliases[name], exact=f"_exact.`{name}`")
        )
        for name, dtype in fields.items()
    }
    return (
        entries.withColumn("_parsed", parsed)
        .select(*entries.columns, raw_columns)
        .withColumn(
            "_exact",
            F.when(
                needs_decimal,
                F.from_json(payload, decimal_schema, _STRICT_JSON_OPTIONS),
            ),
        )
        .withColumns(typed_columns)
        .drop("_exact", *aliases.values())
    )
