"""Generic data quality checks.

A row-level check is a column expression that counts a row's violations, so any number of checks
can share a single scan. A missing value fails every check that evaluates it.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.values import sum_columns


def flag_violation(condition: Column) -> Column:
    """Return 1 if the condition is false or null, and 0 otherwise."""
    return F.when(condition, 0).otherwise(1)


def count_missing_values(df: DataFrame) -> Column:
    """Count the null or NaN values in each row."""
    return sum_columns(
        (
            F.isnull(name) | F.isnan(name)
            if dtype in ("float", "double")
            else F.isnull(name)
        ).cast("int")
        for name, dtype in df.dtypes
    )


def flag_out_of_range(
    column: str, low: float | None = None, high: float | None = None
) -> Column:
    """Return 1 if the value is missing or outside the inclusive bounds. Each bound is optional."""
    value = F.col(column)
    in_range = value.between(
        value if low is None else low, value if high is None else high
    )
    return flag_violation(in_range & ~F.isnan(value))


def count_invalid_values(columns: Iterable[str], allowed_values: Iterable) -> Column:
    """Count the given columns whose value is not in ``allowed_values``, per row."""
    allowed_values = [F.lit(value) for value in allowed_values]
    return sum_columns(
        flag_violation(F.col(name).isin(allowed_values)) for name in columns
    )


def flag_unexpected_value(column: str, expected, where: Column | None = None) -> Column:
    """Return 1 if the value is not ``expected``, checking only rows matching ``where`` if given."""
    violation = flag_violation(F.col(column) == expected)
    return violation if where is None else F.when(where, violation).otherwise(0)


def run_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Run the checks in one scan, returning ``check_name``, ``violations`` and ``passed`` for each."""
    return to_check_report(
        df.agg(*(F.sum(check).alias(name) for name, check in checks.items()))
    )


def to_check_report(totals: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot a row with one violation count column per check into one row per check."""
    violations = F.coalesce("violations", F.lit(0))
    return totals.unpivot(list(id_columns), None, "check_name", "violations").select(
        "check_name",
        *id_columns,
        violations.alias("violations"),
        (violations == 0).alias("passed")
    )
