"""General predicates and arithmetic."""

from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 9


def all_not_null(*names: str) -> Column:
    """Check that all named columns are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return reduce(and_, (F.col(name).isNotNull() for name in names))


def sum_columns(columns) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(add, columns)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Floor-divide by a positive divisor, rounding towards negative infinity."""
    divisor = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def clip_upper(value: Column, upper_bound: float) -> Column:
    """Clip ``value`` at ``upper_bound``, preserving nulls."""
    return F.when(value > upper_bound, F.lit(upper_bound)).otherwise(value)


def rounded_desc(score: str) -> Column:
    """Return a descending sort key, rounded so that floating-point noise cannot break a tie."""
    return F.round(score, SCORE_DECIMALS).desc()


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash the columns to a deterministic bucket from 0 to ``num_buckets - 1``."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")
