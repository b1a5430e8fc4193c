"""Date arithmetic on epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.functions.values import floor_div

DAY_SECONDS = 86_400
START_OF_2024 = 1_704_067_200


def epoch_day(ts_column: str) -> Column:
    """Convert epoch seconds to whole days since 1970-01-01 UTC."""
    return floor_div(F.col(ts_column), DAY_SECONDS)


def utc_date(ts_column: str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(epoch_day(ts_column))


def utc_year(ts_column: str) -> Column:
    """Extract the UTC year from epoch seconds."""
    return F.year(utc_date(ts_column)).cast("long")


def days_between(start_ts: Column, end_ts: Column) -> Column:
    """Return the number of 24-hour periods from ``start_ts`` to ``end_ts``, rounded down."""
    return floor_div(end_ts - start_ts, DAY_SECONDS)
