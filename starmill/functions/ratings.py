"""The rating scale and expressions for cleaning, validating and classifying ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 0.5
MAX_RATING = 5.0
LIKE_THRESHOLD = 4.0
RATING_LEVELS = tuple(half_stars / 2 for half_stars in range(1, 11))


def clean_rating() -> Column:
    """Replace NaN ratings with null so that aggregates ignore them."""
    return F.when(~F.isnan("rating"), F.col("rating"))


def has_rating() -> Column:
    """Check whether the rating is neither null nor NaN."""
    return F.col("rating").isNotNull() & ~F.isnan("rating")


def is_in_rating_range() -> Column:
    """Check whether the rating is between 0.5 and 5 stars, inclusive."""
    return F.col("rating").between(MIN_RATING, MAX_RATING)


def is_like() -> Column:
    """Check whether the rating is between 4 and 5 stars, inclusive."""
    return F.col("rating").between(LIKE_THRESHOLD, MAX_RATING)


def clamp_rating(value: Column) -> Column:
    """Clamp a value to the valid rating range."""
    return F.greatest(F.lit(MIN_RATING), F.least(F.lit(MAX_RATING), value))
