"""Column expressions that parse catalog titles and genre strings.

A genre label must match a whole token of the genre string. Tokens are neither trimmed nor
case-folded, and duplicate or unknown tokens have no effect on the encodings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.functions.values import sum_columns
from starmill.schemas import GENRE_FLAGS, GENRES

# Four digits directly enclosed in parentheses, as in "Harbour Lights (1995)".
YEAR_PATTERN = r"\(([0-9]{4})\)"
TOKEN_SEPARATOR = r"\|"


def release_year(title: Column | str = "title") -> Column:
    """Extract the first parenthesized year from a title, or 0 if there is none."""
    return F.coalesce(
        F.regexp_extract(title, YEAR_PATTERN, 1).try_cast("long"), F.lit(0)
    )


def genre_tokens(genres: Column | str = "genres") -> Column:
    """Split the pipe-delimited genre string, keeping empty tokens."""
    return F.split(genres, TOKEN_SEPARATOR)


def genre_labels(genres: Column | str = "genres") -> Column:
    """Return a movie's distinct genre labels in vocabulary order."""
    return F.array_intersect(
        F.lit(list(GENRES)), genre_tokens(F.coalesce(genres, F.lit("")))
    )


def genre_flags(genres: Column | str = "genres") -> list[Column]:
    """Return one named 0/1 indicator column per genre."""
    return [
        flag.alias(name) for flag, name in zip(_genre_indicators(genres), GENRE_FLAGS)
    ]


def genre_vector(genres: Column | str = "genres") -> Column:
    """Encode the genres as a multi-hot array."""
    return F.array(*_genre_indicators(genres))


def genre_mask(genres: Column | str = "genres") -> Column:
    """Encode the genres as an integer bitmask in which bit ``i`` represents label ``i``."""
    return sum_columns(
        F.shiftleft(flag, bit) for bit, flag in enumerate(_genre_indicators(genres))
    )


def _genre_indicators(genres: Column | str) -> list[Column]:
    """Build 0/1 genre indicators, padding with pipes to match whole tokens without splitting."""
    delimited = F.concat(F.lit("|"), F.coalesce(genres, F.lit("")), F.lit("|"))
    return [delimited.contains(f"|{label}|").cast("long") for label in GENRES]
