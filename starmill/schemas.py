"""Schemas of the input tables and the user and movie feature tables."""

from collections.abc import Mapping
from dataclasses import dataclass

TABLES = {
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint",
    "movies": "movie_id bigint, title string, genres string",
    "tags": "user_id bigint, movie_id bigint, tag string, ts bigint",
    "rating_feed": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint, "
        "received_ts bigint"
    ),
    "feature_requests": "request_id bigint, user_id bigint, movie_id bigint, ts bigint",
    "movie_edits": "edit_id bigint, movie_id bigint, title string, genres string, ts bigint",
    "online_store": "store_key string, payload string",
    "ratings_csv": "record_id bigint, file_name string, raw_text string",
    "movies_csv": "record_id bigint, file_name string, raw_text string",
    "tags_csv": "record_id bigint, file_name string, raw_text string",
}

# The genre vocabulary, in the order of the multi-hot encoding.
GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Children",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
    "IMAX",
)
FLAG_PREFIX = "genre_"
GENRE_FLAGS = tuple(FLAG_PREFIX + label.lower().replace("-", "_") for label in GENRES)


@dataclass(frozen=True)
class Entity:
    """An entity type and its features. Its name is also its key prefix in the serving store."""

    name: str
    id_column: str
    mean_column: str
    features: Mapping[str, str]

    @property
    def columns(self) -> dict[str, str]:
        """Mapping of feature table column names to SQL types, with the id column first."""
        return {self.id_column: "bigint", **self.features}

    def fields(self, *names: str) -> dict[str, str]:
        """Return the SQL types of the given columns, keyed by name."""
        return {name: self.columns[name] for name in names}


USER = Entity(
    name="user",
    id_column="user_id",
    mean_column="avg_rating_given",
    features={
        "avg_rating_given": "double",
        "rating_std": "double",
        "total_ratings": "bigint",
        "days_since_last_rating": "bigint",
        "activity_span_days": "bigint",
    },
)
MOVIE = Entity(
    name="movie",
    id_column="movie_id",
    mean_column="avg_rating_received",
    features={
        "avg_rating_received": "double",
        "rating_std": "double",
        "total_ratings": "bigint",
        "title": "string",
        "release_year": "bigint",
        **dict.fromkeys(GENRE_FLAGS, "bigint"),
    },
)
ENTITIES = (USER, MOVIE)
