"""Fixed schemas of the stored tables and of the raw upload tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its schema, the columns that may not be null, its key."""

    name: str
    schema: T.StructType
    required: tuple[str, ...]
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def text_schema(self) -> T.StructType:
        """The same columns, all as strings (raw CSV fields before any cast)."""
        return T.StructType([T.StructField(c, T.StringType()) for c in self.columns])


_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType(),
          "timestamp_ntz": T.TimestampNTZType()}


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind]))
    return T.StructType(fields)


MOVIES = TableSpec("movies", _schema("movieId bigint, title string, genres string"),
                   required=("movieId", "title", "genres"), key=("movieId",))
RATINGS = TableSpec("ratings", _schema("userId bigint, movieId bigint, rating double, timestamp bigint"),
                    required=("userId", "movieId", "rating", "timestamp"))
LINKS = TableSpec("links", _schema("movieId bigint, imdbId string, tmdbId string"),
                  required=("movieId",), key=("movieId",))
TAGS = TableSpec("tags", _schema("userId bigint, movieId bigint, tag string, timestamp bigint"),
                 required=("userId", "movieId", "timestamp"))
USERS = TableSpec("users", _schema("userId bigint, name string, age bigint, gender string"),
                  required=("userId", "name", "age", "gender"), key=("userId",))

RATING_UPLOADS = TableSpec(
    "rating_uploads",
    _schema("upload_id bigint, line_no bigint, userId string, movieId string, "
            "rating string, timestamp string, received_at timestamp_ntz"),
    required=("upload_id", "line_no", "received_at"), key=("upload_id", "line_no"))
MOVIE_UPLOADS = TableSpec(
    "movie_uploads",
    _schema("upload_id bigint, line_no bigint, movieId string, title string, "
            "genres string, received_at timestamp_ntz"),
    required=("upload_id", "line_no", "received_at"), key=("upload_id", "line_no"))

SPECS = {s.name: s for s in (MOVIES, RATINGS, LINKS, TAGS, USERS, RATING_UPLOADS, MOVIE_UPLOADS)}
