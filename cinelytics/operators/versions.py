"""Every version of each movie's title and genres, as uploads correct or extend the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import strict_long
from .uploads import _sql_int


def flawed_uploads(movie_uploads: DataFrame) -> DataFrame:
    """Ids of movie uploads with a malformed id or a missing title or genres in any row."""
    flaw = strict_long("movieId").isNull() | F.col("title").isNull() | F.col("genres").isNull()
    return movie_uploads.where(flaw).select("upload_id").distinct()


def catalog_history(movies: DataFrame, movie_uploads: DataFrame) -> DataFrame:
    """(movieId, version, title, genres, valid_from, valid_to, is_current), one row per version.

    Stored movies are version 1. Sound uploads then apply in the order of their ids; of an
    upload's rows for one movie the last line counts, and a row starts a version only if it
    changes the title or the genres.
    """
    sound = movie_uploads.join(flawed_uploads(movie_uploads), "upload_id", "left_anti")
    changes = (sound.groupBy("upload_id", strict_long("movieId").alias("movieId"))
               .agg(F.max_by(F.struct("received_at", "title", "genres"), "line_no").alias("row"))
               .select("movieId", "upload_id", "row.*"))
    first = movies.select("movieId", F.lit(None).cast("bigint").alias("upload_id"),
                          F.lit(None).cast("timestamp_ntz").alias("received_at"), "title", "genres")
    order = Window.partitionBy("movieId").orderBy(F.asc_nulls_first("upload_id"), "title", "genres")
    content = F.struct("title", "genres")
    versions = (first.unionByName(changes).withColumn("_same", F.lag(content).over(order).eqNullSafe(content))
                .where(~F.col("_same")))
    return versions.select(
        "movieId", F.row_number().over(order).alias("version"), "title", "genres",
        F.col("received_at").alias("valid_from"), F.lead("received_at").over(order).alias("valid_to"),
        F.lead(F.lit(False), 1, True).over(order).alias("is_current"))


def _micros(moment: str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock (zone-less) UTC timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(moment))


def ratings_as_catalogued(ratings: DataFrame, history: DataFrame) -> DataFrame:
    """Every ratings row with the version, title and genres that its movie had at its timestamp.

    All three are null for unknown movies and before a movie's first version. Of several
    versions that hold at once the highest counts. A version therefore holds from its own
    start until any later version's start, which leaves at most one partner for each rating.
    A hot movie's ratings are split by adaptive execution, as they come straight from the table.
    """
    later = Window.partitionBy("movieId").orderBy("version").rowsBetween(1, Window.unboundedFollowing)
    held = history.select("movieId", "version", "title", "genres", _micros("valid_from").alias("_from"))
    held = held.withColumn("_to", F.min("_from").over(later)).withColumnRenamed("movieId", "_movie").hint("rebalance")
    moment = F.col("timestamp") * 1_000_000
    holds = (F.col("movieId") == F.col("_movie")) & (F.col("_from").isNull() | (F.col("_from") <= moment)) & (
        F.col("_to").isNull() | (F.col("_to") > moment))
    return ratings.join(held, holds, "left").select("userId", "movieId", "rating", "timestamp", "version", "title", "genres")


# Reference SQL (DuckDB), over views named after the tables.
MOVIE_CATALOG_HISTORY_SQL = f"""
WITH u AS (SELECT *, {_sql_int('movieId')} AS id FROM movie_uploads),
sound AS (SELECT * FROM u WHERE upload_id NOT IN (
  SELECT upload_id FROM u WHERE id IS NULL OR title IS NULL OR genres IS NULL)),
c AS (SELECT id AS movieId, upload_id, received_at, title, genres FROM sound
      QUALIFY row_number() OVER (PARTITION BY upload_id, id ORDER BY line_no DESC) = 1
      UNION ALL SELECT movieId, -1, NULL, title, genres FROM movies),
v AS (SELECT * FROM c WINDOW w AS (PARTITION BY movieId ORDER BY upload_id, title, genres)
      QUALIFY lag(movieId) OVER w IS NULL OR lag(title) OVER w IS DISTINCT FROM title
        OR lag(genres) OVER w IS DISTINCT FROM genres)
SELECT movieId, CAST(row_number() OVER w AS INTEGER) AS version, title, genres, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to, lead(movieId) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY movieId ORDER BY upload_id, title, genres)
"""

RATINGS_AS_CATALOGUED_SQL = f"""
WITH h AS ({MOVIE_CATALOG_HISTORY_SQL}),
r AS (SELECT *, row_number() OVER () AS n, make_timestamp(timestamp * 1000000) AS t FROM ratings)
SELECT r.userId, r.movieId, r.rating, r.timestamp, h.version, h.title, h.genres
FROM r LEFT JOIN h ON h.movieId = r.movieId AND (h.valid_from IS NULL OR h.valid_from <= r.t)
  AND (h.valid_to IS NULL OR r.t < h.valid_to)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY h.version DESC) = 1
"""
