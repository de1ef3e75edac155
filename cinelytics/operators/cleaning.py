"""The trusted ratings table: valid values, known movies, one current rating per user and movie."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The ten half-star steps.
RATING_STEPS = tuple(step / 2 for step in range(1, 11))


def _judged(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    known = movies.select("movieId", F.lit(True).alias("_known")).distinct()
    return (ratings.join(known, "movieId", "left")
            .select(*ratings.columns, F.col("_known").isNull().alias("_unknown"),
                    (~F.coalesce(F.col("rating").isin(*RATING_STEPS), F.lit(False))).alias("_invalid")))


def clean_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The latest usable rating of each (userId, movieId); of several at that time, the highest.

    A row is usable if its movie is catalogued and its value is a half-star step.
    """
    usable = _judged(ratings, movies).where(~F.col("_unknown") & ~F.col("_invalid"))
    best = usable.groupBy("userId", "movieId").agg(F.max(F.struct("timestamp", "rating")).alias("best"))
    return best.select("userId", "movieId", "best.rating", "best.timestamp")


def unused_ratings(ratings: DataFrame, clean: DataFrame, movies: DataFrame) -> DataFrame:
    """Every ratings row that ``clean`` doesn't hold, surplus copies included, with its ``reason``."""
    columns = ["userId", "movieId", "rating", "timestamp"]
    rest = _judged(ratings.select(*columns).exceptAll(clean.select(*columns)), movies)
    fault = F.concat_ws(", ", F.when(F.col("_unknown"), "unknown movie"), F.when(F.col("_invalid"), "invalid value"))
    return rest.select(*columns, F.when(fault == "", "superseded").otherwise(fault).alias("reason"))


# Reference SQL (DuckDB), over views named after the tables.
CLEAN_RATINGS_SQL = """
SELECT userId, movieId, (MAX({'t': timestamp, 'r': rating})).r AS rating, MAX(timestamp) AS timestamp
FROM ratings WHERE movieId IN (SELECT movieId FROM movies)
  AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
GROUP BY userId, movieId
"""
