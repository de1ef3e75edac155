"""The five saved reports, written as DataFrame plans.

Each report aggregates before it joins where the key allows, so a movie with a
tenth of all ratings becomes one row before any join or shuffle on movieId.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import genre_tokens


def movie_genres(movies: DataFrame) -> DataFrame:
    """(movieId, genre_name): one row per distinct genre token of each movie."""
    return movies.select("movieId", F.explode(genre_tokens("genres")).alias("genre_name"))


def movies_avg_rating(movies: DataFrame, ratings: DataFrame, min_avg: float = 4.0) -> DataFrame:
    """Movies whose plain mean rating is at least ``min_avg``, one row per movie id."""
    per_movie = (ratings.groupBy("movieId").agg(F.avg("rating").alias("avg_rating"))
                 .where(F.col("avg_rating") >= min_avg))
    return movies.join(per_movie, "movieId", "inner").select("title", "avg_rating")


def most_active_users(ratings: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` users with the most ratings rows; ties go to the lower userId."""
    return (ratings.groupBy("userId").agg(F.count("*").alias("num_ratings"))
            .orderBy(F.desc("num_ratings"), F.asc("userId")).limit(k))


def genre_count(movies: DataFrame) -> DataFrame:
    """Distinct movies per exact genre token, largest first, then by name."""
    return (movie_genres(movies).groupBy("genre_name")
            .agg(F.count("*").alias("distinct_movies"))
            .orderBy(F.desc("distinct_movies"), F.asc("genre_name")))


def most_common_rating(ratings: DataFrame) -> DataFrame:
    """The most frequent rating value overall; a tie goes to the higher rating."""
    return (ratings.groupBy("rating").agg(F.count("*").alias("rating_count"))
            .orderBy(F.desc("rating_count"), F.desc("rating")).limit(1))


def movies_under_25(movies: DataFrame, ratings: DataFrame, users: DataFrame,
                    age_below: int = 25) -> DataFrame:
    """Distinct titles of movies rated by anyone younger than ``age_below``."""
    young = users.where(F.col("age") < age_below).select("userId")
    rated = (ratings.select("userId", "movieId").join(young, "userId", "left_semi")
             .select("movieId").distinct())
    return movies.join(rated, "movieId", "left_semi").select("title").distinct()


# Reference SQL (DuckDB) for each report, over views named after the tables.
MOVIES_AVG_RATING_SQL = """
WITH means AS (SELECT movieId, AVG(rating) AS avg_rating FROM ratings GROUP BY ALL)
SELECT title, avg_rating FROM movies NATURAL JOIN means WHERE avg_rating >= 4
"""

MOST_ACTIVE_USERS_SQL = """
SELECT userId, COUNT(*) AS num_ratings FROM ratings
GROUP BY userId ORDER BY num_ratings DESC, userId ASC LIMIT 3
"""

GENRE_COUNT_SQL = """
SELECT g AS genre_name, COUNT(DISTINCT movieId) AS distinct_movies
FROM (SELECT movieId, unnest(string_split(genres, '|')) AS g FROM movies)
WHERE g NOT IN ('', '(no genres listed)')
GROUP BY g ORDER BY distinct_movies DESC, genre_name ASC
"""

MOST_COMMON_RATING_SQL = """
SELECT rating, COUNT(*) AS rating_count FROM ratings
GROUP BY rating ORDER BY rating_count DESC, rating DESC LIMIT 1
"""

MOVIES_UNDER_25_SQL = """
WITH young AS (SELECT userId FROM users WHERE age < 25),
seen AS (SELECT movieId FROM ratings SEMI JOIN young USING (userId))
SELECT title FROM movies SEMI JOIN seen USING (movieId) GROUP BY title
"""
