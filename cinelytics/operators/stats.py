"""Per-movie, per-user and data-quality statistics of the ratings fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import clean_tag
from .ranking import global_row_number

# The ten valid rating values: half stars from 0.5 to 5.0.
HALF_STARS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def is_half_star(c) -> F.Column:
    return F.col(c).isin(*HALF_STARS) if isinstance(c, str) else c.isin(*HALF_STARS)


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movieId").agg(
        F.count("*").alias("num_ratings"), F.count_distinct("userId").alias("num_users"),
        F.avg("rating").alias("avg_rating"), F.stddev_samp("rating").alias("stddev_rating"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("userId").agg(
        F.count("*").alias("num_ratings"), F.count_distinct("movieId").alias("num_movies"),
        F.avg("rating").alias("avg_rating"), F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per (movie, rating value) and their share of the movie's rows."""
    counts = ratings.groupBy("movieId", "rating").agg(F.count("*").alias("num_rows"))
    per_movie = Window.partitionBy("movieId")
    return counts.withColumn("share", F.col("num_rows") / F.sum("num_rows").over(per_movie))


def most_common_rating_per_movie(ratings: DataFrame) -> DataFrame:
    """Each movie's most frequent rating value; a tie goes to the higher rating."""
    counts = ratings.groupBy("movieId", "rating").agg(F.count("*").alias("rating_count"))
    best = counts.groupBy("movieId").agg(F.max(F.struct("rating_count", "rating")).alias("b"))
    return best.select("movieId", F.col("b.rating").alias("rating"), F.col("b.rating_count").alias("rating_count"))


def controversial_movies(movies: DataFrame, ratings: DataFrame, min_ratings: int = 100,
                         k: int = 20) -> DataFrame:
    per_movie = ratings.groupBy("movieId").agg(F.count("*").alias("num_ratings"),
                                               F.stddev_samp("rating").alias("stddev_rating"))
    known = (per_movie.where(F.col("num_ratings") >= min_ratings)
             .join(movies.select("movieId", "title"), "movieId"))
    return (known.orderBy(F.desc_nulls_last("stddev_rating"), F.asc("movieId")).limit(k)
            .select("movieId", "title", "num_ratings", "stddev_rating"))


def bayesian_movie_score(movies: DataFrame, ratings: DataFrame, prior_weight: int = 100) -> DataFrame:
    """Damped mean (v*R + m*C) / (v + m), ranked 1..n by score, ties by movieId."""
    global_mean = ratings.agg(F.avg("rating")).scalar()
    per_movie = ratings.groupBy("movieId").agg(F.count("*").alias("num_ratings"),
                                               F.sum("rating").alias("_sum"))
    scored = (movies.select("movieId", "title").join(per_movie, "movieId")
              .withColumn("score", (F.col("_sum") + F.lit(prior_weight) * global_mean)
                          / (F.col("num_ratings") + F.lit(prior_weight)))
              .drop("_sum"))
    ranked = global_row_number(scored, [F.desc("score"), F.asc("movieId")], "score_rank")
    return ranked.select("movieId", "title", "num_ratings", "score", "score_rank")


def rater_age_profile(users: DataFrame, ratings: DataFrame) -> DataFrame:
    per_user = ratings.groupBy("userId").agg(F.count("*").alias("_n"))
    banded = (users.select("userId", "age").join(per_user, "userId", "left")
              .withColumn("age_band", (F.floor(F.col("age") / 10) * 10).cast("bigint")))
    return banded.groupBy("age_band").agg(
        F.count("*").alias("num_users"), F.count("_n").alias("num_raters"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("num_ratings"),
        F.count_if(F.col("age") < 25).alias("under_25"))


def movie_tag_summary(movies: DataFrame, tags: DataFrame, ratings: DataFrame) -> DataFrame:
    tag_stats = (tags.where(F.col("tag").isNotNull() & (clean_tag("tag") != ""))
                 .groupBy("movieId").agg(F.count("*").alias("num_tags"),
                                         F.count_distinct("userId").alias("num_taggers")))
    rating_stats = ratings.groupBy("movieId").agg(F.count("*").alias("num_ratings"),
                                                  F.avg("rating").alias("avg_rating"))
    out = (movies.select("movieId", "title").join(tag_stats, "movieId", "left")
           .join(rating_stats, "movieId", "left"))
    return out.select("movieId", "title",
                      F.coalesce("num_tags", F.lit(0)).alias("num_tags"),
                      F.coalesce("num_taggers", F.lit(0)).alias("num_taggers"),
                      F.coalesce("num_ratings", F.lit(0)).alias("num_ratings"), "avg_rating")


def ratings_quality_summary(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """One row of counts; each count is its own aggregate, joined as scalars.

    Row totals, distinct rows and out-of-range rows come from one grouping on
    all four columns, which hashes even a hot user's or movie's rows apart.
    """
    per_row = ratings.groupBy(*ratings.columns).agg(F.count("*").alias("_c"))
    base = per_row.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("total_rows"),
                       F.count("*").alias("_distinct_rows"),
                       F.coalesce(F.sum(F.when(~is_half_star("rating"), F.col("_c"))), F.lit(0))
                       .alias("out_of_range_rows"))
    repeated_pairs = (ratings.groupBy("userId", "movieId").agg(F.count("*").alias("n"))
                      .agg(F.count_if(F.col("n") > 1))).scalar()
    per_movie = ratings.groupBy("movieId").agg(F.count("*").alias("n"))
    orphan_rows = (per_movie.join(movies.select("movieId"), "movieId", "left_anti")
                   .agg(F.coalesce(F.sum("n"), F.lit(0)))).scalar()
    per_user = ratings.groupBy("userId").agg(F.count("*").alias("n"))
    unprofiled_rows = (per_user.join(users.select("userId"), "userId", "left_anti")
                       .agg(F.coalesce(F.sum("n"), F.lit(0)))).scalar()
    return base.select(
        "total_rows", (F.col("total_rows") - F.col("_distinct_rows")).alias("duplicate_rows"),
        repeated_pairs.alias("repeated_pairs"), orphan_rows.cast("bigint").alias("orphan_rows"),
        unprofiled_rows.cast("bigint").alias("unprofiled_rows"), "out_of_range_rows")


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    per_movie = ratings.groupBy("movieId").agg(F.count("*").alias("num_ratings"),
                                               F.count_distinct("userId").alias("num_users"))
    return per_movie.join(movies.select("movieId"), "movieId", "left_anti")


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    rated = ratings.select("movieId").distinct()
    return movies.join(rated, "movieId", "left_anti").select("movieId", "title")


def raters_without_profile(ratings: DataFrame, users: DataFrame) -> DataFrame:
    per_user = ratings.groupBy("userId").agg(F.count("*").alias("num_ratings"))
    return per_user.join(users.select("userId"), "userId", "left_anti")


def shared_titles(movies: DataFrame) -> DataFrame:
    return (movies.groupBy("title").agg(F.count("*").alias("num_movies"),
                                        F.min("movieId").alias("min_movie_id"))
            .where(F.col("num_movies") >= 2))


def out_of_range_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.where(~is_half_star("rating"))


def exact_duplicate_ratings(ratings: DataFrame) -> DataFrame:
    return (ratings.groupBy("userId", "movieId", "rating", "timestamp")
            .agg(F.count("*").alias("copies")).where(F.col("copies") >= 2))


def rerated_pairs(ratings: DataFrame) -> DataFrame:
    return (ratings.groupBy("userId", "movieId").agg(
        F.count("*").alias("num_rows"), F.count_distinct("rating").alias("num_values"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))
        .where(F.col("num_rows") >= 2))


def rating_zscores(ratings: DataFrame) -> DataFrame:
    """Each rating standardised by its rater's mean and sample deviation.

    Per-user statistics are one row per user. Rebalancing them frees the join from
    their partitioning, so that adaptive execution can split a user who holds a
    large share of rows.
    """
    per_user = ratings.groupBy("userId").agg(F.avg("rating").alias("user_mean"),
                                             F.stddev_samp("rating").alias("_sd"))
    joined = ratings.join(per_user.hint("rebalance"), "userId")
    z = F.when(F.col("_sd").isNotNull() & (F.col("_sd") != 0),
               (F.col("rating") - F.col("user_mean")) / F.col("_sd"))
    return joined.select("userId", "movieId", "rating", "timestamp", "user_mean", z.alias("zscore"))


# Reference SQL (DuckDB) for each statistic, over views named after the tables.
MOST_COMMON_RATING_PER_MOVIE_SQL = """
SELECT movieId, rating, rating_count FROM (
  SELECT movieId, rating, COUNT(*) AS rating_count,
         row_number() OVER (PARTITION BY movieId ORDER BY COUNT(*) DESC, rating DESC) AS rn
  FROM ratings GROUP BY movieId, rating) WHERE rn = 1
"""

MOVIE_RATING_STATS_SQL = """
SELECT movieId, COUNT(*) AS num_ratings, COUNT(DISTINCT userId) AS num_users,
       AVG(rating) AS avg_rating, STDDEV_SAMP(rating) AS stddev_rating,
       MIN(rating) AS min_rating, MAX(rating) AS max_rating
FROM ratings GROUP BY movieId
"""

USER_RATING_STATS_SQL = """
SELECT userId, COUNT(*) AS num_ratings, COUNT(DISTINCT movieId) AS num_movies,
       AVG(rating) AS avg_rating, MIN(timestamp) AS first_ts, MAX(timestamp) AS last_ts
FROM ratings GROUP BY userId
"""

RATING_HISTOGRAM_SQL = """
SELECT movieId, rating, COUNT(*) AS num_rows,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY movieId) AS share
FROM ratings GROUP BY movieId, rating
"""

CONTROVERSIAL_MOVIES_SQL = """
SELECT r.movieId, m.title, COUNT(*) AS num_ratings, STDDEV_SAMP(r.rating) AS stddev_rating
FROM ratings r JOIN movies m ON m.movieId = r.movieId
GROUP BY r.movieId, m.title HAVING COUNT(*) >= 100
ORDER BY stddev_rating DESC, movieId ASC LIMIT 20
"""

BAYESIAN_MOVIE_SCORE_SQL = """
WITH c AS (SELECT AVG(rating) AS c FROM ratings),
per AS (SELECT movieId, COUNT(*) AS v, SUM(rating) AS s FROM ratings GROUP BY movieId),
scored AS (SELECT m.movieId, m.title, per.v AS num_ratings, (per.s + 100 * c.c) / (per.v + 100) AS score
           FROM movies m JOIN per ON per.movieId = m.movieId CROSS JOIN c)
SELECT movieId, title, num_ratings, score,
       row_number() OVER (ORDER BY score DESC, movieId ASC) AS score_rank FROM scored
"""

RATER_AGE_PROFILE_SQL = """
SELECT CAST(floor(u.age / 10) * 10 AS BIGINT) AS age_band, COUNT(*) AS num_users,
       COUNT(r.n) AS num_raters, CAST(COALESCE(SUM(r.n), 0) AS BIGINT) AS num_ratings,
       COUNT(*) FILTER (WHERE u.age < 25) AS under_25
FROM users u LEFT JOIN (SELECT userId, COUNT(*) AS n FROM ratings GROUP BY userId) r ON r.userId = u.userId
GROUP BY 1
"""

MOVIE_TAG_SUMMARY_SQL = """
SELECT m.movieId, m.title, COALESCE(t.num_tags, 0) AS num_tags, COALESCE(t.num_taggers, 0) AS num_taggers,
       COALESCE(r.num_ratings, 0) AS num_ratings, r.avg_rating
FROM movies m
LEFT JOIN (SELECT movieId, COUNT(*) AS num_tags, COUNT(DISTINCT userId) AS num_taggers FROM tags
           WHERE tag IS NOT NULL AND trim(tag) <> '' GROUP BY movieId) t ON t.movieId = m.movieId
LEFT JOIN (SELECT movieId, COUNT(*) AS num_ratings, AVG(rating) AS avg_rating FROM ratings
           GROUP BY movieId) r ON r.movieId = m.movieId
"""

RATINGS_QUALITY_SUMMARY_SQL = """
SELECT (SELECT COUNT(*) FROM ratings) AS total_rows,
       (SELECT COUNT(*) FROM ratings) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ratings)) AS duplicate_rows,
       (SELECT COUNT(*) FROM (SELECT userId, movieId FROM ratings GROUP BY 1, 2 HAVING COUNT(*) > 1)) AS repeated_pairs,
       (SELECT COUNT(*) FROM ratings WHERE movieId NOT IN (SELECT movieId FROM movies)) AS orphan_rows,
       (SELECT COUNT(*) FROM ratings WHERE userId NOT IN (SELECT userId FROM users)) AS unprofiled_rows,
       (SELECT COUNT(*) FROM ratings
        WHERE rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) AS out_of_range_rows
"""

ORPHAN_RATINGS_SQL = """
SELECT movieId, COUNT(*) AS num_ratings, COUNT(DISTINCT userId) AS num_users FROM ratings
WHERE movieId NOT IN (SELECT movieId FROM movies) GROUP BY movieId
"""

UNRATED_MOVIES_SQL = """
SELECT movieId, title FROM movies WHERE movieId NOT IN (SELECT movieId FROM ratings)
"""

RATERS_WITHOUT_PROFILE_SQL = """
SELECT userId, COUNT(*) AS num_ratings FROM ratings
WHERE userId NOT IN (SELECT userId FROM users) GROUP BY userId
"""

SHARED_TITLES_SQL = """
SELECT title, COUNT(*) AS num_movies, MIN(movieId) AS min_movie_id FROM movies
GROUP BY title HAVING COUNT(*) >= 2
"""

OUT_OF_RANGE_RATINGS_SQL = """
SELECT userId, movieId, rating, timestamp FROM ratings
WHERE rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
"""

EXACT_DUPLICATE_RATINGS_SQL = """
SELECT userId, movieId, rating, timestamp, COUNT(*) AS copies FROM ratings
GROUP BY ALL HAVING COUNT(*) >= 2
"""

RERATED_PAIRS_SQL = """
SELECT userId, movieId, COUNT(*) AS num_rows, COUNT(DISTINCT rating) AS num_values,
       MIN(timestamp) AS first_ts, MAX(timestamp) AS last_ts, MIN(rating) AS min_rating, MAX(rating) AS max_rating
FROM ratings GROUP BY userId, movieId HAVING COUNT(*) >= 2
"""

RATING_ZSCORES_SQL = """
SELECT r.userId, r.movieId, r.rating, r.timestamp, s.m AS user_mean,
       CASE WHEN s.sd IS NULL OR s.sd = 0 THEN NULL ELSE (r.rating - s.m) / s.sd END AS zscore
FROM ratings r JOIN (SELECT userId, AVG(rating) AS m, STDDEV_SAMP(rating) AS sd FROM ratings GROUP BY userId) s
ON s.userId = r.userId
"""
