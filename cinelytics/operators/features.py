"""What was known just before each rating, as training features that never see the future."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import genre_tokens
from ..functions.time import epoch_day

# Ids with more than this share of all rows are split by day, so that no task gets all their rows.
FREQUENT = 0.01
# Rows of one task where all ratings of a user meet, about.
TASK_ROWS = 500_000
# Stands for all days of any other id.
WHOLE = -(1 << 63)
# Stands for all ratings of a user among the totals per genre; no genre is empty.
ALL = ""


def _frequent(rows: DataFrame, key: str, total: int) -> DataFrame:
    """(key): every id with more than ``FREQUENT`` of the ``total`` rows."""
    likely = rows.stat.freqItems([key], FREQUENT).select(F.explode(f"{key}_freqItems").alias(key)).distinct()
    return F.broadcast(rows.join(F.broadcast(likely), key).groupBy(key).agg(F.count("*").alias("n"))
                       .where(F.col("n") > FREQUENT * total).select(key))


def _with_part(rows: DataFrame, frequent: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``part``: the day for frequent ids, else ``WHOLE``."""
    part = F.when(F.col("frequent"), epoch_day("timestamp")).otherwise(F.lit(WHOLE))
    return rows.join(frequent.withColumn("frequent", F.lit(True)), key, "left").withColumn("part", part).drop("frequent")


def _earlier_days(rows: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, part, days_n, days_s): number and sum of ratings of the same keys on earlier days."""
    before = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*keys, epoch_day("timestamp").alias("part")).agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
    return days.select(*keys, "part", F.sum("n").over(before).alias("days_n"), F.sum("s").over(before).alias("days_s"))


def rating_features_as_of(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each rating with counts and means over its user's, movie's and genres' earlier ratings.

    Ratings of the same second never count for each other. ``genre_avg`` averages the
    user's earlier ratings of movies that share genres with this one, weighted by the
    number of genres shared.

    The ratings are shuffled twice, by movie and by user. A row's genres travel with it as text and
    are only taken apart where all of the user's ratings are.
    """
    rows = ratings.select("userId", "movieId", "rating", "timestamp")
    zero = F.lit(0)

    def earlier(*keys: str) -> Window:
        return Window.partitionBy(*keys).orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)

    genres = (movies.select("movieId", F.explode(genre_tokens("genres")).alias("genre")).groupBy("movieId")
              .agg(F.concat_ws("|", F.sort_array(F.collect_set("genre"))).alias("genres")))
    total = rows.count()
    hot_movies, hot_users = _frequent(rows, "movieId", total), _frequent(rows, "userId", total)

    movie_days = _earlier_days(rows.join(hot_movies, "movieId"), ["movieId"]).join(genres, "movieId", "left")
    known = (genres.join(hot_movies, "movieId", "left_anti")
             .select("movieId", F.lit(WHOLE).alias("part"), F.lit(None).cast("long").alias("days_n"),
                     F.lit(None).cast("double").alias("days_s"), "genres")).unionByName(movie_days)
    by_movie = (_with_part(rows, hot_movies, "movieId").join(known, ["movieId", "part"], "left")
                .withColumn("movie_count", F.count("*").over(earlier("movieId", "part")) + F.coalesce("days_n", zero))
                .withColumn("movie_sum", F.coalesce(F.sum("rating").over(earlier("movieId", "part")), zero) + F.coalesce("days_s", zero))
                .drop("part", "days_n", "days_s"))

    tokens = F.array_distinct(F.split(F.concat(F.lit("|"), F.coalesce("genres", F.lit(ALL))), "[|]"))
    hot_rows = (rows.join(hot_users, "userId").join(genres, "movieId", "left").withColumn("genre", F.explode(tokens)))
    user_days = (_earlier_days(hot_rows, ["userId", "genre"]).groupBy("userId", "part")
                 .agg(F.map_from_entries(F.collect_list(F.struct("genre", F.struct("days_n", "days_s")))).alias("days")))
    by_user = _with_part(by_movie, hot_users, "userId").repartition(8 + total // TASK_ROWS, "userId", "part")
    tagged = (by_user.join(user_days, ["userId", "part"], "left")
              .withColumn("row", F.monotonically_increasing_id()).withColumn("genre", F.explode(tokens))
              .withColumn("days", F.col("days")[F.col("genre")]).drop("genres"))
    totals = (tagged.withColumn("n", F.count("*").over(earlier("userId", "part", "genre")) + F.coalesce("days.days_n", zero))
              .withColumn("s", F.coalesce(F.sum("rating").over(earlier("userId", "part", "genre")), zero) + F.coalesce("days.days_s", zero)))
    overall = F.col("genre") == ALL
    kept = ("movieId", "rating", "timestamp", "movie_count", "movie_sum")
    return (totals.groupBy("userId", "part", "row")
            .agg(*[F.first(c).alias(c) for c in kept],
                 F.max(F.when(overall, F.col("n"))).alias("user_count"), F.max(F.when(overall, F.col("s"))).alias("user_sum"),
                 F.sum(F.when(~overall, F.col("n"))).alias("genre_n"), F.sum(F.when(~overall, F.col("s"))).alias("genre_s"))
            .select("userId", "movieId", "rating", "timestamp",
                    "user_count", F.try_divide("user_sum", "user_count").alias("user_avg"),
                    "movie_count", F.try_divide("movie_sum", "movie_count").alias("movie_avg"),
                    F.try_divide("genre_s", "genre_n").alias("genre_avg")))


# Reference SQL (DuckDB), over views named after the tables.
RATING_FEATURES_AS_OF_SQL = """
WITH tokens AS (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS g FROM movies),
g AS (SELECT * FROM tokens WHERE g NOT IN ('', '(no genres listed)')),
rg AS (SELECT r.userId, r.movieId, r.rating, r.timestamp, g.g FROM ratings r JOIN g ON g.movieId = r.movieId),
cum AS (SELECT userId, g, timestamp, movieId, COUNT(*) OVER w AS n, SUM(rating) OVER w AS s FROM rg
        WINDOW w AS (PARTITION BY userId, g ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
ga AS (SELECT userId, movieId, timestamp, SUM(s) / NULLIF(SUM(n), 0) AS genre_avg
       FROM (SELECT DISTINCT userId, movieId, timestamp, g, n, s FROM cum) GROUP BY ALL)
SELECT r.userId, r.movieId, r.rating, r.timestamp,
       COUNT(*) OVER u AS user_count, AVG(r.rating) OVER u AS user_avg,
       COUNT(*) OVER m AS movie_count, AVG(r.rating) OVER m AS movie_avg, ga.genre_avg
FROM ratings r LEFT JOIN ga ON ga.userId = r.userId AND ga.movieId = r.movieId AND ga.timestamp = r.timestamp
WINDOW u AS (PARTITION BY r.userId ORDER BY r.timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       m AS (PARTITION BY r.movieId ORDER BY r.timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
