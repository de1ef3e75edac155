"""Time-based analytics of ratings: calendar rollups, histories and sessions.

Per-user and per-movie sequences are computed in day buckets: ordered windows
run per (key, day), and a small per-key pass over day summaries carries counts
and last values across days. A user or movie holding a large share of all rows
is then spread over as many tasks as it has active days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import epoch_day, month_index, utc_month, utc_year
from ..session import work_root
from .ranking import top_k_per_group

SESSION_GAP_SECONDS = 1800


def ratings_per_year(ratings: DataFrame) -> DataFrame:
    return (ratings.groupBy(utc_year("timestamp").alias("year")).agg(
        F.count("*").alias("num_ratings"), F.count_distinct("userId").alias("num_users"),
        F.avg("rating").alias("avg_rating")))


def monthly_active_raters(ratings: DataFrame) -> DataFrame:
    return (ratings.groupBy(utc_month("timestamp").alias("month")).agg(
        F.count_distinct("userId").alias("active_users"), F.count("*").alias("num_ratings")))


def most_active_users_per_year(ratings: DataFrame, k: int = 3) -> DataFrame:
    per = (ratings.groupBy(utc_year("timestamp").alias("year"), "userId")
           .agg(F.count("*").alias("num_ratings")))
    ranked = top_k_per_group(per, ["year"], [F.desc("num_ratings"), F.asc("userId")], k,
                             "user_rank")
    return ranked.select("year", F.col("user_rank").cast("int"), "userId", "num_ratings")


def cohort_retention(ratings: DataFrame) -> DataFrame:
    first = ratings.groupBy("userId").agg(F.min("timestamp").alias("_first"))
    cohorts = first.select("userId", month_index("_first").alias("_cohort"))
    active = ratings.select("userId", month_index("timestamp").alias("_m")).distinct()
    joined = active.join(cohorts, "userId")
    sizes = cohorts.groupBy("_cohort").agg(F.count("*").alias("cohort_size"))
    per = (joined.groupBy("_cohort", (F.col("_m") - F.col("_cohort")).alias("month_offset"))
           .agg(F.count("*").alias("active_users")))
    label = F.date_format(F.make_date(F.lit(1970) + F.floor(F.col("_cohort") / 12).cast("int"),
                                      (F.pmod(F.col("_cohort"), F.lit(12)) + 1).cast("int"),
                                      F.lit(1)), "yyyy-MM")
    return per.join(sizes, "_cohort").select(label.alias("cohort_month"),
                                             F.col("month_offset").cast("int"),
                                             "active_users", "cohort_size")


def _day(df: DataFrame, key: str, ts: str = "timestamp") -> DataFrame:
    """Rows with their UTC ``_day``, keeping only rows with a key and a day.

    The per-(key, day) rows feed both an ordered window and, through the day
    summaries, the join back onto that window. Stating the non-null filter
    here (the inner join on key and day would drop such rows anyway) makes
    both branches the same plan, so adaptive execution reuses one shuffle of
    the rows instead of writing it twice.
    """
    return (df.withColumn("_day", epoch_day(ts))
            .where(F.col(key).isNotNull() & F.col("_day").isNotNull()))


def _whole(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def user_rating_history(ratings: DataFrame) -> DataFrame:
    """Each user's rows in (timestamp, movieId, rating) order with seq and previous rating.

    One window pass per (user, day) numbers the rows and finds each day's
    last row; the day summaries (one row per active day) carry the offset
    and the previous day's last rating into the next day.
    """
    rows = _day(ratings.select("userId", "movieId", "rating", "timestamp"), "userId")
    in_day = Window.partitionBy("userId", "_day").orderBy("timestamp", "movieId", "rating")
    local = (rows.withColumn("_seq", F.row_number().over(in_day))
             .withColumn("_prev", F.lag("rating").over(in_day))
             .withColumn("_last", F.lead("rating").over(in_day).isNull()))
    by_day = Window.partitionBy("userId").orderBy("_day")
    carried = local.where("_last").select(
        "userId", "_day",
        F.coalesce(F.sum("_seq").over(by_day.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.lag("rating").over(by_day).alias("_prev_day_last"))
    joined = local.join(carried, ["userId", "_day"])
    prev = F.when(F.col("_seq") == 1, F.col("_prev_day_last")).otherwise(F.col("_prev"))
    return joined.select("userId", "movieId", "rating", "timestamp",
                         (F.col("_offset") + F.col("_seq")).cast("bigint").alias("seq"),
                         prev.alias("prev_rating"), (F.col("rating") - prev).alias("delta"))


def movie_running_average(ratings: DataFrame) -> DataFrame:
    """Cumulative count and mean of each movie's ratings at each of its timestamps."""
    # One shuffle on (movie, day) serves both the per-timestamp sums and the
    # window; a hot movie is spread over its active days.
    per_ts = (_day(ratings.select("movieId", "timestamp", "rating"), "movieId").repartition("movieId", "_day")
              .groupBy("movieId", "_day", "timestamp")
              .agg(F.count("*").alias("_n"), F.sum("rating").alias("_s")))
    in_day = Window.partitionBy("movieId", "_day").orderBy("timestamp")
    upto = in_day.rowsBetween(Window.unboundedPreceding, 0)
    local = (per_ts.withColumn("_cn", F.sum("_n").over(upto)).withColumn("_cs", F.sum("_s").over(upto))
             .withColumn("_last", F.lead("timestamp").over(in_day).isNull()))
    before = Window.partitionBy("movieId").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = local.where("_last").select(
        "movieId", "_day", F.coalesce(F.sum("_cn").over(before), F.lit(0)).alias("_on"),
        F.coalesce(F.sum("_cs").over(before), F.lit(0.0)).alias("_os"))
    joined = local.join(carried, ["movieId", "_day"])
    count_to_date = F.col("_on") + F.col("_cn")
    return joined.select("movieId", "timestamp", count_to_date.cast("bigint").alias("count_to_date"),
                         ((F.col("_os") + F.col("_cs")) / count_to_date).alias("avg_to_date"))


def session_rows(ratings: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Ratings rows with ``session_start``: the first timestamp of the row's session.

    A session starts at a user's first row and wherever the time since the
    previous row exceeds ``gap`` seconds. Breaks inside a day are found in
    one window pass; whether a day's first row opens a session, and which
    session is open when a day begins, come from a pass over day summaries.
    """
    rows = _day(ratings.select("userId", "movieId", "timestamp"), "userId")
    # Ordering the row steps by movie too makes each day's last row a fixed
    # choice on tied times, and gives the day summaries the same input
    # columns as the rows they are joined back to, so the shuffle is reused.
    in_day = Window.partitionBy("userId", "_day").orderBy("timestamp", "movieId")
    inner_new = F.col("timestamp") - F.lag("timestamp").over(in_day) > gap
    # A range frame takes in every row with the same time, so rows tied on
    # time agree on their session whatever order a later sort gives them.
    upto = (Window.partitionBy("userId", "_day").orderBy("timestamp")
            .rangeBetween(Window.unboundedPreceding, 0))
    local = (rows.withColumn("_inner_new", F.coalesce(inner_new, F.lit(False)))
             .withColumn("_inner_start", F.max(F.when(F.col("_inner_new"), F.col("timestamp"))).over(upto))
             .withColumn("_first", F.min("timestamp").over(_whole(in_day)))
             .withColumn("_last", F.lead("timestamp").over(in_day).isNull()))
    by_day = Window.partitionBy("userId").orderBy("_day")
    days = (local.where("_last")
            .select("userId", "_day", "_first", F.col("timestamp").alias("_end"), "_inner_start")
            .withColumn("_first_new", F.coalesce(F.col("_first") - F.lag("_end").over(by_day) > gap, F.lit(True)))
            .withColumn("_day_last_start",
                        F.coalesce("_inner_start", F.when(F.col("_first_new"), F.col("_first"))))
            .withColumn("_carry", F.max("_day_last_start").over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
            .select("userId", "_day", "_first_new", "_carry"))
    joined = local.join(days, ["userId", "_day"])
    start = F.coalesce("_inner_start", F.when(F.col("_first_new"), F.col("_first")), "_carry")
    return joined.select("userId", "movieId", "timestamp", start.alias("session_start"))


def rating_sessions(ratings: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    return (session_rows(ratings, gap).groupBy("userId", "session_start").agg(
        F.max("timestamp").alias("session_end"), F.count("*").alias("num_ratings"),
        F.count_distinct("movieId").alias("num_movies"))
        .select("userId", "session_start", "session_end", "num_ratings", "num_movies"))


# Reference SQL (DuckDB), over views named after the tables.
_DAY = "(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER))"

RATINGS_PER_YEAR_SQL = f"""
SELECT CAST(year({_DAY}) AS INTEGER) AS year, COUNT(*) AS num_ratings, COUNT(DISTINCT userId) AS num_users,
       AVG(rating) AS avg_rating FROM ratings GROUP BY 1
"""

MONTHLY_ACTIVE_RATERS_SQL = f"""
SELECT strftime({_DAY}, '%Y-%m') AS month, COUNT(DISTINCT userId) AS active_users, COUNT(*) AS num_ratings
FROM ratings GROUP BY 1
"""

MOST_ACTIVE_USERS_PER_YEAR_SQL = f"""
SELECT year, CAST(user_rank AS INTEGER) AS user_rank, userId, num_ratings FROM (
  SELECT CAST(year({_DAY}) AS INTEGER) AS year, userId, COUNT(*) AS num_ratings,
         row_number() OVER (PARTITION BY CAST(year({_DAY}) AS INTEGER) ORDER BY COUNT(*) DESC, userId) AS user_rank
  FROM ratings GROUP BY 1, 2) WHERE user_rank <= 3
"""

COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT userId, year({_DAY}) * 12 + month({_DAY}) - 1 AS mi FROM ratings),
c AS (SELECT userId, MIN(mi) AS ci FROM m GROUP BY userId),
s AS (SELECT ci, COUNT(*) AS cohort_size FROM c GROUP BY ci)
SELECT printf('%04d-%02d', CAST(c.ci // 12 AS INTEGER), CAST(c.ci % 12 + 1 AS INTEGER)) AS cohort_month,
       CAST(m.mi - c.ci AS INTEGER) AS month_offset, COUNT(*) AS active_users, s.cohort_size
FROM m JOIN c ON c.userId = m.userId JOIN s ON s.ci = c.ci
GROUP BY c.ci, m.mi - c.ci, s.cohort_size
"""

USER_RATING_HISTORY_SQL = """
SELECT userId, movieId, rating, timestamp, seq, prev_rating, rating - prev_rating AS delta FROM (
  SELECT *, row_number() OVER w AS seq, lag(rating) OVER w AS prev_rating FROM ratings
  WINDOW w AS (PARTITION BY userId ORDER BY timestamp, movieId, rating))
"""

MOVIE_RUNNING_AVERAGE_SQL = """
SELECT movieId, timestamp,
       SUM(n) OVER w AS count_to_date, SUM(s) OVER w / SUM(n) OVER w AS avg_to_date
FROM (SELECT movieId, timestamp, COUNT(*) AS n, SUM(rating) AS s FROM ratings GROUP BY 1, 2)
WINDOW w AS (PARTITION BY movieId ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RATING_SESSIONS_SQL = """
WITH f AS (SELECT userId, movieId, timestamp,
                  CASE WHEN lag(timestamp) OVER (PARTITION BY userId ORDER BY timestamp) IS NULL
                         OR timestamp - lag(timestamp) OVER (PARTITION BY userId ORDER BY timestamp) > 1800
                       THEN 1 ELSE 0 END AS b FROM ratings),
s AS (SELECT *, SUM(b) OVER (PARTITION BY userId ORDER BY timestamp
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT userId, MIN(timestamp) AS session_start, MAX(timestamp) AS session_end, COUNT(*) AS num_ratings,
       COUNT(DISTINCT movieId) AS num_movies FROM s GROUP BY userId, sid
"""


def movie_pairs(ratings: DataFrame, min_sessions: int = 1, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Every two movies rated together in at least ``min_sessions`` sessions, with sessions and users counted.

    Pairs come from a join on the session, not from a per-session list, so adaptive
    execution can split one very long session over tasks.
    """
    work_root(ratings.sparkSession)
    rows = session_rows(ratings, gap).select("userId", "session_start", "movieId").distinct().checkpoint()
    a = rows.withColumnRenamed("movieId", "movie_a")
    b = rows.withColumnRenamed("movieId", "movie_b")
    pairs = a.join(b, ["userId", "session_start"]).where("movie_a < movie_b")
    per_user = pairs.groupBy("movie_a", "movie_b", "userId").agg(F.count("*").alias("n"))
    counts = per_user.groupBy("movie_a", "movie_b").agg(F.sum("n").alias("num_sessions"),
                                                        F.count("*").alias("num_users"))
    return counts.where(F.col("num_sessions") >= min_sessions)


def movie_copair_counts(ratings: DataFrame, k: int = 100, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The ``k`` movie pairs rated together in the most sessions, counted over all sessions."""
    return movie_pairs(ratings, gap=gap).orderBy(F.desc("num_sessions"), F.asc("movie_a"), F.asc("movie_b")).limit(k)


MOVIE_PAIRS_SQL = """
WITH f AS (SELECT userId, movieId, timestamp,
                  CASE WHEN lag(timestamp) OVER (PARTITION BY userId ORDER BY timestamp) IS NULL
                         OR timestamp - lag(timestamp) OVER (PARTITION BY userId ORDER BY timestamp) > 1800
                       THEN 1 ELSE 0 END AS b FROM ratings),
s AS (SELECT DISTINCT userId, movieId, SUM(b) OVER (PARTITION BY userId ORDER BY timestamp
                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT a.movieId AS movie_a, b.movieId AS movie_b, COUNT(*) AS num_sessions, COUNT(DISTINCT a.userId) AS num_users
FROM s a JOIN s b ON a.userId = b.userId AND a.sid = b.sid AND a.movieId < b.movieId
GROUP BY 1, 2
"""

MOVIE_COPAIR_COUNTS_SQL = f"{MOVIE_PAIRS_SQL} ORDER BY num_sessions DESC, movie_a, movie_b LIMIT 100"
