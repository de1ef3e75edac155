"""Jobs that store tables: CSV round trips, reloads, appends and upload loads.

Every job validates its whole input with explicit actions before it writes
anything, and writes under a folder of its own below the session's shared work
root, so a rejected batch never touches a stored table.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_year
from ..operators import quality, reports, uploads, users
from ..schemas import LINKS, MOVIES, RATINGS, TAGS, USERS, TableSpec
from ..session import new_run_dir, work_root
from ..sources import csv
from ..sources.tables import (append_table, create_empty, read_stored, read_table, replace_table,
                              stored_path)
from .named import run_named, saved_reports_path, show_preview

STORED_SPECS = (MOVIES, RATINGS, LINKS, TAGS)
REPORTS = ("movies_avg_rating", "most_active_users", "genre_count", "most_common_rating", "movies_under_25")
# Rows whose distinct values one task of a column profile holds.
PROFILED_ROWS = 500_000


# --- CSV round trips ---------------------------------------------------------

def csv_round_trip(spark: SparkSession, df: DataFrame, spec: TableSpec, folder: str,
                   multiline: bool = True) -> DataFrame:
    """Write ``df`` as CSV in the project dialect and read it back with ``spec``'s schema.

    The read is validated: a present field that does not cast fails the job.
    """
    csv.write_csv(df.select(*spec.columns), folder)
    flagged = csv.read_csv(spark, folder, spec, multiline=multiline, flag="_cast_error")
    quality.validate_cast(flagged, spec)
    return flagged.drop("_cast_error")


def _read_csv_table(spark, tables_dir, spec: TableSpec, multiline=True):
    run = new_run_dir(spark, f"{spec.name}_csv")
    return csv_round_trip(spark, read_table(spark, tables_dir, spec.name), spec, f"{run}/{spec.name}.csv",
                          multiline=multiline)


def movies_csv_read_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_csv_table(spark, tables_dir, MOVIES)


def tags_csv_read_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_csv_table(spark, tables_dir, TAGS)


def links_csv_read_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_csv_table(spark, tables_dir, LINKS)


def ratings_csv_read_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    # All-numeric, so files stay splittable: no multi-line records.
    return _read_csv_table(spark, tables_dir, RATINGS, multiline=False)


# --- stored tables -------------------------------------------------------------

def load_tables(spark: SparkSession, inputs: dict[str, DataFrame], store_dir: str,
                cast_flag: str | None = None) -> dict[str, str]:
    """Validate every input, then replace each stored table (nothing is written on failure).

    With ``cast_flag``, inputs have that column, and rows where it is true fail the load.
    """
    specs = {s.name: s for s in STORED_SPECS}
    for name, df in inputs.items():
        if cast_flag:
            quality.validate_cast(df, specs[name], cast_flag)
        else:
            quality.validate(df, specs[name])
    return {name: replace_table(df, store_dir, specs[name]) for name, df in inputs.items()}


def stored_row_counts(spark: SparkSession, store_dir: str, specs=STORED_SPECS) -> DataFrame:
    counts = [read_stored(spark, store_dir, s).agg(F.count("*").alias("row_count"))
              .select(F.lit(s.name).alias("table_name"), "row_count") for s in specs]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def reload_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the four tables twice into one store; the second run replaces the first."""
    store = new_run_dir(spark, "store")
    for _ in range(2):
        inputs = {s.name: read_table(spark, tables_dir, s.name) for s in STORED_SPECS}
        load_tables(spark, inputs, store)
    return stored_row_counts(spark, store)


def append_ratings_twice_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_run_dir(spark, "store")
    create_empty(spark, store, RATINGS)
    for _ in range(2):
        batch = read_table(spark, tables_dir, "ratings")
        quality.validate(batch, RATINGS)
        append_table(batch, store, RATINGS)
    return read_stored(spark, store, RATINGS)


def derive_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive the users table from ratings and store it, replacing any earlier one."""
    store = new_run_dir(spark, "store")
    return write_users(spark, read_table(spark, tables_dir, "ratings"), store)


def write_users(spark: SparkSession, ratings: DataFrame, store: str) -> DataFrame:
    derived = users.derive_users(ratings)
    quality.validate(derived, USERS)
    replace_table(derived, store, USERS)
    return read_stored(spark, store, USERS)


def register_stored(spark: SparkSession, store: str, specs) -> None:
    for s in specs:
        read_stored(spark, store, s).createOrReplaceTempView(s.name)


def load_and_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main job: load and validate four tables, derive users, run the five saved reports."""
    store = new_run_dir(spark, "store")
    inputs = {s.name: read_table(spark, tables_dir, s.name) for s in STORED_SPECS}
    load_tables(spark, inputs, store)
    write_users(spark, read_stored(spark, store, RATINGS), store)
    return spark.createDataFrame(run_reports(spark, store), "report string, row_count bigint")


def run_reports(spark: SparkSession, store: str) -> list[tuple[str, int]]:
    """Run the five saved reports over the stored tables, print previews, and return (name, rows) of each."""
    register_stored(spark, store, (*STORED_SPECS, USERS))
    return [(name, show_preview(run_named(spark, saved_reports_path(), name), title=name)) for name in REPORTS]


def named_query_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the saved genre report by name over the input tables."""
    for name in ("movies", "ratings", "links", "tags", "users"):
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return run_named(spark, saved_reports_path(), "genre_count")


def result_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .named import preview
    return preview(reports.genre_count(read_table(spark, tables_dir, "movies")), 5)


# --- a folder of CSV files ------------------------------------------------------

def load_csv_folder(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Load ``movies.csv``, ``ratings.csv``, ``links.csv`` and ``tags.csv`` of a folder, derive users, run the reports.

    Each may be one file or a folder of files, whose columns are matched by each file's own
    header. A missing table, a malformed number, an absent required value or a repeated key
    fails the load before any stored table changes; a rerun replaces them. Returns a profile
    of every stored column.
    """
    inputs = {spec.name: csv.read_csv(spark, f"{folder}/{spec.name}.csv", spec, multiline=spec is not RATINGS, flag="_cast_error")
              for spec in STORED_SPECS}
    load_tables(spark, inputs, store, cast_flag="_cast_error")
    write_users(spark, read_stored(spark, store, RATINGS), store)
    run_reports(spark, store)
    return column_profile(spark, store)


def column_profile(spark: SparkSession, store: str, specs=STORED_SPECS) -> DataFrame:
    """Per stored column: rows, NULLs, empty texts and distinct values.

    Values are counted among about ``PROFILED_ROWS`` rows at a time and then value by value over as
    many tasks, so a larger table takes more tasks and not more memory in each.
    """
    counted, tasks = [], 0
    for spec in specs:
        rows = read_stored(spark, store, spec)
        parts = 1 + rows.count() // PROFILED_ROWS
        tasks += parts
        part = F.pmod(F.xxhash64(*spec.columns), F.lit(parts)).cast("int").alias("part")
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                    for c in spec.columns])).alias("cell")
        counted.append(rows.select(part, *spec.columns).repartitionById(parts, "part").select("part", cells)
                       .groupBy("part", "cell.column_name", "cell.value").agg(F.count("*").alias("n"))
                       .select(F.lit(spec.name).alias("table_name"), "column_name", "value", "n"))
    key = ["table_name", "column_name", "value"]
    values = reduce(DataFrame.unionByName, counted).repartition(tasks, *key).groupBy(*key).agg(F.sum("n").alias("n"))
    return values.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("num_rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("num_nulls"),
        F.coalesce(F.sum(F.when(F.col("value") == "", F.col("n"))), F.lit(0)).alias("num_empty"),
        F.count("value").alias("num_distinct"))


# --- incoming uploads ----------------------------------------------------------

def load_rating_uploads(spark: SparkSession, raw: DataFrame, store: str) -> DataFrame:
    """Append the rows of accepted uploads to the stored ratings; quarantine the rest.

    Each load lands its accepted rows (with upload and line) in a folder of its own below
    ``accepted_uploads``, and the stored ratings get exactly those. Returns them.
    """
    work_root(spark)
    checked = uploads.rating_upload_verdicts(raw).checkpoint()
    landing = f"{store}/accepted_uploads/load={uuid.uuid4().hex}"
    uploads.accepted_rows(checked).write.parquet(landing)
    uploads.rejected_rows(checked).write.mode("append").parquet(f"{store}/quarantine/rating_uploads")
    accepted = spark.read.parquet(landing)
    append_table(accepted, store, RATINGS)
    return accepted


def load_rating_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_run_dir(spark, "store")
    create_empty(spark, store, RATINGS)
    return load_rating_uploads(spark, read_table(spark, tables_dir, "rating_uploads"), store)


def load_movie_uploads(spark: SparkSession, raw: DataFrame, movies: DataFrame, store: str) -> DataFrame:
    """Accept movie uploads in arrival order; append accepted rows to the stored movies."""
    rows = uploads.movie_upload_rows(raw, movies).checkpoint()
    status = uploads.movie_upload_status(rows)
    accepted = uploads.accepted_movie_rows(rows, status)
    landing = f"{store}/accepted_movie_uploads/load={uuid.uuid4().hex}"
    accepted.write.parquet(landing)
    (rows.join(status.where(~F.col("accepted")), "upload_id", "left_semi")
     .select("upload_id", "line_no", "received_at", "movieId", "title", "genres")
     .write.mode("append").parquet(f"{store}/quarantine/movie_uploads"))
    landed = spark.read.parquet(landing)
    append_table(landed, store, MOVIES)
    return landed


def load_movie_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_run_dir(spark, "store")
    movies = read_table(spark, tables_dir, "movies")
    replace_table(movies, store, MOVIES)
    return load_movie_uploads(spark, read_table(spark, tables_dir, "movie_uploads"),
                              read_stored(spark, store, MOVIES), store)


def upsert_latest(candidates: DataFrame) -> DataFrame:
    """One row per (userId, movieId): the latest timestamp, then the higher rating."""
    best = candidates.groupBy("userId", "movieId").agg(F.max(F.struct("timestamp", "rating")).alias("b"))
    return best.select("userId", "movieId", F.col("b.rating").alias("rating"),
                       F.col("b.timestamp").alias("timestamp"))


def upsert_latest_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge accepted uploads into ratings keyed by (user, movie); a rerun changes nothing."""
    store = new_run_dir(spark, "store")
    ratings = read_table(spark, tables_dir, "ratings")
    accepted = uploads.accepted_rating_rows(read_table(spark, tables_dir, "rating_uploads"))
    for _ in range(2):
        merged = upsert_latest(ratings.unionByName(accepted.select(*RATINGS.columns)))
        merged.write.mode("overwrite").parquet(stored_path(store, "latest_ratings"))
    return spark.read.schema(RATINGS.schema).parquet(stored_path(store, "latest_ratings"))


def export_ratings_by_year(ratings: DataFrame, folder: str) -> str:
    """Write ratings into one folder per UTC calendar year (``year=YYYY``).

    Rows are first gathered by year, in parts of even size, so a year has few files.
    """
    (ratings.withColumn("year", utc_year("timestamp")).hint("rebalance", "year").write.mode("overwrite")
     .partitionBy("year").parquet(folder))
    return folder


def export_ratings_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = f"{new_run_dir(spark, 'export')}/ratings_by_year"
    export_ratings_by_year(read_table(spark, tables_dir, "ratings"), folder)
    back = spark.read.parquet(folder)
    return back.groupBy(F.col("year").cast("int").alias("year")).agg(F.count("*").alias("row_count"))


def late_rating_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..operators.uploads import late_arrivals
    return late_arrivals(read_table(spark, tables_dir, "rating_uploads"))


# Reference SQL (DuckDB), over views named after the input tables.
MOVIES_CSV_READ_SQL = "SELECT movieId, title, genres FROM movies"
TAGS_CSV_READ_SQL = "SELECT userId, movieId, tag, timestamp FROM tags"
LINKS_CSV_READ_SQL = "SELECT movieId, imdbId, tmdbId FROM links"
RATINGS_CSV_READ_SQL = "SELECT userId, movieId, rating, timestamp FROM ratings"

RELOAD_TABLES_SQL = """
SELECT 'movies' AS table_name, COUNT(*) AS row_count FROM movies
UNION ALL SELECT 'ratings', COUNT(*) FROM ratings
UNION ALL SELECT 'links', COUNT(*) FROM links
UNION ALL SELECT 'tags', COUNT(*) FROM tags
"""

APPEND_RATINGS_TWICE_SQL = """
SELECT userId, movieId, rating, timestamp FROM ratings
UNION ALL SELECT userId, movieId, rating, timestamp FROM ratings
"""

EXPORT_RATINGS_BY_YEAR_SQL = """
SELECT CAST(year(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER)) AS INTEGER) AS year,
       COUNT(*) AS row_count FROM ratings GROUP BY 1
"""

RESULT_PREVIEW_SQL = """
WITH g AS (
  SELECT g AS genre_name, COUNT(DISTINCT movieId) AS distinct_movies
  FROM (SELECT movieId, unnest(string_split(genres, '|')) AS g FROM movies)
  WHERE g NOT IN ('', '(no genres listed)') GROUP BY g)
SELECT genre_name, distinct_movies, (SELECT COUNT(*) FROM g) AS total_rows,
       (SELECT COUNT(*) FROM g) > 5 AS truncated
FROM g ORDER BY distinct_movies DESC, genre_name ASC LIMIT 5
"""

# The derived users of the main job, by the same hash draws as ``derive_users``.
_DERIVED_USERS = """(SELECT userId,
   15 + CAST(concat('0x', substr(md5('42:age:' || CAST(userId AS VARCHAR)), 1, 8)) AS BIGINT) % 51 AS age
 FROM (SELECT DISTINCT userId FROM ratings))"""

LOAD_AND_REPORT_SQL = f"""
SELECT 'movies_avg_rating' AS report, COUNT(*) AS row_count FROM (
  SELECT m.movieId FROM movies m JOIN ratings r ON r.movieId = m.movieId
  GROUP BY m.movieId HAVING AVG(r.rating) >= 4.0)
UNION ALL SELECT 'most_active_users', LEAST(3, COUNT(DISTINCT userId)) FROM ratings
UNION ALL SELECT 'genre_count', COUNT(DISTINCT g) FROM (
  SELECT unnest(string_split(genres, '|')) AS g FROM movies) WHERE g NOT IN ('', '(no genres listed)')
UNION ALL SELECT 'most_common_rating', LEAST(1, COUNT(*)) FROM ratings
UNION ALL SELECT 'movies_under_25', COUNT(DISTINCT m.title) FROM movies m
  JOIN ratings r ON r.movieId = m.movieId JOIN {_DERIVED_USERS} u ON u.userId = r.userId WHERE u.age < 25
"""

UPSERT_LATEST_RATINGS_SQL = f"""
WITH acc AS ({uploads.LOAD_RATING_UPLOADS_SQL}),
c AS (SELECT userId, movieId, rating, timestamp FROM ratings
      UNION ALL SELECT userId, movieId, rating, timestamp FROM acc)
SELECT userId, movieId, arg_max(rating, (timestamp, rating)) AS rating, MAX(timestamp) AS timestamp
FROM c GROUP BY userId, movieId
"""

LATE_RATING_ARRIVALS_SQL = f"""
WITH acc AS (
  SELECT a.*, u.received_at FROM ({uploads.LOAD_RATING_UPLOADS_SQL}) a
  JOIN rating_uploads u ON u.upload_id = a.upload_id AND u.line_no = a.line_no)
SELECT CAST(received_at AS DATE) AS arrival_day, COUNT(*) AS num_rows,
       COUNT(*) FILTER (WHERE CAST(floor(epoch(received_at)) AS BIGINT) - timestamp > 604800) AS late_rows,
       MAX(CAST(floor(epoch(received_at)) AS BIGINT) - timestamp) AS max_delay_s
FROM acc GROUP BY 1
"""
