"""Jobs that build and store derived tables for other teams: trusted ratings, documents, history, recommendations.

Each takes a session and the folder of input tables, writes below a fresh folder of the
session's work root and returns the written table as read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import strict_long
from ..functions.text import clean_tag
from ..operators import activity, catalog, cleaning, merging, recommend, search, versions
from ..session import new_run_dir
from ..sources.tables import read_table, stored_path


def _written(df: DataFrame, store: str, name: str) -> DataFrame:
    """Write a table in place of any earlier version and read it back."""
    path = stored_path(store, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_clean_ratings(ratings: DataFrame, movies: DataFrame, store: str) -> DataFrame:
    """Store the trusted ratings, and every other row with its reason under ``quarantine``."""
    clean = _written(cleaning.clean_ratings(ratings, movies), store, "clean_ratings")
    _written(cleaning.unused_ratings(ratings, clean, movies), store, "quarantine/ratings")
    return clean


def clean_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_clean_ratings(read_table(spark, tables_dir, "ratings"), read_table(spark, tables_dir, "movies"),
                                 new_run_dir(spark, "store"))


def movie_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one JSON document per movie, for a search index or detail pages."""
    tables = [read_table(spark, tables_dir, name) for name in ("movies", "links", "ratings", "tags")]
    documents = catalog.movie_documents(*tables)
    path = f"{new_run_dir(spark, 'export')}/movie_documents"
    documents.write.json(path)
    return spark.read.schema(documents.schema).json(path)


def publish_catalog_history(movies: DataFrame, movie_uploads: DataFrame, store: str) -> DataFrame:
    """Store every version of the catalogue, and the rows of flawed uploads under ``quarantine``."""
    flawed = movie_uploads.join(versions.flawed_uploads(movie_uploads), "upload_id", "left_semi")
    _written(flawed, store, "quarantine/movie_corrections")
    return _written(versions.catalog_history(movies, movie_uploads), store, "movie_history")


def movie_catalog_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_catalog_history(read_table(spark, tables_dir, "movies"),
                                   read_table(spark, tables_dir, "movie_uploads"), new_run_dir(spark, "store"))


def next_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend movies from all but each user's latest ones, and print how many of those were hit."""
    store = new_run_dir(spark, "store")
    ratings, movies = (read_table(spark, tables_dir, name) for name in ("ratings", "movies"))
    split = _written(recommend.hold_out_latest(ratings), store, "holdout")
    recommended = _written(recommend.recommend_next(ratings, movies, split), store, "next_movies")
    print(f"precision on held-out movies: {recommend.precision(recommended, split)}")
    return recommended


def ratings_as_catalogued_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating with the title and genres of its time, from the stored history of the catalogue."""
    return versions.ratings_as_catalogued(read_table(spark, tables_dir, "ratings"), movie_catalog_history_job(spark, tables_dir))


def search_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a search index of the catalogue and look up every tag that users have given."""
    movies, tags = (read_table(spark, tables_dir, name) for name in ("movies", "tags"))
    index = _written(search.search_index(movies, tags), new_run_dir(spark, "store"), "search_index")
    found = search.search(index, tags.where("tag is not null").select(clean_tag("tag").alias("phrase")))
    return found.join(movies.select("movieId", "title"), "movieId").select("phrase", "rank", "movieId", "title", "score")


def active_raters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one summary of raters per day, then count the raters of each day's last week, month and year from them."""
    summaries = activity.daily_summaries(read_table(spark, tables_dir, "ratings"))
    return activity.active_raters(_written(summaries, new_run_dir(spark, "store"), "daily_raters"))


def merge_duplicate_movies(spark: SparkSession, tables: dict[str, DataFrame], store: str) -> DataFrame:
    """Store movies, ratings, tags and links with one id per film; return a report row per film."""
    kept = _written(merging.kept_ids(tables["movies"]), store, "merged_ids")
    merged = {name: _written(merging.with_kept_ids(tables[name], kept), store, name) for name in ("ratings", "tags")}
    _written(merging.merged_links(tables["links"], kept), store, "links")
    movies = _written(merging.merged_movies(tables["movies"], kept), store, "movies")
    return merging.merge_report(movies, kept, merged["ratings"])


def merge_duplicate_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("movies", "ratings", "tags", "links")
    return merge_duplicate_movies(spark, {n: read_table(spark, tables_dir, n) for n in names}, new_run_dir(spark, "store"))


def erase_users(spark: SparkSession, requests: DataFrame, tables: dict[str, DataFrame], store: str) -> DataFrame:
    """Store ``tables`` without the users in ``requests`` (userId) and report what was removed.

    ``userId`` may be a number or, in raw uploads, text; text that is no valid id stays. Each
    stored table is read back, and the job fails if it still holds a requested user.
    Returns (table_name, rows_before, rows_erased, users_erased).
    """
    wanted = _written(requests.select("userId").where("userId is not null").distinct(), store, "erasure_requests")
    reports = []
    for name, table in tables.items():
        user = "_user"
        as_number = strict_long("userId") if dict(table.dtypes)["userId"] == "string" else F.col("userId")
        marked = table.withColumn(user, as_number)
        theirs = wanted.withColumnRenamed("userId", user)
        left = _written(marked.join(theirs, user, "left_anti").select(*table.columns), store, name)
        if not left.withColumn(user, as_number).join(theirs, user, "left_semi").isEmpty():
            raise RuntimeError(f"{name} still holds users who asked to be erased")
        erased = marked.join(theirs, user, "left_semi").agg(F.count("*").alias("rows_erased"), F.count_distinct(user).alias("users_erased"))
        reports.append(erased.select(F.lit(name).alias("table_name"), (F.col("rows_erased") + left.count()).alias("rows_before"),
                                     "rows_erased", "users_erased"))
    return reduce(DataFrame.unionByName, reports)
