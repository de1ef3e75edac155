"""Merge catalogue entries that are one film under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalized_title


def kept_ids(movies: DataFrame) -> DataFrame:
    """(movieId, kept_id): movies whose titles fold to the same text are one film, named by its smallest id.

    A title without a letter or digit says nothing, so such a movie stands alone.
    """
    named = movies.select("movieId", normalized_title("title").alias("name"))
    films = named.where("name <> ''").groupBy("name").agg(F.min("movieId").alias("kept_id")).hint("rebalance")
    return named.join(films, "name", "left").select("movieId", F.coalesce("kept_id", "movieId").alias("kept_id"))


def with_kept_ids(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """All rows, each under its film's kept id; rows of unknown movies stay as they are."""
    moved = kept.where("movieId <> kept_id")
    return rows.join(moved, "movieId", "left").withColumn("movieId", F.coalesce("kept_id", "movieId")).select(*rows.columns)


def merged_movies(movies: DataFrame, kept: DataFrame) -> DataFrame:
    return movies.join(kept.where("movieId <> kept_id"), "movieId", "left_anti").select(*movies.columns)


def merged_links(links: DataFrame, kept: DataFrame) -> DataFrame:
    """One row per film: that of its smallest id with links, under the kept id."""
    films = links.join(kept, "movieId", "left").groupBy(F.coalesce("kept_id", "movieId").alias("film")).agg(
        F.min_by(F.struct(*links.columns), "movieId").alias("row"))
    return films.select(*[F.col("film").alias(c) if c == "movieId" else F.col(f"row.{c}") for c in links.columns])


def merge_report(movies: DataFrame, kept: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per film of the merged catalogue: the ids it replaced and its ratings under the kept id."""
    replaced = kept.where("movieId <> kept_id").groupBy(F.col("kept_id").alias("movieId")).agg(
        F.sort_array(F.collect_list(F.col("movieId"))).alias("merged_ids"))
    rated = ratings.groupBy("movieId").agg(F.count("*").alias("num_ratings"), F.count_distinct("userId").alias("num_users"),
                                           F.avg("rating").alias("avg_rating"))
    return movies.join(replaced, "movieId", "left").join(rated, "movieId", "left").select(
        "movieId", "title", "genres", F.coalesce("merged_ids", F.array().cast("array<bigint>")).alias("merged_ids"),
        F.coalesce("num_ratings", F.lit(0)).alias("num_ratings"), F.coalesce("num_users", F.lit(0)).alias("num_users"), "avg_rating")
