"""Catalogue analytics: tags, titles and external ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_tag, genre_tokens, normalized_title, release_year, title_words
from .ranking import top_k_per_group

# An external id is good when it is made only of ASCII digits.
DIGITS_ONLY = r"^[0-9]+\z"


def cleaned_tags(tags: DataFrame) -> DataFrame:
    """Tags rows with the tag cleaned; null and blank tags dropped."""
    return (tags.select("userId", "movieId", clean_tag("tag").alias("tag"))
            .where(F.col("tag").isNotNull() & (F.col("tag") != "")))


def tag_counts_normalized(tags: DataFrame) -> DataFrame:
    return cleaned_tags(tags).groupBy("tag").agg(
        F.count("*").alias("num_rows"), F.count_distinct("movieId").alias("num_movies"),
        F.count_distinct("userId").alias("num_users"))


def top_tags_per_movie(tags: DataFrame, k: int = 3) -> DataFrame:
    per = cleaned_tags(tags).groupBy("movieId", "tag").agg(F.count("*").alias("num_rows"))
    ranked = top_k_per_group(per, ["movieId"], [F.desc("num_rows"), F.asc("tag")], k, "tag_rank")
    return ranked.select("movieId", F.col("tag_rank").cast("int"), "tag", "num_rows")


def release_year_counts(movies: DataFrame) -> DataFrame:
    return movies.groupBy(release_year("title").alias("release_year")).agg(F.count("*").alias("num_movies"))


def title_word_index(movies: DataFrame) -> DataFrame:
    """Word -> sorted distinct ids of the movies whose titles contain it."""
    words = movies.select("movieId", F.explode(title_words("title")).alias("word")).distinct()
    return words.groupBy("word").agg(F.count("*").alias("num_movies"),
                                     F.array_sort(F.collect_list("movieId")).alias("movie_ids"))


def near_duplicate_titles(movies: DataFrame) -> DataFrame:
    normed = movies.select("movieId", "title", normalized_title("title").alias("norm_title"))
    return (normed.groupBy("norm_title").agg(
        F.count("*").alias("num_movies"), F.count_distinct("title").alias("num_variants"),
        F.min("movieId").alias("min_movie_id")).where(F.col("num_movies") >= 2))


def good_external_id(c: str) -> F.Column:
    return F.coalesce(F.col(c).rlike(DIGITS_ONLY), F.lit(False))


def links_id_problems(links: DataFrame) -> DataFrame:
    flagged = links.select("movieId", "imdbId", "tmdbId", good_external_id("imdbId").alias("imdb_ok"),
                           good_external_id("tmdbId").alias("tmdb_ok"))
    return flagged.where(~F.col("imdb_ok") | ~F.col("tmdb_ok"))


def movie_external_ids(movies: DataFrame, links: DataFrame) -> DataFrame:
    cleaned = links.select(
        "movieId", F.when(good_external_id("imdbId"), F.col("imdbId")).alias("imdb_id"),
        F.when(good_external_id("tmdbId"), F.col("tmdbId").try_cast("bigint")).alias("tmdb_id"),
        F.lit(True).alias("has_link"))
    return (movies.select("movieId", "title").join(cleaned, "movieId", "left")
            .select("movieId", "title", "imdb_id", "tmdb_id",
                    F.coalesce("has_link", F.lit(False)).alias("has_link")))


def movie_documents(movies: DataFrame, links: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """One nested document per catalogued movie: year, genres, external ids, ratings and tags.

    Tags are cleaned and listed by their number of distinct users, then by text. Lists are
    empty, never null. Ratings and tags are aggregated before they meet the catalogue.
    """
    rated = ratings.groupBy("movieId").agg(F.count("*").alias("num_ratings"), F.avg("rating").alias("avg_rating"))
    users = cleaned_tags(tags).groupBy("movieId", "tag").agg(F.count_distinct("userId").alias("num_users"))
    listed = F.array_sort(F.collect_list(F.struct((-F.col("num_users")).alias("order"), "tag", "num_users")))
    tagged = users.groupBy("movieId").agg(
        F.transform(listed, lambda t: F.struct(t.tag.alias("tag"), t.num_users.alias("num_users"))).alias("tags"))
    ids = movie_external_ids(movies, links).select("movieId", "imdb_id", "tmdb_id")
    return (movies.join(ids, "movieId", "left").join(rated, "movieId", "left").join(tagged, "movieId", "left")
            .select("movieId", "title", release_year("title").alias("release_year"),
                    F.coalesce(genre_tokens("genres"), F.array().cast("array<string>")).alias("genres"),
                    "imdb_id", "tmdb_id", F.coalesce("num_ratings", F.lit(0)).alias("num_ratings"), "avg_rating",
                    F.coalesce("tags", F.array().cast("array<struct<tag: string, num_users: bigint>>")).alias("tags")))


# Reference SQL (DuckDB), over views named after the tables.
_CLEAN_TAG = ("lower(regexp_replace(regexp_replace(tag, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'),"
              " '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'))")

TAG_COUNTS_NORMALIZED_SQL = f"""
SELECT tag, COUNT(*) AS num_rows, COUNT(DISTINCT movieId) AS num_movies, COUNT(DISTINCT userId) AS num_users
FROM (SELECT userId, movieId, {_CLEAN_TAG} AS tag FROM tags)
WHERE tag IS NOT NULL AND tag <> '' GROUP BY tag
"""

TOP_TAGS_PER_MOVIE_SQL = f"""
SELECT movieId, CAST(tag_rank AS INTEGER) AS tag_rank, tag, num_rows FROM (
  SELECT movieId, tag, COUNT(*) AS num_rows,
         row_number() OVER (PARTITION BY movieId ORDER BY COUNT(*) DESC, tag ASC) AS tag_rank
  FROM (SELECT movieId, {_CLEAN_TAG} AS tag FROM tags)
  WHERE tag IS NOT NULL AND tag <> '' GROUP BY movieId, tag) WHERE tag_rank <= 3
"""

RELEASE_YEAR_COUNTS_SQL = """
SELECT CASE WHEN regexp_matches(t, '\\([0-9]{4}\\)$')
            THEN CAST(regexp_extract(t, '\\(([0-9]{4})\\)$', 1) AS INTEGER) END AS release_year,
       COUNT(*) AS num_movies
FROM (SELECT regexp_replace(title, '[ \\t\\n\\x0B\\f\\r]+$', '') AS t FROM movies) GROUP BY 1
"""

TITLE_WORD_INDEX_SQL = """
SELECT word, COUNT(DISTINCT movieId) AS num_movies, list_sort(list(DISTINCT movieId)) AS movie_ids
FROM (SELECT movieId, unnest(regexp_extract_all(lower(title), '[\\p{L}\\p{Nd}]+')) AS word FROM movies)
GROUP BY word
"""

LINKS_ID_PROBLEMS_SQL = """
SELECT movieId, imdbId, tmdbId, imdb_ok, tmdb_ok FROM (
  SELECT *, COALESCE(regexp_full_match(imdbId, '[0-9]+'), false) AS imdb_ok,
            COALESCE(regexp_full_match(tmdbId, '[0-9]+'), false) AS tmdb_ok FROM links)
WHERE NOT imdb_ok OR NOT tmdb_ok
"""

MOVIE_EXTERNAL_IDS_SQL = """
SELECT m.movieId, m.title,
       CASE WHEN regexp_full_match(l.imdbId, '[0-9]+') THEN l.imdbId END AS imdb_id,
       CASE WHEN regexp_full_match(l.tmdbId, '[0-9]+') THEN TRY_CAST(l.tmdbId AS BIGINT) END AS tmdb_id,
       l.movieId IS NOT NULL AS has_link
FROM movies m LEFT JOIN links l ON l.movieId = m.movieId
"""

MOVIE_DOCUMENTS_SQL = rf"""
WITH ids AS ({MOVIE_EXTERNAL_IDS_SQL}),
r AS (SELECT movieId, COUNT(*) AS num_ratings, AVG(rating) AS avg_rating FROM ratings GROUP BY movieId),
c AS (SELECT movieId, userId, lower(regexp_replace(regexp_replace(tag, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
                                                   '[ \t\n\x0B\f\r]+', ' ', 'g')) AS tag FROM tags),
u AS (SELECT movieId, tag, COUNT(DISTINCT userId) AS num_users FROM c WHERE tag <> '' GROUP BY ALL),
t AS (SELECT movieId, list({{'tag': tag, 'num_users': num_users}} ORDER BY num_users DESC, tag) AS tags FROM u GROUP BY ALL),
m AS (SELECT *, regexp_extract(regexp_replace(title, '[ \t\n\x0B\f\r]+$', ''), '\(([0-9]{{4}})\)$', 1) AS y,
             string_split(genres, '|') AS g FROM movies)
SELECT m.movieId, m.title, TRY_CAST(y AS INTEGER) AS release_year,
       list_filter(g, lambda x, i: x NOT IN ('', '(no genres listed)') AND list_position(g, x) = i) AS genres,
       ids.imdb_id, ids.tmdb_id, COALESCE(r.num_ratings, 0) AS num_ratings, r.avg_rating, COALESCE(t.tags, []) AS tags
FROM m LEFT JOIN ids ON ids.movieId = m.movieId LEFT JOIN r ON r.movieId = m.movieId LEFT JOIN t ON t.movieId = m.movieId
"""
