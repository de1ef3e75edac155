"""Ranked full-text search over the words of movie titles and tags (BM25)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import TITLE_WORD, title_words
from ..session import work_root
from .ranking import top_k_per_group

# BM25's usual constants: how soon repeats stop counting, and how much a text's length matters.
SATURATION, LENGTH_SHARE = 1.2, 0.75
# Room for rounding where sums of scores are compared.
TOLERANCE = 1e-8
# Movies and phrases that one task compares, about.
MOVIE_BLOCK, PHRASE_BLOCK = 16_384, 32_768


def search_index(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """(word, movieId, score): what each word of a movie's title and tags adds to its score.

    Repeated words and repeated tag rows count each time. Tags of unknown movies are left out.
    """
    def words(text: str) -> Column:
        return F.explode(F.regexp_extract_all(F.lower(text), F.lit(TITLE_WORD), 0)).alias("word")

    counts = (movies.select("movieId", words("title")).unionByName(tags.select("movieId", words("tag")))
              .groupBy("movieId", "word").agg(F.count("*").alias("f")))
    known = counts.join(movies.select("movieId"), "movieId", "left_semi")
    lengths = known.groupBy("movieId").agg(F.sum("f").alias("length"))
    holders = known.groupBy("word").agg(F.count("*").alias("n"))
    total = movies.agg(F.count("*")).scalar()
    mean = lengths.agg(F.sum("length")).scalar() / total
    rarity = F.log(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5))
    norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / mean)
    return (known.join(lengths, "movieId").join(holders.hint("rebalance"), "word")
            .select("word", "movieId", (rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + norm)).alias("score")))


def best_of_block(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A function of some movies' index entries and some phrases: the ``k`` best of these movies for each phrase."""
    def best(entries: pd.DataFrame, phrases: pd.DataFrame) -> pd.DataFrame:
        movies, at = np.unique(entries["movieId"].to_numpy(), return_inverse=True)
        scores = entries["score"].to_numpy()
        holders = {word: (at[rows], scores[rows]) for word, rows in entries.groupby("word").indices.items()}
        found = []
        for phrase, words, floor in zip(phrases["id"], phrases["words"], phrases["floor"]):
            total = np.zeros(len(movies))
            for word in words:
                if word in holders:
                    places, added = holders[word]
                    total[places] += added
            able = np.flatnonzero((total > 0) & (total >= floor - TOLERANCE))
            score = total[able].round(9)
            if len(able) > k:
                able, score = (x[score >= np.partition(score, -k)[-k]] for x in (able, score))
                first = np.lexsort((movies[able], -score))[:k]
                able, score = able[first], score[first]
            found.append(pd.DataFrame({"id": phrase, "movieId": movies[able], "score": score}))
        return pd.concat(found) if found else pd.DataFrame({"id": [], "movieId": [], "score": []})
    return best


def search(index: DataFrame, phrases: DataFrame, k: int = 10) -> DataFrame:
    """(phrase, rank, movieId, score): the ``k`` best movies for each distinct ``phrase``, ties to the lower id.

    ``index`` comes from ``search_index`` and should be stored, as it is read several times.
    The best movies of each single word give a score that a phrase's k-th movie reaches at
    least. Movies are then scored in blocks, and a block hands on no more than its ``k`` best
    for a phrase that reach that, so common words cost time but hardly any shuffled rows.
    """
    work_root(index.sparkSession)
    asked = (phrases.select("phrase").distinct().select("phrase", title_words("phrase").alias("words"))
             .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    terms = asked.select("id", F.explode("words").alias("word"))
    leaders = top_k_per_group(index, ["word"], [F.desc("score"), F.asc("movieId")], k).drop("rank")
    partial = terms.join(leaders, "word").groupBy("id", "movieId").agg(F.sum("score").alias("score"))
    reached = (top_k_per_group(partial, ["id"], [F.desc("score"), F.asc("movieId")], k)
               .where(F.col("rank") == k).select("id", F.col("score").alias("floor")))
    movie_blocks = 1 + index.select("movieId").distinct().count() // MOVIE_BLOCK
    phrase_blocks = 1 + asked.count() // PHRASE_BLOCK

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def block(column: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")

    entries = (index.join(terms.select("word").distinct(), "word", "left_semi")
               .select("word", "movieId", "score", block("movieId", movie_blocks).alias("movies"), every(phrase_blocks).alias("phrases")))
    wanted = (asked.join(reached, "id", "left")
              .select("id", "words", F.coalesce("floor", F.lit(0.0)).alias("floor"),
                      block("id", phrase_blocks).alias("phrases"), every(movie_blocks).alias("movies")))
    scored = (entries.groupBy("movies", "phrases").cogroup(wanted.groupBy("movies", "phrases"))
              .applyInPandas(best_of_block(k), "id long, movieId long, score double"))
    ranked = top_k_per_group(scored, ["id"], [F.desc("score"), F.asc("movieId")], k)
    return ranked.join(asked.select("id", "phrase"), "id").select("phrase", F.col("rank").cast("int").alias("rank"), "movieId", "score")


# Reference SQL (DuckDB), over views named after the tables.
SEARCH_MOVIES_SQL = r"""
WITH w AS (SELECT movieId, unnest(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+')) AS word FROM movies
  UNION ALL SELECT movieId, unnest(regexp_extract_all(lower(tag), '[\p{L}\p{Nd}]+')) FROM tags
  WHERE tag IS NOT NULL AND movieId IN (SELECT movieId FROM movies)),
f AS (SELECT movieId, word, COUNT(*) AS f FROM w GROUP BY ALL),
l AS (SELECT movieId, SUM(f) AS l FROM f GROUP BY ALL),
n AS (SELECT word, COUNT(*) AS n FROM f GROUP BY ALL),
c AS (SELECT COUNT(*) AS total, (SELECT SUM(l) FROM l) / COUNT(*) AS mean FROM movies),
p AS (SELECT DISTINCT lower(regexp_replace(regexp_replace(tag, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
                                           '[ \t\n\x0B\f\r]+', ' ', 'g')) AS phrase FROM tags WHERE tag IS NOT NULL),
q AS (SELECT DISTINCT phrase, unnest(regexp_extract_all(phrase, '[\p{L}\p{Nd}]+')) AS word FROM p),
s AS (SELECT phrase, movieId, round(SUM(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f
                                        / (f + 1.2 * (0.25 + 0.75 * l / mean))), 9) AS score
      FROM q JOIN f USING (word) JOIN l USING (movieId) JOIN n USING (word), c GROUP BY ALL)
SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY score DESC, movieId) AS INTEGER) AS rank,
       movieId, title, score
FROM s JOIN movies USING (movieId) QUALIFY rank <= 10
"""
