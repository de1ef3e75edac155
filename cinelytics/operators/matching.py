"""Catalogued movies for uploaded titles with typos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalized_title

# One character in this many may differ.
CHARACTERS_PER_EDIT = 5


def _folded(title: str) -> Column:
    """The text by which titles are compared.

    A given title always has one. Said so, joins need no null check, for which every title would be folded once more.
    """
    return F.coalesce(normalized_title(title), F.lit(""))


def _letters(name: str) -> Column:
    """The set of a text's characters, as bits of one number; some characters share a bit."""
    return F.expr(f"coalesce(aggregate(split({name}, ''), 0L, (bits, c) -> bits | shiftleft(1L, ascii(c) % 64)), 0L)")


def _uploaded_segments(titles: DataFrame) -> DataFrame:
    """Every piece of an uploaded title that can be segment ``part`` of a title within ``edits``.

    A text in ``edits + 1`` segments keeps one of them whole under that many edits. Segment ``part``
    moves by at most ``part`` characters, counted from the start, and by at most
    ``edits - part``, counted from the end.
    """
    parts = titles.select("name", "length", "letters", "edits", F.explode(F.expr("sequence(0, edits)")).alias("part"))
    shortest, longest = "(length - edits)", "(length + edits)"

    def start(length: str) -> str:
        return f"(part * {length} div (edits + 1))"

    low = f"greatest(0, {start(shortest)} - part, {start(longest)} - 2 * edits + part)"
    high = f"least(length, {start(longest)} + part, {start(shortest)} + 2 * edits - part)"
    sizes = f"sequence(int({shortest} div (edits + 1)), int(ceil({longest} / (edits + 1))))"
    places = (parts.withColumn("size", F.explode(F.expr(sizes))).withColumn("low", F.expr(low).cast("int"))
              .withColumn("high", F.expr(f"least({high}, length - size)").cast("int")).where("low <= high"))
    pieces = "array_distinct(transform(sequence(low, high), start -> substring(name, start + 1, size)))"
    return places.select("name", "length", "letters", "edits", "part", F.explode(F.expr(pieces)).alias("segment"))


def _catalogue_segments(movies: DataFrame) -> DataFrame:
    """The segments of every catalogued title, for each number of edits that a title of about its length allows."""
    n = CHARACTERS_PER_EDIT
    return (movies.withColumn("size", F.length("movie_name")).withColumn("movie_letters", _letters("movie_name"))
            .withColumn("edits", F.explode(F.expr(f"sequence(int(ceil((size - {n - 1}) / {n + 1})), int(size div {n - 1}))")))
            .withColumn("part", F.explode(F.expr("sequence(0, edits)")))
            .withColumn("start", F.expr("int(part * size div (edits + 1))"))
            .select("movie_name", "movie", "size", "movie_letters", "edits", "part",
                    F.expr("substring(movie_name, start + 1, int((part + 1) * size div (edits + 1)) - start)").alias("segment")))


def match_titles(uploads: DataFrame, movies: DataFrame) -> DataFrame:
    """The catalogued movie that each uploaded title most likely means.

    Titles compare without case, accents, punctuation and spacing. A movie matches if at most one
    character in five of the uploaded title has to be inserted, deleted or replaced; the closest
    one is taken, then the one with the lowest id. Only titles that share a segment in about the same
    place are compared, which loses no match. Returns (upload_id, line_no, uploaded_title,
    match_id, match_title, distance) for every row with a title, with nulls where nothing matches.
    """
    catalogue = (movies.where("title is not null").select(_folded("title").alias("movie_name"), "movieId", "title")
                 .groupBy("movie_name").agg(F.min(F.struct("movieId", "title")).alias("movie")))
    given = uploads.where("title is not null").select("upload_id", "line_no", F.col("title").alias("uploaded_title"),
                                                      _folded("title").alias("name"))
    names = given.select("name").distinct()
    same = names.join(catalogue, F.col("name") == F.col("movie_name")).select("name", F.struct(F.lit(0).alias("distance"), "movie").alias("match"))
    misspelt = (names.join(catalogue, F.col("name") == F.col("movie_name"), "left_anti")
                .select("name", F.length("name").alias("length"), _letters("name").alias("letters"))
                .withColumn("edits", F.expr(f"int(length div {CHARACTERS_PER_EDIT})")))
    close = (_uploaded_segments(misspelt).join(_catalogue_segments(catalogue), ["edits", "part", "segment"])
             .where("abs(size - length) <= edits")
             # An edit takes at most one character out of the set and brings in one, which is quicker to test than the distance.
             .where("bit_count(letters & ~movie_letters) <= edits and bit_count(movie_letters & ~letters) <= edits")
             .withColumn("distance", F.expr("levenshtein(name, movie_name, edits)")).where("distance >= 0")
             .groupBy("name").agg(F.min(F.struct("distance", "movie")).alias("match")))
    return given.join(same.unionByName(close), "name", "left").select(
        "upload_id", "line_no", "uploaded_title", F.col("match.movie.movieId").alias("match_id"),
        F.col("match.movie.title").alias("match_title"), "match.distance")
