"""Column functions for genres, tags and titles."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Genre tokens that carry no genre: the empty token and the catalogue's placeholder.
NO_GENRE_TOKENS = ("", "(no genres listed)")

# Runs of ASCII white space (space, tab, line feed, vertical tab, form feed, return).
WHITE_SPACE_RUN = r"[ \t\n\x0B\f\r]+"

# A word of a title: a maximal run of Unicode letters and digits.
TITLE_WORD = r"[\p{L}\p{Nd}]+"

# A release year written as '(YYYY)' at the very end of a title.
RELEASE_YEAR = r"\(([0-9]{4})\)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_pipes(genres: str | Column) -> Column:
    """Split at every '|', keeping empty tokens ('A||B|' gives A, '', B, '')."""
    return F.split(_col(genres), "[|]", -1)


def genre_tokens(genres: str | Column) -> Column:
    """Distinct genre tokens of one movie, exact text, placeholders dropped."""
    tokens = F.array_distinct(split_pipes(genres))
    return F.filter(tokens, lambda t: ~t.isin(*NO_GENRE_TOKENS))


def normalized_genre_tokens(genres: str | Column) -> Column:
    """Distinct genre tokens after trimming white space and lower-casing."""
    cleaned = F.transform(split_pipes(genres), lambda t: F.lower(strip_white_space(t)))
    return F.filter(F.array_distinct(cleaned), lambda t: ~t.isin(*NO_GENRE_TOKENS))


def strip_white_space(c: str | Column) -> Column:
    """Remove white space (not only spaces) from both ends."""
    return F.regexp_replace(_col(c), r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", "")


def clean_tag(tag: str | Column) -> Column:
    """Trim, collapse inner white-space runs to one space, lower-case."""
    collapsed = F.regexp_replace(strip_white_space(tag), WHITE_SPACE_RUN, " ")
    return F.lower(collapsed)


def release_year(title: str | Column) -> Column:
    """Year in parentheses at the end of a title (trailing white space ignored), else NULL."""
    t = F.regexp_replace(_col(title), r"[ \t\n\x0B\f\r]+$", "")
    return F.when(t.rlike(RELEASE_YEAR), F.regexp_extract(t, RELEASE_YEAR, 1).cast("int"))


def title_words(title: str | Column) -> Column:
    """Distinct lower-cased words of a title."""
    return F.array_distinct(F.regexp_extract_all(F.lower(_col(title)), F.lit(TITLE_WORD), 0))


@F.pandas_udf(T.StringType())
def nfkd(s: pd.Series) -> pd.Series:
    """Unicode compatibility decomposition; Spark SQL has no built-in for it."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFKD", v))


def normalized_title(title: str | Column) -> Column:
    """Title folded for near-duplicate search.

    NFKD, combining marks removed, lower-cased, every run of characters other
    than letters and digits replaced by one space, and trimmed.
    """
    no_marks = F.regexp_replace(nfkd(_col(title)), r"\p{M}+", "")
    spaced = F.regexp_replace(F.lower(no_marks), r"[^\p{L}\p{Nd}]+", " ")
    return F.trim(spaced)
