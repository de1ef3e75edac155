"""Upload validation and in-order acceptance.

Field texts and uploads below are made up for the test, including
deliberately malformed numbers.
"""

import os
import re

import pytest

from cinelytics.functions.parsing import strict_double, strict_long
from cinelytics.operators import uploads
from cinelytics.sources.tables import read_table


@pytest.mark.parametrize("text,expected", [
    ("42", 42), (" 42 ", 42), ("+7", 7), ("-3", -3), ("", None), (None, None), ("abc", None), ("1.0", None),
    ("1e3", None), ("4,5", None), ("NULL", None), ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None), ("\t7", None),
])
def test_strict_integer(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(strict_long("s")).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("4.0", 4.0), ("4", 4.0), ("4.50", 4.5), (" 4.0 ", 4.0), ("+1e3", 1000.0), ("7.25", 7.25), ("-1", -1.0),
    ("inf", float("inf")), ("-Infinity", float("-inf")), ("INF", float("inf")), ("nan", None), ("NaN", None),
    ("", None), ("4,5", None), ("four", None), ("4.5.1", None), ("4.0d", None), (None, None),
])
def test_strict_rating(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(strict_double("s")).first()[0] == expected


def sequential_movie_acceptance(rows, stored_ids):
    """Brute force: take uploads one by one in id order."""
    taken = set(stored_ids)
    by_upload = {}
    for r in rows:
        by_upload.setdefault(r["upload_id"], []).append(r)
    accepted = set()
    for uid in sorted(by_upload):
        ids, ok = [], True
        for r in by_upload[uid]:
            t = r["movieId"].strip(" ") if r["movieId"] is not None else None
            if t is None or not re.fullmatch(r"[+-]?[0-9]+", t) or not -2**63 <= int(t) < 2**63:
                ok = False
                continue
            ids.append(int(t))
            if r["title"] is None or r["genres"] is None:
                ok = False
        if len(ids) != len(set(ids)) or any(i in taken for i in ids):
            ok = False
        if ok:
            accepted.add(uid)
            taken.update(ids)
    return accepted


def test_movie_acceptance_matches_sequential_rule(spark, odd_dir):
    raw = read_table(spark, odd_dir, "movie_uploads")
    movies = read_table(spark, odd_dir, "movies")
    rows = uploads.movie_upload_rows(raw, movies)
    got = {r.upload_id for r in uploads.movie_upload_status(rows).where("accepted").collect()}
    assert got == sequential_movie_acceptance(raw.collect(), [r.movieId for r in movies.collect()])


def test_chained_conflicts_are_settled_in_order(spark):
    # Made-up uploads: 1 takes id 10; 2 clashes with 1 and is rejected, so 3 (clashing only
    # with 2) is accepted; 4 clashes with 3; 5 has a bad row, so its id 50 blocks nothing.
    data = [(1, 2, "10"), (2, 2, "10"), (2, 3, "20"), (3, 2, "20"), (3, 3, "30"), (4, 2, "30"),
            (5, 2, "50"), (5, 3, "x12"), (6, 2, "50"), (7, 2, "5"), (7, 3, " 5")]
    raw = spark.createDataFrame([(u, l, m, "T", "G", None) for u, l, m in data],
                                "upload_id bigint, line_no bigint, movieId string, title string, genres string, "
                                "received_at timestamp_ntz")
    movies = spark.createDataFrame([(99, "t", "g")], "movieId bigint, title string, genres string")
    rows = uploads.movie_upload_rows(raw, movies)
    status = uploads.movie_upload_status(rows)
    assert {r.upload_id for r in status.where("accepted").collect()} == {1, 3, 6}
    rejects = {r.upload_id: tuple(r)[1:] for r in uploads.movie_upload_rejects(rows, status).collect()}
    assert rejects == {2: (0, 0, 0, 1), 4: (0, 0, 0, 1), 5: (1, 0, 0, 0), 7: (0, 0, 2, 0)}


def test_rejected_and_accepted_uploads_partition_all(spark, odd_dir):
    raw = read_table(spark, odd_dir, "rating_uploads")
    kept = {r.upload_id for r in uploads.accepted_rating_rows(raw).select("upload_id").distinct().collect()}
    rejected = {r.upload_id for r in uploads.rating_upload_rejects(raw).collect()}
    every = {r.upload_id for r in raw.select("upload_id").distinct().collect()}
    assert kept | rejected == every and not kept & rejected


def test_resent_uploads_need_identical_content(spark):
    # Made-up uploads: 2 repeats 1; 3 differs only by a space; 4 repeats 1 with NULLs equal.
    rows = [(1, 2, "1", "2", "3.0", "5"), (1, 3, "1", None, "3.0", "6"),
            (2, 2, "1", "2", "3.0", "5"), (2, 3, "1", None, "3.0", "6"),
            (3, 2, "1", "2", "3.0", "5"), (3, 3, "1", None, "3.0 ", "6"),
            (4, 5, "1", "2", "3.0", "5"), (4, 9, "1", None, "3.0", "6"), (5, 2, "1", "2", "3.0", "5")]
    raw = spark.createDataFrame([r + (None,) for r in rows],
                                "upload_id bigint, line_no bigint, userId string, movieId string, rating string, "
                                "timestamp string, received_at timestamp_ntz")
    got = sorted(tuple(r) for r in uploads.resent_uploads(raw).collect())
    assert got == [(2, 1), (4, 1)]
