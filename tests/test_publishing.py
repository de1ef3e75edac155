"""Trusted ratings with their quarantine, and catalogue versions, on small made-up rows."""

from collections import Counter
from datetime import datetime

from cinelytics.operators import cleaning, versions
from cinelytics.plans import publishing

RATINGS = "userId long, movieId long, rating double, timestamp long"
UPLOADS = "upload_id long, line_no long, movieId string, title string, genres string, received_at timestamp_ntz"


def test_clean_and_quarantined_rows_are_the_ratings(spark, scratch):
    rows = [(1, 7, 4.0, 10), (1, 7, 4.0, 10), (1, 7, 3.0, 10), (1, 7, 9.0, 20), (1, 8, 5.5, 1), (2, 7, 0.5, 0)]
    ratings = spark.createDataFrame(rows, RATINGS)
    movies = spark.createDataFrame([(7, "A", "")], "movieId long, title string, genres string")
    clean = publishing.publish_clean_ratings(ratings, movies, scratch)
    assert sorted(map(tuple, clean.collect())) == [(1, 7, 4.0, 10), (2, 7, 0.5, 0)]
    quarantined = [tuple(r) for r in spark.read.parquet(f"{scratch}/quarantine/ratings").collect()]
    assert Counter(r[:4] for r in quarantined) + Counter(map(tuple, clean.collect())) == Counter(rows)
    assert {r[:4]: r[4] for r in quarantined} == {
        (1, 7, 4.0, 10): "superseded", (1, 7, 3.0, 10): "superseded", (1, 7, 9.0, 20): "invalid value",
        (1, 8, 5.5, 1): "unknown movie, invalid value"}
    again = cleaning.clean_ratings(clean, movies)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, clean.collect()))


def test_only_changes_start_versions(spark, scratch):
    day = [datetime(2025, 1, d) for d in range(1, 7)]
    movies = spark.createDataFrame([(1, "A", "x"), (2, "B", "y")], "movieId long, title string, genres string")
    uploads = spark.createDataFrame([
        (1, 2, "1", "A", "x", day[0]),                                   # repeats the stored row
        (2, 2, " 1", "a", "x", day[1]), (2, 3, "1", "A!", "x", day[1]),  # the last line counts
        (3, 2, "2", "C", "y", day[2]), (3, 3, "x3", "D", "y", day[2]),   # rejected whole
        (4, 2, "1", "A", "x", day[3]), (4, 3, "5", "E", "", day[3]),
    ], UPLOADS)
    history = publishing.publish_catalog_history(movies, uploads, scratch)
    assert sorted(map(tuple, history.collect()), key=lambda r: r[:2]) == [
        (1, 1, "A", "x", None, day[1], False), (1, 2, "A!", "x", day[1], day[3], False),
        (1, 3, "A", "x", day[3], None, True), (2, 1, "B", "y", None, None, True), (5, 1, "E", "", day[3], None, True)]
    assert spark.read.parquet(f"{scratch}/quarantine/movie_corrections").count() == 2
    assert [r.upload_id for r in versions.flawed_uploads(uploads).collect()] == [3]
