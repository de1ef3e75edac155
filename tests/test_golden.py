"""Hand-worked dataset read from CSV: ties, bounds, shared titles, orphans.

All rows here are made up for the test.
"""

import os

import pytest

from cinelytics.operators import reports
from cinelytics.schemas import LINKS, MOVIES, RATINGS, TAGS, USERS
from cinelytics.sources.csv import read_csv

FILES = {
    "movies": 'movieId,title,genres\n1,Alpha (1995),Action|Comedy\n2,"Beta, The (1999)",Comedy\n'
              '3,Alpha (1995),Drama||Drama|\n4,"Say ""é"" (2001)",(no genres listed)\n'
              '5,Unrated (2010),comedy| Action\n6,Blank (2012),""\n',
    "ratings": "userId,movieId,rating,timestamp\n1,1,4.0,1000\n2,1,4.0,1001\n1,3,5.0,1002\n3,3,3.0,1003\n"
               "2,2,5.0,1004\n3,2,2.5,1005\n4,4,5.0,1006\n4,4,4.0,1007\n5,6,0.5,1008\n5,99,4.5,1009\n"
               "5,99,4.5,4102444800\n",
    "links": 'movieId,imdbId,tmdbId\n1,0000123,77\n2,0045678,""\n3,0000009\n',
    "tags": 'userId,movieId,tag,timestamp\n1,1,"slow, but ""good""",2000\n2,1,"",2001\n9,2,"two\nlines",2002\n'
            '3,3,,2003\n',
    "users": "userId,name,age,gender\n1,User One,24,F\n2,User Two,25,M\n3,User Three,65,Other\n"
             "4,User Four,40,F\n5,User Five,15,M\n",
}
SPECS = {"movies": MOVIES, "ratings": RATINGS, "links": LINKS, "tags": TAGS, "users": USERS}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    out = {}
    for name, text in FILES.items():
        folder = root / name
        folder.mkdir()
        (folder / f"{name}.csv").write_text(text, encoding="utf-8")
        out[name] = read_csv(spark, str(folder), SPECS[name])
    return out


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_movies_avg_rating_keeps_shared_titles(tables):
    got = sorted(rows(reports.movies_avg_rating(tables["movies"], tables["ratings"])))
    assert got == [("Alpha (1995)", 4.0), ("Alpha (1995)", 4.0), ('Say "é" (2001)', 4.5)]


def test_most_active_users_ties_to_lower_id(tables):
    assert rows(reports.most_active_users(tables["ratings"])) == [(5, 3), (1, 2), (2, 2)]


def test_genre_count_exact_tokens_in_order(tables):
    assert rows(reports.genre_count(tables["movies"])) == [
        ("Comedy", 2), (" Action", 1), ("Action", 1), ("Drama", 1), ("comedy", 1)]


def test_most_common_rating_prefers_higher_value(tables):
    assert rows(reports.most_common_rating(tables["ratings"])) == [(5.0, 3)]


def test_movies_under_25_strict_and_distinct(tables):
    got = sorted(rows(reports.movies_under_25(tables["movies"], tables["ratings"], tables["users"])))
    assert got == [("Alpha (1995)",), ("Blank (2012)",)]


def test_csv_reads_keep_empty_and_missing_apart(tables):
    movies = dict((r[0], r[2]) for r in rows(tables["movies"]))
    assert movies[6] == ""
    links = sorted(rows(tables["links"]))
    assert links == [(1, "0000123", "77"), (2, "0045678", ""), (3, "0000009", None)]
    tags = sorted(r[2] for r in rows(tables["tags"]) if r[2] is not None)
    assert tags == ["", 'slow, but "good"', "two\nlines"]
    assert sum(1 for r in rows(tables["tags"]) if r[2] is None) == 1


def test_ratings_keep_64_bit_times_and_repeats(tables):
    r = rows(tables["ratings"])
    assert len(r) == 11 and max(x[3] for x in r) == 4102444800


def test_header_only_files_give_empty_reports(spark, tmp_path):
    for name in ("movies", "ratings", "users"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "x.csv").write_text(FILES[name].split("\n")[0] + "\n")
    m, r, u = (read_csv(spark, str(tmp_path / n), SPECS[n]) for n in ("movies", "ratings", "users"))
    assert reports.movies_avg_rating(m, r).count() == 0
    assert reports.most_active_users(r).count() == 0
    assert reports.genre_count(m).count() == 0
    assert reports.most_common_rating(r).count() == 0
    assert reports.movies_under_25(m, r, u).count() == 0


def test_reordered_and_extra_columns_match_by_name(spark, tmp_path):
    (tmp_path / "m").mkdir()
    (tmp_path / "m" / "x.csv").write_text("genres,extra,title,movieId\nDrama,z,Gamma (2000),7\n")
    assert rows(read_csv(spark, str(tmp_path / "m"), MOVIES)) == [(7, "Gamma (2000)", "Drama")]
