"""Title matching and favourite sets against plain Python versions."""

import random
from collections import defaultdict
from itertools import combinations

from cinelytics.operators.favourites import favourite_sets
from cinelytics.operators.matching import match_titles


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        corner, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
    return row[-1]


def misspelt(draw, title, edits):
    text = list(title)
    for _ in range(edits):
        at = draw.randrange(len(text) + 1)
        text[at:at + draw.choice((0, 1, 1))] = draw.choice(("", "a", "b", "é"))
    return "".join(text)


def test_titles_match_like_a_full_comparison(spark):
    draw = random.Random(5)
    titles = ["".join(draw.choice("abc") for _ in range(draw.randrange(1, 45))) for _ in range(150)]
    titles += ["", "!?", titles[0], "Amélie (2001)", "amelie 2001", "x" * 400]
    movies = [(n, t) for n, t in enumerate(titles, 1)]
    given = [misspelt(draw, draw.choice(titles), draw.randrange(0, 9)) for _ in range(250)]
    given += ["", "...", "AMELIE  2001!", "Amelia, 2002", "x" * 350, "x" * 300, None, given[0]]
    uploads = [(n // 7, n % 7, t, "x") for n, t in enumerate(given)]

    def plain(title):
        return " ".join("".join(c if c.isalnum() else " " for c in title.lower().replace("é", "e")).split())

    expected = set()
    for upload_id, line_no, title, _ in uploads:
        if title is not None:
            name = plain(title)
            near = [(distance(name, plain(t)), n, t) for n, t in movies if abs(len(plain(t)) - len(name)) * 5 <= len(name)]
            best = min((m for m in near if 5 * m[0] <= len(name)), default=(None, None, None))
            expected.add((upload_id, line_no, title, best[1], best[2], best[0]))
    found = match_titles(spark.createDataFrame(uploads, "upload_id long, line_no long, title string, name string"),
                         spark.createDataFrame(movies, "movieId long, title string")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert sum(1 for r in expected if r[5]) > 50


def test_matching_folds_titles_without_null_checks(spark):
    uploads = spark.createDataFrame([(1, 1, "Heat"), (1, 2, None), (1, 3, ""), (2, 1, "\U00010437\U00010437abcdefgx"), (2, 2, "Heat (1994)")],
                                    "upload_id long, line_no long, title string")
    # Ids and titles may repeat, and titles may be missing or have characters beyond 16 bits.
    movies = spark.createDataFrame([(7, "heat"), (7, "HEAT"), (5, None), (None, "Heat (1995)"), (3, "Heat (1995)"), (9, "\U00010437\U00010428abcdefgh")],
                                   "movieId long, title string")
    found = match_titles(uploads, movies)
    assert {tuple(r)[:2] + tuple(r)[3:] for r in found.collect()} == {
        (1, 1, 7, "HEAT", 0), (1, 3, None, None, None), (2, 1, 9, "\U00010437\U00010428abcdefgh", 2), (2, 2, None, "Heat (1995)", 1)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # Three uses of the uploads, three of the catalogue, and a filter on the length of misspelt titles; null checks would double them.
    assert plan.count("ArrowEvalPython") <= 7


def test_favourite_sets_match_counting_every_set(spark):
    draw = random.Random(3)
    ratings = [(user, movie, draw.choice((5.0, 5.0, 4.5)), 0) for user in range(150) for movie in range(1, 9)
               if draw.random() < 0.4]
    ratings += ratings[:40] + [(900 + n, 99, 5.0, 0) for n in range(5)]  # repeats, and a movie that isn't catalogued
    liked = defaultdict(set)
    for user, movie, rating, _ in ratings:
        if rating == 5.0 and movie != 99:
            liked[user].add(movie)
    expected = {}
    for size in range(3, 9):
        for movies in combinations(range(1, 9), size):
            users = sum(1 for own in liked.values() if own.issuperset(movies))
            if users * 100 >= 2 * len(liked):
                expected[movies] = (users, users / len(liked))
    rows = spark.createDataFrame(ratings, "userId long, movieId long, rating double, timestamp long")
    movies = spark.createDataFrame([(n, "t") for n in range(1, 9)], "movieId long, title string")
    found = favourite_sets(rows, movies).collect()
    assert len(found) == len(expected)
    assert {tuple(r["movie_ids"]): (r["num_users"], r["share"]) for r in found} == expected
    assert favourite_sets(rows.limit(0), movies).count() == 0
