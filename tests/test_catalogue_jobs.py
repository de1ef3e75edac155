"""Jobs over the catalogue without reference SQL, against plain Python versions."""

import re
import time
import unicodedata
from collections import defaultdict

import numpy as np

from cinelytics.operators import activity, search
from cinelytics.operators.shifts import best_periods, movie_rating_shifts
from cinelytics.plans import jobs, loading, publishing
from cinelytics.sources.tables import read_table


def rows(spark, folder, name):
    return [r.asDict() for r in read_table(spark, folder, name).collect()]


def folded(title):
    plain = "".join(c for c in unicodedata.normalize("NFKD", title) if not unicodedata.category(c).startswith("M"))
    return " ".join(re.findall(r"[^\W_]+", plain.lower()))


def films_of(movies):
    films = defaultdict(list)
    for m in movies:
        films[folded(m["title"]) or m["movieId"]].append(m)
    return films


def test_near_duplicate_titles(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        expected = {(name, len(same), len({m["title"] for m in same}), min(m["movieId"] for m in same))
                    for name, same in films_of(rows(spark, folder, "movies")).items() if len(same) > 1}
        got = {tuple(r) for r in jobs.near_duplicate_titles_job(spark, folder).where("norm_title <> ''").collect()}
        assert got == expected


def test_movie_uploads_are_taken_in_order(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        taken, expected, uploads = {m["movieId"] for m in rows(spark, folder, "movies")}, set(), defaultdict(list)
        for r in {tuple(r.values()): r for r in rows(spark, folder, "movie_uploads")}.values():
            uploads[r["upload_id"]].append(r)
        for _, own in sorted(uploads.items()):
            ids = [int(r["movieId"]) if re.fullmatch(r" *[+-]?[0-9]+ *", r["movieId"] or "") else None for r in own]
            whole = all(r["title"] is not None and r["genres"] is not None for r in own)
            if whole and None not in ids and len(set(ids)) == len(ids) and not taken & set(ids):
                taken |= set(ids)
                expected |= {(r["upload_id"], r["line_no"], i, r["title"], r["genres"]) for r, i in zip(own, ids)}
        got = loading.load_movie_uploads_job(spark, folder).select("upload_id", "line_no", "movieId", "title", "genres")
        assert expected and {tuple(r) for r in got.collect()} == expected


def test_merged_movies_and_their_tables(spark, odd_dir, scratch):
    tables = {n: read_table(spark, odd_dir, n) for n in ("movies", "ratings", "tags", "links")}
    report = publishing.merge_duplicate_movies(spark, tables, scratch).collect()
    films, kept = films_of(rows(spark, odd_dir, "movies")), {}
    for same in films.values():
        kept |= {m["movieId"]: min(m["movieId"] for m in same) for m in same}
    rated, links = defaultdict(list), {}
    for r in rows(spark, odd_dir, "ratings"):
        rated[kept.get(r["movieId"], r["movieId"])].append((r["userId"], r["rating"]))
    for r in sorted(rows(spark, odd_dir, "links"), key=lambda r: r["movieId"]):
        links.setdefault(kept.get(r["movieId"], r["movieId"]), (r["imdbId"], r["tmdbId"]))
    assert len(report) == len(films) < len(kept)
    for r in report:
        own = rated[r["movieId"]]
        assert r["merged_ids"] == sorted(i for i, k in kept.items() if k == r["movieId"] != i)
        assert (r["num_ratings"], r["num_users"]) == (len(own), len({u for u, _ in own}))
        assert (r["avg_rating"] is None) if not own else abs(r["avg_rating"] - sum(x for _, x in own) / len(own)) < 1e-9
    stored = {n: spark.read.parquet(f"{scratch}/{n}") for n in tables}
    assert {r["movieId"]: (r["imdbId"], r["tmdbId"]) for r in stored["links"].collect()} == links
    assert all(stored[n].count() == tables[n].count() for n in ("ratings", "tags"))
    again = publishing.merge_duplicate_movies(spark, stored, f"{scratch}/again")
    assert again.where("size(merged_ids) > 0").isEmpty() and again.count() == len(films)


def test_active_raters_stay_near_the_exact_counts(spark, odd_dir):
    users = defaultdict(set)
    for r in rows(spark, odd_dir, "ratings"):
        users[r["timestamp"] // 86400].add(r["userId"])
    got = activity.active_raters(activity.daily_summaries(read_table(spark, odd_dir, "ratings"))).collect()
    assert len(got) == len(users)
    for days in activity.RANGES:
        errors = []
        for r in got:
            last = (r["day"] - np.datetime64("1970-01-01").astype(object)).days
            exact = len(set().union(*(users[d] for d in range(last - days + 1, last + 1) if d in users)))
            found = r[f"raters_{days}d"]
            errors.append(abs(found - exact) / exact)
            assert errors[-1] < 0.1 and (exact > 100 or abs(found - exact) <= 1)
        assert np.mean(errors) < 0.03


def all_splits(days):
    if not days:
        yield []
    for first in range(1, days + 1):
        for rest in all_splits(days - first):
            yield [0] + [first + b for b in rest]


def test_periods_match_every_split():
    draw = np.random.default_rng(0)
    for size in (1, 2, 5, 9):
        for _ in range(25):
            stars = [draw.choice([1.0, 1.5, 4.5, 5.0], size=draw.integers(1, 4)) for _ in range(size)]
            costs = []
            for begins in all_splits(size):
                parts = [np.concatenate(stars[a:b]) for a, b in zip(begins, [*begins[1:], size])]
                costs.append((round(sum(((p - p.mean()) ** 2).sum() + 5 for p in parts), 6), len(begins), begins))
            columns = [np.array([f(s) for s in stars], dtype=float) for f in (len, sum, lambda s: (s**2).sum())]
            assert best_periods(*columns) == min(costs)[2]


def test_long_histories_are_split_in_little_time():
    """Ends that cannot be best any more are dropped, so the time does not grow with the square of the days."""
    stars = np.random.default_rng(2).integers(1, 11, 60_000) / 2
    began = time.process_time()
    assert best_periods(np.ones(len(stars)), stars, stars**2)[0] == 0
    assert time.process_time() - began < 8


def test_periods_of_many_movies_stay_apart(spark):
    day = 86400
    rows = [(u, movie, 1.0 if d < movie else 5.0, d * day) for movie in range(1, 40) for d in range(50) for u in range(2)]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long").coalesce(1)
    found = {(r.movieId, r.first_day.toordinal() - 719163, r.last_day.toordinal() - 719163, r.num_ratings, r.avg_rating, r["shift"])
             for r in movie_rating_shifts(ratings).collect()}
    assert found == {row for movie in range(1, 40) for row in (
        (movie, 0, movie - 1, 2 * movie, 1.0, None), (movie, movie, 49, 2 * (50 - movie), 5.0, 4.0))}


def test_constant_ratings_and_odd_values_make_one_period(spark):
    day = 86400
    ratings = spark.createDataFrame([(u, 1, 4.0, u * 9 * day) for u in range(30)] + [(1, 1, 7.25, 0), (1, 2, -1.0, 0)],
                                    "userId long, movieId long, rating double, timestamp long")
    result = movie_rating_shifts(ratings).collect()
    assert [(r["movieId"], str(r["first_day"]), r["num_ratings"], r["avg_rating"], r["shift"]) for r in result] == [
        (1, "1970-01-01", 30, 4.0, None)]


def test_search_prunes_no_winner(spark):
    """Many movies share the common words, so that most index entries are left out."""
    draw = np.random.default_rng(1)
    words = ["the", "night", "of", "rain", "owl", "sea", "iron"]
    chance = [0.5, 0.2, 0.15, 0.08, 0.04, 0.02, 0.01]
    titles = [" ".join(draw.choice(words, p=chance, size=draw.integers(1, 9))) for _ in range(400)]
    movies = spark.createDataFrame(list(enumerate(titles)), "movieId long, title string")
    tags = spark.createDataFrame([(1, "Owl owl"), (9999, "owl"), (2, None)], "movieId long, tag string")
    index = search.search_index(movies, tags).cache()
    phrases = spark.createDataFrame([("the night",), ("iron owl of the sea",), ("the the",), ("unknown",), ("!",)], "phrase string")
    scores, asked = defaultdict(float), [r["phrase"] for r in phrases.collect()]
    for r in index.collect():
        for phrase in asked:
            if r["word"] in phrase.split():
                scores[phrase, r["movieId"]] += r["score"]
    expected = []
    for phrase in asked:
        best = sorted((-round(s, 9), m) for (p, m), s in scores.items() if p == phrase)[:3]
        expected += [(phrase, rank, m) for rank, (_, m) in enumerate(best, 1)]
    got = [tuple(r)[:3] for r in search.search(index, phrases, k=3).collect()]
    assert sorted(got) == sorted(expected) and len(got) == 9


def test_search_agrees_for_any_size_of_blocks(spark, monkeypatch):
    # Made-up titles; many movies tie, so the order among them matters too.
    movies = spark.createDataFrame([(i, f"red {'blue' * (i % 2)} {'green' * (i % 3)}") for i in range(40)], "movieId long, title string")
    tags = spark.createDataFrame([(7, "red blue")], "movieId long, tag string")
    index = search.search_index(movies, tags).cache()
    phrases = spark.createDataFrame([("red",), ("blue red",), ("green blue",), ("none",)], "phrase string")
    whole = sorted(map(tuple, search.search(index, phrases, k=4).collect()))
    monkeypatch.setattr(search, "MOVIE_BLOCK", 7)
    monkeypatch.setattr(search, "PHRASE_BLOCK", 2)
    assert sorted(map(tuple, search.search(index, phrases, k=4).collect())) == whole
    assert len(whole) == 12
