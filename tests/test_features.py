"""Features from earlier ratings, for ids with few and with very many ratings."""

import pytest

from cinelytics.operators import features


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up ratings: user 1 and movie 1 have many over several days, others two or three.
    rows = [(1, 1 + i % 40, 0.5 * (i % 10), 40_000 * (i // 2)) for i in range(60)]
    rows += [(u, m, float(m % 5), 50_000 * u % 700_000 + m) for u in range(2, 150) for m in (1, u % 40 + 2)]
    genres = ["A|B", "B", "", "C|A|A", "(no genres listed)"]
    movies = [(m, "title", genres[m % 5]) for m in range(1, 38)]
    return (spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long"),
            spark.createDataFrame(movies, "movieId long, title string, genres string"))


def test_only_ids_above_the_share_are_split_by_day(tables):
    ratings, _ = tables
    total = ratings.count()
    assert [r.userId for r in features._frequent(ratings, "userId", total).collect()] == [1]
    assert 1 in [r.movieId for r in features._frequent(ratings, "movieId", total).collect()]


def test_features_match_looking_back_from_each_rating(tables):
    ratings, movies = tables
    tokens = {m.movieId: set(m.genres.split("|")) - {"", "(no genres listed)"} for m in movies.collect()}
    rows = [tuple(r) for r in ratings.collect()]

    def mean(values):
        return round(sum(values) / len(values), 9) if values else None

    expected = []
    for u, m, rating, t in rows:
        mine, movies_own = [r for r in rows if r[0] == u and r[3] < t], [r[2] for r in rows if r[1] == m and r[3] < t]
        shared = [r[2] for r in mine for _ in tokens.get(m, set()) & tokens.get(r[1], set())]
        expected.append((u, m, rating, t, len(mine), mean([r[2] for r in mine]), len(movies_own), mean(movies_own), mean(shared)))
    got = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in features.rating_features_as_of(ratings, movies).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
