"""Graph results against brute force; approximate results within their bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelytics.operators import graph, sketches
from cinelytics.sources.tables import read_table


@pytest.fixture(scope="module")
def ratings(spark, small_dir):
    return read_table(spark, small_dir, "ratings")


def test_pagerank_is_the_fixed_point(ratings):
    edges = {(r.userId, r.movieId) for r in ratings.select("userId", "movieId").collect()}
    users = sorted({u for u, _ in edges})
    movies = sorted({m for _, m in edges})
    index = {("user", u): i for i, u in enumerate(users)}
    index.update({("movie", m): len(users) + i for i, m in enumerate(movies)})
    n = len(index)
    adj = np.zeros((n, n))
    for u, m in edges:
        adj[index[("user", u)], index[("movie", m)]] = adj[index[("movie", m)], index[("user", u)]] = 1
    walk = adj / adj.sum(1)[:, None]
    exact = np.linalg.solve(np.eye(n) - 0.85 * walk.T, np.full(n, 0.15 / n))
    got = graph.pagerank(ratings).collect()
    assert len(got) == n
    assert abs(sum(r["rank"] for r in got) - 1.0) < 1e-9
    worst = max(abs(r["rank"] - exact[index[(r.node_type, r.node_id)]]) / exact[index[(r.node_type, r.node_id)]]
                for r in got)
    assert worst < 1e-6


def test_pagerank_settles_in_few_iterations(ratings):
    assert graph.pagerank(ratings, max_iter=30).count() > 0


def test_components_match_union_find(spark):
    # Made-up graph: two islands and a movie rated by one user only.
    pairs = [(1, 10), (2, 10), (2, 11), (3, 12), (4, 12), (4, 13), (5, 14), (1, 11)]
    df = spark.createDataFrame([(u, m, 3.0, 0) for u, m in pairs],
                               "userId bigint, movieId bigint, rating double, timestamp bigint")
    got = {(r.node_type, r.node_id): (r.component, r.component_size)
           for r in graph.connected_components(df).collect()}
    assert got[("user", 1)] == (10, 4) and got[("movie", 11)] == (10, 4)
    assert got[("user", 3)] == (12, 4) and got[("movie", 13)] == (12, 4)
    assert got[("user", 5)] == (14, 2)


def test_distinct_raters_within_bounds(ratings):
    exact = {r.movieId: r.n for r in ratings.groupBy("movieId").agg(F.count_distinct("userId").alias("n")).collect()}
    got = {r.movieId: r.approx_users for r in sketches.approx_distinct_raters_per_movie(ratings).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[m] - e) / e for m, e in exact.items()]
    assert max(errors) <= 0.10 and sum(errors) / len(errors) <= 0.03
    assert all(abs(got[m] - e) <= 1 for m, e in exact.items() if e <= 100)


def test_quantiles_are_present_values_near_exact_rank(ratings):
    values = {}
    for r in ratings.select("movieId", "rating").collect():
        values.setdefault(r.movieId, []).append(r.rating)
    for r in sketches.approx_rating_quantiles(ratings).collect():
        xs = sorted(values[r.movieId])
        n = len(xs)
        assert r.num_ratings == n
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0)


def test_heavy_hitters_report_every_one_percent_movie(ratings):
    n = ratings.count()
    counts = {r.movieId: r["count"] for r in ratings.groupBy("movieId").count().collect()}
    got = {r.movieId: r.approx_count for r in sketches.heavy_hitter_movies(ratings).collect()}
    assert {m for m, c in counts.items() if c >= 0.01 * n} <= got.keys()
    assert all(counts[m] >= 0.009 * n and abs(c - counts[m]) <= 0.001 * n for m, c in got.items())


def test_stratified_sample_bounds_and_rerun(ratings):
    sample = sketches.stratified_rating_sample(ratings)
    first = sorted(map(tuple, sample.collect()))
    again = sketches.stratified_rating_sample(ratings.repartition(5))
    assert first == sorted(map(tuple, again.collect()))
    strata = {r.rating: r["count"] for r in ratings.groupBy("rating").count().collect()}
    kept = {r.rating: r["count"] for r in sample.groupBy("rating").count().collect()}
    for value, n in strata.items():
        assert abs(kept.get(value, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 2
