import numpy as np

from cinelytics.llm import kdtree


def test_matches_brute_force_with_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(0)
    vectors = draw.normal(size=(700, 6)).round(1).tolist()
    vectors[100:400] = [vectors[100]] * 300  # one very common vector
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (950, [float("nan")] * 6, "x"),
           (951, [float("inf")] * 6, "x"), (None, vectors[0], "x")]
    embeddings = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank string")
    whole = kdtree.whole_vectors(embeddings)
    assert whole.count() == 700
    queries = whole.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    found = kdtree.top_k_inner_product(queries, whole, 5, shard_rows=150, query_block=6).collect()
    points = np.floor(256 * np.array(vectors)).astype(int)
    for q in range(0, 700, 50):
        scores = points @ points[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:5]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert got == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_few_rows_and_large_numbers(spark):
    rows = [(0, [1e6, 3.0]), (50, [1e6, 2.0])]
    whole = kdtree.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    queries = whole.withColumnRenamed("vec_id", "query_id")
    found = {tuple(r) for r in kdtree.top_k_inner_product(queries, whole, 5).collect()}
    score = (256 * 10**6) ** 2 + 256 * 3 * 256 * 2
    assert found == {(0, 1, 50, score), (50, 1, 0, score)}
    assert kdtree.top_k_inner_product(queries.limit(0), whole.limit(0), 5).count() == 0


def test_repeated_rows_and_lengths(spark):
    rows = [(1, [5, 1]), (1, [4, 1]), (2, [3, 0]), (2, [3, 0]), (3, [1])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    queries = spark.createDataFrame([(1, [5, 1]), (1, [4, 1]), (7, [0, 2, 9])], "query_id long, vector array<long>")
    found = {tuple(r) for r in kdtree.top_k_inner_product(queries, vectors, 3, shard_rows=2).collect()}
    assert found == {(1, 1, 2, 12), (1, 2, 2, 12), (1, 3, 3, 4), (7, 1, 1, 2), (7, 2, 1, 2), (7, 3, 2, 0)}
