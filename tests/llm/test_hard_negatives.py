import numpy as np
import pytest

from cinelytics.llm import hard_negatives as h


@pytest.mark.parametrize("shape", [(70, 64, 130), (33, 65, 47), (1, 3, 5), (0, 64, 9), (40, 0, 40)])
@pytest.mark.parametrize("size", [300, 2**28])
def test_strassen_is_exact(shape, size):
    draw = np.random.default_rng(0)
    a, b = draw.integers(-size, size, shape[:2]), draw.integers(-size, size, shape[1:])
    assert (h.strassen(a, b, leaf=8) == a @ b).all()


def brute_force(rows, step):
    found = []
    for anchor, label, vector in rows:
        if anchor % step:
            continue
        scored = [(-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows if i != anchor]
        for minus, positive, _ in sorted(s for s in scored if s[2] == label)[:5]:
            inside = sorted(s for s in scored if s[2] != label and -30 * minus <= -100 * s[0] <= -90 * minus)[:10]
            found += [(anchor, positive, rank, i, -minus, -s) for rank, (s, i, _) in enumerate(inside, 1)]
    return sorted(found)


def test_matches_brute_force_with_ties_and_odd_rows(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(600, 7)).round(1).tolist()
    vectors[50:250] = [vectors[50]] * 200  # one very common vector
    rows = [(i, int(draw.integers(3)), v, "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, vectors[0], "x"), (1010, 1, None, "x"), (1020, 1, [None] * 7, "x"), (1030, 1, [float("nan")] * 7, "x"),
           (None, 1, vectors[1], "x"), (700, 2, vectors[3][:4], "x"), (710, 2, [], "x")]
    embeddings = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>, rank string").repartition(5)
    whole = h.labelled_vectors(embeddings)
    got = h.mine_hard_negatives(whole.where("vec_id % 10 = 0"), whole, anchor_block=25)
    expected = brute_force([(i, label, np.floor(256 * np.array(v)).astype(int).tolist())
                            for i, label, v, _ in rows + odd[-2:]], 10)
    assert len(expected) > 1000 and sorted(tuple(r) for r in got.collect()) == expected


def test_no_anchors_and_one_label(spark):
    vectors = spark.createDataFrame([(0, 1, [3, 4]), (1, 1, [1, 1]), (1, 1, [1, 1])], "vec_id long, label long, vector array<long>")
    assert h.mine_hard_negatives(vectors.limit(0), vectors).count() == 0
    assert h.mine_hard_negatives(vectors, vectors.limit(0)).count() == 0
    assert h.mine_hard_negatives(vectors, vectors).count() == 0
