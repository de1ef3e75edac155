"""Day-bucketed sequences agree with plain per-user windows across midnights.

The rows are made up for the test: one heavy user rates across day
boundaries, with equal timestamps and repeated rows.
"""

import pytest

from compare import diff, duck_rows
from cinelytics.operators import timeline

DAY = 86400


@pytest.fixture(scope="module")
def crafted(spark, tmp_path_factory):
    rows = []
    t = 10 * DAY - 1000
    for i in range(60):
        t += [100, 900, 1801, 1800, 0, 86400, 30][i % 7]
        rows.append((1, 10 + i % 9, float(1 + i % 9) / 2, t))
    rows += [(1, 11, 3.0, rows[5][3]), rows[7], rows[7], (2, 5, 4.0, 0), (2, 5, 4.5, 0), (3, 7, 1.0, 5 * DAY - 1),
             (3, 8, 2.0, 5 * DAY + 1), (3, 9, 2.5, 5 * DAY + 1801)]
    root = tmp_path_factory.mktemp("timeline")
    df = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp bigint")
    df.repartition(3).write.parquet(str(root / "ratings.parquet"))
    return str(root), spark.read.parquet(str(root / "ratings.parquet"))


@pytest.mark.parametrize("fn,sql", [
    (timeline.user_rating_history, timeline.USER_RATING_HISTORY_SQL),
    (timeline.movie_running_average, timeline.MOVIE_RUNNING_AVERAGE_SQL),
    (timeline.rating_sessions, timeline.RATING_SESSIONS_SQL),
    (timeline.cohort_retention, timeline.COHORT_RETENTION_SQL),
])
def test_bucketed_windows_match_plain_windows(crafted, fn, sql):
    folder, df = crafted
    _, expected = duck_rows(folder, sql)
    problem = diff([tuple(r) for r in fn(df).collect()], expected, digits=9)
    assert not problem, problem


def test_sessions_split_only_on_gaps_over_30_minutes(spark):
    df = spark.createDataFrame([(1, 1, 1.0, 0), (1, 2, 1.0, 1800), (1, 3, 1.0, 3601), (1, 4, 1.0, DAY + 3601)],
                               "userId bigint, movieId bigint, rating double, timestamp bigint")
    got = sorted(tuple(r) for r in timeline.rating_sessions(df).collect())
    assert got == [(1, 0, 1800, 2, 2), (1, 3601, 3601, 1, 1), (1, DAY + 3601, DAY + 3601, 1, 1)]


def test_copairs_rank_shared_sessions(spark):
    # Made-up sessions: many users binge overlapping movie sets, so the top pairs sit among
    # frequent movies while rare movies add many low-count pairs.
    rows = []
    for u in range(40):
        base = u * 10 * DAY
        for j, m in enumerate([1, 2, 3, 4 + u % 5, 100 + u, 200 + u % 3]):
            rows.append((u, m, 3.0, base + 60 * j))
        rows.append((u, 1, 4.0, base + 5 * DAY))
    df = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp bigint")
    full = [tuple(r) for r in timeline.movie_copair_counts(df, k=20).collect()]
    assert len(full) == 20
    assert full[0] == (1, 2, 40, 40)


def test_copairs_keep_a_pair_rarer_than_its_movies(spark):
    # Made-up ratings: both movies have three sessions but share only one.
    rows = [(1, 7, 3.0, 0), (1, 8, 3.0, 60), (2, 7, 3.0, 0), (3, 7, 3.0, 0), (4, 8, 3.0, 0), (5, 8, 3.0, 0)]
    df = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp bigint")
    assert [tuple(r) for r in timeline.movie_copair_counts(df).collect()] == [(7, 8, 1, 1)]
