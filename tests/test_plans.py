"""Physical plans: JVM-only evaluation, top-k operators, pruned scans, partition-independence."""

import re

import pytest

from cinelytics.operators import reports, stats, timeline
from cinelytics.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return {n: read_table(spark, small_dir, n) for n in ("movies", "ratings", "users")}


def test_reports_run_without_python_nodes(tables):
    m, r, u = tables["movies"], tables["ratings"], tables["users"]
    for df in (reports.movies_avg_rating(m, r), reports.most_active_users(r), reports.genre_count(m),
               reports.most_common_rating(r), reports.movies_under_25(m, r, u),
               timeline.rating_sessions(r), stats.movie_rating_stats(r)):
        text = plan_text(df)
        assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text


def test_top_k_reports_use_take_ordered(tables):
    for df in (reports.most_active_users(tables["ratings"]), reports.most_common_rating(tables["ratings"])):
        assert "TakeOrderedAndProject" in plan_text(df)


def test_scans_read_only_needed_columns(tables):
    text = plan_text(reports.most_active_users(tables["ratings"]))
    assert "ReadSchema: struct<userId:bigint>" in text
    df = reports.movies_under_25(tables["movies"], tables["ratings"], tables["users"])
    scan = [line for line in df._jdf.queryExecution().simpleString().split("\n") if "users.parquet" in line]
    assert scan and all("name" not in line for line in scan)
    assert any("PushedFilters" in line and "LessThan(age,25)" in line for line in scan)


def test_results_do_not_depend_on_partitioning(tables):
    m, r = tables["movies"], tables["ratings"]
    for parts in (1, 7):
        rr = r.repartition(parts)
        assert sorted(map(tuple, reports.movies_avg_rating(m, rr).collect())) == \
            sorted(map(tuple, reports.movies_avg_rating(m, r).collect()))
        assert reports.genre_count(m.repartition(parts)).collect() == reports.genre_count(m).collect()
        assert sorted(map(tuple, timeline.user_rating_history(rr).collect())) == \
            sorted(map(tuple, timeline.user_rating_history(r).collect()))


def test_sequence_queries_shuffle_their_rows_once(tables):
    r = tables["ratings"]
    for df in (timeline.user_rating_history(r), timeline.movie_running_average(r),
               timeline.rating_sessions(r)):
        df.collect()
        text = plan_text(df)
        assert "isFinalPlan=true" in text
        assert "ReusedExchange" in text
