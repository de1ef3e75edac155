"""Stored tables: validation before writing, reloads, appends, CSV round trips.

Rows here are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from cinelytics.operators.quality import ValidationError
from cinelytics.plans import loading
from cinelytics.schemas import MOVIES, RATINGS, TAGS
from cinelytics.sources.tables import read_stored, read_table


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_rejected_load_changes_nothing(spark, small_dir, scratch):
    good = {s.name: read_table(spark, small_dir, s.name) for s in loading.STORED_SPECS}
    loading.load_tables(spark, good, scratch)
    before = bag(read_stored(spark, scratch, MOVIES))
    dup = good["movies"].unionByName(good["movies"].limit(1))
    with pytest.raises(ValidationError):
        loading.load_tables(spark, {**good, "movies": dup}, scratch)
    bad_ratings = good["ratings"].unionByName(
        spark.createDataFrame([(1, 2, None, 3)], RATINGS.schema))
    with pytest.raises(ValidationError):
        loading.load_tables(spark, {**good, "ratings": bad_ratings}, scratch)
    nan_ratings = good["ratings"].unionByName(spark.createDataFrame([(1, 2, float("nan"), 3)], RATINGS.schema))
    with pytest.raises(ValidationError):
        loading.load_tables(spark, {**good, "ratings": nan_ratings}, scratch)
    assert bag(read_stored(spark, scratch, MOVIES)) == before


def test_reload_replaces_and_append_doubles(spark, small_dir):
    counts = {r.table_name: r.row_count for r in loading.reload_tables_job(spark, small_dir).collect()}
    assert counts == {s.name: read_table(spark, small_dir, s.name).count() for s in loading.STORED_SPECS}
    twice = loading.append_ratings_twice_job(spark, small_dir)
    once = read_table(spark, small_dir, "ratings")
    assert bag(twice) == bag(once.unionByName(once))


def test_csv_round_trip_of_awkward_text(spark, scratch):
    # Made-up titles and tags exercising quoting, line breaks, spaces and NULL versus ''.
    movies = spark.createDataFrame([
        (1, ' lead and trail  ', ''), (2, 'comma, "quote"', 'A||A|'), (3, 'two\nlines\r\nand more', ' x'),
        (4, 'emoji 🎬 and é', '(no genres listed)'), (9223372036854775807, '""', '"')], MOVIES.schema)
    back = loading.csv_round_trip(spark, movies, MOVIES, f"{scratch}/m")
    assert bag(back) == bag(movies)
    tags = spark.createDataFrame([(1, 2, None, 3), (1, 2, "", 4), (1, 2, "", 4), (5, 6, " a\n", 7)], TAGS.schema)
    assert bag(loading.csv_round_trip(spark, tags, TAGS, f"{scratch}/t")) == bag(tags)


def test_csv_rejects_malformed_numbers(spark, tmp_path):
    folder = tmp_path / "r"
    folder.mkdir()
    (folder / "x.csv").write_text("userId,movieId,rating,timestamp\n1,2,3.0,4\n1.0,2,3.0,4\n")
    from cinelytics.operators.quality import validate_cast
    from cinelytics.sources.csv import read_csv
    with pytest.raises(ValidationError):
        validate_cast(read_csv(spark, str(folder), RATINGS, flag="_cast_error"), RATINGS)


def test_export_by_year_reads_back_as_the_same_bag(spark, small_dir, scratch):
    ratings = read_table(spark, small_dir, "ratings")
    loading.export_ratings_by_year(ratings, f"{scratch}/y")
    back = spark.read.parquet(f"{scratch}/y")
    assert bag(back.select(*RATINGS.columns)) == bag(ratings)
    years = {r.year for r in back.select("year").distinct().collect()}
    assert all(isinstance(y, int) for y in years)


def test_upsert_keeps_latest_then_highest(spark):
    rows = [(1, 1, 3.0, 10), (1, 1, 4.0, 20), (1, 1, 2.0, 20), (2, 1, 1.0, 5)]
    df = spark.createDataFrame(rows, RATINGS.schema)
    assert sorted(map(tuple, loading.upsert_latest(df).collect())) == [(1, 1, 4.0, 20), (2, 1, 1.0, 5)]


def test_violations_count_nulls_and_repeated_keys_in_one_pass(spark):
    from cinelytics.operators import quality
    batch = spark.createDataFrame(
        [(1, "A (1999)", "Drama"), (1, None, "Comedy"), (2, "B", None), (None, "C", "Crime"),
         (None, "D", "War"), (3, "E", "")], MOVIES.schema)
    stored = spark.createDataFrame([(3, "E", ""), (4, "F", "Horror")], MOVIES.schema)
    got = quality.violations(batch, MOVIES)
    # Keys 1 and NULL repeat; key 3 repeats only against the stored rows.
    assert got == {"null:movieId": 2, "null:title": 1, "null:genres": 1, "duplicate_key": 2}
    assert quality.violations(batch, MOVIES, stored)["duplicate_key"] == 3
    assert quality.violations(batch, MOVIES, stored)["null:title"] == 1
    assert quality.duplicate_keys(batch, MOVIES, stored).count() == 3
    ratings = spark.createDataFrame([(1, 2, float("nan"), 3), (1, 2, None, 4), (5, 6, 3.5, None)],
                                    RATINGS.schema)
    assert quality.violations(ratings, RATINGS) == {
        "null:userId": 0, "null:movieId": 0, "null:rating": 1, "null:timestamp": 1, "null:rating_nan": 1}
    assert quality.violations(spark.createDataFrame([], MOVIES.schema), MOVIES) == {
        "null:movieId": 0, "null:title": 0, "null:genres": 0, "duplicate_key": 0}


def test_each_csv_file_is_read_by_its_own_header(spark, tmp_path):
    folder = tmp_path / "movies file.csv"
    folder.mkdir()
    (folder / "a.csv").write_text("movieId,title,genres\n1,A,x\n")
    (folder / "b.csv").write_text("extra,genres,movieId,title\n9,y,2,B\n")
    from cinelytics.sources.csv import read_csv
    assert bag(read_csv(spark, str(folder), MOVIES)) == [(1, "A", "x"), (2, "B", "y")]


def test_second_upload_load_appends_only_its_own_rows(spark, scratch):
    from cinelytics.schemas import MOVIE_UPLOADS, RATING_UPLOADS
    from cinelytics.sources.tables import create_empty, replace_table
    create_empty(spark, scratch, RATINGS)
    for upload in (1, 2):
        rows = [(upload, 2, "1", "2", "3.5", "4", None), (upload + 10, 2, "1\n", "2", "3.5", "4", None)]
        loading.load_rating_uploads(spark, spark.createDataFrame(rows, RATING_UPLOADS.schema), scratch)
    assert bag(read_stored(spark, scratch, RATINGS)) == [(1, 2, 3.5, 4)] * 2
    replace_table(spark.createDataFrame([(1, "A", "x")], MOVIES.schema), scratch, MOVIES)
    for upload in (1, 2):
        made_up = {"upload_id": upload, "line_no": 2, "movieId": str(upload + 1), "title": "T", "genres": "g"}
        raw = spark.createDataFrame([tuple(made_up.get(c) for c in MOVIE_UPLOADS.columns)], MOVIE_UPLOADS.schema)
        loading.load_movie_uploads(spark, raw, read_stored(spark, scratch, MOVIES), scratch)
    assert bag(read_stored(spark, scratch, MOVIES)) == [(1, "A", "x"), (2, "T", "g"), (3, "T", "g")]


def test_one_action_checks_casts_nulls_and_keys(spark, monkeypatch):
    from cinelytics.operators.quality import validate_cast
    # Made-up rows; the last column says whether a number was malformed.
    rows = {"good": [(1, "A", "x", False), (2, "", "", False)], "malformed": [(1, "A", "x", False), (None, "B", "x", True)],
            "null:title": [(1, None, "x", False)], "duplicate_key": [(1, "A", "x", False), (1, "B", "x", False)]}
    actions = []
    frames = {k: spark.createDataFrame(v, "movieId long, title string, genres string, _cast_error boolean") for k, v in rows.items()}
    monkeypatch.setattr(type(frames["good"]), "first", lambda self: actions.append(1) or type(self).head(self))
    assert validate_cast(frames["good"], MOVIES).columns == MOVIES.columns
    assert len(actions) == 1
    for problem in ("malformed", "null:title", "duplicate_key"):
        with pytest.raises(ValidationError, match=problem):
            validate_cast(frames[problem], MOVIES)


def test_column_profile_takes_more_tasks_for_more_rows(spark, scratch, monkeypatch):
    from cinelytics.sources.tables import replace_table
    monkeypatch.setattr(loading, "PROFILED_ROWS", 10, raising=False)
    for copies, tasks in ((2, 3), (20, 21)):
        rows = [(1, 2, None, 3), (1, 2, "", 4), (1, 2, "a", 5), (1, 2, "a", 5), *[(n, 2, "a", n) for n in range(10, 16)]]
        replace_table(spark.createDataFrame(rows * copies, TAGS.schema), scratch, TAGS)
        profile = loading.column_profile(spark, scratch, (TAGS,))
        assert bag(profile) == [("tags", "movieId", 10 * copies, 0, 0, 1), ("tags", "tag", 10 * copies, copies, copies, 2),
                                ("tags", "timestamp", 10 * copies, 0, 0, 9), ("tags", "userId", 10 * copies, 0, 0, 7)]
        plan = profile._jdf.queryExecution().executedPlan().toString()
        assert f", {tasks}), REPARTITION_BY_NUM" in plan
