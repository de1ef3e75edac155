"""Streams over arriving upload files: exactly-once landing and watermarked daily counts.

The uploads are made up for the test; each is written as its own file, with
modification times in upload order, the way files arrive in a landing folder.
"""

import time

import pytest

from cinelytics.schemas import RATING_UPLOADS
from cinelytics.streaming import uploads as stream

DAY = 86400


def write_arrivals(spark, folder, uploads):
    jvm = spark.sparkContext._jvm
    fs = None
    base = int(time.time() * 1000) - 10_000 * len(uploads)
    for i, (uid, rows) in enumerate(uploads):
        data = [(uid, 2 + j, u, m, r, t, None) for j, (u, m, r, t) in enumerate(rows)]
        path = f"{folder}/upload_id={uid}"
        spark.createDataFrame(data, RATING_UPLOADS.schema).drop("upload_id").coalesce(1).write.parquet(path)
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = fs or p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for f in fs.listStatus(p):
            fs.setTimes(f.getPath(), base + 10_000 * i, -1)


UPLOADS = [
    (1, [("1", "10", "4.0", str(10 * DAY + 5))]),
    (2, [("1", "11", "3.0", str(20 * DAY))]),
    (3, [("2", "10", "abc", str(30 * DAY))]),                       # rejected: blocks nothing
    (4, [("2", "12", "5.0", str(13 * DAY + 100)), ("3", "12", "1.0", str(12 * DAY + 3))]),
    (5, [("3", "13", "2.0", str(14 * DAY))]),
    (6, [("1", "10", "4.0", str(10 * DAY + 5))]),                   # re-sent copy of 1, late
]


def brute_force_daily(uploads):
    seen, counts = None, {}
    for _, rows in uploads:
        if any(r[2] == "abc" for r in rows):
            continue
        for r in rows:
            t = int(r[3])
            if seen is None or (t // DAY + 1) * DAY > seen - 7 * DAY:
                counts[t // DAY] = counts.get(t // DAY, 0) + 1
        m = max(int(r[3]) for r in rows)
        seen = m if seen is None else max(seen, m)
    return counts


@pytest.mark.parametrize("per_trigger", [1, 2, 10])
def test_daily_counts_follow_the_watermark(spark, scratch, per_trigger):
    write_arrivals(spark, f"{scratch}/in", UPLOADS)
    q = stream.start_daily_counts(spark, f"{scratch}/in", f"{scratch}/state", f"{scratch}/ck",
                                  max_files_per_trigger=per_trigger)
    q.awaitTermination()
    got = {(r.day.toordinal() - 719163): r.num_ratings
           for r in stream.daily_counts_result(spark, f"{scratch}/state", f"{scratch}/ck").collect()}
    assert got == brute_force_daily(UPLOADS)


def test_landing_resumes_without_repeats(spark, scratch):
    write_arrivals(spark, f"{scratch}/in", UPLOADS[:3])
    args = (spark, f"{scratch}/in", f"{scratch}/store", f"{scratch}/ck")
    stream.start_upload_landing(*args, max_files_per_trigger=1).awaitTermination()
    write_arrivals(spark, f"{scratch}/in", UPLOADS[3:])
    stream.start_upload_landing(*args, max_files_per_trigger=1).awaitTermination()
    stream.start_upload_landing(*args, max_files_per_trigger=1).awaitTermination()
    got = sorted((r.upload_id, r.line_no) for r in stream.landed_ratings(spark, f"{scratch}/store").collect())
    assert got == [(1, 2), (2, 2), (4, 2), (4, 3), (5, 2), (6, 2)]
    averages_out = f"{scratch}/avg"
    stream.start_movie_averages(spark, f"{scratch}/store", averages_out, f"{scratch}/ck2").awaitTermination()
    avg = {r.movieId: (r.num_ratings, r.avg_rating) for r in spark.read.parquet(averages_out).collect()}
    assert avg == {10: (2, 4.0), 11: (1, 3.0), 12: (2, 3.0), 13: (1, 2.0)}


def test_replayed_batch_changes_no_published_file(spark, scratch):
    rows = [(1, 2, "1", "10", "4.0", "5", None)]
    batch = spark.createDataFrame(rows, RATING_UPLOADS.schema)
    stream.land_batch(batch, 0, f"{scratch}/store")
    before = spark.read.parquet(f"{scratch}/store/accepted").inputFiles()
    stream.land_batch(batch, 0, f"{scratch}/store")
    assert spark.read.parquet(f"{scratch}/store/accepted").inputFiles() == before


def test_missing_state_of_an_earlier_batch_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        stream.daily_counts_batch(spark.createDataFrame([], RATING_UPLOADS.schema), 3, f"{scratch}/state")


def test_watermark_carries_over_ranges_of_upload_ids(spark):
    """Every upload sees the latest time of all before it, without one task reading all uploads."""
    uploads = [(1500 * i, [("1", "1", "4.0", str(DAY * (50 + i * 7 % 23)))]) for i in range(40)]
    accepted = spark.createDataFrame([(uid, int(rows[0][3])) for uid, rows in uploads], "upload_id long, timestamp long")
    none = spark.createDataFrame([], "_day bigint, num_ratings bigint")
    counts, _ = stream.daily_counts_step(accepted, none, None)
    assert {r["_day"]: r["num_ratings"] for r in counts.collect()} == brute_force_daily(uploads)
    assert "windowspecdefinition(upload_id" not in counts._jdf.queryExecution().optimizedPlan().toString()
