"""Structured Streaming over incoming rating upload files.

Upload files land in a folder; the file source takes them in arrival
(modification-time) order. Each micro-batch holds whole uploads, so the
accept-or-reject verdict of an upload is computed inside the batch. Each batch is
written aside and then published once, by renaming its folder; a batch that runs
again after a stop finds it there and changes nothing, so streams that follow the
published files see every upload exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import SECONDS_PER_DAY, epoch_day
from ..operators.uploads import accepted_rating_rows, accepted_rows, rating_upload_verdicts, rejected_rows
from ..schemas import RATING_UPLOADS

WATERMARK_DELAY_SECONDS = 7 * SECONDS_PER_DAY
# Upload ids whose running maximum one task computes.
RANGE_UPLOADS = 4096


def upload_stream(spark: SparkSession, incoming_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RATING_UPLOADS.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(incoming_dir).select(*RATING_UPLOADS.columns)


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def land_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Write one micro-batch: accepted rows to ``accepted``, rejected uploads to ``quarantine``."""
    checked = rating_upload_verdicts(batch)
    publish_once(rejected_rows(checked), f"{store}/quarantine", batch_id)
    publish_once(accepted_rows(checked), f"{store}/accepted", batch_id)


def publish_once(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as the batch's folder below ``root``, unless the batch is there already."""
    jvm = df.sparkSession.sparkContext._jvm
    final, aside = (jvm.org.apache.hadoop.fs.Path(p) for p in (_batch_dir(root, batch_id), f"{root}/_{uuid.uuid4().hex}"))
    fs = final.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(final):
        return
    df.write.parquet(aside.toString())
    if not fs.rename(aside, final):
        raise OSError(f"could not publish {final.toString()}")


def start_upload_landing(spark: SparkSession, incoming_dir: str, store: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Incremental load: land accepted upload rows as they arrive."""
    writer = (upload_stream(spark, incoming_dir, max_files_per_trigger).writeStream
              .foreachBatch(lambda df, bid: land_batch(df, bid, store))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def landed_ratings(spark: SparkSession, store: str) -> DataFrame:
    """Every landed accepted row (upload_id, line_no and the four cast fields)."""
    return (spark.read.parquet(f"{store}/accepted")
            .select("upload_id", "line_no", "userId", "movieId", "rating", "timestamp"))


def start_movie_averages(spark: SparkSession, store: str, out_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Running per-movie count and mean over the landed accepted rows.

    The sums live in Spark's state store, checkpointed with the query, so a
    restart resumes from saved state; each batch rewrites the full result.
    """
    landed = (spark.readStream.schema("upload_id bigint, line_no bigint, userId bigint, movieId bigint, "
                                      "rating double, timestamp bigint, batch int")
              .parquet(f"{store}/accepted"))
    sums = landed.groupBy("movieId").agg(F.count("*").alias("num_ratings"), F.sum("rating").alias("_sum"))

    def publish(df: DataFrame, batch_id: int) -> None:
        (df.select("movieId", "num_ratings", (F.col("_sum") / F.col("num_ratings")).alias("avg_rating"))
         .write.mode("overwrite").parquet(out_dir))

    writer = (sums.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- daily counts under a watermark --------------------------------------------

def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def daily_counts_step(accepted: DataFrame, prior_counts: DataFrame, prior_max: int | None,
                      delay: int = WATERMARK_DELAY_SECONDS) -> tuple[DataFrame, DataFrame]:
    """Advance the daily counts by one batch of accepted rows (whole uploads, ascending ids).

    For each upload the watermark is the largest event time of all earlier
    accepted uploads minus ``delay``; a row is late when the end of its UTC day
    is at or before that watermark. Returns the new counts and a one-row
    frame with the new largest event time.
    """
    per_upload = (accepted.groupBy("upload_id").agg(F.max("timestamp").alias("_m"))
                  .withColumn("_range", F.expr(f"upload_id div {RANGE_UPLOADS}")))
    # Only one row per range of ids meets in a single task.
    ranges = per_upload.groupBy("_range").agg(F.max("_m").alias("_m"))
    before = ranges.select("_range", F.max("_m").over(_earlier(Window.orderBy("_range"))).alias("_before"))
    within = F.max("_m").over(_earlier(Window.partitionBy("_range").orderBy("upload_id")))
    seen = (per_upload.withColumn("_within", within).join(before, "_range")
            .select("upload_id", F.greatest("_within", "_before").alias("_seen")))
    if prior_max is not None:
        seen = seen.withColumn("_seen", F.greatest(F.coalesce("_seen", F.lit(prior_max)), F.lit(prior_max)))
    day = epoch_day("timestamp")
    day_end = (day + 1) * SECONDS_PER_DAY
    kept = (accepted.join(seen, "upload_id")
            .where(F.col("_seen").isNull() | (day_end > F.col("_seen") - delay)))
    fresh = kept.groupBy(day.alias("_day")).agg(F.count("*").alias("num_ratings"))
    counts = (prior_counts.unionByName(fresh).groupBy("_day")
              .agg(F.sum("num_ratings").cast("bigint").alias("num_ratings")))
    new_max = accepted.agg(F.max("timestamp").alias("_m"))
    if prior_max is not None:
        new_max = new_max.select(F.greatest(F.coalesce("_m", F.lit(prior_max)), F.lit(prior_max)).alias("_m"))
    return counts, new_max


def daily_counts_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """foreachBatch body: read the state of the previous batch, write the state of this one.

    Missing state of an earlier batch is an error: counts would silently start anew.
    """
    spark = batch.sparkSession
    if batch_id:
        prior_counts = spark.read.parquet(_batch_dir(f"{state_dir}/counts", batch_id - 1))
        prior_max = spark.read.parquet(_batch_dir(f"{state_dir}/max", batch_id - 1)).first()["_m"]
    else:
        prior_counts, prior_max = spark.createDataFrame([], "_day bigint, num_ratings bigint"), None
    accepted = accepted_rating_rows(batch)
    counts, new_max = daily_counts_step(accepted, prior_counts, prior_max)
    counts.write.mode("overwrite").parquet(_batch_dir(f"{state_dir}/counts", batch_id))
    new_max.write.mode("overwrite").parquet(_batch_dir(f"{state_dir}/max", batch_id))


def start_daily_counts(spark: SparkSession, incoming_dir: str, state_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    writer = (upload_stream(spark, incoming_dir, max_files_per_trigger).writeStream
              .foreachBatch(lambda df, bid: daily_counts_batch(df, bid, state_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_counts_result(spark: SparkSession, state_dir: str, checkpoint: str) -> DataFrame:
    """The daily counts as of the last completed batch of the query."""
    last = last_committed_batch(spark, checkpoint)
    if last is None:
        return spark.createDataFrame([], "day date, num_ratings bigint")
    counts = spark.read.parquet(_batch_dir(f"{state_dir}/counts", last))
    return counts.select(F.date_from_unix_date(F.col("_day").cast("int")).alias("day"), "num_ratings")


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """Highest batch id in the query checkpoint's commit log."""
    commits = _list_names(spark, f"{checkpoint}/commits")
    if commits is None:
        return None
    ids = [int(name) for name in commits if name.isdigit()]
    return max(ids) if ids else None


def _list_names(spark: SparkSession, folder: str) -> list[str] | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    return [s.getPath().getName() for s in fs.listStatus(path)]
