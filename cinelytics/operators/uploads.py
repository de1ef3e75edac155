"""Validation and acceptance of incoming upload files.

An upload (one incoming file) is accepted or rejected as a whole. Row checks
are column expressions; the per-upload verdict is a window over the upload's
rows (uploads are files, not hot keys), so one shuffle decides every upload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import strict_double, strict_long

RATING_FIELDS = ("userId", "movieId", "rating", "timestamp")
_INTEGER_FIELDS = ("userId", "movieId", "timestamp")


def rating_upload_rows(uploads: DataFrame) -> DataFrame:
    """Upload rows with each field cast strictly (``c_*``) next to its raw text."""
    cast = {f: strict_long(f) for f in _INTEGER_FIELDS}
    cast["rating"] = strict_double("rating")
    row_ok = F.lit(True)
    for f in RATING_FIELDS:
        row_ok = row_ok & cast[f].isNotNull()
    return uploads.select("upload_id", "line_no", "received_at", *RATING_FIELDS,
                          *[cast[f].alias(f"c_{f}") for f in RATING_FIELDS],
                          row_ok.alias("row_ok"))


def rating_upload_verdicts(uploads: DataFrame) -> DataFrame:
    """Checked rows plus ``upload_ok``: true when every row of the upload is valid."""
    rows = rating_upload_rows(uploads)
    per_upload = Window.partitionBy("upload_id")
    return rows.withColumn("upload_ok", F.min(F.col("row_ok").cast("int")).over(per_upload) == 1)


def accepted_rating_rows(uploads: DataFrame, keep_received_at: bool = False) -> DataFrame:
    """Rows of accepted uploads with their cast values (repeats of earlier uploads kept)."""
    return accepted_rows(rating_upload_verdicts(uploads), keep_received_at)


def accepted_rows(checked: DataFrame, keep_received_at: bool = False) -> DataFrame:
    """The accepted rows of ``rating_upload_verdicts``, with their cast values."""
    extra = ["received_at"] if keep_received_at else []
    return (checked.where("upload_ok")
            .select("upload_id", "line_no", *[F.col(f"c_{f}").alias(f) for f in RATING_FIELDS], *extra))


def rejected_rows(checked: DataFrame) -> DataFrame:
    """The raw rejected rows of ``rating_upload_verdicts`` with per-row validity, for the quarantine."""
    return (checked.where(~F.col("upload_ok"))
            .select("upload_id", "line_no", "received_at", *RATING_FIELDS, "row_ok"))


def rating_upload_rejects(uploads: DataFrame) -> DataFrame:
    rows = rating_upload_rows(uploads)
    nulls = sum((F.col(f).isNull().cast("int") for f in RATING_FIELDS), F.lit(0))
    bad_text = sum(((F.col(f).isNotNull() & F.col(f"c_{f}").isNull()).cast("int") for f in RATING_FIELDS),
                   F.lit(0))
    per = rows.groupBy("upload_id").agg(
        F.count_if(~F.col("row_ok")).alias("bad_rows"),
        F.min(F.when(~F.col("row_ok"), F.col("line_no"))).alias("first_bad_line"),
        F.sum(nulls).cast("bigint").alias("null_fields"),
        F.sum(bad_text).cast("bigint").alias("bad_text_fields"))
    return per.where(F.col("bad_rows") > 0)


def rating_field_cast_errors(uploads: DataFrame) -> DataFrame:
    rows = rating_upload_rows(uploads)
    per_field = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field_name"), F.col(f).alias("raw_value"),
                 (F.col(f).isNotNull() & F.col(f"c_{f}").isNull()).alias("bad"))
        for f in RATING_FIELDS]))
    return (rows.select("upload_id", "line_no", per_field.alias("e"))
            .where("e.bad").select("upload_id", "line_no", "e.field_name", "e.raw_value"))


def required_field_nulls(rating_uploads: DataFrame, movie_uploads: DataFrame) -> DataFrame:
    """NULL count of each required field of both upload tables; always seven rows."""
    def counts(df: DataFrame, table: str, fields: tuple[str, ...]) -> DataFrame:
        agg = df.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in fields])
        stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("column_name"), F.col(f).alias("null_rows"))
                                      for f in fields]))
        return agg.select(F.lit(table).alias("table_name"), stacked.alias("s")) \
            .select("table_name", "s.column_name", "s.null_rows")
    return counts(rating_uploads, "rating_uploads", RATING_FIELDS).unionByName(
        counts(movie_uploads, "movie_uploads", ("movieId", "title", "genres")))


def _encoded(c: str) -> F.Column:
    # 'v' + text for a value, 'n' for NULL, so NULL and '' and 'null' all differ.
    return F.coalesce(F.concat(F.lit("v"), F.col(c)), F.lit("n"))


def resent_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads whose content repeats an earlier upload's verbatim.

    Content is the list of raw field texts in line order. Each upload gets a
    128-bit order-aware fingerprint (sums of per-line hashes of position and
    fields) plus its line count; uploads sharing a fingerprint are paired with
    the smallest such upload id and the pair is then verified field by field.
    """
    pos = F.row_number().over(Window.partitionBy("upload_id").orderBy("line_no"))
    rows = uploads.select("upload_id", pos.alias("pos"), *[_encoded(f).alias(f) for f in RATING_FIELDS])
    h1 = F.xxhash64("pos", *RATING_FIELDS)
    h2 = F.xxhash64(F.lit("second"), "pos", *RATING_FIELDS)
    mask = F.lit(0xFFFFFFFF)
    sig = rows.groupBy("upload_id").agg(
        F.count("*").alias("n"),
        F.sum(h1.bitwiseAND(mask)).alias("a"), F.sum(F.shiftrightunsigned(h1, 32)).alias("b"),
        F.sum(h2.bitwiseAND(mask)).alias("c"), F.sum(F.shiftrightunsigned(h2, 32)).alias("d"))
    keys = ["n", "a", "b", "c", "d"]
    first = sig.groupBy(*keys).agg(F.min("upload_id").alias("original_upload_id"))
    pairs = (sig.join(first, keys).where(F.col("upload_id") > F.col("original_upload_id"))
             .select("upload_id", "original_upload_id", "n"))
    copy = rows.select(F.col("upload_id").alias("original_upload_id"), "pos",
                       *[F.col(f).alias(f"o_{f}") for f in RATING_FIELDS])
    matched = (rows.join(pairs, "upload_id").join(copy, ["original_upload_id", "pos"])
               .where(" AND ".join(f"{f} = o_{f}" for f in RATING_FIELDS)))
    verified = matched.groupBy("upload_id", "original_upload_id", "n").agg(F.count("*").alias("m"))
    return verified.where(F.col("m") == F.col("n")).select("upload_id", "original_upload_id")


# --- movie uploads ------------------------------------------------------------

def movie_upload_rows(movie_uploads: DataFrame, movies: DataFrame) -> DataFrame:
    """Movie upload rows with the id cast and every per-row fault flagged."""
    cast_id = strict_long("movieId")
    rows = movie_uploads.select("upload_id", "line_no", "received_at", "movieId", "title", "genres",
                                cast_id.alias("_id"))
    same_id = Window.partitionBy("upload_id", "_id")
    known = movies.select(F.col("movieId").alias("_id"), F.lit(True).alias("_in_movies"))
    return (rows.withColumn("bad_id", F.col("_id").isNull())
            .withColumn("missing_field", F.col("title").isNull() | F.col("genres").isNull())
            .withColumn("repeated_id", F.col("_id").isNotNull() & (F.count("*").over(same_id) > 1))
            .join(known, "_id", "left")
            .withColumn("in_movies", F.coalesce("_in_movies", F.lit(False))).drop("_in_movies"))


def movie_upload_status(rows: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """(upload_id, accepted): the outcome of taking uploads in ascending id order.

    An upload without row faults and without ids already in ``movies`` is a
    candidate; a candidate is accepted unless an earlier accepted upload took
    one of its ids. Rather than a sequential loop over uploads, each round
    settles every candidate whose earlier id-sharing candidates are all
    settled: per id it finds the smallest accepted and smallest unsettled
    upload, so no pairs of uploads are formed. The smallest unsettled upload
    is always settled, and real data needs only a few rounds.
    """
    per_upload = rows.groupBy("upload_id").agg(
        F.max(F.col("bad_id") | F.col("missing_field") | F.col("repeated_id") | F.col("in_movies"))
        .alias("_faulty"))
    members = (rows.join(per_upload.where(~F.col("_faulty")), "upload_id", "left_semi")
               .select("upload_id", "_id").distinct())
    status = per_upload.select("upload_id", F.when(F.col("_faulty"), F.lit("R")).otherwise(F.lit("U"))
                               .alias("status")).checkpoint()
    for _ in range(max_rounds):
        if status.where(F.col("status") == "U").limit(1).count() == 0:
            break
        m = members.join(status, "upload_id")
        per_id = m.groupBy("_id").agg(
            F.min(F.when(F.col("status") == "A", F.col("upload_id"))).alias("_acc"),
            F.min(F.when(F.col("status") == "U", F.col("upload_id"))).alias("_und"))
        decided = (m.where(F.col("status") == "U").join(per_id, "_id").groupBy("upload_id").agg(
            F.max(F.coalesce(F.col("_acc") < F.col("upload_id"), F.lit(False))).alias("_blocked"),
            F.min(F.col("_und") == F.col("upload_id")).alias("_first")))
        status = (status.join(decided, "upload_id", "left")
                  .select("upload_id", F.when(F.col("_blocked"), F.lit("R"))
                          .when(F.col("_first"), F.lit("A")).otherwise(F.col("status")).alias("status"))
                  .checkpoint())
    else:
        raise RuntimeError("movie upload acceptance did not settle")
    return status.select("upload_id", (F.col("status") == "A").alias("accepted"))


def accepted_movie_rows(rows: DataFrame, status: DataFrame) -> DataFrame:
    ok = status.where("accepted").select("upload_id")
    return (rows.join(ok, "upload_id", "left_semi")
            .select("upload_id", "line_no", F.col("_id").alias("movieId"), "title", "genres"))


def movie_upload_rejects(rows: DataFrame, status: DataFrame) -> DataFrame:
    accepted_ids = accepted_movie_rows(rows, status).select(F.col("movieId").alias("_id"),
                                                            F.col("upload_id").alias("_taker"))
    rejected = rows.join(status.where(~F.col("accepted")), "upload_id", "left_semi")
    flagged = rejected.join(accepted_ids, "_id", "left").withColumn(
        "taken", F.col("_id").isNotNull() & (F.col("in_movies")
                                             | F.coalesce(F.col("_taker") < F.col("upload_id"), F.lit(False))))
    return flagged.groupBy("upload_id").agg(
        F.count_if("bad_id").alias("bad_id_rows"), F.count_if("missing_field").alias("missing_field_rows"),
        F.count_if("repeated_id").alias("repeated_id_rows"), F.count_if("taken").alias("taken_id_rows"))


def duplicate_movie_keys(movies: DataFrame, movie_uploads: DataFrame) -> DataFrame:
    stored = movies.select("movieId", F.lit(1).alias("_m"), F.lit(0).alias("_u"))
    incoming = (movie_uploads.select(strict_long("movieId").alias("movieId"))
                .where(F.col("movieId").isNotNull()).select("movieId", F.lit(0).alias("_m"), F.lit(1).alias("_u")))
    per = stored.unionByName(incoming).groupBy("movieId").agg(
        F.count("*").alias("_n"), (F.max("_m") == 1).alias("in_movies"), F.sum("_u").cast("bigint").alias("upload_rows"))
    return per.where(F.col("_n") > 1).select("movieId", "in_movies", "upload_rows")


# Reference SQL (DuckDB), over views named after the tables.
def _sql_int(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({c}) AS BIGINT) END)")


def _sql_rating(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?') "
            f"OR regexp_full_match(lower(trim({c})), '[+-]?inf(inity)?') "
            f"THEN TRY_CAST(trim({c}) AS DOUBLE) END)")


_CHECKED_RATING_ROWS = f"""(SELECT upload_id, line_no, userId, movieId, rating, timestamp,
  {_sql_int('userId')} AS c_userId, {_sql_int('movieId')} AS c_movieId,
  {_sql_rating('rating')} AS c_rating, {_sql_int('timestamp')} AS c_timestamp FROM rating_uploads)"""

LOAD_RATING_UPLOADS_SQL = f"""
WITH c AS {_CHECKED_RATING_ROWS},
ok AS (SELECT upload_id FROM c GROUP BY upload_id
       HAVING bool_and(c_userId IS NOT NULL AND c_movieId IS NOT NULL AND c_rating IS NOT NULL
                       AND c_timestamp IS NOT NULL))
SELECT upload_id, line_no, c_userId AS userId, c_movieId AS movieId, c_rating AS rating,
       c_timestamp AS timestamp FROM c WHERE upload_id IN (SELECT upload_id FROM ok)
"""

RATING_UPLOAD_REJECTS_SQL = f"""
WITH c AS (SELECT *, (c_userId IS NOT NULL AND c_movieId IS NOT NULL AND c_rating IS NOT NULL
                      AND c_timestamp IS NOT NULL) AS row_ok FROM {_CHECKED_RATING_ROWS})
SELECT upload_id, COUNT(*) FILTER (WHERE NOT row_ok) AS bad_rows,
       MIN(line_no) FILTER (WHERE NOT row_ok) AS first_bad_line,
       CAST(SUM((userId IS NULL)::INT + (movieId IS NULL)::INT + (rating IS NULL)::INT
                + (timestamp IS NULL)::INT) AS BIGINT) AS null_fields,
       CAST(SUM((userId IS NOT NULL AND c_userId IS NULL)::INT + (movieId IS NOT NULL AND c_movieId IS NULL)::INT
                + (rating IS NOT NULL AND c_rating IS NULL)::INT
                + (timestamp IS NOT NULL AND c_timestamp IS NULL)::INT) AS BIGINT) AS bad_text_fields
FROM c GROUP BY upload_id HAVING COUNT(*) FILTER (WHERE NOT row_ok) > 0
"""

RATING_FIELD_CAST_ERRORS_SQL = f"""
WITH c AS {_CHECKED_RATING_ROWS}
SELECT upload_id, line_no, 'userId' AS field_name, userId AS raw_value FROM c WHERE userId IS NOT NULL AND c_userId IS NULL
UNION ALL SELECT upload_id, line_no, 'movieId', movieId FROM c WHERE movieId IS NOT NULL AND c_movieId IS NULL
UNION ALL SELECT upload_id, line_no, 'rating', rating FROM c WHERE rating IS NOT NULL AND c_rating IS NULL
UNION ALL SELECT upload_id, line_no, 'timestamp', timestamp FROM c WHERE timestamp IS NOT NULL AND c_timestamp IS NULL
"""

REQUIRED_FIELD_NULLS_SQL = """
SELECT 'rating_uploads' AS table_name, 'userId' AS column_name, COUNT(*) FILTER (WHERE userId IS NULL) AS null_rows FROM rating_uploads
UNION ALL SELECT 'rating_uploads', 'movieId', COUNT(*) FILTER (WHERE movieId IS NULL) FROM rating_uploads
UNION ALL SELECT 'rating_uploads', 'rating', COUNT(*) FILTER (WHERE rating IS NULL) FROM rating_uploads
UNION ALL SELECT 'rating_uploads', 'timestamp', COUNT(*) FILTER (WHERE timestamp IS NULL) FROM rating_uploads
UNION ALL SELECT 'movie_uploads', 'movieId', COUNT(*) FILTER (WHERE movieId IS NULL) FROM movie_uploads
UNION ALL SELECT 'movie_uploads', 'title', COUNT(*) FILTER (WHERE title IS NULL) FROM movie_uploads
UNION ALL SELECT 'movie_uploads', 'genres', COUNT(*) FILTER (WHERE genres IS NULL) FROM movie_uploads
"""

RESENT_UPLOADS_SQL = """
WITH content AS (
  SELECT upload_id, list([COALESCE('v' || userId, 'n'), COALESCE('v' || movieId, 'n'),
                          COALESCE('v' || rating, 'n'), COALESCE('v' || timestamp, 'n')] ORDER BY line_no) AS body
  FROM rating_uploads GROUP BY upload_id)
SELECT a.upload_id, MIN(b.upload_id) AS original_upload_id
FROM content a JOIN content b ON a.body = b.body AND b.upload_id < a.upload_id GROUP BY a.upload_id
"""

DUPLICATE_MOVIE_KEYS_SQL = f"""
WITH ids AS (SELECT movieId, 1 AS m, 0 AS u FROM movies
             UNION ALL SELECT {_sql_int('movieId')}, 0, 1 FROM movie_uploads WHERE {_sql_int('movieId')} IS NOT NULL)
SELECT movieId, MAX(m) = 1 AS in_movies, CAST(SUM(u) AS BIGINT) AS upload_rows FROM ids
GROUP BY movieId HAVING COUNT(*) > 1
"""


# --- arrival delays -------------------------------------------------------------

LATE_AFTER_SECONDS = 7 * 86400


def late_arrivals(uploads: DataFrame) -> DataFrame:
    """Per UTC arrival day: accepted rows, rows over a week late and the largest delay."""
    from ..functions.time import ntz_epoch_seconds
    rows = accepted_rating_rows(uploads, keep_received_at=True)
    delay = ntz_epoch_seconds("received_at") - F.col("timestamp")
    return (rows.select(F.col("received_at").cast("date").alias("arrival_day"), delay.alias("delay"))
            .groupBy("arrival_day").agg(F.count("*").alias("num_rows"),
                                        F.count_if(F.col("delay") > LATE_AFTER_SECONDS).alias("late_rows"),
                                        F.max("delay").alias("max_delay_s")))
