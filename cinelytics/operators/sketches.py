"""Approximate statistics and sampling in one pass over the ratings.

Each is a mergeable aggregate: tasks build partial sketches that are merged
after the shuffle, so a movie with a tenth of all rows is summarised by every
task that reads part of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of the sketch's buckets: about 1.3% error, exact for small sets.
DISTINCT_LOG_BUCKETS = 12
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_raters_per_movie(ratings: DataFrame, log_buckets: int = DISTINCT_LOG_BUCKETS) -> DataFrame:
    """Distinct raters per movie from one mergeable sketch each.

    The sketch lists its values while they are few, so thinly rated movies cost little and
    count exactly; it turns to HyperLogLog registers as it fills.
    """
    sketch = F.hll_sketch_agg("userId", log_buckets)
    return ratings.groupBy("movieId").agg(F.hll_sketch_estimate(sketch).alias("approx_users"))


def approx_rating_quantiles(ratings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return (ratings.groupBy("movieId").agg(F.count("*").alias("num_ratings"), q.alias("_q"))
            .select("movieId", "num_ratings", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def heavy_hitter_movies(ratings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Movies with at least ``min_share`` of all rows, with their row counts.

    Counts come from one partially aggregated pass (one small row per movie
    and task); the total is a scalar subquery, so no row-level data is
    joined or collected.
    """
    total = ratings.agg(F.count("*")).scalar()
    counts = ratings.groupBy("movieId").agg(F.count("*").alias("approx_count"))
    return counts.where(F.col("approx_count") >= F.lit(min_share) * total)


def stratified_sample(df: DataFrame, strata: str, fractions: float | dict, seed: int = 42) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    ``fractions`` is one probability for every stratum or a mapping from
    stratum value to probability (missing strata are not sampled). A row is
    kept by a hash of the seed, its values and its number among equal rows, so
    the sample is the same however the input is split.
    """
    if isinstance(fractions, dict):
        mapping = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))])
        p: Column = F.coalesce(mapping[F.col(strata)], F.lit(0.0))
    else:
        p = F.lit(float(fractions))
    copies = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    each = copies.withColumn("_copy", F.explode(F.expr("sequence(1, _copies)")))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_copy", *df.columns), 11) / F.lit(float(1 << 53))
    return each.where(chance < p).select(*df.columns)


def stratified_rating_sample(ratings: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return stratified_sample(ratings, "rating", fraction, seed).select("userId", "movieId", "rating", "timestamp")
