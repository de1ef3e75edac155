"""Distinct active raters over any range of days, from one small mergeable summary per day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_date

# Base-2 logarithm of a summary's buckets: about 1.2% error, exact for a few hundred raters.
LOG_BUCKETS = 13
RANGES = (7, 30, 365)


def daily_summaries(ratings: DataFrame) -> DataFrame:
    """(day, raters): a distinct-count sketch of the users with a rating on each UTC day."""
    return ratings.groupBy(utc_date("timestamp").alias("day")).agg(F.hll_sketch_agg("userId", LOG_BUCKETS).alias("raters"))


def active_raters(summaries: DataFrame, ranges: tuple[int, ...] = RANGES) -> DataFrame:
    """For each summarised day, the estimated raters of the 7, 30, ... days that end with it.

    Merging a summary twice changes nothing, so two blocks whose length is a power of two
    cover any range. Each block merges two of half its length, which takes about log2 of
    the longest range steps instead of one merge per day of every range.
    """
    blocks, length, found = summaries, 1, []
    for days in sorted(ranges):
        while 2 * length <= days:
            starts = F.explode(F.array(F.col("day"), F.date_sub("day", length)))
            blocks = blocks.select(starts.alias("day"), "raters").groupBy("day").agg(F.hll_union_agg("raters").alias("raters"))
            length *= 2
        # The block that starts with the range, and the one that ends with it.
        ends = F.explode(F.array(F.date_add("day", days - 1), F.date_add("day", length - 1)))
        counted = blocks.select(ends.alias("day"), "raters").groupBy("day").agg(
            F.hll_sketch_estimate(F.hll_union_agg("raters")).alias(f"raters_{days}d"))
        found.append(counted)
    return reduce(lambda left, right: left.join(right, "day"), found, summaries.select("day"))
