"""Days on which a movie's ratings shift to a new level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import epoch_day

# What one more period must save in squared differences, and costs that count as equal.
PERIOD_COST = 5.0
TOLERANCE = 1e-6


def best_periods(count: np.ndarray, total: np.ndarray, squares: np.ndarray, period_cost: float = PERIOD_COST) -> list[int]:
    """Indexes of the days on which the cheapest split's periods begin.

    The days of one movie, in order, have a number of ratings, their sum and the sum of their
    squares. A split costs the squared differences from each period's mean, and
    ``period_cost`` per period. Of equally cheap splits the one with the fewest periods
    wins, then the one whose first differing period begins earlier.
    """
    days = len(count)
    n, s, q = (np.concatenate([[0.0], np.cumsum(x)]) for x in (count, total, squares))
    cost, periods, following = np.zeros(days + 1), np.zeros(days + 1, dtype=np.int64), np.zeros(days + 1, dtype=np.int64)
    # Ends that can still be best. Where stopping at ``begin`` as well is cheaper by more than
    # a period's cost, it is so for every earlier begin, and that end is dropped for good.
    ends = np.empty(0, dtype=np.int64)
    for begin in range(days - 1, -1, -1):
        ends = np.concatenate([[begin + 1], ends])
        spread = (q[ends] - q[begin]) - (s[ends] - s[begin]) ** 2 / (n[ends] - n[begin])
        without = np.maximum(spread, 0) + cost[ends]
        near = np.flatnonzero(without <= without.min() + TOLERANCE)
        chosen = near[np.argmin(periods[ends[near]])]
        cost[begin], periods[begin], following[begin] = without[chosen] + period_cost, periods[ends[chosen]] + 1, ends[chosen]
        ends = ends[without <= cost[begin] + 2 * TOLERANCE]
    begins, at = [], 0
    while at < days:
        begins.append(at)
        at = following[at]
    return begins


def movie_rating_shifts(ratings: DataFrame) -> DataFrame:
    """(movieId, first_day, last_day, num_ratings, avg_rating, shift), one row per period of a movie.

    Ratings off the half-star scale are left out. Ratings are summed per day first, so a
    task holds a row per rated day of a movie, never its ratings.
    """
    stars = F.col("rating") * 2
    daily = (ratings.where((stars == F.floor(stars)) & stars.between(1, 10))
             .groupBy("movieId", epoch_day("timestamp").alias("day"))
             .agg(F.count("*").alias("n"), F.sum("rating").alias("total"), F.sum(F.col("rating") ** 2).alias("squares")))

    columns = ("day", "n", "total", "squares")
    movies = daily.groupBy("movieId").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("days"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            day, count, total, squares = (batch[c].flatten().to_numpy() for c in columns)
            ends = np.cumsum(batch["day"].value_lengths().to_numpy())
            firsts = np.concatenate([[0], ends[:-1]])
            periods = [best_periods(count[a:b], total[a:b], squares[a:b]) for a, b in zip(firsts, ends)]
            movie = np.repeat(np.arange(len(periods)), [len(p) for p in periods])
            # The movies' days follow each other without a gap, so a period ends where the next one begins.
            begins = firsts[movie] + np.concatenate(periods).astype(np.int64)
            num_ratings = np.add.reduceat(count, begins)
            mean = np.add.reduceat(total, begins) / num_ratings
            yield pa.RecordBatch.from_pydict({
                "movieId": batch["movieId"].take(pa.array(movie)), "first": day[begins], "last": day[np.append(begins[1:], len(day)) - 1],
                "num_ratings": num_ratings, "avg_rating": mean,
                "shift": pa.array(np.diff(mean, prepend=0), mask=np.diff(movie, prepend=-1) > 0)})

    found = movies.select("movieId", *[F.col(f"days.{c}").alias(c) for c in columns]).mapInArrow(
        split, "movieId long, first long, last long, num_ratings long, avg_rating double, shift double")
    return found.select("movieId", *[F.date_from_unix_date(F.col(c).cast("int")).alias(f"{c}_day") for c in ("first", "last")],
                        "num_ratings", "avg_rating", "shift")
