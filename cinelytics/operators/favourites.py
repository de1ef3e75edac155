"""Sets of movies that many users count among their favourites."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOP_RATING = 5.0
MIN_PERCENT = 2
MIN_MOVIES = 3


def favourite_sets(ratings: DataFrame, movies: DataFrame, min_percent: int = MIN_PERCENT, min_movies: int = MIN_MOVIES) -> DataFrame:
    """Every set of ``min_movies`` or more movies that at least ``min_percent`` % of users all rated 5.0.

    Users without any such rating don't count. Returns (movie_ids in ascending order, num_users,
    share). Movies below the limit can't be in a set and are left out before a user's favourites are
    gathered, so these lists stay short however much a user rates.
    """
    liked = (ratings.where(F.col("rating") == TOP_RATING).select("userId", "movieId")
             .join(movies.select("movieId"), "movieId", "left_semi").distinct().checkpoint())
    users = liked.select("userId").distinct().count()
    common = liked.groupBy("movieId").count().where(F.col("count") * 100 >= min_percent * users)
    baskets = liked.join(common, "movieId", "left_semi").groupBy("userId").agg(F.collect_list("movieId").alias("items")).checkpoint()
    # The model takes a rounded share of the lists, so it is set a little lower and the exact limit applied after.
    share = min_percent / 100 * users / max(1, baskets.count())
    found = FPGrowth(minSupport=min(1.0, share) * (1 - 1e-9)).fit(baskets).freqItemsets
    return (found.where((F.size("items") >= min_movies) & (F.col("freq") * 100 >= min_percent * users))
            .select(F.sort_array("items").alias("movie_ids"), F.col("freq").alias("num_users"), (F.col("freq") / users).alias("share")))
