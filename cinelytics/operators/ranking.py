"""Top-k per group and global numbering that hold up under skewed groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under a total ``order``.

    The order must break every tie (end it with a unique column). Spark limits each
    group to its first ``k`` rows in every task before the shuffle, so a group holding
    most of the rows sends only ``k`` per task to its final ranking.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)


def global_row_number(df: DataFrame, order: list[Column], col: str = "row_number",
                      num_partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n under a total ``order`` without a single-task window.

    Rows are range-partitioned and sorted, each partition counts its rows, and
    a partition's offset is the sum of the counts before it (one small row per
    partition). The numbered rows are checkpointed so that the two passes see
    the same partitioning.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    from ..session import work_root
    work_root(spark)
    ranged = ranged.checkpoint(eager=True)
    offsets = (ranged.groupBy("_pid").agg(F.count("*").alias("_cnt"), F.min("_mid").alias("_first"))
               .withColumn("_offset", F.sum("_cnt").over(Window.orderBy("_pid")
                                                         .rowsBetween(Window.unboundedPreceding, -1)))
               .select("_pid", "_first", F.coalesce("_offset", F.lit(0)).alias("_offset")))
    numbered = ranged.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(col, F.col("_offset") + F.col("_mid") - F.col("_first") + 1) \
        .drop("_pid", "_mid", "_first", "_offset")


def number_within_groups(df: DataFrame, group: str, order: list[Column], col: str,
                         size_col: str | None = None) -> DataFrame:
    """Number the rows of each group from 1 under a total ``order``, however large the group.

    All rows are numbered in one distributed pass, and each group's first number is taken
    off again. ``size_col``, if named, gets the group's number of rows.
    """
    numbered = global_row_number(df, [F.asc(group), *order], "_row")
    groups = numbered.groupBy(group).agg(F.min("_row").alias("_start"), F.count("*").alias("_size"))
    placed = numbered.join(groups.hint("rebalance"), group)
    sizes = [F.col("_size").alias(size_col)] if size_col else []
    return placed.select(*df.columns, (F.col("_row") - F.col("_start") + 1).alias(col), *sizes)
