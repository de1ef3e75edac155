"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once under the shared checkpoint folder and return it as read back.

    Later steps start from the written files, so a lost executor repeats none of
    the work before them.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> Column:
    """A 64-bit hash that identifies a row by its content; never null.

    Rows that agree in all ``columns`` share the key and so share every decision
    taken by it, which stays right when ids are null or repeated.
    """
    return F.xxhash64(*[F.col(c) for c in columns])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def in_blocks(df: DataFrame, rows: int, name: str) -> Iterator[DataFrame]:
    """The rows of ``df`` in blocks of about ``rows``, each small enough to broadcast.

    Rows are dealt evenly and stored, so that no block depends on what the rows hold.
    """
    blocks = max(1, -(-df.count() // rows))
    block = free_name(df, "block")
    dealt = stored(df.repartition(blocks).withColumn(block, F.spark_partition_id()), name)
    for row in dealt.select(block).distinct().orderBy(block).collect():
        yield dealt.where(F.col(block) == row[0]).drop(block)


def vector_matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """One row per vector of whole numbers, at least ``width`` wide; shorter ones are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lengths), max(width, max(lengths, default=0))), dtype=np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix
