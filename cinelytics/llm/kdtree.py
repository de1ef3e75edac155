"""Exact top-k search by inner product with one KD-tree per shard of the vectors."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import top_k_per_group
from ..session import new_run_dir
from ..sources.tables import read_table
from .common import in_blocks, stored, vector_matrix

LEAF_SIZE = 256
SHARD_ROWS = 16_384
QUERY_BLOCK = 16_384
SCALE = 256
TOP = 5
QUERY_STEP = 50
FOUND = "query_id long, rank int, vec_id long, score long"


class KDTree:
    """Median splits along the widest side; every node keeps the tight box of its points."""

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        self.low, self.high, self.children, self.span = [], [], [], []
        order = np.arange(len(points))
        self._grow(points, order, 0, len(points))
        # The points of a leaf lie side by side.
        self.points, self.ids = points[order], ids[order]
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _grow(self, points: np.ndarray, order: np.ndarray, start: int, stop: int) -> int:
        node, rows = len(self.low), order[start:stop]
        inside = points[rows]
        self.low.append(inside.min(axis=0))
        self.high.append(inside.max(axis=0))
        self.children.append(None)
        self.span.append(slice(start, stop))
        if len(rows) > LEAF_SIZE:
            half = len(rows) // 2
            side = int(np.argmax(self.high[node] - self.low[node]))
            order[start:stop] = rows[np.argpartition(inside[:, side], half)]
            self.children[node] = (self._grow(points, order, start, start + half),
                                   self._grow(points, order, start + half, stop))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product that each query could reach in each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, own_id: int, bounds: np.ndarray, best: list[tuple], k: int) -> list[tuple]:
        """``best``, up to k pairs (-score, id) in order, after this tree's points had their chance.

        Boxes are opened best first, until none can reach the kth score so far.
        """
        queue = [(-bounds[0], 0)]
        while queue:
            reach, node = heapq.heappop(queue)
            if len(best) == k and reach > best[-1][0]:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-bounds[child], child))
                continue
            ids, scores = self.ids[self.span[node]], self.points[self.span[node]] @ query
            fits = ids != own_id
            if len(best) == k:
                fits &= scores >= -best[-1][0]
            if fits.any():
                best = heapq.nsmallest(k, best + list(zip((-scores[fits]).tolist(), ids[fits].tolist())))
        return best


def _exact(points: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as doubles while every inner product stays exact, else as Python integers."""
    queries = np.pad(queries, ((0, 0), (0, points.shape[1] - queries.shape[1])))
    largest = [int(np.abs(side).max(initial=0)) for side in (points, queries)]
    kind = np.float64 if largest[0] * largest[1] * points.shape[1] < 2**53 else object
    return points.astype(kind), queries.astype(kind)


def _searched(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, shard_rows: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of one block of queries against all vectors."""
    shared = vectors.sparkSession.sparkContext.broadcast((ids, queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = shared.value
        best: list[list[tuple]] = [[] for _ in ids]
        for batch in batches:
            for at in range(0, batch.num_rows, shard_rows):
                shard = batch.slice(at, shard_rows)
                points, asked = _exact(vector_matrix(shard["vector"], queries.shape[1]), queries)
                tree = KDTree(points, shard["vec_id"].to_numpy())
                for n, bounds in enumerate(tree.bounds(asked)):
                    best[n] = tree.search(asked[n], ids[n], bounds, best[n], k)
        found = [(int(query_id), vec_id, -int(minus)) for query_id, own in zip(ids, best) for minus, vec_id in own]
        columns = zip(*found) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    found = vectors.mapInArrow(search, "query_id long, vec_id long, score long")
    return top_k_per_group(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)


def top_k_inner_product(queries: DataFrame, vectors: DataFrame, k: int, shard_rows: int = SHARD_ROWS,
                        query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` vectors with the largest integer inner product for every query.

    ``queries`` has (query_id, vector) and ``vectors`` (vec_id, vector), whole numbers in
    arrays without nulls; shorter ones count as filled up with zeros. A vector with the query's
    own id is no candidate; ties go to the smaller id. Returns (query_id, rank, vec_id, score),
    fewer than ``k`` rows where fewer candidates exist. Other columns of the inputs are left out.
    A query id that repeats is asked once, with its smallest vector. Rows of ``vectors`` that
    repeat an id are candidates one by one, so such an id can take several ranks.

    Queries are broadcast in blocks of about ``query_block``. Each task reads its part of the
    vectors once per block, builds a tree for every ``shard_rows`` of them or fewer, and takes each
    query's kth score from tree to tree, so vectors are never copied or shuffled.
    """
    spark = vectors.sparkSession
    vectors = stored(vectors.select("vec_id", "vector"), "search_vectors")
    results = f"{new_run_dir(spark, 'top_k')}/found"
    spark.createDataFrame([], FOUND).write.parquet(results)
    asked = queries.groupBy("query_id").agg(F.min("vector").alias("vector"))
    for block in in_blocks(asked, query_block, "queries"):
        table = block.toArrow().combine_chunks()
        found = _searched(vectors, table["query_id"].to_numpy(), vector_matrix(table["vector"].combine_chunks()), k, shard_rows)
        found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score").write.mode("append").parquet(results)
    return spark.read.schema(FOUND).parquet(results)


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) with each component as floor(scale * x); vectors that are null, or hold a null, NaN or
    infinite component, and rows without an id are left out."""
    finite = ("embedding is not null and vec_id is not null and "
              "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    return embeddings.where(finite).select("vec_id", scaled.alias("vector"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches, by integer inner product, of every fiftieth embedding."""
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"))
    queries = vectors.where(F.col("vec_id") % QUERY_STEP == 0).withColumnRenamed("vec_id", "query_id")
    return top_k_inner_product(queries, vectors, TOP)
