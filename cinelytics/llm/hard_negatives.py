"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are inner products of whole numbers. Anchors are taken in blocks of bounded size;
every task multiplies a block with its own candidates, tile by tile, by Strassen's
recursion. Of each tile only the best rows stay, in heaps that merge across tiles and
tasks. A first pass finds the positives, a second one the negatives in the window of
scores that each positive allows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import top_k_per_group
from ..session import new_run_dir
from .common import in_blocks, stored, vector_matrix

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative scores at least and at most these hundredths of its positive.
WINDOW = (30, 90)
ANCHOR_BLOCK = 16_384
TILE_ANCHORS, TILE_ROWS = 512, 2048
# Sides up to this length are multiplied directly.
STRASSEN_LEAF = 32
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _leaf_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of whole numbers; in floating point only while no sum can lose a digit."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = STRASSEN_LEAF) -> np.ndarray:
    """The matrix product of 64-bit integers with seven half-size products in place of eight.

    Odd sides are filled up with zeros. Sums wrap around at 64 bits, which cancels out:
    the result is exact if its own numbers fit.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= leaf:
        return _leaf_product(a, b)
    if rows % 2 or inner % 2 or columns % 2:
        a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
        b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
        return strassen(a, b, leaf)[:rows, :columns]
    (a11, a12), (a21, a22) = (np.split(half, 2, axis=1) for half in np.split(a, 2))
    (b11, b12), (b21, b22) = (np.split(half, 2, axis=1) for half in np.split(b, 2))
    m1 = strassen(a11 + a22, b11 + b22, leaf)
    m2 = strassen(a21 + a22, b11, leaf)
    m3 = strassen(a11, b12 - b22, leaf)
    m4 = strassen(a22, b21 - b11, leaf)
    m5 = strassen(a11 + a12, b22, leaf)
    m6 = strassen(a21 - a11, b11 + b12, leaf)
    m7 = strassen(a12 - a22, b21 + b22, leaf)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])


class Heaps:
    """The ``size`` best (score, id) of each owner: higher scores first, ties by smaller id."""

    def __init__(self, owners: int, size: int):
        self.size = size
        self.owner, self.score, self.id = (np.empty(0, dtype=np.int64) for _ in range(3))
        # What a row must reach to enter an owner's heap.
        self.floor = np.full(owners, np.iinfo(np.int64).min)

    def merge(self, owner: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        """Take in more rows, such as those of another heap."""
        owner, score, row_id = (np.concatenate(both) for both in
                                ((self.owner, owner), (self.score, score), (self.id, row_id)))
        order = np.lexsort((row_id, ~score, owner))
        owner = owner[order]
        first = np.searchsorted(owner, owner)
        kept = np.arange(len(owner)) - first < self.size
        self.owner, self.score, self.id = owner[kept], score[order][kept], row_id[order][kept]
        last = np.flatnonzero(np.arange(len(owner)) - first == self.size - 1)
        self.floor[owner[last]] = score[order][last]

    def take(self, owner: np.ndarray, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        """Take in the cells of a tile where ``fits``; ``owner`` names its rows and ``ids`` its columns."""
        fits = fits & (scores >= self.floor[owner][:, None])
        crowded = np.flatnonzero(fits.sum(axis=1) > 4 * self.size)
        if len(crowded):
            own = np.where(fits[crowded], scores[crowded], np.iinfo(np.int64).min)
            least = np.partition(own, -self.size, axis=1)[:, -self.size]
            fits[crowded] &= own >= least[:, None]
        row, column = np.nonzero(fits)
        if len(row):
            self.merge(owner[row], scores[row, column], ids[column])


class Anchors(NamedTuple):
    """A block of anchors with, in the second pass, the score window of each positive."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    width = max(anchors.shape[1], rows.shape[1])
    wide = [np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (anchors, rows)]
    return strassen(wide[0], np.ascontiguousarray(wide[1].T))


def _positives(heaps: Heaps, anchors: Anchors, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
    """Rows of an anchor's label other than itself."""
    for label in np.intersect1d(labels, anchors.labels):
        own, same = np.flatnonzero(anchors.labels == label), np.flatnonzero(labels == label)
        for at in range(0, len(own), TILE_ANCHORS):
            part = own[at:at + TILE_ANCHORS]
            heaps.take(part, _scores(anchors.vectors[part], vectors[same]), anchors.ids[part][:, None] != ids[same], ids[same])


def _negatives(heaps: Heaps, anchors: Anchors, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
    """Rows of other labels within the window of each positive; ``anchors.anchor`` is in order."""
    for at in range(0, len(anchors.ids), TILE_ANCHORS):
        part = np.arange(at, min(at + TILE_ANCHORS, len(anchors.ids)))
        scores = _scores(anchors.vectors[part], vectors)
        other = anchors.labels[part][:, None] != labels
        first, last = np.searchsorted(anchors.anchor, (part[0], part[-1] + 1))
        # Positives of one anchor one after another, so that each tile row has one window at a time.
        turn = np.arange(first, last) - np.searchsorted(anchors.anchor, anchors.anchor[first:last])
        for n in range(turn.max(initial=-1) + 1):
            owner = first + np.flatnonzero(turn == n)
            row = anchors.anchor[owner] - at
            own = scores[row]
            inside = (own >= anchors.low[owner][:, None]) & (own <= anchors.high[owner][:, None]) & other[row]
            heaps.take(owner, own, inside, ids)


def _searched(rows: DataFrame, anchors: Anchors, owners: int, size: int, tile: Callable) -> DataFrame:
    """(owner, score, id): the merged heaps of one pass over all rows."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(owners, size)
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_ROWS):
                part = batch.slice(at, TILE_ROWS)
                tile(heaps, shared.value, part["vec_id"].to_numpy(), part["label"].to_numpy(), vector_matrix(part["vector"]))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (heaps.owner, heaps.score, heaps.id)],
                                         names=["owner", "score", "id"])

    found = rows.mapInArrow(search, "owner long, score long, id long")
    return top_k_per_group(found, ["owner"], [F.desc("score"), F.asc("id")], size)


def labelled_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector) with each component as floor(scale * x).

    Rows without an id or a label, and vectors that are null or hold a null, NaN or infinite
    component, are left out. Extra columns are left out too.
    """
    whole = ("vec_id is not null and label is not null and embedding is not null and "
             "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    return embeddings.where(whole).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("vector"))


def mine_hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        window: tuple[int, int] = WINDOW, anchor_block: int = ANCHOR_BLOCK) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both inputs have (vec_id, label, vector) with whole numbers and no nulls, as ``labelled_vectors``
    gives them; scores must stay below 2**56. An anchor's positives are its best ``positives``
    other rows of the same label. Each gets the best ``negatives`` rows of other labels with
    ``window[0] * positive_score <= 100 * negative_score <= window[1] * positive_score``, so a positive
    with a score below zero has none. Ties go to the smaller id. Rows that repeat an id count
    one by one; an anchor's positives never carry its own id. Empty tables give no rows.
    """
    spark = rows.sparkSession
    # Rows of one label lie together, so that few labels meet in a tile of the first pass.
    rows = stored(rows.select("vec_id", "label", "vector").sortWithinPartitions("label"), "labelled_vectors")
    results = f"{new_run_dir(spark, 'hard_negatives')}/found"
    spark.createDataFrame([], FOUND).write.parquet(results)
    for block in in_blocks(anchors.select("vec_id", "label", "vector"), anchor_block, "anchors"):
        table = block.toArrow().combine_chunks()
        ids, labels = (table[c].to_numpy() for c in ("vec_id", "label"))
        none = np.empty(0, dtype=np.int64)
        own = Anchors(ids, labels, vector_matrix(table["vector"].combine_chunks()), none, none, none)
        best = _searched(rows, own, len(ids), positives, _positives).toPandas().sort_values(["owner", "rank"])
        anchor, score = best["owner"].to_numpy(dtype=np.int64), best["score"].to_numpy(dtype=np.int64)
        own = own._replace(anchor=anchor, low=-(-window[0] * score // 100), high=window[1] * score // 100)
        pairs = spark.createDataFrame(
            [(n, int(ids[a]), int(p), int(s)) for n, (a, p, s) in enumerate(zip(anchor, best["id"], score))],
            "owner long, anchor_id long, positive_id long, positive_score long")
        # At most ``positives`` rows for each anchor of the block.
        found = _searched(rows, own, len(anchor), negatives, _negatives).join(F.broadcast(pairs), "owner")
        found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                     "positive_score", F.col("score").alias("negative_score")).write.mode("append").parquet(results)
    return spark.read.schema(FOUND).parquet(results)
