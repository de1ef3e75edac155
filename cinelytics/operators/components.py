"""Connected components of any graph given as pairs of ids, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_root


def _lowest(edges: DataFrame) -> DataFrame:
    """(node, low): the smallest neighbour of every node.

    The rebalance lets adaptive execution split the join of a hot node's edges with
    this table, which it can't do while the table keeps its grouping's partitions.
    """
    return edges.groupBy("node").agg(F.min("other").alias("low")).hint("rebalance")


def component_roots(pairs: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(node, root) for every node of ``pairs`` (two id columns), root being its component's smallest node.

    Each round hangs all larger neighbours of a node on its smallest one, then all
    smaller neighbours; trees flatten to stars in about log^2 of the nodes, whatever the
    graph's diameter. Pairs of equal ids and pairs with a null name no edge.
    """
    work_root(pairs.sparkSession)
    a, b = (F.col(c) for c in pairs.columns)
    edges = pairs.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where(
        a.isNotNull() & b.isNotNull()).where("node <> other").distinct().checkpoint()
    before = None
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        low = _lowest(both).select("node", F.least("node", "low").alias("low"))
        larger = both.where("other > node").join(low, "node").select(
            F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        low = _lowest(larger)
        smaller = larger.join(low, "node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        edges = (smaller.where("node <> other").unionByName(low.withColumnRenamed("low", "other"))
                 .distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
    return edges.withColumnRenamed("other", "root").unionByName(roots)
