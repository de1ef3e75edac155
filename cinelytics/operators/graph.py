"""Graph analytics on the bipartite user-movie rating graph.

Both algorithms iterate DataFrame joins of the edge list with a per-node
table. Lineage is cut with reliable checkpoints in the
session's checkpoint directory, so a lost executor never replays the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_root
from .components import component_roots

DAMPING = 0.85
# Neighbours in one list, about; a node with more has several.
LIST_LENGTH = 10_000


def rating_edges(ratings: DataFrame) -> DataFrame:
    """(userId, movieId): one undirected edge per rated pair, repeats removed."""
    return ratings.select("userId", "movieId").distinct()


def _neighbours(edges: DataFrame, node: str, other: str) -> DataFrame:
    """(node, degree, others): the neighbours of every node, in several lists if there are very many."""
    degree = edges.groupBy(node).agg(F.count("*").alias("degree"))
    part = F.pmod(F.xxhash64(other), F.ceil(F.col("degree") / LIST_LENGTH))
    return (edges.join(degree.hint("rebalance"), node).groupBy(node, "degree", part.alias("part"))
            .agg(F.collect_list(other).alias("others")).drop("part").checkpoint())


def pagerank(ratings: DataFrame, damping: float = DAMPING, tol: float = 1e-8, max_iter: int = 1000) -> DataFrame:
    """PageRank with uniform teleport over users and movies together.

    rank(v) = (1-d)/N + d * sum over neighbours w of rank(w)/degree(w). Every
    node has an edge, so no mass dangles and ranks sum to 1. Users' ranks follow
    from movies' alone and the other way round, so each iteration passes ranks
    to the movies and back, over stored lists of neighbours. What all users and
    all movies have together follows from their numbers; the start shares it out
    by degree, so only differences within each side are left to settle. The
    loop stops when no user's rank changes by more than ``tol``, relatively.
    """
    work_root(ratings.sparkSession)
    edges = rating_edges(ratings).checkpoint()
    of_user, of_movie = _neighbours(edges, "userId", "movieId"), _neighbours(edges, "movieId", "userId")
    degrees = of_user.select("userId", "degree").distinct()
    users, links = degrees.agg(F.count("*"), F.sum("degree")).first()
    if not users:
        return edges.select(F.lit("user").alias("node_type"), F.col("userId").alias("node_id"), F.lit(0.0).alias("rank"))
    movies = of_movie.select("movieId").distinct().count()
    teleport = (1.0 - damping) / (users + movies)
    on_movies = teleport * (movies + damping * users) / (1.0 - damping ** 2)

    def passed(lists: DataFrame, ranks: DataFrame, node: str, other: str) -> DataFrame:
        """(other, rank) from the ranks of the nodes on the other side."""
        return (lists.join(ranks.hint("rebalance"), node)
                .select(F.explode("others").alias(other), (F.col("rank") / F.col("degree")).alias("x"))
                .groupBy(other).agg((F.lit(teleport) + F.lit(damping) * F.sum("x")).alias("rank")))

    rank = degrees.select("userId", (F.lit(teleport) + F.lit(damping * on_movies / links) * F.col("degree")).alias("rank")).checkpoint()
    for _ in range(max_iter):
        before, movie_rank = rank, passed(of_user, rank, "userId", "movieId")
        rank = passed(of_movie, movie_rank, "movieId", "userId").checkpoint()
        change = (rank.join(before.withColumnRenamed("rank", "old"), "userId")
                  .agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0])
        if change < tol:
            break
    else:
        raise RuntimeError(f"ranks did not settle in {max_iter} iterations")
    return (rank.select(F.lit("user").alias("node_type"), F.col("userId").alias("node_id"), "rank")
            .unionByName(passed(of_user, rank, "userId", "movieId")
                         .select(F.lit("movie").alias("node_type"), F.col("movieId").alias("node_id"), "rank")))


def connected_components(ratings: DataFrame) -> DataFrame:
    """Components labelled by their smallest movieId, with their sizes.

    Each user links the movies they rated to the smallest of them; the components
    of these links are those of the whole graph.
    """
    work_root(ratings.sparkSession)
    edges = rating_edges(ratings).checkpoint()
    users = edges.groupBy("userId").agg(F.min("movieId").alias("first")).checkpoint()
    roots = component_roots(edges.join(users, "userId").select("movieId", "first"))
    movies = (edges.select("movieId").distinct().join(roots.withColumnRenamed("node", "movieId"), "movieId", "left")
              .select("movieId", F.coalesce("root", "movieId").alias("label")))
    named = users.join(movies.withColumnRenamed("movieId", "first").hint("rebalance"), "first")
    nodes = (named.select(F.lit("user").alias("node_type"), F.col("userId").alias("node_id"), "label")
             .unionByName(movies.select(F.lit("movie").alias("node_type"), F.col("movieId").alias("node_id"), "label")))
    sizes = nodes.groupBy("label").agg(F.count("*").alias("component_size")).hint("rebalance")
    return nodes.join(sizes, "label").select("node_type", "node_id", F.col("label").alias("component"),
                                             "component_size")
