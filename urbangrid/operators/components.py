"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbangrid.operators.layout import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``) with its component's least node.

    Returns ``node, component``, each node once. Self-loops and repeated edges are
    allowed; an edge with a null end is ignored. Every pass hangs the neighbours of a
    node on the least of them, first the larger ones and then the smaller ones, so the
    number of passes grows with the logarithm of the longest chain. Only each node's
    minimum is gathered, never its list of neighbours.
    """
    loops = edges.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    links = materialize(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while state != (state := _fingerprint(links)):
        links = materialize(_hang_smaller(_hang_larger(links)))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(roots).union(loops).groupBy("node").agg(
        F.min("component").alias("component"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(
        F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(
        F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select("a", F.col("least").alias("b")).union(moved).distinct()
