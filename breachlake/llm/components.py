"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlake.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """One row (node, root) for each node of ``links`` (a, b); the root is the component's smallest node.

    In turns, every node hangs its larger and then its smaller neighbours onto the smallest node that it
    knows, until nothing moves. Minima are aggregated before the shuffle, so a node with very many links
    is no burden to one task. Loops, repeated links and nulls do no harm.
    """
    edges = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        edges = staged(_hang_smaller(_hang_larger(edges)))
        now = edges.agg(F.count("*"), F.sum(F.col("b").cast("decimal(20,0)")), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == seen or not now[0]:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least).distinct()
