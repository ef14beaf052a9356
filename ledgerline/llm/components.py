"""Connected components of a link table, computed as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import stored


def _pairs(rows: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Those pairs of columns as rows ``a`` and ``b``, in one pass over the rows."""
    return rows.select(F.inline(F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs))))


def _towards_smallest(pairs: DataFrame) -> DataFrame:
    """Link every ``b`` of a pair to the smallest node that its ``a`` touches."""
    smallest = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return pairs.join(smallest, "a")


def _all_hang_on_one(edges: DataFrame) -> bool:
    """Whether each node has either one edge, to a smaller node, or only edges to larger ones."""
    sides = _pairs(edges, ("a", "b"), ("b", "a")).groupBy("a").agg(F.count_if(F.expr("b < a")).alias("smaller"), F.count("*").alias("all"))
    return not sides.where("smaller > 0 AND all > 1").count()


def edges_to_smallest(spark: SparkSession, links: DataFrame) -> DataFrame:
    """One edge from every linked node ``a`` to the smallest node ``b`` that it can reach, if that is another.

    ``links`` has columns ``a`` and ``b`` and is read several times. Earlier edges may
    stand in it for the links that they came from, so that new links are added cheaply.
    Each round hangs nodes onto the smallest neighbour of their neighbours, then
    onto the smallest of their smaller neighbours, until all hang onto one; the
    number of rounds grows with the logarithm of the longest chain. Rounds are
    written to the shared folder, and nothing but a count reaches the driver.
    """
    edges = links.where("a <> b")
    while True:
        large = _towards_smallest(_pairs(edges, ("a", "b"), ("b", "a"))).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _pairs(_towards_smallest(large), ("a", "least"), ("b", "least"))
        edges = stored(spark, small.where("a <> b").distinct(), "components")
        if _all_hang_on_one(edges):
            return edges


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node.

    ``links`` has columns ``a`` and ``b``. Returns ``node`` and ``component``.
    """
    edges = edges_to_smallest(spark, links)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
