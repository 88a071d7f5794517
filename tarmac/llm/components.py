"""Connected components of an edge table, in rounds of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import saved


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _least(edges: DataFrame) -> DataFrame:
    """Each node with the smallest node among itself and its neighbours."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node in
    ``edges``, a table of two BIGINT columns ``a`` and ``b``.

    Alternates two steps until nothing changes: every node's larger
    neighbours, then its smaller ones, are hung on the smallest node it knows.
    The number of rounds grows with the logarithm of the longest chain, and
    the table never grows.  Node ids are all that is shuffled; a node with
    very many neighbours is combined before the shuffle.  The smallest
    neighbours are written before they are joined back, so that Spark sees two
    plain tables and can split such a node's rows over tasks.  NULL ends and
    self-links are ignored.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .filter("a > b").distinct(), "edges")
    seen = None
    while (now := _checksum(edges)) != seen:
        seen = now
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(saved(_least(both), "least"), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = saved(large, "larger")
        low = saved(_least(large), "least")
        small = large.join(low, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(small.unionAll(low.select("a", F.col("low").alias("b"))).filter("a > b").distinct(), "edges")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
