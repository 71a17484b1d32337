"""Connected components of a table of links, as a union-find that runs in joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.shared import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every linked node that is not a root itself.

    ``links`` has ``a`` and ``b``.  In every round each node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows, until every
    tree is one level deep.  The number of rounds grows with the logarithm of the
    longest chain, and no node's neighbours are gathered in one place.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        up = written(up, "links")
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        edges = written(up.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(
            F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.*").where("a <> b").distinct(), "links")
        if edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() and not _has_two_roots(edges):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _has_two_roots(edges: DataFrame) -> bool:
    return not edges.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").isEmpty()
