"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotepanel.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (columns ``a``, ``b``, longs).

    Returns ``node`` and ``component`` for every node with a link.  Each pass
    hangs a node's neighbours under the smallest of them, first the larger
    and then the smaller ones, until only stars are left; the number of
    passes grows with the logarithm of the longest path.  Between passes the
    links are written to shared storage.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "components")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = (both.join(lowest, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(lowest, "a")
                   .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                             F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
                   .select("link.a", "link.b").where("a <> b").distinct())
        links = stored(smaller, "components")
        state = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if state == before:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
