"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrospark.llm.stored import stored


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label linked nodes with the smallest node they can reach.

    ``links`` has the bigint columns a and b. Returns (node, component) for every node
    that has a link to another one; a node without one isn't listed.

    Each round links every node's larger neighbours to its lowest one, then does the same
    with its lower neighbours. The number of links never grows, a node's links are never
    gathered in one row, and the rounds grow with the logarithm of a chain's length.
    """
    links, before = links.where("a <> b").select("a", "b"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_lowest_neighbour(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = _lowest_neighbour(large)
        links = stored(large.join(low, "a").where("b <> low").select("b", F.col("low").alias("c"))
                       .toDF("a", "b").unionByName(low.toDF("a", "b")).where("a <> b").distinct(), "links", narrow=True)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == before:
            found = links.toDF("node", "component")
            return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
        before = now
