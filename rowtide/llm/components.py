"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.tables import stored


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u") % 1_000_000_007)).first())


def _lowest(links: DataFrame, name: str) -> DataFrame:
    """Each node ``v`` with its lowest neighbour ``low``, itself included."""
    return stored(links.groupBy("v").agg(F.least("v", F.min("u")).alias("low")), name)


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root``, the lowest node it is linked with directly or through others.

    Only nodes that occur in a link between different nodes are returned.  Alternating star
    contraction: every node hands its higher neighbours, then its lower ones, to the lowest
    of them, until each component is one star.  The number of passes grows with the
    logarithm of the longest chain; a hub's links are joined against a stored table of one
    row per node, which lets adaptive execution split them.
    """
    links = stored(links.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u"))
                   .where("v <> u").distinct(), "links")
    now = _checksum(links)
    while now[0]:
        before = now
        both = links.union(links.select(F.col("u").alias("v"), F.col("v").alias("u")))
        large = stored(both.join(_lowest(both, "lowest"), "v").where("u > v")
                       .select(F.col("u").alias("v"), F.col("low").alias("u")).distinct(), "links")
        low = _lowest(large, "lowest")
        links = stored(
            large.join(low, "v").where("u <> low").select(F.col("u").alias("v"), F.col("low").alias("u"))
            .union(low.select("v", F.col("low").alias("u"))).distinct(), "links")
        now = _checksum(links)
        if now == before:
            break
    return links.select(F.col("v").alias("node"), F.col("u").alias("root"))
