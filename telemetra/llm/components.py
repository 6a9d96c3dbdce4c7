"""Distributed union-find: connected components of a link table.

Alternates two steps until the links stop changing.  The large star joins each
neighbour above a node to the node's smallest neighbour; the small star does
so for the neighbours below it.  Both keep the components, and the links end
as one star per component around its smallest node.  A round moves each link a
constant number of times, and a node with very many links is only ever a join
key, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.workspace import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    return (
        both.join(least, "high").filter("low > high")
        .select(F.col("low").alias("high"), F.least("high", "least").alias("low"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    below = links.join(least, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return below.unionByName(least.select("high", F.col("least").alias("low")))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node that has a link to another one; root is the component's smallest node.

    ``links`` holds pairs of bigint nodes in any order, repeats and self-links
    allowed; pairs with a null are ignored.  No links give an empty table.
    """
    links = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links, before = stored(links.distinct(), "links"), None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.hash("high", "low"))).first()
        if now == before or now[0] == 0:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = now
        links = stored(_small_star(_large_star(links).distinct()).distinct(), "links")
