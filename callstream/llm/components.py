"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstream.llm.texts import saved


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's greater neighbours to the smallest node near it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select("b", "m")
    return least.union(moved).distinct().toDF("a", "b")


def components(links: DataFrame) -> DataFrame:
    """The root (smallest node) of each linked node: columns node, root.

    ``links`` has two columns of the same integer type, in any direction, repeats
    and links to itself allowed.  Each round pulls nodes towards the smallest
    one they can see until every component is a star; the number of rounds grows
    with the logarithm of the longest chain.  No task holds a whole component:
    the joins can be split where one node has very many links.
    """
    a, b = links.columns
    links = saved(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                  .where("a <> b").distinct())
    mark, before = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), None
    while True:
        now = tuple(links.agg(F.count(F.lit(1)), mark).first())
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        links = saved(_small_star(_large_star(links)))
