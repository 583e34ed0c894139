"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that stands in ``links(a, b)``.

    The component is the smallest node reachable.  Each round hangs the larger
    neighbours of a node, then its smaller ones, under the smallest of them
    (large star, small star), until every component is one star.  The number of
    rounds grows with the logarithm of the longest chain.  Rounds are written
    to shared storage, and nothing but a count and a checksum reaches the driver.
    Links with a null end or of a node to itself are ignored.
    """
    a, b = F.col("a"), F.col("b")
    stars = saved(
        links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "component_links"
    )
    seen = None
    while True:
        stars = saved(_small_star(_large_star(stars)), "component_links")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = stars.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return stars.select(a.alias("node"), b.alias("component")).unionByName(roots)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = both.join(least, "a").where(F.col("b") > F.col("a"))
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
