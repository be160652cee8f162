"""Connected components of a table of links, by alternating star steps on Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfrank.llm.tables import saved


def _turned(links: DataFrame) -> DataFrame:
    """Each link once, from its larger end (a) to its smaller (b)."""
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .filter("a != b").distinct())


def _star(links: DataFrame) -> DataFrame:
    """Tie the larger neighbours of each node, then its smaller ones, to the smallest of them."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = _turned(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    return _turned(large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .unionByName(least.select("a", F.col("m").alias("b"))))


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in links (a, b): the component is the smallest id that can be reached.

    The steps end when every node is tied to its component's smallest; their number grows with the
    logarithm of the number of nodes. Null ends and links of an id with itself are left out.
    """
    links, before = saved(_turned(links)), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        links, before = saved(_star(links)), now
