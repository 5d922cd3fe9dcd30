"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.texts import stored


def _around(links: DataFrame) -> DataFrame:
    """Links in both directions, with the least node in reach of ``a`` in one step."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.join(least.withColumn("least", F.least("a", "least")), "a")


def _far_to_least(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the least of its neighbourhood."""
    return _around(links).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _near_to_least(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the least of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    smaller = down.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.union(least.select("a", F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """For links ``a``, ``b``: every linked ``node`` with the least node of its ``component``.

    The two steps take turns until nothing changes, which needs a number of turns
    that grows with the logarithm of the longest chain. Each turn is written out,
    and a node with very many neighbours is only ever aggregated or joined, never
    gathered. Repeated links and links of a node to itself do no harm; no links
    give no rows.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(mark) == state or not mark[0]:
            break
        state = tuple(mark)
        links = stored(_near_to_least(_far_to_least(links)).where("a <> b").distinct())
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
