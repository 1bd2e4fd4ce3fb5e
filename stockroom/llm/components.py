"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.common import stored

#: The links of one node are dealt out to so many groups.
SHARES = 64


def _with_smallest(links: DataFrame) -> DataFrame:
    """Add ``low``, the smallest ``b`` of each ``a``.

    The links of a hub are spread over several tasks; only one row of each
    share meets the others. The join is a shuffle even where a side is small:
    each of many rounds would leave its broadcasts in the driver's memory.
    """
    dealt = links.withColumn("share", F.pmod(F.xxhash64("b"), F.lit(SHARES)))
    lows = dealt.groupBy("a", "share").agg(F.min("b").alias("low"))
    lows = lows.withColumn("low", F.min("low").over(Window.partitionBy("a")))
    return dealt.join(lows.hint("merge"), ["a", "share"]).drop("share")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours, then its smaller ones, to the smallest node it sees. The
    number of rounds grows with the logarithm of the longest chain. A node's
    neighbours are never gathered in one place, however many it has.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "component-edges")
    state = None
    while True:
        count, total = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (count, total) == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        state = (count, total)
        both = _with_smallest(now.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))).where("b > a")
        large = both.select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        lows = _with_smallest(large)
        small = lows.select(F.when(F.col("b") != F.col("low"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("low").alias("b"))
        now = stored(small.distinct(), "component-edges")
