"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest member reachable from each linked node: ``node``, ``component``.

    ``links`` has columns ``a`` and ``b``. In each round every node hands its neighbours on
    to the smallest of them, which turns a component into a star in a few rounds; all of it
    is joins and minima that combine before the shuffle. Nodes without links are absent.
    """
    high, low = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    now, seen = stored(links.where("a != b").select(high, low).distinct()), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        seen = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        wide = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        wide = stored(wide)
        lowest = wide.groupBy("u").agg(F.min("v").alias("m"))
        narrow = wide.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = stored(narrow.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct())
