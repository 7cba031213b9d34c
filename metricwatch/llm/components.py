"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.storage import stored


def _nearest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node that isn't smallest itself.

    ``links`` has columns a and b; direction and repeats don't matter. Large-star and
    small-star steps take turns (Kiveris and others, 2014): every node hands its larger,
    then its smaller neighbours to the smallest one it knows, until nothing changes. Each
    round is stored, so the plan doesn't grow and no list of links reaches the driver.
    """
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    seen = None
    while True:
        now = stored(now, "components")
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == seen or state[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _nearest(both).withColumn("low", F.least("a", "low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        kept = large.join(_nearest(large), "a")
        now = (
            kept.select("a", F.col("low").alias("b"))
            .unionByName(kept.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct()
        )
